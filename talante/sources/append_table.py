"""A Parquet table that supports concurrent appends, including during a rewrite."""

import re
import uuid
from collections.abc import Callable, Collection
from contextlib import suppress
from dataclasses import asdict, dataclass, field, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from talante.functions.periods import format_iso_date, utc_date
from talante.sources import parquet_stream
from talante.sources.folders import (
    ConcurrentUpdateError,
    Folder,
    Version,
    VersionedFolder,
)

# Spark lists up to this many directories on the driver. Above that it launches a listing job.
MAX_PENDING = 32
# Each layer adds a scan to every read, so the newest layers are merged at this limit.
_MAX_LAYERS = 12
_SERIES_SEPARATOR = "--"

Transform = Callable[[DataFrame], DataFrame]
Days = Collection[str] | Callable[[], Collection[str]]


def make_series_append_name(series: str, sequence_number: int) -> str:
    """Build the name of an append in a writer's series. Only the latest may be retried."""
    return f"{series}{_SERIES_SEPARATOR}{sequence_number:010d}"


def make_unique_append_name() -> str:
    """Generate a unique name for a one-off append that is never retried."""
    return f"once{_SERIES_SEPARATOR}{uuid.uuid4().hex}"


@dataclass(frozen=True)
class TableSnapshot:
    """A JSON-serializable, point-in-time snapshot of the table.

    Attributes:
        parts: groups of base paths, each with the days to exclude from it.
        absorbed: appends already merged into the base.
        pending: appends not yet merged into the base.
        appends_made: total number of appends ever committed.
        rewrites: number of rewrites that updated or deleted rows.
    """

    parts: list[tuple[list[str], list[str]]]
    absorbed: list[str]
    pending: list[str]
    appends_made: int
    rewrites: int


@dataclass(frozen=True)
class _Base:
    """Metadata for the base data produced by a rewrite or compaction.

    Attributes:
        layers: the versions whose directories contain the base data.
        borrowed: groups of external paths that contain additional base data.
        absorbed: appends merged into the base; see `_worth_remembering`.
        absorbed_count: total number of appends ever merged into the base.
        partition_by: the partition column of the layers, if any.
        days: row counts per layer and day.
        replaced: days overwritten by later rewrites, keyed by layer or external group's first path.
        rewrites: number of rewrites that updated or deleted rows.
    """

    layers: list[int] = field(default_factory=list)
    borrowed: list[list[str]] = field(default_factory=list)
    absorbed: list[str] = field(default_factory=list)
    absorbed_count: int = 0
    partition_by: str | None = None
    days: dict[str, dict[str, int]] = field(default_factory=dict)
    replaced: dict[str, list[str]] = field(default_factory=dict)
    rewrites: int = 0

    def size(self, layer: int) -> int:
        return sum(self.days.get(str(layer), {}).values())

    def only(self, layers: list[int]) -> "_Base":
        """Return a copy with only the given layers and no external paths."""
        days = {str(layer): self.days[str(layer)] for layer in layers}
        replaced = {
            layer: excluded_days
            for layer, excluded_days in self.replaced.items()
            if layer in days
        }
        return replace(self, layers=layers, borrowed=[], days=days, replaced=replaced)

    def without(self, excluded_days: set[str]) -> "_Base":
        """Return a copy that excludes the given days, dropping any layers left empty."""
        days, replaced = {}, {}
        for layer, day_counts in self.days.items():
            days[layer] = {
                day: count
                for day, count in day_counts.items()
                if day not in excluded_days
            }
            replaced[layer] = sorted(
                excluded_days.intersection(day_counts).union(
                    self.replaced.get(layer, [])
                )
            )
        pruned_base = replace(self, days=days, replaced=replaced)
        return pruned_base.only(
            [layer for layer in self.layers if pruned_base.size(layer)]
        )


@dataclass(frozen=True)
class _TableState:
    """The table's base and pending appends at a point in time."""

    version: Version | None
    base: _Base
    pending: list[str]


class AppendTable:
    """A table stored as base data plus named appends.

    Each append has its own directory, so appends are idempotent by name: a replayed micro-batch
    adds no rows. A rewrite commits a new base and records which appends were merged into it.
    Before the first rewrite, the base is any plain Parquet data at `path`.

    A writer compacts first if `max_pending` appends are pending. If `dated` is set to (new date
    column, timestamp column), reads add that UTC date column and the base is partitioned by it.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        dated: tuple[str, str] | None = None,
        max_pending: int | None = MAX_PENDING,
    ):
        self.spark = spark
        self.schema = StructType.fromDDL(schema)
        self._day, self._time = dated or (None, None)
        self._max_pending = max_pending
        self._root = Folder(spark, path)
        self._appends = self._root / "_appends"
        self._bases = VersionedFolder(spark, (self._root / "_bases").path)
        self._expected: tuple[str, _TableState] | None = None

    def append(self, rows: DataFrame, name: str | None = None) -> bool:
        """Append `rows` atomically. Return False if this append name was already committed."""
        name = name or make_unique_append_name()
        if not re.fullmatch(r"[A-Za-z0-9][\w.-]*", name):
            raise ValueError(f"not a valid name for an append: {name!r}")
        state = self._state_before(name)
        if name in state.base.absorbed or name in state.pending:
            return False
        if self._max_pending and len(state.pending) >= self._max_pending:
            # A conflict is safe to ignore: another writer's compaction has the same effect.
            with suppress(ConcurrentUpdateError):
                self.compact()
        rows = rows.selectExpr(*self.schema.names)
        committed = self._appends.publish(
            name, lambda staging_dir: rows.write.parquet(staging_dir.path)
        )
        if series_match := re.fullmatch(rf"(.+){_SERIES_SEPARATOR}([0-9]+)", name):
            next_name = make_series_append_name(
                series_match[1], int(series_match[2]) + 1
            )
            self._expected = next_name, replace(state, pending=[*state.pending, name])
        return committed

    def read(self) -> DataFrame:
        """Read the current snapshot, empty if nothing was written. Later writes are not visible."""
        return self._read(self._state())

    def read_days(self, days: Collection[str]) -> DataFrame:
        """Read the given days (in `format_iso_date` format), pruning other compacted partitions."""
        return self.read().filter(self._day_name().isin(list(days)))

    def read_with_stamps(self) -> tuple[DataFrame, dict[str, list[int]]]:
        """Compact, then return the base and each day's layer versions, for change detection."""
        self.compact()
        state = replace(self._state(), pending=[])
        layers_by_day = {}
        for layer in state.base.layers:
            for day in state.base.days[str(layer)]:
                layers_by_day.setdefault(day, []).append(layer)
        return self._read(state), layers_by_day

    def appended(self, name: str) -> DataFrame:
        """Read the rows of one append as originally written."""
        return self._scan((self._appends / name).path)

    def mark(self) -> TableSnapshot:
        """Return a snapshot of the table's current state."""
        state = self._state()
        base = state.base
        total_appends = state.base.absorbed_count + len(state.pending)
        return TableSnapshot(
            self._base_parts(state),
            base.absorbed,
            state.pending,
            total_appends,
            base.rewrites,
        )

    def watch(self, start: TableSnapshot | None = None) -> DataFrame:
        """Stream all rows in the `start` snapshot (default: current) and all later appends.

        Later rewrites are not visible, and each append must be read before a retention job deletes
        it. To resume from a checkpoint, check `only_grew_since` first and pass the same `start`.
        """
        start = start or self.mark()

        def read_stream(path: str) -> DataFrame:
            return parquet_stream.watch(self.spark, path, self.schema)

        append_name = F.regexp_extract("_metadata.file_path", "([^/]+)/[^/]+$", 1)
        streams = [
            read_stream(path).filter(~self._day_name(stored=False).isin(excluded_days))
            for paths, excluded_days in start.parts
            for path in paths
        ]
        append_stream = read_stream(f"{self._appends.path}/[A-Za-z0-9]*")
        streams.append(append_stream.filter(~append_name.isin(start.absorbed)))
        return reduce(DataFrame.union, streams)

    def only_grew_since(self, snapshot: TableSnapshot) -> bool:
        """Return whether all changes since `snapshot` are appends that are still readable."""
        current = self.mark()
        new_appends = set(current.absorbed + current.pending).difference(
            snapshot.absorbed, snapshot.pending
        )
        readable_count = len(new_appends.intersection(self._appends.children()))
        return (
            current.rewrites == snapshot.rewrites
            and readable_count == current.appends_made - snapshot.appends_made
        )

    def append_counts(self) -> tuple[int, int]:
        """Return the total number of appends ever committed and the number still pending."""
        state = self._state()
        return state.base.absorbed_count + len(state.pending), len(state.pending)

    def start_from(self, source: "AppendTable") -> None:
        """Initialize this new table as a shallow clone of `source`, without copying any data.

        The clone references the source's files, so they must be retained until its first rewrite.
        """
        if self._root.exists():
            raise FileExistsError(f"{self._root.path} already holds a table")
        base = _Base()
        for paths, excluded_days in source._parts(source._state()):
            base.borrowed.append([Folder(self.spark, path).uri for path in paths])
            base.replaced[base.borrowed[-1][0]] = excluded_days
        self._bases.succeed(None, lambda staging_dir: None, asdict(base))

    def rewrite(
        self, transform: Transform, same_count: bool = False, days: Days | None = None
    ) -> None:
        """Replace the table's rows with `transform(rows)`, preserving concurrent appends.

        With `same_count`, commit only if the row count is unchanged. If the transform affects no
        stored rows outside certain days, pass them as `days` to leave other partitions untouched.
        If `days` is a callable, it is evaluated only when the table is partitioned by day.
        """
        state = self._state()
        if days is None or not self._is_arranged(state):
            rows = self._read(state)
            retained_base = state.base.only([])
        else:
            days = days() if callable(days) else days
            base_df = self._read(replace(state, pending=[])).filter(
                self._day_name().isin(list(days))
            )
            rows = base_df.unionByName(self._scan(*self._append_paths(state.pending)))
            retained_base = state.base.without(set(days))
        result_df = transform(rows)
        if days is not None:
            result_df = self._in_few_files(result_df)
            retained_base = replace(retained_base, partition_by=self._day)
        retained_base = replace(retained_base, rewrites=retained_base.rewrites + 1)
        self._add_layer(
            state, retained_base, result_df, rows.count() if same_count else None
        )

    def compact(self) -> None:
        """Compact pending appends into a few files per day, committing only if row counts match.

        Existing layers are untouched until the layer limit is reached. Then only the newest are
        merged, stopping at one larger than their total, so cost scales with new rows, not table size.
        """
        state = self._state()
        layers, num_retained = state.base.layers, 0
        if self._is_arranged(state):
            if not state.pending:
                return
            num_retained = min(len(layers), _MAX_LAYERS - 1)
            sizes = [state.base.size(layer) for layer in layers]
            while 0 < num_retained < len(layers) and sizes[num_retained - 1] <= sum(
                sizes[num_retained:]
            ):
                num_retained -= 1
        rows = self._read(
            replace(state, base=replace(state.base, layers=layers[num_retained:]))
        )
        retained_base = replace(
            state.base.only(layers[:num_retained]), partition_by=self._day
        )
        self._add_layer(state, retained_base, self._in_few_files(rows), rows.count())

    def superseded(self) -> list[str]:
        """List the directories that new reads no longer use, for a retention job to delete."""
        version = self._bases.latest()
        base = _get_base(version)
        merged_appends = sorted(
            set(base.absorbed).intersection(self._appends.children())
        )
        return self._bases.before(version, keep=base.layers) + self._append_paths(
            merged_appends
        )

    def _add_layer(
        self,
        state: _TableState,
        retained_base: _Base,
        rows: DataFrame,
        count: int | None,
    ) -> None:
        """Commit `retained_base` plus a new layer of `rows` as the base version after `state`."""
        partition_cols = (
            [retained_base.partition_by] if retained_base.partition_by else []
        )
        layer = VersionedFolder.number_after(state.version)
        base = replace(
            retained_base,
            layers=[*retained_base.layers, layer],
            absorbed=self._worth_remembering(retained_base.absorbed + state.pending),
            absorbed_count=retained_base.absorbed_count + len(state.pending),
        )
        metadata = asdict(base)

        def write_layer(staging_dir: Folder) -> None:
            path = (staging_dir / "rows").path
            rows.select(*self.schema.names, *partition_cols).write.parquet(
                path, partitionBy=partition_cols
            )
            day_counts = dict(
                self._scan(path).groupBy(self._day_name()).count().collect()
            )
            if (
                count is not None
                and (written_count := sum(day_counts.values())) != count
            ):
                raise RuntimeError(
                    f"the rewrite holds {written_count} rows instead of {count}"
                )
            metadata["days"][str(layer)] = day_counts

        self._bases.succeed(state.version, write_layer, metadata)

    def _worth_remembering(self, absorbed: list[str]) -> list[str]:
        """Return merged appends still on disk, plus the latest per series, which may be retried."""
        latest_by_series = {
            name.rpartition(_SERIES_SEPARATOR)[0] or name: name
            for name in sorted(absorbed)
        }
        return sorted(
            set(absorbed)
            .intersection(self._appends.children())
            .union(latest_by_series.values())
        )

    def _state(self) -> _TableState:
        version = self._bases.latest()
        base = _get_base(version)
        return _TableState(
            version, base, sorted(set(self._appends.children()) - set(base.absorbed))
        )

    def _state_before(self, name: str) -> _TableState:
        """Return the state for an append, cached so a series lists appends once per base version.

        Until the next base version, each writer tracks only its own new appends.
        """
        expected_name, cached_state = self._expected or (None, None)
        if (
            name == expected_name
            and VersionedFolder.number_after(cached_state.version)
            == self._bases.next_number()
        ):
            return cached_state
        return self._state()

    def _is_arranged(self, state: _TableState) -> bool:
        """Return whether the base consists only of day-partitioned layers with known row counts."""
        base = state.base
        return 0 < len(base.layers) == len(base.days) and base.partition_by == self._day

    def _in_few_files(self, rows: DataFrame) -> DataFrame:
        """Rebalance so small day partitions get one file and skewed ones are split across tasks."""
        return rows.hint("rebalance", *filter(None, [self._day]))

    def _day_name(self, stored: bool = True) -> Column:
        if not self._day:
            return F.lit("")
        return format_iso_date(
            F.col(self._day) if stored else utc_date(F.col(self._time))
        )

    def _base_parts(self, state: _TableState) -> list[tuple[list[str], list[str]]]:
        if not state.version:
            return [([self._root.path], [])]
        path_groups = {paths[0]: paths for paths in state.base.borrowed} | {
            str(layer): [(self._bases.folder(layer) / "rows").path]
            for layer in state.base.layers
        }
        return [
            (paths, state.base.replaced.get(name, []))
            for name, paths in path_groups.items()
        ]

    def _parts(self, state: _TableState) -> list[tuple[list[str], list[str]]]:
        """Return groups of paths that can each be read in one scan, with the days to exclude."""
        base_parts = (
            self._base_parts(state) if state.version or self._root.exists() else []
        )
        return base_parts + (
            [(self._append_paths(state.pending), [])] if state.pending else []
        )

    def _append_paths(self, names: list[str]) -> list[str]:
        return [(self._appends / name).path for name in names]

    def _read(self, state: _TableState) -> DataFrame:
        scans = [
            (
                self._scan(*paths).filter(~self._day_name().isin(excluded_days))
                if excluded_days
                else self._scan(*paths)
            )
            for paths, excluded_days in self._parts(state)
        ]
        return reduce(DataFrame.unionByName, scans or [self._scan()])

    def _scan(self, *paths: str) -> DataFrame:
        rows = self.spark.read.schema(self.schema).parquet(*paths)
        if not self._day:
            return rows
        day = (
            F.col(self._day)
            if self._day in rows.columns
            else utc_date(F.col(self._time))
        )
        return rows.select(*self.schema.names, day.cast("date").alias(self._day))


def _get_base(version: Version | None) -> _Base:
    return _Base(**version.note) if version else _Base()
