"""A table with one row per key, updated by streaming aggregations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talante.sources.append_table import AppendTable


class KeyedTable:
    """A merge-on-read table whose upsert cost scales with the changed rows, not the table size.

    Changed rows are appended with an increasing revision, and reads keep the highest per key. The
    table is compacted every `fold_every` upserts to keep reads fast. Only one writer is supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        fold_every: int = 32,
    ):
        self._changes = AppendTable(
            spark, path, f"{schema}, revision bigint", max_pending=None
        )
        self._key = list(key)
        self._fold_every = fold_every

    def upsert(self, df: DataFrame, name: str) -> bool:
        """Upsert rows by key. Skip them and return False if batch `name` was already applied."""
        num_appends, num_pending = self._changes.append_counts()
        if num_pending >= self._fold_every:
            self._changes.rewrite(self._newest)
        return self._changes.append(
            df.withColumn("revision", F.lit(num_appends).cast("long")), name
        )

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return self._newest(self._changes.read()).drop("revision")

    def superseded(self) -> list[str]:
        """Return the folders superseded by compaction, for a retention job to delete."""
        return self._changes.superseded()

    def _newest(self, changes: DataFrame) -> DataFrame:
        values = F.struct(*[name for name in changes.columns if name not in self._key])
        return (
            changes.groupBy(*self._key)
            .agg(F.max_by(values, "revision").alias("newest"))
            .select(*self._key, "newest.*")
        )
