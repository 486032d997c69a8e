"""Streaming upserts of document store exports, where edits overwrite earlier predictions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talante.cluster import prepare_lookup, materialize, spread
from talante.functions.periods import format_iso_date
from talante.operators.statistics import volume
from talante.sources import documents
from talante.sources.append_table import AppendTable
from talante.sources.folders import Version, VersionedFolder
from talante.sources.prediction_log import PredictionLog
from talante.streaming.runner import MicroBatch, StreamJob

_DAILY_SCHEMA = (
    "scored_on date, predicted_label string, predictions bigint, avg_confidence double"
)


class DailyStatistics:
    """A persisted table of the log's prediction count and mean confidence per UTC day and label."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._versions = VersionedFolder(spark, path)

    def read(self) -> DataFrame:
        """Return the table as of the last refresh."""
        return self._read(self._versions.latest())

    def refresh(self, log: PredictionLog) -> None:
        """Recompute the days that changed in the log, regardless of which writer changed them.

        The table stores a change stamp for each aggregated day, so a refresh needs no change
        history and catches up on any refresh missed because of a crash.
        """
        current = self._versions.latest()
        (log_df, stamps), saved_stamps = log.read_with_stamps(), (
            current.note if current else {}
        )
        stale_days = [
            day
            for day in stamps.keys() | saved_stamps
            if stamps.get(day) != saved_stamps.get(day)
        ]
        if stale_days:
            is_stale = format_iso_date(F.col("scored_on")).isin(stale_days)
            recomputed_df = (
                log_df.filter(is_stale)
                .groupBy("scored_on", "predicted_label")
                .agg(*volume())
            )
            stats_df = (
                self._read(current)
                .filter(~is_stale)
                .unionByName(recomputed_df)
                .hint("rebalance")
            )
            self._versions.succeed(
                current, lambda staging: stats_df.write.parquet(staging.path), stamps
            )

    def superseded(self) -> list[str]:
        """Return the folders of older table versions, for a retention job to delete."""
        return self._versions.superseded()

    def _read(self, version: Version | None) -> DataFrame:
        paths = [version.folder.path] if version else []
        return self._spark.read.schema(_DAILY_SCHEMA).parquet(*paths)


def invalid_lines(spark: SparkSession, path: str) -> AppendTable:
    """Return the dead-letter table for exported lines that contain no document with an id."""
    return AppendTable(spark, path, "line_id bigint, json_line string")


def upsert_export_stream(
    lines: DataFrame,
    log: PredictionLog,
    statistics: DailyStatistics,
    invalid_table: AppendTable,
) -> StreamJob:
    """Upsert a stream of `line_id` and `json_line` into the log and keep `statistics` up to date.

    The log stores the source line id of each imported row, and only a higher id overwrites it.
    Lines may therefore arrive out of order, and replaying a batch is idempotent.
    """
    statistics.refresh(log)

    def process_batch(batch: MicroBatch) -> None:
        parsed_df = documents.parse_and_materialize(spread(batch.rows, "line_id"))
        invalid_df = parsed_df.filter("prediction_id IS NULL")
        if not invalid_df.isEmpty():
            invalid_table.append(invalid_df, batch.name)
        latest_df = documents.deduplicate_by_id(parsed_df)
        ids_df = prepare_lookup(parsed_df.select("prediction_id").distinct())
        imported_df = log.read().select("prediction_id", "dump_line").dropna()
        updates_df = materialize(
            latest_df.join(
                imported_df.join(ids_df, "prediction_id", "left_semi"),
                "prediction_id",
                "left",
            )
            .filter("dump_line IS NULL OR dump_line < line_id")
            .withColumns({"dump_line": F.col("line_id"), "origin": F.lit("dump")})
        )
        if not updates_df.isEmpty():
            log.upsert(updates_df)
        statistics.refresh(log)

    return StreamJob(lines, process_batch)
