"""Dashboard tables: sentiment distribution, timeline, latest predictions and KPIs."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from talante.cluster import materialize, run_concurrently
from talante.functions.periods import DAY, utc_date
from talante.operators import listing, statistics
from talante.sources.folders import Folder
from talante.sources.prediction_log import RECORD_COLUMNS, RECORD_SCHEMA

VISUALS = {
    "distribution": "predicted_label string, predictions bigint",
    "timeline": "scored_on date, predicted_label string, predictions bigint",
    "latest": RECORD_SCHEMA,
    "kpi": "predictions bigint, confidence double",
}

_CURRENT = "current"


class Dashboard:
    """Publishes one Parquet table per visual at `<path>/current/<visual>` for reporting tools.

    A refresh writes to a staging directory, then replaces all previous tables at once.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._root = Folder(spark, path)
        self._current = self._root / _CURRENT
        self._earlier = self._root / "earlier"

    def refresh(
        self, log_df: DataFrame, latest: int = 100, with_log: bool = False
    ) -> str:
        """Publish the four tables from one snapshot of the log and return their directory.

        `with_log` also publishes a full copy as the `log` table. If the input has the UTC date in
        `scored_on`, as from `PredictionLog.read`, finding the latest rows scans fewer files.
        """
        scored_on = utc_date(F.col("scored_at")).alias("scored_on")
        # One row per day and label. Coalesce to one partition so later aggregations avoid a shuffle.
        daily_df = materialize(
            statistics.compute_subtotals(log_df, scored_on, "predicted_label")
        ).coalesce(1)
        recent_df = _read_latest_days(log_df, daily_df, latest)
        sum_exprs = [F.sum(name).alias(name) for name in statistics.SUBTOTAL_COLUMNS]
        per_label_df = daily_df.groupBy("predicted_label").agg(*sum_exprs)
        tables = {
            "distribution": per_label_df.select("predicted_label", "predictions"),
            "timeline": daily_df.dropna(subset="scored_on").select(
                "scored_on", "predicted_label", "predictions"
            ),
            "latest": listing.latest(recent_df, latest).select(*RECORD_COLUMNS),
            "kpi": statistics.summarize_subtotals(per_label_df).select(
                F.col("total").alias("predictions"),
                F.col("avg_confidence").alias("confidence"),
            ),
        }
        if with_log:
            tables["log"] = log_df.select(*RECORD_COLUMNS)

        def write_tables(staging_dir: Folder) -> None:
            def write_table(name: str) -> None:
                tables[name].write.parquet((staging_dir / name).path)

            run_concurrently(self._spark, write_table, tables)

        self._root.republish(_CURRENT, write_tables, self._earlier)
        return self._current.path

    def read(self) -> dict[str, DataFrame]:
        """Return each visual's table (empty if not yet published), valid until the next refresh."""
        is_published = self._current.exists()
        return {
            visual: self._spark.read.schema(schema).parquet(
                *([(self._current / visual).path] if is_published else [])
            )
            for visual, schema in VISUALS.items()
        }

    def superseded(self) -> list[str]:
        """Return the directories of previous refreshes, for a retention job to delete."""
        return [(self._earlier / name).path for name in self._earlier.children()]


def _read_latest_days(
    log_df: DataFrame, daily_df: DataFrame, min_rows: int
) -> DataFrame:
    """Filter the log to the fewest trailing days whose `daily_df` counts reach `min_rows`."""
    running_total = F.sum("predictions").over(
        Window.orderBy(F.col("scored_on").desc_nulls_last())
    )
    candidates_df = daily_df.withColumn("so_far", running_total).filter(
        F.col("so_far") >= min_rows
    )
    cutoff_day = candidates_df.agg(F.max(F.unix_date("scored_on"))).first()[0]
    if cutoff_day is None:
        return log_df
    # `scored_on` prunes partitions of a compacted log; `scored_at` skips row groups of a plain table.
    if "scored_on" in log_df.columns:
        log_df = log_df.filter(
            F.col("scored_on") >= F.date_from_unix_date(F.lit(cutoff_day))
        )
    return log_df.filter(
        F.col("scored_at") >= F.timestamp_seconds(F.lit(cutoff_day * DAY))
    )
