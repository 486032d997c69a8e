"""Queries that write to the prediction log and publish from it.

The data directory is read-only. Queries that modify the log use a copy in the shared directory.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talante.cluster import new_work_dir
from talante.jobs import exchange, purging, scoring
from talante.jobs.dashboard import Dashboard
from talante.sources import documents
from talante.sources.prediction_log import RECORD_COLUMNS, PredictionLog
from talante.sources.tables import TableCatalog
from talante.streaming import corrections
from talante.streaming.scoring import score_texts


def export_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the log as JSON Lines and return each line with its parsed ID and timestamp."""
    log_df = TableCatalog(spark, data_dir).texts("prediction_log")
    lines = exchange.export_json(log_df, new_work_dir(spark, "export"))
    parsed_fields = F.json_tuple(
        "json_line", documents.ID_FIELD, documents.TIMESTAMP_FIELD
    )
    return lines.select(parsed_fields.alias("prediction_id", "iso_time"), "json_line")


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the four dashboard tables and return their union, with the table name in `visual`."""
    dashboard = Dashboard(spark, new_work_dir(spark, "dashboard"))
    dashboard.refresh(TableCatalog(spark, data_dir).log())
    tagged_dfs = [
        df.withColumn("visual", F.lit(name)) for name, df in dashboard.read().items()
    ]
    combined_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged_dfs
    )
    return combined_df.select(
        "visual",
        "scored_on",
        "predicted_label",
        "prediction_id",
        "text",
        "scored_at",
        "predictions",
        "confidence",
    )


def import_store_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the document store dump and return the log with each row's origin."""
    tables = TableCatalog(spark, data_dir)
    log = _create_working_copy(tables)
    exchange.import_dump(
        tables.texts("store_dump"), log, new_work_dir(spark, "invalid-lines")
    )
    return log.read().select(
        *RECORD_COLUMNS, F.coalesce("origin", F.lit("log")).alias("origin")
    )


def publish_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish the log after an import and read it from the published path as plain Parquet."""
    tables = TableCatalog(spark, data_dir)
    log = _create_working_copy(tables)
    dashboard = Dashboard(spark, new_work_dir(spark, "published"))
    published_path = dashboard.refresh(log.records(), with_log=True)
    exchange.import_dump(
        tables.texts("store_dump"), log, new_work_dir(spark, "invalid-lines")
    )
    dashboard.refresh(log.read(), with_log=True)
    return spark.read.parquet(f"{published_path}/log")


def stream_store_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the log's daily statistics while upserting a stream of document store exports."""
    tables = TableCatalog(spark, data_dir)
    daily_stats = corrections.DailyStatistics(spark, new_work_dir(spark, "daily"))
    invalid_table = corrections.invalid_lines(
        spark, new_work_dir(spark, "invalid-lines")
    )
    lines = tables.stream("store_dump")
    log = _create_working_copy(tables)
    job = corrections.upsert_export_stream(lines, log, daily_stats, invalid_table)
    job.drain(new_work_dir(spark, "checkpoint"))
    return daily_stats.read()


def rescore_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore all logged texts with a newly trained model and return the updated log."""
    tables = TableCatalog(spark, data_dir)
    log = _create_working_copy(tables)
    scoring.rescore(log, tables.train())
    label_changed = ~F.col("previous_label").eqNullSafe(F.col("predicted_label"))
    return log.read().select(*RECORD_COLUMNS, label_changed.alias("label_changed"))


def purge_replays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the duplicate copy of each confirmed replayed batch and return the updated log."""
    log = _create_working_copy(TableCatalog(spark, data_dir))
    purging.purge_replays(log, new_work_dir(spark, "removed"))
    return log.records()


def prediction_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all requests, append to the existing log, and count its rows by origin and label."""
    tables = TableCatalog(spark, data_dir)
    log = _create_working_copy(tables)
    scoring.answer_requests(tables.read("scoring_requests"), tables.train(), log)
    origin = F.coalesce("origin", F.lit("log")).alias("origin")
    return (
        log.read()
        .groupBy(origin, "predicted_label")
        .agg(F.count("*").alias("predictions"))
    )


def shared_log_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append both streaming and request predictions to the existing log, then summarize it."""
    tables = TableCatalog(spark, data_dir)
    model = tables.train()
    log = _create_working_copy(tables)
    job = score_texts(tables.stream("incoming_texts"), model, log)
    job.drain(new_work_dir(spark, "checkpoint"))
    scoring.answer_requests(tables.read("scoring_requests"), model, log)
    return (
        log.read()
        .groupBy("predicted_label")
        .agg(
            F.count("*").alias("predictions"),
            F.count_distinct("prediction_id").alias("distinct_ids"),
            F.avg("confidence").alias("avg_confidence"),
        )
    )


def _create_working_copy(tables: TableCatalog) -> PredictionLog:
    log = PredictionLog(tables.spark, new_work_dir(tables.spark, "log"))
    log.start_from(tables.stored_log)
    return log
