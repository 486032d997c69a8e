"""Data quality checks for problems in the scorer's input that it would otherwise accept silently.

File checks first aggregate the records to one row per file, so a large file costs no more to
shuffle than a small one.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from talante.cluster import prepare_lookup, materialize
from talante.functions import periods
from talante.functions.sketches import fingerprint
from talante.operators.counts import training_rows
from talante.operators.ranking import with_running_max


def resent_files(incoming: DataFrame) -> DataFrame:
    """Find files whose records exactly duplicate an earlier file's and were therefore scored twice.

    A single-record file is not marked `certain`, since two people may submit the same comment.
    """
    content_hash = fingerprint("text", "label").alias("content")
    files = materialize(_files(incoming, content_hash))
    earliest = F.min(F.struct("arrived_at", "file_name"))
    duplicate_groups = (
        files.groupBy("content", "records")
        .agg(F.count("*").alias("copies"), earliest.alias("first"))
        .filter(F.col("copies") > 1)
    )
    delay = periods.seconds_between(F.col("first.arrived_at"), F.col("arrived_at"))
    return (
        files.join(prepare_lookup(duplicate_groups), ["content", "records"])
        .filter(F.col("file_name") != F.col("first.file_name"))
        .select(
            "file_name",
            "arrived_at",
            "records",
            F.col("first.file_name").alias("copy_of"),
            delay.alias("delay_seconds"),
            (F.col("records") > 1).alias("certain"),
        )
    )


def swapped_files(incoming: DataFrame, corpus: DataFrame) -> DataFrame:
    """Find files in which most records appear to have `text` and `label` swapped.

    The stream reads columns by position, so it scored these files' labels instead of their
    comments. Any value that is not a label in `corpus` is assumed to be a comment.
    """
    labels = prepare_lookup(
        training_rows(corpus).select("label", F.lit(True).alias("known")).distinct()
    )
    flagged = incoming.join(
        labels.toDF("label", "label_is_label"), "label", "left"
    ).join(labels.toDF("text", "text_is_label"), "text", "left")
    looks_swapped = "label IS NOT NULL AND label_is_label IS NULL AND (text IS NULL OR text_is_label)"
    files = _files(flagged, F.count_if(F.expr(looks_swapped)).alias("swapped_records"))
    return files.filter(2 * F.col("swapped_records") > F.col("records"))


def count_exclusive_labels(examples: DataFrame, file_col: str) -> DataFrame:
    """Count the labels unique to each file, sorted by descending count."""
    sources = examples.groupBy("label").agg(
        F.min(file_col).alias(file_col), F.max(file_col).alias("last")
    )
    exclusive_labels = sources.filter(F.col(file_col) == F.col("last"))
    return exclusive_labels.groupBy(file_col).count().orderBy(F.desc("count"), file_col)


def late_files(incoming: DataFrame) -> DataFrame:
    """Find files loaded out of order, with their lag behind the newest file already loaded.

    The maximum `late_seconds` shows how long an hourly aggregate can still change.
    """
    files = _files(incoming, F.min("message_id").alias("first_message_id"))
    lag = periods.seconds_between(F.col("arrived_at"), F.col("newest"))
    return (
        with_running_max(
            files, "arrived_at", order_by="first_message_id", into="newest"
        )
        .select("file_name", "arrived_at", "records", lag.alias("late_seconds"))
        .filter(F.col("late_seconds") > 0)
    )


def retries_by_day(requests: DataFrame, minutes: int = 10) -> DataFrame:
    """Count retries per UTC day: requests that repeat a body within `minutes` of its last send.

    Each retry is logged as a separate prediction. Within a time bucket of that length, every
    request after the first with the same body is a retry, so the window function runs over buckets
    rather than individual rows.
    """
    received_at = F.col("received_at")
    seconds = minutes * 60
    buckets = (
        requests.select(
            "request_id", received_at, F.unhex(F.sha2("body", 256)).alias("digest")
        )
        .distinct()
        .groupBy(
            "digest",
            periods.utc_date(received_at).alias("received_on"),
            periods.slot(received_at, seconds),
        )
        .agg(
            F.count("*").alias("sent"),
            F.min(received_at).alias("first"),
            F.max(received_at).alias("last"),
        )
    )
    prev_received_at = F.lag("last").over(Window.partitionBy("digest").orderBy("first"))
    first_is_retry = (
        periods.seconds_between(prev_received_at, F.col("first")) <= seconds
    )
    retries = F.when(F.col("digest").isNull(), 0).when(first_is_retry, F.col("sent"))
    return (
        buckets.withColumn("retries", retries.otherwise(F.col("sent") - 1))
        .groupBy("received_on")
        .agg(F.sum("sent").alias("requests"), F.sum("retries").alias("retries"))
        .withColumn("retry_share", F.col("retries") / F.col("requests"))
    )


def _files(incoming: DataFrame, agg_expr: Column) -> DataFrame:
    return incoming.groupBy("file_name").agg(
        F.min("arrived_at").alias("arrived_at"), F.count("*").alias("records"), agg_expr
    )
