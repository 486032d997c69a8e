"""Streaming aggregate tables: running statistics, hourly sentiment, alerts and accuracy.

Files can arrive days late and must still be counted, so there is no watermark. This is affordable
because the state is one small row per label, hour or file, never per comment.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talante.cluster import get_parallelism
from talante.functions.periods import period_start
from talante.functions.polarity import NEGATIVE, predicted
from talante.operators.classifier import Model
from talante.operators.evaluation import is_correct
from talante.operators.statistics import volume
from talante.sources.keyed_table import KeyedTable
from talante.streaming.runner import MicroBatch, StreamJob

# Enough for state that grows only with elapsed time, not with data volume.
_SMALL_STATE_PARTITIONS = 4


@dataclass(frozen=True)
class Monitor:
    """A streaming aggregation `job` and the `table` it updates after each micro-batch."""

    job: StreamJob
    table: KeyedTable


def running_stats(predictions: DataFrame, path: str) -> Monitor:
    """Track the prediction count, mean confidence and latest write time per label."""
    agg_df = predictions.groupBy("predicted_label").agg(
        *volume(), F.max("scored_at").alias("last_scored_at")
    )
    return _create_monitor(agg_df, path, "predicted_label")


def hourly_sentiment(texts: DataFrame, model: Model, path: str) -> Monitor:
    """Score texts and count the predictions per label and UTC hour of `arrived_at`."""
    hour = period_start(F.col("arrived_at"), "hour").alias("hour_start")
    agg_df = model.score(texts).groupBy(hour, "predicted_label").agg(*volume())
    return _create_monitor(agg_df, path, "hour_start", "predicted_label")


def negative_alerts(
    predictions: DataFrame,
    path: str,
    hours: int = 6,
    min_predictions: int = 20,
    negative: str = NEGATIVE,
) -> Monitor:
    """Set `alert` on each window of `hours`, sliding hourly, where most predictions are negative.

    Windows without an alert are kept too, so late rows can clear an alert as well as raise one.
    """
    total_count = F.col("predictions")
    negative_count = F.col("negatives")
    agg_df = (
        predictions.groupBy(F.window("scored_at", f"{hours} hours", "1 hour"))
        .agg(
            F.count("*").alias("predictions"),
            F.count_if(predicted(negative)).alias("negatives"),
        )
        .select(
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            total_count,
            negative_count,
            (
                (total_count >= min_predictions) & (2 * negative_count > total_count)
            ).alias("alert"),
        )
    )
    return _create_monitor(agg_df, path, "window_start")


def accuracy_by_file(texts: DataFrame, model: Model, path: str) -> Monitor:
    """Track accuracy and the count of ground-truth labels unknown to the model per `file_name`."""
    is_known_label = model.knows(F.col("label"))
    # Only rows with a known label can be correct, so skip text processing for the rest.
    masked_df = texts.withColumn("text", F.when(is_known_label, F.col("text")))
    agg_df = (
        model.score(masked_df)
        .groupBy("file_name")
        .agg(
            F.count("*").alias("texts"),
            F.count_if(is_known_label).alias("known_labels"),
            F.count_if(~is_known_label).alias("unknown_labels"),
            F.count_if(is_correct()).alias("correct"),
        )
        .withColumn("accuracy", F.try_divide("correct", "known_labels"))
    )
    return _create_monitor(
        agg_df, path, "file_name", partitions=get_parallelism(texts.sparkSession)
    )


def _create_monitor(
    agg_df: DataFrame,
    path: str,
    *key_cols: str,
    partitions: int = _SMALL_STATE_PARTITIONS,
) -> Monitor:
    """Build a monitor that upserts the new totals of each updated key, so replays are idempotent."""
    schema = ", ".join(f"{name} {dtype}" for name, dtype in agg_df.dtypes)
    table = KeyedTable(agg_df.sparkSession, path, schema, key_cols)

    def process_batch(batch: MicroBatch) -> None:
        if not table.upsert(batch.rows, batch.name):
            # The batch is already in the table, but Spark commits state only if it is evaluated.
            batch.rows.write.format("noop").mode("append").save()

    return Monitor(
        StreamJob(agg_df, process_batch, mode="update", state_partitions=partitions),
        table,
    )
