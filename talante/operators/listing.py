"""Queries that list and sample the prediction log for manual review."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from talante.cluster import prepare_lookup
from talante.functions import periods
from talante.operators.ranking import (
    with_global_row_number,
    window_sum,
    top_n_per_group,
)

# Up to this limit, the latest rows are found by merging each partition's top N.
_SHORT_LIST_THRESHOLD = 10_000
# Roughly one row in this many is shuffled to find the lowest-confidence texts.
_OVERSAMPLING_FACTOR = 100


def newest_first() -> list[Column]:
    """Order by descending write time, nulls last. A batch shares a timestamp, so IDs break ties."""
    return [F.col("scored_at").desc_nulls_last(), F.col("prediction_id").desc()]


def filter_by_predicted_label(log: DataFrame, label: str | None) -> DataFrame:
    """Keep predictions that exactly match `label`, or all of them if it is None or empty."""
    return log.filter(F.col("predicted_label") == label) if label else log


def list_predictions(log: DataFrame, label: str | None = None) -> DataFrame:
    """Return all matching predictions, newest first, with `list_position` and the `total` count."""
    return with_global_row_number(filter_by_predicted_label(log, label), newest_first())


def latest(log: DataFrame, limit: int = 100, label: str | None = None) -> DataFrame:
    """Return the latest `limit` matching predictions with their `list_position`."""
    if limit > _SHORT_LIST_THRESHOLD:
        recent_df = _prune_to_latest_minutes(
            filter_by_predicted_label(log, label), limit
        )
        top_df = (
            list_predictions(recent_df)
            .filter(F.col("list_position") <= limit)
            .drop("total")
        )
        return top_df.withColumn("list_position", F.col("list_position").cast("int"))
    top_df = filter_by_predicted_label(log, label).orderBy(*newest_first()).limit(limit)
    return top_df.withColumn(
        "list_position", F.row_number().over(Window.orderBy(*newest_first()))
    )


def _prune_to_latest_minutes(log: DataFrame, rows: int) -> DataFrame:
    """Keep only the latest minutes needed to cover `rows` records, to reduce the sort input."""
    minute = periods.slot(F.col("scored_at"), 60).alias("minute")
    running_count = F.sum("count").over(
        Window.orderBy(F.col("minute").desc_nulls_last())
    )
    minute_counts = log.groupBy(minute).count().withColumn("so_far", running_count)
    cutoff_minute = (
        minute_counts.filter(F.col("so_far") >= rows).agg(F.max("minute")).first()[0]
    )
    if cutoff_minute is None:
        return log
    return log.filter(
        F.col("scored_at") >= F.timestamp_seconds(F.lit(cutoff_minute * 60))
    )


def get_latest_per_label(log: DataFrame, size: int) -> DataFrame:
    """Return the latest `size` predictions per label, ranked in `place`. Skips null timestamps."""
    valid_df = log.dropna(subset=["predicted_label", "scored_at"])
    return top_n_per_group(valid_df, ["predicted_label"], newest_first(), size)


def get_least_confident(log: DataFrame, size: int = 50) -> DataFrame:
    """Return the `size` distinct texts with the lowest confidence per label.

    Zero confidence indicates a scoring failure rather than uncertainty, so it is excluded.

    Grouping all texts would shuffle the whole log, so a first pass finds the minimum confidence per
    hash bucket. The `size` lowest buckets contain at least `size` distinct texts that rank ahead of
    every text in a higher bucket, so only the rows in those buckets are grouped.
    """
    bucketed_df = (
        log.filter(F.col("confidence") > 0)
        .dropna(subset=["text", "predicted_label"])
        .withColumn(
            "lot", F.pmod(F.xxhash64("text"), F.lit(size * _OVERSAMPLING_FACTOR))
        )
    )
    candidate_buckets = (
        bucketed_df.groupBy("predicted_label", "lot")
        .agg(F.min("confidence").alias("lowest"))
        .withColumn(
            "rank",
            F.rank().over(Window.partitionBy("predicted_label").orderBy("lowest")),
        )
        .filter(F.col("rank") <= size)
    )
    candidate_texts = (
        bucketed_df.join(
            prepare_lookup(candidate_buckets), ["predicted_label", "lot"], "left_semi"
        )
        .groupBy("predicted_label", "text")
        .agg(
            F.min("confidence").alias("min_confidence"),
            F.count("*").alias("predictions"),
        )
    )
    order = [F.col("min_confidence"), F.col("predictions").desc(), F.col("text")]
    return top_n_per_group(candidate_texts, ["predicted_label"], order, size).select(
        "predicted_label", "place", "text", "min_confidence", "predictions"
    )


def sample_per_label(log: DataFrame, size: int = 200, seed: int = 0) -> DataFrame:
    """Draw a uniform sample stratified by label, with a `weight` that scales it to the full log.

    Selects the rows with the lowest ID hashes, so the sample is deterministic across reruns and
    task retries. A histogram of the hashes by order of magnitude determines the cutoff, leaving
    about twice `size` rows per label to sort.
    """
    hashed_df = (
        log.filter(F.col("predicted_label").isNotNull())
        .withColumn(
            "ticket", F.shiftrightunsigned(F.xxhash64(F.lit(seed), "prediction_id"), 1)
        )
        .withColumn("magnitude", F.floor(F.log2(F.col("ticket") + 1.0)))
    )
    running_count = F.sum("count").over(
        Window.partitionBy("predicted_label").orderBy("magnitude")
    )
    label_count = window_sum("count", "predicted_label")
    candidate_bins = (
        hashed_df.groupBy("predicted_label", "magnitude")
        .count()
        .withColumn("weight", label_count / F.least(label_count, F.lit(size)))
        .withColumn("lower", running_count - F.col("count"))
        .filter(F.col("lower") < size)
    )
    by_hash = Window.partitionBy("predicted_label").orderBy("ticket", "prediction_id")
    return (
        hashed_df.join(prepare_lookup(candidate_bins), ["predicted_label", "magnitude"])
        .withColumn("draw", F.row_number().over(by_hash))
        .filter(F.col("draw") <= size)
        .select(*log.columns, "weight")
    )
