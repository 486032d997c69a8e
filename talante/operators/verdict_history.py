"""Changes in each text's predicted label over time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Skew is detected by sampling. A missed text only affects performance: both code paths are exact.
_SAMPLE_FRACTION = 0.01
_MAX_SKEWED_TEXTS = 100_000


def summarize_label_changes(log_df: DataFrame, crowded_from: int = 20_000) -> DataFrame:
    """Return label counts, change counts and first and last labels for texts scored repeatedly.

    A non-skewed text is sorted in a single window partition. A skewed text (an estimated
    `crowded_from` rows or more, such as a canned reply) is range-partitioned. Each range is
    aggregated in its own task, and the partial aggregates are then merged in order.
    """
    label = F.col("predicted_label")
    segments_df = log_df.dropna(subset=["text", "predicted_label", "scored_at"]).select(
        "text",
        "scored_at",
        "prediction_id",
        F.lit(1).alias("predictions"),
        F.lit(0).alias("label_changes"),
        label.alias("first_label"),
        label.alias("last_label"),
        F.array(label).alias("labels"),
    )
    skewed_keys_df = _find_skewed_texts(segments_df, crowded_from)
    if skewed_keys_df is not None:
        join_condition = F.xxhash64("text") == F.col("text_hash")
        skewed_df = (
            segments_df.join(skewed_keys_df, join_condition, "left_semi")
            .repartitionByRange("text", "scored_at", "prediction_id")
            .withColumn("range", F.spark_partition_id())
        )
        non_skewed_df = segments_df.join(skewed_keys_df, join_condition, "left_anti")
        partial_aggs_df = _merge_segments(
            _with_adjacent_labels(skewed_df, "range"), "range"
        ).drop("range")
        segments_df = non_skewed_df.unionByName(partial_aggs_df)
    is_repeated = F.coalesce("before", "after").isNotNull() | (F.col("predictions") > 1)
    return _merge_segments(
        _with_adjacent_labels(segments_df).filter(is_repeated)
    ).select(
        "text",
        "predictions",
        F.size("labels").cast("long").alias("distinct_labels"),
        "label_changes",
        "first_label",
        "last_label",
    )


def _find_skewed_texts(df: DataFrame, crowded_from: int) -> DataFrame | None:
    """Return the `text_hash` of skewed texts with a broadcast hint, or None if there are none."""
    hashes = (
        df.sample(_SAMPLE_FRACTION, seed=0)
        .groupBy(F.xxhash64("text").alias("text_hash"))
        .count()
        .filter(F.col("count") >= crowded_from * _SAMPLE_FRACTION)
        .orderBy(F.col("count").desc())
        .limit(_MAX_SKEWED_TEXTS)
        .select("text_hash")
        .toArrow()
    )
    return (
        F.broadcast(df.sparkSession.createDataFrame(hashes))
        if hashes.num_rows
        else None
    )


def _with_adjacent_labels(segments_df: DataFrame, *partition_cols: str) -> DataFrame:
    """Add the labels immediately `before` and `after` each segment of a text's history."""
    window = Window.partitionBy("text", *partition_cols).orderBy(
        "scored_at", "prediction_id"
    )
    return segments_df.withColumns(
        {
            "before": F.lag("last_label").over(window),
            "after": F.lead("first_label").over(window),
        }
    )


def _merge_segments(segments_df: DataFrame, *partition_cols: str) -> DataFrame:
    """Merge each text's consecutive segments, including single-row ones, into one segment."""
    is_first = F.col("before").isNull()
    is_last = F.col("after").isNull()
    label_changed = F.col("before") != F.col("first_label")
    return segments_df.groupBy("text", *partition_cols).agg(
        *[
            F.max(F.when(is_first, F.col(name))).alias(name)
            for name in ("scored_at", "prediction_id", "first_label")
        ],
        F.max(F.when(is_last, F.col("last_label"))).alias("last_label"),
        F.sum("predictions").alias("predictions"),
        (F.sum("label_changes") + F.count_if(label_changed)).alias("label_changes"),
        F.array_distinct(F.flatten(F.collect_set("labels"))).alias("labels"),
    )
