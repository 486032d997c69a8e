"""Audit the prediction log against the hand-labelled corpus."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talante.cluster import fits_broadcast, materialize
from talante.functions.periods import utc_week
from talante.operators.counts import training_rows
from talante.operators.ranking import window_sum
from talante.operators.vocabulary import count_examples_per_label


def agreement_by_week(log: DataFrame, corpus: DataFrame) -> DataFrame:
    """Compute weekly agreement between logged predictions and each text's most common hand label.

    If the hand labels are small enough to broadcast, no logged text is shuffled. Otherwise the log
    is pre-aggregated, so that a frequently repeated text has few rows on either side of the join.
    """
    hand_labels = materialize(
        training_rows(corpus)
        .groupBy("text")
        .agg(F.mode("label", deterministic=True).alias("hand_label"))
    )
    week = utc_week(F.col("scored_at")).alias("week_start")
    if fits_broadcast(hand_labels):
        hand_labels = F.broadcast(hand_labels)
        predictions = log.select(
            "text", week, "predicted_label", F.lit(1).alias("count")
        )
    else:
        predictions = log.groupBy("text", week, "predicted_label").count()

    def sum_counts_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    return (
        predictions.join(hand_labels, "text", "left")
        .groupBy("week_start")
        .agg(
            F.sum("count").alias("predictions"),
            sum_counts_if(F.col("hand_label").isNotNull()).alias("matched"),
            sum_counts_if(F.col("hand_label") == F.col("predicted_label")).alias(
                "agreed"
            ),
        )
        .withColumn("agreement", F.try_divide("agreed", "matched"))
    )


def drift_by_week(log: DataFrame, corpus: DataFrame) -> DataFrame:
    """Measure the weekly drift of the predicted label distribution from the corpus distribution.

    `total_variation` and `js_divergence` (Jensen-Shannon, in bits) both range from 0 to 1.
    """
    label_counts = count_examples_per_label(corpus)
    corpus_size = label_counts.agg(F.sum("examples")).scalar()
    distributions = (
        log.filter(
            F.col("predicted_label").isNotNull() & F.col("scored_at").isNotNull()
        )
        .groupBy(
            utc_week(F.col("scored_at")).alias("week_start"),
            F.col("predicted_label").alias("label"),
        )
        .count()
        .join(label_counts, "label", "left")
        .withColumns(
            {
                "seen": F.col("count") / window_sum("count", "week_start"),
                "expected": F.coalesce(F.col("examples") / corpus_size, F.lit(0.0)),
                "corpus_size": corpus_size,
            }
        )
    )
    observed = F.col("seen")
    expected = F.col("expected")

    def kl_term(share: Column) -> Column:
        return F.when(
            share > 0, share * F.log2(2 * share / (observed + expected))
        ).otherwise(0.0)

    # A corpus label not predicted in a week has no row, but adds half its share to both metrics.
    present_share = F.coalesce(F.sum("examples"), F.lit(0)) / F.max("corpus_size")
    missing_share = F.coalesce(1 - present_share, F.lit(0.0))
    divergence = (F.sum(kl_term(observed) + kl_term(expected)) + missing_share) / 2
    return distributions.groupBy("week_start").agg(
        F.sum("count").alias("predictions"),
        _clip_to_unit_interval(
            (F.sum(F.abs(observed - expected)) + missing_share) / 2
        ).alias("total_variation"),
        _clip_to_unit_interval(divergence).alias("js_divergence"),
    )


def _clip_to_unit_interval(metric: Column) -> Column:
    return F.greatest(F.lit(0.0), F.least(F.lit(1.0), metric))
