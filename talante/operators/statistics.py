"""Prediction totals and distributions. Each takes one scan, with map-side partial aggregation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talante.operators.ranking import window_sum

# The aggregate columns returned by `compute_subtotals`.
SUBTOTAL_COLUMNS = ("predictions", "confidence_sum", "confidences")

# Accuracy for `percentile_approx`: the relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000


def volume() -> list[Column]:
    """Return the `predictions` and `avg_confidence` aggregates. The average ignores nulls."""
    return [
        F.count("*").alias("predictions"),
        F.avg("confidence").alias("avg_confidence"),
    ]


def compute_subtotals(predictions: DataFrame, *group_cols: str | Column) -> DataFrame:
    """Compute per-group subtotals that `volume_from_subtotals` can roll up to a coarser grain."""
    return predictions.groupBy(*group_cols).agg(
        F.count("*").alias("predictions"),
        F.sum("confidence").alias("confidence_sum"),
        F.count("confidence").alias("confidences"),
    )


def volume_from_subtotals() -> list[Column]:
    """Return the same aggregates as `volume`, computed from the output of `compute_subtotals`."""
    return [
        F.sum("predictions").alias("predictions"),
        _mean_from_subtotals().alias("avg_confidence"),
    ]


def summarize_predictions(predictions: DataFrame) -> DataFrame:
    """Return one row with the `total` count, label `distribution` and `avg_confidence`."""
    return summarize_subtotals(compute_subtotals(predictions, "predicted_label"))


def summarize_subtotals(per_label: DataFrame) -> DataFrame:
    """Build the `summarize_predictions` result from per-label subtotals.

    An empty log gives 0, an empty map and 0.0.
    """
    label = F.col("predicted_label")
    entries = F.collect_list(F.when(label.isNotNull(), F.struct(label, "predictions")))
    return per_label.agg(
        F.coalesce(F.sum("predictions"), F.lit(0)).alias("total"),
        F.map_from_entries(F.sort_array(entries)).alias("distribution"),
        F.when(F.count("*") == 0, 0.0)
        .otherwise(_mean_from_subtotals())
        .alias("avg_confidence"),
    )


def compute_label_shares(predictions: DataFrame) -> DataFrame:
    """Return `predictions`, `share` of the total and `avg_confidence` per label, including null."""
    share = (F.col("predictions") / window_sum("predictions")).alias("share")
    per_label = predictions.groupBy("predicted_label").agg(*volume())
    return per_label.select("predicted_label", "predictions", share, "avg_confidence")


def compute_label_totals(predictions: DataFrame) -> DataFrame:
    """Return each label's count and mean confidence, with the `total` and `overall_confidence`."""
    overall_confidence = F.try_divide(
        window_sum("confidence_sum"), window_sum("confidences")
    )
    return compute_subtotals(predictions, "predicted_label").select(
        "predicted_label",
        "predictions",
        F.try_divide("confidence_sum", "confidences").alias("avg_confidence"),
        window_sum("predictions").alias("total"),
        overall_confidence.alias("overall_confidence"),
    )


def confidence_bin(num_bins: int) -> Column:
    """Assign confidence to one of `num_bins` equal-width bins over [0, 1], or null if outside."""
    confidence = F.col("confidence")
    bin_index = F.least(F.floor(confidence * num_bins), F.lit(num_bins - 1))
    return F.when(confidence.between(0, 1), bin_index.cast("int")).alias("bin")


def confidence_histogram(predictions: DataFrame, num_bins: int = 20) -> DataFrame:
    """Count `predictions` per label and confidence `bin`, with each bin's `share` of its label."""
    return (
        predictions.groupBy("predicted_label", confidence_bin(num_bins))
        .agg(F.count("*").alias("predictions"))
        .withColumn(
            "share", F.col("predictions") / window_sum("predictions", "predicted_label")
        )
    )


def confidence_quantiles(
    predictions: DataFrame, percentiles: Sequence[int] = (1, 5, 25, 50, 75, 95)
) -> DataFrame:
    """Return the approximate `confidence` percentile for each label and `pct`.

    Each result is an observed value, selected using mergeable quantile sketches.
    """
    fractions = [percentile / 100 for percentile in percentiles]
    return (
        predictions.filter(F.col("confidence").isNotNull())
        .groupBy("predicted_label")
        .agg(
            F.count("*").alias("predictions"),
            F.percentile_approx("confidence", fractions, _QUANTILE_ACCURACY).alias(
                "confidence"
            ),
        )
        .withColumn("pct", F.lit(list(percentiles)))
        .select(
            "predicted_label",
            "predictions",
            F.inline(F.arrays_zip("pct", "confidence")),
        )
        .select("predicted_label", "pct", "predictions", "confidence")
    )


def _mean_from_subtotals() -> Column:
    return F.try_divide(F.sum("confidence_sum"), F.sum("confidences"))
