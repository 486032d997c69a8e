"""Holdout evaluation: score each data split with a model that was not trained on it.

One aggregation yields the models for all folds or weeks, each built by summing the counts of other
splits. A second pass scores the texts row by row, so only aggregates are shuffled.
"""

from collections.abc import Callable, Iterator

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talante.cluster import MAX_CELLS, collect_small, materialize, run_concurrently
from talante.functions import scores
from talante.functions.periods import utc_week
from talante.operators.classifier import DEFAULT_SMOOTHING, Model
from talante.operators.counts import TermCounts, sum_by_bucket, training_rows
from talante.operators.evaluation import (
    filter_known_labels,
    accuracy_aggregates,
    is_correct,
)
from talante.operators.features import Featurizer

# Additional splits are processed in additional passes, so the number of splits is unlimited.
_PARTS_PER_PASS = 16
# The number of columns in a split's collected sums.
_CELLS_PER_SUM = 5

CountPooler = Callable[[TermCounts], TermCounts]


def cross_validate(
    corpus: DataFrame,
    featurizer: Featurizer,
    fold: Column,
    smoothing: float = DEFAULT_SMOOTHING,
) -> DataFrame:
    """Compute accuracy per `fold`, fitting the model, IDF and label set on the other folds."""
    features = featurizer.with_tf(training_rows(corpus)).select(
        fold.alias("part"), "label", "tf"
    )
    sums = materialize(sum_by_bucket(features, "part", "label"))
    agg_exprs = [F.sum(name).alias(name) for name in ("occurrences", "texts")]
    totals = collect_small(
        sums.groupBy("label", "bucket").agg(*agg_exprs), "labels and buckets"
    )
    all_counts = TermCounts.from_sums(totals, featurizer.width)
    batches = _iter_model_batches(
        sums, all_counts, lambda holdout: all_counts - holdout, smoothing
    )
    metrics_df = _aggregate_scores_by_part(
        features,
        batches,
        *accuracy_aggregates(),
        F.avg("confidence").alias("avg_confidence"),
    )
    return metrics_df.selectExpr(
        "part AS fold",
        "texts",
        "correct",
        "correct / texts AS accuracy",
        "avg_confidence",
    )


def backtest_by_week(model: Model, incoming_df: DataFrame) -> DataFrame:
    """Count correct predictions per week, with `model` frozen and updated on all earlier weeks."""
    features = model.score_features(
        model.featurizer.with_tf(filter_known_labels(model, incoming_df))
    ).select(
        utc_week(F.col("arrived_at")).alias("part"),
        "text",
        "label",
        "tf",
        is_correct().alias("hit"),
    )
    # Rows with a null text are evaluated but excluded from training.
    training_df = features.withColumn(
        "label", F.when(F.col("text").isNotNull(), F.col("label"))
    )
    cumulative_counts = model.counts

    def accumulate_counts(week_counts: TermCounts) -> TermCounts:
        nonlocal cumulative_counts
        previous_counts, cumulative_counts = (
            cumulative_counts,
            cumulative_counts + week_counts,
        )
        return previous_counts

    sums = materialize(sum_by_bucket(training_df, "part", "label"))
    metrics_df = _aggregate_scores_by_part(
        features,
        _iter_model_batches(sums, model.counts, accumulate_counts, model.smoothing),
        F.count("*").alias("texts"),
        F.count_if("hit").alias("frozen_correct"),
        F.count_if(is_correct()).alias("retrained_correct"),
    )
    return metrics_df.withColumnRenamed("part", "week_start")


def _iter_model_batches(
    sums: DataFrame, template: TermCounts, pool_counts: CountPooler, smoothing: float
) -> Iterator[dict]:
    """Yield batches of models in split order, each built from `pool_counts(holdout_counts)`."""
    parts = collect_small(sums.select("part").distinct().orderBy("part"), "parts")[
        0
    ].to_pylist()
    cells_per_part = (
        _CELLS_PER_SUM * max(len(template.labels), 1) * (template.width + 1)
    )
    batch_size = min(max(MAX_CELLS // cells_per_part, 1), _PARTS_PER_PASS)
    for start in range(0, len(parts), batch_size):
        batch_parts = parts[start : start + batch_size]
        models = {}
        batch_df = sums.withColumn("part", _part_index(batch_parts)).dropna()
        table = collect_small(batch_df, "pairs of label and bucket")
        for i, part in enumerate(batch_parts):
            holdout_counts = TermCounts.from_sums(
                table.filter(pc.field("part") == i), template.width
            )
            counts = pool_counts(holdout_counts)
            featurizer = Featurizer((), template.width)
            models[part] = (
                Model(featurizer, counts, smoothing) if counts.labels else None
            )
        yield models


def _aggregate_scores_by_part(
    features: DataFrame, batches: Iterator[dict], *agg_exprs: Column
) -> DataFrame:
    """Score each split with its holdout model and aggregate the results by `part`."""

    def aggregate_batch(models: dict) -> DataFrame:
        return _score(features, models).groupBy("part").agg(*agg_exprs)

    metrics_df = aggregate_batch({})
    for models in batches:
        metrics_df = metrics_df.union(materialize(aggregate_batch(models)))
    return metrics_df


def _score(features: DataFrame, models: dict) -> DataFrame:
    """Add `predicted_label` and `confidence` for the given splits. Runs only each row's model."""
    trained = {i: model for i, model in enumerate(models.values()) if model}
    run_concurrently(
        features.sparkSession, lambda model: model.mllib_model, trained.values()
    )
    df = features.withColumn("place", _part_index(list(models))).dropna(subset="place")
    log_scores = F.lit(None).cast("array<double>")
    labels = F.lit(None).cast("array<string>")
    for i, model in trained.items():
        in_part = F.col("place") == i
        df = model.with_log_scores(df, into=f"scores_{i}")
        log_scores = F.when(in_part, F.col(f"scores_{i}")).otherwise(log_scores)
        labels = F.when(in_part, F.lit(list(model.labels))).otherwise(labels)
    return df.withColumn("log_scores", log_scores).withColumns(
        {
            "predicted_label": F.get(labels, scores.argmax(F.col("log_scores"))),
            "confidence": scores.confidence(F.col("log_scores")),
        }
    )


def _part_index(parts: list) -> Column:
    """Return the index of a row's `part` in `parts`, or null if it is absent."""
    cases = [F.when(F.col("part").eqNullSafe(part), i) for i, part in enumerate(parts)]
    return F.coalesce(*cases, F.lit(None).cast("int"))
