"""Estimate label prevalence in unlabelled texts (Saerens, Latinne and Decaestecker, 2002).

Counts of predicted labels are biased towards the training distribution. Iteratively reweighting
the posteriors by the estimated label distribution corrects that bias.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talante.cluster import MAX_CELLS, cached, collect_small
from talante.functions import scores, vectors
from talante.operators.classifier import Model

_MIN_SHARE = 1e-12


def estimate_label_shares(
    model: Model, texts: DataFrame, period_col: str, iterations: int = 20
) -> DataFrame:
    """Return `estimated_share` and `predicted_share` for each period and `label`.

    Texts are scored once. Each iteration is one pass over the cached posteriors for all periods
    together, and collects only one share per period and label to the driver.
    """
    spark = texts.sparkSession
    label_indices = range(len(model.labels))
    periods = collect_small(
        texts.select(period_col).distinct(), "periods", MAX_CELLS // len(label_indices)
    )
    period_lookup = periods.append_column(
        "number", [np.arange(periods.num_rows, dtype=np.int32)]
    )
    period_lookup = spark.createDataFrame(
        period_lookup.rename_columns(["_period", "number"])
    )
    indexed = texts.join(
        F.broadcast(period_lookup), F.col(period_col).eqNullSafe(F.col("_period"))
    )
    log_scores = F.col("log_scores")
    scored = (
        model.with_log_scores(model.featurizer.with_tf(indexed))
        .withColumns(
            {"best": scores.argmax(log_scores), "all": scores.posteriors(log_scores)}
        )
        .select(
            "number",
            "best",
            *[F.col("all")[i].alias(f"posterior_{i}") for i in label_indices],
        )
    )
    priors = np.exp(model.log_priors)
    shares = np.tile(priors, (periods.num_rows, 1))
    weighted_posteriors = [
        F.col(f"posterior_{i}") * F.col("ratios")[i] for i in label_indices
    ]
    normalizer = vectors.sum_columns(weighted_posteriors)
    adjusted_shares = [
        F.avg(posterior / F.col("mass")) for posterior in weighted_posteriors
    ]
    with cached(scored):
        predicted = _aggregate_by_period(
            scored, [F.avg((F.col("best") == i).cast("int")) for i in label_indices]
        )
        for _ in range(iterations):
            # With plain indexing, Spark would copy the matrix into every expression that uses it.
            ratios = F.element_at(
                vectors.array_literal(shares / priors), F.col("number") + 1
            )
            reweighted = scored.withColumn("ratios", ratios).withColumn(
                "mass", normalizer
            )
            shares = _aggregate_by_period(reweighted, adjusted_shares)

    period_index, label_index = np.indices(shares.shape).reshape(2, -1)
    columns = {
        period_col: periods[period_col].take(period_index),
        "label": pa.array(model.labels).take(label_index),
        "estimated_share": np.where(shares < _MIN_SHARE, 0.0, shares).ravel(),
        "predicted_share": predicted.ravel(),
    }
    return spark.createDataFrame(pa.table(columns))


def _aggregate_by_period(df: DataFrame, aggregates: list[Column]) -> np.ndarray:
    """Collect a matrix with one row per period `number` and one column per aggregate."""
    rows = sorted(df.groupBy("number").agg(*aggregates).collect())
    return np.array([row[1:] for row in rows]).reshape(len(rows), len(aggregates))
