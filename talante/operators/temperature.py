"""Temperature scaling (Guo et al., 2017) to calibrate an overconfident model's probabilities.

Naive Bayes treats the words of a text as independent, so its posteriors are too extreme. Dividing
all log scores by a single temperature softens them without changing the predicted labels.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talante.cluster import cached
from talante.functions import vectors
from talante.operators.classifier import Model
from talante.operators.evaluation import filter_known_labels

_INITIAL_GRID_SIZE = 7
_MAX_STEPS = 60
_TOLERANCE = 1e-10


@dataclass(frozen=True)
class Calibration:
    """Fitted temperature and mean log loss before and after scaling; None if there are no texts."""

    texts: int
    temperature: float | None = None
    log_loss_before: float | None = None
    log_loss_after: float | None = None


class _LossPoint(NamedTuple):
    """Mean log loss and its first and second derivatives at a `sharpness` (inverse temperature)."""

    sharpness: float
    texts: int
    loss: float
    slope: float
    curvature: float


def fit_temperature(
    model: Model,
    texts: DataFrame,
    min_temperature: float = 0.1,
    max_temperature: float = 100.0,
) -> Calibration:
    """Find the temperature within the given bounds that minimises log loss on labelled texts.

    The loss is convex in the inverse temperature. One pass over a coarse grid brackets the minimum,
    and a few Newton steps, each taking one pass, converge to it.
    """
    log_scores = F.col("log_scores")
    true_index = (
        F.array_position(F.lit(list(model.labels)), F.col("label")).cast("int") - 1
    )
    indices = {"own": true_index} | {f"gap_{i}": i for i in range(len(model.labels))}
    logits_df = model.with_log_scores(
        model.featurizer.with_tf(filter_known_labels(model, texts))
    ).select(
        *[
            (log_scores[i] - F.array_max(log_scores)).alias(name)
            for name, i in indices.items()
        ]
    )
    with cached(logits_df):
        grid = np.geomspace(
            1 / max_temperature, 1 / min_temperature, _INITIAL_GRID_SIZE
        ).tolist()
        points = _evaluate_log_loss(logits_df, sorted({1.0, *grid}))
        if not points:
            return Calibration(texts=0)
        best = _minimise_log_loss(logits_df, [points[sharpness] for sharpness in grid])
    return Calibration(best.texts, 1 / best.sharpness, points[1.0].loss, best.loss)


def _minimise_log_loss(logits_df: DataFrame, grid: Sequence[_LossPoint]) -> _LossPoint:
    if grid[-1].slope <= 0:
        return grid[-1]
    if grid[0].slope >= 0:
        return grid[0]
    high = next(point for point in grid if point.slope >= 0)
    point = low = grid[grid.index(high) - 1]
    for _ in range(_MAX_STEPS):
        step = -point.slope / point.curvature if point.curvature > 0 else np.inf
        if (
            min(abs(step), high.sharpness - low.sharpness)
            <= _TOLERANCE * point.sharpness
        ):
            break
        candidate = point.sharpness + step
        if not low.sharpness < candidate < high.sharpness:
            candidate = (low.sharpness + high.sharpness) / 2
        (point,) = _evaluate_log_loss(logits_df, [candidate]).values()
        low, high = (point, high) if point.slope < 0 else (low, point)
    return point


def _evaluate_log_loss(
    logits_df: DataFrame, inverse_temperatures: Sequence[float]
) -> dict[float, _LossPoint]:
    """Compute the log loss and its derivatives at each inverse temperature in a single pass.

    `logits_df` holds log scores minus the row maximum: first for the true label (`own`), then for
    each label.
    """
    sharpness = F.col("sharpness")
    true_logit = F.col("own")
    normaliser = F.col("mass")
    logits = [F.col(name) for name in logits_df.columns[1:]]
    weights = [F.exp(sharpness * logit) for logit in logits]
    weighted_logits = [weight * logit for weight, logit in zip(weights, logits)]
    weighted_squares = [
        weighted * logit for weighted, logit in zip(weighted_logits, logits)
    ]
    summands = {"mass": weights, "first": weighted_logits, "second": weighted_squares}
    mean = F.col("first") / normaliser
    second_moment = F.col("second") / normaliser
    loss_df = (
        logits_df.withColumn(
            "sharpness",
            F.explode(vectors.array_literal(np.array(inverse_temperatures))),
        )
        .withColumns(
            {name: vectors.sum_columns(cols) for name, cols in summands.items()}
        )
        .groupBy("sharpness")
        .agg(
            F.count("*"),
            F.avg(F.log(normaliser) - sharpness * true_logit),
            F.avg(mean - true_logit),
            F.avg(second_moment - mean * mean),
        )
    )
    return {row.sharpness: _LossPoint(*row) for row in loss_df.collect()}
