"""Convert per-label log scores to predicted labels and probabilities.

Log scores are an `array<double>` in the model's label order, most frequent label first. The max
score is subtracted before exponentiating, so results stay finite for texts of any length.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from talante.functions.vectors import once

# Relative tolerance for ties: scores this close differ only by floating-point summation order.
_TIE_TOLERANCE = 1e-13


def argmax(log_scores: Column) -> Column:
    """Return the zero-based index of the max score, ignoring nulls. Ties go to the lowest index."""
    max_score = F.array_max(log_scores)
    is_max = once(
        max_score - F.abs(max_score) * _TIE_TOLERANCE,
        lambda threshold: F.transform(log_scores, lambda s: s >= threshold),
    )
    return (F.array_position(is_max, True) - 1).cast("int")


def label_at(index: Column, labels: Sequence[str]) -> Column:
    """Return the label at `index`, or null if there is none."""
    return F.get(F.lit(list(labels)).cast("array<string>"), index)


def confidence(log_scores: Column) -> Column:
    """Return the top label's probability, or 0.0 (the log's failure sentinel) without scores."""
    normalizer = once(
        F.array_max(log_scores), lambda max_score: _sum_exp(log_scores, max_score)
    )
    return F.coalesce(F.try_divide(F.lit(1.0), normalizer), F.lit(0.0))


def posteriors(log_scores: Column) -> Column:
    """Return the posterior probability of each label."""

    def softmax(max_score: Column) -> Column:
        return once(
            _sum_exp(log_scores, max_score),
            lambda normalizer: F.transform(
                log_scores, lambda score: F.exp(score - max_score) / normalizer
            ),
        )

    return once(F.array_max(log_scores), softmax)


def _sum_exp(log_scores: Column, max_score: Column) -> Column:
    """Sum `exp(score - max_score)` over all labels, skipping null scores."""
    return F.aggregate(
        log_scores,
        F.lit(0.0),
        lambda acc, score: F.coalesce(acc + F.exp(score - max_score), acc),
    )
