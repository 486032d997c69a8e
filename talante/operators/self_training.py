"""Semi-supervised training on unlabelled texts by expectation-maximization (Nigam et al., 2000)."""

from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame

from talante.cluster import cached
from talante.operators.classifier import Model
from talante.operators.counts import TermCounts, expected_counts


def self_train(
    model: Model, unlabelled: DataFrame, iterations: int = 5, weight: float = 0.1
) -> list[Model]:
    """Return the initial `model`, followed by the model after each EM iteration.

    An unlabelled text counts towards every label with `weight` times its probability under the
    previous model. The corpus IDF stays fixed. Each iteration is one pass over cached features.
    """
    models = [model]
    with cached(model.featurizer.with_tf(unlabelled).select("tf")) as features:
        for _ in range(iterations):
            counts = model.counts + _compute_expected_counts(
                models[-1], features, weight
            )
            models.append(replace(model, counts=counts, version=None))
    return models


def _compute_expected_counts(
    model: Model, features: DataFrame, weight: float
) -> TermCounts:
    labels = model.labels
    num_features = model.counts.width
    class_counts, term_counts = expected_counts(
        model.with_log_scores(features), len(labels), num_features
    )
    zero_doc_freqs = np.zeros(num_features, dtype=np.int64)
    return TermCounts(
        labels, weight * class_counts, weight * term_counts, 0, zero_doc_freqs
    )
