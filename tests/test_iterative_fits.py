"""Tests for iterative algorithms, using dense NumPy references or expected result properties."""

import random
from collections import Counter
from datetime import UTC, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from talante.cluster import create_small_df
from talante.operators import clustering, holdout, temperature, topics
from talante.operators.classifier import fit
from talante.operators.features import Featurizer
from talante.plans.evaluation import queries as evaluation
from talante.plans.language.queries import complaint_clusters, complaint_topics
from talante.plans.scoring.queries import logistic_challenger
from talante.plans.training.queries import semi_supervised_training
from tests import brute_force
from tests.comparing import assert_rows, collect_rows

EXAMPLES_SCHEMA = "text string, label string"


@pytest.fixture
def dense(data_dir):
    return brute_force.DenseModel(data_dir)


@pytest.fixture
def incoming(data_dir):
    return brute_force.table(data_dir, "incoming_texts")


def test_self_training_matches_numpy_reference(spark, data_dir, dense, incoming):
    labelled = [row for row in incoming if row["label"] in dense.labels]
    unlabelled_features = dense.features(
        row for row in incoming if row["label"] is None
    )
    expected = []
    for iteration in range(6):
        posteriors = dense.posteriors(dense.features(labelled))
        num_correct = int((posteriors.argmax(axis=1) == dense.indexes(labelled)).sum())
        expected.append(
            (iteration, len(labelled), num_correct, posteriors.max(axis=1).mean())
        )
        dense.fit(
            np.vstack([dense.examples, unlabelled_features]),
            np.vstack([dense.memberships, 0.1 * dense.posteriors(unlabelled_features)]),
        )
    assert_rows(semi_supervised_training(spark, str(data_dir)), expected)


def test_prevalence_matches_numpy_reference(spark, data_dir, dense, incoming):
    days = [row["arrived_at"].date() for row in incoming]
    weeks = np.array([day - timedelta(day.weekday()) for day in days])
    all_posteriors = dense.posteriors(dense.features(incoming))
    expected = []
    for week in set(weeks):
        posteriors = all_posteriors[weeks == week]
        prevalence = dense.priors
        for _ in range(20):
            weighted = posteriors * prevalence / dense.priors
            prevalence = (weighted / weighted.sum(axis=1, keepdims=True)).mean(axis=0)
        for i, label in enumerate(dense.labels):
            expected.append(
                (week, label, prevalence[i], (posteriors.argmax(axis=1) == i).mean())
            )
    assert_rows(evaluation.estimate_prevalence(spark, str(data_dir)), expected)


def test_temperature_minimizes_log_loss(spark, data_dir, dense, incoming):
    labelled = [row for row in incoming if row["label"] in dense.labels]
    log_scores = dense.log_scores(dense.features(labelled))
    targets = dense.indexes(labelled)

    def log_loss(t):
        return -brute_force.log_softmax(log_scores / t)[
            range(len(targets)), targets
        ].mean()

    actual = evaluation.calibrate_confidence(spark, str(data_dir)).first()
    best_t = actual.temperature
    assert_rows(
        [tuple(actual)], [(len(labelled), best_t, log_loss(1), log_loss(best_t))]
    )
    candidates = [best_t * 0.9999, best_t * 1.0001, *np.geomspace(0.1, 100, 50)]
    assert 0.1 <= best_t <= 100
    assert all(
        log_loss(best_t) < log_loss(t)
        for t in candidates
        if 0.1 <= t <= 100 and t != best_t
    )


@pytest.mark.parametrize(("hand_label", "best"), [("pos", 0.1), ("neg", 100)])
def test_temperature_stops_at_search_bounds(spark, hand_label, best):
    model = fit(
        create_small_df(spark, [("good", "pos"), ("bad", "neg")], EXAMPLES_SCHEMA)
    )
    labelled_df = create_small_df(spark, [("good", hand_label)], EXAMPLES_SCHEMA)
    assert temperature.fit_temperature(model, labelled_df).temperature == pytest.approx(
        best
    )


def test_logistic_regression_beats_majority_class_baseline(
    spark, data_dir, dense, incoming
):
    scored = logistic_challenger(spark, str(data_dir)).collect()
    assert {(row.message_id, row.label) for row in scored} == {
        (row["message_id"], row["label"]) for row in incoming
    }
    assert all(1 / len(dense.labels) <= row.confidence <= 1 for row in scored)
    labelled = [row for row in scored if row.label in dense.labels]
    accuracy = np.mean([row.predicted_label == row.label for row in labelled])
    assert accuracy > np.mean([row.label == dense.labels[0] for row in labelled]) + 0.2


@pytest.mark.parametrize("labels", ["a", "ab"])
def test_label_missing_from_training_folds_is_never_predicted(spark, labels):
    corpus_df = create_small_df(
        spark, [("same", label) for label in labels], EXAMPLES_SCHEMA
    )
    folds_df = holdout.cross_validate(corpus_df, Featurizer(()), F.col("label"))
    assert_rows(
        folds_df.select("fold", "texts", "correct"), [(label, 1, 0) for label in labels]
    )


def test_clustering_converges_and_reports_exact_distances(spark, data_dir):
    log = brute_force.table(data_dir, "prediction_log")
    complaints = [row for row in log if row["predicted_label"] == "negativo"]
    texts = [row["text"] for row in complaints]
    counts = brute_force.term_counts(texts, brute_force.read_stop_words(data_dir))
    points = counts * brute_force.compute_idf(counts)
    norms = np.linalg.norm(points, axis=1)
    ids = [row["prediction_id"] for row, norm in zip(complaints, norms) if norm]
    points = points[norms > 0] / norms[norms > 0, np.newaxis]

    actual = {
        row[0]: row[1:]
        for row in collect_rows(complaint_clusters(spark, str(data_dir)))
    }
    assert set(actual) == set(ids)
    cluster_ids, distances = map(
        np.array, zip(*[actual[prediction_id] for prediction_id in ids])
    )
    assert set(cluster_ids) == set(range(8))
    centroids = [
        points[cluster_ids == cluster_id].mean(axis=0) for cluster_id in range(8)
    ]
    all_distances = np.stack(
        [((points - c) ** 2).sum(axis=1) for c in centroids], axis=1
    )
    np.testing.assert_allclose(
        distances, all_distances[range(len(ids)), cluster_ids], atol=1e-9
    )
    assert (distances <= all_distances.min(axis=1) + 1e-9).mean() >= 0.95


def test_few_distinct_vectors_get_separate_clusters(spark):
    groups = [["malo roto", "roto malo " * 3], ["lento"] * 50, ["sucio", "SUCIO sucio"]]
    rows = [(i, f"siempre {text}") for i, texts in enumerate(groups) for text in texts]
    texts_df = create_small_df(spark, [*rows, (9, "siempre")], "id int, text string")
    actual = clustering.cluster(texts_df, Featurizer(()), "id").collect()
    assert len(actual) == len(rows)
    assert (
        len({row[:2] for row in actual}) == len({row.cluster_id for row in actual}) == 3
    )
    assert max(row.squared_distance for row in actual) < 1e-12


def test_recovers_synthetic_topics_and_weekly_weights(spark):
    rng = random.Random(1)
    monday = datetime(2026, 1, 5, tzinfo=UTC)
    keywords = [
        ["factura", "cobro", "recibo", "tarifa"],
        ["paquete", "caja", "entrega", "bulto"],
    ]
    topic_week_pairs = [(0, 0)] * 90 + [(1, 0)] * 30 + [(1, 1)] * 80
    rows = [
        (
            " ".join(["mal", *rng.sample(keywords[topic], 3)]),
            monday + timedelta(weeks=week),
        )
        for topic, week in topic_week_pairs
    ]
    log_df = create_small_df(
        spark, [*rows, (None, monday)], "text string, scored_at timestamp"
    )
    actual = topics.topics_by_week(
        log_df, Featurizer(()), topics=2, keywords=4
    ).collect()
    assert_rows(
        [
            (sorted(row.keywords.split(", ")), row.week_start.day, row.weight)
            for row in actual
        ],
        [
            (sorted(keywords[0]), 5, 0.75),
            (sorted(keywords[1]), 5, 0.25),
            (sorted(keywords[1]), 12, 1.0),
        ],
    )


def test_every_complaint_with_terms_is_assigned_a_topic(spark, data_dir):
    stop_words = brute_force.read_stop_words(data_dir)
    num_complaints = sum(
        row["predicted_label"] == "negativo"
        and bool(brute_force.terms(row["text"], stop_words))
        for row in brute_force.table(data_dir, "prediction_log")
    )
    actual = complaint_topics(spark, str(data_dir)).collect()
    weight_by_week = Counter()
    for row in actual:
        weight_by_week[row.week_start] += row.weight
    assert sum(row.comments for row in actual) == num_complaints
    assert list(weight_by_week.values()) == pytest.approx([1] * len(weight_by_week))
