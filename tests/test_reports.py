"""Tests for approximate, randomized and parameterized reports."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import UTC, datetime, timedelta

import pytest

from talante.cluster import create_small_df
from talante.operators import listing, replays, verdict_history
from talante.plans import plain_sql
from talante.plans.intake.queries import late_files
from talante.plans.language.queries import vocabulary_size
from talante.plans.reports import queries as reports
from talante.sources.prediction_log import RECORD_SCHEMA
from talante.sources.tables import TableCatalog
from tests import brute_force
from tests.comparing import (
    assert_matches_sql,
    assert_rows,
    get_physical_plan,
    collect_rows,
)


@pytest.fixture
def many_partitions(spark):
    """Disable AQE coalescing so small shuffles keep many partitions, as large ones would."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2)


def test_running_max_propagates_across_partitions(spark, data_dir, many_partitions):
    assert_matches_sql(
        late_files(spark, str(data_dir)), plain_sql.load_query_sql(late_files), data_dir
    )


@pytest.mark.parametrize(
    ("label", "matches"), [(None, 900), ("", 900), ("NEGATIVO", 0)]
)
def test_label_filter(spark, odd_dir, label, matches):
    assert reports.list_by_label(spark, str(odd_dir), label).count() == matches


@pytest.mark.parametrize("limit", [3, 1_000_000])
def test_latest_predictions_match_first_rows_of_listing(spark, odd_dir, limit):
    all_rows = collect_rows(
        reports.list_by_label(spark, str(odd_dir), "neutral").drop("total")
    )
    assert_rows(
        reports.latest_predictions(spark, str(odd_dir), limit, "neutral"),
        all_rows[:limit],
    )


def test_predicate_pushdown_and_column_pruning(spark, odd_dir):
    plan = get_physical_plan(reports.count_filtered(spark, str(odd_dir)))
    assert "EqualTo(predicted_label,negativo)" in plan
    assert "ReadSchema: struct<predicted_label:string>" in plan
    assert (
        get_physical_plan(reports.prediction_stats(spark, str(odd_dir))).count(
            "ReadSchema"
        )
        == 1
    )
    assert "TakeOrderedAndProject" in get_physical_plan(
        reports.latest_predictions(spark, str(odd_dir))
    )


def test_range_partitioning_skewed_texts_preserves_label_history(
    spark, data_dir, many_partitions
):
    history_df = verdict_history.summarize_label_changes(
        TableCatalog(spark, data_dir).log(), crowded_from=100
    )
    assert "rangepartitioning" in get_physical_plan(history_df)
    assert_matches_sql(
        history_df, plain_sql.load_query_sql(reports.repeated_text_verdicts), data_dir
    )


def test_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    confidences_by_label = defaultdict(list)
    for row in brute_force.table(data_dir, "prediction_log"):
        if row["confidence"] is not None:
            confidences_by_label[row["predicted_label"]].append(row["confidence"])
    actual = collect_rows(reports.confidence_quantiles(spark, str(data_dir)))
    assert len(actual) == 6 * len(confidences_by_label)
    for label, pct, count, value in actual:
        values = sorted(confidences_by_label[label])
        rank, tol = count * pct / 100, count * 0.005 + 1
        assert count == len(values) and value in values
        assert (
            bisect_left(values, value) + 1 - tol
            <= rank
            <= bisect_right(values, value) + tol
        )


def test_distinct_text_counts_are_within_five_percent(spark, data_dir):
    texts = defaultdict(list)
    for row in brute_force.table(data_dir, "prediction_log"):
        if row["text"] is not None and row["scored_at"]:
            day = row["scored_at"].date()
            for period in [
                ("day", day),
                ("week", day - timedelta(day.weekday())),
                ("all", None),
            ]:
                texts[period].append(row["text"])
    actual = {
        row[:2]: row[2:]
        for row in collect_rows(reports.distinct_texts(spark, str(data_dir)))
    }
    assert actual == {
        key: (len(values), approx_count(len(set(values))))
        for key, values in texts.items()
    }


def test_vocabulary_sizes_are_within_five_percent(spark, data_dir):
    stop_words = brute_force.read_stop_words(data_dir)
    text_counts = Counter()
    terms = defaultdict(list)
    for row in brute_force.table(data_dir, "labelled_texts"):
        if None not in (row["text"], row["label"]):
            for label in (row["label"], None):
                text_counts[label] += 1
                terms[label] += brute_force.terms(row["text"], stop_words)
    actual = {
        row[0]: row[1:] for row in collect_rows(vocabulary_size(spark, str(data_dir)))
    }
    assert actual == {
        label: (text_counts[label], len(words), approx_count(len(set(words))))
        for label, words in terms.items()
    }


def test_stratified_sample_is_uniform_weighted_and_deterministic(spark, data_dir):
    log_df = TableCatalog(spark, data_dir).log()
    sample = collect_rows(reports.review_sample(spark, str(data_dir)))
    log_rows = collect_rows(log_df)
    assert {row[2] for row in sample} == {row[2] for row in log_rows} - {None}
    for label in {row[2] for row in sample}:
        stratum = sorted(row for row in log_rows if row[2] == label)
        sample_weights = {row[:5]: row[5] for row in sample if row[2] == label}
        assert len(sample_weights) == min(200, len(stratum)) and set(
            sample_weights
        ) <= set(stratum)
        assert set(sample_weights.values()) == {len(stratum) / len(sample_weights)}
        if len(stratum) > 200:
            assert (
                60
                <= len(set(sample_weights) & set(stratum[: len(stratum) // 2]))
                <= 140
            )
    assert_rows(listing.sample_per_label(log_df.repartition(5)), sample)


def test_audit_distinguishes_replays_from_legitimate_repeats(spark):
    start = datetime(2025, 12, 31, 23, 59, 59, 999000, tzinfo=UTC)

    def make_batch(offset_seconds, *texts):
        """Generate two rows per millisecond. The batch at offset 0 spans midnight."""
        batch_start = start + timedelta(seconds=offset_seconds)
        step = timedelta(milliseconds=1)
        return [
            (
                text,
                "negativo" if text == "a" else "neutral",
                batch_start + i // 2 * step,
            )
            for i, text in enumerate(texts)
        ]

    legitimate = (
        make_batch(0, "a", None, "c")
        + make_batch(10, "stock")
        + make_batch(20, "stock")
    )
    legitimate += (
        make_batch(30, "a", None, "d")
        + make_batch(90_000, "a", None, "c")
        + [("late", None, None)]
    )
    replayed = make_batch(45.5, "c", "a", None) + make_batch(100, "a", None, "c")
    rows = [
        (f"{i:03d}", text, label, 0.9 if text == "a" else 0.3, scored_at)
        for i, (text, label, scored_at) in enumerate(legitimate + replayed)
    ]
    audit_df = replays.build_replay_audit(create_small_df(spark, rows, RECORD_SCHEMA))

    first_replay = start + timedelta(seconds=45.5)
    second_replay = start + timedelta(seconds=100)
    batches_df = audit_df.filter("scope = 'batch'").select(
        "first_written_at", "replayed_at", "surplus"
    )
    assert_rows(
        batches_df, [(start, first_replay, 3), (first_replay, second_replay, 3)]
    )
    undecided_df = audit_df.filter("scope = 'undecided'").select(
        "replayed_at", "surplus"
    )
    assert_rows(
        undecided_df,
        [(start + timedelta(seconds=s), n) for s, n in ((20, 1), (90_000, 3))],
    )
    impact_df = audit_df.filter("scope IN ('label', 'log')").select(
        "scope",
        "predicted_label",
        "predictions",
        "surplus",
        "inflation",
        "true_confidence",
    )
    assert_rows(
        impact_df,
        [
            ("log", None, 18, 6, 0.5, 0.45),
            ("label", "negativo", 5, 2, 2 / 3, 0.9),
            ("label", "neutral", 12, 4, 0.5, 0.3),
            ("label", None, 1, 0, 0.0, 0.3),
        ],
    )
