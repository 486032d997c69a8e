"""Tests for detecting injected replays and preserving legitimate rows during a purge."""

import random
from collections import Counter
from datetime import UTC, datetime, timedelta

import pytest

from talante import cluster
from talante.cluster import create_small_df
from talante.jobs.purging import purge_replays
from talante.operators import replays
from talante.sources.prediction_log import RECORD_SCHEMA, PredictionLog
from talante.sources.tables import TableCatalog
from tests.comparing import assert_rows, assert_scalable_plan, collect_rows, run_sql

START = datetime(2026, 1, 5, tzinfo=UTC)


def make_log(spark, tmp_path, records):
    """Build a log from (id, text, offset_ms, origin) tuples with a fixed label and confidence."""
    rows = [
        (
            row_id,
            text,
            "neutral",
            0.5,
            START + timedelta(milliseconds=offset_ms),
            origin,
        )
        for row_id, text, offset_ms, origin in records
    ]
    log = PredictionLog(spark, tmp_path / "log")
    log.append(create_small_df(spark, rows, f"{RECORD_SCHEMA}, origin string"))
    return log


def batch(id_prefix, offset_ms, texts, origin=None):
    return [
        (f"{id_prefix}-{i}", text, offset_ms, origin) for i, text in enumerate(texts)
    ]


def collect_ids(df):
    return {row_id for (row_id,) in collect_rows(df.select("prediction_id"))}


@pytest.fixture
def traffic():
    """One minute of traffic at 500 rows/s: 10% a canned response, 20% common phrases."""
    rng = random.Random(1)

    def sample_text(ms):
        candidates = ["stock", f"phrase {rng.randrange(200)}", f"comment {ms}"]
        return rng.choices(candidates, [1, 2, 7])[0]

    return [(f"honest-{ms}", sample_text(ms), ms, None) for ms in range(0, 60_000, 2)]


def test_purge_quarantines_only_replays_under_heavy_traffic(spark, tmp_path, traffic):
    originals, duplicates = [], []
    for batch_id in range(20):
        texts = [f"rare {batch_id}.{i}" for i in range(4)] + [
            "stock",
            "stock",
            "phrase 7",
        ]
        originals += batch(f"first-{batch_id}", 1000 * batch_id + 999, texts)
        duplicates += batch(f"again-{batch_id}", 30_000 + 1357 * batch_id, texts)
    log = make_log(spark, tmp_path, traffic + originals + duplicates)

    purge_replays(log, f"{tmp_path}/removed")
    assert collect_ids(spark.read.parquet(f"{tmp_path}/removed")) == {
        row[0] for row in duplicates
    }
    assert collect_ids(log.read()) == {row[0] for row in traffic + originals}


def test_purges_replays_with_at_most_one_rare_row(spark, tmp_path, traffic):
    phrases = [f"phrase {i}" for i in range(40)]

    def make_batches(prefix, start_ms, drift):
        slow_batches = [phrases[20:25], ["stock"], ["stock"], phrases[25:30]]
        rows = batch(f"{prefix}-none", start_ms, phrases[:10])
        rows += batch(f"{prefix}-one", start_ms + 3000, ["rare", *phrases[10:20]])
        for i, texts in enumerate(slow_batches):
            rows += batch(f"{prefix}-slow-{i}", start_ms + 5996 + 2 * i, texts)
        for i, text in enumerate(phrases[30:]):
            rows += batch(
                f"{prefix}-uneven-{i}", start_ms + 9000 + i + drift * i // 3, [text]
            )
        return rows

    originals = make_batches("first", 5001, 0)
    duplicates = make_batches("again", 35_001, 1)
    log = make_log(spark, tmp_path, traffic + originals + duplicates)

    purge_replays(log, f"{tmp_path}/removed")
    assert collect_ids(spark.read.parquet(f"{tmp_path}/removed")) == {
        row[0] for row in duplicates
    }
    assert collect_ids(log.read()) == {row[0] for row in traffic + originals}


def test_repeated_burst_of_common_texts_is_graded_likely_across_hour_boundary(
    spark, tmp_path
):
    hour_ms, answers = 3_600_000, ["yes", "no"]
    records = [
        (f"other-{i}", answers[i % 2], hour_ms + 1000 * i, None) for i in range(1, 50)
    ]
    records += batch("a", hour_ms - 1, ["yes"]) + batch("b", hour_ms, ["no"])
    records += batch("again", hour_ms + 60_000, answers)

    audit_df = replays.build_replay_audit(
        make_log(spark, tmp_path, records).read()
    ).dropna(subset="grade")
    assert_rows(audit_df.select("grade", "surplus"), [("likely", 2)])


def test_ambiguous_duplicates_are_reported_but_not_purged(spark, tmp_path):
    minute_ms = 60_000
    rare_texts = [f"rare {i}" for i in range(8)]
    records = [
        (f"other-{i}", f"comment {i}", i * minute_ms + 7, None) for i in range(1, 200)
    ]
    records += batch("a", 100, ["stock"] * 2) + batch(
        "b", 25 * minute_ms, ["stock"] * 2
    )
    records += batch("asked", 2000, ["retry"]) + batch("retried", 5000, ["retry"])
    records += batch("sent", 8000, rare_texts[:4]) + batch(
        "resent", 180 * minute_ms, rare_texts[:4]
    )
    records += batch("c", 9000, rare_texts[4:], "stream") + batch(
        "d", 9500, rare_texts[4:], "stream"
    )
    log = make_log(spark, tmp_path, records)

    audit_df = replays.build_replay_audit(log.read()).filter("scope <> 'label'")
    expected = [("undecided", 2), ("undecided", 1), ("undecided", 4), ("log", 0)]
    assert_rows(audit_df.select("scope", "surplus"), expected)
    purge_replays(log, f"{tmp_path}/removed")
    assert log.read().count() == len(records)


def test_detects_exact_and_partially_corrupted_replays_in_low_traffic_log(
    spark, data_root
):
    tables_dir = data_root / "sf0.1"
    audit_df = replays.build_replay_audit(TableCatalog(spark, tables_dir).log())
    assert_scalable_plan(audit_df)
    columns = ["first_written_at", "replayed_at", "surplus"]
    actual = set(collect_rows(audit_df.filter("scope = 'batch'").select(*columns)))
    sql = f"WITH\n-- include: replays\nSELECT {', '.join(columns)} FROM replays"
    assert actual > set(collect_rows(run_sql(sql, tables_dir)))

    sql = "WITH\n-- include: replays\nSELECT replayed_at, content FROM bursts"
    bursts = {
        ts: Counter(map(str, rows))
        for ts, rows in collect_rows(run_sql(sql, tables_dir))
    }
    assert all(
        (bursts[first_ts] & bursts[replay_ts]).total() == size
        for first_ts, replay_ts, size in actual
    )


def test_common_rows_in_legitimate_batches_do_not_explode_pair_count(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(2)
    records = []
    pair_counts = []
    for batch_id in range(300):
        texts = [
            "yes",
            "no",
            "thanks",
            *[f"phrase {i}" for i in rng.sample(range(100), 5)],
        ]
        texts += [f"comment {batch_id}.{j}" for j in range(20)]
        records += batch(f"honest-{batch_id}", 10_000 * batch_id, texts)
    records += batch("again", 3_000_000, texts)
    original_runs = replays._runs

    def spy_runs(recurrences, pause_ms):
        pair_counts.append(recurrences.count())
        return original_runs(recurrences, pause_ms)

    monkeypatch.setattr(replays, "_runs", spy_runs)
    candidates_df = replays.find_replay_candidates(
        make_log(spark, tmp_path, records).read()
    )
    assert_rows(
        candidates_df.select("grade", "min_delay", "matched"), [("certain", 10_000, 28)]
    )
    assert pair_counts[0] < len(records) / 10


def test_fast_replay_matches_original_written_row_by_row(spark, tmp_path):
    records = [
        (f"other-{i}", f"comment {i}", i * 60_000 + 7, None) for i in range(1, 200)
    ]
    for position in range(12):
        records += batch(f"first-{position}", 1000 + 3 * position, [f"rare {position}"])
        records += batch(f"again-{position}", 9000 + position, [f"rare {position}"])
    candidates_df = replays.find_replay_candidates(
        make_log(spark, tmp_path, records).read()
    )
    assert_rows(
        candidates_df.select("grade", "max_delay", "matched"), [("certain", 8000, 12)]
    )


def test_unique_rows_are_not_materialized(spark, tmp_path, monkeypatch):
    rare_texts = [f"rare {i}" for i in range(8)]
    materialized_dfs = []
    records = [(f"other-{ms}", f"comment {ms}", ms, None) for ms in range(5000)]
    records += batch("first", 1000, rare_texts) + batch("again", 4000, rare_texts)
    original_materialize = cluster.materialize

    def spy_materialize(df):
        materialized_dfs.append(original_materialize(df))
        return materialized_dfs[-1]

    for module in (cluster, replays):
        monkeypatch.setattr(module, "materialize", spy_materialize)
    audit_df = replays.build_replay_audit(
        make_log(spark, tmp_path, records).read()
    ).dropna(subset="grade")
    assert_rows(audit_df.select("grade", "surplus"), [("certain", 8)])
    assert sum(df.count() for df in materialized_dfs) < len(records) / 10


@pytest.mark.parametrize("broadcast_bytes", [cluster.MAX_BROADCAST_BYTES, -1])
def test_replay_matching_and_concurrent_row_counts_span_midnight(
    spark, tmp_path, monkeypatch, broadcast_bytes
):
    day_ms = 86_400_000
    records = [
        (f"other-{ms}", f"comment {ms}", day_ms + ms, None) for ms in range(-20, 20)
    ]
    for i in range(8):
        records += batch(f"across-{i}", day_ms - 4 + i, [f"rare {i}"])
        records += batch(f"again-{i}", day_ms + 9000 + i, [f"rare {i}"])
    late_texts = [f"late {i}" for i in range(4)]
    records += batch("before", 2 * day_ms - 500, [*late_texts, "one"])
    records += batch("after", 2 * day_ms + 500, [*late_texts, "another"])

    monkeypatch.setattr(cluster, "MAX_BROADCAST_BYTES", broadcast_bytes)
    candidates_df = replays.find_replay_candidates(
        make_log(spark, tmp_path, records).read()
    )
    expected = [("certain", 9004, 8, 8, 20), ("certain", 1000, 4, 5, 5)]
    assert_rows(
        candidates_df.select("grade", "min_delay", "matched", "crowd", "first_crowd"),
        expected,
    )
