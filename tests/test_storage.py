"""Tests for the prediction log and other stores: idempotency, failures and concurrent writers."""

import shutil
from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F

from talante import cluster
from talante.cluster import create_small_df
from talante.jobs.dashboard import Dashboard
from talante.operators import listing
from talante.operators.statistics import summarize_predictions
from talante.sources import append_table
from talante.sources.folders import ConcurrentUpdateError, Folder
from talante.sources.keyed_table import KeyedTable
from talante.sources.prediction_log import (
    RECORD_SCHEMA,
    PredictionLog,
    with_id_and_timestamp,
)
from tests.comparing import assert_rows, get_physical_plan, collect_rows


def predictions(spark, *ids, day=1):
    scored_at = day and datetime(2026, 1, day, tzinfo=UTC)
    return create_small_df(
        spark,
        [(row_id, "same", "neutral", 0.5, scored_at) for row_id in ids],
        RECORD_SCHEMA,
    )


def concat_sorted_ids(df):
    return "".join(sorted(row.prediction_id for row in df.collect()))


@pytest.fixture
def log(spark, tmp_path):
    return PredictionLog(spark, tmp_path / "log")


def test_new_log_is_empty(log):
    assert log.records().count() == 0
    assert tuple(summarize_predictions(log.records()).first()) == (0, {}, 0.0)


def test_identical_texts_get_unique_ids_and_write_timestamps(spark, log):
    started_at = datetime.now(UTC)
    for _ in range(2):
        log.record(spark.range(500).select(F.lit("same").alias("text")), "test")
    ids, timestamps = zip(
        *collect_rows(log.read().select("prediction_id", "scored_at"))
    )
    assert len(set(ids)) == 1000
    assert started_at <= min(timestamps) < max(timestamps) <= datetime.now(UTC)


def test_accepts_custom_id_and_timestamp(spark):
    result_df = with_id_and_timestamp(
        spark.range(1), F.timestamp_seconds(F.lit(0)), F.lit("mine")
    )
    assert collect_rows(result_df) == [(0, "mine", datetime(1970, 1, 1, tzinfo=UTC))]


def test_named_append_is_idempotent_across_compaction(spark, log):
    assert log.append(predictions(spark, "a"), "batch-0")
    assert not log.append(predictions(spark, "b"), "batch-0")
    log.compact()
    assert not log.append(predictions(spark, "c"), "batch-0")
    assert concat_sorted_ids(log.read()) == "a"


@pytest.mark.parametrize("name", ["../up", ".hidden", "_hidden", "a=b"])
def test_append_rejects_names_that_hide_data_from_readers(spark, log, name):
    with pytest.raises(ValueError, match="name"):
        log.append(predictions(spark, "a"), name)


def test_failed_append_commits_no_rows(spark, log, tmp_path):
    failing_df = spark.range(8).select(
        F.when(F.col("id") == 7, F.raise_error("boom")).alias("text")
    )
    with pytest.raises(Exception, match="boom"):
        log.append(failing_df, "batch-0")
    assert log.read().count() == 0
    assert log.append(predictions(spark, "a"), "batch-0")


def test_read_snapshot_is_isolated_from_later_writes(spark, log):
    log.append(predictions(spark, "a"))
    snapshot_df = log.read()
    log.append(predictions(spark, "b"))
    log.compact()
    assert (concat_sorted_ids(snapshot_df), concat_sorted_ids(log.read())) == (
        "a",
        "ab",
    )


def test_compaction_writes_one_file_per_day_and_enables_partition_pruning(
    spark, log, tmp_path
):
    for row_id, day in zip("abcde", [1, 2, 1, None, 2]):
        log.append(predictions(spark, row_id, day=day))
    expected = collect_rows(log.read())
    log.compact()
    log.compact()
    assert_rows(log.read(), expected)
    assert len(list(tmp_path.glob("log/_bases/*/rows/scored_on=*/*.parquet"))) == 3
    assert len(log.superseded()) == 5
    day_df = log.read().filter(F.col("scored_on") == date(2026, 1, 2))
    assert concat_sorted_ids(day_df) == "be"
    assert "PartitionFilters: [isnotnull(scored_on" in get_physical_plan(day_df)


def test_compaction_is_incremental_until_max_layers_is_exceeded(
    spark, log, tmp_path, monkeypatch
):
    monkeypatch.setattr(append_table, "_MAX_LAYERS", 2)
    ids_per_layer = []
    for version, row_id in enumerate("abc", start=1):
        log.append(predictions(spark, row_id))
        log.compact()
        ids_per_layer.append(
            concat_sorted_ids(
                spark.read.parquet(f"{tmp_path}/log/_bases/{version:010d}/rows")
            )
        )
        for path in log.superseded():
            shutil.rmtree(path)
        assert concat_sorted_ids(log.read()) == "abc"[:version]
    assert ids_per_layer == ["a", "b", "abc"]


def test_last_batch_append_stays_idempotent_after_its_folder_is_deleted(
    spark, log, tmp_path
):
    names = [
        append_table.make_series_append_name("stream", batch_id) for batch_id in (9, 10)
    ]
    for name in [*names, "backfill", None]:
        log.append(predictions(spark, "a"), name)
        log.compact()
        for path in log.superseded():
            shutil.rmtree(path)
    assert not log.append(predictions(spark, "a"), names[1])
    assert not log.append(predictions(spark, "a"), "backfill")
    assert (
        names[0]
        not in Folder(spark, tmp_path / "log/_bases/0000000004").read_note()["absorbed"]
    )


def test_upsert_preserves_date_partitioning_of_compacted_log(spark, log, tmp_path):
    log.append(predictions(spark, "a", "b"))
    log.compact()
    log.upsert(predictions(spark, "b", day=2))
    path_prefix = f"{tmp_path}/log/_bases/0000000002/rows/scored_on=2026-01-0"
    assert [
        concat_sorted_ids(spark.read.parquet(f"{path_prefix}{day}")) for day in (1, 2)
    ] == ["a", "b"]


def test_compacts_log_with_only_null_timestamps(spark, log):
    log.append(predictions(spark, "a", day=None))
    log.compact()
    assert collect_rows(log.read().select("prediction_id", "scored_on")) == [
        ("a", None)
    ]


def test_rewrite_with_row_count_mismatch_is_not_committed(spark, log):
    log.append(predictions(spark, "a", "b"))
    with pytest.raises(RuntimeError, match="1 rows instead of 2"):
        log.rewrite(lambda df: df.limit(1), same_count=True)
    assert concat_sorted_ids(log.read()) == "ab"
    log.compact()
    assert concat_sorted_ids(log.read()) == "ab"


def test_rewrite_preserves_concurrent_append(spark, log):
    def append_during_rewrite(df):
        log.append(predictions(spark, "b"))
        return df

    log.append(predictions(spark, "a"))
    log.rewrite(append_during_rewrite, same_count=True)
    assert concat_sorted_ids(log.read()) == "ab"


def test_slower_concurrent_rewrite_fails(spark, log):
    def upsert_during_rewrite(df):
        log.upsert(predictions(spark, "b"))
        return df

    log.append(predictions(spark, "a"))
    with pytest.raises(ConcurrentUpdateError):
        log.rewrite(upsert_during_rewrite)
    assert concat_sorted_ids(log.read()) == "ab"


def test_publish_conflict_cleans_up_staging_directory(spark, tmp_path):
    folder = Folder(spark, tmp_path)

    def write_with_conflict(staging_dir):
        staging_dir.write_note({"by": "loser"})
        assert folder.publish(
            "prize", lambda other_dir: other_dir.write_note({"by": "winner"})
        )

    assert not folder.publish("prize", write_with_conflict)
    assert (folder / "prize").read_note() == {"by": "winner"}
    assert not list(tmp_path.rglob(".draft-*"))


def test_orphaned_staging_directory_is_neither_read_nor_deleted(spark, log, tmp_path):
    staging_dir = tmp_path / "log/_appends/.draft-left-behind"
    predictions(spark, "x").write.parquet(str(staging_dir))
    log.append(predictions(spark, "a"))
    log.compact()
    assert concat_sorted_ids(log.read()) == "a"
    assert Folder(spark, staging_dir).exists()


def test_parquet_table_converts_to_log_in_place(spark, log, tmp_path):
    predictions(spark, "a").write.parquet(f"{tmp_path}/log")
    log.append(predictions(spark, "b"))
    assert concat_sorted_ids(log.read()) == "ab"
    log.compact()
    assert concat_sorted_ids(log.read()) == "ab"


def test_writes_to_clone_and_source_are_isolated(spark, log, tmp_path):
    log.append(predictions(spark, "a"))
    log.compact()
    log.append(predictions(spark, "b"))
    clone = PredictionLog(spark, tmp_path / "copy")
    clone.start_from(log)
    log.append(predictions(spark, "c"))
    clone.append(predictions(spark, "d"))
    assert concat_sorted_ids(PredictionLog(spark, tmp_path / "copy").read()) == "abd"
    clone.compact()
    assert (concat_sorted_ids(log.read()), concat_sorted_ids(clone.read())) == (
        "abc",
        "abd",
    )
    with pytest.raises(FileExistsError):
        clone.start_from(log)


def test_upsert_above_broadcast_threshold(spark, log, monkeypatch):
    monkeypatch.setattr(cluster, "MAX_BROADCAST_BYTES", 0)
    log.append(predictions(spark, "a", "b"))
    log.upsert(predictions(spark, "b", "c", day=2))
    result_df = log.read().select("prediction_id", F.day("scored_on"))
    assert_rows(result_df, [("a", 1), ("b", 2), ("c", 2)])


def test_keyed_table_keeps_latest_row_per_key_across_compactions(spark, tmp_path):
    schema = "key string, value int"
    table = KeyedTable(spark, tmp_path, schema, ["key"], fold_every=2)
    for name, rows in {
        "x": [("a", 1), (None, 1)],
        "y": [("b", 2)],
        "z": [(None, None)],
    }.items():
        assert table.upsert(create_small_df(spark, rows, schema), name)
    assert not table.upsert(create_small_df(spark, [("a", 9)], schema), "x")
    assert_rows(table.read(), [("a", 1), ("b", 2), (None, None)])


def test_refresh_replaces_all_dashboard_tables(spark, tmp_path):
    dashboard = Dashboard(spark, tmp_path)
    assert dashboard.read()["kpi"].count() == 0
    dashboard.refresh(predictions(spark, "a", "b"))
    dashboard.refresh(predictions(spark, "c", day=2))
    tables = dashboard.read()
    assert concat_sorted_ids(tables["latest"]) == "c"
    assert collect_rows(tables["kpi"]) == [(1, 0.5)]
    assert collect_rows(tables["distribution"]) == [("neutral", 1)]
    assert collect_rows(tables["timeline"]) == [(date(2026, 1, 2), "neutral", 1)]


def test_upsert_looks_up_affected_partitions_only_if_some_can_be_reused(
    spark, log, monkeypatch
):
    lookups, original_days_of = [], log._days_of
    monkeypatch.setattr(
        log, "_days_of", lambda ids: lookups.append(ids) or original_days_of(ids)
    )
    log.append(predictions(spark, "a", "a", "b", "b", None))
    log.upsert(predictions(spark, "b", day=None))
    assert not lookups
    log.upsert(predictions(spark, "b", day=2))
    assert len(lookups) == 1
    result_df = log.read().select("prediction_id", F.day("scored_on"))
    assert_rows(result_df, [("a", 1), ("a", 1), ("b", 2), (None, 1)])


def test_latest_predictions_scan_only_newest_partitions(
    spark, log, tmp_path, monkeypatch
):
    log.append(predictions(spark, "a").union(predictions(spark, "b", "c", day=2)))
    log.compact()
    (old_partition_file,) = tmp_path.glob(
        "log/_bases/*/rows/scored_on=2026-01-01/*.parquet"
    )
    original_latest = listing.latest

    def corrupt_then_get_latest(*args):
        # Corrupt the older partition after the daily counts are computed, so a rescan would fail.
        old_partition_file.write_bytes(b"not Parquet")
        return original_latest(*args)

    monkeypatch.setattr(listing, "latest", corrupt_then_get_latest)
    dashboard = Dashboard(spark, tmp_path / "dashboard")
    dashboard.refresh(log.read(), latest=2)
    assert concat_sorted_ids(dashboard.read()["latest"]) == "bc"
    assert collect_rows(dashboard.read()["kpi"]) == [(3, 0.5)]


@pytest.mark.parametrize(("size", "expected"), [(2, "bb"), (3, "bbd"), (5, "bbcdf")])
def test_latest_predictions_fall_back_to_rows_with_null_timestamps(
    spark, tmp_path, size, expected
):
    rows = [
        ("b", 86_400),
        ("b", 86_400),
        ("d", 86_399),
        ("c", -1),
        ("f", None),
        (None, None),
    ]
    df = create_small_df(spark, rows, "prediction_id string, second bigint").selectExpr(
        "prediction_id",
        "string(NULL) AS text",
        "nullif(prediction_id, 'b') AS predicted_label",
        "double(NULL) AS confidence",
        "timestamp_seconds(second) AS scored_at",
    )
    dashboard = Dashboard(spark, tmp_path)
    dashboard.refresh(df, latest=size)
    assert concat_sorted_ids(dashboard.read()["latest"]) == expected


def test_dashboard_handles_empty_log(spark, log, tmp_path):
    dashboard = Dashboard(spark, tmp_path / "dashboard")
    dashboard.refresh(log.read(), with_log=True)
    tables = {name: collect_rows(df) for name, df in dashboard.read().items()}
    assert tables == {
        "distribution": [],
        "timeline": [],
        "latest": [],
        "kpi": [(0, 0.0)],
    }
