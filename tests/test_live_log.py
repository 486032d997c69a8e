"""Tests for a long-lived prediction log and its readers under streaming, imports and rescoring."""

import shutil
from datetime import date

import duckdb
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from talante.cluster import create_small_df
from talante.jobs import scoring
from talante.jobs.dashboard import VISUALS, Dashboard
from talante.plans import plain_sql
from talante.plans.live import queries as live
from talante.plans.upkeep import queries as upkeep
from talante.sources import append_table
from talante.sources.prediction_log import PredictionLog
from talante.sources.tables import TableCatalog
from talante.streaming import corrections
from talante.streaming.scoring import filter_unhandled_requests
from tests.comparing import assert_matches_sql, assert_rows, collect_rows
from tests.odd_tables import generate_edge_case_rows, write_file
from tests.test_storage import concat_sorted_ids, predictions

MONITOR_QUERIES = {
    "stats": live.stream_running_stats,
    "alerts": live.stream_negative_alerts,
    "board": live.stream_latest_predictions,
}


@pytest.fixture
def log(spark, tmp_path):
    return PredictionLog(spark, tmp_path / "live/prediction_log.parquet")


def apply_retention(store):
    for path in store.superseded():
        shutil.rmtree(path)


def write_as_plain_table(log, folder):
    write_file(
        folder / "prediction_log.parquet", "prediction_log", collect_rows(log.records())
    )
    return folder


def test_appends_auto_compact_without_rewriting_old_layers(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(append_table, "_MAX_LAYERS", 3)
    log = PredictionLog(spark, tmp_path, max_pending=2)
    log.append(predictions(spark, *"z" * 50))
    log.compact()
    for batch_id, prediction_id in enumerate("abcdefghi"):
        for _ in range(2):
            log.append(
                predictions(spark, prediction_id),
                append_table.make_series_append_name("stream", batch_id),
            )
        assert log.append_counts() == (batch_id + 2, batch_id % 2 + 1)
    assert concat_sorted_ids(log.read()) == "abcdefghi" + "z" * 50
    assert (
        len(log.mark().parts) == 3
        and f"{tmp_path}/_bases/0000000001" not in log.superseded()
    )


def test_upsert_does_not_rewrite_unaffected_date_partitions(spark, log, tmp_path):
    for ids, day in (("ab", 1), ("cd", 2), ("e", None), ("f", 4)):
        log.append(predictions(spark, *ids, day=day))
    log.compact()
    log.append(predictions(spark, "g", day=2))
    log.upsert(predictions(spark, "a", "e", "g", day=3))
    apply_retention(log)
    log_copy = PredictionLog(spark, tmp_path / "copy")
    log_copy.start_from(log)

    expected = [("a", 3), ("b", 1), ("c", 2), ("d", 2), ("e", 3), ("f", 4), ("g", 3)]
    for store in (log, log_copy):
        assert_rows(store.read().select("prediction_id", F.day("scored_on")), expected)
    assert "f" not in concat_sorted_ids(spark.read.parquet(log.mark().parts[-1][0][0]))


def test_rescoring_with_same_model_is_idempotent(spark, log, odd_dir):
    tables = TableCatalog(spark, odd_dir)
    log.append(tables.log())
    scoring.rescore(log, tables.train())
    first_run_rows = collect_rows(log.read())
    scoring.rescore(log, tables.train())
    assert_rows(log.read(), first_run_rows)
    assert log.read().filter("NOT previous_label <=> predicted_label").count() > 100


def test_request_deduplication_prunes_unrelated_date_partitions(spark, log, tmp_path):
    def make_requests(*days):
        df = create_small_df(spark, [(day,) for day in days], "request_id bigint")
        return df.selectExpr(
            "*", "timestamp_seconds(request_id * 86400) AS received_at"
        )

    log.handled_requests.append(make_requests(1, 2, 3))
    log.handled_requests.compact()
    (pruned_file,) = tmp_path.glob(
        "live/*/_requests/_bases/*/rows/received_on=1970-01-03/*.parquet"
    )
    # Corrupt the file so that the test fails if its partition is read.
    pruned_file.write_bytes(b"not Parquet")
    unhandled_df = filter_unhandled_requests(
        make_requests(1, 3, 4, 4), log.handled_requests
    )
    assert [row.request_id for row in unhandled_df.collect()] == [4]


def test_monitors_started_after_compaction_and_retention_match_sql(
    spark, log, odd_dir, tmp_path
):
    log.append(TableCatalog(spark, odd_dir).log())
    log.compact()
    log.upsert(log.records().limit(5).withColumn("predicted_label", F.lit("edited")))
    log.append(predictions(spark, "a"))
    apply_retention(log)
    reference_dir = write_as_plain_table(log, tmp_path / "truth")
    for query in MONITOR_QUERIES.values():
        assert_matches_sql(
            query(spark, f"{tmp_path}/live"),
            plain_sql.load_query_sql(query),
            reference_dir,
        )


def test_out_of_order_corrections_recover_from_crash_before_statistics_refresh(
    spark, log, odd_dir, tmp_path, monkeypatch
):
    log.append(TableCatalog(spark, odd_dir).log())
    statistics = corrections.DailyStatistics(spark, tmp_path / "daily")
    invalid_table = corrections.invalid_lines(spark, tmp_path / "invalid")
    lines_df = TableCatalog(spark, tmp_path / "inbox").stream("store_dump")
    job = corrections.upsert_export_stream(lines_df, log, statistics, invalid_table)
    dump = generate_edge_case_rows()["store_dump"]
    assert (
        sum(row.predictions for row in statistics.read().collect())
        == log.read().count()
    )

    write_file(
        tmp_path / "inbox/store_dump.parquet/later.parquet", "store_dump", dump[60:]
    )
    job.drain(tmp_path / "checkpoint")
    write_file(
        tmp_path / "inbox/store_dump.parquet/earlier.parquet", "store_dump", dump[:60]
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="by zero"
    ):
        patch.setattr(statistics, "refresh", lambda log: 1 / 0)
        job.drain(tmp_path / "checkpoint")
    job.drain(tmp_path / "checkpoint")

    sql = plain_sql.load_query_sql(upkeep.stream_store_corrections)
    assert_matches_sql(statistics.read(), sql, odd_dir)
    assert_matches_sql(
        log.records(), plain_sql.load_query_sql(upkeep.publish_log), odd_dir
    )
    assert invalid_table.read().count() == invalid_table.read().distinct().count() > 0


def test_statistics_drop_days_with_no_remaining_rows(spark, log, tmp_path):
    statistics = corrections.DailyStatistics(spark, tmp_path / "daily")
    for day in (1, 2):
        log.upsert(predictions(spark, "a", day=day))
        statistics.refresh(log)
    assert collect_rows(statistics.read()) == [(date(2026, 1, 2), "neutral", 1, 0.5)]


def test_external_reader_sees_last_successful_refresh_at_stable_path(spark, tmp_path):
    dashboard = Dashboard(spark, tmp_path)
    paths = {
        dashboard.refresh(predictions(spark, *ids), with_log=True)
        for ids in ("ab", "c")
    }
    failing_df = predictions(spark, "d").withColumn(
        "text", F.raise_error("boom").cast("string")
    )
    with pytest.raises(Exception, match="boom"):
        dashboard.refresh(failing_df, with_log=True)

    (path,) = paths
    table_names = [*VISUALS, "log"]
    tables = {
        name: duckdb.sql(f"FROM '{path}/{name}/*.parquet'").df() for name in table_names
    }
    assert [len(table) for table in tables.values()] == [1] * 5
    assert (
        list(tables["log"].prediction_id) == ["c"] and len(dashboard.superseded()) == 1
    )
