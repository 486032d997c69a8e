"""Tests that streaming results match batch results across micro-batches, restarts and replays."""

import os

import pytest
from pyspark.errors import StreamingQueryException

from talante.cluster import get_parallelism
from talante.jobs import scoring as batch_scoring
from talante.jobs import service
from talante.operators.features import Featurizer
from talante.plans import plain_sql
from talante.plans.live import queries as live
from talante.sources.model_store import ModelStore
from talante.sources.prediction_log import PredictionLog
from talante.sources.tables import TableCatalog
from talante.streaming import learning, monitors, scoring
from talante.streaming.board import LatestPredictions
from tests.comparing import assert_matches_sql, assert_rows, collect_rows, run_sql
from tests.odd_tables import generate_edge_case_rows, write_file


@pytest.fixture(scope="module")
def model(spark, odd_dir):
    return TableCatalog(spark, odd_dir).train()


@pytest.fixture
def inbox(spark, tmp_path):
    return TableCatalog(spark, tmp_path / "inbox")


def run_with_crashes(job, table, tmp_path):
    """Stream a table in three micro-batches, deleting each batch's commit to simulate a crash."""
    rows = generate_edge_case_rows()[table]
    checkpoint = tmp_path / "checkpoint"
    for batch_id in range(3):
        write_file(
            tmp_path / f"inbox/{table}.parquet/{batch_id}.parquet",
            table,
            rows[batch_id::3],
        )
        job.drain(checkpoint)
        for commit_file in (f"{batch_id}", f".{batch_id}.crc"):
            (checkpoint / "commits" / commit_file).unlink()
        job.drain(checkpoint)
    job.drain(checkpoint)


def test_texts_are_logged_exactly_once(spark, inbox, model, odd_dir, tmp_path):
    log = PredictionLog(spark, tmp_path / "log")
    job = scoring.score_texts(inbox.stream("incoming_texts"), model, log)
    run_with_crashes(job, "incoming_texts", tmp_path)
    logged_df = log.read().select("message_id", "text", "predicted_label", "confidence")
    assert_matches_sql(
        logged_df, plain_sql.load_query_sql(live.prediction_stream_sink), odd_dir
    )
    assert log.read().select("prediction_id").distinct().count() == logged_df.count()


def test_requests_are_deduplicated_across_restarts(
    spark, inbox, model, odd_dir, tmp_path
):
    log = PredictionLog(spark, tmp_path / "log")
    rejected_table = scoring.rejected_requests_table(spark, tmp_path / "rejected")
    job = scoring.score_requests(
        inbox.stream("scoring_requests"), model, log, rejected_table
    )
    run_with_crashes(job, "scoring_requests", tmp_path)
    logged_df = log.read().select(
        "request_id", "received_at", "text", "predicted_label", "confidence"
    )
    assert_matches_sql(
        logged_df, plain_sql.load_query_sql(live.stream_score_requests), odd_dir
    )
    assert_matches_sql(
        rejected_table.read().select("request_id", "outcome"),
        "WITH\n-- include: requests\nSELECT request_id, outcome FROM requests WHERE text IS NULL",
        odd_dir,
    )


@pytest.mark.parametrize(
    ("follow", "query"),
    [
        (monitors.running_stats, live.stream_running_stats),
        (monitors.negative_alerts, live.stream_negative_alerts),
    ],
)
def test_log_monitors_count_late_rows_and_ignore_replays(
    inbox, odd_dir, tmp_path, follow, query
):
    monitor = follow(inbox.stream("prediction_log"), tmp_path / "table")
    run_with_crashes(monitor.job, "prediction_log", tmp_path)
    assert_matches_sql(monitor.table.read(), plain_sql.load_query_sql(query), odd_dir)
    assert (
        len(list(tmp_path.glob("checkpoint/state/0/[0-9]*")))
        == monitor.job.state_partitions
    )
    assert inbox.spark.conf.get("spark.sql.shuffle.partitions") == "8"


@pytest.mark.parametrize(
    ("follow", "query"),
    [
        (monitors.hourly_sentiment, live.stream_hourly_sentiment),
        (monitors.accuracy_by_file, live.stream_accuracy_monitor),
    ],
)
def test_text_monitors_count_late_rows_and_ignore_replays(
    inbox, model, odd_dir, tmp_path, follow, query
):
    monitor = follow(inbox.stream("incoming_texts"), model, tmp_path / "table")
    run_with_crashes(monitor.job, "incoming_texts", tmp_path)
    assert_matches_sql(monitor.table.read(), plain_sql.load_query_sql(query), odd_dir)


def test_latest_predictions_rank_late_rows_and_ignore_replays(
    spark, inbox, odd_dir, tmp_path
):
    latest = LatestPredictions(spark, tmp_path / "board")
    run_with_crashes(
        latest.follow(inbox.stream("prediction_log")), "prediction_log", tmp_path
    )
    latest.follow(inbox.stream("prediction_log")).drain(tmp_path / "a fresh checkpoint")
    assert_matches_sql(
        latest.read(), plain_sql.load_query_sql(live.stream_latest_predictions), odd_dir
    )


def test_incremental_training_matches_batch_training(spark, inbox, model, tmp_path):
    store = ModelStore(spark, tmp_path / "model")
    job = learning.train_incrementally(
        inbox.stream("labelled_texts"), store, model.featurizer
    )
    run_with_crashes(job, "labelled_texts", tmp_path)
    assert store.current().number == 3
    assert_rows(store.load().parameters(spark), collect_rows(model.parameters(spark)))

    mismatched_job = learning.train_incrementally(
        inbox.stream("labelled_texts"), store, Featurizer(())
    )
    with pytest.raises(StreamingQueryException, match="other text settings"):
        mismatched_job.drain(tmp_path / "another checkpoint")


def test_monitor_counts_stay_correct_across_log_compaction(
    spark, model, odd_dir, tmp_path
):
    log = PredictionLog(spark, tmp_path / "log")
    texts_df = TableCatalog(spark, odd_dir).read("documents")
    monitor = monitors.running_stats(log.watch(), tmp_path / "table")
    for num_backfills in (1, 2):
        batch_scoring.backfill(texts_df, model, log)
        texts_df.write.parquet(f"{tmp_path}/log/_appends/.draft-{num_backfills}")
        log.compact()
        monitor.job.drain(tmp_path / "checkpoint")
        prediction_count = sum(
            row.predictions for row in monitor.table.read().collect()
        )
        assert prediction_count == num_backfills * texts_df.count()


def test_running_stream_loads_new_model_version(spark, inbox, model, tmp_path):
    store = ModelStore(spark, tmp_path / "model")
    log = PredictionLog(spark, tmp_path / "log")
    store.save(model)
    job = scoring.score_texts(inbox.stream("incoming_texts"), store, log)
    query = job.start(tmp_path / "checkpoint")
    try:
        for i in (1, 2):
            message_df = spark.range(i, i + 1).selectExpr(
                "id AS message_id", "'a' AS text"
            )
            message_df.coalesce(1).write.mode("append").parquet(
                inbox.path("incoming_texts")
            )
            query.processAllAvailable()
            query.processAllAvailable()
            store.save(model)
    finally:
        query.stop()
    assert_rows(log.read().select("message_id", "model_version"), [(1, 1), (2, 2)])


def test_restart_does_not_retrain_or_duplicate_rows(spark, odd_dir, tmp_path):
    (tmp_path / "input").mkdir()
    for _, name, _, text in generate_edge_case_rows()["stream_files"]:
        (tmp_path / "input" / name).write_bytes(text.encode())
    paths = {
        name: f"{tmp_path}/{name}" for name in ("model", "input", "checkpoint", "log")
    }
    expected = run_sql(
        "WITH\n-- include: csv_tables\nSELECT text FROM stream_records", odd_dir
    )

    initial_locations = service.Locations(
        corpus=f"{odd_dir}/corpus_files.parquet", **paths
    )
    initial_rows = collect_rows(
        service.train_and_stream(spark, initial_locations).records()
    )
    assert_rows([row[1:2] for row in initial_rows], collect_rows(expected))

    restart_locations = service.Locations(corpus=f"{tmp_path}/no such corpus", **paths)
    assert_rows(
        service.train_and_stream(spark, restart_locations).records(), initial_rows
    )
    (tmp_path / "input/new.csv").write_text("texto\nmalo")
    # A file moved into the input directory keeps its modification time, however old.
    os.utime(tmp_path / "input/new.csv", (1e9, 1e9))
    assert (
        service.train_and_stream(spark, restart_locations).records().count()
        == len(initial_rows) + 1
    )


def test_many_small_files_are_listed_and_scored_in_few_tasks(spark, model, tmp_path):
    (tmp_path / "inbox").mkdir()
    num_files = 100 * get_parallelism(spark)
    for i in range(num_files):
        (tmp_path / f"inbox/{i}.csv").write_text(f"h\n{i}")
    log = PredictionLog(spark, tmp_path / "log")
    job = scoring.score_csv_folder(f"{tmp_path}/inbox", model, log, num_files)
    query = job.start(tmp_path / "checkpoint")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    tracker = spark.sparkContext.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(query.runId))
    task_counts = [
        tracker.getStageInfo(stage).numTasks for info in jobs for stage in info.stageIds
    ]
    assert max(task_counts) <= 2 * get_parallelism(spark)
    assert_rows(log.read().select("text"), [(f"{i}",) for i in range(num_files)])
