"""Streaming queries over a data directory. Each runs until all available input is processed."""

from pyspark.sql import DataFrame, SparkSession

from talante.cluster import new_work_dir
from talante.sources.model_store import ModelStore
from talante.sources.prediction_log import PredictionLog
from talante.sources.tables import TableCatalog
from talante.streaming import learning, monitors, scoring
from talante.streaming.board import LatestPredictions


def prediction_stream_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the stream of incoming comments and return the predictions written to the log."""
    tables = TableCatalog(spark, data_dir)
    log = PredictionLog(spark, new_work_dir(spark, "log"))
    job = scoring.score_texts(tables.stream("incoming_texts"), tables.train(), log)
    job.drain(new_work_dir(spark, "checkpoint"))
    return log.read().select("message_id", "text", "predicted_label", "confidence")


def stream_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score a stream of JSON requests, deduplicating repeated deliveries."""
    tables = TableCatalog(spark, data_dir)
    log = PredictionLog(spark, new_work_dir(spark, "log"))
    rejected_table = scoring.rejected_requests_table(
        spark, new_work_dir(spark, "rejected")
    )
    requests = tables.stream("scoring_requests")
    job = scoring.score_requests(requests, tables.train(), log, rejected_table)
    job.drain(new_work_dir(spark, "checkpoint"))
    return log.read().select(
        "request_id", "received_at", "text", "predicted_label", "confidence"
    )


def stream_incremental_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model incrementally on micro-batches of the corpus and return its parameters."""
    tables = TableCatalog(spark, data_dir)
    store = ModelStore(spark, new_work_dir(spark, "model"))
    job = learning.train_incrementally(
        tables.stream("labelled_texts"), store, tables.featurizer
    )
    job.drain(new_work_dir(spark, "checkpoint"))
    return store.load().parameters(spark).drop("label_index")


def stream_latest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a table of the 20 latest predictions for each sentiment."""
    latest_table = LatestPredictions(spark, new_work_dir(spark, "board"))
    predictions = TableCatalog(spark, data_dir).stream("prediction_log")
    latest_table.follow(predictions).drain(new_work_dir(spark, "checkpoint"))
    return latest_table.read()


def stream_running_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update per-sentiment statistics incrementally, without rescanning the log."""
    predictions = TableCatalog(spark, data_dir).stream("prediction_log")
    return _run_monitor_and_read(
        spark, monitors.running_stats(predictions, new_work_dir(spark, "stats"))
    )


def stream_negative_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate predictions over six-hour sliding windows and flag mostly negative windows."""
    predictions = TableCatalog(spark, data_dir).stream("prediction_log")
    return _run_monitor_and_read(
        spark, monitors.negative_alerts(predictions, new_work_dir(spark, "alerts"))
    )


def stream_hourly_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate predictions by arrival hour, updating past hours for late-arriving files."""
    tables = TableCatalog(spark, data_dir)
    comments = tables.text_stream("incoming_texts")
    path = new_work_dir(spark, "hourly")
    return _run_monitor_and_read(
        spark, monitors.hourly_sentiment(comments, tables.train(), path)
    )


def stream_accuracy_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy against manual labels per input file, to detect files with suspect labels."""
    tables = TableCatalog(spark, data_dir)
    comments = tables.text_stream("incoming_texts")
    path = new_work_dir(spark, "accuracy")
    return _run_monitor_and_read(
        spark, monitors.accuracy_by_file(comments, tables.train(), path)
    )


def _run_monitor_and_read(spark: SparkSession, monitor: monitors.Monitor) -> DataFrame:
    monitor.job.drain(new_work_dir(spark, "checkpoint"))
    return monitor.table.read()
