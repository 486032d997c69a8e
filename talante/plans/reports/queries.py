"""Read-only listings, statistics and audits of the prediction log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talante.functions.polarity import NEGATIVE
from talante.operators import (
    audits,
    listing,
    replays,
    statistics,
    timelines,
    verdict_history,
)
from talante.sources.tables import TableCatalog


def prediction_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all stored predictions, in no particular order."""
    return TableCatalog(spark, data_dir).log()


def filter_by_label(
    spark: SparkSession, data_dir: str, label: str | None = NEGATIVE
) -> DataFrame:
    """Return the stored predictions for one sentiment, in no particular order."""
    return listing.filter_by_predicted_label(TableCatalog(spark, data_dir).log(), label)


def list_newest_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all stored predictions, numbered newest first, with the total count."""
    return listing.list_predictions(TableCatalog(spark, data_dir).log())


def list_by_label(
    spark: SparkSession, data_dir: str, label: str | None = NEGATIVE
) -> DataFrame:
    """List the predictions for one sentiment, numbered newest first, with their count."""
    return listing.list_predictions(TableCatalog(spark, data_dir).log(), label)


def latest_predictions(
    spark: SparkSession, data_dir: str, limit: int = 100, label: str | None = None
) -> DataFrame:
    """Return the latest predictions, optionally filtered by sentiment."""
    return listing.latest(TableCatalog(spark, data_dir).log(), limit, label)


def low_confidence_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 lowest-confidence texts per sentiment for manual review."""
    return listing.get_least_confident(TableCatalog(spark, data_dir).log())


def review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 200 random predictions per sentiment for manually measuring production accuracy."""
    return listing.sample_per_label(TableCatalog(spark, data_dir).log())


def prediction_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the log in one row: total count, count per sentiment and mean confidence."""
    return statistics.summarize_predictions(TableCatalog(spark, data_dir).log())


def count_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all stored predictions."""
    return count_filtered(spark, data_dir, label=None)


def count_filtered(
    spark: SparkSession, data_dir: str, label: str | None = NEGATIVE
) -> DataFrame:
    """Count the stored predictions for one sentiment."""
    return filter_by_label(spark, data_dir, label).agg(F.count("*").alias("total"))


def average_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean confidence across the log, or 0.0 if the log is empty."""
    return prediction_stats(spark, data_dir).select("avg_confidence")


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the label distribution, with each sentiment's share and mean confidence."""
    return statistics.compute_label_shares(TableCatalog(spark, data_dir).log())


def confidence_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 20-bin confidence histogram per sentiment."""
    return statistics.confidence_histogram(TableCatalog(spark, data_dir).log())


def confidence_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate confidence percentiles per sentiment."""
    return statistics.confidence_quantiles(TableCatalog(spark, data_dir).log())


def predictions_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate volume and confidence per sentiment by hour, day, week and month."""
    return timelines.volume_over_time(TableCatalog(spark, data_dir).log())


def rolling_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily net sentiment with its seven-day rolling trend and running total."""
    return timelines.net_sentiment_by_day(TableCatalog(spark, data_dir).log())


def negative_spike_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each day's negative share with the preceding two weeks and flag spikes."""
    return timelines.detect_negative_spikes(TableCatalog(spark, data_dir).log())


def scoring_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of over an hour between writes, which suggest a scoring outage."""
    return timelines.gaps(TableCatalog(spark, data_dir).log())


def log_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report scoring failures and missing fields per day, to detect faulty writers."""
    return timelines.completeness_by_day(TableCatalog(spark, data_dir).log())


def distinct_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct text counts per day, per week and overall."""
    return timelines.distinct_texts(TableCatalog(spark, data_dir).log())


def repeated_text_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List texts scored more than once and whether their predicted label changed."""
    return verdict_history.summarize_label_changes(TableCatalog(spark, data_dir).log())


def replayed_batch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report batches written twice after a crash and their impact on the statistics."""
    return replays.build_replay_audit(TableCatalog(spark, data_dir).stored_log.read())


def logged_accuracy_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly agreement between stored predictions and corpus labels for the same text."""
    tables = TableCatalog(spark, data_dir)
    return audits.agreement_by_week(tables.log(), tables.read("labelled_texts"))


def label_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure weekly drift of the predicted label distribution from the corpus distribution."""
    tables = TableCatalog(spark, data_dir)
    return audits.drift_by_week(tables.log(), tables.read("labelled_texts"))
