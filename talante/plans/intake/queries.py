"""Ingestion and validation of raw input: corpus files, stream files and scoring requests."""

from pyspark.sql import DataFrame, SparkSession

from talante.cluster import new_work_dir
from talante.jobs import exchange
from talante.operators import arrivals
from talante.operators.counts import training_rows
from talante.sources import requests
from talante.sources.corpus import CsvCorpus
from talante.sources.tables import TableCatalog


def csv_corpus_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load labelled CSV files with varying headers into a single table of text and label."""
    corpus = CsvCorpus.from_table(TableCatalog(spark, data_dir).read("corpus_files"))
    return exchange.load_corpus(
        corpus, new_work_dir(spark, "corpus"), new_work_dir(spark, "skipped")
    )


def resolve_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the resolved text and label columns and the valid record count per corpus file."""
    return CsvCorpus.from_table(
        TableCatalog(spark, data_dir).read("corpus_files")
    ).report()


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training examples, dropping rows with a missing text or label."""
    return training_rows(TableCatalog(spark, data_dir).read("labelled_texts"))


def request_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the text to score from each distinct request, or null if its body has none."""
    requests_df = TableCatalog(spark, data_dir).read("scoring_requests").distinct()
    return requests.validate(requests_df).select("request_id", "received_at", "text")


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition requests into accepted texts and rejected bodies, with the rejection reason."""
    requests_df = TableCatalog(spark, data_dir).read("scoring_requests")
    partitioned_df = exchange.partition_requests(
        requests_df, new_work_dir(spark, "requests")
    )
    return partitioned_df.select("request_id", "outcome", "text")


def request_rejections_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily request count and rejection rate, which rises when a client breaks."""
    return requests.rejections_by_day(
        TableCatalog(spark, data_dir).texts("scoring_requests")
    )


def request_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests and retries per day. Retries are logged as additional predictions."""
    return arrivals.retries_by_day(
        TableCatalog(spark, data_dir).read("scoring_requests")
    )


def resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate files resent under a new name, which a checkpoint cannot detect."""
    return arrivals.resent_files(TableCatalog(spark, data_dir).read("incoming_texts"))


def swapped_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files with swapped text and label columns, which invalidates their predictions."""
    tables = TableCatalog(spark, data_dir)
    return arrivals.swapped_files(
        tables.read("incoming_texts"), tables.read("labelled_texts")
    )


def late_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files loaded out of order, to show how long late data can change hourly aggregates."""
    return arrivals.late_files(TableCatalog(spark, data_dir).read("incoming_texts"))
