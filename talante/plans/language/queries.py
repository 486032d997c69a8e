"""Text analytics for comments: term statistics, topics and model vocabulary coverage."""

from pyspark.sql import DataFrame, SparkSession

from talante.functions.polarity import NEGATIVE, predicted
from talante.operators import clustering, explanations, terms, topics, vocabulary
from talante.sources.tables import TableCatalog


def term_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sentiment for each word or product name with at least five mentions."""
    tables = TableCatalog(spark, data_dir)
    return terms.sentiment_by_term(tables.texts("prediction_log"), tables.featurizer)


def frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the terms that account for at least 0.5% of a sentiment's term occurrences."""
    tables = TableCatalog(spark, data_dir)
    return terms.find_frequent_terms(tables.texts("prediction_log"), tables.featurizer)


def trending_complaint_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 fastest-growing terms in each week's complaints."""
    tables = TableCatalog(spark, data_dir)
    return terms.find_trending_terms(_read_complaints(tables), tables.featurizer)


def complaint_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group similar complaints into eight clusters so that each can be routed to one team."""
    tables = TableCatalog(spark, data_dir)
    return clustering.cluster(
        _read_complaints(tables), tables.featurizer, "prediction_id"
    )


def complaint_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit eight topics to the complaints and return their keywords and weekly weights."""
    tables = TableCatalog(spark, data_dir)
    return topics.topics_by_week(_read_complaints(tables), tables.featurizer)


def vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the corpus vocabulary size per label and overall, to help choose a hash width."""
    tables = TableCatalog(spark, data_dir)
    return vocabulary.compute_vocabulary_stats(
        tables.texts("labelled_texts"), tables.featurizer
    )


def vocabulary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily out-of-vocabulary rate of incoming texts relative to the corpus."""
    tables = TableCatalog(spark, data_dir)
    return vocabulary.coverage_by_day(
        tables.texts("incoming_texts"),
        tables.texts("labelled_texts"),
        tables.featurizer,
    )


def hash_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct corpus terms per hash bucket, to check whether there are enough buckets."""
    tables = TableCatalog(spark, data_dir)
    return vocabulary.count_hash_collisions(
        tables.texts("labelled_texts"), tables.featurizer
    )


def indicative_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most predictive buckets per sentiment, each with its most frequent term."""
    tables = TableCatalog(spark, data_dir)
    return explanations.get_indicative_buckets(
        tables.train(), tables.texts("labelled_texts")
    )


def _read_complaints(tables: TableCatalog) -> DataFrame:
    return tables.texts("prediction_log").filter(predicted(NEGATIVE))
