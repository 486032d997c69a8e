"""Queries for inspecting each feature extraction step, from raw comment to feature vector."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from talante.functions import text
from talante.operators.classifier import count_buckets, tfidf_rows
from talante.operators.features import Featurizer, explode_buckets
from talante.sources.tables import TableCatalog


def lowercase_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase each incoming comment, replacing null with an empty string."""
    return _select_comment_columns(spark, data_dir, lowered=_lowercase_text_column())


def strip_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase each comment and replace every URL with a space."""
    return _select_comment_columns(
        spark, data_dir, without_links=text.strip_links(_lowercase_text_column())
    )


def keep_alphabet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase each comment and replace URLs and characters outside the alphabet with spaces."""
    letters = text.keep_letters(text.strip_links(_lowercase_text_column()))
    return _select_comment_columns(spark, data_dir, letters_only=letters)


def collapse_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim each raw comment and collapse whitespace, including newlines, to single spaces."""
    return _select_comment_columns(
        spark, data_dir, collapsed=text.collapse_whitespace(F.col("text"))
    )


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise each comment for the model: lowercase words without URLs, digits or symbols."""
    return _select_comment_columns(
        spark, data_dir, clean_text=text.clean(F.col("text"))
    )


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each comment into tokens, preserving their order."""
    return _select_comment_columns(spark, data_dir, tokens=text.tokens(F.col("text")))


def extract_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each comment's tokens before and after removing the data directory's stop words."""
    tables = TableCatalog(spark, data_dir)
    tokenized_df = tables.texts("incoming_texts").withColumn(
        "tokens", tables.featurizer.tokens()
    )
    terms_df = tables.featurizer.with_terms(tokenized_df, F.col("tokens"))
    return terms_df.select("message_id", "tokens", "terms")


def remove_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each comment's terms after removing the built-in Spanish stop words."""
    comments_df = TableCatalog(spark, data_dir).texts("incoming_texts")
    return Featurizer().with_terms(comments_df).select("message_id", "terms")


def hashed_tf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the term frequency per hash bucket for each corpus text."""
    tables = TableCatalog(spark, data_dir)
    features_df = tables.featurizer.with_tf(tables.texts("labelled_texts"))
    return explode_buckets(features_df, "example_id").select(
        "example_id", "bucket", F.col("amount").cast("long").alias("term_count")
    )


def tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TF-IDF for each incoming comment, using per-bucket IDF from the training corpus."""
    tables = TableCatalog(spark, data_dir)
    counts = count_buckets(tables.texts("labelled_texts"), tables.featurizer)
    features_df = tables.featurizer.with_tf(tables.texts("incoming_texts"))
    return tfidf_rows(features_df, counts, "message_id")


def _lowercase_text_column() -> Column:
    return text.lowercase(F.col("text"))


def _select_comment_columns(
    spark: SparkSession, data_dir: str, **columns: Column
) -> DataFrame:
    comments_df = TableCatalog(spark, data_dir).texts("incoming_texts")
    return comments_df.select(
        "message_id", *[expr.alias(name) for name, expr in columns.items()]
    )
