"""Queries that score texts with a trained classifier."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talante.cluster import materialize, new_work_dir
from talante.functions import scores
from talante.jobs import scoring
from talante.operators import explanations, statistics
from talante.operators.classifier import Model, fit
from talante.operators.counts import TermCounts
from talante.operators.logistic import fit_logistic
from talante.sources.model_store import ModelStore
from talante.sources.prediction_log import (
    RECORD_COLUMNS,
    PredictionLog,
    with_id_and_timestamp,
)
from talante.sources.tables import TableCatalog

# Bigrams greatly increase the vocabulary size, so they need more hash buckets.
WORD_PAIR_WIDTH = 32768


def score_and_summarize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, score all incoming comments, and summarize the label distribution and confidence."""
    return statistics.compute_label_totals(_score_comments(spark, data_dir))


def batch_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a log by batch scoring all incoming comments. Predictions match the streaming job."""
    tables = TableCatalog(spark, data_dir)
    log = PredictionLog(spark, new_work_dir(spark, "log"))
    scoring.backfill(tables.texts("incoming_texts"), tables.train(), log)
    return log.read().select("message_id", "text", "predicted_label", "confidence")


def score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Respond to all JSON requests using a saved model, logging the accepted ones."""
    tables = TableCatalog(spark, data_dir)
    log = PredictionLog(spark, new_work_dir(spark, "log"))
    return scoring.answer_requests(
        tables.read("scoring_requests"), _save_and_reload_model(tables), log
    )


def model_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score raw comments using only a model loaded from the model store."""
    tables = TableCatalog(spark, data_dir)
    scored_df = _save_and_reload_model(tables).score(tables.texts("incoming_texts"))
    return scored_df.select("message_id", "predicted_label", "confidence")


def nb_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each comment's highest-scoring `label_index` and its raw `log_score`."""
    log_scores = F.col("log_scores")
    return _score_comments(spark, data_dir).select(
        "message_id",
        scores.argmax(log_scores).alias("label_index"),
        F.array_max(log_scores).alias("log_score"),
    )


def decode_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name of each comment's predicted label."""
    return _score_comments(spark, data_dir).select("message_id", "predicted_label")


def confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability of each comment's predicted label."""
    return _score_comments(spark, data_dir).select("message_id", "confidence")


def prediction_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fields stored for each comment: raw text, predicted label and confidence."""
    return _score_comments(spark, data_dir).select(
        "text", "predicted_label", "confidence"
    )


def stamp_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build log records by adding a unique ID and a write timestamp to each scored comment."""
    return with_id_and_timestamp(prediction_record(spark, data_dir)).select(
        *RECORD_COLUMNS
    )


def class_posteriors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each comment's score and posterior probability for every label."""
    tables = TableCatalog(spark, data_dir)
    return tables.train().posteriors(tables.texts("incoming_texts"), "message_id")


def explain_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explain each prediction with its runner-up label, margin and most influential word."""
    tables = TableCatalog(spark, data_dir)
    return explanations.explain(
        tables.train(), tables.texts("incoming_texts"), "message_id"
    )


def classify_long_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the classifier to language identification on documents with thousands of words."""
    tables = TableCatalog(spark, data_dir)
    featurizer = tables.featurizer
    # Training and scoring use the same long texts, so tokenize and hash them only once.
    label = F.when(F.col("text").isNotNull(), F.col("lang")).alias("label")
    documents = tables.texts("documents")
    features = materialize(featurizer.with_tf(documents).select("doc_id", label, "tf"))
    model = Model(
        featurizer, TermCounts.of(features.dropna(subset="label"), featurizer.width)
    )
    return model.score_features(features).select(
        "doc_id",
        "predicted_label",
        "confidence",
        F.array_max("log_scores").alias("log_score"),
    )


def bigram_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the comments with a model that adds bigram features to capture negation."""
    tables = TableCatalog(spark, data_dir)
    featurizer = replace(tables.featurizer, width=WORD_PAIR_WIDTH, word_pairs=True)
    scored_df = fit(tables.texts("labelled_texts"), featurizer).score(
        tables.texts("incoming_texts")
    )
    return scored_df.select("message_id", "predicted_label", "confidence")


def logistic_challenger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the comments with logistic regression, including their manual labels for comparison."""
    tables = TableCatalog(spark, data_dir)
    challenger = fit_logistic(tables.texts("labelled_texts"), tables.featurizer)
    scored_df = challenger.score(tables.texts("incoming_texts"))
    return scored_df.select("message_id", "label", "predicted_label", "confidence")


def _score_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = TableCatalog(spark, data_dir)
    return tables.train().score_features(
        tables.featurizer.with_tf(tables.texts("incoming_texts"))
    )


def _save_and_reload_model(tables: TableCatalog) -> Model:
    store = ModelStore(tables.spark, new_work_dir(tables.spark, "model"))
    store.save(tables.train())
    return store.load()
