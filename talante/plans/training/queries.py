"""Queries that train, save and promote the classifier."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talante.cluster import new_work_dir
from talante.jobs import training
from talante.operators import vocabulary
from talante.operators.self_training import self_train
from talante.operators.tuning import compare_models
from talante.sources.model_store import ModelStore
from talante.sources.tables import TableCatalog


def index_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the corpus labels by descending frequency, with their counts and priors."""
    return vocabulary.label_index(TableCatalog(spark, data_dir).read("labelled_texts"))


def nb_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the classifier on the corpus table and return its parameters per label and bucket."""
    return TableCatalog(spark, data_dir).train().parameters(spark)


def train_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the raw CSV files, save the model, and return the saved model's parameters."""
    tables = TableCatalog(spark, data_dir)
    settings = training.TrainingSettings(tables.featurizer)
    corpus_path = tables.path("corpus_files")
    model_path = new_work_dir(spark, "model")
    return training.train(spark, corpus_path, model_path, settings).parameters(spark)


def model_save(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a model trained on the corpus table and summarize the saved version per label."""
    store = ModelStore(spark, new_work_dir(spark, "model"))
    store.save(TableCatalog(spark, data_dir).train())
    return store.load().describe(spark)


def retrain_and_promote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the model with the stream's manual labels; promote it if better on recent texts."""
    tables = TableCatalog(spark, data_dir)
    store = ModelStore(spark, new_work_dir(spark, "model"))
    store.save(tables.train())
    return training.retrain_and_promote(store, tables.texts("incoming_texts"))


def semi_supervised_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Self-train on the stream's unlabelled comments and evaluate each iteration."""
    tables = TableCatalog(spark, data_dir)
    incoming_df = tables.texts("incoming_texts")
    models = self_train(tables.train(), incoming_df.filter(F.col("label").isNull()))
    return compare_models(models, incoming_df).select(
        F.col("candidate").alias("iteration"), "texts", "correct", "avg_confidence"
    )
