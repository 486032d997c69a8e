"""Classifier evaluation against ground-truth labels and comparison with alternative models."""

from dataclasses import astuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talante.cluster import create_small_df
from talante.functions.periods import utc_week
from talante.operators import evaluation, holdout, prevalence, temperature, tuning
from talante.operators.classifier import Model
from talante.sources.tables import TableCatalog

FOLDS = 5


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix on the labelled incoming texts."""
    return evaluation.confusion(*_load_model_and_comments(spark, data_dir))


def class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and F1 per sentiment on the labelled incoming texts."""
    return evaluation.precision_and_recall(*_load_model_and_comments(spark, data_dir))


def calibration_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy per confidence level, to help choose a threshold for automatic handling."""
    return evaluation.calibration(*_load_model_and_comments(spark, data_dir))


def one_vs_rest_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sentiment's one-vs-rest AUC, a threshold-independent ranking metric."""
    return evaluation.auc_by_label(*_load_model_and_comments(spark, data_dir))


def calibrate_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the temperature that calibrates the posteriors and report log loss before and after."""
    calibration = temperature.fit_temperature(
        *_load_model_and_comments(spark, data_dir)
    )
    schema = "texts bigint, temperature double, log_loss_before double, log_loss_after double"
    return create_small_df(spark, [astuple(calibration)], schema)


def estimate_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weekly sentiment prevalence, correcting for the training class distribution."""
    model, comments_df = _load_model_and_comments(spark, data_dir)
    weekly_df = comments_df.withColumn("week_start", utc_week(F.col("arrived_at")))
    return prevalence.estimate_label_shares(model, weekly_df, "week_start")


def weekly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest weekly retraining against a model that is never retrained."""
    return holdout.backtest_by_week(*_load_model_and_comments(spark, data_dir))


def cross_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate out-of-sample accuracy using five-fold cross-validation on the corpus."""
    tables = TableCatalog(spark, data_dir)
    fold = F.pmod("example_id", F.lit(FOLDS)).cast("int")
    return holdout.cross_validate(
        tables.texts("labelled_texts"), tables.featurizer, fold
    )


def tune_width_and_smoothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a grid search over three hash widths and three smoothing values around the defaults."""
    tables = TableCatalog(spark, data_dir)
    results_df = tuning.search_grid(
        tables.texts("labelled_texts"),
        tables.texts("incoming_texts"),
        tables.featurizer,
    )
    return results_df.withColumn("smoothing", F.col("smoothing").cast("decimal(3,1)"))


def compare_stop_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare accuracy when removing all stop words, all except negations, and none."""
    tables = TableCatalog(spark, data_dir)
    return tuning.compare_stop_lists(
        tables.texts("labelled_texts"),
        tables.texts("incoming_texts"),
        tables.featurizer,
    )


def model_change_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the logged predictions that a retrained model would change, and to which labels."""
    tables = TableCatalog(spark, data_dir)
    return evaluation.prediction_changes(tables.train(), tables.texts("prediction_log"))


def _load_model_and_comments(
    spark: SparkSession, data_dir: str
) -> tuple[Model, DataFrame]:
    tables = TableCatalog(spark, data_dir)
    return tables.train(), tables.texts("incoming_texts")
