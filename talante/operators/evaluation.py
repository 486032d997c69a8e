"""Model evaluation metrics on hand-labelled texts.

Texts are scored and partially aggregated before any shuffle. Windows run only on the aggregates.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from talante.operators.classifier import Model
from talante.operators.ranking import window_sum
from talante.operators.statistics import confidence_bin

# Probabilities are rounded to six decimals for ranking, capping the levels per label at a million.
_SCORE_LEVELS = 1_000_000


def filter_known_labels(model: Model, texts: DataFrame) -> DataFrame:
    """Keep the rows whose true `label` exactly matches one of the model's labels."""
    return texts.filter(model.knows(F.col("label")))


def is_correct() -> Column:
    """Return whether a scored row's predicted label equals its true label."""
    return F.col("predicted_label") == F.col("label")


def accuracy_aggregates() -> list[Column]:
    """Return aggregate expressions counting all (`texts`) and `correct` predictions."""
    return [F.count("*").alias("texts"), F.count_if(is_correct()).alias("correct")]


def confusion(model: Model, texts: DataFrame) -> DataFrame:
    """Compute the confusion matrix: `texts` per label pair, and their `share` of the true label."""
    return (
        model.score(filter_known_labels(model, texts))
        .groupBy("label", "predicted_label")
        .agg(F.count("*").alias("texts"))
        .withColumn("share", F.col("texts") / window_sum("texts", "label"))
    )


def precision_and_recall(model: Model, texts: DataFrame) -> DataFrame:
    """Compute precision, recall and F1 for each model label; null where the denominator is zero."""
    confusion_df = confusion(model, texts).withColumnRenamed("label", "hand_label")
    is_actual = F.col("label") == F.col("hand_label")
    is_predicted = F.col("label") == F.col("predicted_label")
    pair_labels = F.array_distinct(F.array("hand_label", "predicted_label"))
    counts = (
        confusion_df.withColumn("label", F.explode(pair_labels))
        .groupBy("label")
        .agg(
            F.sum(F.when(is_actual, F.col("texts"))).alias("actual"),
            F.sum(F.when(is_predicted, F.col("texts"))).alias("predicted"),
            F.sum(F.when(is_actual & is_predicted, F.col("texts"))).alias("correct"),
        )
    )
    return _fill_missing_labels(model, counts).withColumns(
        {
            "label_precision": F.try_divide("correct", "predicted"),
            "label_recall": F.try_divide("correct", "actual"),
            "f1": F.try_divide(
                2 * F.col("correct"), F.col("actual") + F.col("predicted")
            ),
        }
    )


def calibration(model: Model, texts: DataFrame, bins: int = 10) -> DataFrame:
    """Compute accuracy per confidence `bin`, plus coverage and accuracy at or above each bin."""
    cumulative_window = Window.orderBy(F.col("bin").desc())
    covered_count = F.sum("texts").over(cumulative_window)
    return (
        model.score(filter_known_labels(model, texts))
        .groupBy(confidence_bin(bins))
        .agg(*accuracy_aggregates(), F.avg("confidence").alias("avg_confidence"))
        .select(
            "bin",
            "texts",
            "avg_confidence",
            (F.col("correct") / F.col("texts")).alias("accuracy"),
            (covered_count / window_sum("texts")).alias("coverage_from"),
            (F.sum("correct").over(cumulative_window) / covered_count).alias(
                "accuracy_from"
            ),
        )
    )


def auc_by_label(model: Model, texts: DataFrame) -> DataFrame:
    """Compute the one-vs-rest ROC AUC for each label. Tied scores count as half.

    Avoids a pairwise join: the positives at each score level outrank all negatives at lower levels.
    """
    labelled_df = filter_known_labels(model, texts).withColumnRenamed(
        "label", "hand_label"
    )
    positive = F.col("label") == F.col("hand_label")
    cumulative_negatives = F.sum("negatives").over(
        Window.partitionBy("label").orderBy("level")
    )
    counts = (
        model.posteriors(labelled_df, "hand_label")
        .groupBy(
            "label", F.floor(F.col("posterior") * _SCORE_LEVELS + 0.5).alias("level")
        )
        .agg(
            F.count_if(positive).alias("positives"),
            F.count_if(~positive).alias("negatives"),
        )
        .withColumn(
            "wins", F.col("positives") * (cumulative_negatives - F.col("negatives") / 2)
        )
        .groupBy("label")
        .agg(*[F.sum(name).alias(name) for name in ("positives", "negatives", "wins")])
    )
    num_pairs = F.col("positives").cast("double") * F.col("negatives")
    return _fill_missing_labels(model, counts).select(
        "label", "positives", "negatives", F.try_divide("wins", num_pairs).alias("auc")
    )


def prediction_changes(model: Model, log: DataFrame) -> DataFrame:
    """Rescore the log and return the row count and mean confidences per old and new label."""
    previous_df = log.select(
        "text",
        F.col("predicted_label").alias("old_label"),
        F.col("confidence").alias("stored"),
    )
    return (
        model.score(previous_df)
        .groupBy("old_label", F.col("predicted_label").alias("new_label"))
        .agg(
            F.count("*").alias("predictions"),
            F.avg("stored").alias("old_confidence"),
            F.avg("confidence").alias("new_confidence"),
        )
    )


def _fill_missing_labels(model: Model, counts: DataFrame) -> DataFrame:
    """Return counts by `label`, filling in zeros for null counts and missing model labels."""
    labels_df = counts.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(model.labels))).alias("label")
    )
    return (
        counts.unionByName(labels_df, allowMissingColumns=True)
        .groupBy("label")
        .agg(
            *[
                F.coalesce(F.sum(name), F.lit(0)).alias(name)
                for name in counts.columns[1:]
            ]
        )
    )
