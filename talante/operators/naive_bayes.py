"""MLlib multinomial Naive Bayes, fitted on per-class aggregates instead of one row per text."""

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def from_sums(
    class_counts: np.ndarray, feature_sums: np.ndarray, smoothing: float
) -> NaiveBayesModel:
    """Fit a model from the text count and the row of `feature_sums` for each class.

    Fitting on each class's mean vector, weighted by its size, gives the same model as fitting on
    all its texts.
    """
    per_class = pa.table(
        {
            "index": np.arange(len(class_counts)),
            "texts": class_counts,
            "mean": list(feature_sums / class_counts[:, np.newaxis]),
        }
    )
    training_df = (
        SparkSession.active()
        .createDataFrame(per_class)
        .select(
            class_column(F.col("index"), len(class_counts)),
            "texts",
            array_to_vector(F.col("mean")).alias("_features"),
        )
    )
    estimator = NaiveBayes(
        smoothing=smoothing,
        featuresCol="_features",
        labelCol="_class",
        weightCol="texts",
        rawPredictionCol="_raw",
        probabilityCol="",
        predictionCol="",
    )
    return estimator.fit(training_df.coalesce(1))


def with_log_scores(
    model: NaiveBayesModel, df: DataFrame, features_col: str, into: str = "log_scores"
) -> DataFrame:
    """Add an array of per-class scores: the log prior plus the feature-weighted log likelihoods."""
    scored = model.transform(df.withColumn("_features", F.col(features_col)))
    return scored.withColumn(into, vector_to_array(F.col("_raw"))).drop(
        "_features", "_raw"
    )


def class_column(label_index: Column, num_classes: int) -> Column:
    """Build the MLlib label column `_class`. Its class-count metadata avoids an extra scan."""
    metadata = {"ml_attr": {"type": "nominal", "num_vals": num_classes}}
    return label_index.cast("double").alias("_class", metadata=metadata)
