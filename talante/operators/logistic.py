"""Logistic regression on the same features, as an alternative to Naive Bayes."""

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talante.cluster import cached
from talante.functions import scores
from talante.operators.counts import TermCounts, training_rows
from talante.operators.features import Featurizer, scale_vector
from talante.operators.naive_bayes import class_column


@dataclass(frozen=True, eq=False)
class LogisticModel:
    """A fitted multinomial logistic regression with its featurizer and IDF weights."""

    featurizer: Featurizer
    counts: TermCounts
    regression: LogisticRegressionModel

    def score(self, df: DataFrame) -> DataFrame:
        """Score the nullable `text` column, adding `predicted_label` and `confidence`."""
        features = scale_vector(
            self.featurizer.with_tf(df), self.counts.idf, "tf", "_tfidf"
        )
        probabilities = F.col("_shares")
        label = scores.label_at(scores.argmax(probabilities), self.counts.labels)
        return (
            self.regression.transform(features)
            .withColumn("_shares", vector_to_array(F.col("_probability")))
            .withColumns(
                {"predicted_label": label, "confidence": F.array_max(probabilities)}
            )
            .drop("tf", "_tfidf", "_probability", "_shares")
        )


def fit_logistic(
    corpus: DataFrame,
    featurizer: Featurizer,
    reg_param: float = 0.01,
    max_iterations: int = 15,
) -> LogisticModel:
    """Train on the complete rows of a corpus, with L2 regularization strength `reg_param`.

    Regularization applies on the TF-IDF scale. Standardizing the features would under-penalize
    rare hash buckets, which are mostly typos.
    """
    with cached(
        featurizer.with_tf(training_rows(corpus)).select("label", "tf")
    ) as features:
        counts = TermCounts.of(features, featurizer.width)
        counts.require_labels()
        label_index = F.array_position(F.lit(list(counts.labels)), F.col("label")) - 1
        training_df = scale_vector(features, counts.idf, "tf", "_tfidf").select(
            class_column(label_index, len(counts.labels)), "_tfidf"
        )
        estimator = LogisticRegression(
            family="multinomial",
            regParam=reg_param,
            standardization=False,
            maxIter=max_iterations,
            tol=1e-4,
            featuresCol="_tfidf",
            labelCol="_class",
            probabilityCol="_probability",
            rawPredictionCol="",
            predictionCol="",
        )
        return LogisticModel(featurizer, counts, estimator.fit(training_df))
