"""Multinomial Naive Bayes on hashed TF-IDF features."""

import hashlib
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import NaiveBayesModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from talante.cluster import create_small_df
from talante.functions import scores
from talante.operators import naive_bayes
from talante.operators.counts import TermCounts, training_rows
from talante.operators.features import Featurizer, explode_buckets, scale_vector

DEFAULT_SMOOTHING = 1.0

# Probabilities below this are close to double-precision underflow and are reported as zero.
_EPSILON = 1e-300


def count_terms(corpus: DataFrame, featurizer: Featurizer) -> TermCounts:
    """Compute term counts in one pass over the rows with non-null `text` and `label`."""
    return TermCounts.of(featurizer.with_tf(training_rows(corpus)), featurizer.width)


def count_buckets(corpus: DataFrame, featurizer: Featurizer) -> TermCounts:
    """Compute term counts with all labels merged into one, which is sufficient for the IDF."""
    return count_terms(training_rows(corpus).withColumn("label", F.lit("")), featurizer)


def fit(
    corpus: DataFrame,
    featurizer: Featurizer | None = None,
    smoothing: float = DEFAULT_SMOOTHING,
) -> "Model":
    """Train a model on the rows with non-null `text` and `label`. Supports any label set."""
    featurizer = featurizer or Featurizer()
    return Model(featurizer, count_terms(corpus, featurizer), smoothing)


def tfidf_rows(features: DataFrame, counts: TermCounts, *keep: str) -> DataFrame:
    """Return the `keep` columns, `bucket`, `doc_freq` and `weight` for each non-zero `tf` entry."""
    idf_table = pa.table(
        {
            "bucket": np.arange(counts.width, dtype=np.int32),
            "doc_freq": counts.doc_freq,
            "idf": counts.idf,
        }
    )
    return (
        explode_buckets(features, *keep)
        .join(F.broadcast(features.sparkSession.createDataFrame(idf_table)), "bucket")
        .select(
            *keep,
            "bucket",
            "doc_freq",
            (F.col("amount") * F.col("idf")).alias("weight"),
        )
    )


@dataclass(frozen=True, eq=False)
class Model:
    """A trained classifier. Scores batch and streaming DataFrames row by row in the JVM.

    Attributes:
        featurizer: the feature extraction settings used for training.
        counts: the term counts of the training corpus.
        smoothing: additive smoothing applied to every count, including those of the priors.
        version: the version in the model store that it was saved to or loaded from.
    """

    featurizer: Featurizer
    counts: TermCounts
    smoothing: float = DEFAULT_SMOOTHING
    version: int | None = None

    def __post_init__(self):
        self.counts.require_labels()
        if self.smoothing <= 0:
            raise ValueError(f"smoothing must be positive, not {self.smoothing}")

    @property
    def labels(self) -> tuple[str, ...]:
        """The labels, most frequent first. All score arrays use this order."""
        return self.counts.labels

    @property
    def log_priors(self) -> np.ndarray:
        """The natural logarithm of each label's smoothed prior probability."""
        return self.mllib_model.pi.toArray()

    @property
    def log_likelihoods(self) -> np.ndarray:
        """The natural logarithm of each bucket's probability, one row per label."""
        return self.mllib_model.theta.toArray()

    def knows(self, label: Column) -> Column:
        """Return whether `label` exactly matches one of the model's labels."""
        return label.isin(list(self.labels))

    def updated(self, new_corpus: DataFrame) -> "Model":
        """Return a model equivalent to retraining on both corpora, reading only `new_corpus`."""
        counts = self.counts + count_terms(new_corpus, self.featurizer)
        return Model(self.featurizer, counts, self.smoothing)

    def score(self, df: DataFrame) -> DataFrame:
        """Add `predicted_label` and `confidence` from the nullable `text` column."""
        return self.score_features(self.featurizer.with_tf(df)).drop("tf", "log_scores")

    def score_features(self, features: DataFrame) -> DataFrame:
        """Add `log_scores`, `predicted_label` and `confidence` from the `tf` column."""
        log_scores = F.col("log_scores")
        return self.with_log_scores(features).withColumns(
            {
                "predicted_label": self.verdict(log_scores),
                "confidence": scores.confidence(log_scores),
            }
        )

    def with_log_scores(
        self, features: DataFrame, tf_col: str = "tf", into: str = "log_scores"
    ) -> DataFrame:
        """Add an array column of each label's log prior plus its weighted log likelihoods."""
        tfidf_df = scale_vector(features, self.counts.idf, tf_col, "_tfidf")
        scored_df = naive_bayes.with_log_scores(
            self.mllib_model, tfidf_df, "_tfidf", into
        )
        return scored_df.drop("_tfidf")

    def verdict(self, log_scores: Column) -> Column:
        """Return the most likely label, breaking ties in favour of the more frequent one."""
        return scores.label_at(scores.argmax(log_scores), self.labels)

    def posteriors(self, df: DataFrame, *keep: str) -> DataFrame:
        """Return one row per text and `label`, with `log_score`, `posterior` and `is_predicted`."""
        log_scores = F.col("log_scores")
        posterior = F.col("posterior")
        label_scores = F.arrays_zip(
            log_scores.alias("log_score"),
            scores.posteriors(log_scores).alias("posterior"),
        )
        return (
            self.with_log_scores(self.featurizer.with_tf(df))
            .withColumn("best", scores.argmax(log_scores))
            .select(
                *keep, "best", F.posexplode(label_scores).alias("label_index", "scores")
            )
            .select(*keep, "best", "label_index", "scores.*")
            .select(
                *keep,
                scores.label_at(F.col("label_index"), self.labels).alias("label"),
                "log_score",
                F.when(posterior < _EPSILON, 0.0)
                .otherwise(posterior)
                .alias("posterior"),
                (F.col("label_index") == F.col("best")).alias("is_predicted"),
            )
        )

    def describe(self, spark: SparkSession) -> DataFrame:
        """Return training statistics per label: `texts`, `terms` and `buckets_used`."""
        label_stats = zip(self.labels, self.counts.label_texts, self.counts.occurrences)
        rows = [
            (
                self.version,
                label,
                num_texts,
                term_counts.sum(),
                np.count_nonzero(term_counts),
            )
            for label, num_texts, term_counts in label_stats
        ]
        schema = "model_version int, label string, texts double, terms double, buckets_used int"
        return create_small_df(spark, rows, schema)

    def parameters(self, spark: SparkSession) -> DataFrame:
        """Return `label_index`, `idf`, `log_prior` and `log_likelihood` per label and bucket."""
        shape = (len(self.labels), self.counts.width)
        label_index, bucket = np.indices(shape, dtype=np.int32).reshape(2, -1)
        columns = {
            "label": pa.array(self.labels).take(label_index),
            "bucket": bucket,
            "label_index": label_index,
            "idf": self.counts.idf[bucket],
            "log_prior": self.log_priors[label_index],
            "log_likelihood": self.log_likelihoods[label_index, bucket],
        }
        return spark.createDataFrame(pa.table(columns))

    @cached_property
    def digest(self) -> str:
        """A content hash of the model's settings and counts, independent of its saved version."""
        settings = (
            self.featurizer,
            sorted(self.featurizer.stop_words),
            self.labels,
            self.smoothing,
        )
        digest = hashlib.sha256(repr(settings).encode())
        for sums in (
            self.counts.label_texts,
            self.counts.occurrences,
            self.counts.doc_freq,
        ):
            digest.update(sums.tobytes())
        return digest.hexdigest()[:16]

    @cached_property
    def mllib_model(self) -> NaiveBayesModel:
        """The underlying MLlib model that scores TF-IDF vectors. Built on first use."""
        counts = self.counts
        tfidf_sums = counts.occurrences * counts.idf
        return naive_bayes.from_sums(counts.label_texts, tfidf_sums, self.smoothing)
