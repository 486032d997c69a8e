"""Sufficient statistics for a TF-IDF Naive Bayes model.

The IDF is one factor per bucket, so it can be applied after aggregation instead of before. One pass
over a corpus then yields the label set, the IDF and the likelihoods together, and the counts of
two corpora add up to those of their union.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talante.cluster import MAX_CELLS, TooLargeError, collect_small
from talante.functions import scores, vectors

# Sentinel bucket emitted once per text, so that aggregating by bucket also counts texts.
TEXT_BUCKET = -1


def training_rows(corpus: DataFrame) -> DataFrame:
    """Drop rows with a null `text` or `label`. Duplicates and texts without tokens are kept."""
    return corpus.filter(F.col("text").isNotNull() & F.col("label").isNotNull())


def explode_buckets(features: DataFrame, *keep: str | Column) -> DataFrame:
    """Explode `tf` plus a `TEXT_BUCKET` entry into `bucket` and `amount`, retaining `keep`."""
    sentinel = F.struct(F.lit(TEXT_BUCKET).alias("bucket"), F.lit(1.0).alias("amount"))
    return features.select(
        *keep, F.inline(F.array_append(vectors.entries(F.col("tf")), sentinel))
    )


def sum_by_bucket(features: DataFrame, *by: str) -> DataFrame:
    """Aggregate term `occurrences` and document frequency (`texts`) per group and `bucket`."""
    return (
        explode_buckets(features, *by)
        .groupBy(*by, "bucket")
        .agg(F.sum("amount").alias("occurrences"), F.count("*").alias("texts"))
    )


def expected_counts(
    df: DataFrame, num_classes: int, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return per-class text and bucket counts, weighting rows by posteriors from `log_scores`."""
    posteriors_df = df.select(
        "tf", scores.posteriors(F.col("log_scores")).alias("shares")
    )
    agg_exprs = [F.expr(f"sum(amount * shares[{i}])") for i in range(num_classes)]
    sums = collect_small(
        explode_buckets(posteriors_df, "shares").groupBy("bucket").agg(*agg_exprs),
        "buckets",
    )
    buckets, *class_counts = (column.to_numpy() for column in sums.columns)
    # TEXT_BUCKET (-1) indexes the extra last column.
    expected = np.zeros((num_classes, width + 1))
    expected[:, buckets] = class_counts
    return expected[:, -1], expected[:, :-1]


@dataclass(frozen=True, eq=False)
class TermCounts:
    """Aggregated corpus counts. Their size is labels times buckets, regardless of corpus size.

    Attributes:
        labels: sorted by descending frequency, with ties in code-point order.
        label_texts: text count per label. Fractional if texts count towards several labels.
        occurrences: term occurrences per label and bucket.
        texts: the number of texts used to compute the IDF.
        doc_freq: the document frequency of each bucket among those texts.
    """

    labels: tuple[str, ...]
    label_texts: np.ndarray
    occurrences: np.ndarray
    texts: int
    doc_freq: np.ndarray

    @classmethod
    def of(cls, features: DataFrame, width: int) -> "TermCounts":
        """Compute counts from `label` and `tf`. Map-side aggregation makes this robust to skew."""
        sums = collect_small(
            sum_by_bucket(features, "label"), "pairs of label and bucket"
        )
        return cls.from_sums(sums, width)

    @classmethod
    def from_sums(cls, sums: pa.Table, width: int) -> "TermCounts":
        """Build counts from the collected result of `sum_by_bucket` grouped by label."""
        encoded = sums["label"].combine_chunks().dictionary_encode()
        labels = encoded.dictionary.to_pylist()
        check_model_size(len(labels), width)

        # TEXT_BUCKET (-1) indexes the extra last column.
        indices = encoded.indices.to_numpy(), sums["bucket"].to_numpy()
        occurrences = np.zeros((len(labels), width + 1))
        occurrences[indices] = sums["occurrences"].to_numpy()
        texts = np.zeros(width + 1, dtype=np.int64)
        np.add.at(texts, indices[1], sums["texts"].to_numpy())
        return cls._ranked(
            labels, occurrences[:, -1], occurrences[:, :-1], int(texts[-1]), texts[:-1]
        )

    @property
    def width(self) -> int:
        """The number of buckets."""
        return len(self.doc_freq)

    @property
    def idf(self) -> np.ndarray:
        """The inverse document frequency of each bucket. Unused buckets get the highest weight."""
        return np.log((self.texts + 1) / (self.doc_freq + 1))

    def require_labels(self) -> None:
        """Raise `ValueError` if the corpus had no valid training rows."""
        if not self.labels:
            raise ValueError("the corpus has no row with both a text and a label")

    def __add__(self, other: "TermCounts") -> "TermCounts":
        return self._combined(other, 1)

    def __sub__(self, other: "TermCounts") -> "TermCounts":
        """Subtract the counts of a subset of the corpus, dropping labels with no texts left."""
        return self._combined(other, -1)

    def _combined(self, other: "TermCounts", sign: int) -> "TermCounts":
        if self.width != other.width:
            raise ValueError(
                f"cannot add counts of widths {self.width} and {other.width}"
            )
        label_ids = {
            label: i
            for i, label in enumerate(dict.fromkeys(self.labels + other.labels))
        }
        check_model_size(len(label_ids), self.width)
        label_texts = np.zeros(len(label_ids))
        occurrences = np.zeros((len(label_ids), self.width))
        for operand, factor in ((self, 1), (other, sign)):
            indices = [label_ids[label] for label in operand.labels]
            label_texts[indices] += factor * operand.label_texts
            occurrences[indices] += factor * operand.occurrences
        texts = self.texts + sign * other.texts
        doc_freq = self.doc_freq + sign * other.doc_freq
        return self._ranked(list(label_ids), label_texts, occurrences, texts, doc_freq)

    @classmethod
    def _ranked(
        cls,
        labels: Sequence[str],
        label_texts: np.ndarray,
        occurrences: np.ndarray,
        texts: int,
        doc_freq: np.ndarray,
    ) -> "TermCounts":
        order = sorted(
            np.flatnonzero(label_texts), key=lambda i: (-label_texts[i], labels[i])
        )
        sorted_labels = tuple(labels[i] for i in order)
        return cls(
            sorted_labels, label_texts[order], occurrences[order], texts, doc_freq
        )


def check_model_size(labels: int, width: int) -> None:
    """Raise `TooLargeError` if the model is too large to broadcast to every task."""
    if labels * width > MAX_CELLS:
        raise TooLargeError(
            f"{labels:,} labels by {width:,} buckets exceed {MAX_CELLS:,} parameters;"
            " are the text and label columns swapped?"
        )
