"""Brute-force reference implementation of the classifier, used to verify the Spark jobs."""

import re
from collections import Counter
from collections.abc import Collection, Iterable, Sequence
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq

WIDTH = 2048
_MASK = 0xFFFFFFFF


def table(data_dir: Path, name: str) -> list[dict]:
    """Read all rows of a Parquet table."""
    return pq.read_table(data_dir / f"{name}.parquet").to_pylist()


def read_stop_words(data_dir: Path) -> set[str]:
    """Return the lowercased stop words from `data_dir`."""
    return {row["word"].lower() for row in table(data_dir, "stop_words")}


def terms(text: str | None, stop_words: Collection[str] = ()) -> list[str]:
    """Lowercase a text, split it on URLs and non-letters, and remove stop words."""
    tokens = re.split(r"http\S+|[^a-záéíóúñü]", (text or "").lower())
    return [token for token in tokens if token and token not in stop_words]


@cache
def murmur3(word: str) -> int:
    """Compute MurmurHash3 x86-32 with seed 42."""

    def rotate_left(value: int, bits: int) -> int:
        return (value << bits | value >> 32 - bits) & _MASK

    data, state = word.encode(), 42
    for offset in range(0, len(data), 4):
        block = data[offset : offset + 4]
        state ^= (
            rotate_left(int.from_bytes(block, "little") * 0xCC9E2D51 & _MASK, 15)
            * 0x1B873593
        )
        state &= _MASK
        if len(block) == 4:
            state = (rotate_left(state, 13) * 5 + 0xE6546B64) & _MASK
    state ^= len(data)
    state = (state ^ state >> 16) * 0x85EBCA6B & _MASK
    state = (state ^ state >> 13) * 0xC2B2AE35 & _MASK
    return state ^ state >> 16


def term_counts(texts: Sequence[str | None], stop_words: Collection[str]) -> np.ndarray:
    """Return a dense term-frequency matrix with one row per text and one column per hash bucket."""
    counts = np.zeros((len(texts), WIDTH))
    for row, text in zip(counts, texts):
        for term in terms(text, stop_words):
            row[murmur3(term) % WIDTH] += 1
    return counts


def compute_idf(counts: np.ndarray) -> np.ndarray:
    """Compute the inverse document frequency of each column."""
    return np.log((len(counts) + 1) / ((counts > 0).sum(axis=0) + 1))


def log_softmax(log_scores: np.ndarray) -> np.ndarray:
    """Normalize each row to log probabilities."""
    return log_scores - np.logaddexp.reduce(log_scores, axis=1, keepdims=True)


class DenseModel:
    """Naive Bayes over the dense TF-IDF matrix of the labelled texts in `data_dir`."""

    def __init__(self, data_dir: Path):
        rows = table(data_dir, "labelled_texts")
        rows = [row for row in rows if None not in (row["text"], row["label"])]
        label_counts = Counter(row["label"] for row in rows)
        self.labels = sorted(
            label_counts, key=lambda label: (-label_counts[label], label)
        )
        self._stop_words = read_stop_words(data_dir)
        self._idf = compute_idf(
            term_counts([row["text"] for row in rows], self._stop_words)
        )
        self.examples = self.features(rows)
        self.memberships = np.eye(len(self.labels))[self.indexes(rows)]
        self.fit(self.examples, self.memberships)

    def features(self, rows: Iterable[dict]) -> np.ndarray:
        """Return the TF-IDF vector of each row's text."""
        return term_counts([row["text"] for row in rows], self._stop_words) * self._idf

    def indexes(self, rows: Iterable[dict]) -> list[int]:
        """Return the index of each row's ground-truth label."""
        return [self.labels.index(row["label"]) for row in rows]

    def fit(self, features: np.ndarray, memberships: np.ndarray) -> None:
        """Fit priors and likelihoods, weighting each row of `features` by its label memberships."""
        label_counts = memberships.sum(axis=0) + 1
        feature_sums = memberships.T @ features + 1
        self.priors = label_counts / label_counts.sum()
        self._likelihoods = feature_sums / feature_sums.sum(axis=1, keepdims=True)

    def log_scores(self, features: np.ndarray) -> np.ndarray:
        """Return joint log-likelihoods with one row per text and one column per label."""
        return np.log(self.priors) + features @ np.log(self._likelihoods).T

    def posteriors(self, features: np.ndarray) -> np.ndarray:
        """Return `log_scores` normalized to posterior probabilities."""
        return np.exp(log_softmax(self.log_scores(features)))
