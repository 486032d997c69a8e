"""Detect toxic passages as maximal scoring segments (Ruzzo and Tompa, 1999).

Each word is scored by its log-odds of occurring in a toxic text rather than a clean one, under a
Dirichlet prior. Ordinary words score slightly below zero, so the cumulative sum rises only where
toxic words cluster, and a single linear scan finds every such segment.

In clean text, high-scoring segments follow a Poisson process: `n` words are expected to contain
`K n exp(-lambda s)` segments scoring at least `s` (Karlin and Altschul, 1990). With K and lambda
fitted on clean texts, this extreme value distribution gives each passage a p-value adjusted for
document length.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talante.cluster import broadcast_if_small, prepare_lookup, materialize, spread
from talante.llm import minhash
from talante.llm.words import ALPHANUMERIC, Words, to_list_array, run_starts
from talante.llm.workers import iter_slices, apply_kernel

SAMPLE_ROWS = 50_000
LEXICON_WORDS = 100_000
SIGNIFICANCE = 0.05

# Pseudo-counts per word, split between the classes in proportion to their sizes.
_PRIOR = 2.0
# A word gets its own score only if it is strongly and significantly overrepresented in toxic texts.
_MIN_LOG_ODDS = 1.0
_MIN_G_STATISTIC = 12.0
_DEDUP_KEYS = 2
_SEGMENTS_SCHEMA = (
    "n_words bigint, passages array<struct<start: int, end: int, log_odds: double>>"
)


@dataclass(frozen=True)
class Lexicon:
    """Toxic word hashes and their `log_odds`, whose extra last entry scores all other words."""

    hashes: np.ndarray
    log_odds: np.ndarray

    def with_segments(self, docs: DataFrame) -> DataFrame:
        """Add `n_words`, and all maximal scoring segments as `passages`."""
        return apply_kernel(docs, self._segments, _SEGMENTS_SCHEMA)

    def _segments(self, texts: pa.Array) -> list:
        words = _words(texts)
        lexicon_idx = (
            pc.index_in(words.hashes(), pa.array(self.hashes)).fill_null(-1).to_numpy()
        )
        # Segments can only start and end on toxic words, so the scan skips all other words.
        toxic_idx = np.flatnonzero(lexicon_idx >= 0)
        toxic_scores = self.log_odds[lexicon_idx[toxic_idx]]
        default_score = self.log_odds[-1]
        offsets = [*run_starts(words.text_of(toxic_idx)).tolist(), len(toxic_idx)]
        all_segments = []
        for start, end in zip(offsets, offsets[1:]):
            idx, word_scores = toxic_idx[start:end], toxic_scores[start:end]
            sums_after = (
                np.cumsum(word_scores - default_score)
                + (idx - idx[0] + 1) * default_score
            )
            segments = maximal_segments(
                (sums_after - word_scores).tolist(), sums_after.tolist()
            )
            all_segments += [
                (idx[first], idx[last] + 1, score) for first, last, score in segments
            ]
        first, end, scores = np.array(all_segments).reshape(-1, 3).T
        first, end = first.astype(np.int64), end.astype(np.int64)
        passages = pa.StructArray.from_arrays(
            [*words.spans(first, end), scores], ["start", "end", "log_odds"]
        )
        return [words.counts, to_list_array(words.text_of(first), passages, len(texts))]


@dataclass(frozen=True)
class ExtremeValueDistribution:
    """Null distribution for clean text: `rate` segments per word, with exponential score `decay`."""

    rate: float
    decay: float

    def p_value(self, passage: Column) -> Column:
        """Return the probability of an equal or higher score in a clean text of `n_words` words."""
        return -F.expm1(-F.exp(self._log_expected(passage)))

    def evidence(self) -> Column:
        """Return the total surprisal of the significant `passages`, in nats.

        Falls back to the highest surprisal if no passage is significant.
        """

        def surprisal(passage: Column) -> Column:
            return -F.coalesce(
                F.log(self.p_value(passage)), self._log_expected(passage)
            )

        surprisals = F.transform("passages", surprisal)
        significant = F.filter(surprisals, lambda nats: nats >= -math.log(SIGNIFICANCE))
        total = F.aggregate(significant, F.lit(0.0), lambda acc, nats: acc + nats)
        return F.greatest(total, F.array_max(surprisals))

    def _log_expected(self, passage: Column) -> Column:
        return F.log(self.rate * F.col("n_words")) - self.decay * passage.log_odds


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, its null distribution and a logistic calibration from evidence to probability."""

    lexicon: Lexicon
    law: ExtremeValueDistribution
    intercept: float
    slope: float

    def score(self, docs: DataFrame) -> DataFrame:
        """Add `n_words`, the toxicity probability `score` and the significant `passages`.

        Each passage has `start` and `end` in code points, `log_odds` and `p_value`. A null or empty
        text gets the same score as any text without toxic words.
        """
        logit = self.intercept + self.slope * F.log1p(self.law.evidence())
        passages = F.transform(
            "passages", lambda x: x.withField("p_value", self.law.p_value(x))
        )
        return self.lexicon.with_segments(docs).withColumns(
            {
                "score": 1 / (1 + F.exp(-logit)),
                "passages": F.filter(passages, lambda x: x.p_value <= SIGNIFICANCE),
            }
        )


def fit(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = SAMPLE_ROWS,
    lexicon_words: int = LEXICON_WORDS,
) -> ToxicityModel:
    """Fit a model on at most `sample_rows` documents whose `doc_id` has `toxic` 0 or 1 in `labels`.

    Null ids and labels are dropped, and conflicting labels resolve to 1. Duplicates and
    near-duplicates count once, as do repeated words within a text. Calibration uses leave-one-out
    scores. If there are no labels, every text scores 0.5.
    """
    sample = _sample_training_texts(docs, labels, sample_rows)
    counts = _WordCounts.of(sample, lexicon_words)
    toxic = counts.lexicon(without_toxic=1).with_segments(sample.filter("toxic"))
    clean = counts.lexicon(without_clean=1).with_segments(sample.filter("NOT toxic"))
    segmented = materialize(toxic.unionByName(clean).drop("text"))
    distribution = _fit_distribution(segmented.filter("NOT toxic"))
    bins = segmented.groupBy(F.round(F.log1p(distribution.evidence()), 2)).agg(
        F.count_if("toxic"), F.count("*")
    )
    return ToxicityModel(
        counts.lexicon(), distribution, *_fit_logistic(sorted(bins.collect()))
    )


def maximal_segments(
    sums_before: list[float], sums_after: list[float]
) -> list[tuple[int, int, float]]:
    """Return (first index, last index, score) for each maximal scoring segment.

    The arguments are the cumulative sums just before and after each positive score. Each candidate
    segment points to the nearest earlier one with a lower starting sum, which keeps the scan linear.
    """
    stack: list[tuple[int, int, int]] = []
    for last, end_sum in enumerate(sums_after):
        first, lower_idx = last, len(stack) - 1
        while lower_idx >= 0:
            prev_first, prev_last, prev_lower_idx = stack[lower_idx]
            if sums_before[prev_first] < sums_before[first]:
                if sums_after[prev_last] >= end_sum:
                    break
                first = prev_first
                del stack[lower_idx:]
            lower_idx = prev_lower_idx
        stack.append((first, last, lower_idx))
    return [
        (first, last, sums_after[last] - sums_before[first]) for first, last, _ in stack
    ]


@dataclass(frozen=True)
class _WordCounts:
    """Per-class document frequencies of candidate toxic words, and the totals over all words."""

    hashes: np.ndarray
    toxic: np.ndarray
    clean: np.ndarray
    all_toxic: int
    all_clean: int

    @classmethod
    def of(cls, sample: DataFrame, max_words: int) -> "_WordCounts":
        partial_counts = sample.mapInArrow(
            _count_words, "word bigint, toxic bigint, clean bigint"
        )
        sums = [F.sum(name).alias(name) for name in ("toxic", "clean")]
        counts = materialize(partial_counts.groupBy("word").agg(*sums))
        all_toxic, all_clean = [(total or 0) + 1 for total in counts.agg(*sums).first()]
        doc_freq = F.col("toxic") + F.col("clean")
        excess = (
            F.col("toxic") - doc_freq * all_toxic / (all_toxic + all_clean)
        ) / F.sqrt(doc_freq)
        candidates = counts.filter((F.col("toxic") > 1) & (excess > 0)).orderBy(
            excess.desc(), "word"
        )
        hashes, toxic, clean = [
            c.to_numpy() for c in candidates.limit(max_words).toArrow().columns
        ]
        return cls(hashes.view(np.uint64), toxic, clean, all_toxic, all_clean)

    def lexicon(self, without_toxic: int = 0, without_clean: int = 0) -> Lexicon:
        """Build the lexicon, optionally subtracting a text's own counts for leave-one-out scores."""
        toxic = self.toxic - without_toxic
        clean = np.maximum(self.clean - without_clean, 0)
        toxic_share = self.all_toxic / (self.all_toxic + self.all_clean)
        log_odds = np.log(
            (toxic / toxic_share + _PRIOR) / (clean / (1 - toxic_share) + _PRIOR)
        )
        g_statistic = 2 * sum(
            observed
            * np.log(np.maximum(observed, 1) / (expected_share * (toxic + clean)))
            for observed, expected_share in (
                (toxic, toxic_share),
                (clean, 1 - toxic_share),
            )
        )
        mask = (log_odds >= _MIN_LOG_ODDS) & (g_statistic >= _MIN_G_STATISTIC)
        default_odds = (1 - toxic[mask].sum() / self.all_toxic) / (
            1 - clean[mask].sum() / self.all_clean
        )
        return Lexicon(
            self.hashes[mask], np.append(log_odds[mask], math.log(default_odds))
        )


def _words(texts: pa.Array) -> Words:
    return Words.of(pc.utf8_lower(texts), ALPHANUMERIC)


def _sample_training_texts(docs: DataFrame, labels: DataFrame, size: int) -> DataFrame:
    """Sample training texts with a boolean `toxic` label, deduplicated per class by MinHash."""
    valid_labels = labels.filter(F.col("toxic").cast("int").isin(0, 1)).dropna(
        subset="doc_id"
    )
    sampled = valid_labels.groupBy("doc_id").agg(
        F.max("toxic").cast("boolean").alias("toxic")
    )
    sampled = sampled.orderBy(F.xxhash64("doc_id")).limit(size)
    texts = spread(docs.select("doc_id", "text"), "doc_id")
    labelled = texts.join(broadcast_if_small(sampled, 2 * size), "doc_id")
    row_id = F.struct("doc_id", F.monotonically_increasing_id().alias("serial")).alias(
        "row"
    )
    hashed = materialize(
        labelled.select("*", row_id, minhash.signature(permutations=_DEDUP_KEYS))
    )
    keys = hashed.select(
        "row", "toxic", F.explode(minhash.band_hashes(_DEDUP_KEYS, 1)).alias("key")
    )
    first_rows = keys.groupBy("key", "toxic").agg(F.min("row").alias("row"))
    deduped = (
        first_rows.groupBy("row")
        .count()
        .filter(F.col("count") == _DEDUP_KEYS)
        .select("row")
    )
    return hashed.join(prepare_lookup(deduped), "row", "semi").select("text", "toxic")


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in iter_slices(batch["text"]):
            words = _words(batch["text"][rows])
            hashes, vocab_idx = words.distinct_hashes()
            doc_idx = np.repeat(np.arange(len(words.counts)), words.counts)
            doc_idx, vocab_idx = np.divmod(
                pc.unique(doc_idx * 2**32 + vocab_idx).to_numpy(), 2**32
            )
            is_toxic = batch["toxic"][rows].to_numpy(zero_copy_only=False)[doc_idx]
            class_masks = (is_toxic, ~is_toxic)
            counts = [
                np.bincount(vocab_idx[mask], minlength=len(hashes))
                for mask in class_masks
            ]
            yield pa.record_batch(
                [hashes.view(np.int64), *counts], ["word", "toxic", "clean"]
            )


def _fit_distribution(clean_docs: DataFrame) -> ExtremeValueDistribution:
    """Fit the null distribution by maximum likelihood.

    Adds one pseudo-segment of score 1, because true log-odds have a decay of 1.
    """
    doc_score = F.aggregate(
        "passages.log_odds", F.lit(0.0), lambda acc, score: acc + score
    )
    sums = clean_docs.agg(
        F.sum("n_words"), F.sum(F.size("passages")), F.sum(doc_score)
    ).first()
    n_words, n_segments, total_score = [(value or 0) + 1 for value in sums]
    return ExtremeValueDistribution(n_segments / n_words, n_segments / total_score)


def _fit_logistic(bins: list[tuple[float, int, int]]) -> tuple[float, float]:
    """Fit a weakly L2-regularised logistic regression on (evidence, toxic count, total) bins."""
    evidence, n_toxic, n_texts = np.array(bins, float).reshape(-1, 3).T
    features = np.stack([np.ones_like(evidence), evidence])
    weights = np.zeros(2)
    ridge = 0.1
    # Use an upper bound on the Hessian of the loss so that steps never overshoot.
    hessian_bound = (features * n_texts / 4) @ features.T + ridge * np.eye(2)
    while True:
        expected = n_texts * np.exp(-np.logaddexp(0, -weights @ features))
        step = np.linalg.solve(
            hessian_bound, features @ (n_toxic - expected) - ridge * weights
        )
        weights += step
        if np.abs(step).max() < 1e-6:
            return float(weights[0]), float(weights[1])
