"""Fit the n-gram language model and score texts with it."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talante.llm.mapped import ArrayFolder
from talante.llm.ngrams.counting import (
    BEGIN,
    SLICE_BYTES,
    NgramCounts,
    Vocabulary,
    count_ngrams,
    count_words,
)
from talante.llm.words import hash_rows
from talante.llm.workers import apply_kernel

ORDER = 3
SHARD_TOKENS = 1_000_000

_RESULT_SCHEMA = "n_tokens bigint, n_known bigint, base_score double, score double"
# Fallback for a corpus that is too small or atypical to estimate discounts from.
_DEFAULT_DISCOUNTS = (0.5, 1.0, 1.5)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model that references its count tables by file name instead of holding them."""

    vocabulary: Vocabulary
    orders: list[NgramCounts]

    def score(self, docs: DataFrame) -> DataFrame:
        """Add each text's log10 probability `score` and its `perplexity`, without a shuffle.

        Also adds `n_tokens`, `n_known` (tokens seen in training) and `base_score` (the log10
        probability under a unigram model with add-one smoothing). A null or empty text is scored as
        a single end token. All unknown words map to one out-of-vocabulary token, whose probability
        is 1 if the model was trained on an empty corpus.
        """
        perplexity = F.pow(10.0, -F.col("score") / F.col("n_tokens"))
        scored = apply_kernel(docs, self._score, _RESULT_SCHEMA, max_bytes=SLICE_BYTES)
        return scored.withColumn("perplexity", perplexity)

    def _score(self, texts: pa.Array) -> list[np.ndarray]:
        ids, counts, bounds = self.vocabulary.encode(texts, len(self.orders) - 1)
        vocab_size = self.vocabulary.types + 1
        probability = np.full(len(ids), 1 / vocab_size)
        # Compute weights once per looked-up row. A token's context is the previous token's row.
        context, context_idx = self.orders[0].followers, 0
        for size, order in enumerate(self.orders, 1):
            total, pruned, *followers = context
            discount = discounts(order.frequencies)
            backoff_mass = pruned + sum(d * n for d, n in zip(discount[1:], followers))
            ngrams = hash_rows(*[np.roll(ids, lag) for lag in reversed(range(size))])
            (count, *context), inverse = order.table.rows(ngrams)
            discounted = count - discount.take(count, mode="clip")
            mass = (
                discounted.take(inverse) + backoff_mass.take(context_idx) * probability
            )
            total = total.take(context_idx)
            np.divide(mass, total, out=probability, where=total > 0)
            context_idx = np.roll(inverse, 1)
        probability = probability[ids != BEGIN]
        unigram_probability = (counts + 1) / (self.vocabulary.tokens + vocab_size)
        token_metrics = [
            np.minimum(counts, 1),
            np.log10(unigram_probability),
            np.log10(probability),
        ]
        return [
            np.diff(bounds),
            *[np.add.reduceat(metric, bounds[:-1]) for metric in token_metrics],
        ]


def fit(
    docs: DataFrame,
    order: int = ORDER,
    min_count: int = 1,
    shard_tokens: int = SHARD_TOKENS,
) -> LanguageModel:
    """Fit a model on the `text` column, tokenizing each text into its words plus an end token.

    Words are split on ASCII whitespace, and A-Z is lowercased. Null texts are treated as empty, and
    duplicate rows are counted each time.

    By default nothing is pruned, and the model files are about as large as the text. If they exceed
    what a machine can cache, raise `min_count` to prune rare n-grams of two or more words and
    reassign all their probability mass to the next lower order.
    """
    spark = docs.sparkSession
    texts = docs.select("text")
    word_folder = ArrayFolder.create(spark, "words")
    ngram_folder = ArrayFolder.create(spark, "ngrams")
    vocabulary = count_words(texts, word_folder)
    word_folder.distribute(spark)
    orders = count_ngrams(
        texts, vocabulary, ngram_folder, order, min_count, shard_tokens
    )
    ngram_folder.distribute(spark)
    return LanguageModel(vocabulary, orders)


def discounts(frequencies: np.ndarray) -> np.ndarray:
    """Estimate the discounts for counts of 0, 1, 2 and 3+ from the counts of counts (1 to 4)."""
    if frequencies.all():
        counts = np.arange(1, 4)
        scale = frequencies[0] / (frequencies[0] + 2 * frequencies[1])
        estimates = counts - (counts + 1) * scale * frequencies[1:] / frequencies[:-1]
        if (estimates > 0).all():
            return np.append(0.0, estimates)
    return np.append(0.0, _DEFAULT_DISCOUNTS)
