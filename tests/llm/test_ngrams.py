"""Test the n-gram language model against a dictionary-based Kneser-Ney reference."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from talante.llm.ngrams import blocks, model, sorting, tables
from tests.comparing import get_physical_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
    split_words,
)

BEGIN, END = "begin of text", "end of text"
WIDE_KEYS = st.sampled_from([0, 1, 2**20, 2**64 - 1])


class ReferenceKneserNey:
    def __init__(self, texts, order, min_count):
        raw_counts = Counter()
        for text in texts:
            tokens = (BEGIN, *split_words(text), END)
            for end in range(2, len(tokens) + 1):
                raw_counts.update(
                    tokens[start:end] for start in range(max(end - order, 0), end)
                )
        continuation_counts = Counter(ngram[1:] for ngram in raw_counts)
        self.following = defaultdict(dict)
        counts_of_counts = defaultdict(Counter)
        for ngram, count in raw_counts.items():
            count = (
                count
                if len(ngram) == order or ngram[0] == BEGIN
                else continuation_counts[ngram]
            )
            self.following[ngram[:-1]][ngram[-1]] = count
            counts_of_counts[len(ngram)][count] += 1
        self.discounts = {
            size: self.estimate(n) for size, n in counts_of_counts.items()
        }
        self.words = {
            ngram[0]: count for ngram, count in raw_counts.items() if len(ngram) == 1
        }
        self.order, self.min_count = order, min_count

    @staticmethod
    def estimate(n):
        if all(n[k] for k in (1, 2, 3, 4)):
            discounts = [
                k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
                for k in (1, 2, 3)
            ]
            if min(discounts) > 0:
                return discounts
        return [0.5, 1.0, 1.5]

    def probability(self, context, word):
        backoff_prob = (
            self.probability(context[1:], word)
            if context
            else 1 / (len(self.words) + 1)
        )
        if not (counts := self.following.get(context)):
            return backoff_prob
        discounted = {
            next_word: count - self.discounts[len(context) + 1][min(count, 3) - 1]
            for next_word, count in counts.items()
            if not context or count >= self.min_count
        }
        total = sum(counts.values())
        return (
            discounted.get(word, 0) + (total - sum(discounted.values())) * backoff_prob
        ) / total

    def result(self, text):
        tokens = (BEGIN, *split_words(text), END)
        counts = [self.words.get(token, 0) for token in tokens[1:]]
        smoothed_total = sum(self.words.values()) + len(self.words) + 1
        base_score = sum(math.log10((count + 1) / smoothed_total) for count in counts)
        score = sum(
            math.log10(
                self.probability(tokens[max(i - self.order + 1, 0) : i], tokens[i])
            )
            for i in range(1, len(tokens))
        )
        return len(counts), np.count_nonzero(counts), base_score, score


@given(st.lists(st.tuples(WIDE_KEYS, st.integers(0, 9), st.integers(0, 2**40))))
@settings(deadline=None)
def test_partition_and_merge_preserve_counts(rows):
    first_key, second_key, counts = np.array(rows, np.uint64).reshape(-1, 3).T
    partitioned = blocks.hash_partition([first_key, second_key], [counts], shards=3)
    keys, (sums,) = blocks.merge_blocks([row["block"] for row in partitioned] * 2, 2, 1)
    expected = Counter()
    for *key, count in rows:
        expected[tuple(key)] += 2 * count
    assert dict(zip(zip(*[key.tolist() for key in keys]), sums.tolist())) == dict(
        expected
    )


@pytest.mark.parametrize(("held_rows", "packings"), [(10_000, 3), (450, 6)])
def test_buffered_counts_are_serialized_once_per_shard(
    monkeypatch, held_rows, packings
):
    original_pack, packed = blocks._pack, []

    def spy_pack(compressor, columns):
        packed.append(original_pack(compressor, columns))
        return packed[-1]

    monkeypatch.setattr(blocks, "_pack", spy_pack)
    monkeypatch.setattr(blocks, "_COMBINED_ROWS", held_rows)
    words = np.arange(200, 300, dtype=np.uint16)
    emitted = [
        row["block"]
        for row in blocks.combine_and_partition(
            [([words], [np.full(100, 255, "u1")])] * 10, 3
        )
    ]
    assert emitted == packed and len(emitted) == packings
    (keys,), (sums,) = blocks.merge_blocks(emitted, 1, 1)
    assert dict(zip(keys.tolist(), sums.tolist())) == dict.fromkeys(
        range(200, 300), 2550
    )


@given(st.lists(st.integers(0, 40) | st.integers(0, 2**64 - 1)))
def test_sorts_hashes_that_differ_only_in_low_bits(values):
    indices, sorted_values = sorting.sort_with_indices(np.array(values, np.uint64))
    assert [values[i] for i in indices] == sorted_values.tolist() == sorted(values)


def test_ngram_lookups_are_deduplicated(spark, monkeypatch):
    text = "the cat sat on the mat " * 500
    fitted = model.fit(documents(spark, [text]))
    original_search = tables.ShardedTable._search
    lookup_sizes = []

    def spy_search(table, hashes):
        lookup_sizes.append(len(hashes))
        return original_search(table, hashes)

    monkeypatch.setattr(tables.ShardedTable, "_search", spy_search)
    actual = np.concatenate(fitted._score(pa.array([text])))
    np.testing.assert_allclose(
        actual, ReferenceKneserNey([text], 3, 1).result(text), rtol=1e-9
    )
    assert sum(lookup_sizes) < 50


@pytest.mark.parametrize(("order", "min_count"), [(1, 1), (3, 1), (4, 2)])
def test_scores_match_reference(spark, as_if_large, order, min_count):
    rng = random.Random(order)
    training = EDGE_CASE_TEXTS + [
        generate_text(rng, rng.randrange(60), 200) for _ in range(60)
    ]
    training += ["w1 w2 w9"] * 30
    texts = (
        training
        + [generate_text(rng, 30, 400) for _ in range(10)]
        + [generate_text(rng, 1500, 200)]
    )
    fitted = model.fit(documents(spark, training), order, min_count, shard_tokens=400)
    rows = collect_sorted_by_id(fitted.score(documents(spark, texts)))
    reference = ReferenceKneserNey(training, order, min_count)
    actual = [(row.n_tokens, row.n_known, row.base_score, row.score) for row in rows]
    np.testing.assert_allclose(
        actual, [reference.result(text) for text in texts], rtol=1e-9
    )


def test_multi_stage_shuffle_matches_single_stage(spark, monkeypatch):
    docs = documents(
        spark, [generate_text(random.Random(seed), 50, 100) for seed in range(20)]
    )
    expected = collect_sorted_by_id(model.fit(docs).score(docs))
    monkeypatch.setattr(blocks, "_FAN_OUT", 3)
    assert blocks.spans(11) == [4, 2, 1]
    assert (
        collect_sorted_by_id(model.fit(docs, shard_tokens=100).score(docs)) == expected
    )


def test_reference_probabilities_sum_to_one():
    reference = ReferenceKneserNey(
        [generate_text(random.Random(0), 2000, 200)], order=3, min_count=2
    )
    for context in [(BEGIN,), ("w1", "w2"), ("w1", "unseen")]:
        total = sum(
            reference.probability(context, word)
            for word in [*reference.words, "unseen"]
        )
        assert total == pytest.approx(1)


def test_scoring_depends_on_word_order_and_needs_no_shuffle(spark):
    fitted = model.fit(
        documents(spark, ["the cat sat on the mat", "the dog sat on the log"])
    )
    texts = ["the cat sat on the log", "log the on sat cat the"]
    docs = with_conflicting_columns(
        documents(spark, texts, [None, None]), "score", "perplexity"
    )
    scored = fitted.score(docs)
    fluent, scrambled = scored.collect()
    assert fluent.base_score == pytest.approx(scrambled.base_score)
    assert (
        3 * fluent.perplexity < scrambled.perplexity
        and "Exchange" not in get_physical_plan(scored)
    )


def test_handles_empty_training_set(spark):
    fitted = model.fit(documents(spark, []))
    assert fitted.score(documents(spark, ["a b"])).first()[2:] == (3, 0, 0.0, 0.0, 1.0)
    assert fitted.score(documents(spark, [])).collect() == []
