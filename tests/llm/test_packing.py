"""Test that sequence packing preserves all tokens, respects capacity and keeps padding low."""

import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from talante.cluster import create_small_df
from talante.llm import packing, tokens
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)

PIECES_SCHEMA = "doc_id bigint, start bigint, length bigint"
FRAGMENTS = [
    *"aZ1 .,!?'\n\t\x1c\u00a0\u0301İΣé世🙂",
    "'s",
    "'LL",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


def tokenizer_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def assert_gapless(rows, capacity):
    lengths = Counter()
    for row in sorted(rows, key=lambda row: (row.sequence_id, row.offset)):
        assert row.offset == lengths[row.sequence_id]
        lengths[row.sequence_id] += row.length
    assert (
        sorted(lengths) == list(range(len(lengths)))
        and max(lengths.values()) <= capacity
    )
    return len(lengths)


@pytest.fixture(scope="module")
def word_tokenizer():
    tokenizer = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    return tokenizer, tokens.Encoder(tokenizer.to_str())


@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1, max_size=4)
)
@settings(deadline=None, max_examples=500)
def test_per_word_encoding_matches_full_text_encoding(word_tokenizer, texts):
    tokenizer, encoder = word_tokenizer
    ids, offsets = encoder.by_word(pa.array(texts))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


def test_words_are_reencoded_after_cache_eviction(word_tokenizer, monkeypatch):
    monkeypatch.setattr(tokens, "_CACHE_BYTES", 500)
    _, encoder = word_tokenizer
    for seed in range(10):
        texts = pa.array([generate_text(random.Random(seed), 100), None])
        assert encoder.by_word(texts)[0].tolist() == encoder.whole(texts)[0].tolist()


@given(st.dictionaries(st.integers(1, 20), st.integers(1, 15)))
@settings(deadline=None)
def test_patterns_match_naive_worst_fit_decreasing(histogram):
    pack_lengths = []
    for length in sorted(Counter(histogram).elements(), reverse=True):
        if pack_lengths and min(pack_lengths) + length <= 20:
            pack_lengths[pack_lengths.index(min(pack_lengths))] += length
        else:
            pack_lengths.append(length)
    patterns = packing.shortest_pack_first(histogram, 20)
    packed_counts = Counter()
    for pattern in patterns:
        packed_counts.update(
            {length: copies * pattern.count for length, copies in pattern.runs}
        )
    assert packed_counts == histogram
    assert sorted(p.used for p in patterns for _ in range(p.count)) == sorted(
        pack_lengths
    )


def test_pattern_count_is_bounded_for_large_corpus():
    histogram = {length: 10**13 // (length + 200) ** 2 for length in range(1, 4097)}
    patterns = packing.shortest_pack_first(histogram)
    assert len(patterns) <= 3 * 4096
    total_capacity = 4096 * sum(pattern.count for pattern in patterns)
    assert (
        sum(pattern.used * pattern.count for pattern in patterns)
        > 0.999 * total_capacity
    )


@pytest.mark.parametrize(
    ("name", "by_word"), [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_documents_round_trip_through_packed_sequences(spark, name, by_word):
    rng = random.Random(1)
    texts = EDGE_CASE_TEXTS + [
        generate_text(rng, int(2000 ** rng.random())) for _ in range(60)
    ]
    pieces = tokens.token_pieces(
        documents(spark, texts), tokenizer_file(name), 2, 128, by_word
    )
    packed = packing.pack(pieces, 128)
    rows = sorted(packed.collect(), key=lambda row: row.start)
    sequences = dict(
        packing.build_sequences(packed).select("sequence_id", "token_ids").collect()
    )
    restored = [[] for _ in texts]
    for row in rows:
        ids = np.frombuffer(sequences[row.sequence_id], "<u4")
        restored[row.doc_id] += ids[row.offset : row.offset + row.length].tolist()
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    encodings = [
        tokenizer.encode(text or "", add_special_tokens=False) for text in texts
    ]
    assert restored == [encoding.ids + [2] for encoding in encodings]
    assert all(row.doc_tokens == len(restored[row.doc_id]) for row in rows)
    assert assert_gapless(rows, 128) * 128 < 1.03 * sum(map(len, restored))


def test_per_word_encoding_rejects_whitespace_sensitive_tokenizer(spark):
    with pytest.raises(ValueError, match="each word"):
        tokens.token_pieces(
            documents(spark, []), tokenizer_file("byte_bpe_50k.json"), 2, 8, True
        )


def test_handles_skewed_lengths_duplicate_rows_and_null_ids(spark, as_if_large):
    rows = (
        [(i, 0, 10) for i in range(600)]
        + [(None, 0, 10), (1, 0, 10)] * 100
        + [(0, 0, 100)]
    )
    pieces = with_conflicting_columns(
        create_small_df(spark, rows, PIECES_SCHEMA), "offset", "rank", "piece", "salt"
    )
    packed = packing.pack(pieces, 100).collect()
    assert Counter(row[:3] for row in packed) == Counter(rows)
    assert assert_gapless(packed, 100) == 81 and {row.rank for row in packed} == {
        "mine"
    }


def test_handles_empty_input_and_rejects_oversized_pieces(spark):
    assert packing.pack(create_small_df(spark, [], PIECES_SCHEMA)).collect() == []
    with pytest.raises(ValueError, match="between 1 and 4096"):
        packing.pack(create_small_df(spark, [(1, 0, 4097)], PIECES_SCHEMA))
