"""Tests for Wu-Manber search against a brute-force n-gram search."""

import random

import pytest

from talante.cluster import create_small_df
from talante.llm import decontamination
from tests.comparing import get_physical_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
    split_words,
)

ITEMS_SCHEMA = "item_id bigint, text string"
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def reference_hits(texts, items, size):
    ids_by_ngram = {}
    for item_id, text in items:
        words = split_words(text, WORD_PATTERN)
        for start in range(max(len(words) - size + 1, bool(words))):
            ids_by_ngram.setdefault(tuple(words[start : start + size]), set()).add(
                item_id
            )
    for text in texts:
        words = split_words(text, WORD_PATTERN)
        hit_positions = set()
        matched_ids = set()
        for length in set(map(len, ids_by_ngram)):
            for start in range(len(words) - length + 1):
                if ids := ids_by_ngram.get(tuple(words[start : start + length])):
                    hit_positions.update(range(start, start + length))
                    matched_ids |= ids
        yield len(words), len(hit_positions), sorted(map(str, matched_ids - {None}))


@pytest.mark.parametrize(
    ("vocabulary", "size", "part_bytes"), [(5000, 10, 10**6), (8, 6, 500)]
)
def test_hits_match_brute_force_search(
    spark, as_if_large, vocabulary, size, part_bytes
):
    rng = random.Random(vocabulary)
    items = [
        (i, generate_text(rng, rng.randrange(4, 30), vocabulary)) for i in range(30)
    ]
    items += [
        (100, items[0][1]),
        items[1],
        (2, "été straße"),
        (None, "One"),
        (5, None),
        (6, "?!"),
    ]
    texts = [*EDGE_CASE_TEXTS, "Été, été-straße!", f"{items[0][1]} " * 2000]
    for _, text in items[:30]:
        words = text.upper().split()
        split_at = rng.randrange(len(words))
        texts.append(
            f"{generate_text(rng, rng.randrange(400), vocabulary)} {', '.join(words[split_at:])} end"
        )
        # An item must not match across the boundary between two consecutive documents.
        texts += [" ".join(words[:split_at]), " ".join(words[split_at:]), text]
    benchmark_df = create_small_df(spark, items, ITEMS_SCHEMA)
    actual = collect_sorted_by_id(
        decontamination.with_benchmark_matches(
            documents(spark, texts), benchmark_df, size, part_bytes
        )
    )
    expected = list(reference_hits(texts, items, size))
    assert [(row.n_words, row.n_hit, row.item_ids) for row in actual] == expected


def test_spans_cover_consecutive_matched_words(spark):
    text = "🙂 é: A-b  c, d; other. b c ñ"
    benchmark_df = create_small_df(spark, [(1, "a b c d"), (2, "b c ñ")], ITEMS_SCHEMA)
    actual = decontamination.with_benchmark_matches(
        documents(spark, [text]), benchmark_df, 3
    ).first()
    assert [text[start:end] for start, end in actual.hit_spans] == [
        "A-b  c, d",
        "b c ñ",
    ]


def test_drops_only_contaminated_rows_without_shuffle(spark):
    docs_df = documents(spark, ["a leak", None, "clean", "clean"], [1, None, 3, 3])
    docs_df = with_conflicting_columns(docs_df, "n_hit", "row")
    clean_df = decontamination.drop_contaminated(
        docs_df, create_small_df(spark, [(1, "Leak")], ITEMS_SCHEMA)
    )
    assert (
        clean_df.collect() == docs_df.collect()[1:]
        and clean_df.columns == docs_df.columns
    )
    assert "Exchange" not in get_physical_plan(clean_df)


def test_handles_empty_inputs(spark):
    empty_df = create_small_df(spark, [], ITEMS_SCHEMA)
    no_words_df = create_small_df(spark, [(1, "...")], ITEMS_SCHEMA)
    assert (
        decontamination.with_benchmark_matches(documents(spark, ["a b"]), empty_df)
        .first()
        .n_hit
        == 0
    )
    assert (
        decontamination.with_benchmark_matches(documents(spark, [None]), no_words_df)
        .first()
        .n_hit
        == 0
    )
    assert (
        decontamination.with_benchmark_matches(
            documents(spark, []), no_words_df
        ).collect()
        == []
    )
