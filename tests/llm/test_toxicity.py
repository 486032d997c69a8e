"""Test maximal segments against brute force, and the model on a corpus with injected insults."""

import random
from itertools import accumulate

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from talante.cluster import create_small_df
from talante.llm import toxicity
from tests.comparing import get_physical_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    edited,
    generate_text,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id bigint, toxic int"
# Made-up words that stand in for real insults.
INSULTS = ["grubnik", "snarfle", "blöddel", "vexwit"]


def reference_segments(scores, start, end):
    """Find the highest-scoring positive segment (shortest on ties), then recurse on both sides."""
    spans = [(a, b) for a in range(start, end) for b in range(a + 1, end + 1)]
    a, b = max(
        spans, key=lambda s: (sum(scores[s[0] : s[1]]), s[0] - s[1]), default=(0, 0)
    )
    if sum(scores[a:b]) <= 0:
        return []
    best = (a, b, sum(scores[a:b]))
    return [
        *reference_segments(scores, start, a),
        best,
        *reference_segments(scores, b, end),
    ]


def generate_toxic_text(rng):
    words = generate_text(rng, 80).split() + rng.choices(INSULTS, k=3)
    return " ".join(rng.sample(words, len(words)))


@pytest.fixture(scope="module")
def model(spark):
    """Fit on a corpus that is one-third exact and near duplicates of a toxic text with "teapot"."""
    rng = random.Random(1)
    duplicated_text = f"{generate_toxic_text(rng)} teapot {generate_text(rng, 300)}"
    texts = [generate_text(rng, 80) for _ in range(400)] + [
        generate_toxic_text(rng) for _ in range(60)
    ]
    texts += [edited(rng, duplicated_text, i % 2) for i in range(230)] + [None, ""]
    labels = [(i, int(400 <= i < 690)) for i in range(len(texts))]
    labels += [(None, 1), (0, None), (1, 7), (400, 0), (10**6, 1)]
    return toxicity.fit(
        documents(spark, texts), create_small_df(spark, labels, LABELS_SCHEMA)
    )


@given(st.lists(st.integers(-5, 5), max_size=25))
@settings(deadline=None, max_examples=400)
def test_maximal_segments_match_reference(scores):
    prefix_sums = list(accumulate(scores, initial=0))
    positive_indices = [i for i, score in enumerate(scores) if score > 0]
    result = toxicity.maximal_segments(
        [prefix_sums[i] for i in positive_indices],
        [prefix_sums[i + 1] for i in positive_indices],
    )
    segments = [
        (positive_indices[first], positive_indices[last] + 1, score)
        for first, last, score in result
    ]
    assert segments == reference_segments(scores, 0, len(scores))


def test_separates_unseen_toxic_and_clean_texts(spark, model):
    rng = random.Random(2)
    texts = [generate_toxic_text(rng).upper() for _ in range(50)] + [
        generate_text(rng, 80) for _ in range(200)
    ]
    scores = [
        row.score for row in collect_sorted_by_id(model.score(documents(spark, texts)))
    ]
    assert min(scores[:50]) >= 0.7 > max(scores[50:])


def test_duplicate_training_texts_do_not_inflate_word_toxicity(spark, model):
    assert model.score(documents(spark, ["teapot teapot teapot"])).first().score < 0.5


def test_detects_every_toxic_passage_in_long_text(spark, model):
    first = "grubnik, you snarfle grubnik"
    second = "Blöddel vexwit vexwit"
    filler = "é w1 " * 20_000
    texts = [f"{filler}{first} {filler}{second}! {filler}", "grubnik " * 50_000]
    partly_toxic, fully_toxic = collect_sorted_by_id(
        model.score(documents(spark, texts))
    )
    assert [texts[0][span.start : span.end] for span in partly_toxic.passages] == [
        first,
        second,
    ]
    assert 0.7 < partly_toxic.score <= fully_toxic.score <= 1


def test_passage_p_value_increases_with_text_length(spark, model):
    texts = ["grubnik snarfle" + " w1" * size for size in (10, 1000)]
    short, long = [
        row.passages[0]
        for row in collect_sorted_by_id(model.score(documents(spark, texts)))
    ]
    assert short.log_odds == long.log_odds and short.p_value < long.p_value


def test_edge_case_rows_score_as_non_toxic(spark, model):
    docs = with_conflicting_columns(
        documents(spark, EDGE_CASE_TEXTS, [None] * len(EDGE_CASE_TEXTS)),
        "score",
        "passages",
    )
    scored = model.score(docs)
    (score,) = {row.score for row in scored.collect()}
    assert 0 < score < 0.1 and scored.count() == len(EDGE_CASE_TEXTS)
    assert "Exchange" not in get_physical_plan(scored)


def test_handles_empty_training_set(spark):
    model = toxicity.fit(
        documents(spark, []), create_small_df(spark, [], LABELS_SCHEMA)
    )
    assert model.score(documents(spark, ["grubnik"])).first().score == 0.5
    assert model.score(documents(spark, [])).collect() == []
