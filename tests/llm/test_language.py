"""Tests for language identification: phrase parsing against substring search, and edge cases."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from talante.cluster import create_small_df
from talante.llm import language
from talante.llm.words import sizes_to_offsets
from tests.llm.corpus import collect_sorted_by_id, documents, with_conflicting_columns

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"
# Two synthetic languages that use the same letters in different syllables.
SYLLABLES = {
    "open": ["ka", "ti", "mo", "ré", "su"],
    "shut": ["ak", "it", "om", "ér", "us", "st"],
}


def generate_language_text(rng, lang, num_words):
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=3)) for _ in range(num_words)
    )


def reference_phrases(text, reference):
    num_phrases = start = 0
    while start < len(text):
        end = start + 1
        while end < len(text) and text[start : end + 1] in reference:
            end += 1
        num_phrases, start = num_phrases + 1, end
    return num_phrases


@pytest.fixture(scope="module")
def model(spark):
    """Fit on imbalanced data: two languages at a 100:1 ratio and a third with a single word."""
    rng = random.Random(1)
    rows = [(i, generate_language_text(rng, "open", 50), "open") for i in range(200)]
    rows += [
        (None, generate_language_text(rng, "shut", 100), "shut"),
        (7, "tiny", "tiny"),
        (7, "tiny", "tiny"),
    ]
    rows += [(1, None, "null"), (2, "12 !", "signs"), (3, "unlabelled", None)]
    return language.fit(create_small_df(spark, rows, LABELLED_SCHEMA), sample_rows=40)


@given(
    st.text("abc", max_size=40),
    st.lists(st.text("abcd", max_size=30), min_size=1, max_size=5),
)
@settings(deadline=None)
def test_count_phrases_uses_longest_matches(reference, texts):
    texts = [*texts, texts[0] * 100]
    data = np.frombuffer("".join(texts).encode(), np.uint8)
    offsets = sizes_to_offsets([*map(len, texts)])
    (actual,) = language.count_phrases(
        data, offsets, [language.build_suffix_automaton(reference.encode())]
    )
    chunk_size = language.CHUNK_BYTES
    assert actual.tolist() == [
        sum(
            reference_phrases(text[i : i + chunk_size], reference)
            for i in range(0, len(text), chunk_size)
        )
        for text in texts
    ]


def test_imbalanced_references_do_not_bias_predictions(spark, model):
    rng = random.Random(2)
    expected = ["open", "shut"] * 20
    texts = [generate_language_text(rng, lang, 8).upper() for lang in expected]
    actual = collect_sorted_by_id(model.identify(documents(spark, texts)))
    assert model.languages == ["open", "shut", "tiny"]
    assert [row.lang_pred for row in actual] == expected
    assert all(0.99 < row.score <= 1 for row in actual)


def test_long_text_is_not_truncated(spark, model):
    rng = random.Random(3)
    text = f"{generate_language_text(rng, 'open', 20_000)} {generate_language_text(rng, 'shut', 80_000)}"
    assert model.identify(documents(spark, [text])).first().lang_pred == "shut"


def test_rejects_texts_without_letters_or_in_unknown_script(spark, model):
    texts = [None, "", "12 🙂 !", "Это другой язык", "katimo mosuré", "katimo mosuré"]
    docs_df = with_conflicting_columns(
        documents(spark, texts), "score", "lang_pred", "row"
    )
    actual = collect_sorted_by_id(model.identify(docs_df))
    assert [(row.lang_pred, row.score) for row in actual[:3]] == [("und", 0.0)] * 3
    assert actual[3].lang_pred in model.languages and actual[3].score < 0.5
    assert (
        collect_sorted_by_id(model.keep_identified(docs_df))
        == collect_sorted_by_id(docs_df)[4:]
    )


def test_ties_are_broken_alphabetically(spark):
    same_text_df = create_small_df(
        spark, [(1, "same words", "b"), (2, "same words", "a")], LABELLED_SCHEMA
    )
    actual = language.fit(same_text_df).identify(same_text_df).first()
    assert (actual.lang_pred, actual.score) == ("a", pytest.approx(0.5))


def test_handles_empty_training_set(spark):
    model = language.fit(create_small_df(spark, [], LABELLED_SCHEMA))
    docs_df = documents(spark, ["a", "1"])
    assert {
        (row.lang_pred, row.score) for row in model.identify(docs_df).collect()
    } == {("und", 0.0)}
    assert [row.text for row in model.keep_identified(docs_df).collect()] == ["a"]
