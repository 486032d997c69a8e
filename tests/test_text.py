"""Tests for text cleaning, tokenization, stop word removal and feature hashing."""

import random
import sys
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from talante.cluster import create_small_df
from talante.functions import text
from talante.functions.stop_words import NEGATIONS, spanish_stop_words
from talante.operators.features import Featurizer
from talante.plans.features.queries import remove_stopwords
from tests import brute_force
from tests.comparing import assert_rows, collect_rows

# Synthetic comments, some deliberately malformed, mapped to their expected cleaned text.
CLEAN_TEXT_CASES = {
    None: "",
    "¡Qué BUEN día, Ñandú!": "qué buen día ñandú",
    "ver HTTPS://a.b/c?d=1 ya": "ver ya",
    "xhttpy z": "x z",
    "http solo": "http solo",
    "www.a.com": "www a com",
    "http://a.b\N{NO-BREAK SPACE}fin": "fin",
    "http://a.b\N{ZERO WIDTH SPACE}fin": "",
    "We've 3.5%": "we ve",
    "garçon Straße": "gar on stra e",
    "cafe\N{COMBINING ACUTE ACCENT}s": "cafe s",
    "a\tb\n\nc": "a b c",
    "123 🙂": "",
    "İyi": "i yi",
}


def texts(spark, values):
    return create_small_df(spark, [(value,) for value in values], "text string")


def test_clean_matches_stepwise_cleaning(spark):
    raw_col = F.col("text")
    stepwise_col = text.collapse_whitespace(
        text.keep_letters(text.strip_links(text.lowercase(raw_col)))
    )
    result_df = texts(spark, CLEAN_TEXT_CASES).select(
        raw_col, text.clean(raw_col).alias("a"), stepwise_col.alias("b")
    )
    assert_rows(
        result_df,
        [(raw, cleaned, cleaned) for raw, cleaned in CLEAN_TEXT_CASES.items()],
    )


def test_clean_matches_python_for_all_unicode_characters(spark):
    characters = [
        chr(code) for code in range(sys.maxunicode + 1) if not 0xD800 <= code <= 0xDFFF
    ]
    chunks = [
        " ".join(f"a{char}b httpx{char}c" for char in characters[start : start + 4096])
        for start in range(0, len(characters), 4096)
    ]
    cleaned_df = texts(spark, chunks).select("text", text.clean(F.col("text")))
    for chunk, actual in collect_rows(cleaned_df):
        assert actual == " ".join(brute_force.terms(chunk))


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(st.lists(st.sampled_from([*"aÑü h\n.", "http", "NO", "tp"])).map("".join))
)
def test_terms_and_term_counts_match_brute_force(spark, values):
    terms_df = Featurizer(["No"]).with_terms(texts(spark, values))
    for value, actual, counts in collect_rows(
        terms_df.withColumn("tally", text.tally(F.col("terms")))
    ):
        assert actual == brute_force.terms(value, {"no"})
        assert {entry["term"]: entry["occurrences"] for entry in counts} == Counter(
            actual
        )


def test_tokenizes_with_custom_alphabet(spark):
    terms_df = Featurizer((), letters="a-zçß").with_terms(
        texts(spark, ["Garçon, Straße, niño"])
    )
    assert terms_df.first().terms == ["garçon", "straße", "ni", "o"]


def test_bigrams_include_stop_words_and_span_punctuation(spark):
    df = texts(spark, ["No. Bueno, sí", "a", None])
    terms_df = Featurizer(["no"], word_pairs=True).with_terms(df)
    assert [row.terms for row in terms_df.collect()] == [
        ["bueno", "sí", "no bueno", "bueno sí"],
        ["a"],
        [],
    ]


def test_default_stop_words(spark):
    stop_words = spanish_stop_words()
    assert len(stop_words) == 310
    assert NEGATIONS | {"ser", "vosotros"} <= stop_words
    assert not {"sentido", "vosostros"} & stop_words


def test_uses_default_stop_words_when_none_are_given(spark, data_dir):
    stop_words = spanish_stop_words()
    expected = [
        (row["message_id"], brute_force.terms(row["text"], stop_words))
        for row in brute_force.table(data_dir, "incoming_texts")
    ]
    assert_rows(remove_stopwords(spark, str(data_dir)), expected)


def test_hash_buckets_for_every_murmur3_tail_length(spark):
    buckets = {
        "a": 611,
        "ok": 1589,
        "bad": 2020,
        "good": 792,
        "bueno": 1934,
        "niño": 1416,
    }
    terms_df = texts(spark, [*buckets, None]).toDF("term")
    assert_rows(Featurizer(()).with_bucket(terms_df), [*buckets.items(), (None, None)])
    assert {word: brute_force.murmur3(word) % 2048 for word in buckets} == buckets


def test_width_must_be_positive():
    with pytest.raises(ValueError, match="width"):
        Featurizer((), width=0)


@pytest.mark.parametrize("width", [2048, 1000, 2**30 + 7])
def test_bucket_expression_matches_hashing_tf(spark, width):
    rng = random.Random(width)
    terms = ["".join(rng.choices("az ñé世🙂\x00", k=i % 12)) for i in range(600)]
    terms_df = create_small_df(
        spark, [(term,) for term in [*terms, None]], "term string"
    )
    featurizer = Featurizer((), width)
    hashed_df = featurizer.with_bucket(terms_df)
    get_bucket = featurizer.bucket_lookup(terms_df)
    expected, actual = zip(
        *collect_rows(hashed_df.select("bucket", get_bucket(F.col("term"))))
    )
    assert actual == expected
