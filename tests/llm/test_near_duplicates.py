"""Tests for SimHash, MinHash and connected components against all-pairs comparison."""

import random

import numpy as np
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from talante.cluster import create_small_df
from talante.llm import minhash, queries, simhash
from talante.llm.components import EDGE_SCHEMA, connected_components, star_edges
from talante.llm.tiles import links_in_buckets
from tests.comparing import assert_rows, get_physical_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    reference_connected_components,
    documents,
    edited,
    generate_text,
    make_shingles,
    with_conflicting_columns,
)


def reference_simhash(text):
    hashes = [
        xxhash.xxh64_intdigest(shingle.encode(), 42)
        for shingle in make_shingles(text, 4)
    ]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def jaccard(left, right):
    return len(left & right) / len(left | right) if left or right else 1.0


@pytest.fixture(scope="module")
def texts():
    """Generate a near-duplicate cluster, an edit chain, texts sharing a passage and unrelated texts."""
    rng = random.Random(1)
    original = generate_text(rng, 200)
    passage = generate_text(rng, 80)
    chain = [generate_text(rng, 300)]
    for _ in range(25):
        chain.append(edited(rng, chain[-1], rng.choice([1, 1, 4])))
    variants = [edited(rng, original, rng.randrange(7)) for _ in range(80)]
    overlapping = [
        f"{passage} {generate_text(rng, rng.randrange(5, 30))}" for _ in range(40)
    ]
    corpus = (
        EDGE_CASE_TEXTS
        + chain
        + variants
        + overlapping
        + [generate_text(rng, 40) for _ in range(20)]
    )
    rng.shuffle(corpus)
    return [*corpus, generate_text(rng, 20_000)]


@given(st.lists(st.tuples(st.integers(0, 15), st.integers(0, 15)), max_size=20))
@settings(deadline=None)
def test_star_edges_point_to_smallest_node(edges):
    leaves, centres = star_edges(*np.array(edges, np.int64).reshape(-1, 2).T)
    components = reference_connected_components(
        range(16), lambda *pair: pair in edges or pair[::-1] in edges
    )
    assert dict(zip(leaves, centres)) == {
        n: c for n, c in enumerate(components) if n != c
    }


def test_finds_chain_and_star_components_across_partitions(spark, as_if_large):
    chain = random.Random(2).sample(range(-100, 100), 200)
    edges = [
        *zip(chain, chain[1:]),
        *[(999, leaf) for leaf in range(500, 600)],
        (700, 700),
    ]
    components_df = connected_components(
        create_small_df(spark, edges, EDGE_SCHEMA), links_at_once=30
    )
    expected = [(node, -100) for node in range(-99, 100)]
    assert_rows(
        components_df, expected + [(node, 500) for node in (*range(501, 600), 999)]
    )


@given(
    st.integers(0, 2**64 - 1),
    st.sets(st.integers(0, 63), max_size=4),
    st.integers(0, 10**11),
)
@settings(deadline=None)
def test_blocking_and_pivot_filter_have_no_false_negatives(
    fingerprint, flipped_bits, corpus_size
):
    left, right = np.uint64(
        [fingerprint, fingerprint ^ sum(1 << bit for bit in flipped_bits)]
    ).view("i8")
    assert any(
        left & mask == right & mask for mask in simhash.block_masks(corpus_size, 4)
    )
    assert (
        len(simhash.filter_pairs_by_pivots(np.array([left]), np.array([right]), 4)[0])
        == 1
    )


def test_pivot_filter_prunes_nearly_all_unrelated_pairs():
    left, right = np.random.default_rng(0).integers(-(2**63), 2**63, (2, 500))
    assert len(simhash.filter_pairs_by_pivots(left, right, 4)[0]) <= 2


def test_simhash_matches_brute_force_when_buckets_are_split(spark, as_if_large, texts):
    actual = collect_sorted_by_id(
        simhash.near_duplicates(documents(spark, texts), tile_rows=8)
    )
    fingerprints = [reference_simhash(text) for text in texts]
    components = reference_connected_components(
        fingerprints, lambda left, right: (left ^ right).bit_count() <= 4
    )
    assert [row.fingerprint % 2**64 for row in actual] == fingerprints
    assert [row.component_id for row in actual] == components
    assert len(set(components)) < len(set(fingerprints)) - 20


def test_keeps_one_row_per_component_with_null_and_duplicate_ids(spark):
    rows = [
        (3, "a"),
        (1, "A"),
        (1, "A"),
        (1, "b"),
        (None, "a"),
        (None, "c"),
        (None, "c"),
    ]
    rows += [(5, None), (6, ""), (7, "d"), (7, "a"), (8, "e")]
    ids, texts = zip(*rows)
    docs_df = with_conflicting_columns(
        documents(spark, texts, ids), "fingerprint", "row", "node", "root"
    )
    deduped_df = simhash.drop_near_duplicates(docs_df)
    expected = [(1, "A"), (1, "b"), (None, "c"), (5, None), (7, "d"), (8, "e")]
    assert deduped_df.columns == docs_df.columns
    assert_rows(deduped_df, [(*row, *["mine"] * 5) for row in expected])


def test_deduplication_does_not_shuffle_texts(spark):
    deduped_df = simhash.drop_near_duplicates(documents(spark, ["a", "a", "b"]))
    assert "hashpartitioning" not in get_physical_plan(deduped_df)
    assert_rows(deduped_df, [(0, "a"), (2, "b")])


def test_minhash_estimates_jaccard_similarity(spark):
    rng = random.Random(3)
    original = generate_text(rng, 400)
    pairs = [
        (original, edited(rng, original, num_edits)) for num_edits in range(0, 120, 4)
    ]
    pairs += [(text, text) for text in EDGE_CASE_TEXTS] + [
        (None, " "),
        ("", "a"),
        ("a b", "A  b"),
    ]
    pairs_df = create_small_df(spark, pairs, "text string, other string").coalesce(1)
    signatures_df = pairs_df.select(
        minhash.signature(), minhash.signature("other").alias("other_signature")
    )
    estimates = signatures_df.select(
        minhash.estimate_jaccard("signature", "other_signature")
    ).collect()
    expected = [
        jaccard(*[set(make_shingles(text, 5)) for text in pair]) for pair in pairs
    ]
    errors = np.ravel(estimates) - expected
    assert (
        np.abs(errors).max() < 0.15
        and abs(errors.mean()) < 0.04
        and not errors[30:].any()
    )


def test_short_signature_equals_low_bytes_of_full_signature(spark):
    signatures_df = documents(spark, EDGE_CASE_TEXTS).select(
        *[minhash.signature(value_bytes=n) for n in (4, 2)]
    )
    for full, short in signatures_df.collect():
        assert np.array_equal(
            np.frombuffer(full, ">u4") % 2**16, np.frombuffer(short, ">u2")
        )


def test_minhash_matches_brute_force_when_buckets_are_split(spark, as_if_large, texts):
    docs_df = with_conflicting_columns(
        documents(spark, texts), "node", "signature", "class_id"
    )
    actual = collect_sorted_by_id(minhash.near_duplicates(docs_df, tile_rows=16))
    shingle_sets = [set(make_shingles(text, 5)) for text in texts]
    assert [row.class_id for row in actual] == reference_connected_components(
        shingle_sets, lambda *pair: jaccard(*pair) >= 0.8
    )


def test_finds_edges_among_many_candidates_just_below_threshold(spark, monkeypatch):
    rng = random.Random(4)
    template = generate_text(rng, 300)
    variants = [edited(rng, template, 5) for _ in range(60)]
    texts = variants + [edited(rng, text, 3) for text in variants[:30] * 2]
    captured_edges = []

    def spy_links_in_buckets(*args):
        captured_edges.append(links_in_buckets(*args))
        return captured_edges[-1]

    monkeypatch.setattr(minhash, "links_in_buckets", spy_links_in_buckets)
    actual = collect_sorted_by_id(
        minhash.near_duplicates(documents(spark, texts), tile_rows=50)
    )
    shingle_sets = [set(make_shingles(text, 5)) for text in texts]
    assert [row.class_id for row in actual] == reference_connected_components(
        shingle_sets, lambda *pair: jaccard(*pair) >= 0.8
    )
    num_candidates, num_verified = [
        edges_df.distinct().count() for edges_df in captured_edges
    ]
    num_band_entries = len(texts) * (minhash.PERMUTATIONS // minhash.BAND_ROWS)
    assert num_candidates < num_band_entries and num_verified > 0


def test_single_file_input_is_repartitioned_only_once(
    spark, texts, tmp_path, monkeypatch
):
    docs_df = documents(spark, texts)
    docs_df.coalesce(1).write.parquet(f"{tmp_path}/documents.parquet")
    plans = []
    original_checkpoint = type(docs_df).checkpoint
    monkeypatch.setattr(
        type(docs_df),
        "checkpoint",
        lambda df: plans.append(get_physical_plan(df)) or original_checkpoint(df),
    )
    assert queries.minhash_components(spark, str(tmp_path)).count() == len(texts)
    assert "".join(plans).count("hashpartitioning(doc_id") == 1


def test_components_survive_loss_of_shuffle_outputs(spark):
    components_df = simhash.near_duplicates(documents(spark, ["a", "b", "A"]))
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert [row.component_id for row in collect_sorted_by_id(components_df)] == [
        0,
        1,
        0,
    ]


def test_minhash_handles_null_and_duplicate_ids(spark):
    docs_df = documents(spark, ["a", "A", "a", "b", "c"], [None, 2, 2, None, 2])
    assert_rows(
        minhash.near_duplicates(docs_df),
        [(None, 2), (2, 2), (2, 2), (None, None), (2, 2)],
    )


@pytest.mark.parametrize("operator", [simhash.near_duplicates, minhash.near_duplicates])
def test_empty_table_has_no_duplicates(spark, operator):
    assert operator(documents(spark, [])).collect() == []
