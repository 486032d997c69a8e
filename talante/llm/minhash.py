"""MinHash signatures of word shingles, and near-duplicate clustering based on them.

Words are split on ASCII whitespace, and A-Z is lowercased. A text shorter than the shingle size
yields one shingle. Null and blank texts have no shingles and all match each other. Shingles and
texts are identified by 64-bit hashes.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talante.cluster import prepare_lookup, materialize, spread
from talante.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    star_edges,
    with_component_id,
)
from talante.llm.joins import skew_join
from talante.llm.tiles import links_in_buckets
from talante.llm.words import NON_SPACE, Words, hash_rows, concat_ranges
from talante.llm.workers import results, iter_slices

SHINGLE_WORDS = 5
PERMUTATIONS = 128
BAND_ROWS = 5
THRESHOLD = 0.8
TILE_ROWS = 200
VALUE_BYTES = 4

# Candidate search stores only the low bytes of each value. Truncation preserves equality, and
# verification removes any false positives.
_SEARCH_BYTES = 2
# Each permutation scans all hashes in a slice, so they should fit in the CPU cache.
_SLICE_BYTES = 2**19
# Skip verification when estimated similarity is over this many standard errors below the threshold.
_SCREEN_STD_ERRORS = 4.5
_SCREENED_SCHEMA = f"{EDGE_SCHEMA}, dense bigint"


def signature(
    text: Column | str = "text",
    permutations: int = PERMUTATIONS,
    shingle_words: int = SHINGLE_WORDS,
    value_bytes: int = VALUE_BYTES,
) -> Column:
    """Compute a binary MinHash signature: the minimum 32-bit shingle hash for each permutation.

    If `value_bytes` is 1 or 2, only the low bytes of each value are kept (Li and König, 2010).
    """
    kernel = partial(
        _signatures, permutations=permutations, size=shingle_words, width=value_bytes
    )
    return results(kernel, "signature binary", text, _SLICE_BYTES)["signature"].alias(
        "signature"
    )


def estimate_jaccard(left: str, right: str, value_bytes: int = VALUE_BYTES) -> Column:
    """Estimate Jaccard similarity as the fraction of matching values in two signatures."""
    positions = F.sequence(F.lit(1), F.length(left), F.lit(value_bytes))
    matches = F.filter(
        positions,
        lambda pos: F.substring(left, pos, value_bytes)
        == F.substring(right, pos, value_bytes),
    )
    return F.size(matches) / F.size(positions)


def band_hashes(
    permutations: int, band_rows: int, value_bytes: int = VALUE_BYTES
) -> Column:
    """Hash each LSH band of `band_rows` consecutive values in the `signature` column."""
    band_bytes = band_rows * value_bytes
    return F.transform(
        F.sequence(F.lit(0), F.lit(permutations // band_rows - 1)),
        lambda band: F.xxhash64(
            band, F.substring("signature", band * band_bytes + 1, band_bytes)
        ),
    )


def near_duplicates(
    docs: DataFrame,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    band_rows: int = BAND_ROWS,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return each input row's `doc_id` and `class_id`, the smallest ID in its connected component.

    Two texts are connected if their shingle sets have a Jaccard similarity of at least `threshold`.
    With the defaults, the false negative rate for a pair at exactly 0.8 is 1 in 15,000.

    Exact duplicates share a node. Each node is first verified against only the most central node
    it shares a band with, which resolves large clusters in linear time. All pairs that share a band
    but are still unconnected are then checked, so no candidate is dropped. Dense groups of pairs
    are never materialized as rows: their texts are grouped into tiles and verified there.

    Rows with a null ID are matched normally but never supply a `class_id`. Other input columns are
    ignored.
    """
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("node"))
    short_signature = signature(shingle_words=shingle_words, value_bytes=_SEARCH_BYTES)
    # Only this pass needs every text. Later passes filter the scan to a few texts before shuffling.
    rows = materialize(
        spread(texts, "doc_id").select("doc_id", "node", short_signature)
    )
    members = materialize(_shared_buckets(rows, band_rows))
    signatures = materialize(_one_row_per_node(rows, members.select("node").distinct()))
    floor = threshold - _SCREEN_STD_ERRORS * math.sqrt(
        threshold * (1 - threshold) / PERMUTATIONS
    )

    def verify_pairs(pairs: DataFrame) -> DataFrame:
        pairs = materialize(pairs.select("node", "other"))
        other_texts = _one_row_per_node(
            texts, pairs.select(F.col("other").alias("node")).distinct()
        )
        text_pairs = _join_other_node(
            pairs.join(_one_row_per_node(texts, pairs), "node"), other_texts
        )
        similarity = _make_jaccard(shingle_words)("text", "other_text")
        return text_pairs.filter(similarity >= threshold).select("node", "other")

    central_pairs = _join_other_node(
        _central_partners(members).join(signatures, "node"), signatures
    )
    is_candidate = (
        estimate_jaccard("signature", "other_signature", _SEARCH_BYTES) >= floor
    )
    roots = connected_components(verify_pairs(central_pairs.filter(is_candidate)))
    unresolved = _unresolved_members(members, roots).join(signatures, "node")
    screen_tile = partial(_candidate_pairs, floor=floor)
    candidates = materialize(
        links_in_buckets(
            unresolved, screen_tile, tile_rows, _SCREENED_SCHEMA
        ).distinct()
    )
    edges = roots.unionByName(verify_pairs(candidates.filter("dense = 0")))
    if not (dense_edges := candidates.filter("dense = 1")).isEmpty():
        dense_members = _distinct_nodes(dense_edges).join(
            connected_components(dense_edges), "node", "left"
        )
        dense_members = materialize(
            dense_members.selectExpr("node", "coalesce(other, node) AS bucket")
        )
        dense_texts = materialize(
            _unresolved_members(dense_members, roots).join(
                _one_row_per_node(texts, dense_members), "node"
            )
        )
        verify_tile = partial(
            _similarity_edges, threshold=threshold, size=shingle_words
        )
        edges = edges.unionByName(links_in_buckets(dense_texts, verify_tile, tile_rows))
    return with_component_id(rows.drop("signature"), edges, "class_id").select(
        "doc_id", "class_id"
    )


def _shared_buckets(rows: DataFrame, band_rows: int) -> DataFrame:
    """Return `bucket`, `node` and bucket `size` for LSH buckets with more than one member.

    Among exact duplicates, only rows with the smallest ID are included. If that ID is repeated,
    those rows share buckets with each other but produce no edge.
    """
    node_counts = rows.groupBy("node").agg(
        F.min("doc_id").alias("first"), F.count("*").alias("rows")
    )
    with_first_id = skew_join(
        rows, node_counts.filter("rows > 1").drop("rows"), "node", "doc_id", "left"
    )
    members = with_first_id.filter("first IS NULL OR doc_id = first").select(
        "node",
        F.explode(band_hashes(PERMUTATIONS, band_rows, _SEARCH_BYTES)).alias("bucket"),
    )
    shared_buckets = (
        members.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1")
    )
    return skew_join(members, shared_buckets, "bucket", "node").distinct()


def _central_partners(members: DataFrame) -> DataFrame:
    """Pair each node with the `other` node in its buckets that has the largest total bucket size."""
    centrality = members.groupBy("node").agg(F.sum("size").alias("reach"))
    leaders = members.join(centrality, "node").groupBy("bucket")
    leaders = leaders.agg(F.max(F.struct("reach", "node")).alias("leader"))
    leaders_by_node = skew_join(members, leaders, "bucket", "node").groupBy("node")
    return leaders_by_node.agg(F.max("leader")["node"].alias("other")).filter(
        "node != other"
    )


def _unresolved_members(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Return members of multi-component buckets, marking each one's largest component `settled`."""
    with_roots = members.join(prepare_lookup(roots), "node", "left").select(
        "bucket", "node", F.coalesce("other", "node").alias("root")
    )
    bucket_stats = with_roots.groupBy("bucket", "root").count().groupBy("bucket")
    bucket_stats = bucket_stats.agg(
        F.count("*").alias("roots"), F.max_by("root", "count").alias("largest")
    )
    unresolved = skew_join(
        with_roots, bucket_stats.filter("roots > 1"), "bucket", "node"
    )
    return unresolved.selectExpr("bucket", "node", "root", "root = largest AS settled")


def _one_row_per_node(rows: DataFrame, nodes: DataFrame) -> DataFrame:
    """Filter `rows` to the given nodes, drop `doc_id` and deduplicate by node."""
    matched = skew_join(rows, nodes.select("node"), "node", "doc_id", "semi")
    return matched.drop("doc_id").dropDuplicates(["node"])


def _join_other_node(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Join the columns of each pair's `other` node, prefixed with `other_`."""
    column_names = [
        "other" if name == "node" else f"other_{name}" for name in nodes.columns
    ]
    return skew_join(pairs, nodes.toDF(*column_names), "other", "node")


def _distinct_nodes(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.explode(F.array("node", "other")).alias("node")).distinct()


def _candidate_pairs(
    left: pa.RecordBatch, right: pa.RecordBatch, floor: float
) -> tuple[np.ndarray, ...]:
    """Return unconnected pairs with similar signatures, or spanning edges if the pairs are dense."""
    left_signatures, right_signatures = [
        np.frombuffer(
            b"".join(side["signature"].to_pylist()), (f"u{_SEARCH_BYTES}", PERMUTATIONS)
        )
        for side in (left, right)
    ]
    is_similar = (
        np.count_nonzero(left_signatures[:, None] == right_signatures, axis=2)
        >= floor * PERMUTATIONS
    )
    left_idx, right_idx = np.nonzero(
        is_similar & (left["root"].to_numpy()[:, None] != right["root"].to_numpy())
    )
    node = left["node"].to_numpy()[left_idx]
    other = right["node"].to_numpy()[right_idx]
    is_dense = len(node) > 2 * (len(left) + len(right))
    node, other = (
        star_edges(node, other)
        if is_dense
        else (np.fmax(node, other), np.fmin(node, other))
    )
    return node, other, np.full(len(node), is_dense)


def _similarity_edges(
    left: pa.RecordBatch, right: pa.RecordBatch, threshold: float, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return edges spanning the similar texts in a tile, using an inverted index of `right`."""
    right_sets = list(_shingle_sets(right["text"], size))
    set_sizes = np.array([len(shingle_set) for shingle_set in right_sets])
    shingles = np.concatenate(right_sets)
    postings = np.repeat(np.arange(len(set_sizes), dtype=np.int32), set_sizes)[
        np.argsort(shingles)
    ]
    shingles.sort()
    is_similar = []
    for left_set in _shingle_sets(left["text"], size):
        starts = np.searchsorted(shingles, left_set)
        matches = concat_ranges(
            starts, np.searchsorted(shingles, left_set, "right") - starts
        )
        intersection = np.bincount(postings[matches], minlength=len(set_sizes))
        union = len(left_set) + set_sizes - intersection
        is_similar.append(
            (union == 0) | (intersection / np.maximum(union, 1) >= threshold)
        )
    left_idx, right_idx = np.nonzero(is_similar)
    return star_edges(
        left["node"].to_numpy()[left_idx], right["node"].to_numpy()[right_idx]
    )


def _make_jaccard(size: int):
    @F.arrow_udf("double")
    def jaccard(left: pa.Array, right: pa.Array) -> pa.Array:
        similarities = []
        for left_set, right_set in zip(
            _shingle_sets(left, size), _shingle_sets(right, size)
        ):
            intersection = len(np.intersect1d(left_set, right_set, assume_unique=True))
            union = len(left_set) + len(right_set) - intersection
            similarities.append(intersection / union if union else 1.0)
        return pa.array(similarities, pa.float64())

    return jaccard


def _shingle_sets(texts: pa.Array, size: int):
    for text_slice in iter_slices(texts, _SLICE_BYTES):
        hashes, bounds = _shingle_hashes(texts[text_slice], size)
        yield from map(np.unique, np.split(hashes, bounds[1:-1]))


def _shingle_hashes(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    words = Words.of(texts, NON_SPACE)
    hashes = words.hashes()
    starts, ends, bounds = words.shingles(size)
    word_columns = [
        hashes.take(starts + i, mode="clip") * (starts + i < ends) for i in range(size)
    ]
    return hash_rows(*word_columns), bounds


def _signatures(
    texts: pa.Array, permutations: int, size: int, width: int
) -> list[pa.Array]:
    hashes, bounds = _shingle_hashes(texts, size)
    nonempty_idx = np.flatnonzero(np.diff(bounds))
    # For odd a, a * x + b permutes the 64-bit integers, and its high 32 bits are a universal hash.
    seeds = hash_rows(np.arange(2 * permutations)).reshape(-1, 2)
    min_hashes = np.full((len(texts), permutations), np.iinfo(np.uint32).max, ">u4")
    permuted = np.empty_like(hashes)
    starts = bounds[nonempty_idx]
    for i, (multiplier, offset) in enumerate(seeds):
        np.multiply(hashes, multiplier | 1, out=permuted)
        permuted += offset
        min_hashes[nonempty_idx, i] = np.minimum.reduceat(permuted, starts) >> 32
    return [
        pa.array(
            [row.tobytes() for row in min_hashes.astype(f">u{width}")], pa.binary()
        )
    ]
