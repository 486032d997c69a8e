"""Near-duplicate detection with SimHash and pivot-based filtering.

By the triangle inequality, if two fingerprints are within Hamming distance `d`, their distances to
any pivot differ by at most `d`. A table of pivot distances can therefore prune any pair that
exceeds this bound, and only the remaining candidates need an exact comparison.

A single table for the whole corpus would still require checking all pairs. Distinct fingerprints
are therefore bucketed by blocks of bits, such that any two within `d` share a bucket, and each
bucket gets its own table. This introduces no false negatives.
"""

from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talante.cluster import prepare_lookup, materialize
from talante.llm.components import star_edges, with_component_id
from talante.llm.tiles import links_in_buckets
from talante.llm.words import NON_SPACE, Words
from talante.llm.workers import quote_identifier, apply_kernel

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
TILE_ROWS = 1024

_BITS = 64
_SEED = 42
_ROWS_PER_BUCKET = 256
_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8)) & 1
# Walsh functions: any two differ in half their bits, so the pivot distances are uncorrelated.
_PIVOTS = np.uint64(
    [
        sum((row & bit).bit_count() % 2 << bit for bit in range(_BITS))
        for row in range(32)
    ]
)


def with_fingerprint(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add a 64-bit SimHash `fingerprint`: the bits set in over half of the text's shingle hashes.

    Text is split on ASCII whitespace and A-Z is lowercased. Text shorter than a shingle is treated
    as a single shingle. Null or blank text has fingerprint 0.
    """
    return apply_kernel(
        docs, partial(_fingerprints, size=shingle_words), "fingerprint bigint"
    )


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id` for each input row.

    Fingerprints within Hamming distance `max_distance` are connected, and `component_id` is the
    smallest non-null id in the connected component. Rows with null ids are connected as usual, and
    a component with only null ids has a null `component_id`. Other input columns are ignored.
    """
    components = _assign_components(docs, shingle_words, max_distance, tile_rows)
    return components.select(
        "doc_id", F.col("node").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Deduplicate to one row per component, keeping the row with the smallest `doc_id`.

    All columns are preserved. Null ids sort last, and ties go to the smallest text. Text is not
    shuffled as long as the ids of the dropped rows are small enough to broadcast.
    """
    components = _assign_components(docs, shingle_words, max_distance, TILE_ROWS)
    is_canonical = F.col("doc_id").eqNullSafe(F.col("component_id"))
    id_stats = components.groupBy("doc_id").agg(
        F.count("*").alias("rows"), F.max(is_canonical).alias("leads")
    )
    drop_candidates = materialize(id_stats.filter("rows > 1 OR NOT leads"))

    rows = docs.select(F.struct("*").alias("row"))
    same_id = F.col("row.doc_id").eqNullSafe(F.col("doc_id"))
    deduplicated = rows.join(
        prepare_lookup(drop_candidates.select("doc_id")), same_id, "anti"
    )
    ambiguous_ids = drop_candidates.filter("leads").select("doc_id")
    if not ambiguous_ids.isEmpty():
        # These rows share an id, so disambiguate them by fingerprint.
        ambiguous_rows = rows.join(
            prepare_lookup(ambiguous_ids), same_id, "semi"
        ).select("row", "row.text")
        canonical_keys = (
            components.filter(is_canonical).select("doc_id", "node", "root").distinct()
        )
        canonical_rows = (
            with_fingerprint(ambiguous_rows, shingle_words)
            .join(canonical_keys, same_id & (F.col("fingerprint") == F.col("node")))
            .groupBy("root")
            .agg(F.min_by("row", F.struct("text")).alias("row"))
        )
        deduplicated = deduplicated.unionByName(canonical_rows.select("row"))
    return deduplicated.select(
        *[f"row.{quote_identifier(name)}" for name in docs.columns]
    )


def block_masks(num_fingerprints: int, max_distance: int) -> list[int]:
    """Return bit masks such that any two fingerprints within `max_distance` match under one.

    With `n` blocks, at least `n - max_distance` contain no differing bits. The block count grows
    with the number of fingerprints, which widens the masks and keeps the average bucket small.
    """
    if not 0 <= max_distance <= 8:
        raise ValueError("max_distance must be between 0 and 8")
    num_blocks = max_distance + 1
    while num_fingerprints > _ROWS_PER_BUCKET * 2 ** (
        _BITS * (num_blocks - max_distance) / num_blocks
    ):
        num_blocks += 1
    blocks = [
        sum(1 << bit for bit in range(block, _BITS, num_blocks))
        for block in range(num_blocks)
    ]
    masks = [sum(subset) for subset in combinations(blocks, num_blocks - max_distance)]
    return np.uint64(masks).view(np.int64).tolist()


def filter_pairs_by_pivots(
    left: np.ndarray, right: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of pairs whose distances to each pivot differ by at most `max_distance`."""
    diffs = _pivot_distances(left)[:, :, None] - _pivot_distances(right)[:, None, :]
    return np.nonzero(np.abs(diffs, out=diffs).max(axis=0) <= max_distance)


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int, tile_rows: int
) -> DataFrame:
    fingerprinted = with_fingerprint(docs.select("doc_id", "text"), shingle_words)
    doc_nodes = materialize(
        fingerprinted.select("doc_id", F.col("fingerprint").alias("node"))
    )
    distinct_nodes = materialize(doc_nodes.select("node").distinct())
    masks = block_masks(distinct_nodes.count(), max_distance)
    buckets = [
        F.xxhash64(F.lit(mask), F.col("node").bitwiseAND(mask)) for mask in masks
    ]
    members = distinct_nodes.select(
        "node",
        F.explode(F.array(*buckets)).alias("bucket"),
        F.lit(False).alias("settled"),
    )
    edges = links_in_buckets(
        members, partial(_similarity_edges, max_distance=max_distance), tile_rows
    )
    return with_component_id(doc_nodes, edges, "component_id")


def _similarity_edges(
    left: pa.RecordBatch, right: pa.RecordBatch, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return star edges connecting a tile's verified near duplicates, with fewer edges than rows."""
    src = left["node"].to_numpy()
    dst = right["node"].to_numpy()
    src_idx, dst_idx = filter_pairs_by_pivots(src, dst, max_distance)
    src, dst = src[src_idx], dst[dst_idx]
    is_match = (np.bitwise_count((src ^ dst).view(np.uint64)) <= max_distance) & (
        src != dst
    )
    return (
        star_edges(src[is_match], dst[is_match])
        if is_match.any()
        else (src[:0], dst[:0])
    )


def _pivot_distances(fingerprints: np.ndarray) -> np.ndarray:
    return np.bitwise_count(_PIVOTS[:, None] ^ fingerprints.view(np.uint64)).view(
        np.int8
    )


def _fingerprints(texts: pa.Array, size: int) -> list[np.ndarray]:
    words = Words.of(texts, NON_SPACE)
    first_word, end_word, bounds = words.shingles(size)
    data = words.data.tobytes()
    digest = xxhash.xxh64_intdigest
    byte_ranges = zip(
        memoryview(words.starts[first_word]), memoryview(words.starts[end_word] - 1)
    )
    hashes = np.fromiter(
        (digest(data[start:stop], _SEED) for start, stop in byte_ranges), "<u8"
    )

    # Build a histogram per text and hash byte to count eight bit positions at a time.
    shingle_counts = np.diff(bounds)
    bin_offsets = np.repeat(np.arange(len(texts)) * 256, shingle_counts)
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=len(texts) * 256).reshape(-1, 256)
        @ _BITS_OF_BYTE
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority = np.hstack(bit_counts) * 2 > shingle_counts[:, None]
    return [np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()]
