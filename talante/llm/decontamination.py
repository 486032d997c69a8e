"""Benchmark decontamination using word-level Wu-Manber multi-pattern search.

The patterns are sliding windows over the benchmark items. A shift table, indexed by the block of
words at the cursor, gives how far the cursor can advance without skipping the end of any window.
When the shift is zero, the same hash selects the bucket of windows ending in that block, a prefix
hash narrows down the candidates, and those are verified word by word.

The corpus is scanned once and never shuffled. Tasks build one index per benchmark partition and
workers memory-map them, so the benchmark can be arbitrarily large.
"""

from collections.abc import Iterator
from dataclasses import dataclass, fields
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talante.llm.mapped import ArrayFolder
from talante.llm.words import (
    ALPHANUMERIC,
    Words,
    hash_rows,
    to_list_array,
    concat_ranges,
    run_starts,
)
from talante.llm.workers import apply_kernel

WINDOW_WORDS = 10
PART_BYTES = 8 * 2**20

_RESULT_SCHEMA = (
    "n_words bigint, n_hit bigint, item_ids array<string>, "
    "hit_spans array<struct<start: int, end: int>>"
)
_BLOCK_WORDS = 2
# Words scanned per cursor. All cursors in a batch advance in one vectorized step.
_CHUNK_WORDS = 256


def with_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    partition_bytes: int = PART_BYTES,
) -> DataFrame:
    """Annotate each text with its matches of `window_words` consecutive words of a benchmark item.

    Words are runs of ASCII alphanumerics and characters from other scripts, with A-Z lowercased. A
    shorter item forms a single window. Adds `n_words`; `n_hit`, the number of words covered by any
    match; `hit_spans`, the spans of those words as code point offsets; and `item_ids`, deduplicated
    and sorted as strings.

    A null text in either input has no words. An item with a null `item_id` still matches but is
    omitted from `item_ids`. An empty benchmark matches nothing.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("string"), "text").dropna(
        subset="text"
    )
    total_bytes = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    partition_id = F.pmod(
        F.xxhash64("item_id", "text"), F.lit(total_bytes // partition_bytes + 1)
    )
    folder = ArrayFolder.create(spark, "benchmark")

    def write_index(rows: pa.Table) -> pa.Table:
        return pa.table({"file": [folder.write(_build_index(rows, window_words))]})

    partitions = items.distinct().withColumn("part", partition_id).groupBy("part")
    files = [
        row.file
        for row in partitions.applyInArrow(write_index, "file string").collect()
    ]
    folder.distribute(spark)
    return apply_kernel(
        docs, partial(_search, folder=folder, files=files), _RESULT_SCHEMA
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Drop rows whose text contains any benchmark window, leaving the other rows unchanged."""
    annotated = with_benchmark_matches(
        docs.select(F.struct("*").alias("row"), "text"), benchmark, window_words
    )
    return annotated.filter("n_hit = 0").select("row.*")


@dataclass(frozen=True)
class _Windows:
    """Wu-Manber search tables for the distinct windows of one length.

    Windows are sorted by `keys`: the shift table slot of their last block, then their prefix hash.
    Window `i` begins at `starts[i]` in the benchmark's words and occurs in the items
    `items[item_bounds[i]:item_bounds[i + 1]]`.
    """

    shifts: np.ndarray
    keys: np.ndarray
    starts: np.ndarray
    item_bounds: np.ndarray
    items: np.ndarray

    @classmethod
    def build(
        cls, words: np.ndarray, starts: np.ndarray, items: np.ndarray, length: int
    ) -> "_Windows":
        block_size = min(_BLOCK_WORDS, length)
        max_blocks = len(starts) + length * len(run_starts(items))
        shifts = np.full(
            8 * max_blocks, length - block_size + 1, np.min_scalar_type(length)
        )
        # Blocks nearer the end of a window are written last, so each slot keeps its minimum shift.
        for end in range(block_size, length + 1):
            shifts[_shift_table_slots(words, starts + end, length, len(shifts))] = (
                length - end
            )
        keys = _window_keys(words, starts, length, len(shifts))
        order = np.lexsort([items, keys])
        keys, starts, items = keys[order], starts[order], items[order]
        window_idx = run_starts(*[words[starts + offset] for offset in range(length)])
        pair_idx = np.union1d(window_idx, run_starts(items))
        item_bounds = np.append(np.searchsorted(pair_idx, window_idx), len(pair_idx))
        return cls(
            shifts, keys[window_idx], starts[window_idx], item_bounds, items[pair_idx]
        )

    def find(
        self, doc_words: np.ndarray, benchmark_words: np.ndarray, length: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position in `doc_words` and the window index of each match."""
        starts = self._stops(doc_words, length) - length
        keys = _window_keys(doc_words, starts, length, len(self.shifts))
        bucket_starts = np.searchsorted(self.keys, keys)
        bucket_sizes = np.searchsorted(self.keys, keys, "right") - bucket_starts
        starts = np.repeat(starts, bucket_sizes)
        windows = concat_ranges(bucket_starts, bucket_sizes)
        for offset in range(length):
            is_match = (
                doc_words[starts + offset]
                == benchmark_words[self.starts[windows] + offset]
            )
            starts = starts[is_match]
            windows = windows[is_match]
        return starts, windows

    def items_of(
        self, doc_idx: np.ndarray, windows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (document, benchmark item) index pairs for the matched windows."""
        doc_idx, windows = _distinct_pairs(doc_idx, windows)
        starts = self.item_bounds[windows]
        sizes = self.item_bounds[windows + 1] - starts
        return _distinct_pairs(
            np.repeat(doc_idx, sizes), self.items[concat_ranges(starts, sizes)]
        )

    def _stops(self, doc_words: np.ndarray, length: int) -> np.ndarray:
        """Return the candidate end positions of matches, where the shift is zero."""
        cursors = np.arange(length, len(doc_words) + 1, _CHUNK_WORDS)
        limits = np.minimum(cursors + _CHUNK_WORDS, len(doc_words) + 1)
        candidate_ends = [cursors[:0]]
        while len(cursors):
            shifts = self.shifts[
                _shift_table_slots(doc_words, cursors, length, len(self.shifts))
            ]
            candidate_ends.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            is_active = cursors < limits
            cursors = cursors[is_active]
            limits = limits[is_active]
        return np.concatenate(candidate_ends)


def _shift_table_slots(
    words: np.ndarray, ends: np.ndarray, length: int, num_slots: int
) -> np.ndarray:
    """Hash the block before each position in `ends` to its shift table slot."""
    offsets = range(min(_BLOCK_WORDS, length), 0, -1)
    return hash_rows(*[words[ends - offset] for offset in offsets]) % num_slots


def _window_keys(
    words: np.ndarray, starts: np.ndarray, length: int, num_slots: int
) -> np.ndarray:
    prefix_hash = hash_rows(
        *[words[starts + i] for i in range(max(length - _BLOCK_WORDS, 1))]
    )
    return (
        _shift_table_slots(words, starts + length, length, num_slots) << 32
        | prefix_hash >> 32
    )


def _distinct_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(np.unique(first * 2**32 + second), 2**32)


def _build_index(items: pa.Table, window_words: int) -> dict:
    """Build the index arrays for one benchmark partition.

    Each window length gets its own tables, so short items do not slow the search for long ones.
    """
    words = Words.of(items["text"].combine_chunks(), ALPHANUMERIC)
    vocabulary, word_ids = words.vocabulary()
    window_starts, window_ends, _ = words.shingles(window_words)
    arrays = {
        "vocabulary": pa.array(vocabulary, pa.large_binary()),
        "words": word_ids,
        "item_ids": items["item_id"].combine_chunks(),
        "lengths": np.unique(window_ends - window_starts),
    }
    for length in arrays["lengths"].tolist():
        starts = window_starts[window_ends - window_starts == length]
        windows = _Windows.build(word_ids, starts, words.text_of(starts), length)
        arrays |= {f"{name}_{length}": array for name, array in vars(windows).items()}
    return arrays


def _find_occurrences(
    words: Words, index: dict
) -> Iterator[tuple[np.ndarray, np.ndarray, pa.Table]]:
    """For each window length, yield the match starts, match ends and matched items per document."""
    doc_words = (
        pc.index_in(words.strings(), index["vocabulary"]).fill_null(-1).to_numpy()
    )
    for length in index["lengths"].tolist():
        windows = _Windows(
            *[index[f"{field.name}_{length}"] for field in fields(_Windows)]
        )
        starts, window_idx = windows.find(doc_words, index["words"], length)
        doc_idx = words.text_of(starts)
        within_doc = starts + length <= words.bounds[doc_idx + 1]
        doc_idx, items = windows.items_of(doc_idx[within_doc], window_idx[within_doc])
        matched_items = pa.table(
            {"owner": doc_idx, "item_id": index["item_ids"].take(items)}
        )
        yield starts[within_doc], starts[within_doc] + length, matched_items


def _search(texts: pa.Array, folder: ArrayFolder, files: list[str]) -> list:
    words = Words.of(texts, ALPHANUMERIC)
    coverage_deltas = np.zeros(words.bounds[-1] + 1, np.int32)
    item_tables = [
        pa.schema({"owner": pa.int64(), "item_id": texts.type}).empty_table()
    ]
    for file_name in files:
        for starts, ends, items in _find_occurrences(words, folder.read(file_name)):
            coverage_deltas[starts] += 1
            coverage_deltas[ends] -= 1
            item_tables.append(items)
    items = (
        pa.concat_tables(item_tables)
        .drop_null()
        .group_by(["owner", "item_id"], use_threads=False)
    )
    items = items.aggregate([]).sort_by(
        [("owner", "ascending"), ("item_id", "ascending")]
    )

    hit_idx = np.flatnonzero(np.cumsum(coverage_deltas))
    doc_idx = words.text_of(hit_idx)
    runs = run_starts(doc_idx, hit_idx - np.arange(len(hit_idx)))
    spans = words.spans(
        hit_idx[runs], hit_idx[runs] + np.diff(runs, append=len(hit_idx))
    )
    return [
        words.counts,
        np.bincount(doc_idx, minlength=len(texts)),
        to_list_array(
            items["owner"].to_numpy(), items["item_id"].combine_chunks(), len(texts)
        ),
        to_list_array(
            doc_idx[runs],
            pa.StructArray.from_arrays(spans, ["start", "end"]),
            len(texts),
        ),
    ]
