"""Sorted hash arrays: rows of counts keyed by 64-bit hash, in shards that workers memory-map.

Within a shard, a directory maps the high bits of a hash to a short key range, so only the low 32
bits are stored and binary searched. Most rows of counts are duplicates, so they are dictionary
encoded. An entry takes about six bytes, and the false positive rate for missing hashes is four in
a billion.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from talante.llm.mapped import ArrayFolder
from talante.llm.ngrams.sorting import sort_with_indices, approx_argsort
from talante.llm.words import (
    CACHED_ROWS,
    sizes_to_offsets,
    hash_rows,
    downcast_unsigned,
    run_starts,
)

_KEYS_PER_RANGE = 16
_EMPTY_SHARD = dict.fromkeys(
    ("directory", "keys", "codes", "rows"), np.zeros(2, np.uint8)
)


@dataclass(frozen=True)
class ShardedTable:
    """A lookup table partitioned by `hash % shards`, with one file per non-empty shard."""

    folder: ArrayFolder
    shards: int
    files: dict[int, str]
    width: int

    def rows(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Look up hashes. Return value columns (zeros if missing) and each hash's index into them.

        Hashes are sorted so that duplicates share one lookup and each shard is read sequentially.
        """
        shard_bits = self.shards.bit_length()
        order = approx_argsort(
            (hashes % self.shards) << (64 - shard_bits) | hashes >> shard_bits
        )
        hashes = hashes.take(order)
        is_run_start = np.ones(len(hashes), bool)
        is_run_start[1:] = hashes[1:] != hashes[:-1]
        inverse = np.empty(len(hashes), np.int64)
        inverse[order] = np.cumsum(is_run_start) - 1
        hashes = hashes.take(np.flatnonzero(is_run_start))
        columns = np.empty((self.width, len(hashes)), np.int64)
        for start in range(0, len(hashes), CACHED_ROWS):
            columns[:, start : start + CACHED_ROWS] = self._search(
                hashes[start : start + CACHED_ROWS]
            ).T
        return columns, inverse

    def _search(self, hashes: np.ndarray) -> np.ndarray:
        """Return the rows for hashes that are already grouped by shard.

        The binary search is vectorized across shards, so each extra shard costs only its reads.
        """
        shard_ids = hashes % self.shards
        bounds = [*run_starts(shard_ids).tolist(), len(hashes)]
        file_names = map(self.files.get, shard_ids[bounds[:-1]].tolist())
        shards = [
            self.folder.read(name) if name else _EMPTY_SHARD for name in file_names
        ]
        shard_slices = list(zip(shards, map(slice, bounds, bounds[1:])))

        def gather(array_name: str, indices: np.ndarray) -> np.ndarray:
            return np.concatenate(
                [
                    shard[array_name].take(indices[shard_slice], mode="clip")
                    for shard, shard_slice in shard_slices
                ]
            )

        range_counts = np.uint64([len(shard["directory"]) - 1 for shard in shards])
        range_idx = _range_index(hashes, np.repeat(range_counts, np.diff(bounds)))
        positions = gather("directory", range_idx).astype(np.int64)
        search_keys = hashes.astype(np.uint32)
        sizes = gather("directory", range_idx + 1) - positions
        for _ in range(int(sizes.max() - 1).bit_length()):
            half = sizes >> 1
            positions += half * (gather("keys", positions + half) <= search_keys)
            sizes -= half
        codes = gather("codes", positions).astype(np.int64)
        rows = gather("rows", codes[:, None] * self.width + np.arange(self.width))
        rows[(sizes == 0) | (gather("keys", positions) != search_keys)] = 0
        return rows


def shard_arrays(
    hashes: np.ndarray, columns: list[np.ndarray]
) -> dict[str, np.ndarray]:
    """Build the arrays for one shard. `hashes` must be non-empty and contain no duplicates."""
    num_ranges = len(hashes) // _KEYS_PER_RANGE + 1
    range_idx = _range_index(hashes, num_ranges)
    keys = hashes.astype(np.uint32)
    order, _ = sort_with_indices(
        (range_idx.view(np.uint64) << 32 | keys) << (32 - num_ranges.bit_length())
    )
    codes = pa.array(hash_rows(*columns)).dictionary_encode().indices.to_numpy()
    row_idx_by_code = np.zeros(codes.max() + 1, np.int64)
    row_idx_by_code[codes] = np.arange(len(codes))
    return {
        "directory": downcast_unsigned(
            sizes_to_offsets(np.bincount(range_idx, minlength=num_ranges))
        ),
        "keys": keys[order],
        "codes": downcast_unsigned(codes)[order],
        "rows": downcast_unsigned(
            np.column_stack([column[row_idx_by_code] for column in columns]).ravel()
        ),
    }


def _range_index(hashes: np.ndarray, num_ranges: int | np.ndarray) -> np.ndarray:
    return ((hashes >> 32) * num_ranges >> 32).view(np.int64)
