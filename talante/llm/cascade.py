"""Bloom filter cascade for exact membership tests within a known universe (Larisch et al., 2017).

The first filter contains the listed keys. The second contains the first filter's false positives
from the universe, the third contains the listed keys that match the second, and so on until a
filter has no false positives. A key is listed if it matches an odd number of consecutive filters.
"""

import math
import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talante.cluster import materialize
from talante.llm.mapped import ArrayFolder
from talante.llm.words import hash_rows, to_list_array, run_starts

ERROR_RATE = 1 / 64
SHARD_KEYS = 1_000_000

_MIN_BYTES = 8


@dataclass(frozen=True)
class BloomFilter:
    """A sharded Bloom filter. Each shard is built by one task and memory-mapped by the workers."""

    folder: ArrayFolder
    shards: int
    files: dict[int, str]
    probes: int
    seed: int

    @classmethod
    def of(
        cls, keys: DataFrame, num_shards: int, num_hashes: int, seed: int
    ) -> "BloomFilter":
        """Build a filter from the `key` column with a false positive rate of 2 ** -`num_hashes`."""
        folder = ArrayFolder.create(keys.sparkSession, "filter")

        def build_shard(rows: pa.Table) -> pa.Table:
            size = 8 * max(
                math.ceil(len(rows) * num_hashes / math.log(2) / 8), _MIN_BYTES
            )
            bits = np.zeros(size, bool)
            bits[
                _bit_positions(
                    _as_bytes(rows["key"].combine_chunks()), size, num_hashes, seed
                )
            ] = True
            file_name = folder.write({"bits": np.packbits(bits, bitorder="little")})
            return pa.table({"shard": rows["shard"][:1], "file": [file_name]})

        by_shard = keys.withColumn("shard", F.crc32("key") % num_shards).groupBy(
            "shard"
        )
        files = dict(
            by_shard.applyInArrow(build_shard, "shard bigint, file string").collect()
        )
        folder.distribute(keys.sparkSession)
        return cls(folder, num_shards, files, num_hashes, seed)

    def lets_through(self, keys: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the keys that the filter might contain."""
        is_match = np.zeros(len(keys), bool)
        shard_ids = np.fromiter(map(zlib.crc32, keys), np.int64) % self.shards
        order = np.argsort(shard_ids)
        for indices in np.split(order, run_starts(shard_ids[order]))[1:]:
            if file_name := self.files.get(shard_ids[indices[0]]):
                bits = self.folder.read(file_name)["bits"]
                positions = _bit_positions(
                    keys[indices], 8 * len(bits), self.probes, self.seed
                )
                is_match[indices] = (bits[positions >> 3] >> (positions & 7) & 1).all(
                    axis=0
                )
        return is_match


@dataclass(frozen=True)
class BloomFilterCascade:
    """A membership test that is exact within its universe. Other keys may be false positives."""

    levels: tuple[BloomFilter, ...]

    def listed(self, keys: Column) -> Column:
        """Filter an array column of non-null keys down to the listed keys."""

        @F.arrow_udf("array<string>")
        def listed_keys(arrays: pa.Array) -> pa.Array:
            flat_keys = arrays.flatten()
            encoded = flat_keys.dictionary_encode()
            is_listed = self._holds(_as_bytes(encoded.dictionary))[
                encoded.indices.to_numpy()
            ]
            row_indices = pc.list_parent_indices(arrays).to_numpy()
            return to_list_array(
                row_indices[is_listed], flat_keys.filter(is_listed), len(arrays)
            )

        return listed_keys(keys)

    def _holds(self, keys: np.ndarray) -> np.ndarray:
        is_listed = np.zeros(len(keys), bool)
        candidates = np.arange(len(keys))
        for depth, level in enumerate(self.levels):
            candidates = candidates[level.lets_through(keys[candidates])]
            is_listed[candidates] = depth % 2 == 0
        return is_listed


def build(
    listed: DataFrame,
    universe: DataFrame,
    error_rate: float = ERROR_RATE,
    shard_keys: int = SHARD_KEYS,
) -> BloomFilterCascade:
    """Build a cascade from two DataFrames with a string `key`, ignoring nulls and duplicates.

    The universe is scanned once, and only keys that match the first filter are shuffled.
    """
    num_hashes = max(round(-math.log2(error_rate)), 1)
    included = materialize(listed.select("key").dropna().distinct())
    excluded = universe.select("key").dropna()
    levels = []
    while num_keys := included.count():
        level = BloomFilter.of(
            included, num_keys // shard_keys + 1, num_hashes, seed=len(levels)
        )
        matches = excluded.select(
            F.explode(BloomFilterCascade((level,)).listed(F.array("key"))).alias("key")
        )
        false_positives = (
            matches if levels else matches.distinct().join(included, "key", "anti")
        )
        included, excluded = materialize(false_positives), included
        levels.append(level)
    return BloomFilterCascade(tuple(levels))


def _as_bytes(keys: pa.Array) -> np.ndarray:
    return keys.cast(pa.large_binary()).to_numpy(zero_copy_only=False)


def _bit_positions(
    keys: np.ndarray, num_bits: int, num_hashes: int, seed: int
) -> np.ndarray:
    hashes = np.fromiter(
        (xxhash.xxh3_64_intdigest(key, seed) for key in keys), np.uint64
    )
    return np.stack([hash_rows(hashes + i) % num_bits for i in range(num_hashes)])
