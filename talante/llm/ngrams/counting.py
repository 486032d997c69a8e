"""Count the words and n-grams in a corpus and store them as sorted hash arrays.

Only the highest-order n-grams are read from the text. Each shard then emits the statistics for the
next lower order: a continuation count for each suffix and follower counts for each prefix. All data
is partitioned by the hash of the full n-gram, so frequent words or bigrams do not cause skew.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Row
from pyspark.sql.pandas.types import from_arrow_schema

from talante.llm.mapped import ArrayFolder
from talante.llm.ngrams.blocks import (
    Columns,
    combine_and_partition,
    hash_partition,
    merge_blocks,
    spans,
)
from talante.llm.ngrams.tables import ShardedTable, shard_arrays
from talante.llm.words import NON_SPACE, Words, hash_rows, downcast_unsigned
from talante.llm.workers import iter_slices

# An n-gram's row holds its count, then its statistics as a context: the total count of its
# followers, the pruned part of that total, and the number of retained followers with counts of 1, 2
# and 3+. Lower orders use continuation counts: the number of distinct words preceding the n-gram.
ROW_WIDTH = 6
# Word ID 0 is reserved for unknown words.
BEGIN = 1
# Each text slice is partitioned across all shards, so use larger slices than usual.
SLICE_BYTES = 4 * 2**20

_FIRST_WORD = 2
_END = np.uint64(0)
# Rows passed between stages hold either a block or metadata for a file written by an earlier stage.
_MESSAGE_SCHEMA = pa.schema(
    {
        "shard": pa.int64(),
        "block": pa.binary(),
        "size": pa.int32(),
        "file": pa.string(),
        "totals": pa.list_(pa.int64()),
    }
)


@dataclass(frozen=True)
class Vocabulary:
    """Word counts and IDs, with the total number of `tokens` and of distinct `types`."""

    table: ShardedTable
    tokens: int
    types: int

    def encode(
        self, texts: pa.Array, padding: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return token IDs (`padding` BEGIN IDs before each text), token counts and text bounds."""
        keys, bounds = _tokenize(texts)
        (counts, ids), inverse = self.table.rows(hash_rows(keys))
        padded_ids = np.insert(
            downcast_unsigned(ids).take(inverse), np.repeat(bounds[:-1], padding), BEGIN
        )
        return padded_ids, counts.take(inverse), bounds


@dataclass(frozen=True)
class NgramCounts:
    """The n-gram table for one order, its counts of counts (1 to 4) and its follower totals."""

    table: ShardedTable
    frequencies: np.ndarray
    followers: np.ndarray


def count_words(texts: DataFrame, folder: ArrayFolder) -> Vocabulary:
    """Count the tokens in the `text` column. Frequent words get small IDs, which compress well."""
    num_shards = max(texts.rdd.getNumPartitions(), 1)

    def count_tokens(texts: pa.Array) -> tuple[Columns, Columns]:
        keys, counts = np.unique(_tokenize(texts)[0], return_counts=True)
        return [keys], [downcast_unsigned(counts)]

    def write_shard(shard: int, blocks: Iterator[bytes]) -> list[dict]:
        (keys,), (counts,) = merge_blocks(blocks, 1, 1)
        order = np.argsort(counts, kind="stable")[::-1]
        ids = _FIRST_WORD + np.arange(len(order)) * num_shards + shard
        arrays = shard_arrays(
            hash_rows(keys[order]), [counts[order].astype(np.int64), ids]
        )
        totals = [int(counts.sum()), len(counts)]
        return [{"shard": shard, "file": folder.write(arrays), "totals": totals}]

    metadata_rows = _reduce_shards(
        _shuffle_and_combine(
            _map_slices(texts, count_tokens, num_shards), num_shards, 1, 1
        ),
        write_shard,
    ).collect()
    table, totals = _assemble_table(metadata_rows, folder, num_shards, 2, 2)
    return Vocabulary(table, *totals.tolist())


def count_ngrams(
    texts: DataFrame,
    vocabulary: Vocabulary,
    folder: ArrayFolder,
    order: int,
    min_count: int,
    shard_tokens: int,
) -> list[NgramCounts]:
    """Build the count tables for orders 1 to `order` in a single pass over the `text` column."""
    num_shards = vocabulary.tokens // shard_tokens + 1
    widths = dict.fromkeys(range(1, order), ROW_WIDTH) | {order: 1}

    def extract_ngrams(texts: pa.Array) -> tuple[Columns, Columns]:
        ids, _, _ = vocabulary.encode(texts, order - 1)
        is_token = ids[order - 1 :] != BEGIN
        words = [ids[i : i + len(is_token)][is_token] for i in range(order)]
        return words, [np.ones(len(words[0]), np.uint8)]

    def make_shard_writer(size: int):
        def write_shard(shard: int, blocks: Iterator[bytes]) -> list[dict]:
            words, values = merge_blocks(blocks, size, widths[size])
            counts = values[0]
            # An n-gram with multiple BEGIN tokens only passes its raw count down to its true order.
            is_valid = words[1] != BEGIN if size > 1 else np.ones(len(counts), bool)
            retained = counts * (is_valid & (counts >= (min_count if size > 1 else 1)))
            follower_stats = [
                counts * is_valid,
                counts * is_valid - retained,
                retained == 1,
                retained == 2,
                retained > 2,
            ]
            frequencies = [(counts == count) & is_valid for count in (1, 2, 3, 4)]
            totals = [int(column.sum()) for column in frequencies + follower_stats]
            metadata = {"shard": shard, "size": size, "totals": totals}
            stored_idx = np.flatnonzero(
                np.any([column > 0 for column in (retained, *values[3:])], axis=0)
            )
            if len(stored_idx):
                hashes = hash_rows(*words)[stored_idx]
                columns = [
                    column.take(stored_idx) for column in (retained, *values[1:])
                ]
                metadata["file"] = folder.write(shard_arrays(hashes, columns))
            lower_order_blocks = (
                _partition_counts(
                    *_lower_order_counts(words, counts, is_valid, follower_stats),
                    num_shards
                )
                if size > 1
                else []
            )
            return [metadata, *lower_order_blocks]

        return write_shard

    messages = _map_slices(texts, extract_ngrams, num_shards)
    for size in range(order, 0, -1):
        messages = _reduce_shards(
            _shuffle_and_combine(messages, num_shards, size, widths[size]),
            make_shard_writer(size),
        )
    metadata_rows, orders = messages.collect(), []
    for size in range(1, order + 1):
        order_metadata = [row for row in metadata_rows if row.size == size]
        table, totals = _assemble_table(
            order_metadata, folder, num_shards, widths[size], 9
        )
        orders.append(NgramCounts(table, totals[:4], totals[4:]))
    return orders


def _lower_order_counts(
    words: Columns, counts: np.ndarray, is_valid: np.ndarray, follower_stats: Columns
) -> tuple[Columns, Columns]:
    """Return the n-grams' suffixes and prefixes with their contributions to lower-order rows."""
    suffix_mask = counts > 0
    prefix_mask = follower_stats[0] > 0
    keys = [
        np.concatenate([b[suffix_mask], a[prefix_mask]])
        for a, b in zip(words, words[1:])
    ]
    continuation_counts = np.pad(
        np.where(is_valid, 1, counts)[suffix_mask], (0, np.count_nonzero(prefix_mask))
    )
    context_stats = [
        np.pad(
            downcast_unsigned(column[prefix_mask]), (np.count_nonzero(suffix_mask), 0)
        )
        for column in follower_stats
    ]
    return keys, [continuation_counts, *context_stats]


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the word keys, with an end token appended to each text, and the text bounds."""
    words = Words.of(texts, NON_SPACE)
    return np.insert(words.keys(), words.bounds[1:], _END), words.bounds + np.arange(
        len(texts) + 1
    )


def _partition_counts(keys: Columns, values: Columns, num_shards: int) -> list[dict]:
    """Partition counts into blocks for the first shuffle round."""
    return hash_partition(
        keys, values, num_shards, spans(num_shards)[0], TaskContext.get().partitionId()
    )


def _shuffle_and_combine(
    messages: DataFrame, num_shards: int, num_keys: int, num_values: int
) -> DataFrame:
    """Apply any remaining shuffle rounds, summing values by key in each."""

    def repartition_blocks(
        span: int, shard: int, blocks: Iterator[bytes]
    ) -> list[dict]:
        return hash_partition(
            *merge_blocks(blocks, num_keys, num_values), num_shards, span, shard
        )

    for span in spans(num_shards)[1:]:
        messages = _reduce_shards(messages, partial(repartition_blocks, span))
    return messages


def _map_slices(texts: DataFrame, map_fn, num_shards: int) -> DataFrame:
    """Apply `map_fn` to text slices, combine per task and partition for the first shuffle round."""

    def read_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = (batch["text"] for batch in batches)
        counts = (
            map_fn(column[text_slice])
            for column in columns
            for text_slice in iter_slices(column, SLICE_BYTES)
        )
        for row in combine_and_partition(
            counts, num_shards, spans(num_shards)[0], TaskContext.get().partitionId()
        ):
            yield pa.RecordBatch.from_pylist([row], _MESSAGE_SCHEMA)

    return texts.mapInArrow(read_slices, from_arrow_schema(_MESSAGE_SCHEMA))


def _reduce_shards(messages: DataFrame, reduce_fn) -> DataFrame:
    """Replace each shard's blocks with the output of `reduce_fn`. Metadata rows pass through."""

    def merge_shard(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        metadata_rows = []

        def iter_blocks() -> Iterator[bytes]:
            for batch in batches:
                metadata_rows.extend(batch.filter(batch["block"].is_null()).to_pylist())
                yield from batch["block"].drop_null().to_pylist()

        yield pa.RecordBatch.from_pylist(
            reduce_fn(key[0].as_py(), iter_blocks()) + metadata_rows, _MESSAGE_SCHEMA
        )

    return messages.groupBy("shard").applyInArrow(merge_shard, messages.schema)


def _assemble_table(
    metadata_rows: list[Row],
    folder: ArrayFolder,
    num_shards: int,
    width: int,
    num_totals: int,
) -> tuple[ShardedTable, np.ndarray]:
    files = {row.shard: row.file for row in metadata_rows if row.file}
    totals = (
        np.array([row.totals for row in metadata_rows], np.int64)
        .reshape(-1, num_totals)
        .sum(0)
    )
    return ShardedTable(folder, num_shards, files, width), totals
