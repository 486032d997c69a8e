"""Sum integer columns by key by shuffling compressed blocks.

Most n-grams occur once, so shuffling them as Spark rows would move several times the corpus size.
Instead, tasks pre-aggregate and emit one block per shard, using three or four bytes per n-gram.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import zstandard

from talante.llm.ngrams.sorting import sort_with_indices, approx_argsort
from talante.llm.words import hash_rows, downcast_unsigned, run_starts

Columns = list[np.ndarray]

_FAN_OUT = 1024
_MAX_BUFFERED_ROWS = 2_000_000
_COMBINED_ROWS = 5_000_000
_ESCAPE = 255


def spans(shards: int) -> list[int]:
    """Return the `span` (shards per receiver) of each shuffle round. The last span is always 1.

    With too many shards each block would be nearly empty, so shard counts above `_FAN_OUT` use
    multiple rounds.
    """
    span = -(-shards // _FAN_OUT)
    return [span, *spans(span)] if span > 1 else [1]


def hash_partition(
    keys: Columns, values: Columns, shards: int, span: int = 1, sender_id: int = 0
) -> list[dict]:
    """Partition by key hash, regardless of key frequency, into rows of `shard` and `block`.

    Each group of `span` adjacent shards is routed to one of its members, chosen by `sender_id`.
    """
    return list(combine_and_partition([(keys, values)], shards, span, sender_id))


def combine_and_partition(
    batches: Iterable[tuple[Columns, Columns]],
    shards: int,
    span: int = 1,
    sender_id: int = 0,
) -> Iterator[dict]:
    """Partition batches like `hash_partition`, summing and packing rows from a bounded buffer."""
    compressor = zstandard.ZstdCompressor(level=1)
    span_starts = np.arange(shards) // span * span
    receivers = downcast_unsigned(
        span_starts + sender_id % np.minimum(shards - span_starts, span)
    )
    buffers, buffered_rows, num_keys = defaultdict(list), 0, 0

    def flush_buffers() -> Iterator[dict]:
        while buffers:
            shard, parts = buffers.popitem()
            yield {
                "shard": shard,
                "block": _pack(compressor, _sum_by_key(_concat_parts(parts), num_keys)),
            }

    for keys, values in batches:
        targets = receivers.take((hash_rows(*keys) % shards).view(np.int64))
        order = np.argsort(targets, kind="stable")
        targets, *columns = [column.take(order) for column in (targets, *keys, *values)]
        bounds = [*run_starts(targets).tolist(), len(targets)]
        for start, end in zip(bounds, bounds[1:]):
            buffers[int(targets[start])].append(
                [column[start:end] for column in columns]
            )
        buffered_rows, num_keys = buffered_rows + len(targets), len(keys)
        if buffered_rows > _COMBINED_ROWS:
            yield from flush_buffers()
            buffered_rows = 0
    yield from flush_buffers()


def merge_blocks(
    blocks: Iterable[bytes], keys: int, num_values: int
) -> tuple[Columns, Columns]:
    """Merge blocks and return the distinct keys with their summed values."""

    def merge_parts(parts: list[Columns]) -> Columns:
        columns = _concat_parts(parts)
        return _sum_runs(columns, keys, *sort_with_indices(hash_rows(*columns[:keys])))

    decompressor = zstandard.ZstdDecompressor()
    buffer = [[np.zeros(0, np.uint8)] * (keys + num_values)]
    buffered_rows = 0
    for block in blocks:
        buffer.append(_unpack(decompressor, block, keys + num_values))
        buffered_rows += len(buffer[-1][0])
        if buffered_rows > _MAX_BUFFERED_ROWS:
            buffer, buffered_rows = [merge_parts(buffer)], 0
    columns = merge_parts(buffer)
    return columns[:keys], columns[keys:]


def _concat_parts(parts: list[Columns]) -> Columns:
    """Concatenate the rows of all parts, then clear `parts` to free memory."""
    columns = [np.concatenate(chunks) for chunks in zip(*parts)]
    parts.clear()
    return columns


def _sum_by_key(columns: Columns, keys: int) -> Columns:
    """Sum values by key, sorting primarily on the first column so that it compresses well."""
    hashes = hash_rows(*columns[:keys])
    order = approx_argsort(
        np.minimum(columns[0].astype(np.uint64), 2**20 - 1) << 44 | hashes >> 20
    )
    return _sum_runs(columns, keys, order, hashes.take(order))


def _sum_runs(
    columns: Columns, keys: int, order: np.ndarray, ordered_hashes: np.ndarray
) -> Columns:
    """Sum each run of equal hashes into one row. `ordered_hashes` must already follow `order`."""
    duplicate_positions = np.flatnonzero(ordered_hashes[1:] == ordered_hashes[:-1])
    first_idx = order.take(run_starts(ordered_hashes))
    duplicate_idx = order[1:].take(duplicate_positions)
    # Every preceding non-duplicate row starts a run, so subtracting duplicates gives the run index.
    run_idx = duplicate_positions - np.arange(len(duplicate_positions))

    def sum_column(column: np.ndarray) -> np.ndarray:
        totals = column.take(first_idx).astype(np.uint64)
        np.add.at(totals, run_idx, column.take(duplicate_idx).astype(np.uint64))
        return downcast_unsigned(totals)

    return [
        *[key.take(first_idx) for key in columns[:keys]],
        *map(sum_column, columns[keys:]),
    ]


def _pack(compressor: zstandard.ZstdCompressor, columns: Columns) -> bytes:
    """Serialize a block as its row count followed by each column's compressed byte planes."""
    xor_deltas = columns[0] ^ np.append(columns[0].dtype.type(0), columns[0][:-1])
    # Each plane has a different byte distribution, so compress each in its own zstd block.
    stream = compressor.compressobj()
    parts = [
        stream.compress(plane) + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for column in (xor_deltas, *columns[1:])
        for plane in _encode_byte_planes(column)
    ]
    return b"".join([len(xor_deltas).to_bytes(4), *parts, stream.flush()])


def _encode_byte_planes(values: np.ndarray) -> Columns:
    """Encode integers as byte planes, starting with one byte per value.

    For values of `_ESCAPE` or more, the excess follows: its low byte, then the rest recursively.
    """
    lead_bytes = np.minimum(values, _ESCAPE).astype(np.uint8)
    excess = values.take(np.flatnonzero(lead_bytes == _ESCAPE)) - _ESCAPE
    return (
        [lead_bytes, excess.astype(np.uint8), *_encode_byte_planes(excess >> 8)]
        if len(excess)
        else [lead_bytes]
    )


def _unpack(
    decompressor: zstandard.ZstdDecompressor, block: bytes, count: int
) -> Columns:
    stream = decompressor.stream_reader(memoryview(block)[4:])

    def decode_values(size: int) -> np.ndarray:
        lead_bytes = np.frombuffer(stream.read(size), np.uint8)
        escaped_idx = np.flatnonzero(lead_bytes == _ESCAPE)
        if not len(escaped_idx):
            return lead_bytes
        low_bytes = np.frombuffer(stream.read(len(escaped_idx)), np.uint8)
        escaped_values = downcast_unsigned(
            (decode_values(len(escaped_idx)).astype(np.uint64) << 8 | low_bytes)
            + _ESCAPE
        )
        values = lead_bytes.astype(escaped_values.dtype)
        values[escaped_idx] = escaped_values
        return values

    xor_deltas, *other_columns = [
        decode_values(int.from_bytes(block[:4])) for _ in range(count)
    ]
    return [np.bitwise_xor.accumulate(xor_deltas), *other_columns]
