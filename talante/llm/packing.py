"""Pack pieces into sequences with shortest-pack-first histogram packing (Krell et al., 2021).

The packing plan depends only on the histogram of piece lengths, so its size is bounded by the
sequence capacity rather than the corpus size. Pieces are then ranked within each length, and each
rank maps to a position in the plan.
"""

import heapq
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from talante.cluster import (
    broadcast_if_small,
    collect_small,
    materialize,
    create_small_df,
)

CAPACITY = 4096

_SLOTS_SCHEMA = (
    "length bigint, stretch bigint, first_rank bigint, end_rank bigint, "
    "first_sequence bigint, first_offset bigint, copies bigint"
)
# Ranking splits the pieces into about this many equal-sized groups, even if lengths are skewed.
_RANK_GROUPS = 65_536
_MIN_GROUP_ROWS = 64


@dataclass(frozen=True, order=True)
class Pattern:
    """A layout of (length, copies) runs shared by `count` sequences, with IDs from `first`."""

    used: int
    first: int
    count: int
    runs: tuple[tuple[int, int], ...]

    def with_piece(self, length: int) -> "Pattern":
        """Return a copy with one piece of `length` appended to each sequence."""
        last_length, copies = self.runs[-1]
        tail = (
            ((last_length, copies + 1),)
            if last_length == length
            else ((last_length, copies), (length, 1))
        )
        return Pattern(
            self.used + length, self.first, self.count, self.runs[:-1] + tail
        )


def shortest_pack_first(
    histogram: Mapping[int, int], capacity: int = CAPACITY
) -> list[Pattern]:
    """Assign pieces, longest first, to the least-filled sequences that have room for them.

    If none has room, open only as many new sequences as that length needs, so that even a corpus
    of equal-length pieces packs tightly.
    """
    patterns: list[Pattern] = []
    num_sequences = 0
    for length in sorted(histogram, reverse=True):
        remaining = histogram[length]
        while remaining and patterns and patterns[0].used + length <= capacity:
            shortest = heapq.heappop(patterns)
            assigned = min(remaining, shortest.count)
            heapq.heappush(
                patterns, replace(shortest, count=assigned).with_piece(length)
            )
            if assigned < shortest.count:
                unchanged = replace(
                    shortest,
                    first=shortest.first + assigned,
                    count=shortest.count - assigned,
                )
                heapq.heappush(patterns, unchanged)
            remaining -= assigned
        while remaining:
            copies = min(capacity // length, remaining)
            count, remaining = divmod(remaining, copies)
            new_pattern = Pattern(
                length * copies, num_sequences, count, ((length, copies),)
            )
            heapq.heappush(patterns, new_pattern)
            num_sequences += count
    return sorted(patterns, key=lambda pattern: pattern.first)


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Assign a `sequence_id` and `offset` to each piece, given its `doc_id`, `start` and `length`.

    Sequences are numbered from 0 and filled without gaps. Every row gets a unique position,
    including duplicates and rows with a null ID. Empty input produces no sequences. Raises
    ValueError if any length is null or not between 1 and `capacity`.
    """
    spark = pieces.sparkSession
    surrogate_id = F.when(F.col("doc_id").isNull(), F.monotonically_increasing_id())
    columns = F.struct("*").alias("piece"), F.xxhash64(
        "doc_id", "start", surrogate_id
    ).alias("ticket")
    df = materialize(pieces.drop("sequence_id", "offset").select("length", *columns))
    counts = collect_small(
        df.groupBy("length").count(), "piece lengths", capacity
    ).to_pydict()
    histogram = dict(zip(counts["length"], counts["count"]))
    if any(length is None or not 1 <= length <= capacity for length in histogram):
        raise ValueError(f"each piece must hold between 1 and {capacity} tokens")

    patterns = shortest_pack_first(histogram, capacity)
    # Split each length's ranks into as many buckets (`stretch`) as it has slots, for an equi-join.
    slot_counts = Counter(length for pattern in patterns for length, _ in pattern.runs)
    strides = {
        length: -(-count // slot_counts[length]) for length, count in histogram.items()
    }
    slots = _assign_slots(patterns, strides)
    plan = create_small_df(spark, slots, _SLOTS_SCHEMA)
    plan = broadcast_if_small(plan, len(slots) * len(plan.columns))
    return (
        _ranked(df, histogram, strides)
        .join(plan, ["length", "stretch"])
        .filter("rank >= first_rank AND rank < end_rank")
        .selectExpr(
            "piece.*",
            "first_sequence + (rank - first_rank) DIV copies AS sequence_id",
            "first_offset + (rank - first_rank) % copies * length AS offset",
        )
    )


def build_sequences(packed: DataFrame) -> DataFrame:
    """Build each sequence's unpadded `token_ids`, with the `doc_ids` and `lengths` of its pieces.

    A sequence has at most as many pieces as tokens, so every group is small.
    """
    pieces = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "length", "token_ids"))
    )
    return (
        packed.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.token_ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ),
            "pieces.doc_id",
            "pieces.length",
        )
        .toDF("sequence_id", "token_ids", "doc_ids", "lengths")
    )


def _assign_slots(patterns: list[Pattern], strides: Mapping[int, int]) -> list[tuple]:
    """Assign a rank range to each run of each pattern, with one row per rank bucket it overlaps."""
    slots, next_rank = [], Counter()
    for pattern in patterns:
        offset = 0
        for length, copies in pattern.runs:
            first_rank = next_rank[length]
            end_rank = next_rank[length] + pattern.count * copies
            for bucket in range(
                first_rank // strides[length], (end_rank - 1) // strides[length] + 1
            ):
                slots.append(
                    (
                        length,
                        bucket,
                        first_rank,
                        end_rank,
                        pattern.first,
                        offset,
                        copies,
                    )
                )
            next_rank[length] = end_rank
            offset += length * copies
    return slots


def _ranked(
    df: DataFrame, histogram: Mapping[int, int], strides: Mapping[int, int]
) -> DataFrame:
    """Add a zero-based `rank` per length and its bucket, `stretch`. Common lengths are salted."""
    rows_per_group = max(sum(histogram.values()) // _RANK_GROUPS, _MIN_GROUP_ROWS)
    salt_counts = {
        length: -(-count // rows_per_group) for length, count in histogram.items()
    }
    length_lookup = create_small_df(
        df.sparkSession,
        [(length, salt_counts[length], strides[length]) for length in histogram],
        "length bigint, salts bigint, stride bigint",
    )
    salted = df.join(broadcast_if_small(length_lookup, 3 * len(histogram)), "length")
    salted = salted.withColumn("salt", F.pmod("ticket", "salts"))
    running_total = F.sum("count").over(Window.partitionBy("length").orderBy("salt"))
    group_counts = salted.groupBy("length", "salt").count()
    offsets = group_counts.select(
        "length", "salt", (running_total - F.col("count")).alias("before")
    )
    row_number = F.row_number().over(
        Window.partitionBy("length", "salt").orderBy("ticket")
    )
    return (
        salted.withColumn("number", row_number)
        .join(
            broadcast_if_small(offsets, 3 * sum(salt_counts.values())),
            ["length", "salt"],
        )
        .withColumn("rank", F.col("before") + F.col("number") - 1)
        .selectExpr("piece", "length", "rank", "rank DIV stride AS stretch")
    )
