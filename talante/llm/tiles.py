"""Pairwise comparison within buckets, with large buckets tiled across tasks to handle skew."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from talante.llm.components import EDGE_SCHEMA
from talante.llm.joins import skew_join
from talante.llm.words import run_starts
from talante.llm.workers import ship_package

TileComparator = Callable[[pa.RecordBatch, pa.RecordBatch], tuple[np.ndarray, ...]]

_TILE_KEYS = ["bucket", "low", "high"]
_EDGES_PER_BATCH = 10_000


def links_in_buckets(
    members: DataFrame,
    compare: TileComparator,
    tile_rows: int,
    schema: str = EDGE_SCHEMA,
) -> DataFrame:
    """Return the edges that `compare(left, right)` finds within each `bucket`, as integer columns.

    Buckets larger than `tile_rows` are hash-partitioned by `node` into parts of about that size,
    and each pair of parts forms a tile. When a part is compared with itself, `left` is `right`.
    Rows flagged `settled` are already connected, so pairs of settled parts are skipped.
    """
    spark = members.sparkSession
    ship_package(spark)
    column_names = StructType.fromDDL(schema).names

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = [np.empty((len(column_names), 0), np.int64)]
        num_buffered = 0
        for tile in _iter_complete_tiles(batches):
            if tile["low"][0] == tile["high"][0]:
                edges = compare(tile, tile)
            else:
                split_idx = int(
                    np.searchsorted(tile["part"].to_numpy(), tile["high"][0].as_py())
                )
                edges = compare(tile[:split_idx], tile[split_idx:])
            if len(edges[0]):
                buffer.append(np.stack(edges))
                num_buffered += len(edges[0])
            if num_buffered >= _EDGES_PER_BATCH:
                yield pa.record_batch(list(np.hstack(buffer)), column_names)
                buffer, num_buffered = buffer[:1], 0
        yield pa.record_batch(list(np.hstack(buffer)), column_names)

    # Tiles are small but compute-heavy, so set the partition count to prevent AQE coalescing.
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    partitioned = _explode_to_tiles(members, tile_rows).repartition(
        num_partitions, *_TILE_KEYS
    )
    return partitioned.sortWithinPartitions(*_TILE_KEYS, "part").mapInArrow(
        compare_tiles, schema
    )


def _explode_to_tiles(members: DataFrame, tile_rows: int) -> DataFrame:
    """Replicate each row to every tile containing its `part`, keyed by parts `low` and `high`."""
    is_settled = F.col("settled")
    open_parts = F.col("open_parts")
    bucket_sizes = members.groupBy("bucket").agg(
        F.count("*").alias("size"),
        F.ceil(F.count_if(~is_settled) / tile_rows).alias("open_parts"),
        F.ceil(F.count_if(is_settled) / tile_rows).alias("settled_parts"),
    )
    large_buckets = bucket_sizes.filter(F.col("size") > tile_rows).drop("size")
    part = (
        F.when(open_parts.isNull(), 0)
        .when(is_settled, open_parts + F.pmod(F.xxhash64("node"), "settled_parts"))
        .otherwise(F.pmod(F.xxhash64("node"), open_parts))
    )
    num_paired_parts = F.when(is_settled, open_parts).otherwise(
        open_parts + F.col("settled_parts")
    )
    paired_part = F.explode(
        F.sequence(F.lit(0), F.greatest(num_paired_parts - 1, F.lit(0)))
    )
    return (
        skew_join(members, large_buckets, "bucket", "node", "left")
        .select(*members.columns, part.alias("part"), paired_part.alias("partner"))
        .withColumns(
            {"low": F.least("part", "partner"), "high": F.greatest("part", "partner")}
        )
        .drop("partner", "settled")
    )


def _iter_complete_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield tiles of two or more rows from a sorted partition, including any that span batches."""
    pending = None
    for batch in batches:
        rows = batch if pending is None else pa.concat_batches([pending, batch])
        starts = run_starts(*[rows[name].to_numpy() for name in _TILE_KEYS])
        for i in np.flatnonzero(np.diff(starts) > 1):
            yield rows[starts[i] : starts[i + 1]]
        pending = rows[starts[-1] :]
    if pending is not None and len(pending) > 1:
        yield pending
