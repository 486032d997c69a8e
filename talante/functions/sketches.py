"""Mergeable sketches and checksums that tasks compute independently."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2^14 registers: 16 KB per sketch, with a standard error of about 0.8%.
_REGISTER_BITS = 14


def sketch(value: Column) -> Column:
    """Aggregate the non-null values into a HyperLogLog sketch."""
    # Hash the values first because Spark's sketch skips empty strings.
    return F.hll_sketch_agg(
        F.when(value.isNotNull(), F.xxhash64(value)), _REGISTER_BITS
    )


def estimate_distinct(sketches: Column) -> Column:
    """Merge HyperLogLog sketches and return the approximate distinct count."""
    return F.hll_sketch_estimate(F.hll_union_agg(sketches))


def fingerprint(*columns: str) -> Column:
    """Aggregate rows into an order-independent checksum that is sensitive to duplicates."""
    # Serialize to JSON because a plain hash skips nulls and cannot tell which column was null.
    return F.sum(F.xxhash64(F.to_json(F.struct(*columns))).cast("decimal(20,0)"))
