"""Row numbers, running maxima and top-N without shuffling a whole table or group to one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from talante.cluster import materialize

# Number of salt buckets per group in the first stage of `top_n_per_group`.
_NUM_SALT_BUCKETS = 256


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], sort_cols: Sequence[Column], size: int
) -> DataFrame:
    """Return the top `size` rows of each group, with their 1-based rank in `place`.

    Spark limits each task to `size` rows per group before the shuffle. With many tasks that can
    still overload one partition, so rows are ranked within salt buckets first and only the top
    rows of each bucket enter the final ranking.
    """

    def select_top_n(candidates: DataFrame, *keys: str) -> DataFrame:
        row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*sort_cols))
        return candidates.withColumn("place", row_number).filter(F.col("place") <= size)

    salted = df.withColumn("_heat", F.spark_partition_id() % _NUM_SALT_BUCKETS)
    return select_top_n(
        select_top_n(salted, *group_cols, "_heat").drop("_heat"), *group_cols
    )


def with_global_row_number(df: DataFrame, sort_cols: Sequence[Column]) -> DataFrame:
    """Add a 1-based `list_position` and the `total` row count, given a total order in `sort_cols`.

    The sort is range-partitioned and each partition numbers its own rows. Only one row count per
    partition is gathered and broadcast.
    """
    sorted_df = _range_partition(df, sort_cols)
    running_count = F.sum("size").over(Window.orderBy("_part"))
    offsets = (
        sorted_df.groupBy("_part")
        .agg(F.count("*").alias("size"), F.max("_serial").alias("last"))
        .select(
            "_part",
            (running_count - F.col("last")).alias("_offset"),
            window_sum("size").alias("total"),
        )
    )
    position = (F.col("_serial") + F.col("_offset")).alias("list_position")
    return sorted_df.join(F.broadcast(offsets), "_part").select(
        *df.columns, position, "total"
    )


def with_running_max(
    df: DataFrame, value_col: str, order_by: str, into: str
) -> DataFrame:
    """Add the running maximum of `value_col`, using one window and summary row per partition."""
    sorted_df = _range_partition(df, [F.col(order_by)])
    preceding_partitions = Window.orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1
    )
    preceding_maxima = (
        sorted_df.groupBy("_part")
        .agg(F.max(value_col).alias("largest"))
        .select("_part", F.max("largest").over(preceding_partitions).alias("_carried"))
    )
    local_max = F.max(value_col).over(Window.partitionBy("_part").orderBy(order_by))
    running_max = F.greatest(local_max, "_carried").alias(into)
    return sorted_df.join(F.broadcast(preceding_maxima), "_part").select(
        *df.columns, running_max
    )


def window_sum(value_col: str | Column, *partition_cols: str) -> Column:
    """Sum over all rows, or over each window partition. Use only on already aggregated data."""
    return F.sum(value_col).over(Window.partitionBy(*partition_cols))


def _range_partition(df: DataFrame, sort_cols: Sequence[Column]) -> DataFrame:
    """Sort rows, adding the partition ID `_part` and a `_serial` that is consecutive within it."""
    # Range boundaries are sampled, so materialize to give every consumer the same partitioning.
    return materialize(
        df.orderBy(*sort_cols).withColumns(
            {
                "_part": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )
