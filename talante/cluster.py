"""Cluster utilities: shared scratch space, checkpointing, parallelism and size checks."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Maximum number of cells (rows times columns) collected to the driver. Also caps the model size.
MAX_CELLS = 20_000_000
# Join sides above this size are shuffled instead of broadcast.
MAX_BROADCAST_BYTES = 64 * 2**20
_BYTES_PER_CELL = 8
_PARALLEL_JOBS = 8


class TooLargeError(ValueError):
    """Raised when data that must fit in a single process exceeds the size limit."""


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, from `spark.checkpoint.dir`.

    Only a local session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="talante-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared directory. It is not cleaned up because reads are lazy."""
    return f"{get_shared_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared directory so the result survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for the duration of an iterative fit. Lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def get_parallelism(spark: SparkSession) -> int:
    """Return the cluster's default parallelism (the number of concurrent tasks)."""
    return spark.sparkContext.defaultParallelism


def clone_session(
    spark: SparkSession, defaults: dict[str, str] | None = None
) -> SparkSession:
    """Create a session with its own copy of the `spark` config, using `defaults` for unset keys."""
    new_session = spark.newSession()
    for key, value in (
        (defaults or {}) | spark.conf.getAll
    ).items() - new_session.conf.getAll.items():
        new_session.conf.set(key, value)
    return new_session


def run_concurrently(spark: SparkSession, work: Callable, items: Iterable) -> None:
    """Call `work` on each item in a thread pool, for jobs too small to saturate the cluster."""
    with ThreadPoolExecutor(_PARALLEL_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(work), item) for item in items
        ]
    for future in futures:
        future.result()


def is_single_wave(scan: DataFrame) -> bool:
    """Check whether a scan fits in one wave of tasks, where a straggler would leave cores idle."""
    return scan.rdd.getNumPartitions() <= get_parallelism(scan.sparkSession)


def spread(scan: DataFrame, *unique_key: str) -> DataFrame:
    """Repartition a single-wave scan across all cores before expensive text processing.

    Scans with more partitions are returned unchanged. The optional `unique_key` avoids the sort
    that Spark uses to make round-robin partitioning deterministic.
    """
    return (
        scan.repartition(get_parallelism(scan.sparkSession), *unique_key)
        if is_single_wave(scan)
        else scan
    )


def spread_whole_files(scan: DataFrame) -> DataFrame:
    """Repartition a scan of non-splittable files to avoid skew, as one file may hold most rows."""
    return scan.repartition(
        max(get_parallelism(scan.sparkSession), scan.rdd.getNumPartitions())
    )


def collect_small(
    rows: DataFrame, description: str, max_rows: int | None = None
) -> pa.Table:
    """Collect a small DataFrame as an Arrow table, raising `TooLargeError` above the row limit."""
    max_rows = max_rows or MAX_CELLS // len(rows.columns)
    table = rows.limit(max_rows + 1).toArrow()
    if table.num_rows > max_rows:
        raise TooLargeError(f"too many {description}: more than {max_rows:,}")
    return table


def create_small_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow to avoid starting Python workers."""
    struct_type = StructType.fromDDL(schema)
    columns = {
        name: [row[i] for row in rows] for i, name in enumerate(struct_type.names)
    }
    return spark.createDataFrame(pa.table(columns), struct_type)


def broadcast_if_small(rows: DataFrame, num_cells: int) -> DataFrame:
    """Add a broadcast hint if the size estimated from `num_cells` is within the threshold."""
    return (
        F.broadcast(rows)
        if num_cells * _BYTES_PER_CELL <= MAX_BROADCAST_BYTES
        else rows
    )


def fits_broadcast(rows: DataFrame) -> bool:
    """Check whether `rows` is small enough to broadcast.

    Size is measured as JSON to account for long strings. This scans the input, so it should be
    cheap to read again.
    """
    size_bytes = (
        rows.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    )
    return size_bytes <= MAX_BROADCAST_BYTES


def prepare_lookup(rows: DataFrame) -> DataFrame:
    """Materialize a lookup table and add a broadcast hint if it is small enough."""
    rows = materialize(rows)
    return F.broadcast(rows) if fits_broadcast(rows) else rows
