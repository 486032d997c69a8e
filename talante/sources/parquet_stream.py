"""Streaming source for Parquet files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from talante.cluster import get_parallelism

# Limit each micro-batch to a few full-size splits per core when processing a backlog.
_BATCH_BYTES_PER_CORE = 512 * 2**20

# By default a stream skips files modified more than a week before the newest file it has seen.
UNLIMITED_FILE_AGE = "36500d"


def watch(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Stream rows from `path`, which may be a file, folder or glob, and need not exist yet."""
    # Spark requires a stream's folder to exist unless the path is a glob, so convert it to one.
    parent, slash, name = path.rpartition("/")
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", get_parallelism(spark) * _BATCH_BYTES_PER_CORE)
        .option("maxFileAge", UNLIMITED_FILE_AGE)
        .option("recursiveFileLookup", True)
        .parquet(f"{parent}{slash}{{{name}}}")
    )
