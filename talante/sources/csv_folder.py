"""Batch and streaming reads of CSV folders by column position, using Spark's CSV parser."""

import re
from collections.abc import Callable
from functools import reduce
from pathlib import PurePosixPath

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from talante.cluster import get_parallelism, clone_session
from talante.functions import csv_text
from talante.sources.parquet_stream import UNLIMITED_FILE_AGE

_RAW_RECORD_COLUMN = "record"
_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"

# Commas in a long unquoted text can exceed the default `maxColumns`, which would fail a stream.
_MAX_FIELDS = 1_000_000
# The parser allocates a buffer for that many fields per file (about 10 MB), which costs far more
# than parsing a small file. Files are therefore grouped into capacity tiers, with one scan each.
_CAPACITIES = (_MAX_FIELDS // 16, _MAX_FIELDS // 4, _MAX_FIELDS)
# Any other extension may indicate compression, in which case the uncompressed size is unknown.
_UNCOMPRESSED_EXTENSIONS = ("", ".csv", ".txt")

# RFC 4180 with LF or CRLF line endings. Auto-detection uses the first line break in a file, even a
# quoted one, and rewrites line breaks inside texts. Instead, split records on LF, skip blank CRLF
# lines as comments, and strip the trailing CR from an unquoted last field after parsing.
_CSV_OPTIONS = {
    "header": True,
    "multiLine": True,
    "escape": '"',
    "lineSep": "\n",
    "comment": "\r",
    "recursiveFileLookup": True,
    "columnNameOfCorruptRecord": _RAW_RECORD_COLUMN,
}

# With one small file per micro-batch, fixed per-batch overhead dominates the run time.
_LOW_LATENCY_CONF = {
    # Use plain renames, as the tables do. On a mounted folder, Spark's default manager spawns
    # several shell commands for each of a batch's three checkpoint files.
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    ),
    # Appends are committed by rename, so they need no _SUCCESS marker.
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
    "spark.sql.ui.explainMode": "simple",
}


def read_fields(
    reader: DataFrameReader,
    path: str | list[str],
    width: int,
    capacity: int = _MAX_FIELDS,
    fields: Column | None = None,
) -> DataFrame:
    """Read one row per data record, with its `file` and its first `width` values as `fields`.

    Only lower `capacity` for files known to contain fewer bytes than that. Pass a prebuilt
    `fields` expression to avoid rebuilding it.
    """
    # The extra column makes a record that ends in a requested field count as malformed. Spark then
    # also returns the raw record, which shows whether that field was quoted.
    schema = ", ".join(
        f"{name} string" for name in [*_field_names(width + 1), _RAW_RECORD_COLUMN]
    )
    reader = reader.schema(schema).options(**_CSV_OPTIONS, maxColumns=capacity)
    if capacity < _MAX_FIELDS:
        reader = reader.option("inputBufferSize", capacity)
    fields = _fields_array(width) if fields is None else fields
    return reader.csv(path).select(F.col("_metadata.file_path").alias("file"), fields)


def small_files_conf(spark: SparkSession) -> dict[str, str]:
    """Return Spark settings that pack many small files into each task.

    By default Spark starts one listing task per path and assumes a 4 MB open cost per file, so
    just a few small files fill a task and produce an output file.
    """
    return {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            get_parallelism(spark)
        ),
        "spark.sql.files.openCostInBytes": "64k",
    }


def watch(spark: SparkSession, path: str, files_per_batch: int = 1) -> DataFrame:
    """Stream the `path` and `length` of files arriving in a folder, for `make_batch_parser`.

    The stream uses a cloned session so that its settings do not affect other jobs.
    """
    session = clone_session(spark, _LOW_LATENCY_CONF | small_files_conf(spark))
    reader = session.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=UNLIMITED_FILE_AGE
    )
    files = reader.load(path, "binaryFile", _FILE_SCHEMA, recursiveFileLookup=True)
    return files.select("path", "length")


def make_batch_parser() -> Callable[[DataFrame], DataFrame]:
    """Return a function that parses a `watch` micro-batch into `file`, `text` and `label` rows.

    The first field is the text and the second is the label, regardless of the header.
    """
    # Build the expression once per stream, because it takes many JVM calls.
    fields = _fields_array(2)

    def parse(files: DataFrame) -> DataFrame:
        scans = [
            read_fields(files.sparkSession.read, paths, 2, capacity, fields)
            for capacity, paths in _group_paths_by_capacity(files).items()
        ]
        records = reduce(DataFrame.union, scans)
        return records.selectExpr("file", "fields[0] AS text", "fields[1] AS label")

    return parse


def _group_paths_by_capacity(files: DataFrame) -> dict[int, list[str]]:
    """Group a batch's paths by parser capacity, always returning at least one group.

    Paths are escaped because Spark treats them as glob patterns.
    """
    groups = {}
    for path, length in files.collect():
        escaped = re.sub(r"([\\*?\[\]{}])", r"\\\1", path)
        groups.setdefault(_required_capacity(path, length), []).append(escaped)
    return groups or {_MAX_FIELDS: []}


def _required_capacity(path: str, length: int) -> int:
    """Return the smallest safe capacity, given that n bytes hold at most n + 1 fields."""
    if PurePosixPath(path).suffix.lower() not in _UNCOMPRESSED_EXTENSIONS:
        return _MAX_FIELDS
    return next(
        (capacity for capacity in _CAPACITIES if length < capacity), _MAX_FIELDS
    )


def _field_names(width: int) -> list[str]:
    return [f"field_{index}" for index in range(width)]


def _fields_array(width: int) -> Column:
    raw_fields = csv_text.raw_fields(F.ltrim(_RAW_RECORD_COLUMN, F.lit("\r\n")))
    fields = [
        F.when(
            F.col(name).endswith("\r") & ~F.get(raw_fields, index).startswith('"'),
            F.nullif(csv_text.without_carriage_return(F.col(name)), F.lit("")),
        ).otherwise(F.col(name))
        for index, name in enumerate(_field_names(width))
    ]
    return F.array(*fields).alias("fields")
