"""Read labelled CSV files, each with its own header, into one corpus of texts and labels.

The source is either a folder or a table that stores one whole file per row. Both are parsed as
RFC 4180: blank lines and byte-order marks are skipped, empty and missing fields are null, extra
fields are ignored and whitespace is not trimmed.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from talante.cluster import (
    get_parallelism,
    materialize,
    clone_session,
    spread,
    new_work_dir,
)
from talante.functions import csv_text
from talante.operators.counts import training_rows
from talante.operators.ranking import top_n_per_group
from talante.sources import csv_folder

logger = logging.getLogger(__name__)

# Initial number of lines to read for a header, which may span lines if it has quoted line breaks.
_HEADER_LINES = 20
# Files up to this size are parsed as a single row. Larger ones are split into parts of this size.
_PART_BYTES = 8 * 2**20
_COMPRESSED_PATTERN = r"\.(gz|bz2|deflate|lz4|snappy|zst)$"


@dataclass(frozen=True)
class ColumnNames:
    """Header names to match case-insensitively. The first two columns are the fallback."""

    text: str = "texto"
    label: str = "sentimiento"


@dataclass(frozen=True)
class CsvCorpus:
    """Parsed corpus files.

    Attributes:
        key: the column that uniquely identifies a file.
        files: one row per file, with its `text_column`, `label_column` and whether it is `usable`.
        records: one row per data record. `text` and `label` are null in unusable files.
    """

    key: str
    files: DataFrame
    records: DataFrame

    @classmethod
    def from_table(
        cls, files: DataFrame, names: ColumnNames = ColumnNames(), key: str = "file_id"
    ) -> "CsvCorpus":
        """Parse a DataFrame with one file per row, given its `key` and `csv_text` columns."""
        content = F.col("csv_text")
        layouts = _with_resolved_columns(files, csv_text.header(content), names)
        exploded = F.posexplode_outer(csv_text.records(content)).alias("at", "record")
        lines = layouts.select(key, "text_at", "label_at", exploded).filter(
            F.col("at") > 0
        )
        fields = spread(lines, key, "at").withColumn(
            "fields", csv_text.raw_fields(F.col("record"))
        )
        records = _extract_text_and_label(fields, key).withColumns(
            {name: csv_text.unquote(F.col(name)) for name in ("text", "label")}
        )
        return cls(key, _select_layout_columns(layouts, key), records)

    @classmethod
    def from_folder(
        cls, spark: SparkSession, path: str, names: ColumnNames = ColumnNames()
    ) -> "CsvCorpus":
        """Parse CSV files of any size. Small files are read whole to avoid a header join.

        The corpus uses a cloned session configured to pack many small files into each task.
        """
        # With more than one wave of input tasks, `spread` does not need to shuffle all records.
        scan_conf = {"spark.sql.files.minPartitionNum": str(2 * get_parallelism(spark))}
        session = clone_session(spark, csv_folder.small_files_conf(spark) | scan_conf)
        files = session.read.load(path, "binaryFile", recursiveFileLookup=True)
        small_files = files.filter(~_needs_csv_reader()).select(
            F.col("_metadata.file_path").alias("file"),
            F.col("content").cast("string").alias("csv_text"),
        )
        small = cls.from_table(small_files, names, "file")
        num_parts = files.filter(_needs_csv_reader()).agg(F.sum(_parts())).first()[0]
        if not num_parts:
            return small
        large = cls._from_bulky_files(
            spark, path, names, max(num_parts, get_parallelism(spark))
        )
        return cls(
            "file", small.files.union(large.files), small.records.union(large.records)
        )

    @classmethod
    def _from_bulky_files(
        cls, spark: SparkSession, path: str, names: ColumnNames, partitions: int
    ) -> "CsvCorpus":
        """Parse large or compressed files, each in a single task.

        One shuffle both repartitions the records and joins each part to its file's header.
        """
        layouts = _with_resolved_columns(
            _read_file_headers(spark, path), F.col("first_record"), names
        )
        max_index = (
            layouts.agg(F.max(F.greatest("text_at", "label_at"))).first()[0] or 0
        )
        part_index = F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part")
        positions = layouts.select("file", "text_at", "label_at", part_index).hint(
            "shuffle_hash"
        )
        records = (
            csv_folder.read_fields(spark.read, path, max_index + 1)
            .filter(_needs_csv_reader())
            .select(
                "file",
                "fields",
                (F.monotonically_increasing_id() % _parts()).alias("part"),
            )
            .repartition(partitions, "file", "part")
        )
        fields = records.join(positions, ["file", "part"])
        return cls(
            "file",
            _select_layout_columns(layouts, "file"),
            _extract_text_and_label(fields, "file"),
        )

    def examples(self) -> DataFrame:
        """Return the records that have both a text and a label."""
        return training_rows(self.records)

    def report(self) -> DataFrame:
        """Return `files` with per-file counts of `records` and `complete_records`."""
        is_complete = F.col("text").isNotNull() & F.col("label").isNotNull()
        counts = self.records.groupBy(self.key).agg(
            F.count("*").alias("records"),
            F.count_if(is_complete).alias("complete_records"),
        )
        return self.files.join(counts, self.key, "left").fillna(
            0, ["records", "complete_records"]
        )

    def report_skipped_files(self, path: str) -> None:
        """List files without distinct text and label columns in a new table, and warn if any."""
        skipped = self.files.filter(~F.col("usable")).drop("usable")
        skipped.write.parquet(path)
        count = skipped.sparkSession.read.schema(skipped.schema).parquet(path).count()
        if count:
            logger.warning(
                "Skipped %d files without a text and a label column: %s", count, path
            )


def read_examples(
    spark: SparkSession, path: str, names: ColumnNames = ColumnNames()
) -> DataFrame:
    """Read the rows at `path` that have both `text` and `label`, and report unusable files.

    A path ending in `.parquet` is read as a table of examples, or of whole CSV files in `csv_text`.
    Any other path is read as a CSV file or a folder of CSV files.
    """
    if path.rstrip("/").endswith(".parquet"):
        df = spark.read.parquet(path)
        if "csv_text" not in df.columns:
            return spread(training_rows(select_columns(df, names)))
        corpus = CsvCorpus.from_table(df, names)
    else:
        corpus = CsvCorpus.from_folder(spark, path, names)
    corpus.report_skipped_files(new_work_dir(spark, "skipped-files"))
    return corpus.examples()


def select_columns(df: DataFrame, names: ColumnNames = ColumnNames()) -> DataFrame:
    """Select `text` and `label`, resolved by `names`, then by those literal names, then by index."""
    lower_names = [name.lower() for name in df.columns]

    def resolve_index(candidates: Sequence[str], fallback: int) -> int:
        return next(
            (lower_names.index(name) for name in candidates if name in lower_names),
            fallback,
        )

    text_idx = resolve_index([names.text.lower(), "text"], 0)
    label_idx = resolve_index([names.label.lower(), "label"], 1)
    if text_idx == label_idx or label_idx >= len(lower_names):
        raise ValueError(f"no separate text and label columns among {df.columns}")
    return df.select(
        df[text_idx].cast("string").alias("text"),
        df[label_idx].cast("string").alias("label"),
    )


def _with_resolved_columns(
    files: DataFrame, header: Column, names: ColumnNames
) -> DataFrame:
    """Resolve each file's text and label columns, falling back to position independently."""

    def resolve_index(target: str, fallback: int) -> Column:
        pos = F.array_position(
            F.transform("header", lambda name: F.lower(name)), target.lower()
        )
        index = F.when(pos > 0, pos - 1).when(F.size("header") > fallback, fallback)
        return index.cast("int")

    is_usable = F.coalesce(F.col("text_at") != F.col("label_at"), F.lit(False))
    return (
        files.withColumn(
            "header", F.transform(csv_text.raw_fields(header), csv_text.unquote)
        )
        .withColumns(
            {
                "text_at": resolve_index(names.text, 0),
                "label_at": resolve_index(names.label, 1),
            }
        )
        .withColumns(
            {
                "text_column": F.get("header", "text_at"),
                "label_column": F.get("header", "label_at"),
                "usable": is_usable,
                "text_at": F.when(is_usable, F.col("text_at")),
                "label_at": F.when(is_usable, F.col("label_at")),
            }
        )
    )


def _select_layout_columns(layouts: DataFrame, key: str) -> DataFrame:
    return layouts.select(key, "text_column", "label_column", "usable")


def _extract_text_and_label(df: DataFrame, key: str) -> DataFrame:
    # Emit both columns from a generator so that filtering on them does not re-parse the record.
    text_and_label = F.transform(
        F.array("fields"),
        lambda fields: F.struct(
            F.get(fields, "text_at").alias("text"),
            F.get(fields, "label_at").alias("label"),
        ),
    )
    return df.select(key, F.inline(text_and_label))


def _needs_csv_reader() -> Column:
    """Match large or compressed files. Spark evaluates this from the file listing alone."""
    is_large = F.col("_metadata.file_size") > _PART_BYTES
    return is_large | F.col("_metadata.file_name").rlike(_COMPRESSED_PATTERN)


def _parts() -> Column:
    return F.ceil(F.col("_metadata.file_size") / _PART_BYTES)


def _read_file_headers(
    spark: SparkSession, path: str, line_count: int = _HEADER_LINES
) -> DataFrame:
    """Return the `first_record` and number of `parts` of each large or compressed `file`.

    Retries with more lines if `line_count` truncates a header inside a quoted field.
    """
    lines = (
        spark.read.text(path, lineSep="\n", recursiveFileLookup=True)
        .filter(_needs_csv_reader())
        .filter(
            (F.col("_metadata.file_block_start") == 0) & ~F.col("value").isin("", "\r")
        )
        .select(
            F.col("_metadata.file_path").alias("file"),
            _parts().alias("parts"),
            F.monotonically_increasing_id().alias("serial"),
            "value",
        )
    )
    sorted_lines = F.sort_array(F.collect_list(F.struct("place", "value")))
    headers = materialize(
        top_n_per_group(lines, ["file"], [F.col("serial")], line_count)
        .groupBy("file", "parts")
        .agg(
            F.count("*").alias("lines"),
            F.array_join(sorted_lines["value"], "\n").alias("head"),
        )
        .select(
            "file",
            "parts",
            "lines",
            csv_text.header(F.col("head")).alias("first_record"),
        )
    )
    has_unclosed_quote = F.regexp_count("first_record", F.lit('"')) % 2 == 1
    if headers.filter(has_unclosed_quote & (F.col("lines") == line_count)).isEmpty():
        return headers
    return _read_file_headers(spark, path, line_count * _HEADER_LINES)
