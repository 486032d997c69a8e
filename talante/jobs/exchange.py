"""Import and export jobs for corpus files, raw requests, JSON Lines and document store dumps.

Each output goes to a new directory. An existing one raises an error and is never overwritten.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talante.sources import documents, requests
from talante.sources.corpus import CsvCorpus
from talante.sources.prediction_log import PredictionLog


def load_corpus(corpus: CsvCorpus, path: str, skipped_path: str) -> DataFrame:
    """Write the complete records of a CSV corpus as a Parquet table, and return that table."""
    corpus.report_skipped_files(skipped_path)
    return _write_and_reload(corpus.examples(), path)


def partition_requests(requests_df: DataFrame, path: str) -> DataFrame:
    """Deduplicate and validate requests, then write them partitioned by `outcome`.

    Accepted requests keep their decoded `text`, and rejected ones keep their raw `body`.
    """
    validated_df = requests.validate(
        requests_df.select("request_id", "body").distinct()
    )
    output_df = validated_df.withColumn(
        "body", F.when(~requests.is_accepted(), F.col("body"))
    )
    return _write_and_reload(output_df, path, "outcome")


def export_json(log_df: DataFrame, path: str) -> DataFrame:
    """Write predictions as UTF-8 JSON Lines files and read them back as a `json_line` column."""
    log_df.select(documents.json_line()).write.text(path)
    return log_df.sparkSession.read.text(path).toDF("json_line")


def import_dump(lines_df: DataFrame, log: PredictionLog, invalid_path: str) -> None:
    """Upsert a dump of `line_id` and `json_line` into the log, quarantining invalid lines.

    The last line for each id replaces the stored row, so the upsert is idempotent.
    """
    parsed_df = documents.parse_and_materialize(lines_df)
    parsed_df.filter("prediction_id IS NULL").select(
        "line_id", "json_line"
    ).write.parquet(invalid_path)
    log.upsert(
        documents.deduplicate_by_id(parsed_df).withColumn("origin", F.lit("dump"))
    )


def _write_and_reload(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    df.write.parquet(path, partitionBy=list(partition_by))
    return df.sparkSession.read.schema(df.schema).parquet(path)
