"""Serialize predictions to JSON for export, and parse document store dumps."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from talante.cluster import materialize
from talante.functions import strict_json
from talante.functions.periods import format_iso, parse_iso

# JSON field names for a prediction's id, text, label, confidence and write timestamp.
ID_FIELD = "_id"
TEXT_FIELD = "texto_original"
LABEL_FIELD = "sentimiento_predicho"
CONFIDENCE_FIELD = "confianza"
TIMESTAMP_FIELD = "timestamp"

# Dumps encode ids and timestamps as MongoDB Extended JSON.
_DUMP_SCHEMA = (
    f"{ID_FIELD} struct<`$oid`: string>, {TEXT_FIELD} string, {LABEL_FIELD} string, {CONFIDENCE_FIELD} string,"
    f" {TIMESTAMP_FIELD} struct<`$date`: string>"
)


def json_line() -> Column:
    """Serialize a log row to a JSON line with a string id, ISO 8601 time and explicit nulls."""
    document = F.struct(
        F.col("prediction_id").alias(ID_FIELD),
        F.col("text").alias(TEXT_FIELD),
        F.col("predicted_label").alias(LABEL_FIELD),
        F.col("confidence").alias(CONFIDENCE_FIELD),
        format_iso(F.col("scored_at")).alias(TIMESTAMP_FIELD),
    )
    return F.to_json(document, {"ignoreNullFields": "false"})


def read_dump(spark: SparkSession, path: str) -> DataFrame:
    """Read dump files as `json_line` rows, with a `line_id` that sorts by file and position."""
    line_id = F.struct(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("serial"),
    )
    return spark.read.text(path).select(
        line_id.alias("line_id"), F.col("value").alias("json_line")
    )


def parse_dump(lines: DataFrame) -> DataFrame:
    """Parse `json_line` and add the five prediction log columns.

    A field that is missing or of the wrong type is null. A line that is not a strict JSON object
    with a string id is invalid, and has a null `prediction_id`.
    """
    line = F.col("json_line")
    document = F.col("_document")
    object_id = strict_json.string_or_null(
        document[ID_FIELD]["$oid"], line, ID_FIELD, "$oid"
    )
    return (
        lines.withColumn("_document", strict_json.parse(line, _DUMP_SCHEMA))
        .withColumns(
            {
                "prediction_id": F.when(strict_json.is_valid(line), object_id),
                "text": strict_json.string_or_null(
                    document[TEXT_FIELD], line, TEXT_FIELD
                ),
                "predicted_label": strict_json.string_or_null(
                    document[LABEL_FIELD], line, LABEL_FIELD
                ),
                "confidence": strict_json.number_or_null(
                    document[CONFIDENCE_FIELD], line, CONFIDENCE_FIELD
                ),
                "scored_at": parse_iso(document[TIMESTAMP_FIELD]["$date"]),
            }
        )
        .drop("_document")
    )


def parse_and_materialize(lines: DataFrame) -> DataFrame:
    """Materialize the result of `parse_dump`, keeping `json_line` only for invalid lines."""
    invalid_line = F.when(F.col("prediction_id").isNull(), F.col("json_line"))
    return materialize(parse_dump(lines).withColumn("json_line", invalid_line))


def deduplicate_by_id(parsed: DataFrame) -> DataFrame:
    """Keep the valid row with the highest `line_id` for each `prediction_id`."""
    fields = F.struct("text", "predicted_label", "confidence", "scored_at", "line_id")
    return (
        parsed.filter(F.col("prediction_id").isNotNull())
        .groupBy("prediction_id")
        .agg(F.max_by(fields, "line_id").alias("last"))
        .select("prediction_id", "last.*")
    )
