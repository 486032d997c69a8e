"""The log of all predictions, shared by the stream, backfills and on-demand scoring."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from talante.cluster import broadcast_if_small, materialize
from talante.functions.periods import format_iso_date, utc_date
from talante.sources.append_table import MAX_PENDING, AppendTable

# Columns common to all predictions. In legacy data, any field except the id may be null.
RECORD_SCHEMA = (
    "prediction_id string, text string, predicted_label string, confidence double,"
    " scored_at timestamp"
)
RECORD_COLUMNS = ("prediction_id", "text", "predicted_label", "confidence", "scored_at")

# Provenance columns, set when known to the writer: the writer type, the message or request id and
# its arrival time, the model version, the label before rescoring and the digest of the rescoring
# model, and the source line in an export.
PROVENANCE_SCHEMA = (
    "origin string, message_id bigint, request_id bigint, received_at timestamp,"
    " model_version int, previous_label string, rescored_by string, dump_line bigint"
)

# The deduplication key for requests, and the date partitioning of request tables.
REQUEST_KEY_SCHEMA = "request_id bigint, received_at timestamp"
RECEIPT_DATE_PARTITIONING = ("received_on", "received_at")

# Approximate memory footprint of one broadcast id, measured in numeric values.
_CELLS_PER_ID = 8


def with_id_and_timestamp(
    predictions: DataFrame,
    timestamp_col: Column | None = None,
    id_col: Column | None = None,
) -> DataFrame:
    """Add an id and a write timestamp to each row. Duplicate texts remain separate predictions."""
    return predictions.withColumns(
        {
            "prediction_id": F.uuid() if id_col is None else id_col,
            "scored_at": (
                F.current_timestamp() if timestamp_col is None else timestamp_col
            ),
        }
    )


class PredictionLog(AppendTable):
    """The stored predictions. Reads include `scored_on` for partition pruning of compacted data.

    Attributes:
        handled_requests: the keys of the requests that streams have scored or rejected.
    """

    def __init__(self, spark: SparkSession, path: str, max_pending: int = MAX_PENDING):
        schema = f"{RECORD_SCHEMA}, {PROVENANCE_SCHEMA}"
        super().__init__(spark, path, schema, ("scored_on", "scored_at"), max_pending)
        self.handled_requests = AppendTable(
            spark,
            f"{path}/_requests",
            REQUEST_KEY_SCHEMA,
            RECEIPT_DATE_PARTITIONING,
            max_pending,
        )

    def records(self) -> DataFrame:
        """Return a snapshot of all predictions, without the provenance columns."""
        return self.read().select(*RECORD_COLUMNS)

    def append(self, df: DataFrame, name: str | None = None) -> bool:
        """Append predictions that already have ids. Missing columns are stored as null."""
        return super().append(self._conform(df), name)

    def record(self, scored: DataFrame, origin: str, name: str | None = None) -> bool:
        """Add an id, timestamp and origin to newly scored rows and append them."""
        return self.append(
            with_id_and_timestamp(scored).withColumn("origin", F.lit(origin)), name
        )

    def upsert(self, df: DataFrame) -> None:
        """Upsert rows by `prediction_id`, which must be unique within `df`.

        If the log is partitioned by day, only the ids are scanned, and only partitions with a
        replaced row are rewritten. Otherwise the upsert also partitions the log, in a single scan.
        """
        updates = materialize(self._conform(df)).withColumn(
            "scored_on", utc_date(F.col("scored_at"))
        )
        ids = broadcast_if_small(
            updates.select("prediction_id"), updates.count() * _CELLS_PER_ID
        )
        self.rewrite(
            lambda stored: stored.join(ids, "prediction_id", "left_anti").unionByName(
                updates
            ),
            days=lambda: self._days_of(ids),
        )

    def remove(self, ids: DataFrame) -> None:
        """Delete rows by `prediction_id`, rewriting only the affected date partitions."""
        if days := self._days_of(ids):
            self.rewrite(
                lambda stored: stored.join(ids, "prediction_id", "left_anti"), days=days
            )

    def _days_of(self, ids: DataFrame) -> list[str]:
        matched = self.read().join(ids, "prediction_id", "left_semi")
        return [
            day
            for (day,) in matched.select(format_iso_date(F.col("scored_on")))
            .distinct()
            .collect()
        ]

    def _conform(self, df: DataFrame) -> DataFrame:
        input_columns = set(df.columns)
        return df.selectExpr(
            *[
                f"CAST({field.name if field.name in input_columns else 'NULL'}"
                f" AS {field.dataType.simpleString()}) AS {field.name}"
                for field in self.schema
            ]
        )
