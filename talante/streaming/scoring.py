"""Exactly-once scoring of text and request streams into the prediction log."""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talante.cluster import broadcast_if_small, materialize, spread, spread_whole_files
from talante.functions.periods import format_iso_date, utc_date
from talante.jobs.scoring import score_into_log
from talante.operators.classifier import Model
from talante.sources import csv_folder, requests
from talante.sources.append_table import AppendTable
from talante.sources.model_store import ModelStore
from talante.sources.prediction_log import (
    RECEIPT_DATE_PARTITIONING,
    REQUEST_KEY_SCHEMA,
    PredictionLog,
)
from talante.streaming.runner import MicroBatch, StreamJob

# At or above this row count, a shuffle is cheaper than scoring in a single task.
_BULK_ROW_THRESHOLD = 5000
_REQUEST_KEY = ["request_id", "received_at"]


def score_texts(
    texts: DataFrame,
    model: Model | ModelStore,
    log: PredictionLog,
    repartition_fn: Callable[[DataFrame], DataFrame] = spread,
) -> StreamJob:
    """Log one prediction per row of a stream with a `text` column.

    A `Model` is used for the whole run. With a `ModelStore`, a newly saved model is loaded at the
    next micro-batch. Small batches keep their partitioning and write few files; large batches are
    repartitioned with `repartition_fn`.
    """
    store, current_model = (
        (model, None) if isinstance(model, ModelStore) else (None, model)
    )

    def process_batch(batch: MicroBatch) -> None:
        nonlocal current_model
        capped_count = len(batch.rows.select().take(_BULK_ROW_THRESHOLD))
        if not capped_count:
            return
        if store and (
            current_model is None or store.current().number != current_model.version
        ):
            current_model = store.load()
        batch_df = (
            repartition_fn(batch.rows)
            if capped_count == _BULK_ROW_THRESHOLD
            else batch.rows
        )
        score_into_log(batch_df, current_model, log, "stream", batch.name)

    return StreamJob(texts, process_batch)


def score_csv_folder(
    path: str, model: Model | ModelStore, log: PredictionLog, files_per_batch: int = 1
) -> StreamJob:
    """Apply `score_texts` to the records of CSV files as they land in a folder."""
    files_df = csv_folder.watch(log.spark, path, files_per_batch)
    parse_batch = csv_folder.make_batch_parser()
    score_batch = score_texts(files_df, model, log, spread_whole_files).handle

    def process_batch(batch: MicroBatch) -> None:
        score_batch(replace(batch, rows=parse_batch(batch.rows).select("text")))

    return StreamJob(files_df, process_batch)


def rejected_requests_table(spark: SparkSession, path: str) -> AppendTable:
    """Return the table of rejected requests, with the rejection reason in `outcome`."""
    schema = f"{REQUEST_KEY_SCHEMA}, body string, outcome string"
    return AppendTable(spark, path, schema, RECEIPT_DATE_PARTITIONING)


def score_requests(
    stream: DataFrame, model: Model, log: PredictionLog, rejected_table: AppendTable
) -> StreamJob:
    """Log each accepted request once, and write the rest to `rejected_table` with their reason.

    Duplicates can arrive at any time, so streaming state could never evict an id, and all
    duplicates of a request would go to one task. Instead, duplicates within a batch are merged
    before the shuffle, and the log stores the keys of handled requests by receipt date.
    """

    def process_batch(batch: MicroBatch) -> None:
        unhandled_df = filter_unhandled_requests(batch.rows, log.handled_requests)
        validated_df = materialize(requests.validate(unhandled_df))
        is_accepted = requests.is_accepted()
        num_accepted, num_rejected = validated_df.agg(
            F.count_if(is_accepted), F.count_if(~is_accepted)
        ).first()
        if num_rejected:
            rejected_table.append(validated_df.filter(~is_accepted), batch.name)
        if num_accepted:
            accepted_df = validated_df.filter(is_accepted)
            accepted_df = (
                spread(accepted_df, "request_id")
                if num_accepted >= _BULK_ROW_THRESHOLD
                else accepted_df
            )
            score_into_log(accepted_df, model, log, "request", batch.name)
        # Mark requests as handled last, so a batch that fails earlier is redone under the same name.
        if num_accepted or num_rejected:
            log.handled_requests.append(validated_df, batch.name)

    return StreamJob(stream, process_batch)


def filter_unhandled_requests(
    requests_df: DataFrame, handled_table: AppendTable
) -> DataFrame:
    """Deduplicate requests and drop those already in `handled_table`.

    Only the date partitions of these requests are read. If the requests are small enough to
    broadcast, only the matching handled keys are shuffled.
    """
    daily_counts = dict(
        requests_df.groupBy(format_iso_date(utc_date(F.col("received_at"))))
        .count()
        .collect()
    )
    keys_df = broadcast_if_small(
        requests_df.select(*_REQUEST_KEY), 2 * sum(daily_counts.values())
    )
    handled_df = handled_table.read_days(daily_counts).join(
        keys_df, _REQUEST_KEY, "left_semi"
    )
    return requests_df.dropDuplicates(_REQUEST_KEY).join(
        handled_df, _REQUEST_KEY, "left_anti"
    )
