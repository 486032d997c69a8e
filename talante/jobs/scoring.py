"""Batch scoring jobs: backfills, bulk requests and rescoring the prediction log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talante.cluster import materialize, spread
from talante.operators.classifier import Model
from talante.sources import requests
from talante.sources.append_table import make_unique_append_name
from talante.sources.prediction_log import PredictionLog

OK = 200
BAD_REQUEST = 400


def score_into_log(
    texts_df: DataFrame,
    model: Model,
    log: PredictionLog,
    origin: str,
    append_name: str | None,
) -> None:
    """Append one prediction per row to the log, unless `append_name` was already committed."""
    log.record(_score_with_version(model, texts_df), origin, append_name)


def backfill(
    texts_df: DataFrame,
    model: Model,
    log: PredictionLog,
    append_name: str | None = None,
) -> None:
    """Score a table of texts into the log. Pass `append_name` to make the job idempotent."""
    score_into_log(texts_df, model, log, "backfill", append_name)


def answer_requests(
    requests_df: DataFrame,
    model: Model,
    log: PredictionLog,
    append_name: str | None = None,
) -> DataFrame:
    """Return one response per `request_id`, assuming rows that share an id are exact duplicates.

    Accepted requests get status 200 and are logged. Rejected ones get 400 and are not logged.
    """
    append_name = append_name or make_unique_append_name()
    distinct_df = requests_df.select("request_id", "received_at", "body").distinct()
    validated_df = materialize(requests.validate(distinct_df).drop("body"))
    accepted_df = spread(validated_df.filter(requests.is_accepted()), "request_id")
    score_into_log(accepted_df, model, log, "request", append_name)
    scored_df = log.appended(append_name).select(
        "request_id", F.lit(OK).alias("status"), "text", "predicted_label", "confidence"
    )
    rejected_df = validated_df.filter(~requests.is_accepted()).select(
        "request_id", F.lit(BAD_REQUEST).alias("status")
    )
    return scored_df.unionByName(rejected_df, allowMissingColumns=True)


def rescore(log: PredictionLog, model: Model) -> None:
    """Rescore every logged prediction with `model`, keeping the old label as `previous_label`.

    Rows are scored in place and keep their ids, so no join is needed. The rewrite is atomic, and
    idempotent for a given model.
    """
    already_rescored = F.col("rescored_by") == model.digest
    previous_label = F.when(already_rescored, F.col("previous_label")).otherwise(
        F.col("predicted_label")
    )

    def rescore_rows(df: DataFrame) -> DataFrame:
        audit_columns = {
            "previous_label": previous_label,
            "rescored_by": F.lit(model.digest),
        }
        return _score_with_version(
            model, spread(df, "prediction_id").withColumns(audit_columns)
        )

    log.rewrite(rescore_rows, same_count=True)


def _score_with_version(model: Model, texts_df: DataFrame) -> DataFrame:
    return model.score(texts_df).withColumn(
        "model_version", F.lit(model.version).cast("int")
    )
