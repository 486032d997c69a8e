"""Validate single-text scoring requests with raw JSON bodies of the form `{"texto": "..."}`."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talante.functions import strict_json
from talante.functions.periods import utc_date

TEXT_KEY = "texto"
ACCEPTED = "accepted"


def validate(requests: DataFrame, key: str = TEXT_KEY) -> DataFrame:
    """Validate each `body`, adding its `outcome` and, if 'accepted', the decoded `text`.

    Rejection outcomes, in evaluation order: 'malformed' (not strict JSON), 'not_object', 'missing'
    (key absent or null), 'not_string' and 'empty'. Whitespace-only text is accepted.
    """
    body, value = F.col("body"), F.col("_value")
    outcome = (
        F.when(~strict_json.is_valid(body), "malformed")
        .when(~strict_json.is_object(body), "not_object")
        .when(value.isNull(), "missing")
        .when(strict_json.string_or_null(value, body, key).isNull(), "not_string")
        .when(value == "", "empty")
        .otherwise(ACCEPTED)
    )
    return (
        requests.withColumn("_value", strict_json.parse(body, f"`{key}` string")[key])
        .withColumn("outcome", outcome)
        .withColumn("text", F.when(is_accepted(), value))
        .drop("_value")
    )


def is_accepted() -> Column:
    """Return a predicate that matches requests that passed validation."""
    return F.col("outcome") == ACCEPTED


def rejections_by_day(requests: DataFrame) -> DataFrame:
    """Return the distinct request count, rejection count and rejection rate per UTC day."""
    # Deduplicate after validation to avoid shuffling the request bodies.
    return (
        validate(requests)
        .select(
            "request_id",
            utc_date(F.col("received_at")).alias("received_on"),
            is_accepted().alias("accepted"),
        )
        .distinct()
        .groupBy("received_on")
        .agg(
            F.count("*").alias("requests"),
            F.count_if(~F.col("accepted")).alias("rejected"),
        )
        .withColumn("rejected_share", F.col("rejected") / F.col("requests"))
    )
