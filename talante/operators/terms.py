"""Term statistics for logged comments. Counts are aggregated map-side before any shuffle."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from talante.functions.periods import utc_week
from talante.functions.polarity import NEGATIVE, POSITIVE, predicted
from talante.operators.features import Featurizer, explode_terms
from talante.operators.ranking import top_n_per_group


def sentiment_by_term(
    log_df: DataFrame,
    featurizer: Featurizer,
    min_mentions: int = 5,
    positive_label: str = POSITIVE,
    negative_label: str = NEGATIVE,
) -> DataFrame:
    """Count the predictions that mention each term, in total and by sentiment."""
    return (
        _explode_distinct_terms(log_df, featurizer, "predicted_label")
        .groupBy("term")
        .agg(
            F.count("*").alias("mentions"),
            F.count_if(predicted(positive_label)).alias("positives"),
            F.count_if(predicted(negative_label)).alias("negatives"),
        )
        .filter(F.col("mentions") >= min_mentions)
        .withColumn(
            "net_sentiment",
            (F.col("positives") - F.col("negatives")) / F.col("mentions"),
        )
    )


def find_trending_terms(
    log_df: DataFrame, featurizer: Featurizer, size: int = 20, min_mentions: int = 3
) -> DataFrame:
    """Return the top `size` terms per calendar week by week-over-week growth in mentions."""
    timestamped_df = log_df.filter(F.col("scored_at").isNotNull())
    weekly_df = timestamped_df.withColumn("week_start", utc_week(F.col("scored_at")))
    previous_week = (
        Window.partitionBy("term")
        .orderBy(F.unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    trending_df = (
        _explode_distinct_terms(weekly_df, featurizer, "week_start")
        .groupBy("week_start", "term")
        .agg(F.count("*").alias("mentions"))
        .withColumn(
            "previous_mentions",
            F.coalesce(F.sum("mentions").over(previous_week), F.lit(0)),
        )
        .withColumn(
            "growth", (F.col("mentions") + 1) / (F.col("previous_mentions") + 1)
        )
        .filter((F.col("mentions") >= min_mentions) & (F.col("growth") > 1))
    )
    order_by = [F.col("growth").desc(), F.col("mentions").desc(), F.col("term")]
    return top_n_per_group(trending_df, ["week_start"], order_by, size).select(
        "week_start", "place", "term", "mentions", "previous_mentions", "growth"
    )


def find_frequent_terms(
    log_df: DataFrame, featurizer: Featurizer, inverse_support: int = 200
) -> DataFrame:
    """Return the terms making up at least `1 / inverse_support` of a label's term occurrences."""
    labelled_df = featurizer.with_terms(
        log_df.filter(F.col("predicted_label").isNotNull())
    )
    counts_df = (
        explode_terms(labelled_df, F.col("terms"), "predicted_label")
        .groupBy("predicted_label", "term")
        .agg(F.count("*").alias("occurrences"))
    )
    # At most `inverse_support` terms per label can qualify, so avoid joining the full vocabulary.
    top_terms_df = top_n_per_group(
        counts_df, ["predicted_label"], [F.col("occurrences").desc()], inverse_support
    )
    totals_df = counts_df.groupBy("predicted_label").agg(
        F.sum("occurrences").alias("label_terms")
    )
    return (
        top_terms_df.drop("place")
        .join(totals_df, "predicted_label")
        .filter(F.col("occurrences") * inverse_support >= F.col("label_terms"))
    )


def _explode_distinct_terms(
    df: DataFrame, featurizer: Featurizer, *keep_cols: str
) -> DataFrame:
    return explode_terms(
        featurizer.with_terms(df), F.array_distinct("terms"), *keep_cols
    )
