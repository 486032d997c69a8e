"""Corpus label and vocabulary statistics, hash collisions and coverage of incoming texts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from talante.cluster import materialize
from talante.functions import sketches
from talante.functions.periods import utc_date
from talante.operators.classifier import DEFAULT_SMOOTHING
from talante.operators.counts import training_rows
from talante.operators.features import Featurizer, explode_terms
from talante.operators.ranking import window_sum


def count_examples_per_label(corpus: DataFrame) -> DataFrame:
    """Count the training `examples` per `label`, without normalising the labels."""
    return training_rows(corpus).groupBy("label").agg(F.count("*").alias("examples"))


def label_index(corpus: DataFrame, smoothing: float = DEFAULT_SMOOTHING) -> DataFrame:
    """Return each label's index as a model would assign it, example count and smoothed prior."""
    rank = F.row_number().over(Window.orderBy(F.col("examples").desc(), "label"))
    smoothed_count = F.col("examples") + smoothing
    return count_examples_per_label(corpus).select(
        "label",
        (rank - 1).alias("label_index"),
        "examples",
        (smoothed_count / window_sum(smoothed_count)).alias("prior"),
    )


def compute_vocabulary_stats(corpus: DataFrame, featurizer: Featurizer) -> DataFrame:
    """Count texts, terms and approximate distinct terms per label, plus a null-label total row."""
    subtotals_df = materialize(
        _explode_terms_outer(training_rows(corpus), featurizer, "label")
        .groupBy("label")
        .agg(
            F.count_if("starts_text").alias("texts"),
            F.count("term").alias("terms"),
            sketches.sketch(F.col("term")).alias("sketch"),
        )
    )
    agg_exprs = [
        *[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in ("texts", "terms")],
        sketches.estimate_distinct(F.col("sketch")).alias("distinct_terms"),
    ]
    per_label_df = subtotals_df.groupBy("label").agg(*agg_exprs)
    return per_label_df.unionByName(
        subtotals_df.agg(*agg_exprs), allowMissingColumns=True
    )


def summarize_buckets(corpus: DataFrame, featurizer: Featurizer) -> DataFrame:
    """Return the term counts, most frequent term and that term's share per non-empty bucket."""
    counts_df = _explode_corpus_terms(corpus, featurizer).groupBy("term").count()
    top_term = F.min(F.struct(-F.col("count"), "term"))["term"]
    return (
        featurizer.with_bucket(counts_df)
        .groupBy("bucket")
        .agg(
            F.count("*").alias("distinct_terms"),
            F.sum("count").alias("occurrences"),
            top_term.alias("top_term"),
            (F.max("count") / F.sum("count")).alias("top_share"),
        )
    )


def count_hash_collisions(corpus: DataFrame, featurizer: Featurizer) -> DataFrame:
    """Return the `summarize_buckets` statistics for every bucket, including empty ones."""
    all_buckets_df = corpus.sparkSession.range(featurizer.width, numPartitions=1)
    return (
        all_buckets_df.select(F.col("id").cast("int").alias("bucket"))
        .join(summarize_buckets(corpus, featurizer), "bucket", "left")
        .fillna(0, ["distinct_terms", "occurrences"])
    )


def coverage_by_day(
    incoming_df: DataFrame, corpus: DataFrame, featurizer: Featurizer
) -> DataFrame:
    """Count the out-of-vocabulary terms in incoming texts per arrival date.

    Both vocabularies grow with the data, so a shuffle join is used. It runs after aggregation,
    which reduces even the most frequent term to one row per day.
    """
    vocab_df = (
        _explode_corpus_terms(corpus, featurizer)
        .distinct()
        .withColumn("known", F.lit(True))
    )
    dated_df = incoming_df.withColumn("arrived_on", utc_date(F.col("arrived_at")))
    has_term = F.col("term").isNotNull()
    is_unknown = has_term & F.col("known").isNull()
    row_count = F.col("rows")
    return (
        _explode_terms_outer(dated_df, featurizer, "arrived_on")
        .groupBy("arrived_on", "term")
        .agg(F.count("*").alias("rows"), F.count_if("starts_text").alias("texts"))
        .join(vocab_df, "term", "left")
        .groupBy("arrived_on")
        .agg(
            F.sum("texts").alias("texts"),
            F.sum(F.when(has_term, 0).otherwise(row_count)).alias(
                "texts_without_terms"
            ),
            F.sum(F.when(has_term, row_count).otherwise(0)).alias("terms"),
            F.sum(F.when(is_unknown, row_count).otherwise(0)).alias("unknown_terms"),
            F.count_if(is_unknown).alias("distinct_unknown_terms"),
        )
        .withColumn("unknown_share", F.try_divide("unknown_terms", "terms"))
    )


def _explode_corpus_terms(corpus: DataFrame, featurizer: Featurizer) -> DataFrame:
    return explode_terms(featurizer.with_terms(training_rows(corpus)), F.col("terms"))


def _explode_terms_outer(
    df: DataFrame, featurizer: Featurizer, key_col: str
) -> DataFrame:
    """Explode each text to one row per `term` (null if none). `starts_text` flags its first row."""
    return (
        featurizer.with_terms(df)
        .select(key_col, F.posexplode_outer("terms").alias("at", "term"))
        .select(key_col, "term", (F.coalesce("at", F.lit(0)) == 0).alias("starts_text"))
    )
