"""Term-level explanations of a hashed-feature model and its predictions."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from talante.cluster import broadcast_if_small
from talante.functions import scores, text, vectors
from talante.operators.classifier import Model
from talante.operators.features import Featurizer, explode_terms
from talante.operators.vocabulary import summarize_buckets

# Scores are rounded to this many decimals, so that summation order cannot affect tie-breaking.
_DECIMALS = 9
_MAX_CONSTANT_CELLS = 500_000


def get_indicative_buckets(
    model: Model, corpus: DataFrame, size: int = 25
) -> DataFrame:
    """Return each label's top buckets by lift over the best other label, with their `top_term`.

    `corpus` supplies the vocabulary. The windows run over the model's parameters only.
    """
    likelihood = F.col("log_likelihood")
    by_likelihood = Window.partitionBy("bucket").orderBy(likelihood.desc())
    is_top_label = F.row_number().over(by_likelihood) == 1
    max_other_likelihood = F.when(
        is_top_label, F.lead(likelihood).over(by_likelihood)
    ).otherwise(F.first(likelihood).over(by_likelihood))
    by_lift = Window.partitionBy("label").orderBy(
        F.round("lift", _DECIMALS).desc(), "bucket"
    )
    return (
        model.parameters(corpus.sparkSession)
        .withColumn("lift", likelihood - max_other_likelihood)
        .filter(F.col("lift").isNotNull())
        .join(summarize_buckets(corpus, model.featurizer), "bucket")
        .withColumn("place", F.row_number().over(by_lift))
        .filter(F.col("place") <= size)
        .select("label", "place", "bucket", "lift", "top_term")
    )


def explain(model: Model, texts: DataFrame, key: str) -> DataFrame:
    """Return the prediction, `runner_up`, log-odds `margin` and `top_term` per unique `key`.

    The top term contributes most to the predicted label's margin over the runner-up. It is computed
    without a join, unless the model or vocabulary is too large to embed in the plan as a literal.
    """
    featurizer = model.featurizer
    terms_df = featurizer.with_terms(texts)
    log_scores = F.col("log_scores")
    first = F.col("first")
    second = F.col("second")
    other_scores = F.transform(log_scores, lambda score, i: F.when(i != first, score))
    ranked_df = (
        model.with_log_scores(featurizer.hash_terms(terms_df))
        .withColumn("first", scores.argmax(log_scores))
        .withColumn("others", other_scores)
        .withColumn("second", scores.argmax(F.col("others")))
        .withColumn(
            "margin", F.abs(F.get(log_scores, first) - F.get(log_scores, second))
        )
        .select(
            key,
            "first",
            "second",
            "margin",
            "tf",
            text.tally(F.col("terms")).alias("terms"),
        )
    )
    weights = (model.log_likelihoods * model.counts.idf).T
    can_embed = weights.size <= _MAX_CONSTANT_CELLS and not texts.isStreaming
    if can_embed and (
        lookup := featurizer.bucket_lookup(explode_terms(terms_df, F.col("terms")))
    ):
        explained_df = _add_top_term_in_row(ranked_df, weights, lookup)
    else:
        explained_df = _add_top_term_by_join(ranked_df, key, weights, featurizer)
    return explained_df.select(
        key,
        scores.label_at(first, model.labels).alias("predicted_label"),
        scores.label_at(second, model.labels).alias("runner_up"),
        "margin",
        "top_term",
    )


def _add_top_term_in_row(
    ranked_df: DataFrame, weights: np.ndarray, bucket_lookup: Callable[[Column], Column]
) -> DataFrame:
    weights_literal = vectors.array_literal(weights)

    def sort_key(entry: Column) -> Column:
        term_weights = weights_literal[bucket_lookup(entry.term)]
        return vectors.once(term_weights, lambda values: _term_sort_key(entry, values))

    return ranked_df.withColumn(
        "top_term", F.array_min(F.transform("terms", sort_key))["term"]
    )


def _add_top_term_by_join(
    ranked_df: DataFrame, key: str, weights: np.ndarray, featurizer: Featurizer
) -> DataFrame:
    """Add `top_term` via a join. Shuffles only candidate terms and sorts only after the shuffle."""
    table = pa.table(
        {"bucket": np.arange(len(weights), dtype=np.int32), "weights": list(weights)}
    )
    weights_df = broadcast_if_small(
        ranked_df.sparkSession.createDataFrame(table), weights.size
    )
    prediction_cols = [key, "first", "second", "margin"]
    entries_df = ranked_df.withColumn("bar", _top_term_threshold(weights)).select(
        *prediction_cols, "bar", F.explode_outer("terms").alias("entry")
    )
    return (
        featurizer.with_bucket(entries_df.withColumn("term", F.col("entry.term")))
        .join(weights_df, "bucket", "left")
        .withColumn("claim", _term_sort_key(F.col("entry"), F.col("weights")))
        .filter(F.coalesce(F.col("claim.weakness") <= F.col("bar"), F.lit(True)))
        .select(*prediction_cols, "claim")
        .repartition(key)
        .groupBy(*prediction_cols)
        .agg(F.min("claim")["term"].alias("top_term"))
    )


def _top_term_threshold(weights: np.ndarray) -> Column:
    """Return the top term's negated margin from `tf`; null on a hash collision or a large model."""
    if weights.size > _MAX_CONSTANT_CELLS:
        return F.lit(None).cast("double")
    weights_literal = vectors.array_literal(weights)
    buckets = vectors.buckets(F.col("tf"))
    negated_margins = F.zip_with(
        buckets,
        vectors.sparse_values(F.col("tf")),
        lambda bucket, count: _negated_margin(count, weights_literal[bucket]),
    )
    return F.when(F.size(buckets) == F.size("terms"), F.array_min(negated_margins))


def _term_sort_key(entry: Column, weights: Column) -> Column:
    """Build a key that sorts terms by descending margin contribution; null without a runner-up."""
    negated_margin = _negated_margin(entry.occurrences, weights)
    sort_key = F.struct(negated_margin.alias("weakness"), entry.term.alias("term"))
    return F.when(negated_margin.isNotNull(), sort_key)


def _negated_margin(occurrences: Column, weights: Column) -> Column:
    margin = occurrences * (F.get(weights, "first") - F.get(weights, "second"))
    return -F.rint(margin * 10**_DECIMALS)
