"""Hyperparameter tuning. Candidates share one pass over the corpus and one over the test set."""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from itertools import product

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from talante.cluster import collect_small, run_concurrently
from talante.functions import scores
from talante.functions.stop_words import NEGATIONS
from talante.operators.classifier import Model
from talante.operators.counts import TermCounts, sum_by_bucket, training_rows
from talante.operators.evaluation import filter_known_labels
from talante.operators.features import Featurizer


def count_terms_per_featurizer(
    corpus: DataFrame, featurizers: Sequence[Featurizer]
) -> list[TermCounts]:
    """Compute the corpus term counts for each featurizer."""
    features_df, tf_cols = _with_tf_per_featurizer(training_rows(corpus), featurizers)
    exploded_tf = F.posexplode(
        F.array(*[tf_cols[featurizer] for featurizer in featurizers])
    )
    sums = collect_small(
        sum_by_bucket(
            features_df.select("label", exploded_tf.alias("setting", "tf")),
            "setting",
            "label",
        ),
        "pairs of label and bucket",
    )
    return [
        TermCounts.from_sums(
            sums.filter(pc.equal(sums["setting"], i)), featurizer.width
        )
        for i, featurizer in enumerate(featurizers)
    ]


def compare_models(models: Sequence[Model], texts: DataFrame) -> DataFrame:
    """Evaluate each model on the texts whose true label is one of the first model's labels.

    Returns one row per model with `candidate` (its index), `texts`, `correct`, `avg_confidence`
    and `changed` (the number of predictions that differ from the first model's).
    """
    run_concurrently(texts.sparkSession, lambda model: model.mllib_model, models)
    df, tf_cols = _with_tf_per_featurizer(
        filter_known_labels(models[0], texts), [m.featurizer for m in models]
    )
    metrics = []
    for i, model in enumerate(models):
        df = model.with_log_scores(df, tf_cols[model.featurizer], f"scores_{i}")
        log_scores = F.col(f"scores_{i}")
        df = df.withColumn(f"verdict_{i}", model.verdict(log_scores))
        prediction = F.col(f"verdict_{i}")
        metrics.append(
            F.struct(
                F.lit(i).alias("candidate"),
                F.count("*").alias("texts"),
                F.count_if(prediction == F.col("label")).alias("correct"),
                F.count_if(prediction != F.col("verdict_0")).alias("changed"),
                F.avg(scores.confidence(log_scores)).alias("avg_confidence"),
            )
        )
    return df.agg(F.array(*metrics).alias("results")).select(F.inline("results"))


def lookup_by_candidate(values: Sequence) -> Column:
    """Index `values` by the `candidate` column of a `compare_models` result."""
    return F.lit(list(values))[F.col("candidate")]


def search_grid(
    corpus: DataFrame,
    texts: DataFrame,
    featurizer: Featurizer,
    widths: Sequence[int] = (512, 2048, 32768),
    smoothings: Sequence[float] = (0.1, 1.0, 10.0),
) -> DataFrame:
    """Count correct predictions for each `width` and `smoothing` pair and flag the `best`.

    Ties are broken by the smallest width, then the smallest smoothing.
    """
    featurizers = [replace(featurizer, width=width) for width in widths]
    featurizer_counts = zip(
        featurizers, count_terms_per_featurizer(corpus, featurizers)
    )
    models = [
        Model(*pair, smoothing)
        for pair, smoothing in product(featurizer_counts, smoothings)
    ]
    rank = F.row_number().over(
        Window.orderBy(F.col("correct").desc(), "width", "smoothing")
    )
    return (
        compare_models(models, texts)
        .select(
            lookup_by_candidate([model.counts.width for model in models]).alias(
                "width"
            ),
            lookup_by_candidate([model.smoothing for model in models]).alias(
                "smoothing"
            ),
            "texts",
            "correct",
        )
        .withColumn("best", rank == 1)
    )


def compare_stop_lists(
    corpus: DataFrame, texts: DataFrame, featurizer: Featurizer
) -> DataFrame:
    """Count correct predictions for the 'full', 'keep_negations' and 'none' stop word lists."""
    variants = {
        "full": featurizer,
        "keep_negations": replace(
            featurizer, stop_words=set(featurizer.stop_words) - NEGATIONS
        ),
        "none": replace(featurizer, stop_words=()),
    }
    featurizers = list(variants.values())
    models = [
        Model(*pair)
        for pair in zip(featurizers, count_terms_per_featurizer(corpus, featurizers))
    ]
    return compare_models(models, texts).select(
        lookup_by_candidate(list(variants)).alias("variant"),
        "texts",
        "correct",
        "changed",
    )


def _with_tf_per_featurizer(
    df: DataFrame, featurizers: Sequence[Featurizer]
) -> tuple[DataFrame, Mapping[Featurizer, str]]:
    """Add a term frequency column per distinct featurizer, tokenizing once per alphabet."""
    token_cols: dict[str, str] = {}
    tf_cols: dict[Featurizer, str] = {}
    for i, featurizer in enumerate(dict.fromkeys(featurizers)):
        if featurizer.letters not in token_cols:
            token_cols[featurizer.letters] = f"tokens_{i}"
            df = df.withColumn(f"tokens_{i}", featurizer.tokens())
        df = featurizer.with_terms(df, F.col(token_cols[featurizer.letters]))
        df = featurizer.hash_terms(df, into=f"tf_{i}")
        tf_cols[featurizer] = f"tf_{i}"
    return df, tf_cols
