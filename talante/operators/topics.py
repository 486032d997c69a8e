"""Topic modelling for comments.

Comments are short and usually cover one topic, so the model is a mixture of unigrams (Nigam et al.,
2000): Naive Bayes with latent classes, fitted by expectation maximisation (EM).
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talante.cluster import cached, materialize
from talante.functions import scores
from talante.functions.periods import utc_week
from talante.operators import naive_bayes
from talante.operators.counts import expected_counts
from talante.operators.features import Featurizer, explode_terms
from talante.operators.ranking import window_sum, top_n_per_group

_SMOOTHING = 0.1


def topics_by_week(
    log_df: DataFrame,
    featurizer: Featurizer,
    topics: int = 8,
    keywords: int = 10,
    tolerance: float = 1e-3,
    seed: int = 0,
) -> DataFrame:
    """Return the `keywords`, number of `comments` and share (`weight`) per `topic_id` and week.

    Each comment is assigned to its most likely topic. Comments without terms are excluded, and
    those without a timestamp are grouped under a null week. Fitting stops once an iteration's
    relative improvement in mean log likelihood is at most `tolerance`.
    """
    terms_df = featurizer.with_terms(log_df).select(
        utc_week(F.col("scored_at")).alias("week_start"),
        F.array_distinct("terms").alias("terms"),
    )
    with cached(featurizer.hash_terms(terms_df)) as features_df:
        comments_df = features_df.filter(F.size("terms") > 0)
        scored_df = _fit_and_score(
            comments_df, topics, featurizer.width, tolerance, seed
        )
        topic_id = scores.argmax(F.col("log_scores")).alias("topic_id")
        assignments_df = materialize(scored_df.select(topic_id, "week_start", "terms"))
    return (
        assignments_df.groupBy("topic_id", "week_start")
        .agg(F.count("*").alias("comments"))
        .withColumn("weight", F.col("comments") / window_sum("comments", "week_start"))
        .join(_extract_keywords(assignments_df, keywords), "topic_id")
        .select("topic_id", "keywords", "week_start", "comments", "weight")
    )


def _fit_and_score(
    features_df: DataFrame, topics: int, width: int, tolerance: float, seed: int
) -> DataFrame:
    """Run EM from a random initialisation until convergence and add the topic `log_scores`."""
    topic_sizes, objective = np.ones(topics), -np.inf
    term_counts = np.random.default_rng(seed).gamma(2.0, size=(topics, width))
    log_likelihood = F.array_max("log_scores") - F.log(
        scores.confidence(F.col("log_scores"))
    )
    while True:
        # Smooth the sizes because a topic can become empty and class sizes must be positive.
        model = naive_bayes.from_sums(topic_sizes + _SMOOTHING, term_counts, _SMOOTHING)
        scored_df = naive_bayes.with_log_scores(model, features_df, "tf")
        previous_objective = objective
        objective = scored_df.agg(F.avg(log_likelihood)).first()[0]
        if objective is None or objective - previous_objective <= tolerance * abs(
            objective
        ):
            return scored_df
        topic_sizes, term_counts = expected_counts(scored_df, topics, width)


def _extract_keywords(assignments_df: DataFrame, num_keywords: int) -> DataFrame:
    """Return the terms that are frequent in each topic and rare elsewhere, most salient first."""
    mentions_df = (
        explode_terms(assignments_df, F.col("terms"), "topic_id")
        .groupBy("topic_id", "term")
        .count()
    )
    topic_shares_df = (
        mentions_df.groupBy("topic_id")
        .agg(F.sum("count").alias("volume"))
        .select(
            "topic_id", (F.col("volume") / window_sum("volume")).alias("fair_share")
        )
    )
    salience = F.col("count") * F.log(F.col("share") / F.col("fair_share"))
    candidates_df = mentions_df.withColumn(
        "share", F.col("count") / window_sum("count", "term")
    ).join(F.broadcast(topic_shares_df), "topic_id")
    order_by = [salience.desc(), F.col("count").desc(), F.col("term")]
    ranked_terms = F.sort_array(F.collect_list(F.struct("place", "term")))
    return (
        top_n_per_group(candidates_df, ["topic_id"], order_by, num_keywords)
        .groupBy("topic_id")
        .agg(F.array_join(ranked_terms["term"], ", ").alias("keywords"))
    )
