"""PII detection with gradient-boosted trees: training, threshold calibration and inference."""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talante.cluster import get_parallelism, materialize
from talante.llm.pii.arrays import let, drop_nested_spans
from talante.llm.pii.candidates import (
    ANY_TRIGGER,
    RULE_BASED_GENERATORS,
    RULE_BASED_KINDS,
    SCORED_GENERATORS,
    SCORED_KINDS,
    candidate_spans,
)
from talante.llm.pii.examples import generate_synthetic_examples
from talante.llm.pii.features import FEATURES

SAMPLE_ROWS = 100_000
NUM_TREES = 12
MAX_DEPTH = 7

_ROWS_PER_TASK = 50_000
_THRESHOLD_STEPS = 20
_DEFAULT_THRESHOLD = 0.5
# Minimum intersection over union with a ground-truth span of the same kind for a positive label.
_MIN_OVERLAP = 0.9
_SPLIT_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)")


@dataclass(frozen=True)
class Detector:
    """A tree ensemble compiled to SQL over the `features` array, with per-kind score thresholds."""

    score_sql: str
    thresholds: dict[str, float]

    def with_spans(self, docs: DataFrame) -> DataFrame:
        """Add a `spans` array of (`kind`, `start`, `end`, `score`), ordered by code point offset.

        Rule-based spans score 1 and are always kept, even if they overlap. A model-scored span is
        kept if it meets its threshold and is not nested in another span. Null or empty text
        yields no spans.
        """
        threshold_cases = " ".join(
            f"WHEN '{kind}' THEN {self.thresholds.get(kind, _DEFAULT_THRESHOLD)}"
            for kind in SCORED_KINDS
        )
        rule_based = _with_score(candidate_spans(RULE_BASED_GENERATORS), "1D")
        scored = _with_score(
            candidate_spans(SCORED_GENERATORS),
            let("features", FEATURES, self.score_sql),
        )
        accepted = f"filter({scored}, span -> span.score >= CASE span.kind {threshold_cases} END)"
        spans = drop_nested_spans(
            f"concat({rule_based}, {accepted})",
            unless=f"span.kind IN {RULE_BASED_KINDS}",
        )
        return docs.withColumn("spans", F.expr(f"if({ANY_TRIGGER}, {spans}, array())"))

    def redact(self, docs: DataFrame) -> DataFrame:
        """Replace each PII span in `text` with a placeholder for its kind, such as `[EMAIL]`.

        All rows and columns are preserved. Partially overlapping spans each get a placeholder.
        Text that is null or has no spans is unchanged.
        """
        # Slice a character array: a slice costs O(length), whereas a substring costs O(offset).
        prev_end = "if(at = 0, 0, cuts[at - 1].end)"
        gap = f"array_join(slice(letters, {prev_end} + 1, greatest(cut.start - {prev_end}, 0)), '')"
        segments = (
            f"transform(cuts, (cut, at) -> concat({gap}, '[', upper(cut.kind), ']'))"
        )
        full_text = f"concat(array_join({segments}, ''), substr(text, element_at(cuts, -1).end + 1))"
        redacted = let(
            "cuts",
            drop_nested_spans("found"),
            let("letters", "split(text, '')", full_text),
        )
        text = F.expr(let("found", "spans", f"if(size(found) = 0, text, {redacted})"))
        rows = self.with_spans(docs.select(F.struct("*").alias("row"), "text"))
        return rows.select(
            *[
                (text if name == "text" else F.col("row")[name]).alias(name)
                for name in docs.columns
            ]
        )


def fit(
    examples: DataFrame,
    sample_rows: int = SAMPLE_ROWS,
    num_trees: int = NUM_TREES,
    max_depth: int = MAX_DEPTH,
    miss_cost: float = 4.0,
) -> Detector:
    """Train a detector on up to `sample_rows` rows of `text` and ground-truth `spans`.

    Each span has a kind, start and end. Two thirds of the texts are used for training. The rest
    are held out to pick the lowest-cost threshold per kind, where a false negative costs
    `miss_cost` times as much as a false positive. Null texts are dropped and null `spans` are
    treated as empty. Without training data, the detector finds only rule-based spans.
    """
    spark = examples.sparkSession
    sample = (
        examples.dropna(subset="text").orderBy(F.xxhash64("text")).limit(sample_rows)
    )
    candidates = materialize(
        _label_candidates(sample.repartition(get_parallelism(spark), "text"))
    )
    training = candidates.filter("NOT held_out")
    num_rows = training.count()
    if not num_rows:
        return Detector("0D", {})
    vectors = training.withColumn("features", array_to_vector("features"))
    classifier = GBTClassifier(
        maxIter=num_trees, maxDepth=max_depth, stepSize=0.4, maxBins=64, seed=0
    )
    score_sql = compile_trees(
        classifier.fit(vectors.coalesce(num_rows // _ROWS_PER_TASK + 1))
    )
    held_out = candidates.filter("held_out").withColumn("score", F.expr(score_sql))
    return Detector(score_sql, calibrate(held_out, miss_cost))


@lru_cache(1)
def default_detector(spark: SparkSession) -> Detector:
    """Return a detector trained on synthetic examples, cached because it is corpus-independent."""
    return fit(generate_synthetic_examples(spark))


def calibrate(scored: DataFrame, miss_cost: float) -> dict[str, float]:
    """Return the `score` threshold per `kind` that minimizes the error cost against `label`.

    Ties go to the threshold closest to 0.5.
    """
    steps = F.explode(F.sequence(F.lit(1), F.lit(_THRESHOLD_STEPS - 1)))
    threshold = F.col("step") / _THRESHOLD_STEPS
    cost = F.when(F.col("score") >= threshold, 1 - F.col("label")).otherwise(
        miss_cost * F.col("label")
    )
    costs = (
        scored.withColumn("step", steps)
        .groupBy("kind", "step")
        .agg(F.sum(cost).alias("cost"))
    )
    sort_key = F.struct("cost", F.abs(threshold - _DEFAULT_THRESHOLD), "step")
    return dict(costs.groupBy("kind").agg(F.min_by(threshold, sort_key)).collect())


def compile_trees(model: GBTClassificationModel) -> str:
    """Compile the model to SQL that computes the positive-class probability from `features`."""
    terms = [
        f"{weight}D * {_compile_subtree(iter(tree.toDebugString.splitlines()[1:]))}"
        for tree, weight in zip(model.trees, model.treeWeights)
    ]
    # A lambda forces interpreted evaluation. Generated code would be too large to compile.
    return let("inputs", "features", f"1 / (1 + exp(-2 * ({' + '.join(terms)})))")


def _compile_subtree(lines: Iterator[str]) -> str:
    """Consume the next subtree from a pre-order tree dump and compile it to SQL."""
    line = next(lines)
    split = _SPLIT_PATTERN.search(line)
    if not split:
        return f"{line.split()[-1]}D"
    left_sql = _compile_subtree(lines)
    next(lines)
    return (
        f"if(inputs[{split[1]}] <= {split[2]}D, {left_sql}, {_compile_subtree(lines)})"
    )


def _with_score(spans: str, score: str) -> str:
    return f"transform({spans}, span -> struct(span.kind, span.start, span.end, {score} AS score))"


def _label_candidates(examples: DataFrame) -> DataFrame:
    """Return one row per candidate with its `kind`, `features`, `label` and `held_out` flag."""
    intersection = "least(truth.end, span.end) - greatest(truth.start, span.start)"
    union = "greatest(truth.end, span.end) - least(truth.start, span.start)"
    is_match = (
        f"truth.kind = span.kind AND {intersection} >= {_MIN_OVERLAP} * ({union})"
    )
    return examples.selectExpr(
        "text", "spans", f"explode({candidate_spans(SCORED_GENERATORS)}) AS span"
    ).selectExpr(
        "span.kind",
        f"{FEATURES} AS features",
        f"if(exists(spans, truth -> {is_match}), 1D, 0D) AS label",
        "crc32(text) % 3 = 0 AS held_out",
    )
