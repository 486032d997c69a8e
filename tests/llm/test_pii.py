"""Test PII detection: rule-based spans against Python regexes, model spans by held-out accuracy.

Every address, number and secret in this file is synthetic test data.
"""

import random
import re

import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import functions as F

from talante.cluster import create_small_df
from talante.llm.pii import detector, examples
from tests.comparing import assert_scalable_plan, get_physical_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    with_conflicting_columns,
)


def digits(value):
    return [int(char) for char in value if char.isdigit()]


def is_card(value):
    doubled = [sum(divmod(2 * digit, 10)) for digit in digits(value)[-2::-2]]
    return (
        13 <= len(digits(value)) <= 19 and sum(digits(value)[::-2] + doubled) % 10 == 0
    )


PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda ip: max(map(int, ip.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda phone: 9 <= len(digits(phone)) <= 15),
}


def reference_spans(text):
    return sorted(
        (kind, *match.span())
        for kind, (pattern, is_valid) in PII_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    )


@pytest.fixture(scope="module")
def model(spark):
    return detector.default_detector(spark)


def test_rule_based_spans_match_reference_regexes(spark, model):
    rng = random.Random(1)
    parts = [
        *"@.. --+()_aZ1🙂\n",
        "255",
        "256",
        "0001",
        "a@b.c",
        "1.2.3.4",
        "+34 600 123 456",
    ]
    parts += ["4111111111111111", "4111 1111-1111 1111", "+4222222222222"]
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(parts, k=rng.randrange(25))) for _ in range(800)
    ]
    texts += ["a@b.c_d@e.f", "1.2.3.4.5.6.7.8", "999.1.1.1.1"]
    rows = collect_sorted_by_id(model.with_spans(documents(spark, texts)))
    actual = [
        sorted(span[:3] for span in row.spans if span.kind in PII_RULES) for row in rows
    ]
    assert actual == [reference_spans(text) for text in texts]


def test_long_texts_avoid_stack_overflow_and_quadratic_time(spark, model):
    non_pii = [
        "7" * 100_000,
        "1 " * 50_000,
        "a" * 100_000 + " @ (",
        "+1" + "-" * 100_000,
    ]
    non_pii += ["a:" * 50_000 + " 1"]
    texts = [*non_pii, "é a@b.org " * 10_000, "x@" + "a." * 50_000 + "b"]
    actual = [
        row.text for row in collect_sorted_by_id(model.redact(documents(spark, texts)))
    ]
    assert actual == [*non_pii, "é [EMAIL] " * 10_000, "[EMAIL]"]


def test_context_distinguishes_pii_from_similar_values(spark, model):
    digest = "9b0b3c6a43eb78aa99cbd7049c572391524f37a8"
    redactions = {
        "Please call 612345678 after noon.": "Please call [TELEPHONE] after noon.",
        "Reach her on (212) 555-0187 today": "Reach her on [TELEPHONE] today",
        "She was born 03/04/1987 in Lyon.": "She was born [BIRTHDATE] in Lyon.",
        f'token = "{digest}"': 'token = "[SECRET]"',
        "Pay to ES91 2100 0418 4502 0005 1332 soon": "Pay to [ACCOUNT] soon",
        "mistyped 4111111111111112 here": "mistyped [ACCOUNT] here",
        "His number, 078-05-1120, leaked": "His number, [IDENTITY], leaked",
        "write to ana [at] example [dot] org": "write to [MAILBOX]",
        "seen at 00:1a:2b:3c:4d:5e twice": "seen at [DEVICE] twice",
    }
    non_pii = [
        "Your order 612345678 has shipped.",
        "It was published 03/04/1987 in Lyon.",
        f"commit {digest}",
        "Apache License, Version 2.0. The train leaves at 10:25:30 from gate 7.",
        "Pi is 3.141592 and the war lasted 1939-1945. About 125 000 000 people came.",
    ]
    rows = collect_sorted_by_id(model.redact(documents(spark, [*redactions, *non_pii])))
    assert [row.text for row in rows] == [*redactions.values(), *non_pii]


def test_accuracy_on_held_out_examples(spark, model):
    held_out = examples.generate_synthetic_examples(
        spark, 2000, seed=1
    ).withColumnRenamed("spans", "truth")
    rows = model.with_spans(held_out).collect()
    false_negatives = sum(bool(row.truth) and not row.spans for row in rows)
    false_positives = sum(
        not row.truth and any(span.kind not in PII_RULES for span in row.spans)
        for row in rows
    )
    assert false_negatives <= 10 and false_positives <= 30


def test_redaction_preserves_rows_and_schema_without_shuffle_or_python_udf(
    spark, model
):
    texts = [*EDGE_CASE_TEXTS, "🙂 +4222222222222, a@b.c.", "+1 212 555 0187x@y.org"]
    docs = documents(spark, texts, [None] * len(texts))
    docs = with_conflicting_columns(docs, "spans", "span", "row", "found")
    redacted = model.redact(docs)
    assert redacted.dtypes == docs.dtypes
    assert redacted.drop("text").collect() == docs.drop("text").collect()
    assert [len(row.spans) for row in model.with_spans(docs).collect()[-3:]] == [
        0,
        3,
        2,
    ]
    expected = [*EDGE_CASE_TEXTS, "🙂 [PHONE], [EMAIL].", "[PHONE][EMAIL]"]
    assert [row.text for row in redacted.collect()] == expected
    assert_scalable_plan(redacted)
    assert "Exchange" not in get_physical_plan(redacted)
    assert model.redact(documents(spark, [])).collect() == []


def test_compiled_trees_match_model_probabilities(spark):
    df = spark.range(200, numPartitions=1).selectExpr(
        "array(double(id % 7), double(id % 11 - 5)) AS features",
        "double((id % 7 > 2) != (id % 11 > 7) OR id % 13 = 0) AS label",
    )
    vectors = df.withColumn("vector", array_to_vector("features"))
    gbt = GBTClassifier(featuresCol="vector", maxIter=3, maxDepth=3).fit(vectors)
    abs_error = F.abs(
        vector_to_array("probability")[1] - F.expr(detector.compile_trees(gbt))
    )
    assert gbt.transform(vectors).agg(F.max(abs_error)).first()[0] < 1e-12


def test_higher_false_negative_cost_lowers_thresholds(spark):
    rows = [
        ("a", 0.22, 1.0),
        ("a", 0.3, 0.0),
        ("a", 0.3, 0.0),
        ("b", 0.72, 0.0),
        ("b", 0.9, 1.0),
    ]
    scored = create_small_df(spark, rows, "kind string, score double, label double")
    assert detector.calibrate(scored, miss_cost=4) == {"a": 0.2, "b": 0.75}
    assert detector.calibrate(scored, miss_cost=1) == {"a": 0.5, "b": 0.75}


def test_empty_training_set_detects_only_rule_based_spans(spark):
    untrained = detector.fit(examples.generate_synthetic_examples(spark, 0))
    redacted = untrained.redact(documents(spark, ["call 612345678 or a@b.org"]))
    assert redacted.first().text == "call 612345678 or [EMAIL]"
