"""Test the built-in corpus queries and the pipeline on sample tables and synthetic cases."""

import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from talante.cluster import create_small_df
from talante.llm import queries
from talante.plans import plain_sql
from tests.comparing import assert_matches_sql
from tests.llm.corpus import edited, with_conflicting_columns

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


@pytest.fixture(scope="module")
def tables(data_root):
    return data_root / "sf0.01"


def join_result_with_table(query, spark, tables, table="documents"):
    result = query(spark, str(tables)).toArrow().to_pandas()
    assert sorted(result.doc_id) == sorted(
        pd.read_parquet(tables / "documents.parquet").doc_id
    )
    return result.merge(pd.read_parquet(tables / f"{table}.parquet"))


@pytest.mark.parametrize(
    "query", [queries.url_verdicts, queries.benchmark_contamination]
)
def test_query_matches_reference_sql(spark, tables, query):
    assert_matches_sql(
        query(spark, str(tables)), plain_sql.load_query_sql(query), tables
    )


def test_language_accuracy_on_held_out_documents(spark, tables):
    held_out = join_result_with_table(queries.document_languages, spark, tables).query(
        "held_out"
    )
    assert len(held_out) > 250 and (held_out.lang_pred == held_out.lang).mean() > 0.98


def test_toxicity_error_rates_on_held_out_documents(spark, tables):
    held_out = join_result_with_table(
        queries.toxicity_scores, spark, tables, "labels"
    ).query("held_out")
    positive_rate = held_out.groupby("toxic").predicted.mean()
    assert positive_rate[1] > 0.7 and positive_rate[0] < 0.03


def test_trigrams_outperform_unigrams_on_held_out_documents(spark, tables):
    scores = join_result_with_table(queries.language_model_scores, spark, tables)
    training = scores.query("not held_out")
    held_out = scores.query("held_out")
    assert (
        set(scores.train_tokens)
        == {training.n_tokens.sum()}
        == {training.n_known.sum()}
    )
    assert held_out.base_score.sum() < held_out.score.sum() < 0


def test_each_stage_affects_only_its_target_rows(spark, tables, tmp_path):
    rng = random.Random(1)
    words = (
        pd.read_parquet(tables / "documents.parquet")
        .query("lang == 'en'")
        .text.iloc[0]
        .split()
    )
    words = [word for word in words if word.isalpha()]
    clean = [" ".join(rng.choices(words, k=1500)) for _ in range(12)]
    benchmark_text = pd.read_parquet(tables / "benchmark.parquet").text.iloc[0]
    # Synthetic cases: unusable text, exact and near duplicates, benchmark leakage and an email.
    injected = [None, "12 34", "Это другой язык", clean[0], edited(rng, clean[1], 1)]
    injected += [f"{clean.pop()} {benchmark_text}", f"{clean.pop()} ana@example.org"]
    rows = [(i, text, "en", None, len(text)) for i, text in enumerate(clean)]
    rows += [
        (i, text, None, "web", len(text or "")) for i, text in enumerate(injected, 100)
    ]
    docs = with_conflicting_columns(
        create_small_df(spark, [*rows, rows[2]], DOCUMENTS_SCHEMA),
        "score",
        "spans",
        "start",
    )

    results = []
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, results[-1] if results else docs, str(tables))
        result.write.parquet(f"{tmp_path}/{name}")
        results.append(spark.read.parquet(f"{tmp_path}/{name}"))
    ids_by_stage = [
        sorted(row.doc_id for row in result.collect()) for result in results[:4]
    ]
    assert ids_by_stage[0] == sorted([*range(10), 2, 103, 104, 105, 106])
    assert ids_by_stage[1:] == [
        [*range(10), 105, 106],
        [*range(10), 106],
        [*range(10), 106],
    ]
    assert all(result.dtypes == docs.dtypes for result in results[:4])
    redacted = sorted(results[3].where(F.length("text") == F.col("n_chars")).collect())
    expected_redaction = injected[-1].replace("ana@example.org", "[EMAIL]")
    assert [row.text for row in redacted] == [*clean, expected_redaction]
    packed = (
        results[4].groupBy("doc_id", "doc_tokens").agg(F.sum("length").alias("length"))
    )
    assert packed.where("length = doc_tokens").count() == 11


def test_pipeline_handles_empty_tables(spark, tmp_path):
    create_small_df(spark, [], DOCUMENTS_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    empty_benchmark = create_small_df(spark, [], "item_id bigint, text string")
    empty_benchmark.write.parquet(f"{tmp_path}/benchmark.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert packed.collect() == [] and "sequence_id" in packed.columns
