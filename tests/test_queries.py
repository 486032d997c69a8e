"""Tests that compare each built-in query with its reference SQL."""

import re

import pytest
from pyspark.sql import functions as F

from talante import cluster
from talante.operators import classifier, explanations, features, holdout
from talante.plans import plain_sql
from talante.plans.catalog import get_all_queries
from talante.sources.tables import TableCatalog
from tests.comparing import (
    assert_matches_sql,
    assert_rows,
    assert_scalable_plan,
    get_physical_plan,
    collect_rows,
)
from tests.odd_tables import generate_edge_case_rows, write_tables

QUERIES = get_all_queries()
QUERIES_WITH_SQL = [
    name for name, query in QUERIES.items() if plain_sql.load_query_sql(query)
]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, data_dir, name):
    result_df = QUERIES[name](spark, str(data_dir))
    assert_scalable_plan(result_df)
    assert_matches_sql(result_df, plain_sql.load_query_sql(QUERIES[name]), data_dir)


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_single_label_and_empty_tables(spark, bare_dir, name):
    result_df = QUERIES[name](spark, str(bare_dir))
    sql = plain_sql.load_query_sql(QUERIES[name])
    if sql:
        assert_matches_sql(result_df, sql, bare_dir)
    else:
        assert_scalable_plan(result_df)
        result_df.collect()


@pytest.fixture
def nothing_fits_a_broadcast(spark, monkeypatch):
    monkeypatch.setattr(cluster, "MAX_BROADCAST_BYTES", -1)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.mark.parametrize(
    "name",
    [
        "cross_validate",
        "import_store_dump",
        "logged_accuracy_audit",
        "low_confidence_queue",
        "resent_files",
        "stream_score_requests",
        "swapped_files",
        "weekly_backtest",
    ],
)
def test_query_matches_sql_without_broadcast_joins(
    spark, odd_dir, nothing_fits_a_broadcast, name
):
    result_df = QUERIES[name](spark, str(odd_dir))
    assert "Broadcast" not in get_physical_plan(result_df)
    assert_matches_sql(result_df, plain_sql.load_query_sql(QUERIES[name]), odd_dir)


def test_replay_audit_is_unchanged_without_broadcast_joins(spark, data_root, request):
    expected = collect_rows(
        QUERIES["replayed_batch_audit"](spark, f"{data_root}/sf0.01")
    )
    request.getfixturevalue("nothing_fits_a_broadcast")
    result_df = QUERIES["replayed_batch_audit"](spark, f"{data_root}/sf0.01")
    assert "Broadcast" not in get_physical_plan(result_df)
    assert_rows(result_df, expected)


@pytest.mark.parametrize("name", ["tfidf", "swapped_files"])
def test_queries_without_model_accept_high_cardinality_labels(spark, tmp_path, name):
    corpus = [(i, "muy bueno", f"label {i}") for i in range(20_000)]
    tables_dir = write_tables(
        tmp_path, **generate_edge_case_rows() | {"labelled_texts": corpus}
    )
    result_df = QUERIES[name](spark, str(tables_dir))
    assert_matches_sql(result_df, plain_sql.load_query_sql(QUERIES[name]), tables_dir)


@pytest.mark.parametrize(
    "name", ["cross_validate", "explain_predictions", "weekly_backtest"]
)
def test_fallback_for_large_or_many_models_matches_sql(
    spark, odd_dir, monkeypatch, name
):
    monkeypatch.setattr(holdout, "_PARTS_PER_PASS", 2)
    monkeypatch.setattr(explanations, "_MAX_CONSTANT_CELLS", 0)
    result_df = QUERIES[name](spark, str(odd_dir))
    assert_matches_sql(result_df, plain_sql.load_query_sql(QUERIES[name]), odd_dir)


@pytest.mark.parametrize("in_row", [True, False])
def test_top_term_uses_featurizer_hash_function(spark, monkeypatch, in_row):
    original_hash_terms = features.Featurizer.hash_terms

    def hash_reversed_terms(self, df, terms="terms", into="tf"):
        reversed_df = df.withColumn(
            "backwards", F.transform(terms, lambda term: F.reverse(term))
        )
        return original_hash_terms(self, reversed_df, "backwards", into).drop(
            "backwards"
        )

    monkeypatch.setattr(features.Featurizer, "hash_terms", hash_reversed_terms)
    if not in_row:
        monkeypatch.setattr(features, "_MAX_CONSTANT_BYTES", 0)
    # Synthetic comments.
    rows = [(1, "algo bueno", "positivo"), (2, "algo malo", "negativo")]
    df = cluster.create_small_df(spark, rows, "id int, text string, label string")
    explained_df = explanations.explain(
        classifier.fit(df, features.Featurizer(())), df, "id"
    )
    assert_rows(explained_df.select("id", "top_term"), [(1, "bueno"), (2, "malo")])
    assert ("Exchange" not in get_physical_plan(explained_df)) == in_row


def test_large_vocabulary_filters_terms_before_shuffle_and_sort(
    spark, data_dir, monkeypatch
):
    monkeypatch.setattr(features, "_MAX_CONSTANT_BYTES", 0)
    tables = TableCatalog(spark, data_dir)
    explained_df = explanations.explain(
        tables.train(), tables.read("incoming_texts"), "message_id"
    )
    operators = re.findall(
        r"^\(\d+\) (Generate|Filter|Exchange|Sort)$",
        get_physical_plan(explained_df),
        re.M,
    )
    assert operators == ["Generate", "Filter", "Exchange", "Sort", "Sort"]
    assert_matches_sql(
        explained_df, plain_sql.load_query_sql(QUERIES["explain_predictions"]), data_dir
    )


def test_holdout_scoring_and_explanations_do_not_shuffle_text(
    spark, odd_dir, monkeypatch
):
    tables, plans = TableCatalog(spark, odd_dir), []
    model = tables.train()
    comments_df = tables.read("incoming_texts")
    assert "Exchange" not in get_physical_plan(
        explanations.explain(model, comments_df, "message_id")
    )

    def capture_plan_and_materialize(df):
        plans.append(get_physical_plan(df))
        return cluster.materialize(df)

    monkeypatch.setattr(holdout, "materialize", capture_plan_and_materialize)
    holdout.backtest_by_week(model, comments_df)
    fold = F.col("example_id") % 3
    holdout.cross_validate(tables.read("labelled_texts"), model.featurizer, fold)
    exchanges = re.findall(r"hashpartitioning\((.*?)\)", "".join(plans))
    assert set(re.findall(r"(\w+)#", " ".join(exchanges))) == {
        "part",
        "label",
        "bucket",
    }


def test_stamp_predictions_adds_unique_ids_and_timestamps(spark, data_dir):
    result_df = QUERIES["stamp_predictions"](spark, str(data_dir))
    sql = plain_sql.load_query_sql(QUERIES["prediction_record"])
    assert_matches_sql(result_df.drop("prediction_id", "scored_at"), sql, data_dir)
    assert result_df.dropna(subset="scored_at").dropDuplicates(
        ["prediction_id"]
    ).count() == (result_df.count())
