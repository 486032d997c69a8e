"""Tests for classifier training, scoring and persistence."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import IDF, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from talante.cluster import create_small_df
from talante.functions import scores
from talante.jobs.training import retrain_and_promote
from talante.operators import counts
from talante.operators.classifier import fit
from talante.operators.features import Featurizer
from talante.operators.portable import to_pipeline
from talante.sources.model_store import ModelStore
from talante.sources.tables import TableCatalog
from tests.comparing import assert_rows, get_physical_plan, collect_rows

CORPUS = [
    ("good fast", "pos"),
    ("good good cheap", "pos"),
    ("bad slow", "neg"),
    ("parcel sent", "neu"),
    (None, "neg"),
    ("unlabelled", None),
]


def corpus(spark, rows=CORPUS):
    return create_small_df(spark, rows, "text string, label string")


@pytest.fixture(scope="module")
def model(spark):
    return fit(corpus(spark))


@pytest.mark.parametrize(
    ("text", "label", "posteriors"),
    [
        ("good", "pos", [0.546514, 0.226743, 0.226743]),
        ("no good", "pos", [0.546514, 0.226743, 0.226743]),
        ("bad slow", "neg", [0.258656, 0.568670, 0.172674]),
        ("", "pos", [3 / 7, 2 / 7, 2 / 7]),
        (None, "pos", [3 / 7, 2 / 7, 2 / 7]),
        ("zebra", "pos", [0.428277, 0.285862, 0.285862]),
        ("bad parcel", "neg", [0.292143, 0.353929, 0.353929]),
    ],
)
def test_posteriors_match_known_values(spark, model, text, label, posteriors):
    df = corpus(spark, [(text, "a label that the model has never seen")])
    actual = {row.label: row.posterior for row in model.posteriors(df).collect()}
    assert [actual[name] for name in ("pos", "neg", "neu")] == pytest.approx(
        posteriors, abs=1e-6
    )
    prediction = model.score(df).first()
    assert prediction.predicted_label == label
    assert prediction.confidence == pytest.approx(max(posteriors), abs=1e-6)


def test_single_pass_fit_matches_three_pass_mllib_pipeline(spark, data_dir):
    tables = TableCatalog(spark, data_dir)
    examples_df = tables.featurizer.with_tf(tables.read("labelled_texts").dropna())
    stages = [
        StringIndexer(inputCol="label", outputCol="index"),
        IDF(inputCol="tf", outputCol="tfidf"),
        NaiveBayes(featuresCol="tfidf", labelCol="index"),
    ]
    indexer, idf, naive_bayes = Pipeline(stages=stages).fit(examples_df).stages
    model = tables.train()
    assert list(model.labels) == indexer.labels
    np.testing.assert_allclose(model.counts.idf, idf.idf.toArray(), rtol=1e-12)
    np.testing.assert_allclose(model.log_priors, naive_bayes.pi.toArray(), rtol=1e-12)
    np.testing.assert_allclose(
        model.log_likelihoods, naive_bayes.theta.toArray(), rtol=1e-12
    )


def test_scoring_avoids_shuffle_and_tokenizes_once(spark, model, odd_dir):
    plan = get_physical_plan(
        model.score(TableCatalog(spark, odd_dir).read("incoming_texts"))
    )
    assert "Exchange" not in plan
    assert plan.count("regexp_extract_all") == 1


def test_null_scores_return_null_label_and_zero_confidence(spark, model):
    null_scores = F.lit(None).cast("array<double>")
    assert tuple(
        spark.range(1)
        .select(model.verdict(null_scores), scores.confidence(null_scores))
        .first()
    ) == (
        None,
        0.0,
    )


def test_incremental_update_matches_refit_when_label_order_changes(spark, model):
    new_rows = [("late", "new"), ("very late", "new"), ("bad", "new"), ("sent", "neu")]
    updated = model.updated(corpus(spark, new_rows))
    assert updated.labels == ("new", "neu", "pos", "neg")
    refitted = fit(corpus(spark, CORPUS + new_rows))
    assert_rows(updated.parameters(spark), collect_rows(refitted.parameters(spark)))


def test_fit_rejects_corpus_without_complete_rows(spark):
    with pytest.raises(ValueError, match="no row with both"):
        fit(corpus(spark, CORPUS[-2:]))


def test_fit_rejects_high_cardinality_labels(spark, monkeypatch):
    monkeypatch.setattr(counts, "MAX_CELLS", 10 * 2048)
    with pytest.raises(ValueError, match="swapped"):
        fit(corpus(spark, [("pos", f"comment {i}") for i in range(11)]))


def test_loaded_model_preserves_featurizer_settings(spark, tmp_path):
    featurizer = Featurizer(["Fast"], width=64, letters="a-z", word_pairs=True)
    original = fit(corpus(spark), featurizer, smoothing=0.5)
    ModelStore(spark, tmp_path).save(original)
    loaded = ModelStore(spark, tmp_path).load()
    assert (loaded.featurizer, loaded.smoothing, loaded.version) == (featurizer, 0.5, 1)
    assert collect_rows(loaded.score(corpus(spark))) == collect_rows(
        original.score(corpus(spark))
    )


@pytest.mark.parametrize("word_pairs", [False, True])
def test_exported_mllib_pipeline_matches_model_on_raw_text(
    spark, odd_dir, tmp_path, word_pairs
):
    tables = TableCatalog(spark, odd_dir)
    model = fit(
        tables.read("labelled_texts"), replace(tables.featurizer, word_pairs=word_pairs)
    )
    to_pipeline(model).save(f"{tmp_path}/pipeline")
    texts_df = tables.read("incoming_texts").select("message_id", "text")
    scored_df = PipelineModel.load(f"{tmp_path}/pipeline").transform(texts_df)
    confidence = F.array_max(vector_to_array(F.col("probability")))
    actual_df = scored_df.select(*texts_df.columns, "predicted_label", confidence)
    assert_rows(actual_df, collect_rows(model.score(texts_df)))


def test_save_supersedes_previous_model_version(spark, model, tmp_path):
    store = ModelStore(spark, tmp_path)
    store.save(model)
    store.save(fit(corpus(spark, [("hola", "other")])))
    assert (store.load().labels, store.load().version) == (("other",), 2)
    assert store.superseded() == [f"{tmp_path}/0000000001"]


def test_load_or_train_trains_only_when_model_is_missing(spark, model, tmp_path):
    store = ModelStore(spark, tmp_path / "model")
    with pytest.raises(FileNotFoundError):
        store.load()
    assert store.load_or_train(lambda: model)[1] is True
    assert store.load_or_train(lambda: pytest.fail("trained again"))[1] is False

    for part_file in tmp_path.glob("model/*/*.parquet"):
        part_file.unlink()
    with pytest.raises(ValueError, match="damaged"):
        store.load_or_train(lambda: pytest.fail("trained over a damaged model"))


@pytest.mark.parametrize(("older_label", "promoted"), [("neg", True), ("pos", False)])
def test_saved_model_changes_only_on_promotion(
    spark, model, tmp_path, older_label, promoted
):
    store = ModelStore(spark, tmp_path)
    store.save(model)
    rows = [("broken", older_label, -1)] * 3 + [
        ("broken", "neg", 0),
        (None, None, 336 * 3600),
    ]
    incoming_df = create_small_df(
        spark, rows, "text string, label string, second bigint"
    ).withColumn("arrived_at", F.timestamp_seconds("second"))
    assert_rows(
        retrain_and_promote(store, incoming_df),
        [("current", 4, 1, 0, False), ("retrained", 7, 1, int(promoted), promoted)],
    )
    assert store.load().counts.texts == (7 if promoted else 4)


def test_retraining_uses_each_file_once_including_late_arrivals(spark, model, tmp_path):
    store = ModelStore(spark, tmp_path)
    store.save(model)
    rows = [("old", "broken", "neg", -1)] * 3 + [("new", "broken", "neg", 336 * 3600)]
    late_rows = [("late", "leaky", "neg", -9)] * 4 + [
        ("new", "leaky good", "neg", 336 * 3600)
    ]

    def retrain_and_count(rows):
        df = create_small_df(
            spark, rows, "file_name string, text string, label string, at bigint"
        )
        comparison_df = retrain_and_promote(
            store, df.selectExpr("*", "timestamp(at) AS arrived_at")
        )
        return [row.training_rows for row in comparison_df.collect()]

    runs = [
        retrain_and_count(batch)
        for batch in (rows, rows, rows + late_rows, rows + late_rows)
    ]
    assert runs == [[4, 7], [7, 7], [7, 11], [11, 11]]
