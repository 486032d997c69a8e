"""Jobs for training, saving and promoting models."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talante.cluster import TooLargeError, prepare_lookup, create_small_df
from talante.functions.periods import HOUR
from talante.operators.arrivals import count_exclusive_labels
from talante.operators.classifier import DEFAULT_SMOOTHING, Model, fit
from talante.operators.evaluation import filter_known_labels, is_correct
from talante.operators.features import Featurizer
from talante.operators.tuning import compare_models
from talante.sources.corpus import ColumnNames, read_examples
from talante.sources.model_store import ModelStore

_COMPARISON_SCHEMA = "candidate string, training_rows bigint, texts bigint, correct bigint, promoted boolean"
_MAX_SUSPECT_FILES = 10


@dataclass(frozen=True)
class TrainingSettings:
    """Training configuration. Uses the Spanish defaults if `featurizer` is not set."""

    featurizer: Featurizer | None = None
    smoothing: float = DEFAULT_SMOOTHING
    columns: ColumnNames = ColumnNames()


def fit_on_corpus(
    spark: SparkSession,
    corpus_path: str,
    settings: TrainingSettings = TrainingSettings(),
) -> Model:
    """Train on all complete records in the CSV files or table at `corpus_path`."""
    return _fit(read_examples(spark, corpus_path, settings.columns), settings)


def train(
    spark: SparkSession,
    corpus_path: str,
    model_path: str,
    settings: TrainingSettings = TrainingSettings(),
) -> Model:
    """Train on a corpus, overwrite any saved model, and return the reloaded model."""
    store = ModelStore(spark, model_path)
    store.save(fit_on_corpus(spark, corpus_path, settings))
    return store.load()


def train_and_review(
    spark: SparkSession,
    corpus_path: str,
    model_path: str,
    settings: TrainingSettings = TrainingSettings(),
) -> DataFrame:
    """Train and save a model, and return its agreement with the training data per file and label.

    A file with low agreement is probably mislabelled.
    """
    examples = read_examples(spark, corpus_path, settings.columns)
    store = ModelStore(spark, model_path)
    store.save(_fit(examples, settings))
    return (
        store.load()
        .score(examples)
        .groupBy(*examples.drop("text").columns)
        .agg(
            F.count("*").alias("examples"),
            F.count_if(is_correct()).alias("agreed"),
            F.avg("confidence").alias("avg_confidence"),
        )
    )


def retrain_and_promote(
    store: ModelStore, incoming: DataFrame, recent_hours: int = 14 * 24
) -> DataFrame:
    """Incrementally train the saved model on older stream texts, and promote it if it improves.

    The 'current' and 'retrained' models are evaluated on a holdout set: the hand-labelled texts
    from the last `recent_hours` of `incoming`. Returns one row per model.

    A promoted model is saved with the batches it was trained on, keyed by `arrived_at` and
    `file_name`. Later runs therefore skip those batches but still pick up late-loaded ones.
    """
    current = store.load()
    arrival_micros = F.unix_micros("arrived_at")
    latest_micros = incoming.agg(F.max(arrival_micros)).first()[0] or 0
    is_recent = arrival_micros >= latest_micros - recent_hours * HOUR * 1_000_000
    batch_keys = [
        name for name in ("arrived_at", "file_name") if name in incoming.columns
    ]
    train_df = filter_known_labels(current, incoming.filter(~is_recent))
    seen_batches = store.learnt(current)
    batches = train_df.select(*batch_keys)
    if seen_batches is not None:
        train_df = train_df.join(prepare_lookup(seen_batches), batch_keys, "left_anti")
        batches = batches.union(seen_batches)
    retrained = current.updated(train_df)
    baseline, candidate = compare_models(
        [current, retrained], incoming.filter(is_recent)
    ).collect()
    promoted = candidate.correct > baseline.correct
    if promoted:
        store.save(retrained, learnt=batches.distinct())
    rows = [
        ("current", current.counts.texts, baseline.texts, baseline.correct, False),
        (
            "retrained",
            retrained.counts.texts,
            candidate.texts,
            candidate.correct,
            promoted,
        ),
    ]
    return create_small_df(incoming.sparkSession, rows, _COMPARISON_SCHEMA)


def _fit(examples: DataFrame, settings: TrainingSettings) -> Model:
    """Fit a model, annotating any `TooLargeError` with the files with the most exclusive labels."""
    try:
        return fit(examples, settings.featurizer, settings.smoothing)
    except TooLargeError as error:
        for file_col in examples.drop("text", "label").columns:
            suspect_files = count_exclusive_labels(examples, file_col).take(
                _MAX_SUSPECT_FILES
            )
            error.add_note(
                f"The files with the most labels of their own: {dict(suspect_files)}"
            )
        raise
