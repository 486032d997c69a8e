"""Incremental training of a saved model from a stream of labelled texts."""

from pyspark.sql import DataFrame

from talante.cluster import spread
from talante.operators.classifier import DEFAULT_SMOOTHING, Model, count_terms
from talante.operators.features import Featurizer
from talante.sources.model_store import ModelStore
from talante.streaming.runner import MicroBatch, StreamJob


def train_incrementally(
    examples: DataFrame,
    store: ModelStore,
    featurizer: Featurizer,
    smoothing: float = DEFAULT_SMOOTHING,
) -> StreamJob:
    """Update the saved model with each micro-batch of `text` and `label`, creating it if needed.

    Only counts are accumulated, so the result is identical to a single fit on all the data,
    including the final IDF. Each saved model records its batch name, so a replay of that batch is
    skipped. The stream must be the store's only writer.
    """

    def process_batch(batch: MicroBatch) -> None:
        current_version = store.current()
        if current_version and current_version.note.get("batch") == batch.name:
            return
        counts = count_terms(spread(batch.rows), featurizer)
        if not counts.labels:
            return
        if current_version:
            previous_model = store.load()
            if previous_model.featurizer != featurizer:
                raise ValueError("the saved model was trained with other text settings")
            counts = previous_model.counts + counts
        store.save(Model(featurizer, counts, smoothing), {"batch": batch.name})

    return StreamJob(examples, process_batch)
