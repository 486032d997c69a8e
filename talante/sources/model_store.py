"""Versioned model storage."""

from collections.abc import Callable
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from talante.operators.classifier import Model
from talante.operators.counts import TermCounts
from talante.operators.features import Featurizer
from talante.sources.folders import Folder, Version, VersionedFolder

_SCHEMA = (
    "letters string, stop_words array<string>, width int, word_pairs boolean, smoothing double,"
    " labels array<string>, label_texts array<double>, occurrences array<array<double>>,"
    " texts bigint, doc_freq array<bigint>"
)
_LEARNT_ROWS_PATH = "_learnt/rows"


class ModelStore:
    """A folder that stores the current model and its previous versions.

    A model is saved as one Parquet row with its featurizer settings and term counts, so a loaded
    model can score raw text and be trained incrementally without the original corpus.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path
        self._versions = VersionedFolder(spark, path)

    def current(self) -> Version | None:
        """Return the current model's version and metadata, or None if no model is saved."""
        return self._versions.latest()

    def save(
        self,
        model: Model,
        metadata: dict | None = None,
        learnt: DataFrame | None = None,
    ) -> Model:
        """Save `model` as the current version and return it with its version number.

        `learnt` is an optional table, saved with the model, that tracks its training inputs.
        """
        featurizer = model.featurizer
        counts = model.counts
        fields = {
            "letters": featurizer.letters,
            "stop_words": sorted(featurizer.stop_words),
            "width": featurizer.width,
            "word_pairs": featurizer.word_pairs,
            "smoothing": model.smoothing,
            "labels": list(counts.labels),
            "label_texts": counts.label_texts,
            "occurrences": list(counts.occurrences),
            "texts": counts.texts,
            "doc_freq": counts.doc_freq,
        }
        model_df = self._spark.createDataFrame(pa.Table.from_pylist([fields]), _SCHEMA)

        def write_model(staging: Folder) -> None:
            model_df.write.parquet(staging.path)
            if learnt is not None:
                learnt.write.parquet((staging / _LEARNT_ROWS_PATH).path)

        return replace(
            model, version=self._versions.publish(write_model, metadata).number
        )

    def learnt(self, model: Model) -> DataFrame | None:
        """Read the table that tracks a stored model's training inputs, if one was saved."""
        folder = self._versions.folder(model.version) / _LEARNT_ROWS_PATH
        return self._spark.read.parquet(folder.path) if folder.exists() else None

    def load(self) -> Model:
        """Load the current model, raising an error if it is missing or corrupt."""
        version = self.current()
        if version is None:
            raise FileNotFoundError(f"no model is saved in {self._path}")
        rows = self._spark.read.schema(_SCHEMA).parquet(version.folder.path).take(2)
        if len(rows) != 1 or None in tuple(rows[0]):
            raise ValueError(f"the model in {version.folder.path} is damaged")
        row = rows[0]
        featurizer = Featurizer(row.stop_words, row.width, row.letters, row.word_pairs)
        counts = TermCounts(
            labels=tuple(row.labels),
            label_texts=np.array(row.label_texts),
            occurrences=np.array(row.occurrences),
            texts=row.texts,
            doc_freq=np.array(row.doc_freq),
        )
        return Model(featurizer, counts, row.smoothing, version.number)

    def load_or_train(self, train_fn: Callable[[], Model]) -> tuple[Model, bool]:
        """Load the current model, or train and save one. Return `(model, was_trained)`.

        A corrupt model raises instead of being retrained, so that corruption is not hidden.
        """
        if self.current():
            return self.load(), False
        return self.save(train_fn()), True

    def superseded(self) -> list[str]:
        """Return the folders of previous model versions, for a retention job to delete."""
        return self._versions.superseded()
