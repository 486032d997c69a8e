"""Read the Parquet tables in a data folder with explicit schemas."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from talante.cluster import collect_small, get_parallelism, is_single_wave, spread
from talante.operators.classifier import Model, fit
from talante.operators.features import Featurizer
from talante.sources import parquet_stream
from talante.sources.prediction_log import RECORD_COLUMNS, PredictionLog

SCHEMAS = {
    "corpus_files": "file_id bigint, file_name string, csv_text string",
    "documents": "doc_id bigint, text string, lang string",
    "incoming_texts": (
        "message_id bigint, file_name string, arrived_at timestamp, text string, label string"
    ),
    "labelled_texts": "example_id bigint, text string, label string",
    "scoring_requests": "request_id bigint, received_at timestamp, body string",
    "stop_words": "word string",
    "store_dump": "line_id bigint, json_line string",
    "stream_files": "file_id bigint, file_name string, arrived_at timestamp, csv_text string",
}

# Unique key columns for the text tables that have one.
_UNIQUE_KEYS = {
    "documents": ["doc_id"],
    "incoming_texts": ["message_id"],
    "labelled_texts": ["example_id"],
    "prediction_log": ["prediction_id"],
    "store_dump": ["line_id"],
}

# Capped because the stop words are embedded in the query plan as a set.
MAX_STOP_WORDS = 100_000


class TableCatalog:
    """A folder with one `<name>.parquet` file or folder per table."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self._data_dir = str(data_dir).rstrip("/")

    def path(self, name: str) -> str:
        """Return the path of a table."""
        return f"{self._data_dir}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """Read a table with its declared schema."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def texts(self, name: str) -> DataFrame:
        """Read a table for text processing, with enough partitions to use every core."""
        df = self.log() if name == "prediction_log" else self.read(name)
        return spread(df, *_UNIQUE_KEYS.get(name, []))

    @property
    def stored_log(self) -> PredictionLog:
        """The `PredictionLog` for this data folder."""
        return PredictionLog(self.spark, self.path("prediction_log"))

    def log(self) -> DataFrame:
        """Read a snapshot of the prediction log, which may be a plain table, live or missing."""
        return self.stored_log.records()

    def stream(self, name: str) -> DataFrame:
        """Read a table's files as a stream."""
        if name == "prediction_log":
            return self.stored_log.watch().select(*RECORD_COLUMNS)
        return parquet_stream.watch(self.spark, self.path(name), SCHEMAS[name])

    def text_stream(self, name: str) -> DataFrame:
        """Read a table as a stream, with enough partitions to use every core."""
        df = self.stream(name)
        if is_single_wave(self.read(name)):
            return df.repartition(
                get_parallelism(self.spark), *_UNIQUE_KEYS.get(name, [])
            )
        return df

    @cached_property
    def featurizer(self) -> Featurizer:
        """A featurizer with default settings and this folder's stop words."""
        words = collect_small(
            self.read("stop_words").dropna(), "stop words", MAX_STOP_WORDS
        )
        return Featurizer(words["word"].to_pylist())

    def train(self) -> Model:
        """Fit a model on the folder's labelled texts."""
        return fit(self.texts("labelled_texts"), self.featurizer)
