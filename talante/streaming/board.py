"""A live board of the latest predictions for each sentiment."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talante.operators.listing import get_latest_per_label
from talante.sources.folders import Version, VersionedFolder
from talante.sources.prediction_log import RECORD_COLUMNS, RECORD_SCHEMA
from talante.streaming.runner import MicroBatch, StreamJob


class LatestPredictions:
    """The latest `size` predictions per label.

    An evicted row can never re-enter the board, so the latest snapshot is the only state needed.
    """

    def __init__(self, spark: SparkSession, path: str, size: int = 20):
        self._spark = spark
        self._versions = VersionedFolder(spark, path)
        self._size = size

    def read(self) -> DataFrame:
        """Return the board as of the last micro-batch, with each row's rank in `place`."""
        return self._read(self._versions.latest())

    def follow(self, predictions: DataFrame) -> StreamJob:
        """Return a job that updates the board on each micro-batch of prediction log rows."""
        return StreamJob(predictions.select(*RECORD_COLUMNS), self._update)

    def superseded(self) -> list[str]:
        """Return the folders of previous board versions, for a retention job to delete."""
        return self._versions.superseded()

    def _update(self, batch: MicroBatch) -> None:
        current = self._versions.latest()
        if current and current.note["batch"] == batch.name:
            return
        snapshot = self._read(current)
        candidates = self._contenders(batch.rows, snapshot) if current else batch.rows
        board = get_latest_per_label(
            candidates.unionByName(snapshot.drop("place")), self._size
        )
        self._versions.succeed(
            current,
            lambda staging: board.write.parquet(staging.path),
            {"batch": batch.name},
        )

    def _contenders(self, df: DataFrame, snapshot: DataFrame) -> DataFrame:
        """Drop rows already on the board or older than their label's cutoff, to reduce sorting.

        A label has a cutoff, the timestamp of its oldest row, only once it has `size` rows.
        """
        cutoffs = snapshot.filter(F.col("place") == self._size).select(
            "predicted_label", F.col("scored_at").alias("oldest")
        )
        return (
            df.join(cutoffs, "predicted_label", "left")
            .filter(F.col("oldest").isNull() | (F.col("scored_at") >= F.col("oldest")))
            .drop("oldest")
            .join(snapshot.select("prediction_id"), "prediction_id", "left_anti")
        )

    def _read(self, version: Version | None) -> DataFrame:
        paths = [version.folder.path] if version else []
        return self._spark.read.schema(f"{RECORD_SCHEMA}, place int").parquet(*paths)
