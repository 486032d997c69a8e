"""Helpers for starting streaming queries and passing their micro-batches to sinks."""

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from talante.cluster import clone_session
from talante.sources.append_table import make_series_append_name


@dataclass(frozen=True)
class MicroBatch:
    """A single micro-batch of a streaming query.

    Attributes:
        rows: the input rows, or the updated rows for an aggregation.
        number: the zero-based batch id.
        name: an identifier that is stable across replays and unique across batches and streams.
    """

    rows: DataFrame
    number: int
    name: str


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame and its micro-batch handler.

    Attributes:
        stream: the streaming DataFrame.
        handle: called for each micro-batch. The last batch is replayed after a crash.
        mode: the output mode.
        state_partitions: the number of state stores for an aggregation. Spark defaults to one per
            shuffle partition and writes each in every micro-batch, however few keys there are.
    """

    stream: DataFrame
    handle: Callable[[MicroBatch], object]
    mode: str = "append"
    state_partitions: int | None = None

    def start(self, checkpoint: str) -> StreamingQuery:
        """Run in the background until stopped, resuming from `checkpoint`."""
        return self._writer(checkpoint).start()

    def drain(self, checkpoint: str) -> None:
        """Process all currently available input, then return."""
        self._writer(checkpoint).trigger(availableNow=True).start().awaitTermination()

    def _writer(self, checkpoint: str) -> DataStreamWriter:
        stream = self._in_own_session() if self.state_partitions else self.stream
        writer = stream.writeStream.outputMode(self.mode).foreachBatch(self._call)
        return writer.option("checkpointLocation", str(checkpoint))

    def _in_own_session(self) -> DataFrame:
        """Return the stream in a cloned session, so its low partition count affects no other job."""
        shared_session = self.stream.sparkSession
        view_name = f"stream_{uuid.uuid4().hex}"
        cloned_session = clone_session(shared_session)
        cloned_session.conf.set("spark.sql.shuffle.partitions", self.state_partitions)
        self.stream.createGlobalTempView(view_name)
        try:
            return cloned_session.table(
                f"{cloned_session.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
            )
        finally:
            shared_session.catalog.dropGlobalTempView(view_name)

    def _call(self, batch_df: DataFrame, batch_id: int) -> None:
        # The query id is stored in the checkpoint, so a new checkpoint yields new batch names.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        if not query_id:
            raise RuntimeError(
                "Spark did not say which stream this micro-batch belongs to"
            )
        self.handle(
            MicroBatch(batch_df, batch_id, make_series_append_name(query_id, batch_id))
        )
