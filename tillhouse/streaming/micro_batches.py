"""Helpers for running micro-batch handlers with idempotent appends."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillhouse.errors import JobError
from tillhouse.sources.lakehouse import Lakehouse
from tillhouse.sources.scratch import scratch_scope
from tillhouse.sources.tables import Table


@dataclass(frozen=True)
class MicroBatch:
    """The rows of one trigger. Spark may replay the last micro-batch after a restart."""

    rows: DataFrame
    stream_id: str
    number: int

    def append_once(self, table: Table, df: DataFrame, **marks) -> None:
        """Append ``df`` idempotently, committing the batch id with the data to detect replays."""
        last_marks = table.marks()
        if last_marks.get("stream_id", self.stream_id) != self.stream_id:
            raise JobError(f"{table.home} was written from another checkpoint")
        if last_marks.get("micro_batch", -1) < self.number:
            table.append(
                df, {"stream_id": self.stream_id, "micro_batch": self.number, **marks}
            )


def for_each_batch(
    stream: DataFrame, lake: Lakehouse, name: str, handler: Callable[[MicroBatch], None]
) -> DataStreamWriter:
    """Return a writer that calls ``handler`` and checkpoints in the lakehouse under ``name``."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        stream_id = lake.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        with scratch_scope(lake.spark):
            handler(MicroBatch(batch_df, stream_id, batch_id))

    writer = stream.writeStream.foreachBatch(process_batch)
    return writer.option("checkpointLocation", lake.stream_checkpoint(name))


@contextmanager
def running(writer: DataStreamWriter) -> Iterator[StreamingQuery]:
    """Run a streaming query during the block, then process all available data and stop it."""
    query = writer.start()
    try:
        yield query
        # Wait twice: a trigger that polled just before the last arrival can end the first wait.
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()


def run_until_drained(writer: DataStreamWriter) -> None:
    """Run a streaming query until all available data is processed, then stop it."""
    with running(writer):
        pass
