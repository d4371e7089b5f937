"""Base class and shared helpers for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from wattmill.session import default_settings, get_parallelism, temporary_stages
from wattmill.sources.lakehouse import Lakehouse

# Keep state on executor disks instead of the heap, and checkpoint only each batch's changes.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}
_FOREACH_BATCH_LOCK = Lock()


def for_each_batch(
    stream_df: DataFrame, batch_handler: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Register a `foreachBatch` handler under a lock, as PySpark's setup is not thread-safe."""
    with _FOREACH_BATCH_LOCK:
        return stream_df.writeStream.foreachBatch(batch_handler)


def trigger(every: str | None) -> dict[str, str | bool]:
    """Return trigger options for an interval such as `30 seconds`, or `availableNow` if unset."""
    return {"processingTime": every} if every else {"availableNow": True}


class StreamJob(ABC):
    """Base class for a checkpointed job that transforms the `inputs` columns and writes tables."""

    name: str
    inputs: tuple[str, ...]
    output_mode = "append"

    def __init__(self, lakehouse: Lakehouse):
        self.lakehouse = lakehouse
        self.checkpoint = lakehouse.folder(f"streams.{self.name}")

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Transform the stream before it is written."""
        return stream_df

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. Implementations must be idempotent."""

    def finish(self) -> None:
        """Finalize the output tables once a bounded input has been fully processed."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the output written so far."""

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the streaming query or resume it from its checkpoint.

        `every` is a trigger interval such as `30 seconds`. If omitted, the query stops after
        processing all available data.
        """
        spark = self.lakehouse.spark

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            with temporary_stages():
                self.store(batch_df, batch_id)

        writer = (
            for_each_batch(self.transform(stream_df.select(*self.inputs)), write_batch)
            .outputMode(self.output_mode)
            .option("checkpointLocation", self.checkpoint.location)
            .trigger(**trigger(every))
        )
        shuffle_conf = {"spark.sql.shuffle.partitions": str(get_parallelism(spark))}
        with default_settings(spark, shuffle_conf | STATE_DEFAULTS):
            return writer.start()
