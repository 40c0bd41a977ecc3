"""Base class for checkpointed streaming jobs whose results can be read at any time."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from firmrisk.sources.storage import Location

_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@dataclass(frozen=True)
class StreamJob(ABC):
    """A resumable streaming job that stores its tables and checkpoint in ``folder``.

    Commits are idempotent by batch ID, so replaying a micro-batch after a restart neither loses
    nor duplicates data. No job uses a watermark, so late filings and scores are never dropped.
    """

    folder: Location

    @abstractmethod
    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Apply the job's transformations and configure its sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result over all micro-batches committed so far."""

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as ``"1 minute"``, or ``availableNow`` if omitted."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        checkpoint = self.folder / "checkpoint"
        writer = self.writer(stream).trigger(**trigger)
        with _default_to_rocksdb_state_store(stream.sparkSession):
            return writer.start(checkpointLocation=checkpoint.path)

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process the files that arrived since the last run, stop, and return the result."""
        self.start(stream).awaitTermination()
        return self.result()


@contextmanager
def _default_to_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Use the RocksDB state store for queries started in this block, unless a provider is configured."""
    if spark.conf.get(_STATE_STORE_SETTING, None) is not None:
        yield
        return
    spark.conf.set(_STATE_STORE_SETTING, _ROCKSDB)
    try:
        yield
    finally:
        spark.conf.unset(_STATE_STORE_SETTING)
