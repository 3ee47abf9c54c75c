"""Base classes for streaming jobs: startup, checkpoint recovery and exactly-once batch commits."""

import json
import logging
import threading
from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass, fields
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from roadpace.session import use_small_splits, streaming_defaults
from roadpace.sources.files import Location
from roadpace.sources.store import Store, create_empty_df
from roadpace.sources.tables import stream_parquet
from roadpace.sources.topic import SENSOR_TOPIC, stream_records

logger = logging.getLogger(__name__)

CATCH_UP_S = 300


@dataclass(frozen=True, kw_only=True)
class StreamJob(ABC):
    """A job that updates an output directory's tables from a stream; its fields are parameters.

    It runs one Structured Streaming query: ``read``, ``transform``, and ``process`` as the
    ``foreachBatch`` sink. Spark checkpoints each micro-batch's input range under ``progress``, and
    the batch's writes are committed together with its batch ID. After a failure, a batch is
    therefore either reprocessed or, if already committed, skipped.
    """

    output_mode: ClassVar[str] = "append"

    @abstractmethod
    def read(
        self, spark: SparkSession, source: str, batch_limit: int | None
    ) -> DataFrame:
        """Return the source as a streaming DataFrame."""

    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply the job's stateful streaming transformations, if any."""
        return stream

    @abstractmethod
    def process(self, batch: DataFrame, store: Store) -> None:
        """Apply one micro-batch of the transformed stream to the stored tables."""

    @abstractmethod
    def result(self, store: Store) -> DataFrame:
        """Read the job's current main result from the stored tables."""

    def catch_up(self, store: Store) -> None:
        """Run deferred work that is too expensive for every micro-batch. No-op by default."""

    def finish(self, store: Store) -> None:
        """Flush buffered results at the end of the input. No-op by default."""

    def run(
        self,
        spark: SparkSession,
        source: str,
        output: str,
        progress: str,
        *,
        every_s: float | None = None,
        batch_limit: int | None = None,
        end_of_input: bool = False,
        catch_up_s: float = CATCH_UP_S,
    ) -> DataFrame:
        """Process new input since the last checkpoint and return the current result.

        With ``every_s``, the job keeps running at that trigger interval. Otherwise it stops after
        processing the available input. ``batch_limit`` caps the micro-batch size, in files or Kafka
        offsets. ``end_of_input`` declares that the source will receive no more data. A long-running
        job calls ``catch_up`` every ``catch_up_s`` seconds, and every job calls it before it ends.
        """
        store = Store(spark, output)
        self._check_resumable(store, progress)
        stream = self.transform(self.read(spark, source, batch_limit))
        write_lock = threading.Lock()

        def commit_batch(batch: DataFrame, batch_id: int) -> None:
            def write_batch() -> None:
                self.process(batch, store)
                query_id = _read_query_id(spark, progress)
                store.state.update(
                    job=self._identity(), query_id=query_id, batch_id=batch_id
                )

            if not store.state or batch_id > store.state["batch_id"]:
                with write_lock:
                    store.commit(write_batch)
                logger.info(
                    "%s committed batch %d to %s", type(self).__name__, batch_id, output
                )
            else:
                # The batch is already committed, but must still run to advance Spark's state store.
                batch.write.format("noop").mode("append").save()

        # Use small splits because each task sorts all its input before writing hourly partitions.
        # Spark splits files using the session's settings at each micro-batch, not at query start.
        with use_small_splits(spark):
            query = start_query(
                stream, commit_batch, progress, every_s, self.output_mode
            )
            try:
                while not query.awaitTermination(catch_up_s):
                    if every_s:
                        with write_lock:
                            self.catch_up(store)
            finally:
                query.stop()
            if not store.state:
                # A source with no files yields no micro-batch, so commit one to create the tables.
                commit_batch(create_empty_df(spark, stream.schema), -1)
            self.catch_up(store)
            if end_of_input:
                self.finish(store)
        return self.result(store)

    def _identity(self) -> str:
        """Serialize the job name and result-affecting parameters, which must match on restart."""
        params = {
            field.name: getattr(self, field.name)
            for field in fields(self)
            if field.compare
        }
        return json.dumps([type(self).__name__, params], sort_keys=True)

    def _check_resumable(self, store: Store, progress: str) -> None:
        """Raise if starting the job would mix parameters, lose input or process it twice."""
        if not store.state:
            if Location(store.spark, progress).glob("commits/*"):
                raise ValueError(
                    f"{progress} records progress that the output does not hold"
                )
        elif store.state.get("job") != self._identity():
            raise ValueError(f"the output belongs to the job {store.state.get('job')}")
        elif store.state["query_id"] != _read_query_id(store.spark, progress):
            raise ValueError(
                f"the output was written with another progress folder than {progress}"
            )


def start_query(
    stream: DataFrame,
    sink: Callable[[DataFrame, int], None],
    progress: str,
    every_s: float | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a ``foreachBatch`` query with trigger interval ``every_s``, else ``availableNow``."""
    trigger = (
        {"processingTime": f"{every_s} seconds"} if every_s else {"availableNow": True}
    )
    writer = stream.writeStream.option("checkpointLocation", progress).trigger(
        **trigger
    )
    with streaming_defaults(stream.sparkSession):
        return writer.outputMode(output_mode).foreachBatch(sink).start()


def _read_query_id(spark: SparkSession, progress: str) -> str | None:
    location = Location(spark, progress)
    return (
        json.loads(location.read_text("metadata"))["id"]
        if location.glob("metadata")
        else None
    )


@dataclass(frozen=True, kw_only=True)
class ReadingsJob(StreamJob):
    """A job that streams typed readings from Parquet files."""

    def read(
        self, spark: SparkSession, source: str, batch_limit: int | None
    ) -> DataFrame:
        return stream_parquet(spark, source, "sensor_readings", batch_limit)


@dataclass(frozen=True, kw_only=True)
class SpeedEventsJob(StreamJob):
    """A job that streams individual speed events from Parquet files."""

    def read(
        self, spark: SparkSession, source: str, batch_limit: int | None
    ) -> DataFrame:
        return stream_parquet(spark, source, "speed_events", batch_limit)


@dataclass(frozen=True, kw_only=True)
class TopicJob(StreamJob):
    """A job that consumes one topic, starting from the earliest offsets."""

    topic: str = SENSOR_TOPIC

    def read(
        self, spark: SparkSession, source: str, batch_limit: int | None
    ) -> DataFrame:
        return stream_records(spark, source, self.topic, batch_limit)
