"""Utilities for starting, resuming and awaiting streaming queries."""

import json
import threading
from collections.abc import Callable, Mapping, Sequence
from contextlib import ExitStack
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from pilotlight.session import (
    DEFAULT_SETTINGS,
    TIMESTAMP_TYPE_CONFIG_KEY,
    session_settings,
)
from pilotlight.sources.files import HadoopFileSystem
from pilotlight.sources.log import ParquetLog
from pilotlight.sources.parquet import ParquetTable
from pilotlight.sources.tables import MicroBatch, Table, create_empty_df
from pilotlight.sources.topics import Topic

STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
CHANGELOG_CHECKPOINTING_KEY = (
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
)
TRACK_ROW_COUNT_KEY = "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"

# State can outgrow the executor heap, so use RocksDB unless the session configures a provider.
ROCKSDB_STATE_STORE_CONF = {
    STATE_STORE_PROVIDER_KEY: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    CHANGELOG_CHECKPOINTING_KEY: "true",
}

POLL_INTERVAL_SECONDS = 0.2

# Start queries one at a time, so that none picks up another query's session settings.
_QUERY_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class StreamRun:
    """Checkpoint location and trigger configuration for a streaming job.

    A job restarted on the same ``checkpoint`` resumes from its saved offsets and state. With a
    trigger ``interval``, such as ``"5 seconds"``, it runs until stopped; without one it processes
    the available data and terminates. ``partitions`` overrides the session's shuffle partition
    count, which Spark neither adapts for stateful queries nor allows to change after the first start.

    Set ``large_state`` for jobs that store a key for nearly every record. Progress reports then
    omit the state row count, which costs an extra lookup per key.
    """

    checkpoint: str
    interval: str | None = None
    partitions: int | None = None
    large_state: bool = False

    def route(self, name: str) -> "StreamRun":
        """Return a run with its own checkpoint subdirectory, so its query resumes independently."""
        return replace(self, checkpoint=f"{self.checkpoint}/{name}")

    def own_table(self, name: str) -> ParquetTable:
        """Return a small table that is stored under the checkpoint and shares its lifecycle."""
        return ParquetTable(f"{self.checkpoint}/tables/{name}")

    def seeded(self, name: str, df: DataFrame) -> DataFrame:
        """Stream a snapshot of ``df``, taken at the job's first start, to initialize its state."""
        log = ParquetLog(f"{self.checkpoint}/{name}", df.schema)
        log.append(df, MicroBatch("first start", 0))
        return log.stream(df.sparkSession)

    def to_topic(self, messages: DataFrame, topic: Topic) -> StreamingQuery:
        """Publish each message to ``topic`` once it is final (append mode)."""
        return self.start(messages, topic.publish, topic)

    def fan_out(
        self, routes: Mapping[str, tuple[DataFrame, Topic]]
    ) -> list[StreamingQuery]:
        """Start one query per named route, stopping them all if any fails to start."""
        with ExitStack() as on_failure:
            queries = []
            for name, (messages, topic) in routes.items():
                queries.append(self.route(name).to_topic(messages, topic))
                on_failure.callback(queries[-1].stop)
            on_failure.pop_all()
        return queries

    def append_to(
        self, stream: DataFrame, table: Table, mode: str = "append"
    ) -> StreamingQuery:
        """Append each micro-batch's output to ``table``."""
        return self.start(stream, table.append, table, mode)

    def upsert_into(
        self, aggregates: DataFrame, table: Table, key: Sequence[str]
    ) -> StreamingQuery:
        """Upsert the aggregates updated by each micro-batch into ``table``."""
        return self.start(
            aggregates,
            lambda batch_df, batch: table.upsert(batch_df, key, batch),
            table,
            "update",
        )

    def overwrite(self, aggregates: DataFrame, table: Table) -> StreamingQuery:
        """Overwrite ``table`` with all aggregates after each micro-batch; for small results only."""
        return self.start(aggregates, table.overwrite, table, "complete")

    def start(
        self,
        stream: DataFrame,
        write_batch: Callable[[DataFrame, MicroBatch], None],
        final_sink: Table | Topic,
        mode: str = "append",
    ) -> StreamingQuery:
        """Call ``write_batch`` on each micro-batch not yet committed to ``final_sink``.

        ``final_sink`` must be the last output that ``write_batch`` writes to.
        """
        spark = stream.sparkSession

        def write_if_uncommitted(batch_df: DataFrame, batch_id: int) -> None:
            batch = MicroBatch(self._stream_id(spark), batch_id)
            if final_sink.holds(spark, batch):
                # Spark commits a batch's state only after all of its rows have been consumed.
                batch_df.write.format("noop").mode("append").save()
            else:
                write_batch(batch_df, batch)

        trigger_args = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            stream.writeStream.outputMode(mode)
            .foreachBatch(write_if_uncommitted)
            .trigger(**trigger_args)
        )
        with _QUERY_START_LOCK, session_settings(spark, self._settings(spark, mode)):
            return writer.start(checkpointLocation=self.checkpoint)

    def _settings(self, spark: SparkSession, mode: str) -> dict[str, str]:
        """Build the session settings that a query inherits at startup."""
        settings = (
            {}
            if spark.conf.get(STATE_STORE_PROVIDER_KEY, None)
            else dict(ROCKSDB_STATE_STORE_CONF)
        )
        if settings and self.large_state:
            settings[TRACK_ROW_COUNT_KEY] = "false"
            # Each restart replays the changelog key by key, so availableNow jobs use snapshots.
            settings[CHANGELOG_CHECKPOINTING_KEY] = str(bool(self.interval)).lower()
        # No-data micro-batches can only produce output in append mode, by closing windows.
        settings["spark.sql.streaming.noDataMicroBatches.enabled"] = str(
            mode == "append"
        ).lower()
        settings[TIMESTAMP_TYPE_CONFIG_KEY] = DEFAULT_SETTINGS[
            TIMESTAMP_TYPE_CONFIG_KEY
        ]
        if self.partitions:
            settings["spark.sql.shuffle.partitions"] = str(self.partitions)
        return settings

    def _stream_id(self, spark: SparkSession) -> str:
        """Return the query ID, which is stable across restarts and changes when batch IDs reset."""
        metadata = HadoopFileSystem(spark, self.checkpoint).read_text(
            f"{self.checkpoint}/metadata"
        )
        return json.loads(metadata)["id"]


class Chain:
    """A pipeline of streaming queries, each of which reads the previous query's output.

    Spark allows one update-mode aggregation per query, with no custom stateful operator after it.
    Chaining queries lets a job pre-aggregate hot keys and still keep all state in the state store.
    As a context manager, it stops the queries already started if a later one fails to start.
    """

    def __init__(self, run: StreamRun):
        self._run = run
        self._queries: list[StreamingQuery] = []

    def __enter__(self) -> "Chain":
        return self

    def __exit__(self, exc_type: type | None, *_: object) -> None:
        for query in self._queries if exc_type else ():
            query.stop()

    def relay(
        self,
        name: str,
        stream: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        mode: str = "append",
        schema: StructType | str | None = None,
    ) -> DataFrame:
        """Apply ``transform`` to each micro-batch of ``stream`` and return the output as a stream.

        The output ``schema`` is required if ``transform`` triggers Spark jobs of its own.
        """
        spark = stream.sparkSession
        run = self._run.route(name)
        schema = schema or transform(create_empty_df(spark, stream.schema)).schema
        log = ParquetLog(f"{run.checkpoint}/output", schema)
        query = run.start(
            stream,
            lambda batch_df, batch: log.append(transform(batch_df), batch),
            log,
            mode,
        )
        self._queries.append(query)
        if not run.interval:
            await_queries(query, run)
        return log.stream(spark)

    def ending_in(self, query: StreamingQuery) -> list[StreamingQuery]:
        """Return the chain's queries followed by the final ``query``."""
        return [*self._queries, query]


def apply_watermark(
    stream: DataFrame, event_time_col: str, lateness: str | None
) -> DataFrame:
    """Add a watermark delayed by ``lateness``; with None, all state and late rows are kept."""
    return stream.withWatermark(event_time_col, lateness) if lateness else stream


def await_queries(
    queries: StreamingQuery | Sequence[StreamingQuery], run: StreamRun
) -> None:
    """Block until a job terminates, stop its remaining queries, and propagate any query failure.

    A job with a trigger interval terminates as soon as any of its queries does. An availableNow
    job waits for every query to finish, unless one of them fails.
    """
    active_queries = [queries] if isinstance(queries, StreamingQuery) else list(queries)
    is_finished = any if run.interval else all
    try:
        while not is_finished(
            [query.awaitTermination(POLL_INTERVAL_SECONDS) for query in active_queries]
        ):
            pass
    finally:
        for query in active_queries:
            query.stop()
