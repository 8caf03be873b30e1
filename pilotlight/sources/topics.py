"""Message topics backed by Kafka or a folder. Both return records with ``schema.RECORD_SCHEMA``."""

import secrets
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pilotlight.operators.running import sum_before, with_running_aggregates
from pilotlight.schema import ARRIVAL_ORDER, RECORD_SCHEMA, RECORD_TYPES
from pilotlight.sources.commits import read_latest_commit
from pilotlight.sources.files import HadoopFileSystem
from pilotlight.sources.log import ParquetLog, append_number
from pilotlight.sources.tables import MicroBatch, Source

START_POSITIONS = ("earliest", "latest")

# A Kafka record's msg_id is its offset shifted left by this many bits, plus its partition number.
PARTITION_BITS = 16

_PUBLICATIONS = "publications"


class Consumer(Protocol):
    """The streaming job settings that a topic depends on."""

    checkpoint: str
    interval: str | None


class Topic(Source, Protocol):
    """An append-only log of keyed messages."""

    def stream(self, spark: SparkSession, consumer: Consumer) -> DataFrame:
        """Return a streaming DataFrame of records. May store state in the consumer's checkpoint."""

    def holds(self, spark: SparkSession, batch: MicroBatch) -> bool:
        """Return whether ``batch`` is known to have been published."""

    def publish(self, messages: DataFrame, batch: MicroBatch | None = None) -> None:
        """Publish messages with a ``payload`` column and an optional ``msg_key`` column."""


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic with at-least-once delivery: a retried batch is sent again.

    ``start_at`` applies only to a stream's first run, and ``records_per_batch`` limits the size of
    each micro-batch. Offsets no longer available on the broker are skipped unless
    ``fail_on_lost_offsets`` is set. ``options`` are passed through to Spark's Kafka connector.
    """

    servers: str
    name: str
    start_at: str = "earliest"
    records_per_batch: int | None = None
    fail_on_lost_offsets: bool = False
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def __post_init__(self):
        _validate_start_position(self.start_at)

    def read_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "failOnDataLoss": str(self.fail_on_lost_offsets).lower(),
            **self.options,
        }

    def stream_options(self) -> dict[str, str]:
        offset_options = {"startingOffsets": self.start_at}
        if self.records_per_batch:
            offset_options["maxOffsetsPerTrigger"] = str(self.records_per_batch)
        return {**offset_options, **self.read_options()}

    def write_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **self.options,
        }

    def read(self, spark: SparkSession) -> DataFrame:
        return from_kafka(spark.read.load(format="kafka", **self.read_options()))

    def stream(self, spark: SparkSession, consumer: Consumer) -> DataFrame:
        return from_kafka(
            spark.readStream.load(format="kafka", **self.stream_options())
        )

    def holds(self, spark: SparkSession, batch: MicroBatch) -> bool:
        return False

    def publish(self, messages: DataFrame, batch: MicroBatch | None = None) -> None:
        to_kafka(messages).write.save(format="kafka", **self.write_options())


def from_kafka(kafka_df: DataFrame) -> DataFrame:
    """Convert Kafka source rows to the topic record schema."""
    return kafka_df.select(
        (F.shiftleft("offset", PARTITION_BITS) + F.col("partition")).alias("msg_id"),
        F.col("partition").cast("bigint").alias("topic_partition"),
        F.col("offset").alias("topic_offset"),
        F.col("timestamp").alias("received_at"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").alias("payload"),
    )


def to_kafka(messages: DataFrame) -> DataFrame:
    """Convert messages to the ``key`` and ``value`` columns that the Kafka sink expects."""
    key = F.col("msg_key") if "msg_key" in messages.columns else F.lit(None)
    return messages.select(
        key.cast("string").alias("key"), F.col("payload").alias("value")
    )


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by Parquet files, for deployments without a broker and for replays.

    Each publish is atomic and exactly-once. It writes files of at most ``records_per_file``
    records, which are streamed in arrival order. ``start_at`` applies only to a stream's first run.
    Files that go missing before they are read are skipped unless ``fail_on_lost_files`` is set.

    ``files_per_batch`` limits micro-batch size with no overhead. ``records_per_batch`` produces
    batches of exactly that size regardless of how the topic was published. It requires sorting the
    unread records into the checkpoint at startup, so it only supports jobs that process a backlog
    and then terminate.
    """

    path: str
    start_at: str = "earliest"
    files_per_batch: int | None = None
    records_per_batch: int | None = None
    records_per_file: int = 1_000_000
    fail_on_lost_files: bool = False

    def __post_init__(self):
        _validate_start_position(self.start_at)

    def read(self, spark: SparkSession) -> DataFrame:
        return self._log.read(spark)

    def stream(self, spark: SparkSession, consumer: Consumer) -> DataFrame:
        start_after = -1
        if self.start_at == "latest":
            state_path = f"{consumer.checkpoint}/skipped_publications.json"
            start_after = HadoopFileSystem(spark, state_path).remembered(
                state_path, lambda: self._log.last_number(spark)
            )
        if self.records_per_batch:
            return self._in_exact_batches(spark, consumer, start_after)
        options = (
            {"maxFilesPerTrigger": self.files_per_batch} if self.files_per_batch else {}
        )
        df = self._log.stream(
            spark, ignoreMissingFiles=not self.fail_on_lost_files, **options
        )
        return df if start_after < 0 else df.where(append_number() > start_after)

    def holds(self, spark: SparkSession, batch: MicroBatch) -> bool:
        return self._log.holds(spark, batch)

    def publish(self, messages: DataFrame, batch: MicroBatch | None = None) -> None:
        """Append messages, preserving the id, offset and arrival time of recorded ones."""
        # New messages share an arrival timestamp, and their ids increase in write order.
        new_id = F.monotonically_increasing_id() + secrets.randbits(62)
        col_exprs = {name: F.lit(None) for name in RECORD_TYPES}
        col_exprs |= {"msg_id": new_id, "received_at": F.current_timestamp()}
        col_exprs |= {
            name: F.col(name) for name in messages.columns if name in RECORD_TYPES
        }
        df = messages.select(
            *(
                col_exprs[name].cast(dtype).alias(name)
                for name, dtype in RECORD_TYPES.items()
            )
        )
        if "received_at" in messages.columns:
            df = df.orderBy(*ARRIVAL_ORDER)
        self._log.append(df, batch, maxRecordsPerFile=self.records_per_file)

    @property
    def _log(self) -> ParquetLog:
        return ParquetLog(self.path, RECORD_SCHEMA)

    def _in_exact_batches(
        self, spark: SparkSession, consumer: Consumer, start_after: int
    ) -> DataFrame:
        if consumer.interval:
            raise ValueError(
                "a job with an interval limits a folder topic by files_per_batch"
            )
        backlog = ParquetLog(f"{consumer.checkpoint}/backlog", RECORD_SCHEMA)
        last_copied_no = read_latest_commit(spark, backlog.path).batches.get(
            _PUBLICATIONS, start_after
        )
        last_commit_no = self._log.last_number(spark)
        files_per_batch = -(-self.records_per_batch // self.records_per_file)
        if last_commit_no > last_copied_no:
            df = self._log.read(spark, ignoreMissingFiles=not self.fail_on_lost_files)
            unread_df = df.where(
                append_number().between(last_copied_no + 1, last_commit_no)
            )
            indexed_df = with_running_aggregates(
                unread_df, [], ARRIVAL_ORDER, place=sum_before(F.lit(1))
            )
            file_no = F.expr(
                f"zeroifnull(place) * {files_per_batch} div {self.records_per_batch}"
            )
            partitioned_df = indexed_df.select(
                *RECORD_TYPES, file_no.alias("file_no")
            ).repartition("file_no")
            backlog_batch = MicroBatch(_PUBLICATIONS, last_commit_no)
            backlog.append(
                partitioned_df,
                backlog_batch,
                partitionBy="file_no",
                maxRecordsPerFile=0,
            )
        return backlog.stream(spark, maxFilesPerTrigger=files_per_batch)


def _validate_start_position(start_at: str) -> None:
    if start_at not in START_POSITIONS:
        raise ValueError(f"start_at must be one of {START_POSITIONS}, not {start_at!r}")
