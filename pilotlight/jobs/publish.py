"""Batch jobs that backfill and compact topics."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pilotlight.operators.cleaning import blank_null_text
from pilotlight.operators.dedup import last_per_key
from pilotlight.operators.export_lines import matches_declared_header
from pilotlight.operators.messages import encode_keyed_json
from pilotlight.sources import exports
from pilotlight.sources.tables import Source, Table, write_and_count
from pilotlight.sources.topics import Topic
from pilotlight.workspace import measured_checkpoint

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class PublishResult:
    """The published message count, and the ``file_name`` and ``header`` of each header mismatch."""

    message_count: int
    odd_headers: DataFrame


def publish_readings(
    spark: SparkSession, source: str, topic: Topic, header_report: Table | None = None
) -> PublishResult:
    """Backfill ``topic`` with one keyed JSON message per line of the exports at ``source``.

    Fields are mapped by position, so a file whose header differs from the declared columns may
    have swapped fields. Such files are still published, but logged and added to ``header_report``.
    """
    headers_df = exports.read_headers(spark, source).where(
        ~matches_declared_header(F.col("header"))
    )
    mismatched_headers_df, metrics = measured_checkpoint(
        headers_df.select("file_name", "header").distinct(),
        count=F.count("*"),
        first=F.min("file_name"),
    )
    if metrics["count"]:
        log.warning(
            "%(count)d files lack the declared header, among them %(first)s", metrics
        )
    if header_report:
        header_report.append(mismatched_headers_df)

    messages_df = encode_keyed_json(blank_null_text(exports.read_typed(spark, source)))
    message_count = write_and_count(topic.publish, messages_df)
    log.info("published %d readings from %s", message_count, source)
    return PublishResult(message_count, mismatched_headers_df)


def get_latest_per_key(records_df: DataFrame) -> DataFrame:
    """Return the latest record per topic partition and key, with a ``replaced_records`` count.

    As in Kafka log compaction, a key is dropped if its latest record is a tombstone (null payload).
    """
    replaced_count = (F.count("*") - 1).alias("replaced_records")
    keyed_df = records_df.dropna(subset=["msg_key"])
    latest_df = last_per_key(
        keyed_df, ["topic_partition", "msg_key"], ["topic_offset"], replaced_count
    )
    return latest_df.dropna(subset=["payload"])


def compact_topic(spark: SparkSession, source: Source, target: Topic) -> DataFrame:
    """Publish the latest record per key from ``source`` to ``target``, and return those records."""
    latest_df, metrics = measured_checkpoint(
        get_latest_per_key(source.read(spark)), kept=F.count("*")
    )
    target.publish(latest_df)
    log.info("compacted the topic to %d records", metrics["kept"])
    return latest_df
