"""Streaming queries and reports over the recorded reading topic.

Records are replayed in chunks, and the stream is stopped and resumed between chunks. Where a query
accepts ``records_per_batch``, it limits the micro-batch size without affecting the result.
"""

from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pilotlight.analytics import feeds, outages, repairs, sketches
from pilotlight.jobs import publish
from pilotlight.models import profiles
from pilotlight.operators.messages import decode_notifications
from pilotlight.operators.windows import REPORT_COLUMNS, REPORT_KEY
from pilotlight.plans.replay import Replay, StreamJob
from pilotlight.schema import READING_FIELDS, READING_TYPE
from pilotlight.sources.recordings import (
    alert_messages,
    meter_periods,
    read_table,
    reading_messages,
)
from pilotlight.sources.tables import DataFrameSource, read_or_empty
from pilotlight.streaming import gas_days, monitoring, readings

RESTART_TIME = datetime(2024, 3, 28, 12, tzinfo=timezone.utc)

COUNTED_REPORT_COLUMNS = (*REPORT_KEY, "window_start", "record_count", "total_volume")

# Maximum number of micro-batches used to process a replayed backlog.
BACKLOG_BATCHES = 20


def replay_into_table(
    spark: SparkSession, data_dir: str, job: StreamJob, parts: int = 2
) -> DataFrame:
    """Replay the recorded reading topic through ``job`` and return its output table."""
    return Replay(spark).into_table(reading_messages(spark, data_dir), job, parts)


def sum_per_meter(report: DataFrame) -> DataFrame:
    """Sum a volume report's record counts and volumes per meter across all windows."""
    aggregations = (
        F.sum(name).alias(name) for name in ("record_count", "total_volume")
    )
    return report.groupBy("pce").agg(*aggregations)


def backlog_catchup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the whole topic as a backlog in size-limited micro-batches and return the ledger."""
    replay = Replay(spark)
    records = reading_messages(spark, data_dir)
    batch_size = max(
        monitoring.BACKLOG_RECORDS_PER_BATCH, -(-records.count() // BACKLOG_BATCHES)
    )
    ledger = replay.table("ledger")
    job = partial(monitoring.start_backlog_ledger, records_per_batch=batch_size)
    replay.stream(records, job, ledger, parts=1)
    return read_or_empty(spark, ledger, monitoring.LEDGER_SCHEMA)


def gas_day_totals_stream(
    spark: SparkSession, data_dir: str, records_per_batch: int | None = None
) -> DataFrame:
    """Aggregate each meter's volume and energy per gas day, with corrections applied."""
    records = reading_messages(spark, data_dir)
    return Replay(spark, records_per_batch).into_table(
        records, gas_days.start_gas_day_totals
    )


def volume_threshold_stream(
    spark: SparkSession, data_dir: str, records_per_batch: int | None = None
) -> DataFrame:
    """Return notifications for meters that exceed 500 cubic metres within a gas day."""
    replay = Replay(spark, records_per_batch)
    notification_topic = replay.topic("notices")
    replay.stream(
        reading_messages(spark, data_dir),
        gas_days.start_volume_threshold,
        notification_topic,
    )
    return decode_notifications(
        notification_topic.read(spark), gas_days.THRESHOLD_NOTIFICATION_SCHEMA
    )


def reading_landing_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topic and return the union of the typed landing and dead-letter tables."""
    replay = Replay(spark)
    landing_table = replay.table("landed")
    dead_letter_table = replay.table("dead_letters")
    replay.stream(
        reading_messages(spark, data_dir),
        readings.start_reading_landing,
        landing_table,
        dead_letter_table,
    )
    columns = "msg_id", "status", *READING_FIELDS
    valid_records = landing_table.read(spark).withColumn("status", F.lit("ok"))
    return valid_records.select(*columns).unionByName(
        dead_letter_table.read(spark).select(*columns)
    )


def reading_dedup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the readings on the topic."""
    return replay_into_table(spark, data_dir, readings.start_reading_dedup)


def latest_reading_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each meter's latest reading from the topic into a copy of the ``conso`` table."""
    replay = Replay(spark)
    snapshot = read_table(spark, data_dir, "conso").withColumn(
        "msg_id", F.lit(None).cast("bigint")
    )
    target = replay.copy_of(snapshot, "conso")
    replay.stream(
        reading_messages(spark, data_dir), readings.start_latest_readings, target
    )
    return target.read(spark).drop(READING_TYPE)


def unknown_meters_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find meters that send readings but are missing from the loaded table."""
    replay = Replay(spark)
    known_meters = DataFrameSource(read_table(spark, data_dir, "conso"))
    records = reading_messages(spark, data_dir)
    unknown_meters = replay.table("unknown")
    replay.stream(
        records, monitoring.start_unknown_meters, known_meters, unknown_meters
    )
    return unknown_meters.read(spark)


def silent_meters_stream(
    spark: SparkSession, data_dir: str, records_per_batch: int | None = None
) -> DataFrame:
    """Detect meter inactivity periods longer than 30 hours, whether ended or ongoing."""
    records = reading_messages(spark, data_dir)
    return Replay(spark, records_per_batch).into_table(
        records, monitoring.start_silent_meters
    )


def feed_health_stream(
    spark: SparkSession, data_dir: str, records_per_batch: int | None = None
) -> DataFrame:
    """Report per-minute counts for the reading and alert topics."""
    replay = Replay(spark, records_per_batch)
    health_table = replay.table("health")
    with replay.input_topic() as reading_topic, replay.input_topic() as alert_topic:
        records_by_topic = {
            reading_topic: reading_messages(spark, data_dir),
            alert_topic: alert_messages(spark, data_dir),
        }
        replay.feed(
            records_by_topic,
            partial(
                monitoring.start_feed_health,
                spark,
                reading_topic,
                alert_topic,
                health_table,
            ),
        )
    return health_table.read(spark)


def reading_topic_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the topic into a new one and return the retained records."""
    source = DataFrameSource(read_table(spark, data_dir, "reading_messages"))
    compacted = publish.compact_topic(spark, source, Replay(spark).topic("compacted"))
    payload = F.col("payload").cast("string")
    return compacted.select(
        "topic_partition", "msg_key", "topic_offset", payload, "replaced_records"
    )


def reading_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each day's JSON fields and types with the declared schema."""
    return feeds.detect_schema_drift(reading_messages(spark, data_dir))


def mistyped_reading_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair and return readings that have quoted numbers or day-first timestamps."""
    return repairs.repair_readings(reading_messages(spark, data_dir))


def meter_id_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match malformed meter ids on the topic to meters in the loaded table."""
    known_meters = read_table(spark, data_dir, "conso")
    return repairs.find_meter_id_repairs(
        reading_messages(spark, data_dir), known_meters
    )


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing offset ranges in the reading and alert topics."""
    table_names = {"readings": "reading_messages", "alerts": "alert_messages"}
    records_by_topic = {
        topic: read_table(spark, data_dir, name) for topic, name in table_names.items()
    }
    return feeds.find_offset_gaps(records_by_topic)


def topic_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect topic partition outages and report the meter hours missing for each."""
    return outages.topic_outages(reading_messages(spark, data_dir))


def topic_export_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the streamed volume per meter and gas day with the official reading."""
    records = reading_messages(spark, data_dir)
    periods = meter_periods(spark, data_dir)
    return feeds.reconcile_with_export(records, periods)


def approx_active_meters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct active meters per hour, day and week."""
    return sketches.estimate_active_meters(
        read_table(spark, data_dir, "reading_messages")
    )


def approx_delivery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how long readings take to reach the topic."""
    return sketches.estimate_delivery_lag(reading_messages(spark, data_dir))


def approx_heavy_meters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each hour's heavy-hitter meters by message count."""
    return sketches.find_heavy_hitters(read_table(spark, data_dir, "reading_messages"))


def load_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group meters into four clusters by hourly load profile."""
    return profiles.cluster_profiles(reading_messages(spark, data_dir))
