"""Streaming jobs that monitor meters and feed health."""

from collections.abc import Callable, Iterator
from dataclasses import replace

import pandas as pd
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from pilotlight.functions.constants import array_literal
from pilotlight.functions.delimited import null_if_empty
from pilotlight.functions.times import HOUR, MICROS_PER_SECOND
from pilotlight.operators.alerts import decode_alerts, normalize_level
from pilotlight.operators.messages import decode_readings, with_string_meter_id
from pilotlight.operators.spans import aggregate_event_spans
from pilotlight.operators.windows import combined_volume
from pilotlight.schema import CONVERTED_VOLUME, CRITICAL, METER, RAW_VOLUME
from pilotlight.sources.tables import DELETED, MicroBatch, Source, Table, read_or_empty
from pilotlight.sources.topics import Topic
from pilotlight.streaming.runner import Chain, StreamRun, apply_watermark
from pilotlight.workspace import computed

SILENCE_SECONDS = 30 * HOUR

BACKLOG_RECORDS_PER_BATCH = 200
LEDGER_SCHEMA = (
    "batch_no bigint, topic_partition bigint, record_count bigint, first_offset bigint,"
    " last_offset bigint, total_volume double, records_left bigint"
)

_SILENCE_SCHEMA = (
    f"msg_key string, silent_since long, resumed_at long, {DELETED} boolean"
)
_LAST_SEEN_STATE_SCHEMA = "last_seen long, is_reported boolean"


def start_unknown_meters(
    spark: SparkSession, source: Topic, known: Source, unknown: Table, run: StreamRun
) -> StreamingQuery:
    """Maintain statistics for meters that send readings but are missing from the ``known`` table."""

    def write_batch(meter_stats: DataFrame, batch: MicroBatch) -> None:
        # Aggregating before the join leaves one row to look up per meter, regardless of its traffic.
        with computed(meter_stats):
            unknown.upsert(
                meter_stats.join(known.read(spark), METER, "left_anti"), [METER], batch
            )

    readings = decode_readings(source.stream(spark, run), [METER, RAW_VOLUME])
    per_meter = readings.where(F.col(METER) != "").groupBy(METER)
    meter_stats = per_meter.agg(
        F.count("*").alias("record_count"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
        F.sum(RAW_VOLUME).alias("total_volume"),
    )
    return run.start(meter_stats, write_batch, unknown, mode="update")


def start_silent_meters(
    spark: SparkSession,
    source: Topic,
    silences: Table,
    run: StreamRun,
    limit_seconds: int = SILENCE_SECONDS,
) -> list[StreamingQuery]:
    """Maintain a table of silences: gaps over ``limit_seconds`` in a message key's activity.

    Time is measured by the topic's latest record. A silence is inserted as soon as it exceeds the
    limit, and ``resumed_at`` is set when the key sends again. It is deleted if a lagging partition
    later shows that the key had sent within the limit.

    Each batch is pre-aggregated to one span per key and ``limit_seconds`` interval, regardless of
    traffic. Only those spans reach the stateful operator, which detects silences with an event-time
    timeout based on each key's last activity.
    """

    def to_spans(records: DataFrame) -> DataFrame:
        keyed = records.withColumn("msg_key", null_if_empty(F.col("msg_key")))
        return aggregate_event_spans(keyed, ["msg_key"], "received_at", limit_seconds)

    def write_batch(changes: DataFrame, batch: MicroBatch) -> None:
        timestamp_cols = {
            name: F.timestamp_micros(name) for name in ("silent_since", "resumed_at")
        }
        silences.upsert(
            changes.withColumns(timestamp_cols), ["msg_key", "silent_since"], batch
        )

    records = source.stream(spark, run).select("msg_key", "received_at")
    track_silences = _make_silence_tracker(limit_seconds * MICROS_PER_SECOND)
    with Chain(run) as chain:
        per_key = _with_global_watermark(
            chain.relay("spans", records, to_spans)
        ).groupBy("msg_key")
        changes = per_key.applyInPandasWithState(
            track_silences,
            _SILENCE_SCHEMA,
            _LAST_SEEN_STATE_SCHEMA,
            "append",
            GroupStateTimeout.EventTimeTimeout,
        )
        return chain.ending_in(
            run.route("silences").start(changes, write_batch, silences)
        )


def start_backlog_ledger(
    spark: SparkSession,
    source: Topic,
    ledger: Table,
    run: StreamRun,
    records_per_batch: int = BACKLOG_RECORDS_PER_BATCH,
) -> StreamingQuery:
    """Process a topic's backlog in size-limited batches, recording progress per batch and partition.

    ``records_left`` counts down from the partition's record count at startup, minus the records
    already in the ledger.
    """
    existing_entries = read_or_empty(spark, ledger, LEDGER_SCHEMA)
    counts = source.read(spark).select("topic_partition", F.lit(1).alias("records"))
    backlog = counts.union(
        existing_entries.select("topic_partition", -F.col("record_count"))
    )
    remaining = dict(
        backlog.groupBy("topic_partition").sum("records").dropna().collect()
    )

    def write_batch(readings: DataFrame, batch: MicroBatch) -> None:
        entries = [
            {"key": partition, "value": count} for partition, count in remaining.items()
        ]
        remaining_before = F.map_from_entries(
            array_literal(entries, "array<struct<key bigint, value bigint>>")
        )
        remaining_after = F.try_element_at(
            remaining_before, F.col("topic_partition")
        ) - F.count("*")
        partition_stats = readings.groupBy("topic_partition").agg(
            F.count("*").alias("record_count"),
            F.min("topic_offset").alias("first_offset"),
            F.max("topic_offset").alias("last_offset"),
            F.sum(combined_volume()).alias("total_volume"),
            F.greatest(remaining_after, F.lit(0)).alias("records_left"),
        )
        observation = Observation()
        remaining_pairs = F.collect_list(F.struct("topic_partition", "records_left"))
        ledger_rows = partition_stats.select(
            F.lit(batch.number + 1).cast("bigint").alias("batch_no"), "*"
        )
        ledger.append(
            ledger_rows.observe(observation, remaining_pairs.alias("left")), batch
        )
        remaining.update(
            pair for pair in observation.get["left"] if pair[0] is not None
        )

    readings = decode_readings(
        replace(source, records_per_batch=records_per_batch).stream(spark, run),
        [RAW_VOLUME, CONVERTED_VOLUME],
    )
    return run.start(readings, write_batch, ledger)


def start_feed_health(
    spark: SparkSession,
    readings: Topic,
    alerts: Topic,
    health: Table,
    run: StreamRun,
    lateness: str | None = None,
) -> StreamingQuery:
    """Maintain reading and alert counts per minute of arrival time.

    Using a union instead of a stream-stream join keeps only one state row per minute.
    """
    reading_records = with_string_meter_id(
        readings.stream(spark, run.route("readings"))
    )
    alert_records = decode_alerts(alerts.stream(spark, run.route("alerts")))
    is_unusable = null_if_empty(F.col(METER)).isNull().alias("is_unusable")
    is_critical = normalize_level().eqNullSafe(CRITICAL).alias("is_critical")
    reading_flags, alert_flags = (
        apply_watermark(records.select("received_at", flag), "received_at", lateness)
        for records, flag in (
            (reading_records, is_unusable),
            (alert_records, is_critical),
        )
    )
    per_minute = reading_flags.unionByName(alert_flags, True).groupBy(
        F.window("received_at", "1 minute")
    )
    counts = per_minute.agg(
        F.count("is_unusable").alias("reading_count"),
        F.count_if("is_unusable").alias("unusable_count"),
        F.count("is_critical").alias("alert_count"),
        F.count_if("is_critical").alias("critical_count"),
    )
    rows = counts.select(
        F.col("window.start").alias("minute_start"), *counts.columns[1:]
    )
    return run.upsert_into(rows, health, ["minute_start"])


def _with_global_watermark(spans: DataFrame) -> DataFrame:
    """Return the keyed spans in microseconds, watermarked by the latest span across all keys.

    A copy of each span advances the watermark, while the original has a null event time so it is
    never dropped as late. Watermarks have millisecond precision, so event time is scaled by 1000
    to preserve microseconds.
    """
    scaled_time = F.timestamp_micros(
        F.try_multiply(F.unix_micros("span_end"), F.lit(1000))
    )
    exploded = spans.withColumn("tick", F.explode(F.array(F.lit(None), scaled_time)))
    keyed_spans = exploded.withWatermark("tick", "0 seconds").where(
        F.when(F.col("tick").isNull(), F.col("msg_key")).isNotNull()
    )
    bounds = (F.unix_micros(name).alias(name) for name in ("span_start", "span_end"))
    return keyed_spans.select("msg_key", "tick", *bounds)


def _make_silence_tracker(limit_micros: int) -> Callable:
    """Build a state update function that tracks a key's last activity and emits silence changes.

    The nested function is serialized by value, so executors do not need this package installed.
    """

    def track_silences(
        key: tuple, frames: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator:
        spans = sorted(
            span for frame in frames for span in zip(frame.span_start, frame.span_end)
        )
        last_seen, is_reported = state.get if state.exists else (spans[0][0], False)
        changes = []
        for start, end in spans:
            if end > last_seen:
                is_within_limit = start <= last_seen + limit_micros
                if is_reported or not is_within_limit:
                    changes.append((*key, last_seen, start, is_within_limit))
                last_seen, is_reported = end, False

        deadline = max(last_seen + limit_micros, 1)
        is_silent = state.getCurrentWatermarkMs() > deadline
        if is_silent and not is_reported:
            changes.append((*key, last_seen, None, False))
        state.update((last_seen, is_silent))
        if not is_silent:
            state.setTimeoutTimestamp(deadline)
        if changes:
            columns = ["msg_key", "silent_since", "resumed_at", DELETED]
            yield pd.DataFrame(changes, columns=columns, dtype=object)

    return track_silences
