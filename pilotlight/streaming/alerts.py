"""Streaming jobs that consume the alert topic."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pilotlight.functions.times import MICROS_PER_SECOND, MINUTE
from pilotlight.operators import alerts as alert_ops
from pilotlight.operators import windows
from pilotlight.operators.dedup import last_per_key
from pilotlight.operators.joins import lookup_join
from pilotlight.operators.messages import encode_notifications
from pilotlight.operators.throttle import throttle
from pilotlight.schema import ALERT_FIELDS, CRITICAL
from pilotlight.sources.tables import MicroBatch, Table, read_or_empty
from pilotlight.sources.topics import Topic
from pilotlight.streaming.runner import StreamRun
from pilotlight.workspace import cached

# A window is finalized once the maximum event time is this far past the window's end.
ALERT_WATERMARK_DELAY = "10 seconds"

THROTTLE_SECONDS = 5 * MINUTE
THROTTLE_NOTIFICATION_SCHEMA = (
    "msg_id bigint, code string, received_at timestamp, suppressed_before bigint"
)


def start_alert_routing(
    spark: SparkSession,
    source: Topic,
    critical: Topic,
    high_volume: Topic,
    run: StreamRun,
    levels: Sequence[str] = (CRITICAL,),
    window: str = windows.BURST_WINDOW,
    threshold: int = windows.BURST_THRESHOLD,
    lateness: str = ALERT_WATERMARK_DELAY,
    readable_times: bool = False,
) -> list[StreamingQuery]:
    """Route severe alerts to one topic, and codes that exceed a per-window count to another.

    Each route is a separate query with its own checkpoint, so severe alerts never wait for a
    window to close and either route can be reset independently.
    """
    alerts = alert_ops.decode_alerts(source.stream(spark, run))
    severe = alert_ops.format_critical_messages(
        alert_ops.filter_by_level(alerts, levels), readable_times
    )
    counts = windows.count_alerts_with_watermark(alerts, window, lateness)
    bursts = alert_ops.format_burst_messages(
        windows.filter_bursts(counts, threshold), readable_times
    )
    return run.fan_out(
        {"critical": (severe, critical), "highvolume": (bursts, high_volume)}
    )


def start_alert_landing(
    spark: SparkSession,
    source: Topic,
    target: Table,
    run: StreamRun,
    honour_quotes: bool = False,
) -> StreamingQuery:
    """Append every record to a table as a decoded alert. ``source`` sets the starting offsets."""
    decode = (
        alert_ops.decode_quoted_alerts if honour_quotes else alert_ops.decode_alerts
    )
    alerts = decode(source.stream(spark, run))
    return run.append_to(alerts.select("msg_id", *ALERT_FIELDS), target)


def start_closed_windows(
    spark: SparkSession,
    source: Topic,
    target: Table,
    run: StreamRun,
    window: str = windows.BURST_WINDOW,
    lateness: str = ALERT_WATERMARK_DELAY,
) -> StreamingQuery:
    """Append each window's final count per code when it closes, then evict its state."""
    alerts = alert_ops.decode_alerts(source.stream(spark, run))
    counts = windows.count_alerts_with_watermark(alerts, window, lateness)
    return run.append_to(windows.flatten_window(counts).drop("window_end"), target)


def start_critical_throttle(
    spark: SparkSession,
    source: Topic,
    notices: Topic,
    run: StreamRun,
    wait_seconds: int = THROTTLE_SECONDS,
) -> StreamingQuery:
    """Throttle critical alerts to one notification per code per ``wait_seconds`` of arrival time.

    Each notification includes the number of alerts suppressed since the previous one.
    """
    state_table = run.own_table("waits")

    def write_batch(alerts: DataFrame, batch: MicroBatch) -> None:
        previous_state = read_or_empty(
            spark, state_table, "code string, notified bigint, held bigint"
        )
        events = _build_throttle_input(alerts, previous_state)
        with cached(
            throttle(events, "code", wait_seconds * MICROS_PER_SECOND)
        ) as emitted:
            notifications = emitted.dropna(subset=["event_id"]).select(
                F.col("event_id").alias("msg_id"),
                "code",
                F.timestamp_micros("instant").alias("received_at"),
                F.col("held_before").alias("suppressed_before"),
            )
            notices.publish(encode_notifications(notifications, "code"), batch)
            new_state = emitted.select("code", "instant", "held_after").toDF(
                *previous_state.columns
            )
            state_table.overwrite(
                last_per_key(new_state, ["code"], ["notified"]), batch
            )

    alerts = alert_ops.filter_by_level(
        alert_ops.usable_alerts(source.stream(spark, run))
    )
    return run.start(
        alerts.select("code", "received_at", "msg_id"), write_batch, state_table
    )


def _build_throttle_input(alerts: DataFrame, state: DataFrame) -> DataFrame:
    """Combine each code's last notification (with a null event ID) and its new alerts.

    The notification row carries the count of alerts already suppressed. Out-of-order alerts,
    delivered by another partition after a later alert was notified, are added to that count.
    """
    arrivals = alerts.groupBy(
        "code", F.unix_micros("received_at").alias("instant")
    ).agg(F.min("msg_id").alias("event_id"), F.count("*").alias("event_count"))
    last_notifications = state.select(
        "code", "notified", (F.col("held") + 1).alias("event_count")
    )
    events = lookup_join(arrivals, state.drop("held"), ["code"]).unionByName(
        last_notifications, True
    )
    clamped_events = events.withColumn("instant", F.greatest("instant", "notified"))
    unsent_id = F.when(
        ~F.col("instant").eqNullSafe(F.col("notified")), F.col("event_id")
    )
    return clamped_events.groupBy("code", "instant").agg(
        F.min(unsent_id).alias("event_id"), F.sum("event_count").alias("event_count")
    )
