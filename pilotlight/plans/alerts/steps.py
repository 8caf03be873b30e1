"""Individual alert routing steps and modes, each run over the full recorded alert topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pilotlight.operators import alerts, windows
from pilotlight.plans.alerts.queries import route_alerts
from pilotlight.plans.replay import Replay
from pilotlight.schema import ALERT_FIELDS, CRITICAL, HIGH
from pilotlight.sources.recordings import alert_messages, read_table
from pilotlight.sources.topics import Topic
from pilotlight.streaming.alerts import start_closed_windows
from pilotlight.streaming.runner import StreamRun


def strip_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove double quotes from each payload."""
    records = read_table(spark, data_dir, "alert_messages")
    return records.select("msg_id", alerts.payload_without_quotes().alias("payload"))


def decode_alert_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each payload into its four fields, preserving whitespace."""
    return alerts.decode_alerts(alert_messages(spark, data_dir)).select(
        "msg_id", *ALERT_FIELDS
    )


def filter_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return only critical alerts."""
    return alerts.filter_by_level(decode_alert_lines(spark, data_dir))


def format_critical_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format critical alerts as messages for subscribers."""
    return alerts.format_critical_messages(filter_severity(spark, data_dir))


def tumbling_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count alerts per code and 10-second tumbling window."""
    return windows.flatten_window(
        windows.count_alerts(decode_alert_lines(spark, data_dir))
    )


def count_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the windows in which a code has more than two alerts."""
    return windows.filter_bursts(tumbling_count(spark, data_dir))


def format_burst_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format burst windows as messages for subscribers."""
    counts = windows.count_alerts(decode_alert_lines(spark, data_dir))
    return alerts.format_burst_messages(windows.filter_bursts(counts))


def topic_stream_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream critical alerts to an output topic and return the unkeyed messages written."""
    replay = Replay(spark)
    target = replay.topic("critical")
    replay.stream(alert_messages(spark, data_dir), _start_critical_route, target)
    return target.read(spark).select("msg_key", F.col("payload").cast("string"))


def stream_watermark_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the whole topic as a single batch and return the closed windows."""
    return Replay(spark).into_table(
        alert_messages(spark, data_dir), start_closed_windows, parts=1
    )


def stream_fan_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run both routes with high-severity alerts included and human-readable timestamps."""
    records = alert_messages(spark, data_dir)
    return route_alerts(spark, records, levels=[CRITICAL, HIGH], readable_times=True)[0]


def _start_critical_route(
    spark: SparkSession, source: Topic, target: Topic, run: StreamRun
) -> StreamingQuery:
    critical = alerts.filter_by_level(alerts.decode_alerts(source.stream(spark, run)))
    return run.to_topic(alerts.format_critical_messages(critical), target)
