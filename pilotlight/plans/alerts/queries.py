"""Streaming jobs and batch reports over the recorded alert topic."""

from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pilotlight.analytics import alerts as analyses
from pilotlight.models import classifiers
from pilotlight.operators.alerts import decode_quoted_alerts
from pilotlight.operators.messages import decode_notifications
from pilotlight.plans.replay import Replay
from pilotlight.schema import ALERT_FIELDS
from pilotlight.sources.recordings import alert_messages
from pilotlight.streaming import alerts as streams
from pilotlight.streaming.incidents import start_incidents

RESTART_TIME = datetime(2024, 3, 28, 12, tzinfo=timezone.utc)
LIVE_FROM = datetime(2024, 3, 30, tzinfo=timezone.utc)


def route_alerts(
    spark: SparkSession, *deliveries: DataFrame, **options
) -> list[DataFrame]:
    """Run both routes once per input batch and return the cumulative output after each run."""
    replay, results = Replay(spark), []
    output_topics = {route: replay.topic(route) for route in ("critical", "highvolume")}
    value = F.col("payload").cast("string").alias("value")
    with replay.input_topic() as source:
        job = partial(
            streams.start_alert_routing,
            spark,
            source,
            *output_topics.values(),
            **options
        )
        for records in deliveries:
            replay.feed({source: records}, job, parts=1)
            critical, high_volume = (
                topic.read(spark).select(F.lit(route).alias("route"), value)
                for route, topic in output_topics.items()
            )
            results.append(critical.unionByName(high_volume))
    return results


def alert_routing_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages published to the critical and high-volume routes."""
    return route_alerts(spark, alert_messages(spark, data_dir))[0]


def alert_routing_restart(
    spark: SparkSession, data_dir: str, stop_at: datetime = RESTART_TIME
) -> DataFrame:
    """Return the messages routed before and after a restart, labelled by ``run_no``."""
    records = alert_messages(spark, data_dir)
    is_before_stop = F.col("received_at") < stop_at
    first_run, both_runs = route_alerts(
        spark, records.where(is_before_stop), records.where(~is_before_stop)
    )
    second_run = both_runs.exceptAll(first_run).withColumn("run_no", F.lit(2))
    return first_run.select(F.lit(1).alias("run_no"), "*").unionByName(second_run)


def alert_tail_stream(
    spark: SparkSession, data_dir: str, first_start: datetime = LIVE_FROM
) -> DataFrame:
    """Return the decoded alerts ingested by a job that skips the backlog at ``first_start``."""
    records = alert_messages(spark, data_dir)
    return Replay(spark).tail_into_table(
        records, streams.start_alert_landing, first_start
    )


def alert_closed_windows_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count alerts per code for each closed 10-second window."""
    records = alert_messages(spark, data_dir)
    return Replay(spark).into_table(records, streams.start_closed_windows, parts=3)


def alert_incidents_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each code's alerts into incidents that end after 30 seconds of inactivity."""
    return Replay(spark).into_table(alert_messages(spark, data_dir), start_incidents)


def critical_throttle_stream(
    spark: SparkSession, data_dir: str, records_per_batch: int | None = None
) -> DataFrame:
    """Return critical alert notifications, throttled to one per code every five minutes."""
    replay = Replay(spark, records_per_batch)
    output_topic = replay.topic("notices")
    replay.stream(
        alert_messages(spark, data_dir), streams.start_critical_throttle, output_topic
    )
    return decode_notifications(
        output_topic.read(spark), streams.THROTTLE_NOTIFICATION_SCHEMA
    )


def alert_decode_quoted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode alerts with quote-aware parsing, so messages containing commas are not split."""
    return decode_quoted_alerts(alert_messages(spark, data_dir)).select(
        "msg_id", *ALERT_FIELDS
    )


def alert_level_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count alerts per hour, code and level."""
    return analyses.count_alerts_by_level(alert_messages(spark, data_dir))


def alert_sliding_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bursts in a sliding 10-second window, including those that tumbling windows miss."""
    return analyses.detect_sliding_bursts(alert_messages(spark, data_dir))


def alert_burst_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each code's consecutive burst windows into episodes."""
    return analyses.find_burst_episodes(alert_messages(spark, data_dir))


def alert_escalations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each critical alert to the warning immediately preceding it."""
    return analyses.find_escalations(alert_messages(spark, data_dir))


def late_alert_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find alerts that arrive too late for their window."""
    return analyses.find_late_alerts(alert_messages(spark, data_dir))


def alert_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the burst rule across several window sizes and thresholds."""
    return analyses.sweep_burst_thresholds(alert_messages(spark, data_dir))


def alert_message_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent message templates per code."""
    return analyses.get_top_templates(alert_messages(spark, data_dir))


def alert_code_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of codes with bursts in the same minutes."""
    return analyses.compute_code_cooccurrence(alert_messages(spark, data_dir))


def alert_level_classifier(
    spark: SparkSession, data_dir: str, received_from: datetime = LIVE_FROM
) -> DataFrame:
    """Predict the level of each recent alert from its code and message."""
    return classifiers.classify_alert_levels(
        alert_messages(spark, data_dir), received_from
    )
