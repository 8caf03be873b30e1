"""Alert history reports, computed from the records of the alert topic."""

from collections.abc import Sequence
from math import gcd, isqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pilotlight.functions.times import (
    HOUR,
    MICROS_PER_SECOND,
    MINUTE,
    period_number,
    period_start,
    add_seconds,
    seconds_between,
)
from pilotlight.operators.alerts import decode_alerts, usable_alerts
from pilotlight.operators.running import max_before, with_running_aggregates
from pilotlight.operators.spans import sessionize_spans
from pilotlight.operators.windows import (
    BURST_THRESHOLD,
    BURST_WINDOW_SECONDS,
    filter_bursts,
)
from pilotlight.schema import ALERT_LEVELS, ARRIVAL_ORDER, CRITICAL
from pilotlight.session import get_shuffle_partitions


def count_alerts_by_level(records: DataFrame) -> DataFrame:
    """Count alerts per hour and code, with one column per level."""
    level = F.col("level")
    hour_start = period_start("alert_time", HOUR).alias("hour_start")
    per_hour = usable_alerts(records).groupBy(hour_start, "code")
    return per_hour.agg(
        *(
            F.count_if(level == name).alias(f"{name.lower()}_count")
            for name in ALERT_LEVELS
        ),
        F.count_if(~level.isin(*ALERT_LEVELS)).alias("other_count"),
        F.count("*").alias("alert_count"),
    )


def detect_sliding_bursts(
    records: DataFrame,
    window_seconds: int = BURST_WINDOW_SECONDS,
    threshold: int = BURST_THRESHOLD,
) -> DataFrame:
    """Find timestamps where a code exceeds ``threshold`` alerts in the trailing ``window_seconds``.

    Each tumbling window is processed separately, along with the preceding window, so a task never
    holds more than two windows of one code's distinct timestamps.
    """
    per_timestamp = usable_alerts(records).groupBy("code", "alert_time")
    alert_window = period_number("alert_time", window_seconds)
    timestamp_counts = per_timestamp.agg(F.count("*").alias("alerts")).select(
        "*",
        F.unix_micros("alert_time").alias("micros"),
        F.explode(F.array(alert_window, alert_window + 1)).alias("window_no"),
    )
    window_spec = Window.partitionBy("code", "window_no")
    in_window = F.col("window_no") == alert_window

    def cumulative_count(offset: int) -> Column:
        frame = window_spec.orderBy("micros").rangeBetween(
            Window.unboundedPreceding, offset
        )
        return F.zeroifnull(F.sum("alerts").over(frame))

    # Subtracting two cumulative sums takes linear time; a sliding frame would be re-summed per row.
    trailing_counts = timestamp_counts.withColumns(
        {
            "trailing_count": cumulative_count(0)
            - cumulative_count(-window_seconds * MICROS_PER_SECOND),
            "missed_by_window": F.sum(F.when(in_window, F.col("alerts"))).over(
                window_spec
            )
            <= threshold,
        }
    )
    bursts = trailing_counts.where(in_window & (F.col("trailing_count") > threshold))
    return bursts.select("code", "alert_time", "trailing_count", "missed_by_window")


def find_burst_episodes(
    records: DataFrame,
    window_seconds: int = BURST_WINDOW_SECONDS,
    threshold: int = BURST_THRESHOLD,
) -> DataFrame:
    """Merge each code's consecutive burst windows into episodes."""
    bursts = filter_bursts(
        _count_alerts_per_window(records, window_seconds), threshold
    ).withColumns(
        {
            "span_start": F.col("window_start"),
            "span_end": add_seconds("window_start", window_seconds),
        }
    )
    episodes = sessionize_spans(bursts, ["code"], gap_seconds=0).groupBy(
        "code", "run_no"
    )
    return episodes.agg(
        F.min("span_start").alias("episode_start"),
        F.max("span_end").alias("episode_end"),
        F.sum("alert_count").alias("alert_count"),
        F.sum("critical_count").alias("critical_count"),
        F.max("alert_count").alias("peak_count"),
    ).drop("run_no")


def find_escalations(records: DataFrame, within_seconds: int = 5 * MINUTE) -> DataFrame:
    """Match each critical alert to its code's latest warning in the preceding ``within_seconds``.

    A warning is any lower-severity alert. This as-of join forward-fills the latest warning per
    code, which avoids a pairwise self-join.
    """
    alerts = usable_alerts(records).where(F.col("level").isin(*ALERT_LEVELS))
    timeline = alerts.select(
        "msg_id",
        "code",
        "alert_time",
        "level",
        (F.col("level") != CRITICAL).alias("is_warning"),
    )
    warning = F.when(F.col("is_warning"), F.struct("alert_time", "msg_id", "level"))
    # Critical alerts sort first on timestamp ties, so they only match strictly earlier warnings.
    order_by = ["alert_time", "is_warning", "msg_id"]
    with_warning = with_running_aggregates(
        timeline, ["code"], order_by, warning=max_before(warning)
    )

    lead_time = seconds_between("warning.alert_time", "alert_time")
    critical = with_warning.where(~F.col("is_warning"))
    return critical.withColumn(
        "warning", F.when(lead_time <= within_seconds, F.col("warning"))
    ).select(
        "msg_id",
        "code",
        "alert_time",
        F.col("warning.msg_id").alias("warning_msg_id"),
        F.col("warning.level").alias("warning_level"),
        lead_time.alias("lead_seconds"),
    )


def find_late_alerts(
    records: DataFrame,
    window_seconds: int = BURST_WINDOW_SECONDS,
    lateness_seconds: int = 10,
) -> DataFrame:
    """Find alerts that arrive once the watermark has reached the end of their window.

    The watermark is the maximum event time seen so far minus ``lateness_seconds``.
    """
    alerts = decode_alerts(records).select(*ARRIVAL_ORDER, "alert_time").dropna()
    with_max_time = with_running_aggregates(
        alerts, [], ARRIVAL_ORDER, newest_before=max_before(F.col("alert_time"))
    )
    window_end = add_seconds(period_start("alert_time", window_seconds), window_seconds)
    late = with_max_time.where(
        F.col("newest_before") >= add_seconds(window_end, lateness_seconds)
    )
    return late.select(
        "msg_id", "alert_time", window_end.alias("window_end"), "newest_before"
    )


def sweep_burst_thresholds(
    records: DataFrame,
    window_seconds: Sequence[int] = (5, 10, 30, 60),
    thresholds: Sequence[int] = (2, 5, 10, 20),
) -> DataFrame:
    """Backtest the burst rule per code for each combination of window size and threshold.

    Alerts are pre-aggregated once, using the greatest common divisor of the window sizes.
    """
    start = F.unix_seconds("window_start")
    size = F.col("window_seconds")
    window_counts = (
        _count_alerts_per_window(records, gcd(*window_seconds))
        .withColumn("window_seconds", F.explode(F.lit(list(window_seconds))))
        .groupBy("code", size, F.floor(start / size))
        .agg(
            F.sum("alert_count").alias("alerts"),
            F.sum("critical_count").alias("critical"),
        )
    )
    is_burst = F.col("alerts") > F.col("threshold")
    with_threshold = window_counts.withColumn(
        "threshold", F.explode(F.lit(list(thresholds)))
    )
    return with_threshold.groupBy("code", size, "threshold").agg(
        F.count_if(is_burst).alias("burst_count"),
        F.sum(F.when(is_burst, F.col("alerts")).otherwise(0)).alias("alerts_in_bursts"),
        F.sum(F.when(is_burst, F.col("critical")).otherwise(0)).alias(
            "critical_in_bursts"
        ),
    )


def extract_message_template(message: Column) -> Column:
    """Lowercase a message, replace each number with ``#`` and collapse repeated spaces."""
    return F.regexp_replace(
        F.regexp_replace(F.lower(message), r"\d+", "#"), " {2,}", " "
    )


def get_top_templates(records: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` most frequent message templates for each code."""
    alerts = usable_alerts(records).where(F.col("message") != "")
    counts = alerts.groupBy(
        "code", extract_message_template(F.col("message")).alias("template")
    ).agg(
        F.count("*").alias("alert_count"),
        F.min("alert_time").alias("first_seen"),
        F.max("alert_time").alias("last_seen"),
    )
    rank_window = Window.partitionBy("code").orderBy(F.desc("alert_count"), "template")
    rank = F.row_number().over(rank_window).alias("place")
    return counts.select("code", rank, *counts.columns[1:]).where(
        F.col("place") <= top_n
    )


def compute_code_cooccurrence(records: DataFrame) -> DataFrame:
    """Find pairs of codes that burst in the same minutes, with their Jaccard similarity.

    To avoid joining individual alerts, each code is reduced to one 60-bit mask of burst minutes per
    hour. The masks are self-joined on hash buckets of the code, which spreads a skewed hour across
    tasks. The join only emits masks that share a minute, all of which contribute to the result.
    """
    minute_bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.col("minute"))
    masks = (
        filter_bursts(_count_alerts_per_window(records, BURST_WINDOW_SECONDS))
        .withColumn(
            "minute", F.pmod(period_number("window_start", MINUTE), 60).cast("int")
        )
        .groupBy("code", period_number("window_start", HOUR).alias("hour"))
        .agg(F.bit_or(minute_bit).alias("mask"))
        .withColumn(
            "minutes", F.sum(F.bit_count("mask")).over(Window.partitionBy("code"))
        )
    )
    num_buckets = isqrt(get_shuffle_partitions(records.sparkSession)) + 1

    def build_join_side(suffix: str, other_suffix: str) -> DataFrame:
        return masks.select(
            "hour",
            *(
                F.col(name).alias(f"{name}_{suffix}")
                for name in ("code", "mask", "minutes")
            ),
            F.pmod(F.xxhash64("code"), num_buckets).cast("int").alias(f"tile_{suffix}"),
            F.explode(F.sequence(F.lit(0), F.lit(num_buckets - 1))).alias(
                f"tile_{other_suffix}"
            ),
        )

    shared_mask = F.col("mask_a").bitwiseAND(F.col("mask_b"))
    shared_count = F.col("shared_minutes")
    pairs = (
        build_join_side("a", "b")
        .join(build_join_side("b", "a"), ["hour", "tile_a", "tile_b"])
        .where((F.col("code_a") < F.col("code_b")) & (shared_mask != 0))
        .groupBy("code_a", "code_b")
        .agg(
            F.sum(F.bit_count(shared_mask)).alias("shared_minutes"),
            F.max("minutes_a").alias("minutes_a"),
            F.max("minutes_b").alias("minutes_b"),
        )
    )
    return pairs.withColumn(
        "overlap",
        shared_count / (F.col("minutes_a") + F.col("minutes_b") - shared_count),
    )


def _count_alerts_per_window(records: DataFrame, window_seconds: int) -> DataFrame:
    window_start = period_start("alert_time", window_seconds).alias("window_start")
    per_window = usable_alerts(records).groupBy("code", window_start)
    return per_window.agg(
        F.count("*").alias("alert_count"),
        F.count_if(F.col("level") == CRITICAL).alias("critical_count"),
    )
