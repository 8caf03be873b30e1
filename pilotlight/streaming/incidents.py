"""Sessionize each code's alerts into incidents using Spark's state store.

A session window would drop late alerts and sort a hot key in a single task. Instead, each batch is
pre-aggregated into spans, whose count is bounded by the time range covered. State is keyed by code
and day, so a batch looks up only the days it has alerts for. Incidents near midnight (at most two
per day) are forwarded to a second stateful stage, keyed by code, which merges them across days.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from pilotlight.functions.times import DAY, MICROS_PER_SECOND, period_number
from pilotlight.operators.alerts import usable_alerts
from pilotlight.operators.dedup import last_per_key
from pilotlight.operators.spans import aggregate_event_spans
from pilotlight.schema import CRITICAL
from pilotlight.sources.tables import DELETED, MicroBatch, Table
from pilotlight.sources.topics import Topic
from pilotlight.streaming.runner import Chain, StreamRun

INCIDENT_GAP_SECONDS = 30

_INCIDENT_KEY = ["code", "first_alert"]
_METRIC_COLUMNS = ["first_alert", "last_alert", "alert_count", "critical_count"]
_CHANGE_SCHEMA = (
    "code string, first_alert long, last_alert long, alert_count long, critical_count long,"
    f" {DELETED} boolean, is_handed_on boolean"
)


def start_incidents(
    spark: SparkSession,
    source: Topic,
    incidents: Table,
    run: StreamRun,
    gap_seconds: int = INCIDENT_GAP_SECONDS,
) -> list[StreamingQuery]:
    """Maintain a table of incidents: sessions of a code's alerts with no gap over ``gap_seconds``.

    An arbitrarily late alert can extend an incident or merge two. The table is never read for state.
    """

    def write_batch(changes: DataFrame, batch: MicroBatch) -> None:
        # An incident only grows until it is merged into another, so the delete flag and the alert
        # count order its changes.
        latest_changes = last_per_key(
            changes, _INCIDENT_KEY, [DELETED, "alert_count"]
        ).drop("is_handed_on")
        timestamp_cols = {
            name: F.timestamp_micros(name) for name in ("first_alert", "last_alert")
        }
        incidents.upsert(
            latest_changes.withColumns(timestamp_cols), _INCIDENT_KEY, batch
        )

    def merge_by_key(spans: DataFrame, *key: str) -> DataFrame:
        merge_spans = _make_incident_merger(
            gap_seconds * MICROS_PER_SECOND, DAY * MICROS_PER_SECOND
        )
        return spans.groupBy(*key).applyInPandasWithState(
            merge_spans,
            _CHANGE_SCHEMA,
            "incidents binary",
            "append",
            GroupStateTimeout.NoTimeout,
        )

    alerts = usable_alerts(source.stream(spark, run)).select(
        "code", "alert_time", "level"
    )
    with Chain(run) as chain:
        spans = chain.relay(
            "spans", alerts, partial(_build_incident_spans, gap_seconds=gap_seconds)
        )
        daily_changes = chain.relay(
            "days", merge_by_key(spans, "code", "day"), lambda changes: changes
        )
        cross_day_changes = merge_by_key(daily_changes.where("is_handed_on"), "code")
        changes = cross_day_changes.unionByName(daily_changes.where("NOT is_handed_on"))
        return chain.ending_in(
            run.route("incidents").start(changes, write_batch, incidents)
        )


def _build_incident_spans(alerts: DataFrame, gap_seconds: int) -> DataFrame:
    """Pre-aggregate a batch into spans per code and day, with timestamps in microseconds."""
    critical_count = F.count_if(F.col("level") == CRITICAL).alias("critical_count")
    counts = F.count("*").alias("alert_count"), critical_count
    with_day = alerts.withColumn("day", period_number("alert_time", DAY))
    spans = aggregate_event_spans(
        with_day, ["code", "day"], "alert_time", gap_seconds, *counts
    )
    bounds = {
        "first_alert": F.unix_micros("span_start"),
        "last_alert": F.unix_micros("span_end"),
    }
    return spans.withColumns(bounds).select("code", "day", *_METRIC_COLUMNS)


def _make_incident_merger(gap_micros: int, day_micros: int) -> Callable:
    """Build a state update function that merges spans into incidents and emits the changes.

    The grouping key is either the code, or the code and day. The nested function is serialized by
    value, so executors do not need this package installed.
    """

    def merge_spans(
        key: tuple, frames: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator:
        stored = np.frombuffer(state.get[0] if state.exists else b"", "<i8").reshape(
            -1, 4
        )
        spans = np.concatenate(
            [stored, *(frame[_METRIC_COLUMNS].to_numpy(np.int64) for frame in frames)]
        )
        order = np.argsort(spans[:, 0])
        starts = spans[order, 0]
        ends = spans[order, 1]
        counts = spans[order, 2:]
        start_indices = np.flatnonzero(
            np.r_[True, starts[1:] > np.maximum.accumulate(ends)[:-1] + gap_micros]
        )
        first = starts[start_indices]
        last = np.maximum.reduceat(ends, start_indices)
        incidents = np.column_stack(
            [first, last, np.add.reduceat(counts, start_indices)]
        )
        has_changed = np.maximum.reduceat(order, start_indices) >= len(stored)

        if len(key) > 1:
            is_forwarded = (first - gap_micros < key[1] * day_micros) | (
                last + gap_micros >= (key[1] + 1) * day_micros
            )
            maybe_written = stored
        else:
            # A forwarded incident may have been written before it grew close to midnight.
            is_forwarded = np.zeros(len(first), bool)
            maybe_written = spans
        superseded = maybe_written[~np.isin(maybe_written[:, 0], first)]
        changes = np.concatenate([incidents[has_changed], superseded])
        flags = {
            DELETED: np.arange(len(changes)) >= has_changed.sum(),
            "is_handed_on": np.r_[
                is_forwarded[has_changed], np.zeros(len(superseded), bool)
            ],
        }

        # Keep only the time bounds of forwarded incidents, so their counts are not forwarded twice.
        incidents[is_forwarded, 2:] = 0
        state.update((incidents.astype("<i8").tobytes(),))
        yield pd.DataFrame(
            {"code": key[0], **dict(zip(_METRIC_COLUMNS, changes.T)), **flags}
        )

    return merge_spans
