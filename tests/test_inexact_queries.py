"""Tests for approximate and nondeterministic queries against exact counts and error bounds."""

import json
import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import datetime, time, timedelta
from statistics import fmean

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from pilotlight.analytics import period_checks, sketches
from pilotlight.plans.catalog import all_queries
from pilotlight.sources.recordings import meter_periods
from tests.compare import (
    assert_same_rows,
    to_dicts,
    get_expected_table,
    to_sorted_tuples,
)

QUERIES = all_queries()


def load_reading_messages(data_dir):
    columns = ["received_at", "msg_key"]
    return to_sorted_tuples(
        pq.read_table(f"{data_dir}/reading_messages.parquet", columns=columns)
    )


def truncate_to_hour(timestamp):
    return timestamp.replace(minute=0, second=0, microsecond=0)


def assert_quantiles(row, values, percentiles):
    values.sort()
    for percentile in percentiles:
        estimate = row[f"p{percentile}"]
        rank_tolerance = 0.002 * len(values) + 1
        min_rank = bisect_left(values, estimate) + 1
        max_rank = bisect_right(values, estimate)
        assert min_rank <= max_rank
        assert (
            min_rank - rank_tolerance
            <= percentile / 100 * len(values)
            <= max_rank + rank_tolerance
        )


def test_active_meters(spark, data_dir):
    keys_by_period = defaultdict(list)
    for received_at, key in load_reading_messages(data_dir):
        day_start = datetime.combine(received_at, time())
        week_start = day_start - timedelta(days=day_start.weekday())
        for period in (
            ("hour", truncate_to_hour(received_at)),
            ("day", day_start),
            ("week", week_start),
        ):
            keys_by_period[period] += [key] if key else []
    expected = [
        (*period, len(keys), len(set(keys)))
        for period, keys in keys_by_period.items()
        if keys
    ]
    assert_same_rows(
        to_sorted_tuples(QUERIES["approx_active_meters"](spark, data_dir)), expected
    )


def test_active_meter_estimate_ignores_duplicates_beyond_sketch_capacity(spark):
    def get_estimates(record_count):
        key = (F.col("id") % 200_000).cast("string").alias("msg_key")
        messages_df = spark.range(record_count).select(
            key, F.timestamp_seconds(F.lit(0)).alias("received_at")
        )
        return {
            row["meter_estimate"]
            for row in to_dicts(sketches.estimate_active_meters(messages_df))
        }

    (estimate,) = get_estimates(200_000) | get_estimates(450_000)
    assert estimate == pytest.approx(200_000, rel=0.05)


def test_heavy_hitters(spark, data_dir):
    counts = Counter(
        (truncate_to_hour(ts), key)
        for ts, key in load_reading_messages(data_dir)
        if key is not None
    )
    hourly_totals = Counter(hour for hour, _ in counts.elements())
    actual = {
        row[:2]: row[2:]
        for row in to_sorted_tuples(QUERIES["approx_heavy_meters"](spark, data_dir))
    }
    assert all(
        group in actual
        for group, count in counts.items()
        if count >= 0.02 * hourly_totals[group[0]]
    )
    for group, (estimate, total) in actual.items():
        assert total == hourly_totals[group[0]] and counts[group] >= 0.01 * total
        assert abs(estimate - counts[group]) <= 0.005 * total


def test_heavy_hitters_when_key_cardinality_exceeds_sketch_capacity(spark):
    bucket = F.col("id") % 1000
    unique_key = F.col("id").cast("string")
    key = F.when(bucket < 20, "heavy").when(bucket < 29, "light").otherwise(unique_key)
    messages_df = spark.range(300_000).select(
        key.alias("msg_key"), F.timestamp_seconds(F.lit(0)).alias("received_at")
    )
    ((_, heavy_hitter, estimate, total),) = to_sorted_tuples(
        sketches.find_heavy_hitters(messages_df)
    )
    assert heavy_hitter == "heavy" and abs(estimate - 6000) <= 0.005 * total


def test_volume_quantiles(spark, data_dir):
    volumes_by_day = defaultdict(list)
    for row in to_dicts(get_expected_table(data_dir, "daily_readings")):
        volumes_by_day[row["gas_day"]].append(row["volume"])
    for row in to_dicts(QUERIES["approx_volume_quantiles"](spark, data_dir)):
        assert row["reading_count"] == len(volumes_by_day[row["gas_day"]])
        assert_quantiles(row, volumes_by_day.pop(row["gas_day"]), (10, 50, 90, 99))
    assert not volumes_by_day


def test_delivery_lag(spark, data_dir):
    lags_by_day = defaultdict(list)
    for row in to_dicts(get_expected_table(data_dir, "topic_readings")):
        if row["date_fin_consommation"]:
            lag = row["received_at"] - row["date_fin_consommation"]
            lags_by_day[row["received_at"].date()].append(lag.total_seconds())
    for row in to_dicts(QUERIES["approx_delivery_lag"](spark, data_dir)):
        lags = lags_by_day.pop(row["received_day"])
        assert (row["record_count"], row["max_lag"]) == (len(lags), max(lags))
        assert_quantiles(row, lags, (50, 95, 99))
    assert not lags_by_day


def test_audit_sample(spark, data_dir):
    strata = defaultdict(list)
    draws = defaultdict(dict)
    relative_positions = []
    for row in to_dicts(get_expected_table(data_dir, "daily_readings")):
        stratum = row["gas_day"], row["arf_qualite_releve"] == 32
        strata[stratum].append((row["row_id"], row["num_pce"]))
    sample = to_sorted_tuples(QUERIES["audit_sample"](spark, data_dir))
    for gas_day, is_estimated, draw, stratum_size, *sampled_row in sample:
        members = sorted(strata[gas_day, is_estimated])
        assert stratum_size == len(members)
        relative_positions.append(
            (members.index(tuple(sampled_row)) + 0.5) / stratum_size
        )
        draws[gas_day, is_estimated][sampled_row[0]] = draw
    for stratum, members in strata.items():
        assert sorted(draws[stratum].values()) == list(
            range(1, min(20, len(members)) + 1)
        )
    assert fmean(relative_positions) == pytest.approx(0.5, abs=0.05)

    repartitioned_df = meter_periods(spark, data_dir).repartition(5)
    assert to_sorted_tuples(period_checks.audit_sample(repartitioned_df)) == sample
    assert (
        to_sorted_tuples(period_checks.audit_sample(repartitioned_df, seed=1)) != sample
    )


def test_closed_windows_drop_only_late_alerts(spark, data_dir):
    alerts = [
        row
        for row in to_dicts(get_expected_table(data_dir, "split_alerts"))
        if row["alert_time"]
    ]
    total_counts, on_time_counts, max_event_time, close_after = (
        Counter(),
        Counter(),
        datetime.min,
        timedelta(seconds=20),
    )
    for row in sorted(alerts, key=lambda row: (row["received_at"], row["msg_id"])):
        event_time = row["alert_time"]
        window_start = event_time.replace(
            second=event_time.second // 10 * 10, microsecond=0
        )
        total_counts[window_start, row["code"]] += 1
        on_time_counts[window_start, row["code"]] += (
            max_event_time < window_start + close_after
        )
        max_event_time = max(max_event_time, event_time)

    rows = to_sorted_tuples(QUERIES["alert_closed_windows_stream"](spark, data_dir))
    actual_counts = Counter({row[:2]: row[2] for row in rows})
    closed_windows = {
        group for group in total_counts if group[0] + close_after <= max_event_time
    }
    assert len(actual_counts) == len(rows) and set(actual_counts) <= closed_windows
    assert all(
        on_time_counts[group] <= actual_counts[group] <= total_counts[group]
        for group in closed_windows
    )


def test_anomaly_ranks_are_ordered_by_finite_scores(spark, data_dir):
    ranking = to_sorted_tuples(
        QUERIES["meter_anomaly_scores"](spark, data_dir).select("place", "score")
    )
    ranks, scores = zip(*ranking)
    assert list(ranks) == list(range(1, len(ranking) + 1))
    assert list(scores) == sorted(scores, reverse=True) and all(
        map(math.isfinite, scores)
    )
