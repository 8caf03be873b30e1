"""Tests for per-meter history checks: results on irregular periods and shuffle behaviour.

All readings are synthetic.
"""

import random

import pytest
from pyspark.sql import functions as F

from pilotlight.analytics import dials, period_checks
from pilotlight.operators.joins import salted_lookup
from pilotlight.operators.periods import (
    CLOSING_INDEX,
    MODIFIED_AT,
    OPENING_INDEX,
    ROLLED_OVER,
    ROW_ID,
)
from pilotlight.plans.catalog import all_queries
from pilotlight.schema import END, METER, RAW_VOLUME, START
from pilotlight.session import session_settings
from tests.compare import (
    assert_matches_reference_sql,
    get_physical_plan,
    to_sorted_tuples,
)
from tests.odd_tables import write_table, write_tables
from tests.rows import at, make_periods_df

HISTORY_QUERIES = ["index_continuity_check", "dial_replacements"]


def make_period(meter, start_hour, end_hour):
    """Build a period between two hour offsets for a dial that advances one unit per hour."""
    indexes = {
        OPENING_INDEX: start_hour,
        CLOSING_INDEX: end_hour,
        RAW_VOLUME: end_hour - start_hour,
    }
    return {
        METER: meter,
        START: at(hours=start_hour),
        END: at(hours=end_hour),
        **indexes,
    }


def generate_contiguous_periods():
    """Generate many short meter histories with no gaps or overlaps."""
    return [
        make_period(str(meter), hour, hour + 1)
        for meter in range(300)
        for hour in range(4)
    ]


def generate_irregular_periods(hot_meter_fraction, count=4000, hot_meter_hours=200):
    """Yield periods with overlaps, gaps, negative durations, missing values and duplicates."""
    rng = random.Random(3)
    indexes = (0, 5, 10, 50_000, 99_995)
    for row_id in range(count):
        is_hot_meter = rng.random() < hot_meter_fraction
        meter, hours = (
            ("busy", hot_meter_hours) if is_hot_meter else (str(rng.randrange(300)), 8)
        )
        start_hour = rng.randrange(hours)
        row = make_period(
            meter, start_hour, start_hour + rng.choice([1, 1, 1, 2, 5, 0, -1])
        ) | {
            METER: rng.choices([meter, "", "1E+9"], [500, 1, 1])[0],
            OPENING_INDEX: rng.choice(indexes),
            CLOSING_INDEX: rng.choice(indexes),
            RAW_VOLUME: rng.choice([-5, 0, 5, 10]),
            ROLLED_OVER: rng.random() < 0.2,
            MODIFIED_AT: at(rng.randrange(2)),
        }
        row = {ROW_ID: row_id} | {
            name: value for name, value in row.items() if rng.random() > 0.05
        }
        yield from [row] * rng.choice([1, 1, 2])


@pytest.fixture
def checkpointed_plans(spark, monkeypatch):
    """Capture the physical plan of each DataFrame checkpointed during the test."""
    plans, dataframe_cls = [], type(spark.range(0))
    original_checkpoint = dataframe_cls.checkpoint

    def checkpoint_spy(df):
        plans.append(get_physical_plan(df))
        return original_checkpoint(df)

    monkeypatch.setattr(dataframe_cls, "checkpoint", checkpoint_spy)
    return plans


@pytest.mark.parametrize("name", HISTORY_QUERIES)
@pytest.mark.parametrize("busy_share", [0, 0.3, 1])
def test_irregular_histories_match_reference_sql(spark, tmp_path, name, busy_share):
    data_dir = write_tables(tmp_path, empty=True)
    write_table(tmp_path, "meter_periods", generate_irregular_periods(busy_share))
    assert_matches_reference_sql(
        all_queries()[name](spark, data_dir).toArrow(), data_dir, name
    )


@pytest.mark.parametrize("name", HISTORY_QUERIES)
@pytest.mark.parametrize("rows", [[], [{ROW_ID: 1}]], ids=["empty", "nulls"])
def test_returns_no_rows_without_valid_periods(spark, tmp_path, name, rows):
    write_table(tmp_path, "meter_periods", rows)
    assert all_queries()[name](spark, str(tmp_path)).count() == 0


@pytest.mark.parametrize("busy_count", [0, 500])
def test_closing_index_lookup_joins_only_overlaps_and_hot_meters(
    spark, monkeypatch, checkpointed_plans, busy_count
):
    join_input_counts = []

    def salted_lookup_spy(df, lookup_df, key):
        join_input_counts.append((df.count(), lookup_df.count()))
        return salted_lookup(df, lookup_df, key)

    monkeypatch.setattr(period_checks, "salted_lookup", salted_lookup_spy)
    overlapping = make_period("7", 1, 3) | {OPENING_INDEX: 2, RAW_VOLUME: 1}
    hot_meter_rows = (make_period("busy", 0, hours + 1) for hours in range(busy_count))
    result_df = period_checks.check_index_continuity(
        make_periods_df(
            spark, [overlapping, *generate_contiguous_periods(), *hot_meter_rows]
        )
    )
    assert to_sorted_tuples(result_df) == [(1, "opening", "7", 2.0, 1.0)]
    assert join_input_counts == [(2 + busy_count, 3 + busy_count)]
    assert "".join(checkpointed_plans).count(") Exchange") == (2 if busy_count else 1)


def test_short_dial_histories_are_shuffled_and_sorted_once(spark, checkpointed_plans):
    result_df = dials.compute_continuous_indexes(
        make_periods_df(spark, generate_contiguous_periods())
    )
    plans = "".join([*checkpointed_plans, get_physical_plan(result_df)])
    assert (plans.count(") Exchange"), plans.count(") Sort\n")) == (1, 1)


def test_long_dial_histories_are_buffered_by_one_window_at_a_time(
    spark, checkpointed_plans
):
    history_df = make_periods_df(
        spark, (make_period(None, hour, hour + 1) for hour in range(4096))
    ).drop(METER)
    periods_df = history_df.withColumn(
        METER, F.explode(F.lit([str(meter) for meter in range(30)]))
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        result_df = dials.compute_continuous_indexes(periods_df)
    plans = [*checkpointed_plans, get_physical_plan(result_df)]
    assert max(plan.count(") Window") for plan in plans) == 1
    assert "".join(plans).count(") Exchange") == 3


@pytest.mark.parametrize("busy_hours, is_sliced", [(20, False), (10_000, True)])
def test_hot_meter_is_sliced_only_for_long_history(
    spark, tmp_path, busy_hours, is_sliced
):
    data_dir = write_tables(tmp_path, empty=True)
    write_table(
        tmp_path, "meter_periods", generate_irregular_periods(0.7, 20_000, busy_hours)
    )
    result_df = all_queries()["dial_replacements"](spark, data_dir)
    assert ("_slice#" in get_physical_plan(result_df)) == is_sliced
    assert_matches_reference_sql(result_df.toArrow(), data_dir, "dial_replacements")
