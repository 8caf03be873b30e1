"""Tests for model accuracy on held-out days and on small series with known results."""

import json
import math
import random
from collections import defaultdict
from datetime import timezone
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql import functions as F

from pilotlight.models import anomalies, classifiers, factors, forecast, profiles
from pilotlight.plans.alerts import queries as alert_queries
from pilotlight.plans.periods import queries as period_queries
from pilotlight.plans.readings import queries as reading_queries
from pilotlight.sources.recordings import meter_periods
from tests.compare import (
    assert_same_rows,
    to_dicts,
    get_expected_table,
    to_sorted_tuples,
)
from tests.rows import (
    alert,
    at,
    make_daily_rows,
    date_at_offset,
    make_periods_df,
    make_reading_json,
    make_topic_records,
)


def assert_marginal_sums_match(fitted_rows):
    for group_col in ("num_pce", "gas_day"):
        observed = defaultdict(float)
        expected = defaultdict(float)
        for row in fitted_rows:
            observed[row[group_col]] += row["volume"]
            expected[row[group_col]] += row["expected_volume"]
        assert expected == pytest.approx(observed, rel=1e-8)


def test_factors_reproduce_meter_and_day_totals(spark, data_dir):
    fitted_rows = to_dicts(period_queries.meter_day_factors(spark, data_dir))
    readings = to_dicts(get_expected_table(data_dir, "daily_readings"))
    assert len(fitted_rows) == sum(row["volume"] > 0 for row in readings)
    assert_marginal_sums_match(fitted_rows)


def test_factors_fit_multiplicative_data_exactly_with_missing_days(spark):
    rows = (
        make_daily_rows("a", [1, 2, None, 0])
        + make_daily_rows("b", [10, None, 30])
        + make_daily_rows("c", [None, 200, 300])
    )
    fitted_df = factors.meter_day_factors(
        make_periods_df(spark, rows + make_daily_rows("apart", [7], first_day=400))
    )
    assert [row["ratio"] for row in to_dicts(fitted_df)] == pytest.approx([1] * 7)


def test_factors_converge_with_minimal_meter_overlap(spark):
    rng = random.Random(3)
    histories = (
        make_daily_rows(str(n), [rng.uniform(1, 99) for _ in "ab"], first_day=n)
        for n in range(12)
    )
    fitted_df = factors.meter_day_factors(
        make_periods_df(spark, [row for history in histories for row in history])
    )
    assert [row["ratio"] for row in to_dicts(fitted_df)] == pytest.approx([1] * 24)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_forecast_outperforms_mean_baseline(spark, data_root, scale):
    forecast_rows = to_dicts(
        period_queries.volume_forecast(spark, str(data_root / scale))
    )

    first_day = period_queries.FIRST_FORECAST_DAY
    history = defaultdict(list)
    actuals = {}
    for row in to_dicts(get_expected_table(data_root / scale, "daily_readings")):
        actuals[row["num_pce"], row["gas_day"]] = row["volume"]
        if row["gas_day"] < first_day:
            history[row["num_pce"]].append(row["volume"])
    forecast_dates = [first_day.replace(day=day) for day in range(25, 32)]
    assert_same_rows(
        [
            (row["num_pce"], row["gas_day"], row["baseline"], row["actual"])
            for row in forecast_rows
        ],
        [
            (meter, date, fmean(volumes), actuals.get((meter, date)))
            for meter, volumes in history.items()
            for date in forecast_dates
            if len(volumes) >= 28
        ],
    )

    def compute_normalized_mae(column):
        eval_rows = (
            row
            for row in forecast_rows
            if row["actual"] is not None and row["baseline"] > 0
        )
        return fmean(
            abs(row[column] - row["actual"]) / row["baseline"] for row in eval_rows
        )

    assert all(0 <= row["forecast"] < math.inf for row in forecast_rows)
    assert compute_normalized_mae("forecast") <= 0.8 * compute_normalized_mae(
        "baseline"
    )


def test_forecast_tracks_seasonality_and_level_shifts_but_ignores_spikes_and_future_data(
    spark,
):
    weekly_pattern = [10, 10, 10, 10, 10, 2, 0]
    rows = [
        *make_daily_rows(
            "office", [*weekly_pattern * 7, 10, 900, 10, 10, 10, 2, 0, 555]
        ),
        *make_daily_rows(
            "moved",
            [*weekly_pattern * 6, *(3 * volume for volume in weekly_pattern * 2)],
        ),
        *make_daily_rows("idle", [0] * 28),
        *make_daily_rows("new", [5] * 40, first_day=29),
    ]
    predictions = defaultdict(list)
    for meter, _, predicted, *_ in to_sorted_tuples(
        forecast.volume_forecast(make_periods_df(spark, rows), date_at_offset(56))
    ):
        predictions[meter].append(predicted)
    assert predictions == {
        "office": weekly_pattern,
        "moved": [3 * volume for volume in weekly_pattern],
        "idle": [0] * 7,
    }


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_clusters_explain_most_load_profile_variance(spark, data_root, scale):
    latest_volumes = {}
    readings = to_dicts(get_expected_table(data_root / scale, "topic_readings"))
    for row in sorted(readings, key=lambda row: (row["received_at"], row["msg_id"])):
        meter, volume = row["num_pce"], row["volume_brut"]
        start = row["date_debut_consommation"]
        end = row["date_fin_consommation"]
        if (
            None not in (meter, volume, start, end)
            and (end - start).total_seconds() == 3600
        ):
            latest_volumes |= {(meter, start): volume} if volume >= 0 else {}
    hourly_volumes = defaultdict(lambda: [[] for _ in range(24)])
    for (meter, start), volume in latest_volumes.items():
        hourly_volumes[meter][start.hour].append(volume)

    assignments = to_dicts(
        reading_queries.load_profile_clusters(spark, str(data_root / scale))
    )
    expected_counts = {
        m: sum(map(len, h))
        for m, h in hourly_volumes.items()
        if all(h) and any(map(any, h))
    }
    assert {
        row["num_pce"]: row["reading_count"] for row in assignments
    } == expected_counts

    load_profiles = np.array(
        [list(map(fmean, hourly_volumes[row["num_pce"]])) for row in assignments]
    )
    load_profiles /= load_profiles.sum(axis=1, keepdims=True)
    clusters = np.array([row["cluster"] for row in assignments])
    centroids = np.array(
        [load_profiles[clusters == cluster].mean(axis=0) for cluster in range(4)]
    )
    distances = np.linalg.norm(load_profiles - centroids[clusters], axis=1)
    assert [row["distance"] for row in assignments] == pytest.approx(distances)
    assert (distances**2).sum() <= 0.3 * (
        (load_profiles - load_profiles.mean(axis=0)) ** 2
    ).sum()


def test_clustering_handles_fewer_meters_than_clusters(spark):
    meters = ("whole", 24, 1), ("short", 23, 1), ("idle", 24, 0)
    payloads = [
        make_reading_json(meter, hour, volume)
        for meter, count, volume in meters
        for hour in range(count)
    ]
    messages_df = make_topic_records(
        spark, [*payloads, json.dumps({"num_pce": "whole"}), None]
    )
    assert to_sorted_tuples(profiles.cluster_profiles(messages_df)) == [
        ("whole", 24, 0, 0.0)
    ]


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_classifier_distinguishes_estimated_from_measured_readings(
    spark, data_root, scale
):
    predictions = to_sorted_tuples(
        period_queries.estimated_reading_classifier(spark, str(data_root / scale))
    )
    assert_same_rows(
        [row[:3] for row in predictions],
        [
            (
                row["num_pce"],
                row["gas_day"],
                {31: False, 32: True}.get(row["arf_qualite_releve"]),
            )
            for row in to_dicts(get_expected_table(data_root / scale, "daily_readings"))
            if row["gas_day"] >= period_queries.FIRST_CLASSIFIED_DAY
        ],
    )
    correct_by_class = (
        [row[3] is label for row in predictions if row[2] is label]
        for label in (True, False)
    )
    assert fmean(map(fmean, correct_by_class)) >= 0.85


def test_held_out_labels_do_not_leak_into_estimate_classifier(spark, recorded):
    periods_df = meter_periods(spark, recorded)
    first_day = period_queries.FIRST_CLASSIFIED_DAY
    masked_quality = F.when(
        F.col("journee_gaziere") < first_day, F.col("arf_qualite_releve")
    )
    original_predictions, masked_predictions = (
        to_sorted_tuples(
            classifiers.classify_estimates(df, first_day).drop("is_estimated")
        )
        for df in (
            periods_df,
            periods_df.withColumn("arf_qualite_releve", masked_quality),
        )
    )
    assert original_predictions == masked_predictions


@pytest.mark.parametrize("quality, verdict", [(None, False), (31, False), (32, True)])
def test_estimate_classifier_handles_single_class_or_no_training_labels(
    spark, quality, verdict
):
    periods_df = make_periods_df(
        spark, make_daily_rows("a", [1, 2, 3], arf_qualite_releve=quality)
    )
    assert [
        row[3]
        for row in to_sorted_tuples(
            classifiers.classify_estimates(periods_df, date_at_offset(2))
        )
    ] == [verdict]


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_alert_levels_are_predicted_from_message_text(spark, data_root, scale):
    predictions = to_sorted_tuples(
        alert_queries.alert_level_classifier(spark, str(data_root / scale))
    )
    levels = "CRITICAL", "HIGH", "ELEVATED"
    live_from = alert_queries.LIVE_FROM.replace(tzinfo=None)
    assert_same_rows(
        [row[:2] for row in predictions],
        [
            (row["msg_id"], row["level"] if row["level"] in levels else None)
            for row in to_dicts(get_expected_table(data_root / scale, "usable_alerts"))
            if row["message"] and row["received_at"] >= live_from
        ],
    )
    assert all(predicted in levels for _, _, predicted in predictions)
    assert (
        fmean(label == predicted for _, label, predicted in predictions if label)
        >= 0.75
    )


def test_alert_classifier_ignores_case_digits_and_held_out_labels(spark):
    train_alerts = alert(0, "critical", message="gas leak 7"), alert(
        0, "HIGH", message="battery low"
    )
    test_alerts = alert(0, "HIGH", message="GAS LEAK 12"), alert(
        0, "?", message="Battery low"
    )
    messages_df = make_topic_records(
        spark, [*train_alerts, *test_alerts, alert(0, message=" ")]
    )
    predictions_df = classifiers.classify_alert_levels(
        messages_df, at(2).replace(tzinfo=timezone.utc)
    )
    assert to_sorted_tuples(predictions_df) == [
        (2, "HIGH", "CRITICAL"),
        (3, None, "HIGH"),
    ]


def test_faulty_meters_rank_first_regardless_of_size_and_weather(spark):
    rng = random.Random(4)

    def generate_volumes(base_volume):
        weather_factors = (1.0 if day < 30 else 0.5 for day in range(63))
        return [
            base_volume * factor * rng.uniform(0.9, 1.1) for factor in weather_factors
        ]

    healthy_rows = [
        row
        for size in range(1, 60)
        for row in make_daily_rows(str(size), generate_volumes(size**2))
    ]
    bypassed_volumes = [
        volume * (1 if day < 35 else 0.6)
        for day, volume in enumerate(generate_volumes(5))
    ]
    stuck_volumes = [
        0 if 25 < day < 37 else volume
        for day, volume in enumerate(generate_volumes(900))
    ]
    faulty_rows = make_daily_rows("bypassed", bypassed_volumes) + make_daily_rows(
        "stuck", stuck_volumes
    )
    short_history_rows = make_daily_rows("brief", generate_volumes(3)[:4]) + [
        {"num_pce": "undated"}
    ]
    periods_df = make_periods_df(
        spark,
        healthy_rows
        + faulty_rows
        + short_history_rows
        + make_daily_rows("7,38150E+12", stuck_volumes),
    )
    scores = to_dicts(anomalies.compute_anomaly_scores(periods_df).orderBy("place"))

    assert [row["place"] for row in scores] == list(range(1, 64))
    assert {row["num_pce"] for row in scores if row["has_short_history"]} == {
        "brief",
        "undated",
    }
    top_anomalies = {row["num_pce"]: row["main_signal"] for row in scores[:2]}
    assert top_anomalies == {"bypassed": "level_drop", "stuck": "stalled_days"}
    assert scores[1]["score"] > 3 * scores[2]["score"]


def test_tampered_monthly_meter_ranks_first(spark):
    rng = random.Random(5)
    seasonal_factors = (1.0, 0.8, 0.5)

    def make_monthly_rows(meter, *multipliers):
        monthly_factors = (
            seasonal * multiplier
            for seasonal, multiplier in zip(seasonal_factors, multipliers)
        )
        volumes = (300 * factor * rng.uniform(0.9, 1.1) for factor in monthly_factors)
        months = enumerate(volumes)
        return [
            make_daily_rows(meter, [volume], 30 * n, nb_jours_gaziers=30)[0]
            for n, volume in months
        ]

    rows = make_monthly_rows("tampered", 1, 1, 0.4)
    for i in range(30):
        rows += make_monthly_rows(f"monthly {i}", 1, 1, 1)
        rows += make_daily_rows(
            f"daily {i}",
            [seasonal_factors[n // 30] * rng.uniform(9, 11) for n in range(90)],
        )
    scores = to_dicts(
        anomalies.compute_anomaly_scores(make_periods_df(spark, rows)).orderBy("place")
    )
    assert len(scores) == 61 and scores[0]["num_pce"] == "tampered"
