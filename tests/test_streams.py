"""Tests for streaming jobs with late data, restarts, replayed batches and failures.

The malformed payloads are synthetic and the crashes are simulated.
"""

import time
from dataclasses import replace
from functools import partial
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from pilotlight.operators.messages import decode_notifications
from pilotlight.plans.catalog import all_queries
from pilotlight.session import session_settings
from pilotlight.sources.files import HadoopFileSystem
from pilotlight.sources.log import ParquetLog
from pilotlight.sources.recordings import read_table
from pilotlight.sources.tables import DataFrameSource
from pilotlight.streaming import alerts, gas_days, incidents, monitoring, readings
from pilotlight.streaming.runner import StreamRun, await_queries
from tests.compare import (
    assert_matches_reference_sql,
    get_physical_plan,
    to_sorted_tuples,
)
from tests.odd_tables import write_tables
from tests.rows import (
    alert,
    at,
    date_at_offset,
    frame,
    make_reading_json,
    make_topic_records,
)


@pytest.fixture(autouse=True)
def few_state_stores(spark):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


class StreamingJobHarness:
    """Run a streaming job on an input topic, resuming from its checkpoint for each delivery."""

    def __init__(self, replay, job, *job_args, topic_options=None, **options):
        self.replay = replay
        self.sent = 0
        self.queries = None
        self.topic = replay.topic("input", **(topic_options or {}))
        self.job = partial(job, replay.spark, self.topic, *job_args, **options)

    def start(self, run):
        self.queries = self.job(run)
        return self.queries

    def publish(self, *payloads, **metadata):
        self.topic.publish(
            make_topic_records(
                self.replay.spark, payloads, self.sent, **metadata
            ).coalesce(1)
        )
        self.sent += len(payloads)

    def deliver(self, *payloads, **metadata):
        self.publish(*payloads, **metadata)
        self.replay.catch_up(self.start)

    def deliver_despite_crashes(self, *payloads, **metadata):
        """Publish and process the payloads, crashing and restarting the job after each write."""
        self.publish(*payloads, **metadata)
        original_move = HadoopFileSystem.move
        crash_count = 0

        def commit_and_crash(fs, source, target):
            original_move(fs, source, target)
            raise RuntimeError("power cut")

        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(HadoopFileSystem, "move", commit_and_crash)
            while True:
                try:
                    self.replay.catch_up(self.start)
                    break
                except (StreamingQueryException, RuntimeError) as error:
                    crash_count += 1
                    assert "power cut" in str(error) and crash_count < 5
        assert crash_count

    def state_rows(self):
        return self.queries.lastProgress["stateOperators"][0]["numRowsTotal"]


def read_payloads(spark, topic):
    return [
        payload
        for (payload,) in to_sorted_tuples(
            topic.read(spark).select(F.col("payload").cast("string"))
        )
    ]


def test_correction_replaces_period_regardless_of_lateness(spark, replay):
    totals = replay.table("totals")
    harness = StreamingJobHarness(replay, gas_days.start_gas_day_totals, totals)
    harness.deliver(
        make_reading_json("a", 0, 1),
        make_reading_json("a", 23, 2),
        make_reading_json("a", 24, 4),
        make_reading_json("b", 0, 8),
    )
    correction = make_reading_json("a", 0, None, energy=7)
    stale_reading = make_reading_json("a", 24, 99)
    harness.deliver_despite_crashes(
        correction, stale_reading, received=[at(days=30), at(-1)]
    )
    assert to_sorted_tuples(totals.read(spark)) == [
        ("a", date_at_offset(0), 2, 2.0, 7.0),
        ("a", date_at_offset(1), 1, 4.0, None),
        ("b", date_at_offset(0), 1, 8.0, None),
    ]


def test_gas_day_totals_handle_sentinel_dates(spark, replay):
    totals = replay.table("totals")
    base_reading = make_reading_json("a")
    harness = StreamingJobHarness(replay, gas_days.start_gas_day_totals, totals)
    sentinel_dates = "0001-01-01T00:00:00Z", "9999-12-31T23:59:59-12:00"
    for _ in range(2):
        harness.deliver(
            *(
                base_reading.replace("2024-01-01T06:00:00Z", start)
                for start in sentinel_dates
            )
        )
    assert (
        to_sorted_tuples(totals.read(spark).select("period_count", "total_volume"))
        == [(1, 1.0)] * 2
    )


def test_threshold_notifies_once_and_ignores_resent_readings(spark, replay):
    notifications = replay.topic("notices")
    harness = StreamingJobHarness(
        replay, gas_days.start_volume_threshold, notifications
    )
    harness.deliver(
        make_reading_json("a", 0, 499.995),
        make_reading_json("b", 0, 501),
        make_reading_json("b", 1, -400),
    )
    harness.deliver_despite_crashes(
        make_reading_json("a", 0, 900),
        make_reading_json("a", 1, 0.005),
        make_reading_json("b", 2, 900),
    )
    assert to_sorted_tuples(
        decode_notifications(
            notifications.read(spark), gas_days.THRESHOLD_NOTIFICATION_SCHEMA
        )
    ) == [
        ("a", date_at_offset(0), 4, at(4), 500.01),
        ("b", date_at_offset(0), 1, at(1), 501.0),
    ]


def test_threshold_keeps_one_state_row_per_meter_day(spark, replay):
    notifications = replay.topic("notices")
    harness = StreamingJobHarness(
        replay, gas_days.start_volume_threshold, notifications
    )
    harness.deliver(
        *(make_reading_json(meter, hour, 30) for meter in "ab" for hour in range(24))
    )
    assert harness.queries[-1].lastProgress["stateOperators"][0]["numRowsTotal"] == 2
    assert not list(
        Path(urlparse(replay.folder).path).glob("progress/sums/**/*.changelog")
    )
    assert to_sorted_tuples(
        decode_notifications(
            notifications.read(spark), gas_days.THRESHOLD_NOTIFICATION_SCHEMA
        )
    ) == [
        ("a", date_at_offset(0), 16, at(16), 510.0),
        ("b", date_at_offset(0), 40, at(40), 510.0),
    ]


def test_threshold_handles_non_monotonic_running_totals(spark, replay):
    notifications = replay.topic("notices")
    harness = StreamingJobHarness(
        replay, gas_days.start_volume_threshold, notifications
    )
    volumes = {
        "a": (-200, 600, 101, -300),
        "b": (501, -501, 600, 0),
        "c": (500, -1, -300, 301),
    }
    for hours in ((0, 1), (2, 3)):
        harness.deliver(
            *(
                make_reading_json(meter, hour, volumes[meter][hour])
                for meter in volumes
                for hour in hours
            )
        )
    assert to_sorted_tuples(
        decode_notifications(
            notifications.read(spark), gas_days.THRESHOLD_NOTIFICATION_SCHEMA
        )
    ) == [
        ("a", date_at_offset(0), 6, at(6), 501.0),
        ("b", date_at_offset(0), 2, at(2), 501.0),
    ]


def test_threshold_reads_each_record_and_summary_once(spark, replay):
    harness = StreamingJobHarness(
        replay, gas_days.start_volume_threshold, replay.topic("notices")
    )
    harness.deliver(
        *(make_reading_json(meter, hour, 30) for meter in "ab" for hour in range(24))
    )
    assert [query.lastProgress["numInputRows"] for query in harness.queries] == [
        48,
        48 + 2,
    ]


def test_threshold_computes_totals_and_peaks_in_one_aggregation(
    spark, replay, monkeypatch
):
    plans, original_append = [], ParquetLog.append

    def capture_plan_and_append(log, df, *args, **options):
        plans.append(get_physical_plan(df))
        original_append(log, df, *args, **options)

    monkeypatch.setattr(ParquetLog, "append", capture_plan_and_append)
    harness = StreamingJobHarness(
        replay, gas_days.start_volume_threshold, replay.topic("notices")
    )
    harness.deliver(
        make_reading_json("a", 0, 600),
        make_reading_json("a", 1, -200),
        make_reading_json("b", 0, 1),
    )
    (summary_plan,) = (plan for plan in plans if "summary#" in plan)
    assert "Join" not in summary_plan and summary_plan.count(") HashAggregate") == 2


def test_threshold_skips_incomplete_readings_and_duplicate_records(spark, replay):
    notifications = replay.topic("notices")
    harness = StreamingJobHarness(
        replay, gas_days.start_volume_threshold, notifications
    )
    harness.deliver(
        None, "", make_reading_json(None, 0, 900), make_reading_json("a", 0, None)
    )
    valid_readings = (
        make_reading_json("a", 0, 300),
        make_reading_json("", 0, 501),
        make_reading_json("", 1, -501),
        make_reading_json("b", 0, -1),
    )
    harness.topic.publish(make_topic_records(spark, valid_readings, harness.sent))
    harness.deliver(*valid_readings)
    harness.deliver(
        make_reading_json("a", 1, 201),
        make_reading_json("", 2, 600),
        make_reading_json("b", 1, 501),
    )
    assert to_sorted_tuples(
        decode_notifications(
            notifications.read(spark), gas_days.THRESHOLD_NOTIFICATION_SCHEMA
        )
    ) == [
        ("", date_at_offset(0), 5, at(5), 501.0),
        ("a", date_at_offset(0), 8, at(8), 501.0),
    ]


def test_routing_retains_open_windows_and_emits_no_duplicates(spark, replay):
    critical = replay.topic("critical")
    high_volume = replay.topic("high_volume")
    harness = StreamingJobHarness(
        replay, alerts.start_alert_routing, critical, high_volume
    )
    harness.deliver(alert(1), alert(2), alert(3, "CRITICAL"), alert(20), alert(21))
    assert read_payloads(spark, high_volume) == ["1704088800000000, 100,3"]
    harness.deliver_despite_crashes(alert(4, "critical"), alert(29), *[alert(40)] * 3)
    assert read_payloads(spark, high_volume) == [
        "1704088800000000, 100,3",
        "1704088820000000, 100,3",
    ]
    assert [line[:10] for line in read_payloads(spark, critical)] == [
        "1704088803",
        "1704088804",
    ]


def test_counts_pre_epoch_alerts_in_first_batch(spark, replay):
    high_volume = replay.topic("high_volume")
    harness = StreamingJobHarness(
        replay, alerts.start_alert_routing, replay.topic("critical"), high_volume
    )
    harness.deliver(*["1969-12-31 23:59:51,HIGH,7"] * 3, alert(0))
    assert read_payloads(spark, high_volume) == ["-10000000,7,3"]


def test_routing_job_stops_when_either_query_terminates(replay):
    harness = StreamingJobHarness(
        replay, alerts.start_alert_routing, replay.topic("one"), replay.topic("other")
    )
    run = StreamRun(f"{replay.folder}/progress", interval="1 second")
    critical_query, high_volume_query = harness.start(run)
    high_volume_query.stop()
    await_queries([critical_query, high_volume_query], run)
    assert not critical_query.isActive


def test_fan_out_stops_all_queries_if_one_fails_to_start(spark, replay):
    run = StreamRun(f"{replay.folder}/progress", "1 second")
    topic = replay.topic("output")
    stream_df = replay.topic("input").stream(spark, run)
    with pytest.raises(Exception, match="append"):
        run.fan_out(
            {
                "good": (stream_df, topic),
                "bad": (stream_df.groupBy("payload").count(), topic),
            }
        )
    assert spark.streams.active == []


def test_closed_window_is_written_once_and_evicted_from_state(spark, replay):
    table = replay.table("windows")
    harness = StreamingJobHarness(replay, alerts.start_closed_windows, table)
    harness.deliver(alert(1), alert(19.999))
    assert to_sorted_tuples(table.read(spark)) == []
    harness.deliver(alert(9), alert(20))
    harness.deliver(alert(5), alert(21))
    assert to_sorted_tuples(table.read(spark)) == [(at(0), " 100", 2)]
    assert harness.state_rows() == 2


@pytest.mark.parametrize("backlog", [0, 2])
def test_start_at_latest_skips_backlog_on_first_run_only(spark, replay, backlog):
    table = replay.table("alerts")
    harness = StreamingJobHarness(
        replay, alerts.start_alert_landing, table, topic_options={"start_at": "latest"}
    )
    harness.deliver(*[alert(9)] * backlog, received=[at()] * backlog)
    harness.deliver(alert(0), received=[at(days=-1)])
    harness.deliver_despite_crashes(None)
    assert to_sorted_tuples(table.read(spark).select("msg_id")) == [
        (backlog,),
        (backlog + 1,),
    ]


def test_restart_tolerates_source_data_loss(spark, replay, monkeypatch):
    table = replay.table("alerts")
    harness = StreamingJobHarness(replay, alerts.start_alert_landing, table)
    harness.publish(alert(0))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.delattr(HadoopFileSystem, "move")
        replay.catch_up(harness.start)
    (unprocessed_file,) = harness.topic.read(spark).inputFiles()
    Path(urlparse(unprocessed_file).path).unlink()
    harness.deliver(alert(1))
    assert to_sorted_tuples(table.read(spark).select("msg_id")) == [(1,)]


def test_late_alerts_merge_and_extend_incidents(spark, replay):
    table = replay.table("incidents")
    harness = StreamingJobHarness(replay, incidents.start_incidents, table)
    harness.deliver(
        alert(0), alert(60, "CRITICAL"), alert(500), alert(900), alert(30, code="2")
    )
    harness.deliver_despite_crashes(alert(30), alert(60), alert(870))
    assert to_sorted_tuples(table.read(spark)) == [
        ("100", at(0), at(60), 4, 1),
        ("100", at(500), at(500), 1, 0),
        ("100", at(870), at(900), 2, 0),
        ("2", at(30), at(30), 1, 0),
    ]


def test_throttle_persists_cooldown_and_counts_late_alerts(spark, replay):
    notifications = replay.topic("notices")
    line = alert(0, "CRITICAL")
    harness = StreamingJobHarness(replay, alerts.start_critical_throttle, notifications)
    harness.deliver(
        line, line, alert(0, "CRITICAL", "2"), received=[at(10), at(10), at(10)]
    )
    harness.deliver_despite_crashes(line, line, line, received=[at(5), at(10), at(309)])
    harness.deliver(alert(0), line, received=[at(310), at(310)])
    assert to_sorted_tuples(
        decode_notifications(
            notifications.read(spark), alerts.THROTTLE_NOTIFICATION_SCHEMA
        )
    ) == [
        (0, "100", at(10), 0),
        (2, "2", at(10), 0),
        (7, "100", at(310), 4),
    ]


def test_landing_preserves_dead_letter_payloads(spark, replay):
    landing_table = replay.table("landed")
    dead_letter_table = replay.table("dead")
    harness = StreamingJobHarness(
        replay, readings.start_reading_landing, landing_table, dead_letter_table
    )
    harness.deliver_despite_crashes(make_reading_json("a"), None, b"\xff", "{}")
    assert to_sorted_tuples(landing_table.read(spark).select("msg_id", "num_pce")) == [
        (0, "a")
    ]
    dead_letters_df = dead_letter_table.read(spark).select(
        "msg_id", "status", "payload"
    )
    assert to_sorted_tuples(dead_letters_df) == [
        (1, "empty", None),
        (2, "broken", b"\xff"),
        (3, "incomplete", b"{}"),
    ]


@pytest.mark.parametrize("lateness", [None, "2 days"])
def test_deduplicates_readings_across_restarts(spark, replay, lateness):
    table = replay.table("distinct")
    harness = StreamingJobHarness(
        replay, readings.start_reading_dedup, table, lateness=lateness
    )
    harness.deliver(
        make_reading_json("a"), make_reading_json("a"), make_reading_json("a", 24)
    )
    harness.deliver_despite_crashes(
        make_reading_json("a").replace(" ", ""),
        make_reading_json("a", raw=2),
        make_reading_json(None),
    )
    result_df = table.read(spark).select("date_debut_consommation", "volume_brut")
    assert to_sorted_tuples(result_df) == [(at(), 1.0), (at(), 2.0), (at(days=1), 1.0)]


def test_late_message_does_not_overwrite_newer_reading(spark, replay):
    schema = (
        "num_pce string, arf_type_releve string, date_debut_consommation timestamp,"
        " date_fin_consommation timestamp, volume_brut double"
    )
    existing_rows = [("a", "22", at(), at(hours=5), 0.0), ("b", "23", at(), None, 0.0)]
    table = replay.copy_of(frame(spark, existing_rows, schema), "conso")
    harness = StreamingJobHarness(replay, readings.start_latest_readings, table)
    harness.deliver(
        make_reading_json("a", 3, 1),
        make_reading_json("b", 3, 2),
        make_reading_json("c", 9, 3),
    )
    harness.deliver_despite_crashes(
        make_reading_json("b", 3, 4),
        make_reading_json("c", 8, 5),
        make_reading_json("9" * 46),
    )
    result_df = table.read(spark).select("num_pce", "arf_type_releve", "volume_brut")
    assert to_sorted_tuples(result_df) == [
        ("a", "22", 0.0),
        ("b", "23", 4.0),
        ("c", None, 3.0),
    ]


def test_aggregates_unknown_meters_across_batches(spark, replay):
    known_meters = DataFrameSource(frame(spark, [("42",)], "num_pce string"))
    unknown_meters = replay.table("unknown")
    harness = StreamingJobHarness(
        replay, monitoring.start_unknown_meters, known_meters, unknown_meters
    )
    harness.deliver(make_reading_json("42"), make_reading_json("042"))
    harness.deliver_despite_crashes(make_reading_json(""), make_reading_json("042"))
    assert to_sorted_tuples(unknown_meters.read(spark)) == [
        ("042", 2, at(1), at(3), 2.0)
    ]


def test_reports_silent_meter_before_it_resumes_sending(spark, replay):
    table = replay.table("silences")
    harness = StreamingJobHarness(replay, monitoring.start_silent_meters, table)
    harness.deliver(
        *"xxxx", keys=["a", "b", "c", "c"], received=[at(), at(), at(), at(hours=30)]
    )
    assert to_sorted_tuples(table.read(spark)) == []
    harness.deliver("x", received=[at(hours=31)])
    assert to_sorted_tuples(table.read(spark)) == [("a", at(), None), ("b", at(), None)]
    resumed_ts = at(hours=40)
    late_ts = at(hours=29)
    stale_ts = at(hours=-50)
    harness.deliver_despite_crashes(
        *"xxx", keys=["a", "b", "c"], received=[resumed_ts, late_ts, stale_ts]
    )
    assert to_sorted_tuples(table.read(spark)) == [("a", at(), resumed_ts)]


def test_feed_health_waits_for_lagging_topic(spark, replay):
    alert_topic = replay.topic("alerts")
    health_table = replay.table("health")
    harness = StreamingJobHarness(
        replay,
        monitoring.start_feed_health,
        alert_topic,
        health_table,
        lateness="1 minute",
    )
    for hour in range(3):
        harness.deliver(make_reading_json("a"), "?", received=[at(hours=hour)] * 2)
    alert_topic.publish(make_topic_records(spark, [alert(0, "critical"), None]))
    replay.catch_up(harness.start)
    assert to_sorted_tuples(health_table.read(spark))[:2] == [
        (at(), 2, 1, 2, 1),
        (at(hours=1), 2, 1, 0, 0),
    ]


def test_json_number_is_not_a_valid_meter_id(spark, replay):
    health_table = replay.table("health")
    harness = StreamingJobHarness(
        replay, monitoring.start_feed_health, replay.topic("alerts"), health_table
    )
    harness.deliver(make_reading_json(42), make_reading_json("42"))
    assert to_sorted_tuples(health_table.read(spark)) == [(at(), 2, 1, 0, 0)]


@pytest.mark.parametrize(
    "name",
    [
        "feed_health_stream",
        "critical_throttle_stream",
        "volume_threshold_stream",
        "silent_meters_stream",
        "gas_day_totals_stream",
    ],
)
def test_batch_size_limit_does_not_change_results(spark, tmp_path, name):
    data_dir = write_tables(tmp_path, seed=2)
    result_df = all_queries()[name](spark, data_dir, records_per_batch=350)
    assert_matches_reference_sql(result_df.toArrow(), data_dir, name)


@pytest.mark.parametrize(
    "pacing",
    [
        {"files_per_batch": 1, "records_per_file": 5},
        {"records_per_batch": 5, "records_per_file": 2},
    ],
    ids=["by files", "by records"],
)
def test_rate_limited_topic_preserves_arrival_order(spark, replay, pacing):
    topic = replay.topic("input", **pacing)
    batches = []
    for first_id in (0, 60):
        arrival_times = [at(first_id + i * 7 % 60) for i in range(60)]
        topic.publish(
            make_topic_records(spark, ["x"] * 60, first_id, arrival_times).repartition(
                3
            )
        )

    def collect_batch(batch_df, _):
        batches.append(to_sorted_tuples(batch_df.select("received_at")))

    replay.catch_up(
        lambda run: run.start(
            topic.stream(spark, run), collect_batch, replay.table("unused")
        )
    )
    assert batches == [
        [(at(start + step),) for step in range(5)] for start in range(0, 120, 5)
    ]


def test_rate_limited_routing_does_not_drop_on_time_alerts(spark, replay):
    high_volume = replay.topic("high_volume")
    rate_limits = {"files_per_batch": 1, "records_per_file": 4}
    sinks = replay.topic("critical"), high_volume
    harness = StreamingJobHarness(
        replay, alerts.start_alert_routing, *sinks, topic_options=rate_limits
    )
    seconds = [start + step for step in range(3) for start in range(400, -1, -100)]
    harness.deliver(*map(alert, seconds), received=[at(second) for second in seconds])
    assert len(read_payloads(spark, high_volume)) == 4


def test_folder_topic_rejects_record_limit_with_interval_trigger(spark, replay):
    topic = replay.topic("input", records_per_batch=5)
    with pytest.raises(ValueError, match="files_per_batch"):
        topic.stream(spark, StreamRun(replay.folder, "1 second"))


def test_ledger_tracks_remaining_backlog_across_crashes_and_restarts(spark, replay):
    ledger = replay.table("ledger")
    harness = StreamingJobHarness(
        replay, monitoring.start_backlog_ledger, ledger, records_per_batch=2
    )
    harness.deliver_despite_crashes(
        make_reading_json("a", 0, 1), "broken", make_reading_json("a", 1, 4)
    )
    harness.deliver(None)
    assert to_sorted_tuples(ledger.read(spark).drop("topic_partition")) == [
        (1, 2, 0, 1, 1.0, 1),
        (2, 1, 2, 2, 4.0, 0),
        (3, 1, 3, 3, None, 0),
    ]


def test_windows_of_any_duration_are_epoch_aligned(spark, replay):
    table = replay.table("windows")
    harness = StreamingJobHarness(
        replay, alerts.start_closed_windows, table, window="11 seconds"
    )
    harness.deliver(alert(0), alert(99))
    assert to_sorted_tuples(
        table.read(spark).select(F.unix_seconds("window_start") % 11)
    ) == [(0,)]


def test_corrected_outliers_do_not_affect_total(spark, replay):
    totals = replay.table("totals")
    harness = StreamingJobHarness(replay, gas_days.start_gas_day_totals, totals)
    harness.deliver(
        make_reading_json("a", 0, 1e300),
        make_reading_json("a", 1, 1e14),
        make_reading_json("a", 2, 0.1),
    )
    harness.deliver(make_reading_json("a", 0, 0.2), make_reading_json("a", 1, 0.4))
    assert to_sorted_tuples(totals.read(spark).select("total_volume")) == [(0.7,)]


@pytest.mark.parametrize(
    "job",
    [
        gas_days.start_gas_day_totals,
        gas_days.start_volume_threshold,
        monitoring.start_silent_meters,
        readings.start_latest_readings,
        incidents.start_incidents,
    ],
)
def test_batch_does_not_read_output_of_earlier_batches(replay, job):
    sink = (replay.topic if job is gas_days.start_volume_threshold else replay.table)(
        "output"
    )
    harness = StreamingJobHarness(replay, job, sink)
    harness.deliver(
        make_reading_json("a", 0, 400), make_reading_json("b"), alert(0), keys="abc"
    )
    for parquet_file in Path(urlparse(replay.folder).path).rglob("*.parquet"):
        parquet_file.write_text("unreadable on purpose")
    harness.deliver(
        make_reading_json("a", 1, 400), alert(1), keys="ac", received=[at(days=2)] * 2
    )


def test_incidents_merge_across_midnight_and_multiple_days(spark, replay):
    table = replay.table("incidents")
    harness = StreamingJobHarness(
        replay, incidents.start_incidents, table, gap_seconds=7 * 3600
    )
    midnight = (24 - at().hour) * 3600

    def make_alerts_at_hours(*hours):
        return [alert(midnight + hour * 3600) for hour in hours]

    harness.deliver(
        *make_alerts_at_hours(-12, -10, 9, 15, 26, 60, 71),
        alert(midnight + 1, code="2"),
    )
    harness.publish(*make_alerts_at_hours(-3, 80))
    harness.deliver_despite_crashes(*make_alerts_at_hours(4, 20, 20, 59))
    harness.deliver(*make_alerts_at_hours(-19, 77))
    actual_rows = to_sorted_tuples(
        table.read(spark).where("code = '100'").drop("code", "critical_count")
    )
    assert actual_rows == [
        (at(midnight, hours=start_hour), at(midnight, hours=end_hour), count)
        for start_hour, end_hour, count in [(-19, 26, 10), (59, 60, 2), (71, 80, 3)]
    ]
