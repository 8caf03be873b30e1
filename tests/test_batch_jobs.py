"""Test batch job outputs and reports, including reruns and failures.

The malformed export lines are synthetic test data.
"""

import gzip
import re
from collections import Counter

import pytest

from pilotlight.jobs import history, publish, purge, quarantine, totals
from pilotlight.operators.export_lines import DECLARED_HEADER
from pilotlight.sources.exports import ExportLines
from pilotlight.sources.tables import DataFrameSource
from tests.compare import to_sorted_tuples
from tests.rows import (
    at,
    make_daily_rows,
    date_at_offset,
    make_export_line,
    frame,
    make_periods_df,
    make_reading_json,
    make_topic_records,
    write_export,
)

READING_TABLE_DDL = (
    "num_pce VARCHAR(45) PRIMARY KEY, arf_type_releve VARCHAR(45),"
    " date_debut_consommation TIMESTAMP, date_fin_consommation TIMESTAMP,"
    " volume_brut DOUBLE, volume_converti DOUBLE, energie DOUBLE CHECK (energie < 1000)"
)


def drop_zero_counts(counts):
    return {name: count for name, count in counts.items() if count}


@pytest.fixture
def keyed_table(spark, replay):
    table = replay.database_table("conso", split_by="num_pce")
    table.execute(spark, f"CREATE TABLE {table.name} ({READING_TABLE_DDL})")
    return table


def test_publish_reports_header_mismatches_and_sends_all_lines(spark, replay, tmp_path):
    write_export(
        tmp_path,
        "a.csv",
        make_export_line(1),
        make_export_line(1),
        header=DECLARED_HEADER.upper(),
    )
    export_dir = write_export(tmp_path, "b.csv", make_export_line(""), header="id;type")
    topic = replay.topic("readings")
    report_table = replay.table("headers")
    assert (
        publish.publish_readings(spark, export_dir, topic, report_table).message_count
        == 3
    )
    assert to_sorted_tuples(report_table.read(spark)) == [("b.csv", "id;type")]
    assert to_sorted_tuples(topic.read(spark).select("msg_key")) == [
        ("",),
        ("1",),
        ("1",),
    ]


def test_compaction_applies_tombstones(spark, replay):
    records_df = make_topic_records(
        spark, ["old", "new", "x", None, "", "keyless"], keys=[*"aabb", "", None]
    )
    target = replay.topic("compacted")
    publish.compact_topic(spark, DataFrameSource(records_df), target)
    compacted_df = target.read(spark).select("msg_key", "topic_offset", "payload")
    assert to_sorted_tuples(compacted_df) == [("", 4, b""), ("a", 1, b"new")]


def test_history_ingests_each_export_once_and_partitions_by_month(
    spark, replay, tmp_path
):
    table = replay.table("history", partition_by=["gas_month"])
    previous_gas_month_line = "1;21;01/04/2024 05:59;;;;"
    export_dir = write_export(
        tmp_path,
        "a.csv",
        make_export_line(1),
        make_export_line(1),
        previous_gas_month_line,
        "undated",
    )
    assert [history.convert_exports(spark, export_dir, table) for _ in range(2)] == [
        4,
        0,
    ]
    write_export(tmp_path, "b.csv", make_export_line(2))
    assert history.convert_exports(spark, export_dir, table) == 1
    month_counts = Counter(
        month for (month,) in to_sorted_tuples(table.read(spark).select("gas_month"))
    )
    assert month_counts == {None: 1, "2024-03": 1, "2024-04": 3}
    assert all("/gas_month=" in path for path in table.read(spark).inputFiles())


def test_quarantine_records_first_validation_failure(spark, replay, tmp_path):
    invalid_lines = {
        "field_count": make_export_line("") + ";surplus",
        "meter_id": make_export_line("9" * 46, start=40),
        "date": make_export_line(1, start=40, raw="x"),
        "period": "1;21;05/04/2024 06:00;05/04/2024 06:00;x;;",
        "measure": make_export_line(1, energy="99999999.995"),
    }
    export_dir = write_export(
        tmp_path, "a.csv", *invalid_lines.values(), "", make_export_line(1, raw="")
    )
    accepted_table = replay.table("accepted")
    quarantine_table = replay.table("held")
    assert quarantine.quarantine_lines(
        spark, ExportLines(export_dir), accepted_table, quarantine_table
    ) == (1, 5)
    assert to_sorted_tuples(
        quarantine_table.read(spark).select("line_no", "reason")
    ) == list(enumerate(invalid_lines, start=2))
    assert to_sorted_tuples(
        accepted_table.read(spark).select("line_no", "volume_brut")
    ) == [(8, None)]


def test_refresh_updates_only_affected_days_and_is_idempotent(spark, replay):
    history_source = DataFrameSource(
        make_periods_df(
            spark,
            make_daily_rows("a", [1, 1], energie=5.0)
            + make_daily_rows("b", [1], energie=7.0),
        )
    )
    updates_source = DataFrameSource(
        make_periods_df(
            spark,
            make_daily_rows("a", [1], energie=6.0, date_derniere_modif_mesure=at()),
        )
    )
    table = replay.table("totals")
    totals.refresh_daily_totals(spark, history_source, table)
    for _ in range(2):
        assert to_sorted_tuples(
            totals.refresh_daily_totals(spark, updates_source, table, history_source)
        ) == [(date_at_offset(0),)]
        assert to_sorted_tuples(table.read(spark)) == [
            (date_at_offset(0), 2, 13.0),
            (date_at_offset(1), 1, 5.0),
        ]


def test_report_compaction_is_idempotent(spark, replay):
    rows = [
        (1, "w", None, 9.0),
        (2, "w", None, None),
        (3, "w", None, None),
        (4, None, "a", 1.0),
    ]
    schema = "id long, interval_timestamp string, pce string, total_volume double"
    report_table = replay.copy_of(frame(spark, rows, schema), "report")
    compacted_df = totals.compact_volume_report(spark, report_table)
    assert to_sorted_tuples(compacted_df) == [(*rows[2], 2, 1), (*rows[3], 0, 0)]
    assert to_sorted_tuples(report_table.read(spark)) == rows[2:]
    assert (
        totals.compact_volume_report(spark, report_table)
        .where("removed_rows > 0")
        .count()
        == 0
    )


def test_converted_export_is_not_reread(spark, replay, tmp_path):
    table = replay.table("history")
    with gzip.open(tmp_path / "a.csv.gz", "wt") as export_file:
        export_file.write(f"{DECLARED_HEADER}\n{make_export_line(1)}\n")
    assert history.convert_exports(spark, str(tmp_path), table) == 1
    (tmp_path / "a.csv.gz").write_text("no archive any more")
    write_export(tmp_path, "b.csv", make_export_line(2))
    assert history.convert_exports(spark, str(tmp_path), table) == 1


def test_purges_deleted_meters_in_place(spark, replay):
    keys = "gone", "back", "back", "e"
    topic = DataFrameSource(
        make_topic_records(
            spark, [None, None, make_reading_json("back"), ""], keys=keys
        )
    )
    existing_df = frame(
        spark, zip(["gone", "gone", "gone ", "back", "e", None]), "pce string"
    )
    tables = {"volume_total": replay.copy_of(existing_df, "report")}
    audit_table = replay.table("account")
    purge.purge_deleted_meters(spark, topic, tables, tables, audit_table)
    assert to_sorted_tuples(audit_table.read(spark)) == [
        ("gone", "volume_total", at(0), 2, 4)
    ]
    assert to_sorted_tuples(tables["volume_total"].read(spark)) == [
        (None,),
        ("back",),
        ("e",),
        ("gone ",),
    ]
