"""Tests for cleaning, JSON and alert serialization, and time windows. Malformed inputs are synthetic."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from pilotlight.operators import alerts, cleaning, messages, windows
from pilotlight.operators.dedup import first_per_key, last_per_key
from pilotlight.schema import ALERT_FIELDS, METER, READING_FIELDS
from tests.compare import sort_rows, to_sorted_tuples
from tests.rows import (
    alert,
    at,
    make_export_line,
    frame,
    make_reading_json,
    make_topic_records,
)

STRING_READING_SCHEMA = ", ".join(f"{name} string" for name in READING_FIELDS)
TYPED_READING_SCHEMA = ", ".join(
    f"{name} {data_type}"
    for name, data_type in zip(
        READING_FIELDS, ["string", "double", *["timestamp"] * 2, *["double"] * 3]
    )
)


def test_numeric_ids_keep_zero_and_long_ids(either_mode):
    ids = ["7", "0", "-1", "abc", "12.7", None, "12345678901234"]
    meters_df = frame(either_mode, zip(ids), "num_pce string")
    assert to_sorted_tuples(cleaning.keep_numeric_ids(meters_df)) == [
        (0,),
        (7,),
        (12345678901234,),
    ]
    assert to_sorted_tuples(cleaning.keep_numeric_ids(meters_df, "int")) == [(0,), (7,)]


def test_cleaning_steps_are_applied_in_order(spark):
    meters_df = frame(
        spark, [("0042",), ("42",), ("42",), (None,), (None,)], "num_pce string"
    )
    assert cleaning.clean(meters_df, []) is meters_df
    assert to_sorted_tuples(cleaning.clean(meters_df, ["dedup"])) == [
        (None,),
        ("0042",),
        ("42",),
    ]
    assert to_sorted_tuples(cleaning.clean(meters_df, ["ids", "dedup"])) == [(42,)]
    assert to_sorted_tuples(
        cleaning.clean(meters_df, ["dedup", cleaning.keep_numeric_ids])
    ) == [(42,), (42,)]
    with pytest.raises(ValueError, match="polish"):
        cleaning.clean(meters_df, ["polish"])


def test_latest_per_meter_selects_entire_row_by_timestamp(spark):
    latest_line = "1;21;01/05/2024 06:00;02/05/2024 06:00;;7;8"
    lines = [make_export_line(1, start=20), latest_line, "1;21;x;y;9;9;9"]
    readings_df = frame(
        spark, (line.split(";") for line in lines), STRING_READING_SCHEMA
    )
    latest_df = cleaning.clean(readings_df, ["periods", "measures", "latest"])
    assert to_sorted_tuples(latest_df.select(*READING_FIELDS[4:])) == [
        (None, Decimal(7), Decimal(8))
    ]
    assert to_sorted_tuples(
        cleaning.keep_latest_per_meter(latest_df)
    ) == to_sorted_tuples(latest_df)


def test_doubles_are_rounded_from_shortest_decimal_representation(spark):
    df = frame(
        spark, [(1.005,), (123456789.0,), (1e-7,), (float("nan"),)], "energie double"
    )
    expected = [(None,), (None,), (Decimal(0),), (Decimal("1.01"),)]
    assert to_sorted_tuples(cleaning.round_measures(df, ["energie"])) == expected


def test_deduplication_groups_null_keys_and_orders_nulls_first(spark):
    input_rows = [
        ("a", 1, "x"),
        ("a", None, "y"),
        ("a", 2, None),
        (None, 1, "p"),
        (None, 1, "q"),
    ]
    df = frame(spark, input_rows, "key string, rank int, note string")
    count = F.count("*").alias("n")
    assert to_sorted_tuples(last_per_key(df, ["key"], ["rank"], count)) == [
        (None, 1, "q", 2),
        ("a", 2, None, 3),
    ]
    assert to_sorted_tuples(first_per_key(df, ["key"], ["rank"])) == [
        (None, 1, "p"),
        ("a", None, "y"),
    ]


def test_encoding_omits_nulls_and_writes_utc(spark):
    df = frame(spark, [(None, 21.0, at(), None, 1.5, None, None)], TYPED_READING_SCHEMA)
    payload = (
        '{"num_pce":"","arf_type_releve":21.0,'
        '"date_debut_consommation":"2024-01-01T06:00:00.000Z","volume_brut":1.5}'
    )
    assert to_sorted_tuples(
        messages.encode_keyed_json(cleaning.blank_null_text(df))
    ) == [("", payload)]


def test_readings_round_trip_through_json(either_mode):
    input_rows = [
        ("0042", 21.0, at(), at(days=90, hours=-4), 0.1, -1e-300, 1e300),
        ('"é\\\n𝟜', None, None, None, None, None, None),
        ("true", 0.0, at(0.001), at(), 0.0, 0.0, 0.0),
        ("[1]", None, None, None, None, None, 2.0),
    ]
    encoded_df = messages.encode_keyed_json(
        frame(either_mode, input_rows, TYPED_READING_SCHEMA)
    )
    assert to_sorted_tuples(
        messages.decode_readings(encoded_df).select(*READING_FIELDS)
    ) == sort_rows(input_rows)


def test_decoding_requires_single_complete_json_object(either_mode):
    valid = '{"num_pce":"1","energie":2}'
    malformed = (
        valid[:-1],
        valid + "x",
        valid * 2,
        f"[{valid}]",
        valid.replace('"', "'"),
        "null",
        "",
    )
    expected = {
        f" {valid}\n": ("1", 2.0, True),
        '{"num_pce":true,"energie":"2"}': (None, None, True),
        '{"num_pce":{"a":1},"m":{"energie":1},"Energie":3}': (None, None, True),
        '{"energie":[1],"num_pce":"1"}': ("1", None, True),
        '{"num_pce":"1","energie":1e999}': ("1", None, True),
        **dict.fromkeys([*malformed, b"\xff\xfe", None], (None, None, False)),
    }
    messages_df = make_topic_records(either_mode, expected)
    decoded_df = messages.decode_readings(
        messages_df, [METER, "energie"], well_formed_as="ok"
    )
    actual = [
        row[1:]
        for row in to_sorted_tuples(decoded_df.select("msg_id", METER, "energie", "ok"))
    ]
    assert dict(zip(expected, actual)) == expected


def test_payload_with_unmatched_closing_bracket_is_malformed(spark):
    valid = '{"num_pce":"1","faults":[]}'
    payloads = [valid, f"{valid},null] junk", f'{valid},{{"num_pce":"2"}}]']
    decoded_df = messages.decode_readings(
        make_topic_records(spark, payloads), [METER], well_formed_as="is_whole"
    )
    assert to_sorted_tuples(decoded_df.select("msg_id", "is_whole")) == [
        (0, True),
        (1, False),
        (2, False),
    ]


def test_notifications_preserve_microseconds(spark):
    schema = "code string, time timestamp"
    notifications_df = messages.encode_notifications(
        frame(spark, [("1", at(0.000001))], schema), "code"
    )
    assert to_sorted_tuples(
        messages.decode_notifications(notifications_df, schema)
    ) == [("1", at(0.000001))]


ALERT_LINES = [
    alert(10.25, " Critical", "300", 'low, "" falling '),
    '"unknown", "HIGH"',
    f"{at()},\tHIGH,, text ,surplus",
    None,
]


def test_plain_decoding_preserves_whitespace_and_splits_on_every_comma(either_mode):
    decoded_df = alerts.decode_alerts(make_topic_records(either_mode, ALERT_LINES))
    assert to_sorted_tuples(decoded_df.select("msg_id", *ALERT_FIELDS)) == [
        (0, at(10.25), "  Critical", " 300", " low"),
        (1, None, " HIGH", None, None),
        (2, at(), "\tHIGH", "", " text "),
        (3, None, None, None, None),
    ]


def test_quoted_decoding_preserves_commas_in_messages(either_mode):
    decoded_df = alerts.decode_quoted_alerts(
        make_topic_records(either_mode, ALERT_LINES)
    )
    assert to_sorted_tuples(decoded_df.select("msg_id", *ALERT_FIELDS)) == [
        (0, at(10.25), "Critical", "300", 'low, " falling'),
        (1, None, "HIGH", None, None),
        (2, at(), "\tHIGH", None, "text"),
        (3, None, None, None, None),
    ]


def test_critical_messages_format_microseconds_and_nulls(spark):
    lines = [
        alert(10.25, " critical "),
        '"?", "CRITICAL"',
        alert(1, "\tCRITICAL"),
        alert(2),
        None,
    ]
    critical_df = alerts.filter_by_level(
        alerts.decode_alerts(make_topic_records(spark, lines))
    )
    assert to_sorted_tuples(alerts.format_critical_messages(critical_df)) == [
        ("1704088810250000, 100, valve stuck ",),
        ("null,null,null",),
    ]
    readable_rows = to_sorted_tuples(
        alerts.format_critical_messages(critical_df, readable_times=True)
    )
    assert readable_rows[0] == ("2024-01-01 06:00:10.25, 100, valve stuck ",)


def test_burst_must_fall_within_single_window(spark):
    lines = [
        *(alert(s, code="1") for s in (0, 5, 9)),
        *(alert(s, code="2") for s in (8, 9, 10)),
    ]
    counts_df = windows.count_alerts(
        alerts.decode_alerts(make_topic_records(spark, [*lines, "?", "?", "?"]))
    )
    assert to_sorted_tuples(
        alerts.format_burst_messages(windows.filter_bursts(counts_df))
    ) == [("1704088800000000, 1,3",)]


def test_volume_totals_exclude_readings_missing_either_volume(spark):
    payloads = [
        make_reading_json("a", 0, 1, 2),
        make_reading_json("a", 0, 5, None),
        make_reading_json("b", 0, None, 1),
        "?",
    ]
    readings_df = messages.decode_readings(make_topic_records(spark, payloads))
    totals_df = windows.aggregate_volume(readings_df, "received_at")
    label = "2024-01-01 06:00:00 - 2024-01-01 06:00:05"
    expected = [(label, None, None), (label, "a", 3.0), (label, "b", None)]
    assert to_sorted_tuples(windows.build_volume_report(totals_df)) == expected
