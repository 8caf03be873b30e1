"""Generate small test tables with many ties, boundary values, hot keys and malformed records.

All rows, including the deliberately corrupted payloads and lines, are synthetic test data.
"""

import json
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from pilotlight.schema import ALERT_LEVELS, READING_FIELDS

UTC_TIMESTAMP = pa.timestamp("us", "UTC")
TOPIC_RECORD_FIELDS = [
    ("msg_id", pa.int64()),
    ("topic_partition", pa.int64()),
    ("topic_offset", pa.int64()),
    ("received_at", UTC_TIMESTAMP),
    ("msg_key", pa.string()),
    ("payload", pa.binary()),
]
PERIOD_AND_MEASURE_FIELDS = [
    *((name, UTC_TIMESTAMP) for name in READING_FIELDS[2:4]),
    *((name, pa.float64()) for name in READING_FIELDS[4:]),
]
SCHEMAS = {
    "reading_messages": TOPIC_RECORD_FIELDS,
    "alert_messages": TOPIC_RECORD_FIELDS,
    "export_lines": [
        ("file_name", "string"),
        ("line_no", "int64"),
        ("line_text", "string"),
    ],
    "meter_periods": [
        ("row_id", "int64"),
        ("num_pce", "string"),
        *PERIOD_AND_MEASURE_FIELDS,
        ("journee_gaziere", "date32"),
        ("nb_jours_gaziers", "int32"),
        ("ard_index_brut_valeur_index", "double"),
        ("arf_index_brut_valeur_index", "double"),
        ("flag_retour_zero", "bool"),
        ("arf_type_releve", "int32"),
        ("arf_qualite_releve", "int32"),
        ("arf_libelle_raison_releve", "string"),
        ("coef_pta", "double"),
        ("valeur_pcs", "double"),
        ("coef_conversion", "double"),
        ("statut_conso", "int32"),
        ("date_derniere_modif_mesure", UTC_TIMESTAMP),
        ("eca_date_creation", UTC_TIMESTAMP),
    ],
    "conso": [
        ("num_pce", "string"),
        ("arf_type_releve", "string"),
        *PERIOD_AND_MEASURE_FIELDS,
    ],
    "conso_json": [("num_pce", "string"), ("conso", "string"), ("doc_uid", "string")],
    "volume_total": [
        ("id", "int64"),
        ("interval_timestamp", "string"),
        ("pce", "string"),
        ("total_volume", "double"),
    ],
}

NAN, INFINITY = float("nan"), float("inf")
WEEK_START = datetime(2024, 3, 25, 6)
METERS = [
    *["4200"] * 8,
    *[
        "0042",
        "42",
        " 42",
        "42 ",
        "+42",
        "-7",
        "-0",
        "0000",
        "12.7",
        "1E3",
        "７３８１",
        "é",
        "𝟜𝟚",
    ],
    *[
        "9" * 19,
        "9223372036854775807",
        "0" * 44 + "7",
        "0" * 45 + "7",
        "7,38150E+12",
        "true",
        "",
    ],
]


def write_tables(output_dir, seed=0, empty=False):
    """Write all seven tables to ``output_dir`` and return its path."""
    generators = {
        "reading_messages": _generate_reading_messages,
        "alert_messages": _generate_alert_messages,
        "export_lines": _generate_export_lines,
        "meter_periods": _generate_meter_periods,
        "conso": _generate_loaded_readings,
        "conso_json": _generate_documents,
        "volume_total": _generate_report_rows,
    }
    for table_name, generate_rows in generators.items():
        rows = [] if empty else list(generate_rows(random.Random(seed)))
        random.Random(seed).shuffle(rows)
        write_table(output_dir, table_name, rows)
    return str(output_dir)


def write_table(output_dir, table_name, rows):
    """Write a Parquet table from tuples in schema order or dicts; missing keys become null."""
    schema = pa.schema(SCHEMAS[table_name])
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    pq.write_table(
        pa.Table.from_pylist(records, schema), Path(output_dir, f"{table_name}.parquet")
    )


def _maybe_replace(rng, default, *alternatives, chance=0.15):
    return rng.choice(alternatives) if rng.random() < chance else default


def _generate_topic_records(rng, messages):
    """Yield topic records with IDs unrelated to arrival order and occasional offset gaps."""
    messages = sorted(messages, key=lambda message: message[0])
    ids = rng.sample(range(-50, 10 * len(messages)), len(messages))
    offsets = [2**40, 0, 65_530]
    for msg_id, (received_at, key, payload) in zip(ids, messages):
        partition = rng.choice([0, 0, 1, 2])
        offsets[partition] += _maybe_replace(rng, 1, 2, 70_000, chance=0.03)
        encoded = None if payload is None else payload.encode()
        yield msg_id, partition, offsets[partition], received_at, key, encoded


def _generate_json_reading(rng, start):
    def format_timestamp(timestamp):
        with_offset = f"{timestamp + timedelta(hours=2):%Y-%m-%dT%H:%M:%S}+02:00"
        variants = (
            with_offset,
            f"{timestamp:%d/%m/%Y %H:%M}",
            "2024-02-30T06:00:00Z",
            "2024",
            True,
            None,
        )
        return _maybe_replace(rng, f"{timestamp:%Y-%m-%dT%H:%M:%S}.000Z", *variants)

    def generate_measure():
        default = rng.choice([0, 1.005, 100, 125.0, 250, 499.995, -125, 0.004])
        return _maybe_replace(
            rng, default, "12.5", "NaN", "n/a", False, None, [1], {"energie": 1}
        )

    meter_id = _maybe_replace(rng, rng.choice(METERS), None, True, ["42"], chance=0.05)
    period = format_timestamp(start), format_timestamp(start + timedelta(hours=1))
    values = (
        meter_id,
        21.0,
        *period,
        generate_measure(),
        generate_measure(),
        generate_measure(),
    )
    fields = [pair for pair in zip(READING_FIELDS, values) if rng.random() > 0.03]
    fields += rng.sample(
        [("Energie", 1), ("défauts", []), ("module", {"num_pce": "x"})], 1
    )
    rng.shuffle(fields)
    text = json.dumps(
        dict(fields), ensure_ascii=rng.random() < 0.5, indent=rng.choice([None, 1])
    )
    truncated = text[: rng.randrange(1, len(text))]
    malformed = (
        truncated,
        f"{text} x",
        text * 2,
        f"[{text}]",
        f"{text}]",
        text.replace('"', "'"),
    )
    return _maybe_replace(
        rng, text, *malformed, f" {text}\n", "", " ", "null", "12", "{}", chance=0.1
    )


def _generate_reading_messages(rng):
    messages = []
    for _ in range(900):
        start = WEEK_START + timedelta(
            hours=rng.randrange(-1, 7 * 24, rng.choice([1, 6]))
        )
        received_at = start + timedelta(
            hours=rng.choice([1, 1, 30]), seconds=rng.choice([0, 0, 5])
        )
        key = _maybe_replace(
            rng, rng.choice(METERS), None, *"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
        )
        payload = _maybe_replace(
            rng, _generate_json_reading(rng, start), None, chance=0.05
        )
        for delay in _maybe_replace(rng, [0], [0, 0], [0, 30], [0, 100]):
            messages.append((received_at + timedelta(hours=delay), key, payload))
    messages += [
        (WEEK_START + timedelta(days=13), key, None) for key in ("42", "é", "Z", "")
    ]
    return _generate_topic_records(rng, messages)


def _generate_alert_line(rng, event_time):
    with_offset = (event_time + timedelta(hours=1)).isoformat() + "+01:00"
    variants = (
        event_time.isoformat() + "Z",
        with_offset,
        f" {event_time} ",
        "2001-01-01 00:00:03",
        "unknown",
        "",
    )
    code = rng.choice(["100", "100", "200", "300"])
    fields = [
        _maybe_replace(
            rng,
            str(event_time),
            *variants,
            "2024-02-30 08:00:00",
            f"{event_time:%d/%m/%Y %H:%M}",
        ),
        rng.choice([*ALERT_LEVELS * 3, " Critical ", "\tCRITICAL", "", "élevé"]),
        _maybe_replace(rng, code, "100 ", "0100", "e1", "E1", ""),
        rng.choice(
            [
                "valve 7 stuck ",
                "VALVE  12 stuck",
                "low, falling",
                'mode ""É""',
                "",
                "%s",
            ]
        ),
        "surplus",
    ][: _maybe_replace(rng, 4, 1, 2, 3, 5)]
    line = _maybe_replace(rng, ", ", ",").join(f'"{field}"' for field in fields)
    return _maybe_replace(
        rng, line, line.replace('"', ""), "heartbeat", "", None, chance=0.06
    )


def _generate_alert_messages(rng):
    restart_time, tail_time, dst_transition = (
        datetime(2024, 3, *day_hour) for day_hour in ((28, 12), (30, 0), (31, 1))
    )
    messages = []
    for boundary in (
        WEEK_START,
        restart_time,
        tail_time,
        dst_transition,
        dst_transition + timedelta(minutes=90),
    ):
        event_time = boundary - timedelta(hours=2)
        for _ in range(330):
            event_time += timedelta(
                seconds=rng.choice([0, 0, 0, 0.5, 1, 2.5, 5, 10, 30, 60, 300])
            )
            event_time += timedelta(
                microseconds=rng.choice([0, 0, 0, 1, -event_time.microsecond % 500_000])
            )
            received_at = event_time + timedelta(
                seconds=_maybe_replace(rng, 0, 15, 400, 300_000)
            )
            messages += [
                (received_at, None, _generate_alert_line(rng, event_time))
            ] * _maybe_replace(rng, 1, 3)
    return _generate_topic_records(rng, messages)


def _generate_export_line(rng, columns):
    start = datetime(2024, 3, 31) + timedelta(hours=rng.choice([2, 6, 29, 30, 54]))

    def format_timestamp(timestamp):
        variants = (
            "",
            "5/4/2024 06:00",
            "31/02/2024 06:00",
            "01/04/2024 24:00",
            timestamp.isoformat(),
        )
        text = f"{timestamp:%d/%m/%Y %H:%M}"
        return _maybe_replace(
            rng, text, *variants, f"{text}:30", f" {text}", chance=0.08
        )

    def generate_measure():
        default = rng.choice(
            ["12.5", "1.005", "0", "0.125", "1.25E+1", " 12.50 ", "+.5", "7."]
        )
        boundary_values = (
            "99999999.994",
            "99999999.995",
            "-2.675",
            "-0",
            "1e999",
            "1e-400",
            "0e99",
        )
        non_numeric_values = (
            "",
            " ",
            "12,5",
            "n/a",
            "NaN",
            "Infinity",
            "1d",
            "0x10",
            "１２",
            "\t1",
            "a;b",
        )
        return _maybe_replace(rng, default, *boundary_values, *non_numeric_values)

    end = start + timedelta(hours=rng.choice([24, 24, 24, 0, -24]))
    values = (
        rng.choice(METERS),
        rng.choice(["21", "22", "3", "", "x"]),
        format_timestamp(start),
        format_timestamp(end),
    )
    record = dict(
        zip(
            READING_FIELDS,
            (*values, generate_measure(), generate_measure(), generate_measure()),
        )
    )
    fields = [record.get(name.lower(), "vu; ok") for name in columns]
    fields = _maybe_replace(
        rng, fields, fields[:-1], fields[:1], [*fields, "", "x"], chance=0.06
    )
    line = ";".join(
        f'"{text}"' if ";" in text or rng.random() < 0.05 else text for text in fields
    )
    edge_cases = (
        "",
        "   ",
        "\t",
        ";;;;;;",
        f"#{line}",
        ";".join(columns),
        line + ";x" * 30_000,
    )
    return _maybe_replace(rng, line, *edge_cases, chance=0.06)


def _generate_export_lines(rng):
    declared_columns = list(READING_FIELDS)
    headers = {
        "plain.csv": declared_columns,
        "_upper case é.csv": [name.upper() for name in declared_columns],
        "swapped 100%25+1.csv": [
            *declared_columns[:5],
            declared_columns[6],
            declared_columns[5],
        ],
        "office/a=b:wide.csv": [
            "commentaire",
            "",
            *reversed(declared_columns),
            "num_pce",
        ],
        "007": declared_columns[:4],
        "nameless.csv.gz": ["a", "b"],
        "": declared_columns,
    }
    for file_name, columns in headers.items():
        yield file_name, 1, ";".join(columns)
    yield "blank_header.csv", 1, " "
    yield "only_header.csv", 1, ";".join(declared_columns)
    yield "only_blanks.csv", 2, ""
    for file_name in [*headers, "blank_header.csv", "no_header.csv"]:
        for line_no in range(2, 120):
            yield file_name, line_no, _generate_export_line(
                rng, headers.get(file_name, declared_columns)
            )


def _generate_daily_volumes(rng):
    noisy_volumes = [
        rng.choice([0, 1.005, 2.5, 2.5, 7.5, 7.51, 90, -1]) for _ in range(70)
    ]
    return {
        "4200": noisy_volumes,
        "0042": [10.0] * 30 + [0.0] * 3 + [30.0, 30.01] + [0.0] * 2 + [20.0] * 33,
        "42": [5.55] * 60,
        " 42": [0.0] * 40,
        "é": [1000.01] * 9 + [1000.02],
        "𝟜𝟚": [1.0] * 10 + [2.0] * 10 + [1.0] * 10,
        "": [1.0] * 25 + [4.0**power for power in range(1, 6)],
        "７３８１": [round(rng.uniform(0, 9000), 2) for _ in range(70)],
        "7e+12": [3.0],
        **{f"{i:04}": [rng.choice([5.55, 7.0]) for _ in range(50)] for i in range(8)},
    }


def _generate_meter_periods(rng):
    rows = []
    for meter_id, volumes in _generate_daily_volumes(rng).items():
        opening_index = rng.choice([0.0, 99_900.0])
        is_clean = len(volumes) <= 40
        for day, volume in enumerate(volumes):
            start = datetime(2024, 1, 25, 6) + timedelta(days=day)
            conversion_factor = 11.22
            closing_index = round((opening_index + volume) % 100_000, 2)
            has_corrupt_id = (
                not is_clean
                and 0 <= day - 20 < 3 * len(meter_id)
                and rng.random() < 0.9
            )
            row = {
                "num_pce": "7,38150E+12" if has_corrupt_id else meter_id,
                "date_debut_consommation": start,
                "date_fin_consommation": start + timedelta(days=1),
                "journee_gaziere": start.date(),
                "nb_jours_gaziers": 1,
                "ard_index_brut_valeur_index": opening_index,
                "arf_index_brut_valeur_index": closing_index,
                "flag_retour_zero": opening_index + volume >= 100_000,
                "arf_qualite_releve": rng.choice([31, 31, 32]),
                "arf_libelle_raison_releve": rng.choice([None, "", " ", "é", "é"]),
                "coef_pta": 1.02,
                "valeur_pcs": _maybe_replace(rng, 11.0, 11.001),
                "coef_conversion": conversion_factor,
                "volume_brut": volume,
                "volume_converti": rng.choice([0.0, -0.0, volume]),
                "energie": _maybe_replace(rng, volume * conversion_factor, 1.0, NAN),
                "statut_conso": 42,
                "date_derniere_modif_mesure": start + timedelta(days=2),
                "eca_date_creation": datetime(2024, 1, 27) + timedelta(days=day),
            }
            opening_index = closing_index
            rows += [row] if is_clean else _generate_row_versions(rng, row)
    rows += [_generate_updated_row(rng, rows[0]) for _ in range(300)]
    for row_id, row in zip(rng.sample(range(-9, 10 * len(rows)), len(rows)), rows):
        yield {**row, "row_id": row_id}


def _generate_row_versions(rng, row):
    updated_row = _generate_updated_row(rng, row)
    return _maybe_replace(rng, [row], [], [row, row], [updated_row], [row, updated_row])


def _generate_updated_row(rng, row):
    start = row["date_debut_consommation"] or WEEK_START
    overrides = rng.choice(
        [
            {rng.choice(list(row)): None},
            {"volume_brut": rng.choice([NAN, INFINITY, -3.0, 8.0]), "statut_conso": 41},
            {
                "date_fin_consommation": start
                + timedelta(days=rng.choice([-1, 0, 0.5, 7, 70]))
            },
            {
                "date_debut_consommation": start - timedelta(days=3),
                "nb_jours_gaziers": 4,
            },
            {"journee_gaziere": date(2023, 12, 31)},
        ]
    )
    modified_at = start + timedelta(
        days=2, microseconds=rng.choice([0, rng.randrange(-99, 99)])
    )
    delivered_at = datetime(2024, 3, rng.choice([14, 15]))
    return {
        **row,
        "date_derniere_modif_mesure": modified_at,
        "eca_date_creation": delivered_at,
        **overrides,
    }


def _generate_loaded_readings(rng):
    for meter_id in [*rng.sample(sorted(set(METERS)), 12), "retired"]:
        end = rng.choice(
            [None, WEEK_START, datetime(2024, 4, 3, 6), datetime(2025, 1, 1)]
        )
        yield meter_id, rng.choice(["21", None]), WEEK_START, end, 1.234, NAN, None


def _generate_documents(rng):
    uid = "0123456789abcdefABCDEF0123456789"
    for _ in range(150):
        meter_id = _maybe_replace(rng, rng.choice(METERS), "0042\n", "9999", "00042")
        invalid_uids = (
            None,
            f"{uid}\n",
            f" {uid}",
            uid[1:],
            uid + "0",
            "g" + uid[1:],
            "０" + uid[1:],
        )
        row = (
            meter_id,
            _generate_json_reading(rng, WEEK_START),
            _maybe_replace(rng, uid, *invalid_uids, chance=0.5),
        )
        yield from [row] * _maybe_replace(rng, 1, 2)


def _generate_report_rows(rng):
    windows = None, "2024-02-03 09:00:10 - 2024-02-03 09:00:15"
    for row_id in range(-5, 200):
        total = rng.choice([None, NAN, 0.0, 1.5, 2.5])
        yield row_id, rng.choice(windows), rng.choice([None, *METERS]), total
