"""Helpers for building small test inputs. Naive datetimes are treated as UTC."""

import json
from datetime import date, datetime, timedelta

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pilotlight.operators.export_lines import DECLARED_HEADER
from pilotlight.schema import READING_FIELDS, RECORD_SCHEMA
from tests.compare import to_sorted_tuples
from tests.odd_tables import SCHEMAS

# A Monday, at the start of a gas day.
T0 = datetime(2024, 1, 1, 6)


def at(seconds=0, **timedelta_kwargs):
    """Return the timestamp at the given offset from ``T0``."""
    return T0 + timedelta(seconds=seconds, **timedelta_kwargs)


def date_at_offset(day_offset):
    """Return the date ``day_offset`` days after ``T0``."""
    return date(2024, 1, 1) + timedelta(days=day_offset)


def frame(spark, rows, schema):
    """Create a DataFrame from tuples, using Arrow to avoid starting a Python worker."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(table)


def evaluate_column_function(spark, column_fn, values, data_type="string"):
    """Apply a column function to ``values`` and return the results in input order."""
    df = frame(spark, enumerate(values), f"place int, value {data_type}")
    return [
        result
        for _, result in to_sorted_tuples(df.select("place", column_fn(F.col("value"))))
    ]


def make_topic_records(spark, payloads, first_id=0, received=None, keys=None):
    """Build topic records with sequential IDs, one second apart unless ``received`` sets the times."""
    rows = (
        (
            first_id + index,
            0,
            first_id + index,
            received[index] if received else at(first_id + index),
            keys[index] if keys else None,
            payload.encode() if isinstance(payload, str) else payload,
        )
        for index, payload in enumerate(payloads)
    )
    return frame(spark, rows, RECORD_SCHEMA)


def make_reading_json(meter_id, hour=0, raw=1.0, converted=0.0, energy=None):
    """Build the JSON payload for an hourly reading that starts ``hour`` hours after ``T0``."""
    period = (at(hours=hour + offset).isoformat() + "Z" for offset in (0, 1))
    return json.dumps(
        dict(zip(READING_FIELDS, (meter_id, 21.0, *period, raw, converted, energy)))
    )


def alert(seconds, level="HIGH", code="100", message="valve stuck "):
    """Build an alert line in the producer format, timestamped ``seconds`` after ``T0``."""
    return f'"{at(seconds)}", "{level}", "{code}", "{message}"'


def make_export_line(meter_id, start=5, raw="1.5", converted="2.5", energy="30"):
    """Build a CSV line for the gas day beginning on day ``start`` of April 2024."""
    period = ";".join(f"{day:02}/04/2024 06:00" for day in (start, start + 1))
    return f"{meter_id};21;{period};{raw};{converted};{energy}"


def write_export(export_dir, file_name, *lines, header=DECLARED_HEADER):
    """Write a CSV export to ``export_dir`` and return the directory path."""
    export_dir.mkdir(exist_ok=True)
    (export_dir / file_name).write_text(
        "\n".join([header, *lines]) + "\n", encoding="utf-8"
    )
    return str(export_dir)


def make_periods_df(spark, rows):
    """Build a wide export DataFrame from dicts. Missing keys become null; row IDs start at 1."""
    rows_with_ids = [
        {"row_id": row_id, **row} for row_id, row in enumerate(rows, start=1)
    ]
    arrow_schema = pa.schema(SCHEMAS["meter_periods"])
    return spark.createDataFrame(pa.Table.from_pylist(rows_with_ids, arrow_schema))


def make_daily_rows(meter_id, volumes, first_day=0, **columns):
    """Build daily wide export rows for one meter, skipping days whose volume is None."""
    common_fields = {"num_pce": meter_id, "nb_jours_gaziers": 1, **columns}
    return [
        {
            **common_fields,
            "journee_gaziere": date_at_offset(day_offset),
            "volume_brut": float(volume),
        }
        for day_offset, volume in enumerate(volumes, start=first_day)
        if volume is not None
    ]
