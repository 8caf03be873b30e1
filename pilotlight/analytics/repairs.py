"""Proposed repairs for messages that the strict decoder can only partially parse."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pilotlight.functions.identifiers import bare_digits
from pilotlight.functions.numbers import parse_number
from pilotlight.functions.times import parse_time
from pilotlight.operators.joins import salted_lookup
from pilotlight.operators.messages import decode_readings, with_json_object
from pilotlight.schema import METER, PERIOD, READING_FIELDS
from pilotlight.workspace import checkpoint


def repair_readings(records: DataFrame) -> DataFrame:
    """Recover malformed but unambiguous fields and return only the repaired readings.

    Handles quoted numbers, including those with a decimal comma, and timestamps in the CSV export
    format. ``repaired_fields`` lists the recovered fields.
    """
    field_names = READING_FIELDS[1:]
    has_null_field = F.greatest(*(F.col(name).isNull() for name in field_names))
    incomplete = decode_readings(records).where(has_null_field)
    fields_ddl = ", ".join(f"{name}: string" for name in field_names)
    reparsed = with_json_object(
        incomplete, "texts", F.col("payload"), f"struct<{fields_ddl}>"
    )

    repairs = {
        name: F.when(F.col(name).isNull(), _parse_field_leniently(name))
        for name in field_names
    }
    repaired_fields = F.concat_ws(
        ",", *(F.when(repairs[name].isNotNull(), name) for name in field_names)
    )
    values = (F.coalesce(name, repairs[name]).alias(name) for name in field_names)
    readings = reparsed.select(
        "msg_id", METER, *values, repaired_fields.alias("repaired_fields")
    )
    return readings.where(F.col("repaired_fields") != "")


def find_meter_id_repairs(records: DataFrame, known_meters: DataFrame) -> DataFrame:
    """Propose repairs for unknown meter ids on the topic whose digits match a known meter.

    ``repaired_pce`` is null if the digits match more than one meter in ``known_meters``.
    """
    digits = bare_digits(F.col(METER)).alias("digits")
    candidates = known_meters.groupBy(digits).agg(
        F.count("*").alias("candidate_count"), F.min(METER).alias("candidate")
    )
    topic_meters = (
        decode_readings(records, [METER])
        .groupBy(METER)
        .agg(F.count("*").alias("record_count"))
    )
    unknown_meters = checkpoint(
        topic_meters.join(known_meters, METER, "left_anti").select("*", digits).dropna()
    )
    repaired_id = F.when(F.col("candidate_count") == 1, F.col("candidate")).alias(
        "repaired_pce"
    )
    matched = salted_lookup(unknown_meters, candidates, ["digits"]).dropna()
    return matched.select(METER, "record_count", "candidate_count", repaired_id)


def _parse_field_leniently(field_name: str) -> Column:
    text = F.col("texts")[field_name]
    return (
        parse_time(text)
        if field_name in PERIOD
        else parse_number(F.translate(text, ",", "."))
    )
