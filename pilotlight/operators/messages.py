"""JSON encoding and decoding for topics and the document archive, in batch or streaming."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pilotlight.functions.numbers import finite
from pilotlight.functions.times import EXACT_JSON_TIMES, parse_iso_instant
from pilotlight.operators.projection import with_columns_once
from pilotlight.schema import METER, NUMBER_FIELDS, PERIOD, READING_FIELDS

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_WIRE_TYPES = {
    name: "double" if name in NUMBER_FIELDS else "string" for name in READING_FIELDS
}


def encode_keyed_json(
    df: DataFrame,
    key: str = METER,
    key_alias: str = "msg_key",
    json_alias: str = "payload",
) -> DataFrame:
    """Encode each row as a key and a JSON object of its non-null columns, with UTC timestamps."""
    payload = F.to_json(F.struct(*df.columns), {"timeZone": "UTC"})
    return df.select(
        F.col(key).cast("string").alias(key_alias), payload.alias(json_alias)
    )


def encode_notifications(df: DataFrame, key: str) -> DataFrame:
    """Encode notifications as keyed JSON messages with microsecond-precision timestamps."""
    payload = F.to_json(F.struct(*df.columns), EXACT_JSON_TIMES)
    return df.select(F.col(key).alias("msg_key"), payload.alias("payload"))


def decode_notifications(records: DataFrame, schema: str) -> DataFrame:
    """Decode records written by :func:`encode_notifications`."""
    notification = F.from_json(
        F.col("payload").cast("string"), schema, EXACT_JSON_TIMES
    )
    return records.select(F.inline(F.array(notification)))


def with_json_object(
    records: DataFrame, output_col: str, payload: Column, schema: str
) -> DataFrame:
    """Add ``payload`` parsed with a struct or map ``schema``; null unless it is one JSON object."""
    # from_json ignores trailing text and returns a row of nulls for malformed input. Wrapping the
    # payload as the first element of a two-element array forces all of it to be validated. A
    # payload that closes the array itself would bypass this, so it is checked separately.
    array_prefix = F.concat(F.lit("["), payload.cast("string"))
    closes_array = (
        payload.cast("string").contains("]")
        & F.json_array_length(array_prefix).isNotNull()
    )
    items = F.from_json(
        F.concat(array_prefix, F.lit(",null]")), f"array<{schema}>", _STRICT_JSON
    )
    parsed = with_columns_once(records, **{output_col: F.when(~closes_array, items)})
    return parsed.withColumn(
        output_col, F.when(F.size(output_col) == 2, F.get(output_col, 0))
    )


def with_string_meter_id(records: DataFrame) -> DataFrame:
    """Add the payload's meter id if it is a JSON string; numbers and other types become null."""
    parsed = with_json_object(
        records, METER, F.col("payload"), f"struct<{METER}: variant>"
    )
    variant_id = F.col(METER)[METER]
    meter_id = F.when(
        F.schema_of_variant(variant_id) == "STRING", variant_id.cast("string")
    )
    return with_columns_once(parsed, **{METER: meter_id})


def decode_readings(
    records: DataFrame,
    fields: Sequence[str] = READING_FIELDS,
    payload_col: str = "payload",
    well_formed_as: str | None = None,
) -> DataFrame:
    """Add the given ``fields`` of the JSON reading in ``payload_col`` as typed columns.

    Missing or mistyped fields are null, as are all fields if the payload is not a JSON object. Set
    ``well_formed_as`` to add a flag that distinguishes the two cases. Fewer fields decode faster.
    """
    schema = ", ".join(f"{name}: {_WIRE_TYPES[name]}" for name in fields)
    parsed = with_json_object(
        records, "_reading", F.col(payload_col), f"struct<{schema}>"
    )
    columns = {
        name: _parse_field(name, F.col("_reading")[name], F.col(payload_col))
        for name in fields
    }
    if well_formed_as:
        columns[well_formed_as] = F.col("_reading").isNotNull()
    return with_columns_once(parsed, **columns).drop("_reading")


def _parse_field(name: str, value: Column, payload: Column) -> Column:
    if name == METER:
        return _parse_meter_id(value, payload)
    return parse_iso_instant(value) if name in PERIOD else finite(value)


def _parse_meter_id(raw_id: Column, payload: Column) -> Column:
    """Return the meter id, or null for a JSON boolean, object or array. Numbers are accepted."""
    # Few ids start like a boolean, object or array, so the expensive variant parse rarely runs.
    variant_id = F.from_json(payload.cast("string"), f"{METER} variant")[METER]
    is_ambiguous = F.substring(raw_id, 1, 1).isin(*"tf{[")
    return F.when(~is_ambiguous | (F.schema_of_variant(variant_id) == "STRING"), raw_id)
