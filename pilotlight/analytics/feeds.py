"""Data-quality checks on the topics, and reconciliation against the other sources."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pilotlight.functions.times import (
    collect_epoch_days,
    gas_day,
    is_in_epoch_days,
    utc_date,
)
from pilotlight.operators.dedup import last_per_key
from pilotlight.operators.export_lines import parse_by_position
from pilotlight.operators.messages import decode_readings, with_json_object
from pilotlight.operators.periods import get_daily_versions, get_latest_daily_versions
from pilotlight.operators.running import max_before, with_running_aggregates
from pilotlight.schema import (
    ARRIVAL_ORDER,
    METER,
    NUMBER_FIELDS,
    PERIOD,
    RAW_VOLUME,
    START,
)
from pilotlight.workspace import measured_checkpoint

VOLUME_TOLERANCE = 0.005

_JSON_STRING = r'"((?:[^"\\]++|\\.)*+")'


def detect_schema_drift(records: DataFrame) -> DataFrame:
    """Count records per day, JSON field and type, flagging whether each matches the schema."""
    # 12 and "12" are identical once parsed as text, so prefix every JSON string with "s" first.
    tagged_payload = F.regexp_replace(
        F.col("payload").cast("string"), _JSON_STRING, '"s$1'
    )
    parsed = with_json_object(records, "members", tagged_payload, "map<string, string>")
    fields = parsed.withColumn(
        "name", F.explode(F.array_distinct(F.map_keys("members")))
    )
    counts = fields.groupBy(
        utc_date("received_at").alias("received_day"),
        F.substr("name", F.lit(2)).alias("field_name"),
        _infer_json_type(F.col("members")[F.col("name")]).alias("json_type"),
    ).agg(F.count("*").alias("record_count"))

    field_name = F.col("field_name")
    json_type = F.col("json_type")
    is_declared_string = field_name.isin(METER, *PERIOD) & (json_type == "string")
    is_declared_number = field_name.isin(*NUMBER_FIELDS) & (json_type == "number")
    return counts.withColumn("declared", is_declared_string | is_declared_number)


def find_offset_gaps(topics: Mapping[str, DataFrame]) -> DataFrame:
    """Find the missing offset ranges in each partition of the given topics."""
    partition_by = ["topic", "topic_partition"]
    order_by = ["topic_offset", *ARRIVAL_ORDER]
    offset_dfs = (
        records.withColumn("topic", F.lit(name)).select(*partition_by, *order_by)
        for name, records in topics.items()
    )
    offset = F.col("topic_offset")
    prev_offset = F.col("previous")
    with_previous = with_running_aggregates(
        reduce(DataFrame.unionByName, offset_dfs),
        partition_by,
        order_by,
        previous=max_before(offset),
    )
    return with_previous.where(offset - 1 > prev_offset).select(
        *partition_by,
        (prev_offset + 1).alias("first_missing"),
        (offset - 1).alias("last_missing"),
        (offset - prev_offset - 1).alias("missing_count"),
        F.col("received_at").alias("resumed_at"),
    )


def compute_source_coverage(
    lines: DataFrame, records: DataFrame, archive: DataFrame, loaded: DataFrame
) -> DataFrame:
    """Report each meter id's presence in the exports, topic, archive and loaded table."""
    sources = {
        "export": parse_by_position(lines).select(METER),
        "topic": records.select(F.col("msg_key").alias(METER)),
        "archive": archive.select(METER),
        "loaded": loaded.select(METER),
    }
    tagged = (ids.withColumn("source", F.lit(name)) for name, ids in sources.items())
    per_meter = (
        reduce(DataFrame.unionByName, tagged).where(F.col(METER) != "").groupBy(METER)
    )
    counts = per_meter.agg(
        *(
            F.count_if(F.col("source") == name).alias(f"{name}_count")
            for name in sources
        )
    )
    source_count = sum((F.col(f"{name}_count") > 0).cast("int") for name in sources)
    summary = {"is_loaded": F.col("loaded_count") > 0, "source_count": source_count}
    return counts.withColumns(summary).drop("loaded_count")


def reconcile_with_export(records: DataFrame, periods: DataFrame) -> DataFrame:
    """Reconcile streamed volumes with the export's daily readings for the topic's gas days."""
    join_keys = [METER, "gas_day"]
    readings = decode_readings(records, [METER, START, RAW_VOLUME]).dropna(
        subset=[METER, START]
    )
    projected = readings.select(METER, START, RAW_VOLUME, *ARRIVAL_ORDER)
    per_day = last_per_key(projected, [METER, START], ARRIVAL_ORDER).groupBy(
        METER, gas_day(START).alias("gas_day")
    )
    topic_daily, metrics = measured_checkpoint(
        per_day.agg(F.sum(RAW_VOLUME).alias("topic_volume")),
        days=collect_epoch_days("gas_day"),
    )
    # The export spans far more days than the topic, so use a filter that is pushed down to the scan.
    versions = get_daily_versions(periods).where(
        is_in_epoch_days("gas_day", metrics["days"])
    )
    export_daily = get_latest_daily_versions(versions, RAW_VOLUME).select(
        *join_keys, F.col(RAW_VOLUME).alias("export_volume")
    )

    topic_volume = F.col("topic_volume")
    export_volume = F.col("export_volume")
    status = (
        F.when(export_volume.isNull(), "topic_only")
        .when(topic_volume.isNull(), "export_only")
        .when(F.abs(topic_volume - export_volume) <= VOLUME_TOLERANCE, "match")
        .otherwise("mismatch")
    )
    joined = topic_daily.join(export_daily, join_keys, "full")
    return joined.where(F.coalesce(topic_volume, export_volume).isNotNull()).withColumn(
        "status", status
    )


def _infer_json_type(tagged_value: Column) -> Column:
    first_char = F.substring(tagged_value, 1, 1)
    return (
        F.when(first_char == "s", "string")
        .when(first_char.isin("t", "f"), "boolean")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char.isNull(), "null")
        .otherwise("number")
    )
