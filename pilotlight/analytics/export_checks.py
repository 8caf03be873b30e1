"""Data-quality reports on the lines of the CSV exports."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pilotlight.functions.delimited import null_if_empty, unquote
from pilotlight.functions.numbers import is_integer, is_number
from pilotlight.operators import export_lines
from pilotlight.operators.cleaning import Step, clean, parse_numbers, parse_periods
from pilotlight.operators.joins import semi_join
from pilotlight.schema import END, ENERGY, MEASURES, METER, PERIOD, START
from pilotlight.workspace import checkpoint


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Infer each file's column types and count non-null, null and leading-zero values."""
    names = F.posexplode(export_lines.parse_header_names(F.col("line_text"))).alias(
        "place", "name"
    )
    columns = lines.where(export_lines.is_header()).select("file_name", names)

    value = F.col("value")
    cells = export_lines.with_fields(lines.where(export_lines.is_data())).select(
        "file_name", F.posexplode("fields").alias("place", "value")
    )
    column_stats = (
        cells.withColumn("value", null_if_empty(unquote(value)))
        .groupBy("file_name", "place")
        .agg(
            F.count("*").alias("lines"),
            F.count(value).alias("values"),
            F.bool_and(is_integer(value)).alias("all_integers"),
            F.bool_and(is_number(value)).alias("all_numbers"),
            F.count_if(value.rlike(r"\A *+0\d++ *+\z")).alias("leading_zeros"),
        )
    )
    inferred_type = F.when(F.col("all_integers"), "integer").when(
        F.col("all_numbers"), "number"
    )
    # Every line has a first field, so the largest per-column count is the file's line count.
    line_count = F.zeroifnull(F.max("lines").over(Window.partitionBy("file_name")))
    return columns.join(column_stats, ["file_name", "place"], "left").select(
        "file_name",
        (F.col("place") + 1).alias("column_no"),
        F.col("name").alias("column_name"),
        inferred_type.otherwise("text").alias("inferred_type"),
        F.zeroifnull("values").alias("value_count"),
        (line_count - F.zeroifnull("values")).alias("null_count"),
        F.zeroifnull("leading_zeros").alias("leading_zero_count"),
    )


def audit_files(lines: DataFrame) -> DataFrame:
    """Report each file's header validity, line counts, duplicates, meter count and time range."""
    is_valid_header = export_lines.is_header() & export_lines.matches_declared_header(
        F.col("line_text")
    )
    distinct_lines = lines.groupBy("file_name", "line_text").agg(
        F.bool_or(is_valid_header).alias("header_ok"),
        F.count_if(export_lines.is_data()).alias("copies"),
    )
    copies = F.col("copies")
    data_lines = distinct_lines.withColumn(
        "line_text", F.when(copies > 0, F.col("line_text"))
    )
    readings = parse_periods(export_lines.with_declared_fields(data_lines))
    is_undated = F.col(START).isNull() | F.col(END).isNull()
    return readings.groupBy("file_name").agg(
        F.bool_or("header_ok").alias("header_ok"),
        F.sum(copies).alias("data_lines"),
        (F.sum(copies) - F.count_if(copies > 0)).alias("repeated_lines"),
        F.count_distinct(METER).alias("meter_count"),
        F.sum(F.when(is_undated, copies).otherwise(0)).alias("undated_lines"),
        F.min(START).alias("first_start"),
        F.max(END).alias("last_end"),
    )


def find_conflicting_readings(lines: DataFrame) -> DataFrame:
    """Find meter periods with conflicting measure values in the exports.

    Distinct counts multiply the number of shuffled rows, so a cheaper aggregation first narrows
    the input to the few periods in which any measure differs.
    """
    period_key = [METER, *PERIOD]
    parsed = parse_numbers(parse_periods(export_lines.parse_by_header(lines)), MEASURES)
    readings = checkpoint(parsed.select("file_name", *period_key, *MEASURES)).dropna(
        subset=period_key
    )
    conflict_checks = (
        (F.min(name) != F.max(name)) | F.count(name).between(1, F.count("*") - 1)
        for name in MEASURES
    )
    flagged = readings.groupBy(*period_key).agg(
        reduce(or_, conflict_checks).alias("is_disputed")
    )
    conflicts = semi_join(readings, flagged.where("is_disputed"), period_key)
    return conflicts.groupBy(*period_key).agg(
        F.count("*").alias("line_count"),
        F.count_distinct(F.struct(*MEASURES)).alias("variant_count"),
        F.count_distinct("file_name").alias("file_count"),
        F.min(ENERGY).alias("min_energy"),
        F.max(ENERGY).alias("max_energy"),
    )


def compare_cleaning_chains(
    readings: DataFrame, chains: Mapping[str, Sequence[str | Step]]
) -> DataFrame:
    """Count the readings remaining per meter after each named chain of cleaning steps."""
    readings = checkpoint(readings)
    results = (
        clean(readings, steps).select(
            F.lit(name).alias("chain"), F.col(METER).cast("string")
        )
        for name, steps in chains.items()
    )
    per_meter = reduce(DataFrame.unionByName, results).groupBy("chain", METER)
    return per_meter.agg(F.count("*").alias("reading_count"))
