"""CSV exports: ``;``-separated files with a header, one reading per line.

A path may be a file, a directory or a glob. A large export may be split into part files, each with
the header, under a ``file_name=<name>`` directory; its readings then use that as their file name.
"""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F

from pilotlight.operators import export_lines
from pilotlight.operators.cleaning import parse_numbers, parse_periods
from pilotlight.operators.joins import lookup_join
from pilotlight.schema import READING_FIELDS
from pilotlight.session import get_shuffle_partitions
from pilotlight.sources import text_files
from pilotlight.sources.tables import create_empty_df
from pilotlight.workspace import checkpoint

CSV_FORMAT = {
    "sep": export_lines.SEPARATOR,
    "escape": '"',
    "header": True,
    "recursiveFileLookup": True,
}

# Spark's CSV reader fails on a line with too many fields. With a delimiter that never occurs in
# the data, it only skips headers and blank lines, and the fields are split afterwards.
_NONCHARACTERS = "\uffff\ufffe\ufdd0"
_WHOLE_LINE_FORMAT = CSV_FORMAT | {"sep": _NONCHARACTERS, "quote": ""}
_LINE_SCHEMA = "line_text string"

_NUMBER_TYPES = ("int", "bigint", "decimal", "double")

# Bounds on the target number of lines per part file when writing an export.
MIN_PART_LINES = 4_000
MAX_PART_LINES = 2_000_000

# Placeholder that Spark writes in a directory name for an empty partition value.
_EMPTY_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def read_declared(spark: SparkSession, path: str) -> DataFrame:
    """Read the declared reading fields as strings by position, ignoring header names."""
    return _parse_declared_fields(
        spark.read.options(**_WHOLE_LINE_FORMAT).csv(path, _LINE_SCHEMA)
    )


def read_typed(spark: SparkSession, path: str) -> DataFrame:
    """Like :func:`read_declared`, with periods as timestamps and numbers as unrounded doubles."""
    return read_declared(spark, path).transform(parse_periods).transform(parse_numbers)


def stream_declared(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Like :func:`read_declared`, but as a stream that processes each file in ``folder`` once."""
    reader = spark.readStream.options(**_WHOLE_LINE_FORMAT)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return _parse_declared_fields(reader.csv(folder, _LINE_SCHEMA))


def read_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read all header columns with lowercased names and types inferred from all values.

    A schema is inferred per group of files with the same header, and the groups are unioned by
    name. For exploration only: inference needs extra passes and reads the id ``0042`` as the
    number 42. An empty directory returns an empty DataFrame with the declared columns.
    """
    files_by_header = defaultdict(list)
    headers = read_headers(spark, path)
    for header, file_path in sorted(headers.select("header", "file_path").collect()):
        files_by_header[header].append(text_files.to_glob_escaped_path(file_path))
    if not files_by_header:
        return _parse_declared_fields(create_empty_df(spark, _LINE_SCHEMA))
    file_groups = sorted(files_by_header.values(), key=len, reverse=True)
    readers = [_build_wide_csv_reader(spark, files) for files in file_groups]
    schemas = list(map(_infer_column_types, readers, file_groups))

    def widen_schema(schema: dict[str, str]) -> str:
        column_dtypes = (
            {other[name] for other in schemas if name in other} for name in schema
        )
        return ", ".join(
            f"`{name}` {_find_common_type(dtypes)}"
            for name, dtypes in zip(schema, column_dtypes)
        )

    aligned_dfs = (
        reader.csv(files, widen_schema(schema))
        for reader, files, schema in zip(readers, file_groups, schemas)
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), aligned_dfs
    )


def list_exports(spark: SparkSession, path: str) -> DataFrame:
    """List each file's ``file_path`` and ``file_name`` without opening it."""
    files = text_files.list_files(spark, path)
    return files.withColumn("file_name", _export_name(F.col("file_path")))


def read_headers(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Return ``file_path``, ``header`` and ``file_name`` for each non-blank file."""
    headers = text_files.read_first_lines(spark, path).withColumnRenamed(
        "line_text", "header"
    )
    return headers.withColumn("file_name", _export_name(F.col("file_path")))


def read_named(
    spark: SparkSession, path: str | list[str], wanted: Sequence[str] = READING_FIELDS
) -> DataFrame:
    """Read ``file_name`` and the ``wanted`` fields as strings, resolved by each file's header."""
    # List files for the lines before the headers, so a newly arrived file always has its header.
    lines = spark.read.options(**_WHOLE_LINE_FORMAT).csv(path, _LINE_SCHEMA)
    field_positions = export_lines.find_field_positions(F.col("header"), wanted).alias(
        "places"
    )
    file_layouts = read_headers(spark, path).select(
        "file_path", "file_name", field_positions
    )
    lines_with_positions = lookup_join(
        lines.select("_metadata.file_path", "line_text"), file_layouts, ["file_path"]
    )
    return export_lines.with_fields_at_positions(lines_with_positions, wanted).select(
        "file_name", *wanted
    )


@dataclass(frozen=True)
class ExportLines:
    """Source that reads ``path`` as ``file_name`` (full path), ``line_no`` and ``line_text``."""

    path: str

    def read(self, spark: SparkSession) -> DataFrame:
        # Line positions depend on the input splits, so checkpoint them before using them twice.
        lines = checkpoint(text_files.read_lines(spark, self.path))
        last_line_no = F.sum(F.count("*")).over(
            Window.partitionBy("file_path").orderBy("block")
        )
        line_offset = (last_line_no - F.max("place")).alias("shift")
        block_offsets = lines.groupBy("file_path", "block").agg(line_offset)
        return lookup_join(lines, block_offsets, ["file_path", "block"]).select(
            F.col("file_path").alias("file_name"),
            (F.col("place") + F.col("shift")).alias("line_no"),
            "line_text",
        )


def write_export_files(lines: DataFrame, folder: str, *partition_cols: str) -> None:
    """Write a DataFrame of lines as CSV exports, partitioned by ``partition_cols``.

    Large files are split into parts of roughly the average file size. This avoids task skew on
    write, and also on read, where Spark packs the largest files into the same partition.
    """
    file_key = [*partition_cols, "file_name"]
    num_partitions = get_shuffle_partitions(lines.sparkSession)
    line_count, file_count = lines.agg(
        F.count("*"), F.count_distinct("file_name")
    ).first()
    lines_per_part = min(
        max(line_count // max(file_count, num_partitions), MIN_PART_LINES),
        MAX_PART_LINES,
    )
    lines_with_part = lines.withColumn(
        "part", F.floor(F.col("line_no") / lines_per_part)
    )
    part_key = [*file_key, "part"]
    text = F.col("line_text")

    # Readers treat the first line as the header, so a lone delimiter serves as an empty header.
    part_header = F.max(F.when(export_lines.is_header(), text))
    file_header = F.max(part_header).over(Window.partitionBy(*file_key))
    headers = lines_with_part.groupBy(*part_key).agg(
        F.coalesce(file_header, F.lit(export_lines.SEPARATOR)).alias("line_text")
    )
    output_lines = headers.unionByName(
        lines_with_part.where(export_lines.is_data()), allowMissingColumns=True
    )
    # Quote tab-only lines so they keep their value and are not skipped as blank.
    quoted_text = F.concat(F.lit('"'), text, F.lit('"'))
    output_text = F.when(text_files.has_content(), text).otherwise(quoted_text)
    (
        output_lines.repartition(num_partitions, *part_key)
        .sortWithinPartitions(*part_key, "line_no")
        .select(*part_key, output_text)
        .write.partitionBy(*part_key)
        .option("maxRecordsPerFile", 0)
        .text(folder)
    )


def _parse_declared_fields(lines: DataFrame) -> DataFrame:
    return export_lines.with_declared_fields(lines).select(*READING_FIELDS)


def _build_wide_csv_reader(spark: SparkSession, files: list[str]) -> DataFrameReader:
    """Build a CSV reader with ``maxColumns`` large enough for the longest line in ``files``."""
    (max_line_bytes,) = (
        spark.read.text(files).agg(F.max(F.octet_length("value"))).first()
    )
    return spark.read.options(**CSV_FORMAT, maxColumns=max_line_bytes + 1)


def _infer_column_types(reader: DataFrameReader, files: list[str]) -> dict[str, str]:
    df = reader.csv(files, inferSchema=True)
    return {name.lower().replace("`", "``"): dtype for name, dtype in df.dtypes}


def _find_common_type(dtypes: set[str]) -> str:
    """Return a common type that all the inferred types can be widened to."""
    if len(dtypes) == 1:
        return next(iter(dtypes))
    if dtypes == {"int", "bigint"}:
        return "bigint"
    return (
        "double"
        if all(dtype.startswith(_NUMBER_TYPES) for dtype in dtypes)
        else "string"
    )


def _export_name(file_path: Column) -> Column:
    """Return a file's export name: its ``file_name=`` partition value, or else its base name."""
    partition_value = F.substring_index(
        F.substring_index(file_path, "/file_name=", -1), "/", 1
    )
    decoded_name = F.when(partition_value == _EMPTY_PARTITION, "").otherwise(
        _unescape(_unescape(partition_value))
    )
    name_from_partition = F.when(file_path.contains("/file_name="), decoded_name)
    return name_from_partition.otherwise(
        _unescape(F.substring_index(file_path, "/", -1))
    )


def _unescape(text: Column) -> Column:
    """Decode one layer of percent-encoding; URIs and partition directory names each add one."""
    decoded = F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))
    return F.coalesce(F.when(text.contains("%"), decoded), text)
