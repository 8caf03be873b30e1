"""Text file readers. A path may be a file, a folder, a glob or a list of those."""

import io
import re
from collections.abc import Callable, Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Spark's CSV reader skips lines that contain only spaces and control characters.
_NON_BLANK_PATTERN = r"[^\x00-\x20]"

_ARROW_UNSUPPORTED_EXTENSIONS = (".deflate", ".gzip", ".lz4", ".snappy", ".zstd")


def list_files(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Return the ``file_path`` URI of each non-empty file."""
    files_df = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    return files_df.select("_metadata.file_path")


def to_glob_escaped_path(file_path: str) -> str:
    """Decode a file URI and escape glob characters so Spark's readers treat it literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(file_path))


def read_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read lines with their file path, split offset and a ``place`` that increases in the split."""
    return spark.read.text(path, recursiveFileLookup=True).select(
        "_metadata.file_path",
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"),
        F.col("value").alias("line_text"),
    )


def has_content() -> Column:
    """Return a predicate that is true if the CSV reader considers ``line_text`` non-blank."""
    return F.col("line_text").rlike(_NON_BLANK_PATTERN)


def read_first_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Return the first non-blank ``line_text`` for each ``file_path``.

    Spark's readers cannot stop early, so executors open the files through Arrow and read only that
    line. Falls back to a Spark scan if Arrow cannot access or decompress the files.
    """
    files_df = list_files(spark, path)
    read_first_line = _make_first_line_reader()

    def add_first_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines = pa.array(
                map(read_first_line, batch["file_path"].to_pylist()), pa.string()
            )
            yield batch.append_column("line_text", lines)

    if _is_arrow_readable(files_df.inputFiles()):
        return files_df.mapInArrow(
            add_first_lines, "file_path string, line_text string"
        ).dropna()
    lines_df = read_lines(spark, path).where((F.col("block") == 0) & has_content())
    return lines_df.groupBy("file_path").agg(
        F.min_by("line_text", "place").alias("line_text")
    )


def _is_arrow_readable(file_paths: list[str]) -> bool:
    try:
        for sample_path in file_paths[:1]:
            _make_first_line_reader()(sample_path)
    except (OSError, pa.ArrowException):
        return False
    return not any(path.endswith(_ARROW_UNSUPPORTED_EXTENSIONS) for path in file_paths)


def _make_first_line_reader() -> Callable[[str], str | None]:
    """Return a function that reads a file's first non-blank line.

    Nested functions are serialized by value, so executors do not need this package installed.
    """

    def read_first_line(file_path: str) -> str | None:
        uri = quote(re.sub("^s3[an]:", "s3:", file_path), safe="%/:@")
        fs, fs_path = FileSystem.from_uri(uri)
        with io.TextIOWrapper(
            fs.open_input_stream(fs_path), "utf-8-sig", "replace"
        ) as lines:
            return next(
                (
                    line.rstrip("\n")
                    for line in lines
                    if re.search(_NON_BLANK_PATTERN, line)
                ),
                None,
            )

    return read_first_line
