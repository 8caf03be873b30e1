"""An append-only log of Parquet files that Spark's file source streams in order."""

import re
import time
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pilotlight.sources.commits import COMMIT_NO, committing, read_latest_commit
from pilotlight.sources.files import HadoopFileSystem
from pilotlight.sources.tables import MicroBatch, create_empty_df


@dataclass(frozen=True)
class ParquetLog:
    """A Parquet log with atomic, exactly-once appends, stored as commits numbered from 0."""

    path: str
    schema: StructType | str

    def last_number(self, spark: SparkSession) -> int:
        return read_latest_commit(spark, self.path).number

    def holds(self, spark: SparkSession, batch: MicroBatch) -> bool:
        return read_latest_commit(spark, self.path).holds(batch)

    def read(self, spark: SparkSession, **options: object) -> DataFrame:
        if not HadoopFileSystem(spark, self.path).exists(self.path):
            return create_empty_df(spark, self.schema)
        reader = spark.read.schema(self.schema).options(**options)
        return reader.parquet(self.path, recursiveFileLookup=True)

    def stream(self, spark: SparkSession, **options: object) -> DataFrame:
        HadoopFileSystem(spark, self.path).make_folder(self.path)
        reader = spark.readStream.schema(self.schema).options(**options)
        return reader.parquet(self.path, recursiveFileLookup=True)

    def append(
        self, rows: DataFrame, batch: MicroBatch | None = None, **options: object
    ) -> None:
        """Append rows unless ``batch`` is already committed, passing ``options`` to Spark's writer.

        File streams process files by modification time, so those times are set to increase with
        the numbers in the file paths, and from one append to the next.
        """
        spark = rows.sparkSession
        fs = HadoopFileSystem(spark, self.path)
        last_commit = read_latest_commit(spark, self.path)
        if last_commit.holds(batch):
            return
        commit = last_commit.followed_by(batch)
        with committing(spark, self.path, commit) as folder:
            rows.write.save(folder, "parquet", **options)
            data_files = [
                path for path in fs.below(folder) if path.endswith(".parquet")
            ]
            base_mtime_ms = max(
                time.time_ns() // 10**6, last_commit.details.get("next_stamp", 0)
            )
            for index, path in enumerate(sorted(data_files, key=_extract_numbers)):
                fs.set_modified(path, base_mtime_ms + index)
            commit.details["next_stamp"] = base_mtime_ms + len(data_files)


def append_number() -> Column:
    """Extract each log row's commit number from its file path. Filtering on it prunes files."""
    pattern = rf".*/{COMMIT_NO}=(\d+)/"
    return F.regexp_extract("_metadata.file_path", pattern, 1).try_cast("long")


def _extract_numbers(path: str) -> list[int]:
    return [int(digits) for digits in re.findall(r"\d+", path)]
