"""Readers for recorded data: one Parquet table per topic, export or database table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pilotlight.functions.numbers import finite
from pilotlight.sources.parquet import ParquetTable


@dataclass(frozen=True)
class Recording:
    """A Parquet file, folder or table as a read-only source. NaN and infinity are read as null."""

    path: str

    def read(self, spark: SparkSession) -> DataFrame:
        df = self.read_verbatim(spark)
        finite_cols = {
            name: finite(F.col(name)) for name, dtype in df.dtypes if dtype == "double"
        }
        return df.withColumns(finite_cols) if finite_cols else df

    def read_verbatim(self, spark: SparkSession) -> DataFrame:
        """Read the rows exactly as stored, for jobs that copy them."""
        table = ParquetTable(self.path)
        return (
            table.read(spark) if table.exists(spark) else spark.read.parquet(self.path)
        )


def get_recording(data_dir: str, name: str) -> Recording:
    """Return the source for the recorded table ``name`` in ``data_dir``."""
    return Recording(f"{data_dir}/{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the recorded table ``name``."""
    return get_recording(data_dir, name).read(spark)


def reading_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the messages recorded from the reading topic."""
    return read_table(spark, data_dir, "reading_messages")


def alert_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the messages recorded from the alert topic."""
    return read_table(spark, data_dir, "alert_messages")


def export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the recorded CSV export lines."""
    return read_table(spark, data_dir, "export_lines")


def meter_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the recorded wide meter export."""
    return read_table(spark, data_dir, "meter_periods")
