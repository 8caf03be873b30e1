"""Common interfaces and helpers for database-backed and file-backed tables."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple, Protocol

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Optional boolean tombstone column for ``upsert``; when true, the row's key is deleted.
DELETED = "is_deleted"


class MicroBatch(NamedTuple):
    """Identifier of a stream's micro-batch. Sinks skip batches they have already committed."""

    stream: str
    number: int


class Source(Protocol):
    """A data source for batch jobs."""

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the current contents of the source."""


@dataclass(frozen=True)
class DataFrameSource:
    """A source that wraps an existing DataFrame."""

    rows: DataFrame

    def read(self, spark: SparkSession) -> DataFrame:
        return self.rows


class Table(Source, Protocol):
    """A table with atomic writes, created on first write."""

    def exists(self, spark: SparkSession) -> bool:
        """Return whether the table has been created."""

    def holds(self, spark: SparkSession, batch: MicroBatch) -> bool:
        """Return whether ``batch`` has already been committed."""

    def can_hold(self, rows: DataFrame, key: Sequence[str] = ()) -> Column | None:
        """Return a predicate checking that strings fit their columns, or None if unbounded."""

    def append(self, rows: DataFrame, batch: MicroBatch | None = None) -> None:
        """Append rows to the table."""

    def overwrite(self, rows: DataFrame, batch: MicroBatch | None = None) -> None:
        """Replace all rows. ``rows`` may be derived from the table's current contents."""

    def upsert(
        self, rows: DataFrame, key: Sequence[str], batch: MicroBatch | None = None
    ) -> None:
        """Upsert rows by ``key`` using null-safe equality. Keys must be unique within ``rows``."""


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins with it are optimized away."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    null_cols = (F.lit(None).cast(field.dataType).alias(field.name) for field in fields)
    return spark.range(0).where(F.lit(False)).select(*null_cols)


def read_or_empty(
    spark: SparkSession, table: Table, schema: StructType | str
) -> DataFrame:
    """Read ``table``, or return an empty DataFrame with ``schema`` if it does not exist yet."""
    return table.read(spark) if table.exists(spark) else create_empty_df(spark, schema)


def write_and_count(write: Callable[[DataFrame], None], rows: DataFrame) -> int:
    """Call ``write`` on ``rows`` and return the row count, observed in the same pass."""
    observation = Observation()
    write(rows.observe(observation, F.count("*").alias("rows")))
    return observation.get["rows"]
