"""A table stored as a folder of Parquet files."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pilotlight.operators.dedup import last_per_key
from pilotlight.sources.commits import (
    COMMIT_NO,
    Commit,
    commit_folder,
    committing,
    read_latest_commit,
)
from pilotlight.sources.tables import DELETED, MicroBatch

# Compact this many similarly sized parts into one, so a million writes leave under 100 to read.
PARTS_TO_MERGE = 16

# An active commit, as (commit number, number of writes it contains).
_Part = Sequence[int]


@dataclass(frozen=True)
class ParquetTable:
    """A merge-on-read :class:`~pilotlight.sources.tables.Table` backed by a folder of commits.

    Upserts store only the changed rows, and reads take each key from its latest commit. A
    DataFrame is a snapshot of the table at the time it was read. For tables that receive upserts,
    ``partition_by`` should name key columns, so that filters on them prune partitions.
    """

    path: str
    partition_by: Sequence[str] = ()

    def exists(self, spark: SparkSession) -> bool:
        return read_latest_commit(spark, self.path).number >= 0

    def holds(self, spark: SparkSession, batch: MicroBatch) -> bool:
        return read_latest_commit(spark, self.path).holds(batch)

    def read(self, spark: SparkSession) -> DataFrame:
        last_commit = read_latest_commit(spark, self.path)
        if last_commit.number < 0:
            raise FileNotFoundError(f"no table has been written at {self.path}")
        df = self._read_parts(spark, last_commit, last_commit.details["parts"])
        return df.where(~F.col(DELETED).eqNullSafe(True)).drop(DELETED)

    def can_hold(self, rows: DataFrame, key: Sequence[str] = ()) -> Column | None:
        return None

    def append(self, rows: DataFrame, batch: MicroBatch | None = None) -> None:
        self._write(rows, batch)

    def overwrite(self, rows: DataFrame, batch: MicroBatch | None = None) -> None:
        self._write(rows, batch, replaces_all=True)

    def upsert(
        self, rows: DataFrame, key: Sequence[str], batch: MicroBatch | None = None
    ) -> None:
        self._write(rows, batch, key=key)

    def _read_parts(
        self, spark: SparkSession, last: Commit, parts: Sequence[_Part]
    ) -> DataFrame:
        types = {**last.details["columns"], DELETED: "boolean"}
        schema = (
            "".join(f"`{name}` {dtype}, " for name, dtype in types.items())
            + f"{COMMIT_NO} long"
        )
        folders = (commit_folder(self.path, commit_no) for commit_no, _ in parts)
        df = spark.read.schema(schema).option("basePath", self.path).parquet(*folders)
        if last.details["key"] and len(parts) > 1:
            df = last_per_key(df, last.details["key"], [COMMIT_NO])
        return df.select(*types)

    def _write(
        self,
        rows: DataFrame,
        batch: MicroBatch | None,
        key: Sequence[str] = (),
        replaces_all: bool = False,
    ) -> None:
        last_commit = read_latest_commit(rows.sparkSession, self.path)
        if last_commit.holds(batch):
            return
        metadata = {} if replaces_all else last_commit.details
        columns = dict(rows.drop(DELETED).dtypes)
        if metadata and columns != metadata["columns"]:
            raise ValueError(f"{self.path} holds {metadata['columns']}, not {columns}")

        commit = last_commit.followed_by(
            batch,
            columns=metadata.get("columns", columns),
            key=list(key or metadata.get("key", ())),
            parts=[*metadata.get("parts", ()), (last_commit.number + 1, 1)],
        )
        self._commit(rows, commit)

    def _commit(self, rows: DataFrame, commit: Commit) -> None:
        with committing(rows.sparkSession, self.path, commit) as folder:
            rows.write.partitionBy(*self.partition_by).parquet(folder)
        parts = commit.details["parts"]
        older_parts = parts[:-PARTS_TO_MERGE]
        recent_parts = parts[-PARTS_TO_MERGE:]
        if (
            len(recent_parts) == PARTS_TO_MERGE
            and recent_parts[0][1] <= recent_parts[-1][1]
        ):
            merged_part = commit.number + 1, sum(
                write_count for _, write_count in recent_parts
            )
            merged_df = self._read_parts(rows.sparkSession, commit, recent_parts)
            self._commit(
                merged_df, commit.followed_by(None, parts=[*older_parts, merged_part])
            )
