"""Relational database tables accessed over JDBC."""

import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from functools import partial, reduce
from itertools import product
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pilotlight.sources.tables import DELETED, MicroBatch, write_and_count

# The widest VARCHAR that both PostgreSQL and Derby accept.
MAX_VARCHAR_LENGTH = 32_672
MAX_VARCHAR_TYPE = f"VARCHAR({MAX_VARCHAR_LENGTH})"

# Database types that staged strings are not implicitly converted to, mapped to the required cast.
TEXT_CASTS = {"VARCHAR": MAX_VARCHAR_TYPE, "JSON": "JSON", "JSONB": "JSONB"}

# Rows per database round trip, for writes and reads respectively.
TRANSFER_OPTIONS = {"batchsize": "10000", "fetchsize": "10000"}
STAGING_ATTEMPTS = 3


class _StoredColumn(NamedTuple):
    quoted_name: str
    kind: str
    width: int


class _Database:
    """Driver-side JDBC connection for SQL statements only; executors transfer the row data."""

    def __init__(self, connection):
        self._connection = connection
        connection.setAutoCommit(False)

    def execute(self, sql: str, *parameters: object) -> None:
        with closing(self._prepare(sql, parameters)) as statement:
            statement.execute()

    def has_row(self, sql: str, *parameters: object) -> bool:
        with closing(self._prepare(sql, parameters)) as statement:
            return statement.executeQuery().next()

    def count(self, table: str) -> int:
        with closing(self._prepare(f"SELECT COUNT(*) FROM {table}", ())) as statement:
            result = statement.executeQuery()
            result.next()
            return result.getLong(1)

    def has_table(self, name: str) -> bool:
        metadata = self._connection.getMetaData()
        normalized_name = (
            name.upper() if metadata.storesUpperCaseIdentifiers() else name.lower()
        )
        schema, _, table = normalized_name.rpartition(".")
        schema = schema or self._connection.getSchema()
        with closing(metadata.getTables(None, schema, table, None)) as tables:
            while tables.next():
                if tables.getString("TABLE_NAME") == table:
                    return True
        return False

    def columns(self, table: str) -> dict[str, _StoredColumn]:
        """Return the table's column metadata, keyed by lowercase column name."""
        with closing(
            self._prepare(f"SELECT * FROM {table} WHERE 1 = 0", ())
        ) as statement:
            metadata = statement.executeQuery().getMetaData()
            names = {
                i: metadata.getColumnName(i)
                for i in range(1, metadata.getColumnCount() + 1)
            }
            return {
                name.lower(): _StoredColumn(
                    _quote_identifier(name),
                    metadata.getColumnTypeName(i).upper(),
                    metadata.getPrecision(i),
                )
                for i, name in names.items()
            }

    def commit(self) -> None:
        self._connection.commit()

    def rollback(self) -> None:
        self._connection.rollback()

    def _prepare(self, sql: str, parameters: Sequence[object]):
        statement = self._connection.prepareStatement(sql)
        for index, value in enumerate(parameters, start=1):
            statement.setObject(index, value)
        return statement


@dataclass(frozen=True)
class _TransferSql:
    """Builder for the SQL that loads staged rows (``s``) into the target table (``t``)."""

    target: str
    staging: str
    columns: Mapping[str, str]
    values: Mapping[str, str]
    texts: Sequence[str]

    def insert(self, condition: str = "1 = 1") -> list[str]:
        columns = ", ".join(self.columns.values())
        values = ", ".join(self.values.values())
        select_sql = f"SELECT {values} FROM {self.staging} s WHERE {condition}"
        return [f"INSERT INTO {self.target} ({columns}) {select_sql}"]

    def replace(self) -> list[str]:
        return [f"DELETE FROM {self.target}", *self.insert()]

    def merge(self, key: Sequence[str]) -> list[str]:
        """Build upsert statements per null pattern of the key, so each can use the key index."""
        null_masks = (
            dict(zip(key, nulls)) for nulls in product((False, True), repeat=len(key))
        )
        return [
            statement
            for null_mask in null_masks
            for statement in self._merge(null_mask)
        ]

    def _merge(self, null_mask: Mapping[str, bool]) -> list[str]:
        staging_filter = " AND ".join(
            f"s.{_quote_identifier(name)} IS {'NULL' if is_null else 'NOT NULL'}"
            for name, is_null in null_mask.items()
        )
        key_match = " AND ".join(
            f"t.{self.columns[name]} IS NULL" if is_null else self._is_same(name)
            for name, is_null in null_mask.items()
        )
        update_cols = [
            name for name in self.columns if name not in null_mask
        ] or self.columns
        updates = ", ".join(
            f"{self.columns[name]} = {self.values[name]}" for name in update_cols
        )
        is_deleted = f"s.{_quote_identifier(DELETED)}"
        merge_sql = (
            f"MERGE INTO {self.target} t USING {self.staging} s ON {key_match} AND {staging_filter}"
            f" WHEN MATCHED AND {is_deleted} = 1 THEN DELETE"
            f" WHEN MATCHED THEN UPDATE SET {updates}"
        )
        # Insert new rows separately: Derby skips CHECK constraints for rows inserted by MERGE.
        is_new = f"NOT EXISTS (SELECT 1 FROM {self.target} t WHERE {key_match})"
        return [
            merge_sql,
            *self.insert(f"{is_deleted} = 0 AND {staging_filter} AND {is_new}"),
        ]

    def _is_same(self, name: str) -> str:
        target_col = f"t.{self.columns[name]}"
        value = self.values[name]
        # Some databases ignore trailing spaces when comparing strings.
        same_length = (
            f" AND LENGTH({target_col}) = LENGTH({value})" if name in self.texts else ""
        )
        return f"{target_col} = {value}{same_length}"


@dataclass(frozen=True)
class JdbcTable:
    """A :class:`~pilotlight.sources.tables.Table` in a database that supports standard ``MERGE``.

    Spark commits JDBC writes per task, so a failed or retried task could leave partial or
    duplicate data. To avoid this, executors write to a staging table, and a single transaction
    loads its rows into the target and records the batch. An existing target keeps its keys,
    defaults and column types, including ``jsonb``, even when overwritten. Strings are never
    truncated: the write fails if a value does not fit its column.

    ``options`` are passed to Spark's JDBC source and to the connection, and may specify a
    ``driver`` class. ``split_by`` names a string column, such as the meter id, whose last digit
    partitions reads across parallel tasks. ``writers`` is the number of connections used to write
    the staging table.
    """

    url: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    split_by: str | None = None
    writers: int = 8

    def exists(self, spark: SparkSession) -> bool:
        with self._connect(spark) as database:
            return database.has_table(self.name)

    def holds(self, spark: SparkSession, batch: MicroBatch) -> bool:
        query = f"SELECT 1 FROM {self._ledger} WHERE stream_id = ? AND batch_no >= ?"
        with self._connect(spark) as database:
            return database.has_table(self._ledger) and database.has_row(query, *batch)

    def read(self, spark: SparkSession) -> DataFrame:
        with self._connect(spark) as database:
            columns = database.columns(self.name)
        # Databases cannot compare CLOB values, so disable predicate pushdown for tables with them.
        can_push_down = all(column.kind != "CLOB" for column in columns.values())
        options = {
            **TRANSFER_OPTIONS,
            "pushDownPredicate": str(can_push_down),
            **self.options,
        }
        predicates = self.split_by and _build_last_digit_predicates(
            columns[self.split_by.lower()].quoted_name
        )
        df = spark.read.jdbc(
            self.url, self.name, predicates=predicates, properties=options
        )
        return df.select(*(F.col(name).alias(name, metadata={}) for name in columns))

    def can_hold(self, rows: DataFrame, key: Sequence[str] = ()) -> Column | None:
        widths = dict.fromkeys(map(str.lower, key), MAX_VARCHAR_LENGTH)
        with self._connect(rows.sparkSession) as database:
            if database.has_table(self.name):
                columns = database.columns(self.name).items()
                widths = {
                    name: column.width
                    for name, column in columns
                    if "CHAR" in column.kind
                }
        length_checks = [
            F.zeroifnull(self._length(name))
            <= min(widths[name.lower()], MAX_VARCHAR_LENGTH)
            for name in _get_string_columns(rows)
            if name.lower() in widths
        ]
        return reduce(and_, length_checks) if length_checks else None

    def append(self, rows: DataFrame, batch: MicroBatch | None = None) -> None:
        self._write(rows, batch, _TransferSql.insert)

    def overwrite(self, rows: DataFrame, batch: MicroBatch | None = None) -> None:
        self._write(rows, batch, _TransferSql.replace)

    def upsert(
        self, rows: DataFrame, key: Sequence[str], batch: MicroBatch | None = None
    ) -> None:
        is_deleted = (
            F.col(DELETED).eqNullSafe(True) if DELETED in rows.columns else F.lit(False)
        )
        flagged_df = rows.withColumn(DELETED, is_deleted.cast("int"))
        self._write(flagged_df, batch, lambda transfer: transfer.merge(key), key)

    def execute(self, spark: SparkSession, statement: str) -> None:
        """Execute and commit a single SQL statement, such as this table's ``CREATE TABLE``."""
        with self._connect(spark) as database:
            database.execute(statement)
            database.commit()

    @property
    def _ledger(self) -> str:
        return f"{self.name}_batches"

    def _length(self, text: str) -> Column:
        """Return the string column's length: UTF-16 code units for Derby, characters otherwise."""
        is_derby = self.url.startswith("jdbc:derby:")
        return F.length(
            F.regexp_replace(text, r"[^\x00-\uFFFF]", "..") if is_derby else text
        )

    @contextmanager
    def _connect(self, spark: SparkSession) -> Iterator[_Database]:
        properties = spark._jvm.java.util.Properties()
        for name, value in self.options.items():
            properties.setProperty(name, value)
        connect = spark._jvm.java.sql.DriverManager.getConnection
        if "driver" in self.options:
            # DriverManager does not see jars that were added by --jars or --packages.
            loader = spark._jvm.java.lang.Thread.currentThread().getContextClassLoader()
            connect = loader.loadClass(self.options["driver"]).newInstance().connect
        with closing(connect(self.url, properties)) as connection:
            database = _Database(connection)
            try:
                yield database
            finally:
                database.rollback()

    def _write(
        self,
        rows: DataFrame,
        batch: MicroBatch | None,
        build_statements: Callable[[_TransferSql], list[str]],
        key: Sequence[str] = (),
    ) -> None:
        spark = rows.sparkSession
        if batch and self.holds(spark, batch):
            return
        data_df = rows.drop(DELETED)
        length_check = self.can_hold(rows, key)
        if length_check is not None:
            error_message = f"table {self.name} cannot hold a text without truncation"
            rows = rows.where(F.assert_true(length_check, error_message).isNull())
        with self._staged(rows) as staging_table, self._connect(spark) as database:
            if not database.has_table(self.name):
                self._create(database, staging_table, data_df, key)
            for statement in build_statements(
                self._transfer(database, staging_table, data_df)
            ):
                database.execute(statement)
            if batch:
                self._record(database, batch)
            database.commit()

    @contextmanager
    def _staged(self, rows: DataFrame) -> Iterator[str]:
        """Write ``rows`` to a new staging table, yield its name and drop it on exit.

        If an executor is lost just after a task commits, the task is retried and writes duplicate
        rows. The table's row count then exceeds Spark's, and staging is retried with a new table.
        """
        spark = rows.sparkSession
        options = {**TRANSFER_OPTIONS, **self.options}
        rows = rows.repartition(self.writers)
        for _ in range(STAGING_ATTEMPTS):
            staging_table = f"{self.name}_stage_{uuid.uuid4().hex[:12]}"
            try:
                row_count = write_and_count(
                    partial(_fill, self.url, staging_table, options), rows
                )
                with self._connect(spark) as database:
                    counts_match = database.count(staging_table) == row_count
                if counts_match:
                    yield staging_table
                    return
            finally:
                with self._connect(spark) as database:
                    if database.has_table(staging_table):
                        database.execute(f"DROP TABLE {staging_table}")
                        database.commit()
        raise RuntimeError(
            f"the rows staged for {self.name} keep differing from those written"
        )

    def _create(
        self,
        database: _Database,
        staging_table: str,
        rows: DataFrame,
        key: Sequence[str],
    ) -> None:
        columns = ", ".join(
            (
                f"CAST({_quote_identifier(name)} AS {MAX_VARCHAR_TYPE}) AS {_quote_identifier(name)}"
                if name in key and dtype == "string"
                else _quote_identifier(name)
            )
            for name, dtype in rows.dtypes
        )
        database.execute(
            f"CREATE TABLE {self.name} AS SELECT {columns} FROM {staging_table} WITH NO DATA"
        )
        if key:
            index_name = f"{self.name.rpartition('.')[2]}_key"
            database.execute(
                f"CREATE INDEX {index_name} ON {self.name} ({', '.join(map(_quote_identifier, key))})"
            )

    def _transfer(
        self, database: _Database, staging_table: str, rows: DataFrame
    ) -> _TransferSql:
        target_cols = database.columns(self.name)
        columns, values = {}, {}
        for name, dtype in rows.dtypes:
            if name.lower() not in target_cols:
                raise ValueError(f"table {self.name} has no column {name}")
            columns[name], target_type, _ = target_cols[name.lower()]
            values[name] = f"s.{_quote_identifier(name)}"
            if dtype == "string" and target_type in TEXT_CASTS:
                values[name] = f"CAST({values[name]} AS {TEXT_CASTS[target_type]})"
        return _TransferSql(
            self.name, staging_table, columns, values, _get_string_columns(rows)
        )

    def _record(self, database: _Database, batch: MicroBatch) -> None:
        if not database.has_table(self._ledger):
            schema_ddl = "stream_id VARCHAR(64) PRIMARY KEY, batch_no BIGINT"
            database.execute(f"CREATE TABLE {self._ledger} ({schema_ddl})")
        database.execute(
            f"DELETE FROM {self._ledger} WHERE stream_id = ?", batch.stream
        )
        database.execute(f"INSERT INTO {self._ledger} VALUES (?, ?)", *batch)


def _fill(url: str, table: str, options: Mapping[str, str], rows: DataFrame) -> None:
    rows.write.jdbc(url, table, properties=dict(options))


def _get_string_columns(rows: DataFrame) -> list[str]:
    return [name for name, dtype in rows.dtypes if dtype == "string"]


def _quote_identifier(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


def _build_last_digit_predicates(column: str) -> list[str]:
    """Build 11 disjoint partition predicates: one per last digit, plus a catch-all."""
    predicates = [f"{column} LIKE '%{digit}'" for digit in range(10)]
    return [*predicates, f"{column} IS NULL OR NOT ({' OR '.join(predicates)})"]
