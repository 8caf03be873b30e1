"""Contract tests for Parquet and JDBC tables. The JDBC tests use an embedded Derby database."""

import shutil
from dataclasses import replace
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from pilotlight.sources import jdbc, parquet
from pilotlight.sources.files import HadoopFileSystem
from pilotlight.sources.tables import MicroBatch, read_or_empty, write_and_count
from tests.compare import sort_rows, to_sorted_tuples
from tests.rows import at, frame

SCHEMA = "meter string, slot string, total double, seen timestamp"
KEY_COLUMNS = ["meter", "slot"]
INITIAL_ROWS = [
    (None, None, 1.0, at()),
    ("0042", None, None, None),
    ("é 7", "a", 3.0, at(0.000001)),
]


@pytest.fixture(params=["parquet", "database"])
def table(request, replay):
    if request.param == "parquet":
        return replay.table("report")
    return replay.database_table("report", split_by="meter")


@pytest.fixture
def database(replay):
    return replay.database_table("report", split_by="meter")


def test_append_and_overwrite(spark, table):
    assert not table.exists(spark)
    assert to_sorted_tuples(read_or_empty(spark, table, SCHEMA)) == []
    table.append(frame(spark, INITIAL_ROWS, SCHEMA))
    assert write_and_count(table.append, frame(spark, INITIAL_ROWS, SCHEMA)) == 3
    assert to_sorted_tuples(table.read(spark)) == sort_rows(INITIAL_ROWS * 2)
    table.overwrite(table.read(spark).where("meter = '0042'").distinct())
    assert to_sorted_tuples(table.read(spark)) == [INITIAL_ROWS[1]]
    assert write_and_count(table.overwrite, frame(spark, [], SCHEMA)) == 0
    assert to_sorted_tuples(table.read(spark)) == []


def test_upsert_matches_null_keys_and_applies_deletes(spark, table):
    table.upsert(frame(spark, INITIAL_ROWS, SCHEMA), KEY_COLUMNS)
    changes = [
        (None, None, None, at(1), False),
        (None, "a", 5.0, None, None),
        ("é 7", "a", None, None, True),
        ("never there", "a", None, None, True),
    ]
    table.upsert(frame(spark, changes, f"{SCHEMA}, is_deleted boolean"), KEY_COLUMNS)
    assert to_sorted_tuples(table.read(spark)) == [
        changes[0][:4],
        changes[1][:4],
        INITIAL_ROWS[1],
    ]


def test_micro_batch_writes_are_idempotent(spark, table):
    df = frame(spark, INITIAL_ROWS[:1], SCHEMA)
    assert not table.holds(spark, MicroBatch("one", 0))
    for batch in [("one", 0), ("one", 0), ("one", 1), ("other", 0), ("one", 1)]:
        table.append(df, MicroBatch(*batch))
    assert table.read(spark).count() == 3
    assert table.holds(spark, MicroBatch("one", 1)) and not table.holds(
        spark, MicroBatch("other", 1)
    )


def test_failed_write_leaves_table_unchanged(spark, table):
    df = frame(spark, INITIAL_ROWS, SCHEMA)
    table.append(df)
    failing_expr = F.when(F.col("total") == 3, F.raise_error("disk full")).otherwise(
        F.col("total")
    )
    with pytest.raises(Exception, match="disk full"):
        table.overwrite(
            df.repartition(3).withColumn("total", failing_expr), MicroBatch("one", 0)
        )
    assert to_sorted_tuples(table.read(spark)) == INITIAL_ROWS
    assert not table.holds(spark, MicroBatch("one", 0))


def test_parquet_reads_have_snapshot_isolation(spark, replay):
    table = replay.copy_of(frame(spark, INITIAL_ROWS, SCHEMA), "report")
    snapshot_df = table.read(spark)
    table.overwrite(frame(spark, [], SCHEMA))
    assert to_sorted_tuples(snapshot_df) == INITIAL_ROWS


def test_parquet_table_does_not_require_superseded_commits(spark, tmp_path):
    table = parquet.ParquetTable(str(tmp_path / "all"))
    for rows in (INITIAL_ROWS, INITIAL_ROWS[:1]):
        table.overwrite(frame(spark, rows, SCHEMA))
    shutil.copytree(
        table.path, tmp_path / "kept", ignore=shutil.ignore_patterns("commit_no=0")
    )
    vacuumed_table = parquet.ParquetTable(str(tmp_path / "kept"))
    vacuumed_table.append(frame(spark, INITIAL_ROWS[1:], SCHEMA))
    assert to_sorted_tuples(vacuumed_table.read(spark)) == INITIAL_ROWS


def test_parquet_table_rejects_schema_mismatch_and_read_before_first_write(
    spark, replay
):
    with pytest.raises(FileNotFoundError):
        replay.table("report").read(spark)
    table = replay.copy_of(frame(spark, INITIAL_ROWS, SCHEMA), "report")
    with pytest.raises(ValueError, match="holds"):
        table.append(spark.range(1))


def test_parquet_compaction_does_not_restore_deleted_rows(spark, replay, monkeypatch):
    monkeypatch.setattr(parquet, "PARTS_TO_MERGE", 2)
    table = replay.table("report", partition_by=["slot"])
    for batch_id in range(6):
        rows = [
            ("a", "007", float(batch_id), None, False),
            ("b", None, 0.0, None, batch_id == 5),
        ]
        table.upsert(
            frame(spark, rows, f"{SCHEMA}, is_deleted boolean"),
            KEY_COLUMNS,
            MicroBatch("one", batch_id),
        )
    result_df = table.read(spark)
    assert len({Path(path).parent.parent for path in result_df.inputFiles()}) == 2
    assert to_sorted_tuples(result_df) == [("a", "007", 5.0, None)]
    assert table.holds(spark, MicroBatch("one", 5))


def test_parquet_table_detects_concurrent_writer(spark, replay, monkeypatch):
    table = replay.copy_of(frame(spark, INITIAL_ROWS, SCHEMA), "report")
    original_move = HadoopFileSystem.move

    def move_after_concurrent_commit(fs, source, target):
        Path(urlparse(target).path, "part").mkdir(parents=True)
        original_move(fs, source, target)

    monkeypatch.setattr(HadoopFileSystem, "move", move_after_concurrent_commit)
    with pytest.raises(RuntimeError, match="at the same time"):
        table.append(frame(spark, INITIAL_ROWS, SCHEMA))


def test_jdbc_writes_preserve_existing_schema_and_constraints(spark, database):
    columns_ddl = "id INT GENERATED ALWAYS AS IDENTITY, meter VARCHAR(5) PRIMARY KEY, note VARCHAR(9)"
    database.execute(spark, f"CREATE TABLE {database.name} ({columns_ddl})")
    database.overwrite(frame(spark, [("0042", None)], "meter string, note string"))
    database.upsert(
        frame(spark, [("0042", "seen")], "meter string, note string"), ["meter"]
    )
    for invalid_batch in ([("7",), ("0042",)], [("7",), ("far too long",)]):
        with pytest.raises(Exception, match="duplicate key|truncation"):
            database.append(frame(spark, invalid_batch, "meter string"))
    with pytest.raises(ValueError, match="no column total"):
        database.append(frame(spark, [(1.0,)], "total double"))
    assert to_sorted_tuples(database.read(spark)) == [(1, "0042", "seen")]


@pytest.mark.parametrize("totals", [(1.0, 99.0), (99.0, 1.0)])
def test_jdbc_upsert_enforces_check_constraints_in_any_row_order(
    spark, database, totals
):
    columns_ddl = "meter VARCHAR(5) PRIMARY KEY, total DOUBLE CHECK (total < 10)"
    database.execute(spark, f"CREATE TABLE {database.name} ({columns_ddl})")
    df = frame(spark, zip("ab", totals), "meter string, total double")
    with pytest.raises(Exception, match="check constraint"):
        replace(database, writers=1).upsert(df, ["meter"])
    assert to_sorted_tuples(database.read(spark)) == []


def test_jdbc_staging_task_retry_does_not_duplicate_rows(spark, database, monkeypatch):
    original_fill = jdbc._fill

    def fill_and_simulate_task_retry(url, staging_table, options, df):
        monkeypatch.undo()
        original_fill(url, staging_table, options, df)
        frame(spark, INITIAL_ROWS[:1], SCHEMA).write.jdbc(
            url, staging_table, mode="append"
        )

    monkeypatch.setattr(jdbc, "_fill", fill_and_simulate_task_retry)
    database.append(frame(spark, INITIAL_ROWS, SCHEMA))
    assert to_sorted_tuples(database.read(spark)) == INITIAL_ROWS
    table_names_df = spark.read.jdbc(database.url, "SYS.SYSTABLES").select("TABLENAME")
    assert [
        name for (name,) in to_sorted_tuples(table_names_df) if "STAGE" in name
    ] == []


def test_jdbc_rejects_oversized_strings_instead_of_truncating(spark, database):
    with pytest.raises(Exception, match="without truncation"):
        database.upsert(
            frame(spark, [("x" * (jdbc.MAX_VARCHAR_LENGTH + 1),)], "meter string"),
            ["meter"],
        )


def test_jdbc_connection_uses_configured_driver_class(spark, database):
    with pytest.raises(Exception, match="ClassNotFound"):
        replace(database, options={"driver": "made.up.Class"}).exists(spark)
