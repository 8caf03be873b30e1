"""Loads, backfills and data quality reports over the recorded CSV exports."""

from contextlib import AbstractContextManager
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pilotlight.analytics import export_checks, feeds
from pilotlight.jobs import history, publish, quarantine
from pilotlight.operators import cleaning
from pilotlight.operators.export_lines import parse_by_position
from pilotlight.operators.messages import decode_readings
from pilotlight.operators.windows import REPORT_KEY
from pilotlight.plans.replay import Replay
from pilotlight.schema import METER, READING_FIELDS
from pilotlight.sources.recordings import export_lines, read_table
from pilotlight.sources.tables import DataFrameSource, Table, read_or_empty

CLEANING_CHAINS = {
    "none": [],
    "ids": ["ids"],
    "dedup": ["dedup"],
    "ids,dedup": ["ids", "dedup"],
    "dedup,ids": ["dedup", "ids"],
}


def reading_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a reading topic from the exports and return its decoded messages."""
    replay = Replay(spark)
    topic = replay.topic("readings")
    with recorded_files(replay, data_dir) as export_dir:
        publish.publish_readings(spark, export_dir, topic, replay.table("odd_headers"))
    messages = topic.read(spark).select("msg_key", F.col("payload").cast("string"))
    return decode_readings(messages)


def export_typed_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the exports into a typed table of all readings, partitioned by gas month."""
    replay = Replay(spark)
    table = replay.table("history", partition_by=["gas_month"])
    with recorded_files(replay, data_dir) as export_dir:
        history.convert_exports(spark, export_dir, table)
    return table.read(spark)


def export_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the export lines and return the quarantined ones with their rejection reason."""
    replay = Replay(spark)
    source = DataFrameSource(export_lines(spark, data_dir))
    quarantine_table = replay.table("quarantine")
    quarantine.quarantine_lines(
        spark, source, replay.table("accepted"), quarantine_table
    )
    return quarantine_table.read(spark)


def export_infer_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each file's column types and flag where numeric ids would lose leading zeros."""
    return export_checks.infer_column_types(export_lines(spark, data_dir))


def export_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each file's header, size, duplicates, meters and time range."""
    return export_checks.audit_files(read_table(spark, data_dir, "export_lines"))


def export_conflicting_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find meter periods with conflicting readings in the exports."""
    return export_checks.find_conflicting_readings(export_lines(spark, data_dir))


def numeric_meter_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed readings with a non-negative integer meter id, casting the id to a number."""
    raw_readings = parse_by_position(export_lines(spark, data_dir)).select(
        *READING_FIELDS
    )
    return cleaning.clean(raw_readings, ["ids", "periods", "numbers"])


def cleaning_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare per-meter results for each ordering of the id cleaning and deduplication steps."""
    meters = parse_by_position(export_lines(spark, data_dir)).select(METER)
    return export_checks.compare_cleaning_chains(meters, CLEANING_CHAINS)


def meter_source_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which sources contain each meter: exports, topic, archive and loaded table."""
    table_names = "export_lines", "reading_messages", "conso_json", "conso"
    return feeds.compute_source_coverage(
        *(read_table(spark, data_dir, name) for name in table_names)
    )


def recorded_files(replay: Replay, data_dir: str) -> AbstractContextManager[str]:
    """Return a context manager that yields a temporary directory of the recorded CSV files."""
    return replay.export_folder(read_table(replay.spark, data_dir, "export_lines"))
