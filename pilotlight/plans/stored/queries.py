"""Maintenance of the recorded archive and volume report, and jobs that span all data stores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pilotlight.jobs import history, purge, totals
from pilotlight.operators.cleaning import keep_numeric_ids
from pilotlight.plans.replay import Replay
from pilotlight.schema import METER
from pilotlight.sources.recordings import read_table, get_recording
from pilotlight.sources.tables import DataFrameSource


def volume_report_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact a copy of the volume report to one final total per window and meter."""
    report = Replay(spark).copy_of(
        read_table(spark, data_dir, "volume_total"), "volume_total"
    )
    return totals.compact_volume_report(spark, report)


def consolidated_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consolidate both exports, the archive and the topic into one consumption history table."""
    table_names = "meter_periods", "export_lines", "conso_json", "reading_messages"
    target = Replay(spark).table("history")
    history.consolidate_history(
        spark, *(get_recording(data_dir, name) for name in table_names), target
    )
    return target.read(spark)


def deleted_meter_purge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy each data store, excluding meters deleted on the topic, and return a purge report."""
    replay = Replay(spark)
    sources = {
        name: DataFrameSource(get_recording(data_dir, name).read_verbatim(spark))
        for name in purge.STORES
    }
    targets = {name: replay.table(name) for name in sources}
    return purge.purge_deleted_meters(
        spark, sources["reading_messages"], sources, targets
    )


def filter_nonnegative_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return archived documents with a non-negative integer meter id, casting it to a number."""
    return keep_numeric_ids(_read_archived_documents(spark, data_dir))


def _read_archived_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "conso_json")
