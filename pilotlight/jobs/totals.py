"""Maintenance jobs for the aggregate tables."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pilotlight.functions.times import collect_epoch_days, is_in_epoch_days
from pilotlight.operators.dedup import last_per_key
from pilotlight.operators.periods import get_daily_versions, get_latest_daily_versions
from pilotlight.operators.windows import REPORT_COLUMNS, REPORT_KEY
from pilotlight.schema import ENERGY
from pilotlight.sources.tables import Source, Table
from pilotlight.workspace import measured_checkpoint

log = logging.getLogger(__name__)


def refresh_daily_totals(
    spark: SparkSession, delivery: Source, totals: Table, history: Source | None = None
) -> DataFrame:
    """Recompute and upsert network totals for the gas days in ``delivery``, and return those days.

    ``history`` holds earlier rows of the wide export and may also include the delivery.
    Other days are unchanged, and reprocessing a delivery is idempotent.
    """
    versions_df = get_daily_versions(delivery.read(spark))
    if history:
        (affected_days,) = versions_df.agg(collect_epoch_days("gas_day")).first()
        history_df = get_daily_versions(history.read(spark)).where(
            is_in_epoch_days("gas_day", affected_days)
        )
        versions_df = versions_df.unionByName(history_df)
    grouped_by_day = get_latest_daily_versions(versions_df, ENERGY).groupBy("gas_day")
    daily_totals_df, metrics = measured_checkpoint(
        grouped_by_day.agg(
            F.count("*").alias("meter_count"), F.sum(ENERGY).alias("total_energy")
        ),
        days=F.count("*"),
    )
    totals.upsert(daily_totals_df, ["gas_day"])
    log.info("refreshed the totals of %d gas days", metrics["days"])
    return daily_totals_df.select("gas_day")


def deduplicate_report_rows(report: DataFrame) -> DataFrame:
    """Return the last inserted row per window and meter, with counts of the rows it supersedes.

    ``removed_rows`` counts all superseded rows; ``stale_rows`` counts those with a different total.
    """
    versions_df = report.groupBy(*REPORT_COLUMNS).agg(
        F.max("id").alias("id"), F.count("*").alias("copies")
    )
    latest_df = last_per_key(
        versions_df, REPORT_KEY, ["id"], F.sum("copies").alias("all_rows")
    )
    return latest_df.select(
        "id",
        *REPORT_COLUMNS,
        (F.col("all_rows") - 1).alias("removed_rows"),
        (F.col("all_rows") - F.col("copies")).alias("stale_rows"),
    )


def compact_volume_report(spark: SparkSession, report: Table) -> DataFrame:
    """Deduplicate a report table to which full snapshots were repeatedly appended.

    Keeps only the rows from :func:`deduplicate_report_rows` and returns them with their counts.
    """
    deduplicated_df, metrics = measured_checkpoint(
        deduplicate_report_rows(report.read(spark)),
        kept=F.count("*"),
        removed=F.sum("removed_rows"),
    )
    report.overwrite(deduplicated_df.select("id", *REPORT_COLUMNS))
    log.info(
        "kept %d report rows and removed %d", metrics["kept"], metrics["removed"] or 0
    )
    return deduplicated_df
