"""Jobs that maintain the reading history and version history tables."""

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pilotlight.functions.times import gas_day
from pilotlight.jobs.archive import DOCUMENT
from pilotlight.operators.cleaning import parse_numbers, parse_periods, round_measures
from pilotlight.operators.dedup import last_per_key
from pilotlight.operators.export_lines import parse_by_header
from pilotlight.operators.joins import anti_join
from pilotlight.operators.messages import decode_readings
from pilotlight.operators.periods import (
    MODIFIED_AT,
    PERIOD_KEY,
    ROW_ID,
    STATUS,
    VERSION_ORDER,
    get_latest_versions,
    has_positive_duration,
)
from pilotlight.operators.running import (
    max_before,
    min_after,
    sum_before,
    with_running_aggregates,
)
from pilotlight.schema import (
    ARRIVAL_ORDER,
    END,
    ENERGY,
    MEASURES,
    METER,
    PERIOD,
    RAW_VOLUME,
    READING_FIELDS,
    READING_TYPE,
    START,
)
from pilotlight.sources import exports
from pilotlight.sources.tables import Source, Table, write_and_count
from pilotlight.sources.text_files import to_glob_escaped_path

log = logging.getLogger(__name__)

# A version is added to the history only if one of these columns changes.
TRACKED_COLUMNS = (RAW_VOLUME, ENERGY, STATUS)


def take_snapshot(spark: SparkSession, source: Source, target: Table) -> int:
    """Overwrite ``target`` with a snapshot of ``source`` for later analysis or replay."""
    count = write_and_count(target.overwrite, source.read(spark))
    log.info("stored %d rows", count)
    return count


def convert_exports(spark: SparkSession, source: str, history: Table) -> int:
    """Append typed readings from new export files to ``history`` and return the row count.

    Rows include their ``file_name`` and a ``gas_month`` partition column. Appends are atomic, so a
    file whose name is already in the table is fully loaded and is skipped.
    """
    paths = [source]
    if history.exists(spark):
        new_files = anti_join(
            exports.list_exports(spark, source), history.read(spark), ["file_name"]
        )
        paths = [to_glob_escaped_path(file.file_path) for file in new_files.collect()]
    if not paths:
        log.info("the history has all exports from %s", source)
        return 0
    raw_readings = exports.read_named(spark, paths)
    readings = round_measures(
        parse_numbers(parse_periods(raw_readings), [READING_TYPE])
    )
    gas_month = F.date_format(gas_day(START), "yyyy-MM").alias("gas_month")
    count = write_and_count(
        history.append, readings.select("file_name", gas_month, *READING_FIELDS)
    )
    log.info("added %d readings from %s to the history", count, source)
    return count


def store_current_readings(spark: SparkSession, periods: Source, target: Table) -> int:
    """Overwrite ``target`` with the latest version of each period in the wide export."""
    latest = get_latest_versions(periods.read(spark), STATUS, *MEASURES)
    count = write_and_count(target.overwrite, latest)
    log.info("stored %d current readings", count)
    return count


def build_version_history(periods: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history per period, with each version valid until the next change."""
    version_key = [*PERIOD_KEY, MODIFIED_AT]
    timestamped = periods.dropna(subset=version_key).select(
        *version_key, ROW_ID, *TRACKED_COLUMNS
    )
    versions = last_per_key(timestamped, version_key, [ROW_ID]).select(
        *PERIOD_KEY,
        F.col(MODIFIED_AT).alias("valid_from"),
        F.struct(*TRACKED_COLUMNS).alias("held")
    )
    previous = max_before(F.struct("valid_from", "held"))
    changes = (
        with_running_aggregates(versions, PERIOD_KEY, ["valid_from"], previous=previous)
        .where(~F.col("held").eqNullSafe(F.col("previous.held")))
        .drop("previous")
    )
    numbered = with_running_aggregates(
        changes,
        PERIOD_KEY,
        ["valid_from"],
        earlier=sum_before(F.lit(1)),
        valid_to=min_after(F.col("valid_from")),
    )
    version_no = (F.zeroifnull("earlier") + 1).cast("int").alias("version_no")
    return numbered.select(*PERIOD_KEY, version_no, "valid_from", "valid_to", "held.*")


def store_version_history(spark: SparkSession, periods: Source, target: Table) -> int:
    """Overwrite ``target`` with the version history of the wide export."""
    count = write_and_count(
        target.overwrite, build_version_history(periods.read(spark))
    )
    log.info("stored %d versions", count)
    return count


def merge_history_sources(
    periods: DataFrame, lines: DataFrame, documents: DataFrame, records: DataFrame
) -> DataFrame:
    """Merge the sources into one reading per meter and period, tagged with its ``source``.

    Source priority, highest first, is wide export, CSV exports, archive, topic. Each source is
    deduplicated by latest version, except the archive, which has no version timestamps and keeps
    the greatest measures. The topic only fills gaps: its readings are dropped if they overlap a
    reading for the same meter from another source.
    """
    fields = [*PERIOD_KEY, *MEASURES]
    sources_by_priority = {
        "wide": (periods, VERSION_ORDER),
        "export": (
            parse_numbers(parse_periods(parse_by_header(lines))),
            ("file_name", "line_no"),
        ),
        "archive": (decode_readings(documents, fields, DOCUMENT), MEASURES),
        "topic": (decode_readings(records, fields), ARRIVAL_ORDER),
    }
    # Each source populates only its own sort column. Nulls sort lowest, which enforces priority.
    tagged_dfs = (
        df.select(
            *fields, F.lit(name).alias("source"), F.struct(*order_cols).alias(name)
        )
        for name, (df, order_cols) in sources_by_priority.items()
    )
    readings = reduce(lambda acc, df: acc.unionByName(df, True), tagged_dfs)
    valid_readings = readings.where((F.col(METER) != "") & has_positive_duration())
    deduplicated = last_per_key(
        valid_readings, PERIOD_KEY, list(sources_by_priority)
    ).drop(*sources_by_priority)

    is_authoritative = F.col("source") != "topic"
    with_coverage = with_running_aggregates(
        deduplicated,
        [METER],
        PERIOD,
        covered_until=max_before(F.when(is_authoritative, F.col(END))),
        covered_from=min_after(F.when(is_authoritative, F.col(START))),
    )
    overlaps = (F.col("covered_until") > F.col(START)) | (
        F.col("covered_from") < F.col(END)
    )
    merged = with_coverage.where(is_authoritative | ~overlaps.eqNullSafe(True))
    return merged.select(*PERIOD_KEY, "source", *MEASURES)


def consolidate_history(
    spark: SparkSession,
    periods: Source,
    lines: Source,
    archive: Source,
    topic: Source,
    target: Table,
) -> int:
    """Overwrite ``target`` with the history merged from both exports, the archive and the topic."""
    merged = merge_history_sources(
        *(source.read(spark) for source in (periods, lines, archive, topic))
    )
    count = write_and_count(target.overwrite, merged)
    log.info("stored a history of %d readings", count)
    return count
