"""Purge meters from every store once they are tombstoned on the reading topic."""

import logging
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pilotlight.operators import export_lines
from pilotlight.operators.dedup import last_per_key
from pilotlight.operators.joins import lookup_join
from pilotlight.operators.messages import with_string_meter_id
from pilotlight.schema import ARRIVAL_ORDER, METER
from pilotlight.sources.tables import Source, Table, write_and_count
from pilotlight.workspace import checkpoint

log = logging.getLogger(__name__)

# Candidate meter ID columns for each store, in order of precedence.
STORES = {
    "reading_messages": ("msg_key", METER),
    "export_lines": (METER,),
    "meter_periods": (METER,),
    "conso": (METER,),
    "conso_json": (METER,),
    "volume_total": ("pce",),
}

_PURGE_METER_COLUMN = "_erased_for"


def find_deleted_meters(records_df: DataFrame) -> DataFrame:
    """Return each key whose latest record across partitions is a tombstone, with its timestamp."""
    keyed_df = records_df.where(F.col("msg_key") != "").select(
        F.col("msg_key").alias(METER),
        *ARRIVAL_ORDER,
        F.isnull("payload").alias("deletes"),
    )
    tombstones_df = last_per_key(keyed_df, [METER], ARRIVAL_ORDER).where("deletes")
    return tombstones_df.select(METER, F.col("received_at").alias("deleted_at"))


def purge_deleted_meters(
    spark: SparkSession,
    topic: Source,
    sources: Mapping[str, Source],
    targets: Mapping[str, Table],
    account: Table | None = None,
) -> DataFrame:
    """Overwrite each of ``targets`` with its source, excluding the meters deleted in ``topic``.

    Both mappings are keyed by the names in ``STORES``, and a table may be its own source. Returns
    audit counts of the rows removed per meter and table and the rows remaining per table, and
    appends them to ``account`` if given.
    """
    if not sources or set(sources) != set(targets) or set(sources) - set(STORES):
        raise ValueError(
            f"sources and targets must name the same stores out of {list(STORES)}"
        )
    deleted_df = checkpoint(find_deleted_meters(topic.read(spark)))
    audit_dfs = []
    for store, source in sources.items():
        source_df = source.read(spark)
        marked_df = _mark_for_purge(source_df, store, deleted_df)
        removed_counts_df = checkpoint(
            marked_df.groupBy(F.col(_PURGE_METER_COLUMN).alias(METER)).count()
        )
        retained_df = marked_df.where(F.col(_PURGE_METER_COLUMN).isNull()).select(
            source_df.columns
        )
        remaining_count = write_and_count(targets[store].overwrite, retained_df)
        log.info("%d rows remain in %s", remaining_count, store)
        audit_dfs.append(
            deleted_df.join(removed_counts_df, METER, "left").select(
                METER,
                F.lit(store).alias("table_name"),
                "deleted_at",
                F.zeroifnull("count").alias("removed_rows"),
                F.lit(remaining_count).cast("bigint").alias("remaining_rows"),
            )
        )
    audit_df = reduce(DataFrame.union, audit_dfs)
    if account:
        account.append(audit_df)
    return audit_df


def _mark_for_purge(df: DataFrame, store: str, deleted_df: DataFrame) -> DataFrame:
    """Add a column with the deleted meter ID that each row matches, or null if there is none."""
    if store == "reading_messages":
        df = with_string_meter_id(df)
    elif store == "export_lines":
        first_field = F.when(F.col("line_no") != 1, export_lines.field_at(0))
        df = export_lines.with_fields(df).withColumn(METER, first_field)
    match_columns = {join_key: f"_deleted_{join_key}" for join_key in STORES[store]}
    for join_key, match_column in match_columns.items():
        df = lookup_join(
            df, deleted_df.select(METER, METER).toDF(join_key, match_column), [join_key]
        )
    return df.withColumn(_PURGE_METER_COLUMN, F.coalesce(*match_columns.values()))
