"""Streaming aggregations per meter and gas day, deduplicated to one record per period.

State is keyed by period, so a station that reports every second is distributed across all tasks
and each batch looks up only its own keys. Late records are never dropped.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pilotlight.functions.numbers import hundredths, signed_sum
from pilotlight.functions.times import gas_day
from pilotlight.operators.dedup import first_per_key, last_per_key
from pilotlight.operators.joins import semi_join, lookup_join
from pilotlight.operators.messages import decode_readings, encode_notifications
from pilotlight.operators.running import sum_before, with_running_aggregates
from pilotlight.schema import ARRIVAL_ORDER, ENERGY, METER, RAW_VOLUME, START
from pilotlight.sources.tables import MicroBatch, Table
from pilotlight.sources.topics import Topic
from pilotlight.streaming.runner import Chain, StreamRun
from pilotlight.workspace import checkpoint, computed

DAILY_VOLUME_LIMIT = 500
THRESHOLD_NOTIFICATION_SCHEMA = f"{METER} string, gas_day date, msg_id bigint, received_at timestamp, running_volume double"

METER_DAY_KEY = [METER, "gas_day"]
METER_PERIOD_KEY = [*METER_DAY_KEY, START]

_BATCH_SUMS_SCHEMA = (
    f"{METER} string, gas_day date, seen timestamp, received_at timestamp, msg_id bigint,"
    " amount double, summary struct<seen: timestamp, total: double, peak: double>"
)


def start_gas_day_totals(
    spark: SparkSession, source: Topic, totals: Table, run: StreamRun
) -> list[StreamingQuery]:
    """Maintain volume and energy totals per meter and gas day from each period's latest record.

    Each batch is first deduplicated to one record per period. When that record supersedes an
    earlier one, the earlier one is emitted with a negative sign to retract it from the daily totals.
    """
    readings = _decode_period_readings(source.stream(spark, run), RAW_VOLUME, ENERGY)
    with Chain(run) as chain:
        deduplicated = chain.relay(
            "arrived",
            readings,
            lambda batch_df: last_per_key(batch_df, METER_PERIOD_KEY, ARRIVAL_ORDER),
        )
        version = F.struct(*ARRIVAL_ORDER, RAW_VOLUME, ENERGY, "seen")
        per_period = _with_batch_timestamp(deduplicated).groupBy(*METER_PERIOD_KEY)
        versions = per_period.agg(F.collect_list(version).alias("all"))
        changes = chain.relay("changes", versions, _compute_signed_changes, "update")
        sign = F.col("sign")
        day_totals = changes.groupBy(*METER_DAY_KEY).agg(
            F.sum(sign).alias("period_count"),
            signed_sum(F.col(RAW_VOLUME), sign).alias("total_volume"),
            signed_sum(F.col(ENERGY), sign).alias("total_energy"),
        )
        return chain.ending_in(
            run.route("totals").upsert_into(day_totals, totals, METER_DAY_KEY)
        )


def start_volume_threshold(
    spark: SparkSession,
    source: Topic,
    notices: Topic,
    run: StreamRun,
    limit: float = DAILY_VOLUME_LIMIT,
) -> list[StreamingQuery]:
    """Publish one notification when a meter's running volume in a gas day first exceeds ``limit``.

    Only the first record of each period counts, so resent records are ignored. The state for a
    meter day holds just the total and peak running sum of each batch. These identify the batch that
    first exceeds the limit and its starting sum, so only that batch's records need to be searched.
    """
    limit_hundredths = round(limit * 100)

    def write_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        with computed(batch_df):
            days = batch_df.where(F.col("summaries").isNotNull())
            breaches = days.select(
                *METER_DAY_KEY,
                F.inline(F.array(_first_batch_over_limit(limit_hundredths))),
            ).dropna()
            records = batch_df.where(F.col("seen").isNotNull()).drop("summaries")
            candidates = lookup_join(
                records, breaches, [*METER_DAY_KEY, "seen"]
            ).dropna(subset=["before"])
            running_total = F.col("before") + F.col("running")
            over_limit = _with_running_sum(candidates).where(
                running_total > limit_hundredths
            )
            notifications = first_per_key(
                over_limit, METER_DAY_KEY, ARRIVAL_ORDER
            ).select(
                *METER_DAY_KEY,
                "msg_id",
                "received_at",
                (running_total / 100).alias("running_volume"),
            )
            notices.publish(encode_notifications(notifications, METER), batch)

    readings = _decode_period_readings(source.stream(spark, run), RAW_VOLUME).dropna(
        subset=[RAW_VOLUME]
    )
    is_new = (F.min("seen") == F.max("seen")).alias("is_new")
    first_records = first_per_key(
        _with_batch_timestamp(readings), METER_PERIOD_KEY, ARRIVAL_ORDER, is_new
    )
    with Chain(replace(run, large_state=True)) as chain:
        batch_sums = chain.relay(
            "sums", first_records, _compute_batch_sums, "update", _BATCH_SUMS_SCHEMA
        )
        # Records and summaries are in separate files. Filtering on a top-level column instead of
        # the struct lets each branch skip the other's files using Parquet statistics.
        is_record = F.col("seen").isNotNull()
        per_day = batch_sums.where(~is_record).groupBy(*METER_DAY_KEY)
        state = per_day.agg(F.sort_array(F.collect_list("summary")).alias("summaries"))
        # Records are only needed in the same batch as their summary, so they bypass the state store.
        combined = state.unionByName(
            batch_sums.where(is_record).drop("summary"), allowMissingColumns=True
        )
        return chain.ending_in(
            run.route("notices").start(combined, write_batch, notices, "update")
        )


def _decode_period_readings(records: DataFrame, *measures: str) -> DataFrame:
    """Decode ``measures`` and add the gas day, dropping records with no meter or period start."""
    readings = decode_readings(records, [METER, START, *measures]).dropna(
        subset=[METER, START]
    )
    with_gas_day = readings.withColumn("gas_day", gas_day(START))
    return with_gas_day.select(*METER_PERIOD_KEY, *ARRIVAL_ORDER, *measures)


def _with_batch_timestamp(stream: DataFrame) -> DataFrame:
    """Add the processing timestamp as ``seen``, which is the same for all rows in a micro-batch."""
    return stream.withColumn("seen", F.current_timestamp())


def _compute_signed_changes(versions: DataFrame) -> DataFrame:
    """Return each changed period's latest version (sign +1) and any it supersedes (sign -1)."""
    batch_time = F.array_max("all.seen")
    latest = F.array_max("all")
    previous = F.array_max(
        F.filter("all", lambda version: version["seen"] < batch_time)
    )
    signed_versions = F.array(
        latest.withField("sign", F.lit(1)), previous.withField("sign", F.lit(-1))
    )
    changed = versions.where(~latest.eqNullSafe(previous))
    return changed.select(
        *METER_DAY_KEY, F.inline(F.array_compact(signed_versions))
    ).drop(*ARRIVAL_ORDER, "seen")


def _compute_batch_sums(firsts: DataFrame) -> DataFrame:
    """Return an ``amount`` row for each new period and a ``summary`` row for each meter day."""
    amount = hundredths(RAW_VOLUME).alias("amount")
    records = checkpoint(
        firsts.where("is_new").select(*METER_DAY_KEY, "seen", *ARRIVAL_ORDER, amount)
    )
    # A non-decreasing running sum peaks at its total, so only sort days with a negative amount.
    non_monotonic = semi_join(
        records, records.where(F.col("amount") < 0), METER_DAY_KEY
    )
    running_sums = _with_running_sum(non_monotonic).select(*METER_DAY_KEY, "running")
    per_day = records.unionByName(running_sums, allowMissingColumns=True).groupBy(
        *METER_DAY_KEY
    )
    totals = per_day.agg(
        F.max("seen").alias("seen"),
        F.sum("amount").alias("total"),
        F.max("running").alias("peak"),
    )
    summary = F.struct("seen", "total", F.coalesce("peak", "total").alias("peak"))
    summaries = totals.select(*METER_DAY_KEY, summary.alias("summary"))
    return records.unionByName(summaries, allowMissingColumns=True)


def _with_running_sum(records: DataFrame) -> DataFrame:
    """Add the ``running`` sum of amounts per meter day, including the current record."""
    summed = with_running_aggregates(
        records, METER_DAY_KEY, ARRIVAL_ORDER, running=sum_before(F.col("amount"))
    )
    return summed.withColumn("running", F.zeroifnull("running") + F.col("amount"))


def _first_batch_over_limit(limit_hundredths: int) -> Column:
    """Return the time (``seen``) and starting sum (``before``) of the first batch over the limit."""

    def accumulate(acc: Column, summary: Column) -> Column:
        exceeds_limit = acc["before"] + summary["peak"] > limit_hundredths
        return (
            F.when(acc["seen"].isNotNull(), acc)
            .when(exceeds_limit, acc.withField("seen", summary["seen"]))
            .otherwise(acc.withField("before", acc["before"] + summary["total"]))
        )

    initial_value = F.struct(
        F.lit(None).cast("timestamp").alias("seen"), F.lit(0.0).alias("before")
    )
    return F.aggregate("summaries", initial_value, accumulate)
