"""Network-wide consumption totals, rankings and peaks, computed from the wide export."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pilotlight.functions.numbers import hundredths
from pilotlight.operators.periods import ESTIMATED, QUALITY, daily_readings
from pilotlight.operators.running import sum_before, with_running_aggregates
from pilotlight.schema import ENERGY, METER
from pilotlight.workspace import measured_checkpoint


def compute_energy_rollup(periods: DataFrame) -> DataFrame:
    """Roll up daily meters' volume, energy and share of estimates by day, by month and overall."""
    readings = daily_readings(periods, ENERGY, QUALITY).select(
        METER,
        "gas_day",
        F.lit(1).alias("reading_count"),
        F.col("volume").alias("total_volume"),
        F.col(ENERGY).alias("total_energy"),
        F.col(QUALITY).eqNullSafe(ESTIMATED).cast("int").alias("estimates"),
    )
    count, *sums = (F.sum(name).alias(name) for name in readings.columns[2:])

    # A meter has one reading per day, so only the far fewer meter-month rows need a distinct count.
    daily_totals = readings.groupBy("gas_day").agg(
        count, F.count("*").alias("meter_count"), *sums
    )
    monthly_rollup = (
        readings.groupBy(METER, F.trunc("gas_day", "month").alias("gas_month"))
        .agg(count, *sums)
        .rollup("gas_month")
        .agg(count, F.count_distinct(METER).alias("meter_count"), *sums)
    )

    day, month = F.col("gas_day"), F.col("gas_month")
    grain = (
        F.when(day.isNotNull(), "day").when(month.isNotNull(), "month").otherwise("all")
    )
    period = F.coalesce(
        day.cast("string"), F.date_format(month, "yyyy-MM"), F.lit("all")
    )
    return daily_totals.unionByName(monthly_rollup, allowMissingColumns=True).select(
        grain.alias("grain"),
        period.alias("period"),
        "reading_count",
        "meter_count",
        "total_volume",
        "total_energy",
        (F.col("estimates") / F.col("reading_count")).alias("estimated_share"),
    )


def top_consumers(periods: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` consumers per gas day, with their share of that day's volume."""
    readings = daily_readings(periods)
    # Spark applies a filter on row_number before the shuffle, so no task receives a whole day.
    rank = F.row_number().over(
        Window.partitionBy("gas_day").orderBy(F.desc("volume"), METER)
    )
    top_consumers = readings.withColumn("place", rank).where(F.col("place") <= top_n)
    daily_totals = readings.groupBy("gas_day").agg(F.sum("volume").alias("day_volume"))
    return top_consumers.join(daily_totals, "gas_day").select(
        "gas_day",
        "place",
        METER,
        "volume",
        F.try_divide("volume", "day_volume").alias("day_share"),
    )


def consumption_concentration(periods: DataFrame) -> DataFrame:
    """Rank all daily meters by total volume, with their decile and cumulative share."""
    meter_totals = (
        _get_scaled_daily_volumes(periods)
        .groupBy(METER)
        .agg(F.sum("amount").alias("amount"))
    )
    meter_totals, metrics = measured_checkpoint(
        meter_totals, meters=F.count("*"), amount=F.sum("amount")
    )
    ranked = with_running_aggregates(
        meter_totals.withColumn("descending", -F.col("amount")),
        [],
        ["descending", METER],
        ahead=sum_before(F.lit(1)),
        amount_ahead=sum_before(F.col("amount")),
    )
    rank = F.zeroifnull("ahead") + 1
    cumulative_amount = F.zeroifnull("amount_ahead") + F.col("amount")
    return ranked.select(
        METER,
        (F.col("amount") / 100).alias("total_volume"),
        rank.alias("place"),
        F.ceil(F.try_divide(10 * rank, F.lit(metrics["meters"])))
        .cast("int")
        .alias("decile"),
        F.try_divide(cumulative_amount, F.lit(metrics["amount"])).alias(
            "cumulative_share"
        ),
    )


def compute_meter_peak_load(periods: DataFrame) -> DataFrame:
    """Compute each daily meter's peak, load factor and volume on the network's peak day."""
    readings = _get_scaled_daily_volumes(periods)
    amount = F.col("amount")
    earliest_peak = F.min_by("gas_day", F.struct(-amount, "gas_day"))
    daily_totals = readings.groupBy("gas_day").agg(F.sum(amount).alias("amount"))
    with_peak_day = readings.withColumn(
        "network_peak_day", daily_totals.agg(earliest_peak).scalar()
    )
    network_peak_amount = F.when(F.col("gas_day") == F.col("network_peak_day"), amount)
    return with_peak_day.groupBy(METER).agg(
        earliest_peak.alias("peak_day"),
        (F.max(amount) / 100).alias("peak_volume"),
        F.try_divide(F.avg(amount), F.max(amount)).alias("load_factor"),
        F.max("network_peak_day").alias("network_peak_day"),
        (F.max(network_peak_amount) / 100).alias("network_peak_volume"),
    )


def _get_scaled_daily_volumes(periods: DataFrame) -> DataFrame:
    """Return daily volumes in whole hundredths, so floating-point error cannot affect tied sums."""
    return daily_readings(periods).select(
        METER, "gas_day", hundredths("volume").alias("amount")
    )
