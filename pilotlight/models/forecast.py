"""Daily volume forecasts per meter."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pilotlight.operators.periods import daily_readings
from pilotlight.schema import METER

MIN_TRAINING_READINGS = 28
LEVEL_READINGS = 14


def volume_forecast(
    periods: DataFrame, start_date: date, horizon_days: int = 7
) -> DataFrame:
    """Forecast ``horizon_days`` days starting at ``start_date``, using only earlier readings.

    A meter's forecast is its typical volume for that weekday times its recent ratio of actual to
    typical volume. Both are medians, so they are robust to spikes and estimates, while a level
    shift or a stuck dial shows up within a week. For evaluation, the output includes ``baseline``
    (the meter's mean volume) and ``actual`` (the observed reading, if available).
    """
    readings = daily_readings(periods)
    day = F.col("gas_day")
    volume = F.col("volume")
    end_date = start_date + timedelta(days=horizon_days - 1)
    weekday = F.weekday(day)
    training = readings.where(day < start_date).withColumns(
        {
            "age": F.row_number().over(Window.partitionBy(METER).orderBy(day.desc())),
            "usual": F.median(volume).over(Window.partitionBy(METER, weekday)),
        }
    )
    recent_ratio = F.when(F.col("age") <= LEVEL_READINGS, F.try_divide(volume, "usual"))
    weekday_medians = (
        F.zeroifnull(F.max(F.when(weekday == i, F.col("usual")))) for i in range(7)
    )
    fitted = training.groupBy(METER).agg(
        F.array(*weekday_medians).alias("usual_week"),
        F.coalesce(F.median(recent_ratio), F.lit(1.0)).alias("level"),
        F.avg(volume).alias("baseline"),
        F.count("*").alias("training_count"),
    )

    forecast_days = fitted.where(
        F.col("training_count") >= MIN_TRAINING_READINGS
    ).withColumn("gas_day", F.explode(F.sequence(F.lit(start_date), F.lit(end_date))))
    forecast = F.col("usual_week")[weekday] * F.col("level")
    return forecast_days.join(
        readings.where(day.between(start_date, end_date)), [METER, "gas_day"], "left"
    ).select(METER, day, forecast.alias("forecast"), "baseline", volume.alias("actual"))
