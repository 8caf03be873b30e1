"""Classifiers that predict a reading's quality code and an alert's level.

Both train on deduplicated examples weighted by frequency, so training scans the full table only
once, regardless of how many passes the algorithm makes.
"""

from datetime import date, datetime

from pyspark.ml import Pipeline
from pyspark.ml.classification import DecisionTreeClassifier, NaiveBayes
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pilotlight.analytics.alerts import extract_message_template
from pilotlight.analytics.series import meter_date_window, build_daily_series
from pilotlight.functions.times import HOUR, seconds_between
from pilotlight.operators.alerts import usable_alerts
from pilotlight.operators.periods import ESTIMATED, MEASURED, MODIFIED_AT, QUALITY
from pilotlight.schema import ALERT_LEVELS, ELEVATED, END, METER
from pilotlight.workspace import checkpoint, measured_checkpoint

TREE_DEPTH = 6
TERM_BUCKETS = 2**16


def classify_estimates(periods: DataFrame, split_date: date) -> DataFrame:
    """Predict which daily readings from ``split_date`` on are estimates, training on earlier ones.

    Estimates tend to be whole numbers, repeat an adjacent day's value and arrive late. They are
    also rare, so class weights are balanced.
    """
    features = _build_estimate_features()
    quality = F.when(F.col(QUALITY).isin(MEASURED, ESTIMATED), F.col(QUALITY))
    with_features = build_daily_series(periods, QUALITY, END).select(
        METER,
        "gas_day",
        (quality == ESTIMATED).alias("is_estimated"),
        *(
            F.zeroifnull(value.cast("double")).alias(name)
            for name, value in features.items()
        ),
    )
    readings = checkpoint(with_features)
    is_training = F.col("gas_day") < F.lit(split_date)

    label = F.col("is_estimated").cast("double").alias("label")
    counts = (
        readings.where(is_training)
        .groupBy(label, *features)
        .count()
        .dropna(subset=["label"])
    )
    weight = F.col("count") / F.sum("count").over(Window.partitionBy("label"))
    examples, metrics = measured_checkpoint(
        counts.withColumn("weight", weight), n=F.count("*")
    )

    holdout = readings.where(~is_training)
    if metrics["n"]:
        assembler = VectorAssembler(inputCols=list(features), outputCol="features")
        tree = DecisionTreeClassifier(
            maxDepth=TREE_DEPTH,
            weightCol="weight",
            minWeightFractionPerNode=0.005,
            seed=0,
        )
        holdout = Pipeline(stages=[assembler, tree]).fit(examples).transform(holdout)
    else:
        holdout = holdout.withColumn("prediction", F.lit(0.0))
    predicted = (F.col("prediction") == 1).alias("predicted")
    return holdout.select(METER, "gas_day", "is_estimated", predicted)


def classify_alert_levels(records: DataFrame, split_time: datetime) -> DataFrame:
    """Predict the level of each alert received from ``split_time`` on, training on earlier ones.

    Uses Naive Bayes over the alert code and the words in the message, ignoring numbers.
    """
    level = F.col("known_level")
    alerts_with_message = usable_alerts(records).where(F.col("message") != "")
    alerts = alerts_with_message.withColumns(
        {
            "known_level": F.when(F.col("level").isin(*ALERT_LEVELS), F.col("level")),
            "template": extract_message_template(F.col("message")),
        }
    )
    is_training = F.col("received_at") < F.lit(split_time)
    training = alerts.where(is_training & level.isNotNull())
    counts = training.groupBy(level, "code", "template").count()
    examples, metrics = measured_checkpoint(counts, levels=F.collect_set(level))
    levels = sorted(metrics["levels"])

    holdout = alerts.where(~is_training)
    if not levels:
        return holdout.select("msg_id", level, F.lit(ELEVATED).alias("predicted_level"))

    terms = F.array_append(F.split("template", " "), F.concat(F.lit("code "), "code"))
    labelled = examples.withColumns(
        {"terms": terms, "label": F.array_position(F.lit(levels), level) - 1}
    )
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=TERM_BUCKETS, binary=True
    )
    # Nearly all hash buckets are empty, so the default smoothing of 1 would dominate the counts.
    naive_bayes = NaiveBayes(weightCol="count", smoothing=0.01)
    model = Pipeline(stages=[hashing_tf, naive_bayes]).fit(labelled)
    predicted = F.lit(levels)[F.col("prediction").cast("int")].alias("predicted_level")
    return model.transform(holdout.withColumn("terms", terms)).select(
        "msg_id", level, predicted
    )


def _build_estimate_features() -> dict[str, Column]:
    """Build low-cardinality features that do not depend on the quality code."""
    volume = F.col("volume")
    delay_hours = seconds_between(END, MODIFIED_AT) / HOUR
    return {
        "is_zero": volume == 0,
        "is_whole": volume == F.rint(volume),
        "repeats_previous": volume == F.lag(volume).over(meter_date_window()),
        "repeats_next": volume == F.lead(volume).over(meter_date_window()),
        "delay": F.floor(2 * F.log2(1 + delay_hours)),
    }
