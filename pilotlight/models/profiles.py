"""Cluster meters by their hourly load profile."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pilotlight.functions.times import HOUR, period_number, seconds_between
from pilotlight.operators.dedup import last_per_key
from pilotlight.operators.messages import decode_readings
from pilotlight.schema import ARRIVAL_ORDER, END, METER, RAW_VOLUME, START
from pilotlight.workspace import measured_checkpoint

HOURS = range(24)


def build_hourly_profiles(records: DataFrame) -> DataFrame:
    """Compute each meter's mean volume per hour of day, normalized to sum to 1.

    Uses hourly readings only. Meters need data for all 24 hours and a positive total volume.
    """
    readings = decode_readings(records, [METER, START, END, RAW_VOLUME]).dropna(
        subset=[METER]
    )
    hourly = readings.where(
        (seconds_between(START, END) == HOUR) & (F.col(RAW_VOLUME) >= 0)
    )
    projected = hourly.select(METER, START, RAW_VOLUME, *ARRIVAL_ORDER)
    hour = F.pmod(period_number(START, HOUR), len(HOURS))
    deduplicated = last_per_key(projected, [METER, START], ARRIVAL_ORDER).withColumn(
        "hour", hour
    )

    means = F.array(
        *(F.avg(F.when(F.col("hour") == h, F.col(RAW_VOLUME))) for h in HOURS)
    )
    meters = deduplicated.groupBy(METER).agg(
        F.count("*").alias("reading_count"), means.alias("means")
    )
    totals = meters.withColumn(
        "total", F.aggregate("means", F.lit(0.0), lambda acc, x: acc + x)
    )
    profile = F.transform("means", lambda mean: mean / F.col("total"))
    return totals.where(F.col("total") > 0).select(
        METER, "reading_count", profile.alias("profile")
    )


def cluster_profiles(
    records: DataFrame, n_clusters: int = 4, n_init: int = 3
) -> DataFrame:
    """Return each meter's ``cluster`` and its Euclidean ``distance`` to the cluster centroid.

    k-means can converge to a poor local optimum, so the lowest-cost of ``n_init`` runs is used.
    """
    has_variation = F.min("profile") != F.max("profile")
    profiles, metrics = measured_checkpoint(
        build_hourly_profiles(records), varies=has_variation
    )
    if metrics["varies"]:
        points = profiles.withColumn("features", array_to_vector("profile"))
        estimators = (
            KMeans(k=n_clusters, seed=seed, predictionCol="cluster")
            for seed in range(n_init)
        )
        models = [estimator.fit(points) for estimator in estimators]
        clustered = min(models, key=lambda model: model.summary.trainingCost).transform(
            points
        )
    else:
        clustered = profiles.withColumn("cluster", F.lit(0))

    centroid = F.array(*(F.avg(F.col("profile")[hour]) for hour in HOURS))
    centroids = clustered.groupBy("cluster").agg(centroid.alias("centre"))
    diffs = F.zip_with("profile", "centre", lambda value, mean: value - mean)
    distance = F.sqrt(F.aggregate(diffs, F.lit(0.0), lambda acc, x: acc + x * x))
    # Safe to broadcast: there are at most `n_clusters` centroids.
    return clustered.join(F.broadcast(centroids), "cluster").select(
        METER, "reading_count", "cluster", distance.alias("distance")
    )
