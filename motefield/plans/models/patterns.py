"""Time-of-day, site and weather effects on measured dust levels."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motefield.functions.times import HOUR, HOURS_PER_DAY, period_number
from motefield.operators.two_way import fit_two_way
from motefield.plans.history import (
    hour_start,
    aggregate_hourly_p1,
    filter_plausible_dust,
    filter_positive_dust,
)
from motefield.workspace import materialize

# Stop restarting k-means once the within-cluster variance is at most this fraction of the total.
_GOOD_FIT_THRESHOLD = 1 / 3
_MAX_INITIALISATIONS = 4


def build_daily_profiles(records: DataFrame) -> DataFrame:
    """Return the mean ``level`` and the hourly means normalised by it, for locations with data for all 24 hours."""
    hour_of_day = F.pmod(period_number("event_time", HOUR), F.lit(HOURS_PER_DAY))
    return (
        filter_plausible_dust(records)
        .groupBy("location_id", hour_of_day.alias("hour"))
        .agg(F.avg("p1").alias("p1"))
        .groupBy("location_id")
        .agg(
            F.avg("p1").alias("level"),
            F.sort_array(F.collect_list(F.struct("hour", "p1")))["p1"].alias("means"),
        )
        .filter((F.size("means") == HOURS_PER_DAY) & (F.col("level") > 0))
        .select(
            "location_id",
            "level",
            F.transform("means", lambda mean: mean / F.col("level")).alias("profile"),
        )
    )


def cluster_profiles(records: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Cluster locations by daily profile with k-means; ``distance`` is the Euclidean distance to the centroid."""
    assignments = _fit_k_means(
        materialize(build_daily_profiles(records), "profiles"), num_clusters
    )
    centroids = assignments.groupBy("cluster_no").agg(
        F.array(
            *(F.avg(F.col("profile")[hour]) for hour in range(HOURS_PER_DAY))
        ).alias("centre")
    )
    squared_diffs = F.zip_with(
        "profile", "centre", lambda value, centroid: (value - centroid) ** 2
    )
    distance = F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
    return assignments.join(F.broadcast(centroids), "cluster_no").select(
        "location_id", "level", "cluster_no", distance.alias("distance")
    )


def _fit_k_means(profiles: DataFrame, num_clusters: int) -> DataFrame:
    """Add ``cluster_no``, restarting with a new seed if a poor initialisation leaves too much variance unexplained."""
    variance = sum(F.var_pop(F.col("profile")[hour]) for hour in range(HOURS_PER_DAY))
    (total_sum_of_squares,) = profiles.agg(variance * F.count("*")).first()
    if not total_sum_of_squares:
        return profiles.withColumn("cluster_no", F.lit(0))
    features_df = profiles.withColumn("features", array_to_vector(F.col("profile")))
    models = []
    for seed in range(_MAX_INITIALISATIONS):
        models.append(
            KMeans(k=num_clusters, seed=seed, predictionCol="cluster_no").fit(
                features_df
            )
        )
        if (
            models[-1].summary.trainingCost
            <= _GOOD_FIT_THRESHOLD * total_sum_of_squares
        ):
            break
    return min(models, key=lambda model: model.summary.trainingCost).transform(
        features_df
    )


def fit_site_and_hour_effects(records: DataFrame) -> DataFrame:
    """Model each location's expected hourly level as the product of a site effect and a country-hour effect."""
    hourly_p1 = aggregate_hourly_p1(
        filter_positive_dust(records), ["country", "location_id"]
    ).withColumn("log_p1", F.log("p1"))
    return fit_two_way(
        hourly_p1, ["country"], "location_id", "hour", "log_p1", at_most=records
    ).select(
        "country",
        "location_id",
        hour_start("hour").alias("hour_start"),
        F.col("p1").alias("observed_p1"),
        F.exp("fitted").alias("expected_p1"),
    )
