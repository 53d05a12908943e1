"""Air quality comparisons across countries and locations."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from motefield.functions.numbers import round_for_comparison
from motefield.functions.times import utc_day
from motefield.operators.skew import skew_aware_join
from motefield.operators.spatial import add_connected_components, neighbour_summary
from motefield.plans.history import (
    HIGH_P1,
    NEIGHBOURHOOD_KM,
    aggregate_dust_sites,
    has_valid_p1,
    is_known,
)
from motefield.workspace import materialize

# Aggregation level names, indexed by Spark's grouping ID for a cube over country and day.
_GROUPING_LEVELS = ("country_day", "country", "day", "all")


def summarise_by_country(records: DataFrame) -> DataFrame:
    """Summarise coverage and dust levels by country and day, with subtotals and a grand total.

    The cube's input is pre-aggregated by day, sensor and location, so the raw records are shuffled only once.
    """
    per_sensor_df = (
        records.filter(has_valid_p1())
        .groupBy(
            "country",
            utc_day("event_time").alias("event_date"),
            "sensor_id",
            "location_id",
        )
        .agg(
            F.count("*").alias("n"),
            F.sum("p1").alias("total"),
            F.count_if(F.col("p1") >= HIGH_P1).alias("high"),
        )
        .withColumn("country", F.upper(F.trim("country")))
    )
    return (
        per_sensor_df.cube("country", "event_date")
        .agg(
            F.lit(list(_GROUPING_LEVELS))[F.grouping_id().cast("int")].alias("level"),
            F.sum("n").alias("records"),
            F.count_distinct("sensor_id").alias("sensors"),
            F.count_distinct("location_id").alias("locations"),
            (F.sum("total") / F.sum("n")).alias("mean_p1"),
            (F.sum("high") / F.sum("n")).alias("high_share"),
        )
        .select(
            "level",
            "country",
            "event_date",
            "records",
            "sensors",
            "locations",
            "mean_p1",
            "high_share",
        )
    )


def rank_most_polluted(
    records: DataFrame, top_n: int = 10, min_records: int = 12
) -> DataFrame:
    """Return the ``top_n`` locations by mean ``p1`` per country and day, among those with at least ``min_records``.

    Spark keeps only the top rows of each partition before shuffling for the ranking.
    """
    rank_window = Window.partitionBy("country", "event_date").orderBy(
        round_for_comparison("mean_p1").desc(), "location_id"
    )
    return (
        records.filter(has_valid_p1() & is_known("location_id"))
        .groupBy("country", utc_day("event_time").alias("event_date"), "location_id")
        .agg(F.avg("p1").alias("mean_p1"), F.count("*").alias("records"))
        .filter(F.col("records") >= min_records)
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .select("country", "event_date", "place", "location_id", "mean_p1", "records")
    )


def compare_with_neighbours(
    records: DataFrame, radius_km: float = NEIGHBOURHOOD_KM
) -> DataFrame:
    """Compare each location's mean ``p1`` with its neighbours' median; a difference suggests a local cause."""
    sites = materialize(aggregate_dust_sites(records), "sites")
    return neighbour_summary(sites, "location_id", "mean_p1", radius_km).select(
        "location_id", "mean_p1", "neighbours", "neighbour_median", "nearest_km"
    )


def find_hotspots(
    records: DataFrame, threshold: float = 24, radius_km: float = NEIGHBOURHOOD_KM
) -> DataFrame:
    """Cluster each day's polluted locations into connected components, linking those within ``radius_km``.

    Each hotspot is identified by its smallest location ID.
    """
    daily_df = aggregate_dust_sites(
        records.withColumn("event_date", utc_day("event_time")), ["event_date"]
    )
    polluted_df = materialize(
        daily_df.filter(round_for_comparison("mean_p1") >= threshold), "polluted"
    )
    area_keys = ["event_date", "area"]
    members_df = add_connected_components(
        polluted_df, ["event_date"], radius_km
    ).select(*area_keys, "location_id", "mean_p1")
    members_df = materialize(members_df, "hotspots")
    hotspots_df = members_df.groupBy(*area_keys).agg(
        F.min("location_id").alias("hotspot_id"), F.count("*").alias("hotspot_size")
    )
    return skew_aware_join(
        members_df, hotspots_df, area_keys, salt_by="location_id"
    ).drop("area")
