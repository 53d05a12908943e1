"""Aggregated map layers for networks with too many locations to render individually."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motefield.functions.geo import (
    EARTH_RADIUS_KM,
    great_circle_km,
    parse_latitude,
    parse_longitude,
)
from motefield.functions.times import utc_day
from motefield.plans.history import NEIGHBOURHOOD_KM, aggregate_dust_sites, has_valid_p1

CELL_DEGREES = (8.0, 1.0, 0.125)

# The latitude limit of web maps, and the distance floor that caps inverse-distance weights.
_MAX_LATITUDE_DEGREES = 85
_MIN_DISTANCE_KM = 0.1


def aggregate_grid_cells(
    records: DataFrame, cell_degrees: Sequence[float] = CELL_DEGREES
) -> DataFrame:
    """Aggregate daily dust levels per grid cell at each zoom level.

    Records are pre-aggregated by day, location and coordinates, so only those rows are exploded per zoom level.
    """
    latitude = F.col("latitude")
    longitude = F.col("longitude")
    cell_size = F.col("cell_deg")
    return (
        records.filter(has_valid_p1())
        .groupBy(
            utc_day("event_time").alias("event_date"),
            "location_id",
            "latitude",
            "longitude",
        )
        .agg(
            F.count("*").alias("records"),
            F.sum("p1").alias("total"),
            F.max("p1").alias("max_p1"),
        )
        .select("*", F.posexplode(F.lit(list(cell_degrees))).alias("zoom", "cell_deg"))
        .withColumns(
            {
                "cell_row": F.floor(parse_latitude(latitude) / cell_size).cast("int"),
                "cell_col": F.floor(parse_longitude(longitude) / cell_size).cast("int"),
            }
        )
        .dropna(subset=["cell_row", "cell_col"])
        .groupBy("event_date", "zoom", "cell_row", "cell_col")
        .agg(
            F.sum("records").alias("records"),
            F.count_distinct("location_id").alias("locations"),
            (F.sum("total") / F.sum("records")).alias("mean_p1"),
            F.max("max_p1").alias("max_p1"),
        )
    )


def interpolate_surface(
    records: DataFrame, radius_km: float = NEIGHBOURHOOD_KM, points_per_degree: int = 32
) -> DataFrame:
    """Interpolate dust levels on a regular grid by inverse-distance weighting of locations within ``radius_km``.

    Each location is exploded to its few nearby grid points, which avoids a join and never builds the full grid.
    """
    latitude = F.col("latitude")
    longitude = F.col("longitude")
    angular_radius = radius_km / EARTH_RADIUS_KM
    col_offset = 180 * points_per_degree

    def explode_grid_indices(centre, half_width):
        bounds = (centre - half_width) * points_per_degree, (
            centre + half_width
        ) * points_per_degree
        return F.explode(F.sequence(F.floor(bounds[0]), F.ceil(bounds[1])))

    lon_half_width = F.degrees(
        F.asin(
            F.least(math.sin(angular_radius) / F.cos(F.radians(latitude)), F.lit(1.0))
        )
    )
    distance = great_circle_km(
        latitude,
        longitude,
        F.col("row") / points_per_degree,
        F.col("col") / points_per_degree,
    )
    weight = 1 / F.greatest("km", F.lit(_MIN_DISTANCE_KM)) ** 2
    return (
        aggregate_dust_sites(records)
        .withColumn("row", explode_grid_indices(latitude, math.degrees(angular_radius)))
        .filter(F.abs("row") <= _MAX_LATITUDE_DEGREES * points_per_degree)
        .withColumn("col", explode_grid_indices(longitude, lon_half_width))
        .withColumn("km", distance)
        .filter(F.col("km") <= radius_km)
        .groupBy(
            F.col("row").cast("int").alias("grid_row"),
            (F.pmod(F.col("col") + col_offset, F.lit(2 * col_offset)) - col_offset)
            .cast("int")
            .alias("grid_col"),
        )
        .agg(
            F.count("*").alias("locations"),
            (F.sum(weight * F.col("mean_p1")) / F.sum(weight)).alias("estimate"),
        )
    )
