"""Geospatial neighbourhood operators that avoid materializing or shuffling site pairs in dense areas.

Sites are points ``x``, ``y``, ``z`` in km (see :func:`motefield.functions.geo.to_cartesian`) indexed by a grid of
cubes, so only sites in nearby cubes are compared.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from motefield.functions.geo import AXES, EARTH_RADIUS_KM, chord_to_arc, arc_to_chord
from motefield.operators.components import connected_components
from motefield.operators.skew import skew_aware_join, salt_join_sides
from motefield.session import get_shuffle_partitions, get_task_group_rows
from motefield.workspace import materialize

_VALUE_BANDS = 256
_OTHER_AXES = tuple(f"other_{axis}" for axis in AXES)


def _cube_id(indexes: Sequence[Column], side_km: float) -> Column:
    cubes_per_axis = 2 * math.ceil(EARTH_RADIUS_KM / side_km) + 8
    x, y, z = indexes
    return (x * cubes_per_axis + y) * cubes_per_axis + z


def _containing_cube(point: Sequence[str], side_km: float) -> Column:
    return _cube_id([F.floor(F.col(axis) / side_km) for axis in point], side_km)


def _neighbouring_cubes(side_km: float) -> Column:
    """Explode each site into the eight cubes that cover all points within ``side_km / 2`` of it."""
    corner = _cube_id([F.floor(F.col(axis) / side_km - 0.5) for axis in AXES], side_km)
    offsets = [
        _cube_id((x, y, z), side_km) for x in (0, 1) for y in (0, 1) for z in (0, 1)
    ]
    return F.explode(F.array(*(corner + offset for offset in offsets)))


def _euclidean_norm(vector: Sequence[Column]) -> Column:
    x, y, z = vector
    return F.sqrt(x * x + y * y + z * z)


def _chord_distance(a: Sequence[str], b: Sequence[str]) -> Column:
    return _euclidean_norm([F.col(a_col) - F.col(b_col) for a_col, b_col in zip(a, b)])


def _alias_other_axes() -> list[Column]:
    return [F.col(axis).alias(other) for axis, other in zip(AXES, _OTHER_AXES)]


def neighbour_summary(
    sites: DataFrame, key_col: str, value_col: str, radius_km: float
) -> DataFrame:
    """Add ``neighbours``, ``neighbour_median`` and ``nearest_km``, computed over the other sites within the radius.

    ``sites`` must be unique by ``key_col`` and is scanned several times. If no cube is too dense, each site has a
    bounded number of neighbours, which are aggregated directly. Otherwise :func:`_summary_by_bands` uses counts.
    """
    side_km = 2 * radius_km
    max_sites_per_cube = (
        sites.groupBy(_containing_cube(AXES, side_km))
        .count()
        .agg(F.max("count"))
        .first()[0]
        or 0
    )
    if max_sites_per_cube**2 > get_task_group_rows(sites.sparkSession):
        return _summary_by_bands(sites, key_col, value_col, radius_km)
    others_df = sites.select(
        _containing_cube(AXES, side_km).alias("cube"),
        F.col(key_col).alias("other_key"),
        F.col(value_col).alias("other_value"),
        *_alias_other_axes(),
    )
    distance = _chord_distance(AXES, _OTHER_AXES)
    is_other = F.col(key_col) != F.col("other_key")
    return (
        sites.withColumn("cube", _neighbouring_cubes(side_km))
        .join(others_df, "cube")
        .filter(distance <= arc_to_chord(radius_km))
        .groupBy(*sites.columns)
        .agg(
            F.count_if(is_other).alias("neighbours"),
            F.median(F.when(is_other, F.col("other_value"))).alias("neighbour_median"),
            chord_to_arc(F.min(F.when(is_other, distance))).alias("nearest_km"),
        )
    )


def _summary_by_bands(
    sites: DataFrame, key_col: str, value_col: str, radius_km: float
) -> DataFrame:
    """Compute the exact neighbour summary in two passes, processing sites with identical coordinates together.

    The first pass counts each point's neighbours per band (a quantile bucket of the values). The second fetches
    values only from the bands needed for the median.
    """
    quantiles = sites.approxQuantile(
        value_col,
        [band / _VALUE_BANDS for band in range(1, _VALUE_BANDS)],
        0.25 / _VALUE_BANDS,
    )
    bucketizer = Bucketizer(
        splits=sorted({-math.inf, 0.0, *quantiles, math.inf}),
        inputCol=value_col,
        outputCol="band",
    )
    members = bucketizer.transform(sites).select(
        _containing_cube(AXES, 2 * radius_km).alias("cube"),
        "band",
        *_alias_other_axes(),
        F.col(value_col).alias("other_value"),
    )

    # Zero-based ranks of the two middle neighbours. Including the site itself shifts each by at most one.
    median_ranks = {
        "lower": F.floor((F.col("neighbours") - 1) / 2),
        "upper": F.floor(F.col("neighbours") / 2),
    }
    median_bands_df = _count_neighbours_by_band(
        sites, members.drop("other_value"), radius_km
    ).filter(
        (F.col("below") <= median_ranks["upper"] + 1)
        & (F.col("below") + F.col("in_band") > median_ranks["lower"])
    )
    rank = F.col("below") + F.sum("weight").over(
        Window.partitionBy(*AXES, "band").orderBy("other_value")
    )
    probes = materialize(median_bands_df, "neighbours").withColumn(
        "cube", _neighbouring_cubes(2 * radius_km)
    )
    median_candidates_df = (
        _join_within_radius(probes, members, radius_km)
        .groupBy(*AXES, "neighbours", "nearest", "band", "below", "other_value")
        .agg(F.sum("weight").alias("weight"))
        .withColumn("rank", rank)
        .groupBy(*AXES, "neighbours", "nearest")
        .agg(
            *(
                F.min(
                    F.when(F.col("rank") > median_rank + shift, F.col("other_value"))
                ).alias(f"{name}_{shift}")
                for name, median_rank in median_ranks.items()
                for shift in (0, 1)
            )
        )
    )
    lower, upper = (
        F.when(F.col(f"{name}_0") < F.col(value_col), F.col(f"{name}_0")).otherwise(
            F.col(f"{name}_1")
        )
        for name in median_ranks
    )
    return skew_aware_join(sites, median_candidates_df, AXES, salt_by=key_col).select(
        *sites.columns,
        "neighbours",
        ((lower + upper) / 2).alias("neighbour_median"),
        chord_to_arc(F.col("nearest")).alias("nearest_km"),
    )


def _count_neighbours_by_band(
    sites: DataFrame, members: DataFrame, radius_km: float
) -> DataFrame:
    """For each point and band, count the sites within the radius that are ``in_band`` and ``below`` it.

    Each row also includes the point's total neighbour count and nearest-neighbour distance.
    """
    # Each point fans out to hundreds of probes, so repartition across all tasks even if there are few points.
    points_df = (
        sites.select(*AXES)
        .repartition(get_shuffle_partitions(sites.sparkSession), *AXES)
        .distinct()
    )
    bands_df = members.groupBy("cube").agg(F.collect_set("band").alias("bands"))
    probes = skew_aware_join(
        points_df.withColumn("cube", _neighbouring_cubes(2 * radius_km)),
        bands_df,
        ["cube"],
        "inner",
        salt_by="x",
    )
    point_window = Window.partitionBy(*AXES)
    is_same_point = F.struct(*AXES) == F.struct(
        *(F.col(other).alias(axis) for axis, other in zip(AXES, _OTHER_AXES))
    )
    return (
        _join_within_radius(
            probes.select(*AXES, "cube", F.explode("bands").alias("band")),
            members,
            radius_km,
        )
        .groupBy(*AXES, "band")
        .agg(
            F.sum("weight").alias("in_band"),
            F.sum(F.when(is_same_point, F.col("weight"))).alias("on_spot"),
            F.min(F.when(~is_same_point, _chord_distance(AXES, _OTHER_AXES))).alias(
                "nearest"
            ),
        )
        .select(
            *AXES,
            "band",
            "in_band",
            (
                F.sum("in_band").over(point_window.orderBy("band")) - F.col("in_band")
            ).alias("below"),
            (F.sum("in_band").over(point_window) - 1).alias("neighbours"),
            F.when(F.sum("on_spot").over(point_window) > 1, 0.0)
            .otherwise(F.min("nearest").over(point_window))
            .alias("nearest"),
        )
    )


def _join_within_radius(
    probes: DataFrame, members: DataFrame, radius_km: float
) -> DataFrame:
    """Join each probe to the members in the same cube and band that lie within the radius.

    Members are deduplicated, with their count in ``weight``. Probes in dense cubes are salted by coordinates, so
    the work is distributed even when their values are all similar.
    """
    weighted_df = members.groupBy(*members.columns).agg(F.count("*").alias("weight"))
    salted_df, replicated_df = salt_join_sides(
        probes, weighted_df, ["cube", "band"], salt_by=AXES
    )
    return salted_df.join(replicated_df, ["cube", "band", "_salt"]).filter(
        _chord_distance(AXES, _OTHER_AXES) <= arc_to_chord(radius_km)
    )


def add_connected_components(
    sites: DataFrame, keys: Sequence[str], radius_km: float
) -> DataFrame:
    """Add ``area``: the connected component ID within each key, where sites within the radius are adjacent.

    ``sites`` is scanned several times. The grid is fine enough that all sites in a cube are connected, so cubes are
    the graph's nodes. Any pair of sites within the radius connects two cubes, so the best candidate pair is checked
    first: each cube's site nearest to the other's bounding box. The remaining sites are searched only if that fails.
    """
    chord_radius = arc_to_chord(radius_km)
    indexed_df = sites.withColumn(
        "node", _containing_cube(AXES, chord_radius / math.sqrt(3))
    )
    candidates_df = _find_candidate_cubes(indexed_df, keys, chord_radius)

    def get_nearest_site(endpoint: str) -> Column:
        return F.min(
            F.when(F.col("node") == F.col(endpoint), F.struct("gap", *AXES))
        ).alias(f"from_{endpoint}")

    edge_keys = [*keys, "a", "b"]
    pair_distance = _chord_distance(
        [f"from_a.{axis}" for axis in AXES], [f"from_b.{axis}" for axis in AXES]
    )
    best_pairs_df = candidates_df.groupBy(*edge_keys).agg(
        get_nearest_site("a"), get_nearest_site("b")
    )
    checked_df = materialize(
        best_pairs_df.select(
            *edge_keys, (pair_distance <= chord_radius).alias("close")
        ),
        "areas",
    )
    source_sites_df = candidates_df.filter(F.col("node") == F.col("a"))
    unresolved_df = skew_aware_join(
        source_sites_df,
        checked_df.filter("NOT close"),
        edge_keys,
        "left_semi",
        salt_by="x",
    )
    target_sites_df = indexed_df.select(
        *keys, F.col("node").alias("b"), *_alias_other_axes()
    ).distinct()
    salted_df, replicated_df = salt_join_sides(
        materialize(unresolved_df, "areas"), target_sites_df, [*keys, "b"], salt_by=AXES
    )
    right_keys = {name: f"other_{name}" for name in (*keys, "b", "_salt")}
    condition = [
        *(F.col(name) == F.col(other) for name, other in right_keys.items()),
        _chord_distance(AXES, _OTHER_AXES) <= chord_radius,
    ]
    matched_df = salted_df.join(
        replicated_df.withColumnsRenamed(right_keys), condition, "left_semi"
    )
    edges_df = (
        checked_df.filter("close")
        .select(*edge_keys)
        .union(matched_df.select(*edge_keys).distinct())
    )
    labelled_df = skew_aware_join(
        indexed_df, connected_components(edges_df, keys), [*keys, "node"], salt_by="x"
    )
    return labelled_df.select(
        *sites.columns, F.coalesce("component", "node").alias("area")
    )


def _find_candidate_cubes(
    indexed_df: DataFrame, keys: Sequence[str], chord_radius: float
) -> DataFrame:
    """Pair each site with every other cube whose bounding box is within ``chord_radius``.

    ``a`` and ``b`` are the two cube IDs in ascending order.
    """
    # A bounding box is narrower than the radius, so one in range has its corner within twice the radius on every axis.
    side_km = 4 * chord_radius
    boxes_df = (
        indexed_df.groupBy(*keys, F.col("node").alias("box"))
        .agg(
            *(F.min(axis).alias(f"low_{axis}") for axis in AXES),
            *(F.max(axis).alias(f"high_{axis}") for axis in AXES),
        )
        .withColumn("cube", _containing_cube([f"low_{axis}" for axis in AXES], side_km))
    )
    box_distance = _euclidean_norm(
        [
            F.col(axis) - F.least(F.greatest(axis, f"low_{axis}"), f"high_{axis}")
            for axis in AXES
        ]
    )
    cubes = _neighbouring_cubes(side_km)
    probes = (
        indexed_df.select(*keys, "node", *AXES).distinct().withColumn("cube", cubes)
    )
    return (
        skew_aware_join(
            probes,
            boxes_df,
            [*keys, "cube"],
            "inner",
            salt_by="x",
            like=indexed_df.withColumn("cube", cubes),
        )
        .withColumn("gap", box_distance)
        .filter((F.col("box") != F.col("node")) & (F.col("gap") <= chord_radius))
        .select(
            *keys,
            "node",
            *AXES,
            "gap",
            F.least("node", "box").alias("a"),
            F.greatest("node", "box").alias("b"),
        )
    )
