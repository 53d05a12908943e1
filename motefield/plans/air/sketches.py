"""Network-wide approximate metrics from mergeable, fixed-size sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motefield.functions.times import utc_day
from motefield.operators.skew import sketch_merge_key
from motefield.sources.schemas import MEASURES
from motefield.sources.tables import DatePartitionedTable

# 2**14 HyperLogLog registers: about 8 KiB per sketch and a standard error of 0.8%.
_HLL_BITS = 14
# A KLL sketch of this size takes about 50 KiB and has a rank error within 0.15%.
_KLL_SIZE = 2048
_QUANTILES = {"q02": 0.02, "q50": 0.5, "q98": 0.98}


def build_activity_summaries(records: DataFrame) -> DataFrame:
    """Compute the record count and HLL sketches of sensor and location IDs per country and day."""
    return records.groupBy("country", utc_day("event_time").alias("event_date")).agg(
        F.count("*").alias("records"),
        # Hash the IDs because the sketch ignores empty strings.
        F.hll_sketch_agg(F.xxhash64("sensor_id"), _HLL_BITS).alias("sensor_sketch"),
        F.hll_sketch_agg(F.xxhash64("location_id"), _HLL_BITS).alias("location_sketch"),
    )


def update_activity(records: DataFrame, path: str) -> DataFrame:
    """Write activity summaries to the table at ``path`` and return the full table.

    ``records`` must cover complete days, because the matching date partitions are overwritten.
    """
    summaries = build_activity_summaries(records)
    table = DatePartitionedTable(records.sparkSession, path, summaries.schema.toDDL())
    table.replace(summaries)
    return table.read()


def estimate_active_sensors(summaries: DataFrame, window_days: int = 3) -> DataFrame:
    """Estimate distinct sensors and locations per country and day, plus distinct sensors over a trailing window."""
    is_same_day = F.col("days_back") == 0
    return (
        summaries.withColumn(
            "days_back", F.explode(F.sequence(F.lit(0), F.lit(window_days - 1)))
        )
        .groupBy("country", F.date_add("event_date", "days_back").alias("event_date"))
        .agg(
            F.max(F.when(is_same_day, F.col("records"))).alias("records"),
            F.max(F.when(is_same_day, F.hll_sketch_estimate("sensor_sketch"))).alias(
                "sensors"
            ),
            F.max(F.when(is_same_day, F.hll_sketch_estimate("location_sketch"))).alias(
                "locations"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("sensor_sketch")).alias(
                f"sensors_{window_days}d"
            ),
        )
        .filter(F.col("records").isNotNull())
    )


def estimate_measure_quantiles(records: DataFrame) -> DataFrame:
    """Compute the exact min and max and approximate quantiles of each measure, per country and overall.

    Each value is sketched once, under its country. The overall rows (null ``country``) merge those sketches.
    """
    summary_exprs = [
        F.struct(
            F.lit(measure).alias("measure"),
            F.count(measure).alias("points"),
            F.min(measure).alias("min_value"),
            F.max(measure).alias("max_value"),
            F.kll_sketch_agg_double(measure, _KLL_SIZE).alias("sketch"),
        )
        for measure in MEASURES
    ]
    quantile_cols = {
        name: F.kll_sketch_get_quantile_double("sketch", F.lit(rank))
        for name, rank in _QUANTILES.items()
    }
    return (
        records.select("*", sketch_merge_key())
        .groupBy("country", "lane")
        .agg(F.array(*summary_exprs).alias("summaries"))
        .select("country", F.inline("summaries"))
        .filter(F.col("points") > 0)
        .groupingSets([["country", "measure"], ["measure"]], "country", "measure")
        .agg(
            F.sum("points").alias("points"),
            F.min("min_value").alias("min_value"),
            F.max("max_value").alias("max_value"),
            F.kll_merge_agg_double("sketch", _KLL_SIZE).alias("sketch"),
        )
        .withColumns(quantile_cols)
        .select(
            "country", "measure", "points", "min_value", *quantile_cols, "max_value"
        )
    )
