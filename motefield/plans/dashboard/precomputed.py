"""Precompute panel data for all locations or users, so page views do not have to scan the store."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motefield.functions.aqi import STANDARD_SCALE, AqiScale
from motefield.functions.times import HOUR, period_start
from motefield.operators.intervals import range_summary
from motefield.operators.skew import skew_aware_join
from motefield.plans.dashboard.panels import (
    AQI_MEASURE,
    SELECTABLE_MEASURES,
    has_measure,
    filter_time_range,
    measure_value,
    measure_value_pairs,
)

DEFAULT_RANGE_HOURS = (6, 24, 168)

# Sentinel for an unbounded range end, in epoch microseconds beyond any real timestamp.
_OPEN_END = 2**62
# Hash bits used to break ties between sensors with the same timestamp; cheaper to shuffle than sensor IDs.
_TIE_MASK = 0xFF


def build_binned_series(
    records: DataFrame, scale: AqiScale = STANDARD_SCALE, bin_seconds: int = HOUR
) -> DataFrame:
    """Compute the count, mean, min and max of each measure per location and time bin.

    Measures are aggregated in wide format and then unpivoted, so a record is shuffled once instead of six times.
    """
    summary_exprs = [
        F.struct(
            F.lit(measure).alias("measure"),
            F.count(measure).alias("points"),
            F.avg(measure).alias("mean_value"),
            F.min(measure).alias("min_value"),
            F.max(measure).alias("max_value"),
        )
        for measure in SELECTABLE_MEASURES
    ]
    return (
        records.withColumn(
            AQI_MEASURE, measure_value(records, AQI_MEASURE, scale).cast("double")
        )
        .groupBy(
            "location_id", period_start("event_time", bin_seconds).alias("bin_start")
        )
        .agg(F.array(*summary_exprs).alias("summaries"))
        .select("location_id", "bin_start", F.inline("summaries"))
        .filter(F.col("points") > 0)
        .select(
            "location_id",
            "measure",
            "bin_start",
            "points",
            "mean_value",
            "min_value",
            "max_value",
        )
    )


def aggregate_aqi_by_range(
    records: DataFrame,
    end_time: datetime,
    scale: AqiScale = STANDARD_SCALE,
    range_hours: Sequence[int] = DEFAULT_RANGE_HOURS,
) -> DataFrame:
    """Compute each location's max and mean AQI over several ranges ending at ``end_time``, in a single scan."""

    def summarise_range(hours: int) -> Column:
        aqi_in_range = F.when(
            F.col("event_time") >= end_time - timedelta(hours=hours), F.col(AQI_MEASURE)
        )
        return F.struct(
            F.lit(hours).alias("range_hours"),
            F.count(aqi_in_range).alias("points"),
            F.max(aqi_in_range).alias("max_aqi"),
            F.avg(aqi_in_range).alias("mean_aqi"),
        )

    return (
        filter_time_range(
            records, end_time - timedelta(hours=max(range_hours)), end_time
        )
        .filter(has_measure(AQI_MEASURE))
        .withColumn(AQI_MEASURE, measure_value(records, AQI_MEASURE, scale))
        .groupBy("location_id")
        .agg(F.array(*map(summarise_range, range_hours)).alias("summaries"))
        .select("location_id", F.inline("summaries"))
        .filter(F.col("points") > 0)
    )


def get_selector_options(records: DataFrame) -> DataFrame:
    """Return the measures and locations that have data, each with its record count and latest event time.

    For a store, the options include every ingested measure name; for a plain records table, its measure columns.
    """
    if "measures" in records.columns:
        measure_names = F.array_distinct(
            measure_value_pairs(records, STANDARD_SCALE)["measure"]
        )
        options_map = F.create_map(
            F.lit("location_id"),
            F.array("location_id"),
            F.lit("measure"),
            measure_names,
        )
        return (
            records.select(
                "event_time", F.explode(options_map).alias("variable", "choices")
            )
            .withColumn("choice", F.explode("choices"))
            .groupBy("variable", "choice")
            .agg(F.count("*").alias("records"), F.max("event_time").alias("last_time"))
        )

    def summarise_option(variable: str, name: Column, condition: Column) -> Column:
        return F.struct(
            F.lit(variable).alias("variable"),
            name.alias("choice"),
            F.count_if(condition).alias("records"),
            F.max(F.when(condition, F.col("event_time"))).alias("last_time"),
        )

    options = [
        summarise_option("measure", F.lit(measure), has_measure(measure))
        for measure in SELECTABLE_MEASURES
    ]
    return (
        records.groupBy("location_id")
        .agg(
            F.array(
                summarise_option("location_id", F.col("location_id"), F.lit(True)),
                *options,
            ).alias("choices")
        )
        .select(F.inline("choices"))
        .filter(F.col("records") > 0)
        .groupBy("variable", "choice")
        .agg(F.sum("records").alias("records"), F.max("last_time").alias("last_time"))
    )


def aggregate_panel_requests(
    requests: DataFrame, records: DataFrame, scale: AqiScale = STANDARD_SCALE
) -> DataFrame:
    """Compute the count, max, mean and latest event time of the values each request selects.

    Identical selections are deduplicated, and a record is processed once per measure however many requests cover it.
    The cost for a popular location with a long history is therefore requests + records, not requests * records.
    """
    series_keys = ["location_id", "measure"]
    request_ranges_df = requests.select(
        "request_id",
        *series_keys,
        F.coalesce(F.unix_micros("time_from"), F.lit(-_OPEN_END)).alias("lo"),
        F.coalesce(F.unix_micros("time_to"), F.lit(_OPEN_END)).alias("hi"),
    )
    valid_ranges_df = request_ranges_df.filter(
        F.col("measure").isin(*SELECTABLE_MEASURES)
        & F.col("location_id").isNotNull()
        & (F.col("lo") <= F.col("hi"))
    ).drop("request_id")
    location_filters_df = valid_ranges_df.groupBy("location_id").agg(
        F.collect_set("measure").alias("wanted"),
        F.min("lo").alias("lo"),
        F.max("hi").alias("hi"),
    )
    values = F.array(
        *(measure_value(records, name, scale) for name in SELECTABLE_MEASURES)
    )
    columns = {
        "at": F.unix_micros("event_time"),
        "tie": F.hash("sensor_id").bitwiseAND(_TIE_MASK),
        "values": values,
    }
    events_df = records.withColumns(columns).select("location_id", *columns)
    measure_pos = F.array_position(
        F.lit(list(SELECTABLE_MEASURES)), F.col("measure")
    ).cast("int")
    points_df = (
        skew_aware_join(
            events_df, location_filters_df, ["location_id"], "inner", salt_by="at"
        )
        .filter(F.col("at").between(F.col("lo"), F.col("hi")))
        .withColumn("measure", F.explode("wanted"))
        .select(
            *series_keys,
            "at",
            "tie",
            F.element_at("values", measure_pos).alias("value"),
        )
        .filter(F.col("value").isNotNull())
    )
    all_points_df = events_df.withColumn(
        "measure", F.explode(F.lit(list(SELECTABLE_MEASURES)))
    )
    range_stats_df = range_summary(
        valid_ranges_df.distinct(), points_df, series_keys, like=all_points_df
    )
    return skew_aware_join(
        request_ranges_df,
        range_stats_df,
        [*series_keys, "lo", "hi"],
        salt_by="request_id",
    ).select(
        "request_id",
        F.coalesce("points", F.lit(0)).alias("points"),
        F.col("highest").alias("max_value"),
        (F.col("total") / F.col("points")).alias("mean_value"),
        F.timestamp_micros("last_at").alias("last_time"),
    )
