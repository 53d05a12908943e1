"""Compute the air-quality index (AQI) for feed readings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motefield.functions.aqi import (
    DUST_NAMES,
    STANDARD_SCALE,
    AqiScale,
    parse_dust_values,
    register_sql_functions,
)
from motefield.functions.numbers import try_parse_float
from motefield.operators.skew import find_hot_keys
from motefield.plans.feed.readings import (
    FIELD_PATHS,
    deduplicate_readings,
    flat_fields,
    has_measures,
    merge_readings,
)


def index_measures(readings: DataFrame, scale: AqiScale = STANDARD_SCALE) -> DataFrame:
    """Explode readings to one row per measure and compute the AQI of dust measures. Requires no shuffle."""
    return (
        readings.select(
            "id",
            "polled_at",
            F.posexplode("sensordatavalues").alias("place", "measure"),
        )
        .withColumn("number", try_parse_float(F.col("measure.value")))
        .select(
            "id",
            "polled_at",
            (F.col("place") + 1).alias("measure_no"),
            "measure.value_type",
            F.col("measure.value").alias("value_text"),
            scale.of_measure(F.col("measure.value_type"), F.col("number")).alias("aqi"),
        )
    )


def compute_reading_aqi(
    readings: DataFrame, scale: AqiScale = STANDARD_SCALE
) -> DataFrame:
    """Return one flat row per sensor and raw timestamp, with the max AQI and all measures as ``name=value;...``."""
    flat_df = readings.filter(has_measures()).select(
        F.col("timestamp").alias("timestamp_text"),
        *flat_fields(),
        "id",
        "polled_at",
        "sensordatavalues",
    )
    keys = ["sensor_id", "timestamp_text"]
    measure_count = F.aggregate(
        "lists",
        F.lit(0).cast("long"),
        lambda acc, entry: acc + entry["copies"] * F.size(entry["measures"]),
    )
    return merge_readings(
        find_hot_keys(flat_df, keys).shuffle_once(flat_df),
        keys,
        ["id", "polled_at"],
        scale,
    ).select(
        *keys,
        *(name for name in FIELD_PATHS if name not in keys),
        "aqi",
        measure_count.alias("measure_count"),
        _format_measure_lists(F.col("lists")).alias("measures"),
    )


def _format_measure_lists(measure_lists: Column) -> Column:
    def format_entry(entry: Column) -> Column:
        def format_measure(measure: Column) -> Column:
            text = F.concat_ws("", measure["value_type"], F.lit("="), measure["value"])
            return F.struct(
                text.alias("text"), entry["copies"].cast("int").alias("copies")
            )

        return F.transform(entry["measures"], format_measure)

    def repeat_text(pair: Column) -> Column:
        return F.concat(
            pair["text"],
            F.repeat(F.concat(F.lit(";"), pair["text"]), pair["copies"] - 1),
        )

    return F.array_join(
        F.transform(
            F.sort_array(F.flatten(F.transform(measure_lists, format_entry))),
            repeat_text,
        ),
        ";",
    )


def compare_aqi_rules(
    readings: DataFrame, scale: AqiScale = STANDARD_SCALE
) -> DataFrame:
    """Count deduplicated readings by their AQI under the strict, continuous and swapped rules."""
    rules = {
        "strict_aqi": scale.with_rule(),
        "continuous_aqi": scale.with_rule(continuous=True),
        "swapped_aqi": scale.with_rule(swapped=True),
    }
    aqi_df = readings.withColumn(
        "dust", parse_dust_values(F.col("sensordatavalues"))
    ).select(
        "id",
        "polled_at",
        *(rule.of_dust(F.col("dust")).alias(name) for name, rule in rules.items()),
    )
    return (
        deduplicate_readings(aqi_df).groupBy(*rules).agg(F.count("*").alias("readings"))
    )


def compute_dust_value_aqi(readings: DataFrame) -> DataFrame:
    """Compute the AQI and category of each distinct dust value as both PM2.5 and PM10, using the SQL functions."""
    spark = readings.sparkSession
    register_sql_functions(spark)
    values_df = (
        readings.select(F.inline("sensordatavalues"))
        .filter(F.col("value_type").isin(*DUST_NAMES))
        .groupBy(F.col("value").alias("value_text"))
        .agg(F.count("*").alias("uses"))
        .withColumn("number", try_parse_float(F.col("value_text")))
    )
    return values_df.selectExpr(
        "value_text", "uses", "pm25_aqi(number) AS pm25", "pm10_aqi(number) AS pm10"
    ).selectExpr(
        "value_text",
        "uses",
        "pm25 AS pm25_aqi",
        "aqi_label(pm25) AS pm25_label",
        "pm10 AS pm10_aqi",
        "aqi_label(pm10) AS pm10_label",
    )
