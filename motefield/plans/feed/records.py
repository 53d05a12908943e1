"""Time-series transformations for readings: typed records, long and wide formats, and window means."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motefield.functions.aqi import STANDARD_SCALE, AqiScale
from motefield.functions.numbers import finite_number, is_finite_number
from motefield.functions.times import MINUTE, period_start, utc_day
from motefield.plans.feed.readings import (
    as_text,
    deduplicate_readings,
    flat_fields,
    has_measures,
    has_p2,
    reading_time,
    select_timed_readings,
)
from motefield.sources.schemas import (
    DIMENSIONS,
    FEED_NAMES,
    MEASURE_COLUMNS,
    MEASURE_GROUP,
)
from motefield.sources.store import RECORD_KEY
from motefield.sources.tables import DatePartitionedTable, get_distinct_dates
from motefield.workspace import materialize, materialize_counted

MEAN_WINDOW_SECONDS = 5 * MINUTE

_WIDE_COLUMNS = f"sensor_id STRING, event_time TIMESTAMP, {MEASURE_COLUMNS}"


def dimensions() -> list[Column]:
    """Return the ten dimensions of a flattened reading as strings. An empty altitude defaults to sea level."""
    values = {name: F.col(name) for name in DIMENSIONS}
    values["altitude"] = F.when(F.col("altitude") == "", "0").otherwise(
        F.col("altitude")
    )
    return [as_text(value).alias(name) for name, value in values.items()]


def typed_measures(
    measures: Column, aqi: Column, index_without_p2: bool = False
) -> Column:
    """Convert measures to ``(name, value, type)`` structs, inserting the AQI after each ``P2``.

    If ``index_without_p2`` is set, an AQI derived from ``P1`` alone is appended to the end of the array.
    """

    def build_typed_measure(name: Column, value: Column, data_type: str) -> Column:
        return F.struct(
            name.alias("name"),
            as_text(value).alias("value"),
            F.lit(data_type).alias("type"),
        )

    aqi_entry = build_typed_measure(F.lit("aqi"), aqi, "BIGINT")

    def expand_with_aqi(measure: Column) -> Column:
        entry = build_typed_measure(measure["value_type"], measure["value"], "DOUBLE")
        return F.when(
            (measure["value_type"] == "P2") & aqi.isNotNull(), F.array(entry, aqi_entry)
        ).otherwise(F.array(entry))

    entries = F.flatten(F.transform(measures, expand_with_aqi))
    if index_without_p2:
        return F.when(
            aqi.isNotNull() & ~has_p2(measures), F.concat(entries, F.array(aqi_entry))
        ).otherwise(entries)
    return entries


def is_aqi_measure(measure: Column) -> Column:
    """Check whether a typed measure is the computed AQI rather than a sensor-reported value with the same name."""
    return measure["type"] == "BIGINT"


def first_text_value(measures: Column, name: str) -> Column:
    """Return the first raw value of the named measure, or null if there is none."""
    return F.get(
        measures, (F.array_position(measures["value_type"], name) - 1).cast("int")
    )["value"]


def first_finite_value(measures: Column, name: str) -> Column:
    """Return the first finite value of the named measure, or null if there is none.

    The first match is almost always finite, so the slower array filter is only used as a fallback.
    """
    finite_matches = F.filter(
        measures,
        lambda measure: (measure["value_type"] == name)
        & is_finite_number(measure["value"]),
    )
    value = F.coalesce(
        finite_number(first_text_value(measures, name)),
        F.get(finite_matches, 0)["value"].cast("double"),
    )
    return F.when(F.array_contains(measures["value_type"], name), value)


def to_long_records(
    readings: DataFrame,
    scale: AqiScale = STANDARD_SCALE,
    index_without_p2: bool = False,
) -> DataFrame:
    """Explode deduplicated readings into one row per typed measure, with string dimensions and epoch milliseconds."""
    measures = F.col("sensordatavalues")
    with_aqi = (
        deduplicate_readings(readings)
        .select(
            "id",
            *flat_fields(),
            F.unix_millis(reading_time()).alias("time_ms"),
            measures,
        )
        .filter(F.col("time_ms").isNotNull())
        .select(
            "id",
            *dimensions(),
            "time_ms",
            measures,
            scale.of_reading(measures).alias("aqi"),
        )
    )
    exploded_measures = F.posexplode(
        typed_measures(measures, F.col("aqi"), index_without_p2)
    )
    return with_aqi.select(
        "id", *DIMENSIONS, "time_ms", exploded_measures.alias("place", "measure")
    ).select(
        "id",
        (F.col("place") + 1).alias("measure_no"),
        *DIMENSIONS,
        "time_ms",
        F.lit(MEASURE_GROUP).alias("measure_name"),
        "measure.name",
        F.col("measure.value").alias("value_text"),
        F.col("measure.type").alias("data_type"),
    )


def _to_wide_readings(readings: DataFrame) -> DataFrame:
    """Convert valid readings to wide format, keeping the first finite value of each known measure."""
    wide_readings = readings.filter(has_measures()).select(
        as_text(F.col("sensor.id")).alias("sensor_id"),
        reading_time().alias("event_time"),
        "id",
        "polled_at",
        *(
            first_finite_value(F.col("sensordatavalues"), name).alias(column)
            for column, name in FEED_NAMES.items()
        ),
    )
    return wide_readings.filter(F.col("event_time").isNotNull()).withColumn(
        "event_date", utc_day("event_time")
    )


def _aggregate_first_values(wide_readings: DataFrame) -> DataFrame:
    arrival_order = F.struct("polled_at", "id")
    first_values = [
        F.min_by(column, F.when(F.col(column).isNotNull(), arrival_order)).alias(column)
        for column in FEED_NAMES
    ]
    return wide_readings.groupBy(*RECORD_KEY, "event_date").agg(
        *first_values, F.count_distinct("id").alias("readings")
    )


def upsert_wide_table(readings: DataFrame, path: str) -> DataFrame:
    """Upsert readings into the wide table under ``path`` and return the table.

    The table has one row per sensor and event time, with the first finite value received for each known measure. The
    source readings are stored alongside it, so loads may overlap or arrive out of order, and a replay writes nothing.
    """
    spark = readings.sparkSession
    incoming = _to_wide_readings(readings)
    wide_table = DatePartitionedTable(
        spark, f"{path}/records", f"{_WIDE_COLUMNS}, readings BIGINT, event_date DATE"
    )
    readings_table = DatePartitionedTable(
        spark,
        f"{path}/readings",
        f"{_WIDE_COLUMNS}, id BIGINT, polled_at TIMESTAMP, event_date DATE",
    )
    if not readings_table.writes():
        records = _aggregate_first_values(
            readings_table.read_write(readings_table.append(incoming))
        )
        wide_table.append(records)
        return wide_table.read().select(*records.columns)
    incoming = materialize(incoming, "wide-readings")
    dates = get_distinct_dates(incoming)
    new_readings, new_count = materialize_counted(
        incoming.join(
            readings_table.read_days(dates), ["id", "polled_at"], "left_anti"
        ),
        "unseen",
    )
    if new_count:
        readings_table.append(new_readings)
    records = _aggregate_first_values(
        readings_table.read_days(dates).join(incoming, list(RECORD_KEY), "left_semi")
    )
    wide_table.upsert(
        materialize(
            records.exceptAll(wide_table.read_days(dates).select(*records.columns)),
            "wide-changes",
        ),
        RECORD_KEY,
    )
    return wide_table.read().select(*records.columns)


def aggregate_window_means(timed_readings: DataFrame, window_seconds: int) -> DataFrame:
    """Compute the count and mean of finite values per ``sensor_id``, named measure and ``event_time`` window."""
    return (
        timed_readings.filter(F.col("event_time").isNotNull())
        .withColumn("window_start", period_start("event_time", window_seconds))
        .select("sensor_id", "window_start", F.inline("sensordatavalues"))
        .withColumn("value", finite_number(F.col("value")))
        .filter((F.col("value_type") != "") & F.col("value").isNotNull())
        .groupBy("sensor_id", "value_type", "window_start")
        .agg(F.count("*").alias("value_count"), F.avg("value").alias("mean_value"))
    )


def window_means(
    readings: DataFrame, window_seconds: int = MEAN_WINDOW_SECONDS
) -> DataFrame:
    """Deduplicate readings and compute the mean per sensor and measure over tumbling windows."""
    return aggregate_window_means(
        deduplicate_readings(select_timed_readings(readings, "id", "sensordatavalues")),
        window_seconds,
    )
