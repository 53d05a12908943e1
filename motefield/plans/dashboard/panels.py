"""Build the dashboard's five panels for a selected measure, location and time range."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motefield.functions.aqi import STANDARD_SCALE, AqiScale, aqi_label
from motefield.functions.geo import parse_latitude, parse_longitude
from motefield.functions.times import utc_day
from motefield.sources.csv_files import read_export, write_export
from motefield.sources.schemas import DIMENSIONS, FEED_NAMES, MEASURES

AQI_MEASURE = "aqi"
# Measures available in every records table. A store populated by ingestion also has any others that sensors sent.
SELECTABLE_MEASURES = (*MEASURES, AQI_MEASURE)

_COLUMN_BY_MEASURE = {
    name: column
    for column, feed_name in FEED_NAMES.items()
    for name in (column, feed_name)
}


@dataclass(frozen=True)
class Selection:
    """A user's dashboard filters. Time bounds are timezone-aware and inclusive; None means unbounded.

    ``measure`` is the AQI, an exact feed measure name, or None for all measures. For records with only the five
    measure columns, those column names are also accepted. ``data_filter`` is a predicate on the data panel's rows.
    """

    measure: str | None = AQI_MEASURE
    location_id: str | None = None
    time_from: datetime | None = None
    time_to: datetime | None = None
    data_filter: Column | str | None = None


def measure_value(records: DataFrame, measure: str, scale: AqiScale) -> Column:
    """Return the value column for one of :data:`SELECTABLE_MEASURES`. AQI is computed only where none is stored."""
    if measure != AQI_MEASURE:
        return F.col(measure)
    computed_aqi = scale.of_record(F.col("p1"), F.col("p2"))
    return (
        F.coalesce(AQI_MEASURE, computed_aqi)
        if AQI_MEASURE in records.columns
        else computed_aqi
    )


def has_measure(measure: str) -> Column:
    """Check whether a record has one of :data:`SELECTABLE_MEASURES`. Supports Parquet predicate pushdown."""
    return F.col("p2" if measure == AQI_MEASURE else measure).isNotNull()


def measure_value_pairs(records: DataFrame, scale: AqiScale) -> Column:
    """Return an array of a record's distinct (``measure``, ``value``) structs, using feed names and including AQI."""

    def make_pair(name: Column, value: Column) -> Column:
        return F.struct(
            name.alias("measure"), (value.cast("double") + 0.0).alias("value")
        )

    feed_pairs = F.array(
        *(make_pair(F.lit(name), F.col(column)) for column, name in FEED_NAMES.items())
    )
    if "measures" in records.columns:
        non_aqi_measures = F.filter(
            "measures", lambda entry: entry["name"] != AQI_MEASURE
        )
        stored_pairs = F.transform(
            non_aqi_measures, lambda entry: make_pair(entry["name"], entry["value"])
        )
        feed_pairs = F.coalesce(F.array_distinct(stored_pairs), feed_pairs)
    aqi_pairs = F.array(
        make_pair(F.lit(AQI_MEASURE), measure_value(records, AQI_MEASURE, scale))
    )
    return F.filter(
        F.concat(feed_pairs, aqi_pairs), lambda entry: entry["value"].isNotNull()
    )


def filter_time_range(
    records: DataFrame, time_from: datetime | None, time_to: datetime | None
) -> DataFrame:
    """Filter records to an inclusive time range, pruning partitions if the store is partitioned by date."""
    has_event_date = "event_date" in records.columns
    if time_from is not None:
        records = records.filter(F.col("event_time") >= time_from)
        records = (
            records.filter(F.col("event_date") >= utc_day(F.lit(time_from)))
            if has_event_date
            else records
        )
    if time_to is not None:
        records = records.filter(F.col("event_time") <= time_to)
        records = (
            records.filter(F.col("event_date") <= utc_day(F.lit(time_to)))
            if has_event_date
            else records
        )
    return records


def _select_points(
    records: DataFrame, selection: Selection, scale: AqiScale
) -> DataFrame:
    """Return the time, dimensions and ``value`` of the selected points, plus ``measure`` if all are selected."""
    in_range_df = filter_time_range(records, selection.time_from, selection.time_to)
    measure = selection.measure
    if measure is None:
        return in_range_df.select(
            "event_time", *DIMENSIONS, F.inline(measure_value_pairs(records, scale))
        )
    column = AQI_MEASURE if measure == AQI_MEASURE else _COLUMN_BY_MEASURE.get(measure)
    value = (measure_value(records, column, scale) if column else F.lit(None)).cast(
        "double"
    )
    if measure == AQI_MEASURE or "measures" not in records.columns:
        with_measure_df = in_range_df.filter(
            has_measure(column) if column else F.lit(False)
        )
        return with_measure_df.select("event_time", *DIMENSIONS, value.alias("value"))
    stored_values = F.filter("measures", lambda entry: entry["name"] == measure)[
        "value"
    ].cast("array<double>")
    values = F.coalesce(
        F.array_distinct(stored_values), F.array_compact(F.array(value))
    )
    return in_range_df.select(
        "event_time", *DIMENSIONS, F.explode(values).alias("value")
    )


def build_data_panel(
    records: DataFrame, selection: Selection, scale: AqiScale = STANDARD_SCALE
) -> DataFrame:
    """Return the measure's values in the time range that pass ``data_filter``, with their time and dimensions."""
    points_df = _select_points(records, selection, scale)
    return (
        points_df
        if selection.data_filter is None
        else points_df.filter(selection.data_filter)
    )


def build_evolution_panel(
    records: DataFrame, selection: Selection, scale: AqiScale = STANDARD_SCALE
) -> DataFrame:
    """Return the measure's time series at the selected location."""
    return _select_points(records, selection, scale).filter(
        F.col("location_id") == selection.location_id
    )


def build_aqi_panels(
    records: DataFrame, selection: Selection, scale: AqiScale = STANDARD_SCALE
) -> DataFrame:
    """Return one row with the selected location's ``max_aqi`` and ``mean_aqi``, regardless of the selected measure."""
    aqi_df = build_evolution_panel(
        records, replace(selection, measure=AQI_MEASURE), scale
    )
    return aqi_df.agg(F.max("value").alias("max_aqi"), F.avg("value").alias("mean_aqi"))


def build_map_panel(
    records: DataFrame,
    selection: Selection = Selection(),
    scale: AqiScale = STANDARD_SCALE,
) -> DataFrame:
    """Return each location's latest AQI in the time range, with its coordinates and AQI category."""
    aqi_cols = [name for name in ("p1", "p2", AQI_MEASURE) if name in records.columns]
    latest_record = F.max(
        F.struct(
            "event_time", "sensor_id", "country", "latitude", "longitude", *aqi_cols
        )
    )
    return (
        filter_time_range(records, selection.time_from, selection.time_to)
        .filter(has_measure(AQI_MEASURE))
        .groupBy("location_id")
        .agg(latest_record.alias("latest"))
        .select("location_id", "latest.*")
        .select(
            "location_id",
            "sensor_id",
            "event_time",
            "country",
            parse_latitude(F.col("latitude")).alias("latitude"),
            parse_longitude(F.col("longitude")).alias("longitude"),
            measure_value(records, AQI_MEASURE, scale).alias("aqi"),
        )
        .withColumn("range_label", aqi_label(F.col("aqi")))
    )


def build_all_panels(
    records: DataFrame, selection: Selection, scale: AqiScale = STANDARD_SCALE
) -> DataFrame:
    """Union all five panels, labelled by ``panel``. Includes a ``measure`` column if all measures are selected."""

    def to_panel_schema(
        panel: str, df: DataFrame, value_col: str = "value"
    ) -> DataFrame:
        measure = (
            F.col("measure")
            if "measure" in df.columns
            else F.lit(AQI_MEASURE).alias("measure")
        )
        value = F.col(value_col).cast("double").alias("value")
        return df.select(
            F.lit(panel).alias("panel"),
            measure,
            "location_id",
            "sensor_id",
            "event_time",
            value,
        )

    aqi_stats_df = (
        build_aqi_panels(records, selection, scale)
        .unpivot([], ["max_aqi", "mean_aqi"], "panel", "value")
        .withColumns(
            {
                "measure": F.lit(AQI_MEASURE),
                "location_id": F.lit(selection.location_id).cast("string"),
            }
        )
    )
    panels_df = (
        to_panel_schema("evolution", build_evolution_panel(records, selection, scale))
        .union(to_panel_schema("data", build_data_panel(records, selection, scale)))
        .union(
            to_panel_schema("map", build_map_panel(records, selection, scale), "aqi")
        )
        .unionByName(aqi_stats_df, allowMissingColumns=True)
    )
    return panels_df if selection.measure is None else panels_df.drop("measure")


def export_csv(
    records: DataFrame,
    selection: Selection,
    output_dir: str,
    scale: AqiScale = STANDARD_SCALE,
) -> DataFrame:
    """Write the data panel as CSV to a new directory and return the rows read back from it."""
    panel_df = build_data_panel(records, selection, scale)
    write_export(panel_df, output_dir)
    return read_export(records.sparkSession, output_dir, panel_df.schema)


def get_busiest_location(records: DataFrame) -> str | None:
    """Return the location with the most records, which is the dashboard's default."""
    top_row = (
        records.groupBy("location_id")
        .count()
        .orderBy(F.desc("count"), "location_id")
        .first()
    )
    return top_row.location_id if top_row else None
