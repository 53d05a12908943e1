"""Tests for the air quality index (AQI) functions."""

import math

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from motefield.functions.aqi import (
    PM10_BANDS,
    PM25_BANDS,
    STANDARD_SCALE,
    AqiScale,
    aqi_label,
    pm10_aqi,
    pm25_aqi,
    register_sql_functions,
)
from motefield.functions.numbers import try_parse_float
from motefield.sources.dataset import read_scale
from tests.builders import make_reading
from tests.comparison import sort_rows, collect_rows

# (raw value, expected PM2.5 AQI, expected PM10 AQI)
AQI_CASES = [
    (None, None, None),
    ("", None, None),
    ("abc", None, None),
    ("NaN", 10, 10),
    ("-inf", 10, 10),
    ("-0.1", 10, 10),
    ("0", 1, 1),
    ("11", 1, 1),
    ("11.0000001", 1, 1),
    ("11.5", 10, 1),
    (" 1.2e1 ", 2, 1),
    ("16.5", 2, 10),
    ("70", 9, 6),
    ("71", 10, 6),
    ("99", 10, 9),
    ("100", 10, 10),
]


def test_aqi_handles_band_boundaries_gaps_and_unparseable_values(data):
    raw_df = data.write("texts", [case[:1] for case in AQI_CASES], "text STRING")
    value = try_parse_float(F.col("text"))
    assert collect_rows(
        raw_df.select("text", pm25_aqi(value), pm10_aqi(value))
    ) == sort_rows(AQI_CASES)


def test_sql_functions_match_column_functions(spark, data):
    register_sql_functions(spark)
    raw_df = data.write("texts", [case[:1] for case in AQI_CASES], "text STRING")
    parsed_df = raw_df.withColumn("value", try_parse_float(F.col("text")))
    assert collect_rows(
        parsed_df.selectExpr("text", "pm25_aqi(value)", "pm10_aqi(value)")
    ) == sort_rows(AQI_CASES)


def test_maps_aqi_to_label(spark):
    register_sql_functions(spark)
    labelled_df = spark.range(12).select(
        "id", aqi_label(F.col("id")), F.expr("aqi_label(int(id))")
    )
    expected = [None, *["Low"] * 3, *["Medium"] * 3, *["High"] * 3, "Very High", None]
    assert collect_rows(labelled_df) == [
        (aqi, label, label) for aqi, label in enumerate(expected)
    ]


@settings(max_examples=10, deadline=None, database=None)
@given(
    values=st.lists(
        st.floats(width=32) | st.floats(0, 110, width=32), min_size=50, max_size=100
    )
)
def test_any_float_maps_to_its_containing_band(spark, values):
    def lookup_aqi(value, bands):
        return next((band.aqi for band in bands if band.lo <= value <= band.hi), 10)

    df = spark.createDataFrame(pa.table({"place": range(len(values)), "value": values}))
    actual = collect_rows(
        df.select("place", pm25_aqi(F.col("value")), pm10_aqi(F.col("value")))
    )
    assert actual == [
        (i, lookup_aqi(v, PM25_BANDS), lookup_aqi(v, PM10_BANDS))
        for i, v in enumerate(values)
    ]


def test_continuous_rule_covers_gaps_between_bands(data):
    expected = [
        (-0.5, None, None),
        (11.5, 1, 1),
        (16.9, 2, 1),
        (70.9, 9, 6),
        (100.0, 10, 9),
        (100.5, 10, 10),
    ]
    values_df = data.write(
        "values", [(row[0],) for row in expected] + [(math.nan,)], "value DOUBLE"
    )
    scale = STANDARD_SCALE.with_rule(continuous=True)
    value = F.col("value")
    aqi_df = values_df.select(
        F.nanvl(value, F.lit(None)), scale.pm25(value), scale.pm10(value)
    )
    assert collect_rows(aqi_df) == [(None, None, None), *expected]


def test_reading_aqi_is_max_across_pollutants_for_both_mappings(data):
    readings = data.write(
        "feed_readings",
        [
            make_reading(1, 1, 0, ("P1", "40"), ("P2", "5")),
            make_reading(2, 1, 0, ("P1", "x"), None, ("P2", "14")),
            make_reading(3, 1, 0, ("p1", "40"), ("humidity", "40")),
            make_reading(4, 1, 0),
        ],
    )
    scales = (STANDARD_SCALE, STANDARD_SCALE.with_rule(swapped=True))
    aqi_df = readings.select(
        "id", *(scale.of_reading(F.col("sensordatavalues")) for scale in scales)
    )
    assert collect_rows(aqi_df) == [
        (1, 4, 3),
        (2, 1, 2),
        (3, None, None),
        (4, None, None),
    ]


def test_loads_bands_from_table(spark, data, sample_dir):
    assert read_scale(spark, sample_dir) == STANDARD_SCALE
    scale = AqiScale.from_table(
        data.write("aqi_bands", [{"value_type": "P1", "aqi": 5, "lo": 1, "hi": 1}])
    )
    assert collect_rows(spark.range(3).select("id", scale.p1(F.col("id")))) == [
        (0, 10),
        (1, 5),
        (2, 10),
    ]


@pytest.mark.parametrize("indexes", [[1] * 300, [1, 2, 1], [11]])
def test_rejects_band_table_with_duplicate_or_unknown_indexes(data, indexes):
    bands = [
        {"value_type": "P1", "aqi": aqi, "lo": lo, "hi": lo}
        for lo, aqi in enumerate(indexes)
    ]
    with pytest.raises(ValueError, match="one row per value type and index"):
        AqiScale.from_table(data.write("aqi_bands", bands))
