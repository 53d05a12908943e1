"""Tests for parsing numbers, timestamps and coordinates from strings."""

import math
from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F

from motefield.functions.geo import great_circle_km, parse_latitude, parse_longitude
from motefield.functions.numbers import finite_number, floor_div
from motefield.functions.times import (
    EPOCH,
    parse_precise_time,
    parse_time,
    period_start,
    utc_day,
)
from tests.builders import timestamp_at
from tests.comparison import collect_rows


def parsed(data, parser, texts) -> dict:
    df = data.write("texts", [(text,) for text in texts], "text STRING")
    return dict(collect_rows(df.select("text", parser(F.col("text")))))


def test_finite_number_accepts_only_plain_decimals(data):
    valid = {"5": 5.0, " -1.5 ": -1.5, "+.5": 0.5, "7.": 7.0, "1E+2": 100.0}
    invalid = [
        None,
        "",
        " ",
        ".",
        "12,5",
        "35 µg",
        "NaN",
        "Infinity",
        "1e999",
        "1d",
        "0x1p3",
        "\t1",
        "1\n",
        "٣",
    ]
    assert parsed(data, finite_number, [*valid, *invalid]) == valid | dict.fromkeys(
        invalid
    )


def test_parse_time_accepts_only_valid_timestamps_in_exact_format(data):
    valid = {
        "2024-03-01 00:00:05": timestamp_at(5),
        "2024-02-29 23:59:59": timestamp_at(-1),
        "1970-01-01 00:00:00": EPOCH,
    }
    invalid = [
        None,
        "",
        "2024-03-01",
        "2024-3-1 00:00:05",
        "2024-03-01T00:00:05",
        " 2024-03-01 00:00:05",
    ]
    invalid += [
        "2023-02-29 00:00:00",
        "2024-03-01 24:00:00",
        "2024-03-01 00:00:60",
        "2024-03-01 00:00:05.1",
    ]
    assert parsed(data, parse_time, [*valid, *invalid]) == valid | dict.fromkeys(
        invalid
    )


def test_parse_precise_time_truncates_to_microseconds(data):
    expected = {
        "2024-03-01 00:00:00": timestamp_at(0),
        "2024-03-01 00:00:00.5": timestamp_at(0.5),
        "2024-03-01 00:00:00.999999999": timestamp_at(microseconds=999_999),
        "2024-03-01 00:00:00.": None,
        "2024-03-01 00:00:00.0123456789": None,
    }
    assert parsed(data, parse_precise_time, expected) == expected


def test_days_and_periods_are_utc_and_round_down_before_the_epoch(data):
    before_epoch = datetime(1969, 12, 31, 23, 59, 59, 500_000, tzinfo=timezone.utc)
    df = data.write(
        "times", [(before_epoch,), (timestamp_at(hours=23.9),)], "time TIMESTAMP"
    )
    assert collect_rows(df.select(utc_day("time"), period_start("time", 3600))) == [
        (date(1969, 12, 31), datetime(1969, 12, 31, 23, tzinfo=timezone.utc)),
        (date(2024, 3, 1), timestamp_at(hours=23)),
    ]


def test_floor_division_is_exact(data):
    values = [-7, -6, 0, 7, 2**62 + 1]
    df = data.write("values", [(value,) for value in values], "value BIGINT")
    assert collect_rows(df.select(floor_div(F.col("value"), 3))) == [
        (value // 3,) for value in values
    ]


def test_out_of_range_coordinates_parse_to_null(data):
    texts = ["-90", "90.1", "180", "181", "None"]
    assert parsed(data, parse_latitude, texts) == dict.fromkeys(texts) | {"-90": -90.0}
    assert parsed(data, parse_longitude, texts) == dict.fromkeys(texts) | {
        "-90": -90.0,
        "90.1": 90.1,
        "180": 180.0,
    }


def test_great_circle_distance_across_antimeridian(spark):
    (distance_km,) = (
        spark.range(1)
        .select(great_circle_km(*map(F.lit, (0.0, 179.5, 0.0, -179.5))))
        .first()
    )
    assert distance_km == pytest.approx(6371 * math.pi / 180)
