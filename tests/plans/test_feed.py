"""Tests for feed parsing, validation and transformation."""

import json

from motefield.plans.feed import queries
from motefield.plans.feed.drift import detect_schema_drift
from motefield.plans.feed.indexing import compute_reading_aqi
from motefield.plans.feed.polls import poll_outcomes, scan_polls
from motefield.plans.feed.quality import deduplicate_dead_letters, split_dead_letters
from motefield.plans.feed.records import upsert_wide_table, to_long_records
from motefield.sources.feed import land_polls, read_polls
from tests.builders import timestamp_at, sensor_timestamp_at, make_poll, make_reading
from tests.comparison import collect_rows, collect_values

VALID_BODY = json.dumps([make_reading(1, 5, 0, ("P1", "3"))])
# Synthetic, deliberately malformed response bodies.
MALFORMED_BODIES = [
    " ",
    "{}",
    "null",
    "7",
    "<html>busy</html>",
    "[1,]",
    "[{'id': 1}]",
    '[{"id": NaN}]',
]
MALFORMED_BODIES += [
    VALID_BODY[:-1],
    VALID_BODY + "]",
    VALID_BODY + VALID_BODY,
    f"{VALID_BODY},{VALID_BODY}",
    VALID_BODY + "]}",
]

EDGE_CASE_READINGS = [
    make_reading(2, 5, 0, ("P1", "24"), location=8, cycle=0),
    make_reading(1, 5, 0, ("P2", "16"), ("P1", "11"), altitude="", cycle=0),
    make_reading(1, 5, 0, ("P2", "16"), ("P1", "11"), altitude="", cycle=0),
    make_reading(1, 5, 0, ("P2", "40"), cycle=300),
    make_reading(3, None, 10, ("P2", "NaN"), ("P2", "4"), cycle=0),
    make_reading(4, 6, "soon", ("P2", "20"), cycle=0),
    make_reading(5, 6, 20, ("humidity", "1,5"), None, cycle=300),
    make_reading(6, 6, 30, cycle=300),
    {"id": 7, "polled_at": timestamp_at(300)},
]


def test_poll_is_classified_by_first_matching_outcome(data):
    polls = [
        make_poll(1, VALID_BODY),
        make_poll(2, "[]"),
        make_poll(3, VALID_BODY, None),
        make_poll(4, VALID_BODY, 503),
        make_poll(5, ""),
    ]
    polls += [make_poll(6, None), make_poll(7, '["µ", null]')]
    assert collect_rows(
        poll_outcomes(data.write("feed_polls", polls)),
        "poll_id",
        "outcome",
        "readings",
        "body_bytes",
    ) == [
        (1, "ok", 1, len(VALID_BODY)),
        (2, "ok", 0, 2),
        (3, "no_response", 0, len(VALID_BODY)),
        (4, "http_error", 0, len(VALID_BODY)),
        (5, "empty_body", 0, 0),
        (6, "empty_body", 0, 0),
        (7, "ok", 2, 12),
    ]


def test_malformed_bodies_yield_no_readings_and_are_quarantined_intact(
    spark, data, tmp_path
):
    land_polls(
        data.write(
            "feed_polls",
            [make_poll(*poll_args) for poll_args in enumerate(MALFORMED_BODIES)],
        ),
        f"{tmp_path}/landing",
    )
    polls = read_polls(spark, f"{tmp_path}/landing")
    assert set(collect_values(poll_outcomes(polls), "outcome")) == {"malformed"}
    assert collect_rows(detect_schema_drift(polls)) == []
    assert (
        collect_rows(scan_polls(polls, f"{tmp_path}/scan"), "poll_id", "measure_count")
        == []
    )
    assert collect_values(
        spark.read.parquet(f"{tmp_path}/scan/outcome=malformed"), "body"
    ) == sorted(MALFORMED_BODIES)


def test_invalid_reading_does_not_affect_other_readings(data, tmp_path):
    body = """[
        {"extra": [1], "sensor": {"pin": "\\u00b5 ", "id": 5}, "id": 1, "sensordatavalues": [{"value": 12}]},
        {"id": 2, "sensor": "unplugged", "location": {"id": "seven", "country": ""}},
        null, 4, {"id": 5, "sensordatavalues": []}
    ]"""
    scanned = scan_polls(
        data.write("feed_polls", [make_poll(1, body)]), f"{tmp_path}/scan"
    )
    assert collect_rows(
        scanned, "element_no", "reading_id", "sensor_id", "sensor_pin", "measure_count"
    ) == [
        (1, 1, 5, "µ ", 1),
        (2, 2, None, None, None),
        (3, None, None, None, None),
        (4, None, None, None, None),
        (5, 5, None, None, 0),
    ]


def test_schema_drift_lists_every_path_and_type(data):
    polls = [
        make_poll(1, '[{"a": [1, {"B": null}]}, 5]', cycle=300),
        make_poll(2, '[{"a": "1"}, {"a": [2.5, true]}]'),
    ]
    assert collect_rows(detect_schema_drift(data.write("feed_polls", polls))) == [
        ("a", "array", 2, 2, timestamp_at(0)),
        ("a", "string", 1, 1, timestamp_at(0)),
        ("a[]", "boolean", 1, 1, timestamp_at(0)),
        ("a[]", "number", 2, 2, timestamp_at(0)),
        ("a[]", "object", 1, 1, timestamp_at(300)),
        ("a[].B", "null", 1, 1, timestamp_at(300)),
    ]


def test_schema_drift_handles_duplicate_keys_json_like_strings_and_deep_nesting(data):
    body = (
        '[{"a": "{\\"b\\": 1}", "a": "\\\\", "": {"": false}, "d": '
        + "[" * 60
        + "1e400"
        + "]" * 60
        + "}]"
    )
    assert collect_rows(
        detect_schema_drift(data.write("feed_polls", [make_poll(1, body)])),
        "path",
        "json_type",
        "occurrences",
    ) == [
        ("", "object", 1),
        (".", "boolean", 1),
        ("a", "string", 2),
        *(
            ("d" + "[]" * depth, "array" if depth < 60 else "number", 1)
            for depth in range(61)
        ),
    ]


def test_readings_with_same_sensor_and_timestamp_are_merged(data):
    merged = compute_reading_aqi(data.write("feed_readings", EDGE_CASE_READINGS))
    assert collect_rows(
        merged,
        "sensor_id",
        "timestamp_text",
        "location_id",
        "aqi",
        "measure_count",
        "measures",
    ) == [
        (None, sensor_timestamp_at(10), 7, 10, 2, "P2=4;P2=NaN"),
        (5, sensor_timestamp_at(0), 7, 3, 6, "P1=11;P1=11;P1=24;P2=16;P2=16;P2=40"),
        (6, sensor_timestamp_at(20), 7, None, 2, "=;humidity=1,5"),
        (6, "soon", 7, 2, 1, "P2=20"),
    ]


def test_every_reading_is_either_valid_or_quarantined(data, tmp_path):
    valid_readings, dead_letters = split_dead_letters(
        data.write("feed_readings", EDGE_CASE_READINGS), f"{tmp_path}/split"
    )
    assert collect_values(valid_readings, "id") == [1, 1, 1, 2]
    assert collect_rows(
        deduplicate_dead_letters(dead_letters), "id", "reason", "measure_no", "copies"
    ) == [
        (3, "bad_value", 1, 1),
        (4, "bad_timestamp", None, 1),
        (5, "bad_name", 2, 1),
        (6, "no_measures", None, 1),
        (7, "no_measures", None, 1),
    ]


def test_long_records_include_aqi_after_each_p2(data):
    readings = data.write("feed_readings", EDGE_CASE_READINGS).filter("id <= 4")
    columns = [
        "id",
        "measure_no",
        "sensor_id",
        "altitude",
        "name",
        "value_text",
        "data_type",
    ]
    expected = [
        (1, 1, "5", "0", "P2", "16", "DOUBLE"),
        (1, 2, "5", "0", "aqi", "1", "BIGINT"),
        (1, 3, "5", "0", "P1", "11", "DOUBLE"),
        (2, 1, "5", "3", "P1", "24", "DOUBLE"),
        (3, 1, "None", "3", "P2", "NaN", "DOUBLE"),
        (3, 2, "None", "3", "aqi", "10", "BIGINT"),
        (3, 3, "None", "3", "P2", "4", "DOUBLE"),
        (3, 4, "None", "3", "aqi", "10", "BIGINT"),
    ]
    assert collect_rows(to_long_records(readings), *columns) == expected
    p1_only_aqi_row = (2, 2, "5", "3", "aqi", "3", "BIGINT")
    assert collect_rows(
        to_long_records(readings, index_without_p2=True), *columns
    ) == sorted([*expected, p1_only_aqi_row])


def test_repeated_wide_table_upsert_writes_no_files(data, tmp_path):
    table_path = tmp_path / "wide"
    readings = data.write("feed_readings", EDGE_CASE_READINGS)
    upsert_wide_table(readings.filter("id = 2"), str(table_path))
    upserted = collect_rows(
        upsert_wide_table(readings, str(table_path)),
        "sensor_id",
        "p1",
        "p2",
        "humidity",
        "readings",
    )
    assert upserted == [
        ("5", 11.0, 16.0, None, 2),
        ("6", None, None, None, 1),
        ("None", None, 4.0, None, 1),
    ]
    files = sorted(table_path.rglob("*.parquet"))
    assert {file.parent.name for file in files} == {"event_date=2024-03-01"}
    assert upsert_wide_table(readings, str(table_path)).count() == 3
    assert sorted(table_path.rglob("*.parquet")) == files


def test_later_upsert_preserves_first_values(data, tmp_path):
    readings = [
        make_reading(1, 5, 0, ("P1", "11"), ("humidity", "50"), cycle=0),
        make_reading(2, 5, 0, ("P1", "99"), cycle=300),
    ]
    for reading in readings:
        upserted = upsert_wide_table(
            data.write("feed_readings", [reading]), f"{tmp_path}/wide"
        )
    assert collect_rows(upserted, "p1", "humidity", "readings") == [(11.0, 50.0, 2)]


def test_summaries_of_edge_case_readings_match_reference_sql(data):
    data.write("feed_readings", EDGE_CASE_READINGS)
    for query in (
        queries.feed_freshness,
        queries.mean_5min,
        queries.aqi_rule_comparison,
        queries.aqi_per_measure,
    ):
        data.assert_as_stated(query)
