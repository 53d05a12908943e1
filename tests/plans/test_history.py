"""Edge-case tests for analyses of historical records."""

from datetime import date

from motefield.plans.air import levels, places, queries
from motefield.plans.sensors import health, series
from tests.builders import timestamp_at, make_record
from tests.comparison import approx_rows, collect_rows


def make_hourly_records(
    sensor: str, values: dict[float, float], **fields
) -> list[dict]:
    return [
        make_record(sensor, timestamp_at(hours=hour), p1=value, **fields)
        for hour, value in values.items()
    ]


def test_daily_mean_between_aqi_bands_uses_lower_band(data):
    rows = [
        *make_hourly_records("1", {0: 11.0, 0.5: 12.0, 5: -4.0}),
        make_record("2", timestamp_at(hours=23), p2=3.0),
    ]
    daily = levels.daily_index(data.write("stored_records", rows))
    assert collect_rows(daily, "mean_p1", "aqi", "range_label", "hours_covered") == [
        (11.5, 1, "Low", 2)
    ]


def test_rolling_window_includes_record_exactly_24_hours_earlier(data):
    rolling = levels.compute_rolling_aqi(
        data.write(
            "stored_records", make_hourly_records("1", {0: 11.0, 24: 12.0, 24.5: 14.0})
        )
    )
    assert collect_rows(
        rolling, "event_time", "p1_count", "p2_count", "mean_p1", "mean_p2", "aqi"
    ) == [
        (timestamp_at(0), 1, 0, 11.0, None, 1),
        (timestamp_at(hours=24), 2, 0, 11.5, None, 10),
        (timestamp_at(hours=24.5), 2, 0, 13.0, None, 2),
    ]


def test_pollution_episode_spans_midnight_but_ends_at_missing_hour(data):
    records = data.write(
        "stored_records",
        make_hourly_records(
            "1", {21: 35.9, 22: 36.0, 23: 60.0, 24: 39.0, 26: 50.0, 27: 50.0}
        ),
    )
    assert collect_rows(levels.find_pollution_episodes(records)) == [
        ("7", timestamp_at(hours=22), timestamp_at(hours=25), 3, 60.0, 45.0)
    ]


def test_humidity_asof_join_matches_within_two_hours_at_known_location(data):
    rows = [
        make_record("999", 0, humidity=40.0),
        make_record("1000", 0, humidity=60.0),
        *make_hourly_records("1", {-1: 1.0, 2: 2.0, 3: 3.0}),
    ]
    rows.append(make_record("5", 0, location_id="None", p1=4.0, humidity=50.0))
    matched = levels.with_humidity(data.write("stored_records", rows))
    assert collect_rows(matched, "p1", "humidity") == [
        (1.0, None),
        (2.0, 40.0),
        (3.0, None),
        (4.0, None),
    ]


def test_transitively_connected_polluted_locations_form_one_hotspot(data):
    locations = {
        "9": ("0.00", 30.0),
        "10": ("0.04", 24.0),
        "11": ("0.08", 50.0),
        "12": ("0.12", 5.0),
    }
    locations["13"] = ("0.16", 30.0)
    rows = [
        make_record(location, 0, location_id=location, latitude=latitude, p1=p1)
        for location, (latitude, p1) in locations.items()
    ]
    hotspots = collect_rows(
        places.find_hotspots(data.write("stored_records", rows)),
        "location_id",
        "hotspot_id",
        "hotspot_size",
    )
    assert hotspots == [
        ("10", "10", 3),
        ("11", "10", 3),
        ("13", "13", 1),
        ("9", "10", 3),
    ]


def test_returning_to_an_earlier_location_starts_a_new_version(data):
    rows = [
        make_record("1", second, location_id=location)
        for second, location in enumerate("aaba")
    ] + [make_record("None", 0)]
    versions = health.build_sensor_versions(data.write("stored_records", rows))
    assert collect_rows(
        versions, "version_no", "location_id", "valid_from", "valid_to", "records"
    ) == [
        (1, "a", timestamp_at(0), timestamp_at(2), 2),
        (2, "b", timestamp_at(2), timestamp_at(3), 1),
        (3, "a", timestamp_at(3), None, 1),
    ]


def test_outage_requires_gap_longer_than_three_hours(data):
    rows = [
        *make_hourly_records("1", {0: 1.0, 3: 1.0, 7: 1.0}),
        *make_hourly_records("2", {8: 1.0}),
        *make_hourly_records("None", {11: 1.0}),
    ]
    assert collect_rows(health.find_outages(data.write("stored_records", rows))) == [
        ("1", timestamp_at(hours=3), timestamp_at(hours=7), 4 * 3600.0, "7"),
        ("1", timestamp_at(hours=7), None, 4 * 3600.0, "7"),
    ]


def test_stuck_run_requires_minimum_count_and_duration(data):
    rows = [
        *make_hourly_records("stuck", dict.fromkeys([0, 0.5, 1, 2, 2.5, 3], 7.0)),
        make_record("stuck", 10, humidity=50.0),
    ]
    rows += make_hourly_records(
        "brief", dict.fromkeys([0, 0.5, 1, 1.5, 2, 2.5], 7.0)
    ) + make_hourly_records("few", dict.fromkeys(range(5), 7.0))
    assert collect_rows(health.find_stuck_runs(data.write("stored_records", rows))) == [
        ("stuck", timestamp_at(0), timestamp_at(hours=3), 6, 7, None)
    ]


def test_spike_detection_ignores_small_changes_when_mad_is_zero(data):
    records = data.write(
        "stored_records",
        make_hourly_records("1", dict(enumerate([10.0] * 6 + [16.0, 16.5]))),
    )
    assert collect_rows(
        health.find_spikes(records), "p1", "median_p1", "mad", "score"
    ) == [(16.5, 10.0, 0.0, 6.5)]


def test_gaps_of_up_to_six_hours_are_interpolated(data):
    resampled = series.resample_hourly(
        data.write(
            "stored_records", make_hourly_records("1", {0: 0.0, 7: 7.0, 15: 1.0})
        )
    )
    assert collect_rows(resampled, "hour_start", "p1", "origin") == approx_rows(
        [
            (timestamp_at(hours=hour), value, "measured")
            for hour, value in {0: 0.0, 7: 7.0, 15: 1.0}.items()
        ]
        + [(timestamp_at(hours=hour), float(hour), "filled") for hour in range(1, 7)]
        + [(timestamp_at(hours=hour), None, "missing") for hour in range(8, 15)]
    )


def test_country_summary_normalizes_country_codes_and_counts_distinct_sensors(data):
    rows = [
        make_record("1", 0, country=" xa ", p1=54.0),
        make_record("1", timestamp_at(days=1), p1=0.0),
        make_record("2", 0, p1=-0.1),
    ]
    data.write(
        "stored_records",
        [
            *rows,
            make_record("None", 86_399, country="None", location_id="None", p1=53.0),
        ],
    )
    first_day = date(2024, 3, 1)
    second_day = date(2024, 3, 2)
    assert collect_rows(data.run(queries.country_day_summary)) == approx_rows(
        [
            ("all", None, None, 3, 2, 2, 107 / 3, 1 / 3),
            ("country", "NONE", None, 1, 1, 1, 53.0, 0.0),
            ("country", "XA", None, 2, 1, 1, 27.0, 0.5),
            ("country_day", "NONE", first_day, 1, 1, 1, 53.0, 0.0),
            ("country_day", "XA", first_day, 1, 1, 1, 54.0, 1.0),
            ("country_day", "XA", second_day, 1, 1, 1, 0.0, 0.0),
            ("day", None, first_day, 2, 2, 2, 53.5, 0.5),
            ("day", None, second_day, 1, 1, 1, 0.0, 0.0),
        ]
    )


def test_ten_worst_locations_require_twelve_records_and_break_ties_lexicographically(
    data,
):
    count_and_p1_by_location = {str(i): (12, 20.0) for i in range(1, 12)}
    count_and_p1_by_location |= {
        "9": (12, 20.0000001),
        "top": (13, 21.0),
        "few": (11, 99.0),
        "None": (12, 99.0),
    }
    rows = [
        make_record(location, second, location_id=location, p1=p1)
        for location, (count, p1) in count_and_p1_by_location.items()
        for second in range(count)
    ]
    data.write(
        "stored_records", [*rows, make_record("few", 99, location_id="few", p1=-1.0)]
    )
    expected_ranking = ["top", "1", "10", "11", "2", "3", "4", "5", "6", "7"]
    assert collect_rows(
        data.run(queries.worst_locations), "place", "location_id"
    ) == list(enumerate(expected_ranking, 1))
