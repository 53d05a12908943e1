"""Tests for dashboard panels, CSV exports and maps."""

from motefield.plans.dashboard import queries
from motefield.plans.dashboard.panels import (
    Selection,
    build_data_panel,
    export_csv,
    build_all_panels,
)
from motefield.plans.dashboard.precomputed import (
    aggregate_panel_requests,
    build_binned_series,
    get_selector_options,
)
from motefield.plans.store.ingest import Ingest
from tests.builders import timestamp_at, make_reading, make_record
from tests.comparison import assert_same_rows, approx_rows, collect_rows, collect_values

RECORDS = [
    make_record("1", 0, p1=5.0, p2=5.0),
    make_record("1", 60, p1=30.0, p2=5.0),
    make_record("2", 60, p2=20.0),
    make_record("1", 120, p1=99.0),
    make_record("1", 121, p1=70.0, p2=5.0),
    make_record("3", 90, p1=1.0, p2=1.0, location_id="None"),
]


def test_builds_all_five_panels_for_selection(data):
    panels_df = build_all_panels(
        data.write("stored_records", RECORDS),
        Selection("p1", "7", timestamp_at(60), timestamp_at(120)),
    )
    assert collect_rows(panels_df) == [
        ("data", "7", "1", timestamp_at(60), 30.0),
        ("data", "7", "1", timestamp_at(120), 99.0),
        ("data", "None", "3", timestamp_at(90), 1.0),
        ("evolution", "7", "1", timestamp_at(60), 30.0),
        ("evolution", "7", "1", timestamp_at(120), 99.0),
        ("map", "7", "2", timestamp_at(60), 2.0),
        ("map", "None", "3", timestamp_at(90), 1.0),
        ("max_aqi", "7", None, None, 3.0),
        ("mean_aqi", "7", None, None, 2.5),
    ]


def test_empty_time_range_returns_null_max_and_mean_aqi(data):
    panels_df = build_all_panels(
        data.write("stored_records", RECORDS),
        Selection(location_id="7", time_from=timestamp_at(days=1)),
    )
    assert collect_rows(panels_df, "panel", "value") == [
        ("max_aqi", None),
        ("mean_aqi", None),
    ]


def test_data_panel_is_empty_for_unknown_measure(data):
    assert build_data_panel(
        data.write("stored_records", RECORDS), Selection("ozone")
    ).isEmpty()


def test_panels_show_stored_aqi_and_any_stored_measure(spark, data, tmp_path):
    readings = [
        make_reading(1, 5, 0, ("P2", "1"), ("noise_dB", "40"), ("aqi", "7"), cycle=0),
        make_reading(
            2, 5, 0, ("P2", "60"), ("noise_dB", "40.0"), ("noise_dB", "55"), cycle=0
        ),
    ]
    ingestor = Ingest(spark, f"{tmp_path}/store")
    ingestor.store.append(
        data.write("stored_records", [make_record("6", -1, p2=3.0, location_id="8")])
    )
    ingestor.add_readings(data.write("feed_readings", readings))
    records_df = ingestor.store.read()
    assert collect_rows(
        build_all_panels(
            records_df, Selection("noise_dB", "7", data_filter="value > 50")
        ),
        "panel",
        "value",
    ) == [
        ("data", 55.0),
        ("evolution", 40.0),
        ("evolution", 55.0),
        ("map", 1.0),
        ("map", 5.0),
        ("max_aqi", 5.0),
        ("mean_aqi", 5.0),
    ]
    assert collect_values(
        export_csv(records_df, Selection("P2"), f"{tmp_path}/export"), "value"
    ) == [1.0, 3.0, 60.0]
    measure_options_df = get_selector_options(records_df).filter("variable = 'measure'")
    assert collect_rows(measure_options_df, "choice", "records") == [
        ("P2", 2),
        ("aqi", 2),
        ("noise_dB", 1),
    ]


def test_aqi_stats_include_start_of_each_time_range(data):
    p2_by_age = {
        0: 1.0,
        6 * 3600: 20.0,
        6 * 3600 + 1: 60.0,
        168 * 3600: 11.5,
        168 * 3600 + 1: 200.0,
    }
    rows = [make_record("1", -age, p2=p2) for age, p2 in p2_by_age.items()] + [
        make_record("2", 0, p1=99.0, location_id="no index")
    ]
    data.write(
        "stored_records",
        [*rows, make_record("3", timestamp_at(hours=-25), p2=16.5, location_id="None")],
    )
    assert collect_rows(data.run(queries.panel_aqi_stats)) == approx_rows(
        [
            ("7", 6, 2, 2, 1.5),
            ("7", 24, 3, 5, 8 / 3),
            ("7", 168, 4, 5, 2.25),
            ("None", 168, 1, 10, 10.0),
        ]
    )


def test_selectors_list_only_options_present_in_data(data):
    data.write("stored_records", [*RECORDS, make_record("4", 500, location_id="empty")])
    assert collect_rows(data.run(queries.panel_variables)) == [
        ("location_id", "7", 5, timestamp_at(121)),
        ("location_id", "None", 1, timestamp_at(90)),
        ("location_id", "empty", 1, timestamp_at(500)),
        ("measure", "aqi", 5, timestamp_at(121)),
        ("measure", "p1", 5, timestamp_at(121)),
        ("measure", "p2", 5, timestamp_at(121)),
    ]


def test_csv_export_round_trips(data, tmp_path):
    names = [
        'a,"b"',
        " padded ",
        "",
        "two\nlines",
        "cr\rand\r\ncrlf",
        "None",
        "Ørsted µ",
        "back\\",
        '"',
        "#1",
        "\\N",
    ]
    rows = [
        make_record(str(n), n + 0.000001, sensor_type_name=name, p1=n / 3)
        for n, name in enumerate(names)
    ]
    records_df = data.write("stored_records", [*rows, make_record("x", 0, p1=-1.0)])
    exported_df = export_csv(
        records_df, Selection("p1", data_filter="value >= 0"), f"{tmp_path}/export"
    )
    assert_same_rows(
        exported_df, build_data_panel(records_df, Selection("p1")).filter("value >= 0")
    )
    (csv_file,) = (tmp_path / "export").glob("*.csv")
    assert csv_file.read_text(encoding="utf-8").startswith('"event_time","sensor_id",')


def test_bin_width_is_configurable(data):
    series_df = build_binned_series(
        data.write("stored_records", RECORDS), bin_seconds=120
    ).filter("location_id = '7'")
    aqi_df = series_df.filter("measure = 'aqi'")
    assert collect_rows(aqi_df, "bin_start", "points", "mean_value") == [
        (timestamp_at(0), 3, 2.0),
        (timestamp_at(120), 1, 9.0),
    ]


def test_aggregate_panel_requests_handles_edge_case_selections(data):
    selections = [
        ("p1", "7", timestamp_at(60), timestamp_at(120)),
        ("p1", "7", timestamp_at(60), timestamp_at(120)),
        ("aqi", "7", None, None),
        ("p2", "None", timestamp_at(90), timestamp_at(90)),
        ("p1", "7", timestamp_at(120), timestamp_at(60)),
        ("P1", "7", None, None),
        (None, None, None, None),
        ("humidity", "7", None, timestamp_at(999)),
    ]
    requests_df = data.write(
        "panel_requests",
        [(request_id, *selection) for request_id, selection in enumerate(selections)],
    )
    assert collect_rows(
        aggregate_panel_requests(requests_df, data.write("stored_records", RECORDS))
    ) == [
        (0, 2, 99.0, 64.5, timestamp_at(120)),
        (1, 2, 99.0, 64.5, timestamp_at(120)),
        (2, 4, 9.0, 3.75, timestamp_at(121)),
        (3, 1, 1.0, 1.0, timestamp_at(90)),
        *[(request_id, 0, None, None, None) for request_id in range(4, 8)],
    ]


def test_map_queries_handle_boundary_coordinates(data):
    positions = [
        ("-3.0", "180"),
        ("-3.01", "-179.99"),
        ("84.99", "0"),
        ("90", "0"),
        ("0", "0"),
        ("91", "None"),
    ]
    rows = [
        make_record(
            str(i),
            0,
            location_id=str(i),
            latitude=latitude,
            longitude=longitude,
            p1=float(i),
        )
        for i, (latitude, longitude) in enumerate(positions)
    ]
    data.write("stored_records", rows)
    data.assert_as_stated(queries.map_surface)
    data.assert_as_stated(queries.map_grid_cells)
