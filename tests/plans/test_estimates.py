"""Tests that sketch-based estimates stay within their error bounds."""

from collections import Counter

import numpy as np
import pandas as pd
import pytest

from motefield.operators import skew
from motefield.plans.air.queries import approx_measure_quantiles
from motefield.plans.air.sketches import estimate_active_sensors, update_activity
from motefield.plans.feed.quality import find_heavy_hitters
from motefield.plans.loadtest.queries import approx_latency_percentiles
from motefield.session import temporary_settings
from tests.builders import timestamp_at
from tests.comparison import collect_rows


def assert_within_rank_tolerance(
    values: pd.Series, estimates: dict[float, float], tolerance: float
) -> None:
    for quantile, estimate in estimates.items():
        assert np.mean(values < estimate) <= quantile + tolerance
        assert np.mean(values <= estimate) >= quantile - tolerance
    quantile_values = [values.min(), *estimates.values(), values.max()]
    assert quantile_values == sorted(quantile_values)


def test_measure_quantiles(spark, sample_dir):
    records = pd.read_parquet(f"{sample_dir}/stored_records.parquet")
    result = collect_rows(approx_measure_quantiles(spark, sample_dir))
    assert {row[0] for row in result} == {None, *records.country}
    for country, measure, point_count, min_value, q02, q50, q98, max_value in result:
        values = (records if country is None else records[records.country == country])[
            measure
        ].dropna()
        assert (point_count, min_value, max_value) == (
            len(values),
            values.min(),
            values.max(),
        )
        assert_within_rank_tolerance(values, {0.02: q02, 0.5: q50, 0.98: q98}, 0.005)


def test_latency_percentiles(spark, sample_dir):
    requests = (
        pd.read_parquet(f"{sample_dir}/load_requests.parquet")
        .drop_duplicates()
        .dropna(subset="latency_ms")
    )
    result = collect_rows(approx_latency_percentiles(spark, sample_dir))
    assert sum(row[2] for row in result) == 2 * len(requests)
    for endpoint, day, response_count, p50, p95, p99 in result:
        endpoint_requests = requests[
            (
                requests.endpoint.isna()
                if endpoint is None
                else requests.endpoint == endpoint
            )
        ]
        values = (
            endpoint_requests
            if day is None
            else endpoint_requests[endpoint_requests.ts.dt.date == day]
        ).latency_ms
        assert response_count == len(values)
        assert_within_rank_tolerance(values, {0.5: p50, 0.95: p95, 0.99: p99}, 0.002)


def test_sensor_active_on_multiple_days_is_counted_once(data, tmp_path):
    sensors_by_day = {
        0: range(30_000),
        1: range(20_000, 50_000),
        3: range(45_000, 55_000),
    }
    rows = [
        ("XA", timestamp_at(days=day), str(sensor), str(sensor // 10))
        for day in sensors_by_day
        for sensor in sensors_by_day[day]
    ]
    schema = (
        "country STRING, event_time TIMESTAMP, sensor_id STRING, location_id STRING"
    )
    records = data.write(
        "records", [*rows, ("XB", timestamp_at(0), "", "None")], schema
    )
    update_activity(
        records.where(records.event_time <= timestamp_at(days=1)),
        f"{tmp_path}/activity",
    )
    summaries = update_activity(
        records.where(records.event_time >= timestamp_at(days=1)),
        f"{tmp_path}/activity",
    )
    estimates = [row[2:] for row in collect_rows(estimate_active_sensors(summaries))]
    exact_counts = [
        (30_000, 30_000, 3_000, 30_000),
        (30_000, 30_000, 3_000, 50_000),
        (10_000, 10_000, 1_000, 35_000),
    ]
    assert estimates == [
        pytest.approx(counts, rel=0.05) for counts in [*exact_counts, (1, 1, 1, 1)]
    ]


@pytest.mark.parametrize("tasks", [1, 12])
def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(
    spark, data, monkeypatch, tasks
):
    monkeypatch.setattr(skew, "_TASKS_PER_LANE", 3)
    sensors = [1] * 20_000 + [None] * 1_000 + [2] * 799 + list(range(100, 78_301))
    np.random.default_rng(1).shuffle(sensors)
    rows = [({"id": sensor}, {"id": 7}) for sensor in sensors]
    readings = data.write(
        "readings", rows, "sensor STRUCT<id: BIGINT>, location STRUCT<id: BIGINT>"
    )
    exact_counts = Counter(("sensor", str(sensor)) for sensor in sensors) + Counter(
        {("location", "7"): 100_000}
    )
    with temporary_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        heavy_hitters = collect_rows(find_heavy_hitters(readings.repartition(tasks)))
    assert heavy_hitters == [
        (*key, pytest.approx(exact_counts[key], abs=200), 100_000)
        for key in [("location", "7"), ("sensor", "1"), ("sensor", "None")]
    ]
