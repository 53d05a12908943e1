"""Tests for physical plan properties that affect scalability, such as shuffles, pruning and pushdown."""

import re
from datetime import date

import pytest

from motefield.catalog import QUERIES
from motefield.plans.dashboard.panels import Selection, build_evolution_panel
from motefield.plans.feed.indexing import index_measures
from motefield.plans.feed.polls import poll_outcomes
from motefield.plans.fleet.inventory import listed_instances
from motefield.plans.fleet.logs import parse_lines
from motefield.plans.store.maintenance import with_index
from motefield.session import temporary_settings
from motefield.sources.dataset import read_table
from motefield.sources.store import RecordStore
from tests.builders import timestamp_at, make_record


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (poll_outcomes, "feed_polls"),
        (index_measures, "feed_readings"),
        (with_index, "stored_records"),
        (listed_instances, "fleet_polls"),
        (parse_lines, "metrics_lines"),
    ],
)
def test_narrow_transformations_do_not_shuffle(spark, sample_dir, plan_of, job, table):
    assert "Exchange" not in plan_of(job(read_table(spark, sample_dir, table)))


@pytest.mark.parametrize(
    "name",
    [
        "aqi_readings",
        "changed_rows",
        "records_long",
        "dashboard_refresh",
        "scaling_decisions",
        "phase_latency",
    ],
)
def test_core_queries_avoid_python_udfs_cartesian_products_and_forced_broadcasts(
    spark, sample_dir, plan_of, name
):
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert not re.findall(
            "Python|InPandas|InArrow|Cartesian|Broadcast",
            plan_of(QUERIES[name](spark, sample_dir)),
        )


def test_changed_rows_prunes_columns_to_ids_and_timestamps(spark, sample_dir, plan_of):
    assert set(
        re.findall(
            "ReadSchema: (.*)", plan_of(QUERIES["changed_rows"](spark, sample_dir))
        )
    ) == {
        "struct<id:bigint,timestamp:string,sensor:struct<id:bigint>,polled_at:timestamp>",
        "struct<sensor_id:string,event_time:timestamp>",
    }


def test_panel_selection_prunes_partitions_and_pushes_down_filters(
    spark, data, tmp_path, plan_of
):
    store = RecordStore(spark, f"{tmp_path}/store")
    store.append(data.write("stored_records", [make_record("1", 0)]))
    plan = plan_of(
        build_evolution_panel(
            store.read(), Selection("p1", "7", timestamp_at(0), timestamp_at(hours=1))
        )
    )
    assert re.search(
        r"PartitionFilters: .*event_date#\d+ >= 2024-03-01.*event_date#\d+ <= 2024-03-01",
        plan,
    )
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(event_time.*EqualTo\(location_id,7\)",
        plan,
    )


def test_adopted_store_pushes_down_dates_as_timestamp_ranges(
    spark, data, tmp_path, plan_of
):
    data.write(
        "stored_records",
        [make_record("1", second) for second in (-1, 0, 86_399, 86_400, 4 * 86_400)],
    )
    store = RecordStore.writable_copy(
        spark, data.file("stored_records"), f"{tmp_path}/store"
    )
    filtered_df = store.read_days([date(2024, 3, 1), date(2024, 3, 5)])
    assert filtered_df.count() == 3
    assert re.search(
        r"PushedFilters: .*Or\(And\(GreaterThanOrEqual\(event_time.*LessThan\(event_time",
        plan_of(filtered_df),
    )
