"""Compare each catalog query that has reference SQL against DuckDB on the sample tables."""

import pytest

from motefield.catalog import QUERIES
from motefield.plans.statements import load_expected_sql
from tests.comparison import assert_same_rows, run_sql

QUERIES_WITH_EXPECTED_SQL = [
    name for name, query in QUERIES.items() if load_expected_sql(query)
]


@pytest.mark.parametrize("name", QUERIES_WITH_EXPECTED_SQL)
def test_query_matches_expected_sql(spark, sample_dir, name):
    expected = run_sql(load_expected_sql(QUERIES[name]), sample_dir)
    assert expected.num_rows > 0
    assert_same_rows(QUERIES[name](spark, sample_dir), expected)


def test_only_queries_without_exact_results_lack_expected_sql():
    assert set(QUERIES) - set(QUERIES_WITH_EXPECTED_SQL) == {
        "approx_active_sensors",
        "approx_heavy_senders",
        "approx_latency_percentiles",
        "approx_measure_quantiles",
        "daily_profile_clusters",
        "dust_forecast",
        "expected_levels",
        "ingest_delivery",
        "pollution_warning",
        "sensor_fault_scores",
    }
