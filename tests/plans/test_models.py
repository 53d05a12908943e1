"""Tests for the fitted models on holdout days and on synthetic data with known results."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from motefield.plans.history import get_latest_time
from motefield.plans.models import faults, forecast, humidity, patterns, queries
from motefield.plans.sensors.queries import stuck_sensors
from motefield.sources.dataset import read_table
from tests.builders import timestamp_at, make_record
from tests.comparison import approx_rows, collect_rows, collect_values


def test_forecast_beats_persistence_baseline(spark, sample_dir):
    holdout = queries.dust_forecast(spark, sample_dir).toArrow().to_pandas()
    assert len(holdout) > 1000 and holdout.hour_start.dt.date.nunique() == 1
    assert holdout.forecast_p1.between(0, 500).all()
    assert (holdout.forecast_p1 - holdout.actual_p1).abs().mean() <= 0.97 * (
        holdout.previous_p1 - holdout.actual_p1
    ).abs().mean()


def test_warning_ranks_polluted_hours_first_without_data_leakage(
    spark, sample_dir, tmp_path
):
    records = read_table(spark, sample_dir, "stored_records")
    warnings = forecast.backtest_warning(records, f"{tmp_path}/model")
    holdout = warnings.toArrow().to_pandas()
    num_polluted = holdout.polluted.sum()
    num_clean = (~holdout.polluted).sum()
    auc = (
        holdout.chance.rank()[holdout.polluted].sum()
        - num_polluted * (num_polluted + 1) / 2
    ) / (num_polluted * num_clean)
    assert min(num_polluted, num_clean) >= 50 and auc >= 0.88

    midnight = get_latest_time(records).replace(
        hour=0, minute=0, second=0, microsecond=0
    )
    is_future = F.col("event_time") >= F.lit(midnight) - F.expr("INTERVAL 5 HOURS")
    perturbed_records = records.withColumn(
        "p1", F.when(is_future & (records.p1 < 100), 2).otherwise(1) * records.p1
    )
    first_hour_predictions = [
        collect_rows(
            result.where(result.hour_start == midnight), "location_id", "chance"
        )
        for result in (
            warnings,
            forecast.backtest_warning(perturbed_records, f"{tmp_path}/other"),
        )
    ]
    assert first_hour_predictions[0] and first_hour_predictions[0] == approx_rows(
        first_hour_predictions[1]
    )


def test_models_predict_without_training_history(data):
    data.write(
        "stored_records",
        [make_record("1", timestamp_at(hours=hour), p1=5.0) for hour in range(8)],
    )
    assert collect_values(
        data.run(queries.dust_forecast), "forecast_p1"
    ) == pytest.approx([5.0] * 7)
    assert collect_values(
        data.run(queries.pollution_warning), "chance"
    ) == pytest.approx([0.5] * 2)


def test_locations_cluster_by_peak_hour_not_level(data):
    rng = random.Random(1)
    rows = [make_record("x", 0, location_id="incomplete", p1=1.0)]
    for location in range(60):
        peak_hour = 6 * (location % 4)
        level = rng.uniform(5, 50)
        for hour in range(24):
            p1 = level * (3 if hour == peak_hour else 1) * rng.uniform(0.95, 1.05)
            rows.append(
                make_record(
                    str(location),
                    timestamp_at(hours=hour),
                    location_id=str(location),
                    p1=p1,
                )
            )
    clustered = collect_rows(
        patterns.cluster_profiles(data.write("stored_records", rows))
    )
    assert len(clustered) == 60 and max(row[3] for row in clustered) < 0.3
    assignments = {
        (int(location) % 4, cluster)
        for location, _level, cluster, _distance in clustered
    }
    assert sorted(cluster for _peak, cluster in assignments) == [0, 1, 2, 3]


def test_four_clusters_explain_at_least_half_of_sample_variance(spark, sample_dir):
    profiles = np.array(
        collect_values(
            patterns.build_daily_profiles(
                read_table(spark, sample_dir, "stored_records")
            ),
            "profile",
        )
    )
    clustered = queries.daily_profile_clusters(spark, sample_dir).toArrow().to_pandas()
    assert len(clustered) == len(profiles) >= 50 and set(clustered.cluster_no) == {
        0,
        1,
        2,
        3,
    }
    assert (clustered.distance**2).sum() <= (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum() / 2


def test_expected_level_residuals_sum_to_zero_per_location_and_per_hour(
    spark, sample_dir
):
    fit = queries.expected_levels(spark, sample_dir).toArrow().to_pandas()
    residuals = np.log(fit.observed_p1 / fit.expected_p1)
    assert residuals.std() > 0.01
    for effect in ("location_id", "hour_start"):
        assert residuals.groupby([fit.country, fit[effect]]).sum().abs().max() < 1e-8


def test_fits_and_corrects_known_humidity_response(data):
    rows = [make_record("rare", 0, sensor_type_name="M-2", p1=5.0)]
    for hour in range(40):
        rows.append(
            make_record(
                "dust", timestamp_at(hours=hour), p1=math.exp(1 + 0.02 * (hour + 30))
            )
        )
        rows.append(
            make_record("climate", timestamp_at(hours=hour + 0.5), humidity=hour + 30.0)
        )
    records = data.write("stored_records", rows)
    coefficients = humidity.fit_humidity_response(
        humidity.build_observations(records)
    ).drop("rmse")
    assert collect_rows(coefficients) == approx_rows(
        [("M-1", 40, 1.0, 0.02), ("M-2", 1, None, None)]
    )
    assert collect_rows(
        humidity.correct_for_humidity(records), "corrected_p1"
    ) == approx_rows([(None,)] + [(math.exp(2),)] * 40)


def test_stuck_sensors_rank_in_top_quintile_of_fault_scores(spark, sample_dir):
    ranks = dict(
        collect_rows(
            queries.sensor_fault_scores(spark, sample_dir), "sensor_id", "place"
        )
    )
    stuck_ids = collect_values(stuck_sensors(spark, sample_dir), "sensor_id")
    assert stuck_ids and max(ranks[sensor] for sensor in stuck_ids) <= len(ranks) / 5


def test_injected_faults_rank_first_and_remote_sensor_is_not_flagged(data):
    rng = random.Random(2)
    faulty_sensors = {
        "offset": lambda hour, level: 3 * level,
        "drift": lambda hour, level: level * math.exp((hour - 36) / 50),
        "noise": lambda hour, level: level * (2 if hour % 2 else 0.5),
        "stuck": lambda hour, level: 20.0 if hour > 20 else level,
        "implausible": lambda hour, level: -1.0 if hour % 4 == 0 else level,
        "silence": lambda hour, level: level if hour < 30 else None,
        "no_values": lambda hour, level: None,
    }
    healthy_sensors = {f"healthy-{i}": lambda hour, level: level for i in range(40)}
    rows = [
        make_record(
            sensor,
            timestamp_at(hours=hour),
            p1=simulate(hour, (20 + 8 * math.sin(hour / 4)) * rng.uniform(0.95, 1.05)),
        )
        for sensor, simulate in (faulty_sensors | healthy_sensors).items()
        for hour in range(72)
    ]
    rows += [
        make_record(
            "remote", timestamp_at(hours=hour), latitude="40.0", p1=rng.uniform(1, 400)
        )
        for hour in range(72)
    ]
    ranked = faults.rank_sensors(data.write("stored_records", rows))
    ranks, sensors, symptoms, scores = zip(
        *collect_rows(ranked, "place", "sensor_id", "symptom", "fault_score")
    )
    assert ranks == tuple(range(1, 49)) and list(scores) == sorted(scores, reverse=True)
    assert set(sensors[:7]) == set(faulty_sensors) and symptoms[:7] == sensors[:7]
    assert scores[6] > 0.5 > 0.1 > scores[7]
