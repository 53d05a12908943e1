"""Per-location forecasts: the dust level one hour ahead and the probability of pollution six hours ahead.

Both models are linear in the log-transformed level. Their features are the location's recent levels and its
seasonal deviation from the daily mean at the current and target hours of the day.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from motefield.functions.numbers import round_for_comparison
from motefield.functions.times import HOURS_PER_DAY
from motefield.plans.history import (
    ABOVE_LOW_P1,
    MAX_PLAUSIBLE_P1,
    hour_start,
    aggregate_hourly_p1,
    filter_plausible_dust,
)
from motefield.workspace import materialize

FORECAST_HOURS = 1
WARNING_HOURS = 6

_PROFILE_DAYS = 7
_FEATURE_COUNT = 6
_RIDGE_PENALTY = 1e-4
_PRIOR_WEIGHT = 0.01


def build_examples(records: DataFrame, horizon: int) -> DataFrame:
    """Build one example per location and hour with its mean ``p1`` and the ``features`` for predicting ``target_hour``.

    Features use no data after the row's own hour, to avoid leakage. ``target_p1`` is the value observed at the
    target hour, or null if it is not yet known.
    """
    location_window = Window.partitionBy("location_id").orderBy("hour")
    log_level = F.col("level")

    def rolling_mean(hours: int) -> Column:
        return F.avg(log_level).over(location_window.rangeBetween(1 - hours, 0))

    def seasonal_deviation(hours_ahead: int) -> Column:
        offsets = [
            hours_ahead % HOURS_PER_DAY - day * HOURS_PER_DAY
            for day in range(1, _PROFILE_DAYS + 1)
        ]
        lags = [
            F.max("departure").over(location_window.rangeBetween(offset, offset))
            for offset in offsets
        ]
        # Adding 1 to the denominator shrinks the estimate towards zero when few days are available.
        return sum(F.coalesce(lag, F.lit(0.0)) for lag in lags) / (
            1 + sum(lag.isNotNull().cast("int") for lag in lags)
        )

    features = F.array(
        log_level,
        rolling_mean(3) - log_level,
        F.col("departure"),
        F.avg(log_level).over(location_window) - log_level,
        seasonal_deviation(0),
        seasonal_deviation(horizon),
    )
    return (
        aggregate_hourly_p1(filter_plausible_dust(records), ["location_id"])
        .withColumn("level", F.log1p("p1"))
        .withColumn("departure", log_level - rolling_mean(HOURS_PER_DAY))
        .select(
            "location_id",
            "p1",
            features.alias("features"),
            (F.col("hour") + horizon).alias("target_hour"),
            F.max("p1")
            .over(location_window.rangeBetween(horizon, horizon))
            .alias("target_p1"),
        )
    )


def train_forecast(known: DataFrame, model_dir: str) -> None:
    """Fit a linear regression for the change in log level on labelled examples, and save it to a new directory."""
    train_df = _build_training_rows(
        known, F.log1p("target_p1") - F.log1p("p1"), prior_labels=(-0.1, 0.1)
    )
    LinearRegression(weightCol="weight", regParam=_RIDGE_PENALTY, solver="normal").fit(
        train_df
    ).save(model_dir)


def predict_p1(examples: DataFrame, model_dir: str) -> DataFrame:
    """Add ``forecast_p1`` to the examples using a saved model."""
    predictions = LinearRegressionModel.load(model_dir).transform(
        _vectorise_features(examples)
    )
    raw_forecast = F.expm1(F.log1p("p1") + F.col("prediction"))
    return predictions.withColumn(
        "forecast_p1",
        F.least(F.greatest(raw_forecast, F.lit(0)), F.lit(MAX_PLAUSIBLE_P1)),
    )


def train_warning(known: DataFrame, model_dir: str) -> None:
    """Fit a logistic regression for whether the target exceeds the Low range, and save it to a new directory."""
    train_df = _build_training_rows(
        known, _is_polluted().cast("double"), prior_labels=(0.0, 1.0)
    )
    LogisticRegression(
        weightCol="weight", regParam=_RIDGE_PENALTY, maxIter=30, tol=1e-4
    ).fit(train_df).save(model_dir)


def predict_pollution_probability(examples: DataFrame, model_dir: str) -> DataFrame:
    """Add the pollution probability (``chance``) to the examples using a saved model."""
    predictions = LogisticRegressionModel.load(model_dir).transform(
        _vectorise_features(examples)
    )
    return predictions.withColumn("chance", vector_to_array(F.col("probability"))[1])


def train_models(records: DataFrame, models_root: str) -> None:
    """Train both models on all records and save them to a new directory."""
    trainers = {
        "forecast": (train_forecast, FORECAST_HOURS),
        "warning": (train_warning, WARNING_HOURS),
    }
    for name, (train, horizon) in trainers.items():
        train(
            materialize(
                build_examples(records, horizon).dropna(subset="target_p1"), "examples"
            ),
            f"{models_root}/{name}",
        )


def predict_from_latest_hour(records: DataFrame, models_root: str) -> DataFrame:
    """Score each location's latest hour with the models saved by :func:`train_models`."""

    def get_latest_examples(horizon: int) -> DataFrame:
        recency_rank = F.row_number().over(
            Window.partitionBy("location_id").orderBy(F.desc("target_hour"))
        )
        return (
            build_examples(records, horizon)
            .withColumn("age", recency_rank)
            .filter(F.col("age") == 1)
        )

    forecasts = predict_p1(
        get_latest_examples(FORECAST_HOURS), f"{models_root}/forecast"
    ).select(
        "location_id",
        hour_start(F.col("target_hour") - FORECAST_HOURS).alias("hour_start"),
        "p1",
        "forecast_p1",
    )
    probabilities = predict_pollution_probability(
        get_latest_examples(WARNING_HOURS), f"{models_root}/warning"
    ).select("location_id", "chance")
    return forecasts.join(probabilities, "location_id")


def backtest_forecast(records: DataFrame, model_dir: str) -> DataFrame:
    """Train on the data available before the last day, then forecast each hour of that day."""
    train_df, test_df = _hold_out_last_day(records, FORECAST_HOURS)
    train_forecast(train_df, model_dir)
    return predict_p1(test_df, model_dir).select(
        "location_id",
        hour_start("target_hour").alias("hour_start"),
        F.col("target_p1").alias("actual_p1"),
        F.col("p1").alias("previous_p1"),
        "forecast_p1",
    )


def backtest_warning(records: DataFrame, model_dir: str) -> DataFrame:
    """Train on the data available when the last day's first warning was due, then score that day."""
    train_df, test_df = _hold_out_last_day(records, WARNING_HOURS)
    train_warning(train_df, model_dir)
    return predict_pollution_probability(test_df, model_dir).select(
        "location_id",
        hour_start("target_hour").alias("hour_start"),
        F.col("p1").alias("earlier_p1"),
        _is_polluted().alias("polluted"),
        "chance",
    )


def _hold_out_last_day(records: DataFrame, horizon: int) -> tuple[DataFrame, DataFrame]:
    examples = materialize(build_examples(records, horizon), "examples")
    last_hour = examples.agg(F.max("target_hour") - horizon).first()[0] or 0
    day_start = last_hour - last_hour % HOURS_PER_DAY
    labelled_df = examples.filter(F.col("target_p1").isNotNull())
    target_hour = F.col("target_hour")
    return labelled_df.filter(target_hour <= day_start - horizon), labelled_df.filter(
        target_hour >= day_start
    )


def _is_polluted() -> Column:
    return round_for_comparison("target_p1") >= ABOVE_LOW_P1


def _vectorise_features(examples: DataFrame) -> DataFrame:
    return examples.withColumn("features", array_to_vector(F.col("features")))


def _build_training_rows(
    known: DataFrame, label: Column, prior_labels: tuple[float, float]
) -> DataFrame:
    """Build the training set, adding a weak neutral prior so the fit stays defined for few or identical examples."""
    prior_df = known.sparkSession.range(1, numPartitions=1).select(
        F.lit([0.0] * _FEATURE_COUNT),
        F.explode(F.lit(list(prior_labels))),
        F.lit(_PRIOR_WEIGHT),
    )
    return _vectorise_features(
        known.select(
            "features", label.alias("label"), F.lit(1.0).alias("weight")
        ).union(prior_df)
    )
