"""Two-way fixed effects regression by least squares: ``value = unit effect + period effect``.

Demeaning by unit removes the unit effects, leaving a linear system with one unknown per period that is solved by
the conjugate gradient method. Groups that fit in one task are solved in memory. For larger groups, the solver state
is a DataFrame with one row per key and period, which each iteration joins to the data and aggregates.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from motefield.operators.skew import find_hot_keys, salted_join, split_by_size
from motefield.shipping import runs_on_executors
from motefield.workspace import materialize

# The fit has converged when no period's mean residual exceeds this in absolute value.
_TOLERANCE = 1e-12


def fit_two_way(
    df: DataFrame,
    keys: Sequence[str],
    unit_col: str,
    period_col: str,
    value_col: str,
    at_most: DataFrame | None = None,
) -> DataFrame:
    """Fit a separate model for each key and add its predictions as ``fitted``.

    ``df`` must have one row per non-null key, unit and period. See :func:`split_by_size` for ``at_most``.
    """
    small_df, large_df = split_by_size(df, keys, at_most)

    def fit_group(pdf: pd.DataFrame) -> pd.DataFrame:
        units = pd.factorize(pdf[unit_col])[0]
        periods = pd.factorize(pdf[period_col])[0]
        return pdf.assign(
            fitted=_fit_in_memory(units, periods, pdf[value_col].to_numpy())
        )

    fitted_df = small_df.groupBy(*keys).applyInPandas(
        fit_group, df.withColumn("fitted", F.col(value_col)).schema
    )
    return (
        fitted_df
        if large_df is None
        else fitted_df.unionByName(
            _fit_distributed(large_df, list(keys), unit_col, period_col, value_col)
        )
    )


def _max_iterations(num_unknowns: int) -> int:
    """Return the iteration limit. Exact arithmetic would need at most one iteration per unknown."""
    return 100 + 10 * num_unknowns


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Solve for the period effects by conjugate gradients, preconditioned with each period's row count."""
    effects, residual = np.zeros(len(rhs)), rhs
    direction = residual / counts
    sq_norm = np.sum(residual * direction)
    for _ in range(_max_iterations(len(rhs))):
        if np.abs(residual / counts).max() <= _TOLERANCE:
            return effects
        product = matvec(direction)
        step_size = sq_norm / np.sum(direction * product)
        effects = effects + step_size * direction
        residual = residual - step_size * product
        prev_sq_norm = sq_norm
        sq_norm = np.sum(residual * residual / counts)
        direction = residual / counts + sq_norm / prev_sq_norm * direction
    raise ArithmeticError("the two-way fit did not converge")


def _demean_by_unit(units: np.ndarray, values: np.ndarray) -> np.ndarray:
    return values - (np.bincount(units, values) / np.bincount(units))[units]


@runs_on_executors
def _fit_in_memory(
    units: np.ndarray, periods: np.ndarray, values: np.ndarray
) -> np.ndarray:
    effects = _solve_conjugate_gradient(
        lambda vector: np.bincount(periods, _demean_by_unit(units, vector[periods])),
        np.bincount(periods, _demean_by_unit(units, values)),
        np.bincount(periods),
    )
    return values - _demean_by_unit(units, values - effects[periods])


def _fit_distributed(
    df: DataFrame, keys: list[str], unit_col: str, period_col: str, value_col: str
) -> DataFrame:
    """Fit the model with a join-based version of :func:`_solve_conjugate_gradient`.

    Each window partition holds the periods of one key or one unit, never all the units of a key.
    """
    df, period_keys = materialize(df, "two-way"), [*keys, period_col]
    hot_keys = find_hot_keys(df, period_keys)
    key_window = Window.partitionBy(*keys)
    effect, residual, direction, counts = map(
        F.col, ("_effect", "_residual", "_direction", "_cells")
    )

    def demean(values: Column) -> Column:
        return values - F.avg(values).over(Window.partitionBy(*keys, unit_col))

    def join_vector(state_df: DataFrame, vector: Column) -> DataFrame:
        return salted_join(
            df,
            state_df.select(*period_keys, vector),
            hot_keys,
            "inner",
            salt_by=unit_col,
        )

    def run_iteration(state_df: DataFrame) -> DataFrame:
        terms_df = join_vector(state_df.where("_open"), direction).select(
            *period_keys, demean(direction).alias("_part")
        )
        product_df = terms_df.groupBy(*period_keys).agg(
            F.sum("_part").alias("_response")
        )
        product = F.zeroifnull("_response")
        sq_norm = F.sum(residual * residual / counts).over(key_window)
        step_size = F.zeroifnull(
            F.try_divide(sq_norm, F.sum(direction * product).over(key_window))
        )
        return (
            state_df.join(product_df, period_keys, "left")
            .withColumns({"_step": step_size, "_was": sq_norm})
            .withColumn("_effect", effect + F.col("_step") * direction)
            .withColumn("_residual", residual - F.col("_step") * product)
            .withColumn(
                "_direction",
                residual / counts
                + F.zeroifnull(F.try_divide(sq_norm, "_was")) * direction,
            )
            .select(*period_keys, effect, residual, direction, counts)
        )

    state_df = (
        df.select(*period_keys, demean(F.col(value_col)).alias("_part"))
        .groupBy(*period_keys)
        .agg(F.sum("_part").alias("_residual"), F.count("*").alias("_cells"))
        .withColumns({"_effect": F.lit(0.0), "_direction": residual / counts})
    )
    for iteration in count():
        observation = Observation()
        flagged_df = state_df.withColumn(
            "_open", F.max(F.abs(residual / counts)).over(key_window) > _TOLERANCE
        )
        state_df = materialize(
            flagged_df.observe(observation, F.count_if("_open").alias("unknowns")),
            "two-way",
        )
        if not observation.get["unknowns"]:
            fitted = F.col(value_col) - demean(F.col(value_col) - effect)
            return join_vector(state_df, effect).select(
                *df.columns, fitted.alias("fitted")
            )
        if iteration > _max_iterations(observation.get["unknowns"]):
            raise ArithmeticError("the two-way fit did not converge")
        state_df = run_iteration(state_df)
