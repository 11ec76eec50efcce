"""Chain-wide demand multipliers for weekday, rain and temperature band.

This is a Poisson model with store fixed effects. Given the other factors, each store effect has a
closed form, so Newton's method optimizes at most nine parameters. Each iteration is one pass over a
table with one row per store, in which tasks sum the gradient and Hessian terms for their stores.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    collect_list,
    concat_ws,
    count,
    inline,
    lit,
    struct,
    weekday,
    when,
)

from skytill.functions.weather import BAND_LIMITS, analysis_band
from skytill.session import materialize, register_pickle_by_value

register_pickle_by_value(__name__)

# The levels of each factor. The first one present in the data is the reference level.
FACTOR_LEVELS = {
    "weekday": [str(day) for day in range(1, 8)],
    "rain": ["dry", "rainy"],
    "band": list(BAND_LIMITS),
}
_CELLS = list(itertools.product(*FACTOR_LEVELS.values()))
_MAX_ITERATIONS = 200
# Newton's method converges quadratically, so no further iteration is needed after a step this small.
_CONVERGENCE_TOLERANCE = 1e-6


def fit_demand_factors(store_days: DataFrame) -> DataFrame:
    """Fit the model and return one row per observed factor level, with its store-days, units and ``multiplier``."""
    level_cols = {
        "weekday": (weekday("date") + 1).cast("string"),
        "rain": when(col("is_rainy"), "rainy").when(~col("is_rainy"), "dry"),
        "band": analysis_band(),
    }
    cell_index = (
        array_position(
            lit([" ".join(cell) for cell in _CELLS]), concat_ws(" ", *FACTOR_LEVELS)
        )
        - 1
    )
    stores = materialize(
        store_days.where(col("daily_units") > 0)
        .withColumns(level_cols)
        .dropna(subset=list(FACTOR_LEVELS))
        .groupBy("store_id", *FACTOR_LEVELS)
        .agg(count("*").alias("store_days"), F.sum("daily_units").alias("units"))
        .groupBy("store_id")
        .agg(
            collect_list(
                struct(*FACTOR_LEVELS, cell_index.alias("cell"), "store_days", "units")
            ).alias("cells")
        )
    )
    totals = (
        stores.select(inline("cells"))
        .unpivot(["store_days", "units"], list(FACTOR_LEVELS), "factor", "level")
        .groupBy("factor", "level")
        .agg(F.sum("store_days").alias("store_days"), F.sum("units").alias("units"))
    )
    # Safe to collect: at most twelve rows.
    units_by_level = {(row.factor, row.level): row.units for row in totals.collect()}
    observed_levels = [
        [(factor, level) for level in levels if (factor, level) in units_by_level]
        for factor, levels in FACTOR_LEVELS.items()
    ]
    free_levels = [pair for pairs in observed_levels for pair in pairs[1:]]

    multiplier = lit(1.0)
    if free_levels:
        design = np.array(
            [
                [pair in zip(FACTOR_LEVELS, cell) for pair in free_levels]
                for cell in _CELLS
            ],
            dtype=float,
        )
        observed = np.array([units_by_level[pair] for pair in free_levels], dtype=float)
        log_multipliers = _fit_log_multipliers(
            stores.select("cells.cell", "cells.store_days", "cells.units"),
            design,
            observed,
        )
        for (factor, level), value in zip(
            free_levels, np.exp(log_multipliers).tolist()
        ):
            multiplier = when(
                (col("factor") == factor) & (col("level") == level), value
            ).otherwise(multiplier)
    return totals.withColumn("multiplier", multiplier)


def _fit_log_multipliers(
    stores: DataFrame, design: np.ndarray, observed: np.ndarray
) -> np.ndarray:
    """Solve for the log multipliers at which each level's expected units equal its ``observed`` units."""
    num_params = len(observed)
    params = np.zeros(num_params)
    step = np.zeros(num_params)
    best_log_likelihood = -np.inf
    for _ in range(_MAX_ITERATIONS):
        trial_params = params + step
        partial_sums = stores.mapInPandas(
            partial(_sum_over_stores, design, trial_params), "index int, value double"
        )
        sums = np.array(
            [
                value
                for _, value in sorted(
                    partial_sums.groupBy("index").sum("value").collect()
                )
            ]
        )
        log_likelihood = observed @ trial_params - sums[0]
        if not log_likelihood >= best_log_likelihood - 1e-12 * abs(best_log_likelihood):
            step /= 2
            continue
        expected = sums[1 : num_params + 1]
        hessian = sums[num_params + 1 :].reshape(num_params, num_params)
        # A small ridge term leaves unidentifiable multipliers unchanged.
        step = np.linalg.solve(hessian + np.diag(observed) * 1e-8, observed - expected)
        params = trial_params
        best_log_likelihood = log_likelihood
        if np.abs(step).max() < _CONVERGENCE_TOLERANCE:
            return params + step
        step /= max(1.0, np.abs(step).max() / 2)
    raise RuntimeError(
        f"The demand factors did not converge in {_MAX_ITERATIONS} passes"
    )


def _sum_over_stores(
    design: np.ndarray, logs: np.ndarray, batches: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    for batch in batches:
        weights = np.zeros((len(batch), len(design)))
        store_indices = np.repeat(np.arange(len(batch)), batch["cell"].map(len))
        cell_indices, store_days, cell_units = (
            np.concatenate(arrays.to_list()) for _, arrays in batch.items()
        )
        weights[store_indices, cell_indices] = (
            store_days * np.exp(design @ logs)[cell_indices]
        )
        store_units = np.bincount(store_indices, cell_units)
        weight_sums = weights.sum(axis=1)
        cell_shares = weights / weight_sums[:, None]
        expected = store_units @ cell_shares
        level_shares = cell_shares @ design
        hessian = (design.T * expected) @ design - (
            level_shares.T * store_units
        ) @ level_shares
        values = np.r_[
            store_units @ np.log(weight_sums), expected @ design, hessian.ravel()
        ]
        yield pd.DataFrame({"index": np.arange(len(values)), "value": values})
