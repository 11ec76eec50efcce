"""Estimate each region's rain effect with two-way (store and date) fixed effects.

There are many stores and few dates, so store effects are absorbed by demeaning within each store.
This leaves a linear system with one equation per date, whose coefficients are sums over stores.
Each task computes partial sums for its partition, and only those are shuffled by region.
The system is solved exactly, so there is no iterative solver that needs to converge.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, struct, unix_date

from skytill.session import register_pickle_by_value

register_pickle_by_value(__name__)

_PARTIAL_SCHEMA = "region string, stores long, store_days long, days array<int>, products array<double>"
_RESULT_SCHEMA = (
    "region string, stores long, dates long, store_days long, rain_effect double"
)


def net_rain_effects(store_days: DataFrame) -> DataFrame:
    """Estimate ``rain_effect`` in sales per store-day; null if rain is collinear with the fixed effects."""
    observation = struct(
        unix_date("date").alias("days"),
        col("is_rainy").cast("double").alias("rain"),
        "daily_sales",
    )
    # The collected list is bounded: a store has at most one row per calendar day.
    histories = (
        store_days.dropna(subset=["region", "is_rainy"])
        .groupBy("region", "store_id")
        .agg(collect_list(observation).alias("history"))
    )
    array_cols = [f"history.{name}" for name in ("days", "rain", "daily_sales")]
    # Sorting range-partitions the data: a small region stays in one partition and a large one spans many.
    sorted_df = histories.orderBy("region", "store_id").select("region", *array_cols)
    return (
        sorted_df.mapInPandas(_sum_over_stores, _PARTIAL_SCHEMA)
        .groupBy("region")
        .applyInPandas(_solve_region, _RESULT_SCHEMA)
    )


@dataclass(frozen=True)
class _CrossProducts:
    """Cross-product matrix of rain, sales and date indicators, each demeaned within its store."""

    stores: int
    store_days: int
    days: np.ndarray
    products: np.ndarray

    @classmethod
    def of(cls, histories: pd.DataFrame) -> _CrossProducts:
        lengths = histories["days"].map(len).to_numpy()
        store_idx = np.repeat(np.arange(len(histories)), lengths)
        days, day_idx = np.unique(
            np.concatenate(histories["days"].to_list()), return_inverse=True
        )
        raw = [
            np.concatenate(histories[name].to_list())
            for name in ("rain", "daily_sales")
        ]
        demeaned = np.array(
            [
                values - (np.bincount(store_idx, values) / lengths)[store_idx]
                for values in raw
            ]
        )
        incidence = np.zeros((len(histories), len(days)))
        incidence[store_idx, day_idx] = 1
        day_sums = np.array([np.bincount(day_idx, values) for values in demeaned])
        day_gram = np.diag(incidence.sum(axis=0)) - (incidence.T / lengths) @ incidence
        products = np.block([[demeaned @ demeaned.T, day_sums], [day_sums.T, day_gram]])
        return cls(len(histories), len(store_idx), days, products)

    def plus(self, other: _CrossProducts) -> _CrossProducts:
        days = np.union1d(self.days, other.days)
        products = np.zeros((len(days) + 2,) * 2)
        for partial in (self, other):
            indices = np.r_[0, 1, np.searchsorted(days, partial.days) + 2]
            products[np.ix_(indices, indices)] += partial.products
        return _CrossProducts(
            self.stores + other.stores,
            self.store_days + other.store_days,
            days,
            products,
        )

    def rain_effect(self) -> float | None:
        # Date effects are identified only up to a constant in each connected component of the
        # store-date graph, so each component's first date is the reference, with effect zero.
        day_gram = self.products[2:, 2:]
        is_free = _component_labels(day_gram != 0) != np.arange(len(self.days))
        day_sums = self.products[:2, 2:][:, is_free]
        residual = self.products[:2, :2] - day_sums @ np.linalg.solve(
            day_gram[np.ix_(is_free, is_free)], day_sums.T
        )
        # Unless rain is collinear with the fixed effects, its absolute residuals total at least 1 on some
        # store-date cycle, giving a sum of squares of at least 1 / (2 * dates). Less is floating-point error.
        return (
            residual[0, 1] / residual[0, 0]
            if residual[0, 0] > 1 / (4 * len(self.days))
            else None
        )


def _component_labels(adjacency: np.ndarray) -> np.ndarray:
    """Label each node of an adjacency matrix with the smallest index in its connected component."""
    labels = np.arange(len(adjacency))
    while True:
        new_labels = np.minimum(
            labels, np.where(adjacency, labels, len(labels)).min(axis=1)
        )
        if (new_labels == labels).all():
            return labels
        labels = new_labels


def _sum_over_stores(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    groups = itertools.chain.from_iterable(
        batch.groupby("region", sort=False) for batch in batches
    )
    for region, region_groups in itertools.groupby(groups, key=lambda group: group[0]):
        sums = reduce(
            _CrossProducts.plus,
            (_CrossProducts.of(histories) for _, histories in region_groups),
        )
        yield pd.DataFrame(
            [{"region": region, **vars(sums), "products": sums.products.ravel()}]
        )


def _solve_region(
    key: tuple, batches: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    partials = (
        _CrossProducts(
            row.stores,
            row.store_days,
            row.days,
            row.products.reshape(len(row.days) + 2, -1),
        )
        for batch in batches
        for row in batch.itertuples()
    )
    sums = reduce(_CrossProducts.plus, partials)
    yield pd.DataFrame(
        [(*key, sums.stores, len(sums.days), sums.store_days, sums.rain_effect())]
    )
