"""Top-down forecast of weekly demand per product.

Most products have sales too sparse to estimate trend or seasonality, so the store total is
forecast and then allocated to products by their recent share of it.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from statistics import fmean

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.money import total
from tillroll.storage import materialize

# Candidate half-lives for product shares, in weeks; selected by backtesting just before the cutoff.
HALF_LIVES = (52, 26, 13, 4)

_LEVEL_WEEKS = 8
_WEEKS_PER_YEAR = 52


def _forecast_store_total(totals: Mapping[int, int], origin: int, step: int) -> float:
    """Forecast the store total as the recent weekly mean scaled by last year's seasonality."""

    def get_totals(first_week: int, last_week: int) -> list[int]:
        return [
            totals.get(origin + week, 0) for week in range(first_week, last_week + 1)
        ]

    level = fmean(get_totals(-_LEVEL_WEEKS, -1))
    prior_year_totals = get_totals(
        -_WEEKS_PER_YEAR - _LEVEL_WEEKS, -_WEEKS_PER_YEAR - 1
    )
    if not all(prior_year_totals):
        return level
    return (
        level
        * fmean(get_totals(step - _WEEKS_PER_YEAR - 1, step - _WEEKS_PER_YEAR + 1))
        / fmean(prior_year_totals)
    )


def _weighted_product_share(
    totals: Mapping[int, int], origin: int, half_life: int
) -> Column:
    """Return a product's share of the exponentially weighted quantity sold before ``origin``."""
    weight = F.expr(f"pow(0.5D, ({origin} - week) / {half_life})")
    product_total = total(F.when(F.col("week") < origin, weight * F.col("quantity")))
    store_total = sum(
        quantity * 0.5 ** ((origin - week) / half_life)
        for week, quantity in totals.items()
        if week < origin
    )
    return product_total / (store_total or 1.0)


def _select_half_life(
    weekly_demand: DataFrame, totals: Mapping[int, int], horizon: int
) -> int:
    """Return the half-life minimising squared allocation error over the last ``horizon`` weeks."""
    actual = total(F.when(F.col("week").between(-horizon, -1), F.col("quantity")))
    store_total = float(sum(totals.get(week, 0) for week in range(-horizon, 0)))
    residuals = [
        _weighted_product_share(totals, -horizon, half_life) * store_total - actual
        for half_life in HALF_LIVES
    ]
    squared_errors = (
        weekly_demand.groupBy("product_id")
        .agg(F.array(*residuals).alias("misses"))
        .select(*[total(F.col("misses")[i] ** 2) for i in range(len(residuals))])
        .first()
    )
    return HALF_LIVES[squared_errors.index(min(squared_errors))]


def forecast_demand(purchases: DataFrame, cutoff: date, horizon: int = 4) -> DataFrame:
    """Return weekly forecast and actual quantities from ``cutoff`` for products sold before it."""
    week = F.floor(
        F.datediff(F.expr("date(transaction_date)"), F.lit(cutoff)) / 7
    ).alias("week")
    aggregated = purchases.groupBy("product_id", week).agg(
        F.sum("quantity").alias("quantity")
    )
    weekly_demand = materialize(aggregated, "weekly-demand").dropna()
    history = weekly_demand.filter("week < 0")
    totals = dict(history.groupBy("week").sum("quantity").collect())

    share = _weighted_product_share(
        totals, 0, _select_half_life(history, totals, horizon)
    )
    forecasts = [
        F.struct(
            F.date_add(F.lit(cutoff), 7 * step).alias("week_start"),
            total(F.expr(f"if(week = {step}, quantity, 0)")).alias("actual_quantity"),
            (share * _forecast_store_total(totals, 0, step)).alias("forecast_quantity"),
        )
        for step in range(horizon)
    ]
    return (
        weekly_demand.groupBy("product_id")
        .agg(F.min("week").alias("first_week"), F.array(*forecasts).alias("weeks"))
        .filter("first_week < 0")
        .select("product_id", F.inline("weeks"))
    )
