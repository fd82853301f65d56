"""Per-sale revenue, cost and profit metrics, and alternative profit calculations."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.config import DEFAULT_RULES, CurationRules
from tillroll.functions import money
from tillroll.functions.dates import calendar_fields

# Derived columns stored as exact decimals.
EXACT_METRICS = ("revenue", "cost_ratio", "total_cost", "profit")

FLAT_COST_RATIO = 0.40


def category_column(rows: DataFrame) -> str:
    """Return the category column name for costs and KPIs, preferring the catalogue's if present."""
    for name in ("category_prod", "category"):
        if name in rows.columns:
            return name
    raise ValueError("The rows need a category_prod or a category column")


def add_metrics(rows: DataFrame, rules: CurationRules = DEFAULT_RULES) -> DataFrame:
    """Add revenue, cost ratio, total cost, profit, profit margin and discount rate.

    Cost is based on the undiscounted amount, so a large discount makes profit negative.
    """
    price = F.col("price")
    quantity = F.col("quantity")
    discount = F.col("discount")
    gross = price * quantity
    category = F.col(category_column(rows))
    revenue = F.col("revenue")
    cost = gross * F.col("cost_ratio")
    return (
        rows.withColumns(
            {
                "revenue": money.revenue(price, quantity, discount),
                "cost_ratio": money.cost_ratio(
                    category, rules.cost_ratios, rules.default_cost_ratio
                ),
            }
        )
        .withColumns({"total_cost": cost, "profit": revenue - cost})
        .withColumns(
            {
                "profit_margin_pct": money.margin_pct(F.col("profit"), revenue),
                "discount_rate": money.discount_rate(discount, gross),
            }
        )
    )


def add_calendar(rows: DataFrame) -> DataFrame:
    """Add year, month, ISO week and weekday of the parsed ``transaction_date``."""
    return rows.withColumns(calendar_fields(F.col("transaction_date")))


def with_flat_cost(sales: DataFrame, cost_ratio: float = FLAT_COST_RATIO) -> DataFrame:
    """Recompute the metrics with a flat cost ratio; ``profit_change`` is the profit difference."""
    flat_rules = replace(DEFAULT_RULES, cost_ratios={}, default_cost_ratio=cost_ratio)
    return (
        add_metrics(sales.withColumnRenamed("profit", "_modelled_profit"), flat_rules)
        .withColumn("profit_change", F.expr("profit - _modelled_profit"))
        .drop("_modelled_profit")
    )


def with_floored_profit(sales: DataFrame) -> DataFrame:
    """Floor each sale's profit at zero and record the adjustment in ``hidden_loss``."""
    floored_profit = money.floor_at_zero(F.col("profit"))
    return sales.withColumns(
        {
            "profit": floored_profit,
            "hidden_loss": money.floor_at_zero(-F.col("profit")),
            "profit_margin_pct": money.margin_pct(floored_profit, F.col("revenue")),
        }
    )
