"""Compute the sixteen business KPIs in a single pass over the curated rows."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.money import (
    EXACT_SUM_TYPE,
    safe_divide,
    safe_divide_rounded,
    total,
)
from tillroll.operators.frames import union_by_name, top_per_group
from tillroll.operators.metrics import category_column

TOP_PRODUCTS = 10


@dataclass(frozen=True)
class Kpi:
    """A measure, optionally grouped ``by`` a dimension; ``ranked`` keeps only the top N labels."""

    name: str
    measure: str
    by: str | None = None
    ranked: bool = False

    @property
    def is_count(self) -> bool:
        """Whether the measure is an integer count."""
        return self.measure in ("transactions", "quantity")


# The published KPI names, in the order of the KPI document.
KPIS = (
    Kpi("Total Revenue", "revenue"),
    Kpi("Total Transactions", "transactions"),
    Kpi("Total Quantity Sold", "quantity"),
    Kpi("Average Order Value", "average_order_value"),
    Kpi("Total Discount Given", "discount"),
    Kpi("Total Profit", "profit"),
    Kpi("Top Products by Revenue", "revenue", "product", ranked=True),
    Kpi("Best Selling Products by Quantity", "quantity", "product", ranked=True),
    Kpi("Most Profitable Products", "profit", "product", ranked=True),
    Kpi("Revenue by Category", "revenue", "category"),
    Kpi("Transactions by Category", "transactions", "category"),
    Kpi("Avg Price by Category", "avg_price", "category"),
    Kpi("Revenue by City", "revenue", "city"),
    Kpi("Transactions by City", "transactions", "city"),
    Kpi("Revenue by Payment Method", "revenue", "payment_method"),
    Kpi("Revenue by Payment Status", "revenue", "payment_status"),
)

# Measures that can be rolled up from a finer grain to a coarser one by summing.
_ADDITIVE_MEASURES = {
    "transactions": "count(*)",
    "quantity": "sum(quantity)",
    "revenue": "sum(revenue)",
    "profit": "sum(profit)",
    "discount": "sum(discount)",
    "price_sum": "sum(price)",
    "priced": "count(price)",
}

# Dimensions that are aggregated together because their combined cardinality is low.
_PRODUCT_GRAIN = ("product", "category")
_CITY_PAYMENT_GRAIN = ("city", "payment_method", "payment_status")


def _additive_aggregates() -> list[Column]:
    return [
        F.expr(f"coalesce({expr}, 0) AS {name}")
        for name, expr in _ADDITIVE_MEASURES.items()
    ]


def _with_averages(sums: DataFrame) -> DataFrame:
    averages = {
        "average_order_value": safe_divide(F.col("revenue"), F.col("transactions")),
        "avg_price": safe_divide_rounded(F.col("price_sum"), F.col("priced")),
    }
    return sums.withColumns(averages).drop("price_sum", "priced")


def aggregate_measures(
    sales: DataFrame, *dimensions: str, keep_nulls: bool = False
) -> DataFrame:
    """Aggregate measures by ``dimensions``, or overall, dropping null labels unless ``keep_nulls``.

    The measures are ``transactions``, ``quantity``, ``revenue``, ``profit``, ``discount``,
    ``average_order_value`` and ``avg_price``; Spark prunes any that are unused. ``sales`` must have
    one row per transaction. A transaction with null revenue counts as a zero-value order.
    """
    # Referencing a measure in the filter prevents predicate pushdown below the aggregate, which
    # would standardise every row's labels a second time.
    has_labels = " AND ".join(["true", *[f"{name} IS NOT NULL" for name in dimensions]])
    sums = sales.groupBy(*dimensions).agg(*_additive_aggregates())
    return _with_averages(
        sums if keep_nulls else sums.filter(f"({has_labels}) OR transactions = 0")
    )


def aggregate_measures_by_label(
    sales: DataFrame, runs: DataFrame | None = None
) -> DataFrame:
    """Aggregate measures by ``dimension`` and ``label``, with grand totals under dimension ``''``.

    Rows are pre-aggregated at two grains, and only those sums are exploded into the six groupings.
    ``runs`` lists independent runs by their scope columns; each gets a grand total row even if it
    has no sales.
    """
    scope = [] if runs is None else runs.columns
    dimensions = [*_PRODUCT_GRAIN, *_CITY_PAYMENT_GRAIN]
    labelled = sales.withColumns(
        {
            "product": F.col("product_name_standardized"),
            "category": F.col(category_column(sales)),
        }
    )
    grains = [[*scope, *_PRODUCT_GRAIN], [*scope, *_CITY_PAYMENT_GRAIN]]
    subtotals = labelled.groupingSets(grains, *scope, *dimensions).agg(
        F.expr("if(grouping(city) = 0, '', NULL) AS overall"), *_additive_aggregates()
    )
    all_runs = sales.sparkSession.range(1, numPartitions=1) if runs is None else runs
    map_args = ", ".join(
        ["''", "overall", *[f"'{name}', {name}" for name in dimensions]]
    )
    return _with_averages(
        union_by_name([subtotals, all_runs.selectExpr(*scope, "'' AS overall")])
        .selectExpr(
            *scope,
            f"explode(map({map_args})) AS (dimension, label)",
            *_ADDITIVE_MEASURES,
        )
        .filter("label IS NOT NULL")
        .groupBy(*scope, "dimension", "label")
        .agg(*[total(name).alias(name) for name in _ADDITIVE_MEASURES])
    )


def _build_kpi_struct(kpi: Kpi) -> Column:
    value = f"bround({kpi.measure}, 2)" if kpi.ranked else kpi.measure
    score = kpi.measure if kpi.ranked else "NULL"
    return F.struct(
        F.lit(kpi.name).alias("kpi"),
        F.expr(f"dimension = '{kpi.by or ''}' AS applies"),
        F.expr(f"double({value}) AS value"),
        F.expr(f"CAST({score} AS {EXACT_SUM_TYPE}) AS score"),
    )


def kpi_report(
    sales: DataFrame,
    runs: DataFrame | None = None,
    kpis: Sequence[Kpi] = KPIS,
    top_n: int = TOP_PRODUCTS,
) -> DataFrame:
    """Return the KPIs as ``(kpi, label, value, rank)``, per run if ``runs`` is given.

    Overall KPIs have the label ``''``. Ranked KPIs are ordered by their exact sums before rounding,
    with ties broken by ascending label; ``rank`` is null for all other KPIs.
    """
    scope = [] if runs is None else runs.columns
    kpi_df = (
        aggregate_measures_by_label(sales, runs)
        .select(*scope, "label", F.inline(F.array(*map(_build_kpi_struct, kpis))))
        .filter("applies")
    )
    # Each unranked row gets its own partition, so one window handles all KPIs without truncating
    # the unranked ones.
    partition_cols = [*scope, "kpi", F.expr("if(score IS NULL, label, NULL)")]
    return top_per_group(
        kpi_df, partition_cols, [F.desc("score"), "label"], top_n
    ).selectExpr(*scope, "kpi", "label", "value", "nvl2(score, rank, NULL) AS rank")
