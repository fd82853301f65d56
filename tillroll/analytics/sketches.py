"""Approximate aggregations using mergeable sketches, which bound the shuffle size per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import month_start
from tillroll.functions.money import total
from tillroll.functions.text import standard_label
from tillroll.operators.frames import union_by_name
from tillroll.operators.imputation import fill_from_catalog
from tillroll.operators.profiling import SKETCH_PRECISION

# Quantile sketches have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000

# A frequent-items sketch of this size has a count error of at most 0.18% of its input rows.
_MAX_TRACKED_PRODUCTS = 1_500

# A 0.75% cutoff allows for that error either way: 1% is always reported and 0.5% never is.
_HEAVY_HITTER_THRESHOLD = 0.0075


def approximate_category_medians(df: DataFrame, products: DataFrame) -> DataFrame:
    """Return exact known and missing price counts and the approximate median per raw category."""
    return (
        fill_from_catalog(df, products)
        .groupBy("category")
        .agg(
            F.expr("count(price) AS known_prices"),
            F.expr("count_if(price IS NULL) AS missing_prices"),
            F.percentile_approx("price", 0.5, QUANTILE_ACCURACY).alias("median_price"),
        )
    )


def order_value_percentiles(
    sales: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate revenue percentiles using a single sketch per catalogue category."""
    estimates = F.percentile_approx(
        F.expr("double(revenue)"), [p / 100 for p in percentiles], QUANTILE_ACCURACY
    )
    return (
        sales.filter("category_prod IS NOT NULL")
        .groupBy(F.expr("category_prod AS category"))
        .agg(
            F.expr("count(revenue) AS transactions"),
            F.map_from_arrays(F.lit(list(percentiles)), estimates).alias("estimates"),
        )
        .selectExpr("*", "explode(estimates) AS (percentile, order_value)")
        .select("category", "percentile", "transactions", "order_value")
    )


def approximate_distinct_customers(purchases: DataFrame) -> DataFrame:
    """Estimate distinct customers per city and month, per city, per month and overall.

    HyperLogLog sketches are built once per city and month, then merged to compute the subtotals.
    """
    city_month_sketches = purchases.groupBy(
        standard_label(F.col("city")).alias("city"),
        month_start(F.col("transaction_date")).alias("month_start"),
    ).agg(
        F.expr("count(*) AS transactions"),
        F.hll_sketch_agg("customer_id", SKETCH_PRECISION).alias("sketch"),
    )
    grouping_sets_expr = """stack(4,
        'city_month', city, month_start, city IS NOT NULL AND month_start IS NOT NULL,
        'city', city, NULL, city IS NOT NULL,
        'month', NULL, month_start, month_start IS NOT NULL,
        'all', NULL, NULL, true) AS (level, city, month_start, applies)"""
    zero_row = purchases.sparkSession.range(1, numPartitions=1).selectExpr(
        "0L AS transactions"
    )
    return (
        union_by_name([city_month_sketches, zero_row])
        .selectExpr(grouping_sets_expr, "transactions", "sketch")
        .filter("applies")
        .groupBy("level", "city", "month_start")
        .agg(
            total("transactions").alias("transactions"),
            F.expr("hll_sketch_estimate(hll_union_agg(sketch, true)) AS customers"),
        )
    )


def heavy_hitter_products(df: DataFrame) -> DataFrame:
    """Find each city's frequent products: all with at least 1% of its rows, none below 0.5%."""
    top_k_expr = f"approx_top_k(product_id, {round(1.5 / _HEAVY_HITTER_THRESHOLD)}, {_MAX_TRACKED_PRODUCTS})"
    return (
        df.dropna(subset=["city", "product_id"])
        .groupBy(standard_label(F.col("city")).alias("city"))
        .agg(F.expr("count(*) AS city_rows"), F.expr(f"{top_k_expr} AS candidates"))
        .selectExpr("*", "inline(candidates) AS (product_id, estimated_rows)")
        .filter(f"estimated_rows >= {_HEAVY_HITTER_THRESHOLD} * city_rows")
        .select("city", "product_id", "city_rows", "estimated_rows")
    )
