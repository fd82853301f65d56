"""Sales trends. Windows run over daily or weekly aggregates to avoid skew from best sellers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import week_start
from tillroll.functions.money import safe_divide, total
from tillroll.operators.frames import union_by_name
from tillroll.operators.kpis import aggregate_measures
from tillroll.storage import materialize

# Number of periods in each seasonal cycle.
_SEASONAL_PERIODS = {"month": 12, "weekday": 7}


def _with_sale_day(sales: DataFrame) -> DataFrame:
    return sales.withColumn("sale_day", F.expr("date(transaction_date)"))


def weekly_product_trends(sales: DataFrame) -> DataFrame:
    """Return weekly revenue per product with prior-week, rolling 4-week and cumulative totals."""
    sales_with_week = sales.withColumn(
        "week_start", week_start(F.col("transaction_date"))
    )
    product_window = Window.partitionBy("product_id").orderBy(F.unix_date("week_start"))

    def sum_revenue_between(start_offset_days: int, end_offset_days: int) -> Column:
        window_frame = product_window.rangeBetween(start_offset_days, end_offset_days)
        return F.coalesce(
            F.sum("revenue").over(window_frame).cast("double"), F.lit(0.0)
        )

    return aggregate_measures(sales_with_week, "product_id", "week_start").select(
        "product_id",
        "week_start",
        "quantity",
        F.expr("double(revenue) AS revenue"),
        sum_revenue_between(-7, -7).alias("previous_revenue"),
        sum_revenue_between(-21, 0).alias("revenue_4_weeks"),
        sum_revenue_between(Window.unboundedPreceding, 0).alias("revenue_to_date"),
    )


def daily_revenue_anomalies(
    sales: DataFrame,
    lookback_days: int = 28,
    min_baseline_days: int = 14,
    threshold: float = 3.0,
) -> DataFrame:
    """Flag daily revenue anomalies per city by z-score against a trailing trading-day baseline."""
    baseline_window = (
        Window.partitionBy("city")
        .orderBy(F.unix_date("sale_day"))
        .rangeBetween(-lookback_days, -1)
    )
    baseline_days = F.count("*").over(baseline_window)
    baseline_mean = safe_divide(F.sum("revenue").over(baseline_window), baseline_days)
    revenue = F.col("revenue").cast("double")
    # Detect a constant baseline on the exact decimals; a floating-point stddev may not be 0.
    has_variance = F.min("revenue").over(baseline_window) < F.max("revenue").over(
        baseline_window
    )
    z_score = F.try_divide(
        revenue - baseline_mean, F.stddev_samp(revenue).over(baseline_window)
    )
    return (
        aggregate_measures(_with_sale_day(sales), "city", "sale_day")
        .select(
            "city",
            "sale_day",
            revenue.alias("revenue"),
            baseline_days.cast("int").alias("baseline_days"),
            baseline_mean.alias("baseline_mean"),
            F.when((baseline_days >= min_baseline_days) & has_variance, z_score).alias(
                "z_score"
            ),
        )
        .withColumn(
            "is_anomaly", F.coalesce(F.abs("z_score") > threshold, F.lit(False))
        )
    )


def seasonality(sales: DataFrame) -> DataFrame:
    """Compute each category's seasonal index by month and by weekday.

    The index is the quantity per trading day relative to the category's average. A trading day is
    any day with a sale, so a category scores 0 in a period in which only other categories sold.
    """
    dated_sales = _with_sale_day(sales).filter("sale_day IS NOT NULL")
    daily_totals = dated_sales.groupBy(
        F.expr("category_prod AS category"), "sale_day"
    ).agg(total("quantity").alias("quantity"))
    daily = materialize(daily_totals, "daily-quantities").selectExpr(
        "*",
        "stack(2, 'month', month(sale_day), 'weekday', weekday(sale_day) + 1)"
        " AS (period_type, period)",
    )
    period_keys = ["period_type", "period"]
    day_counts = daily.groupBy(*period_keys).agg(
        F.count_distinct("sale_day").alias("trading_days")
    )
    category_sales = daily.filter("category IS NOT NULL")
    num_periods = F.create_map(
        *[F.lit(x) for pair in _SEASONAL_PERIODS.items() for x in pair]
    )
    period_spine = (
        category_sales.select("category", "period_type")
        .distinct()
        .withColumn(
            "period", F.explode(F.sequence(F.lit(1), num_periods[F.col("period_type")]))
        )
    )
    window = Window.partitionBy("category", "period_type")
    avg_quantity = safe_divide(
        F.sum("quantity").over(window), F.sum("trading_days").over(window)
    )
    return (
        union_by_name([category_sales, period_spine])
        .groupBy("category", *period_keys)
        .agg(total("quantity").alias("quantity"))
        .join(day_counts, period_keys)
        .select("category", *period_keys, "trading_days", "quantity")
        .withColumn(
            "seasonal_index",
            safe_divide(F.expr("quantity / trading_days"), avg_quantity),
        )
    )
