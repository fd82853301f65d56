"""Business KPIs and dashboard tables. All include sales regardless of payment status."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.analytics import dashboards, trends
from tillroll.operators import kpis, metrics
from tillroll.operators.frames import cast_to_double
from tillroll.queries import inputs

_MONTH = ("transaction_year", "transaction_month")


def _aggregate_performance(
    sales: DataFrame, *dimensions: str, keep_nulls: bool = False
) -> DataFrame:
    measures_df = kpis.aggregate_measures(sales, *dimensions, keep_nulls=keep_nulls)
    amount_cols = ("revenue", "profit")
    return cast_to_double(
        measures_df.select(*dimensions, "transactions", *amount_cols), *amount_cols
    )


def kpi_report(
    spark: SparkSession, data_dir: str, curated_dir: str | None = None
) -> DataFrame:
    """Return all 16 business KPIs in long format."""
    return kpis.kpi_report(inputs.sales(spark, data_dir, curated_dir))


def kpi_totals(
    spark: SparkSession, data_dir: str, curated_dir: str | None = None
) -> DataFrame:
    """Return the six headline KPIs in a single row."""
    return kpis.aggregate_measures(
        inputs.sales(spark, data_dir, curated_dir)
    ).selectExpr(
        "double(revenue) AS total_revenue",
        "transactions AS total_transactions",
        "quantity AS total_quantity",
        "average_order_value",
        "double(discount) AS total_discount",
        "double(profit) AS total_profit",
    )


def category_performance(
    spark: SparkSession, data_dir: str, curated_dir: str | None = None
) -> DataFrame:
    """Aggregate transactions, revenue, profit, quantity and average price by catalog category."""
    measures_df = kpis.aggregate_measures(
        inputs.sales(spark, data_dir, curated_dir), "category_prod"
    )
    return cast_to_double(measures_df, "revenue", "profit", "avg_price").selectExpr(
        "category_prod AS category",
        "transactions",
        "revenue",
        "profit",
        "quantity",
        "avg_price",
    )


def city_performance(
    spark: SparkSession, data_dir: str, curated_dir: str | None = None
) -> DataFrame:
    """Aggregate transactions, revenue and profit by city."""
    return _aggregate_performance(inputs.sales(spark, data_dir, curated_dir), "city")


def payment_performance(
    spark: SparkSession, data_dir: str, curated_dir: str | None = None
) -> DataFrame:
    """Aggregate transactions, revenue and profit by payment method and status, including nulls."""
    sales_df = inputs.sales(spark, data_dir, curated_dir)
    return _aggregate_performance(
        sales_df, "payment_method", "payment_status", keep_nulls=True
    )


def monthly_trends(
    spark: SparkSession, data_dir: str, curated_dir: str | None = None
) -> DataFrame:
    """Aggregate transactions, revenue and profit by calendar month."""
    return _aggregate_performance(inputs.sales(spark, data_dir, curated_dir), *_MONTH)


def top_products(
    spark: SparkSession, data_dir: str, curated_dir: str | None = None
) -> DataFrame:
    """Return the top 10 products by revenue, by quantity and by profit."""
    return dashboards.top_products(inputs.sales(spark, data_dir, curated_dir))


def top_categories_and_cities(
    spark: SparkSession, data_dir: str, curated_dir: str | None = None
) -> DataFrame:
    """Return the top three categories and top three cities by revenue."""
    return dashboards.top_labels(
        inputs.sales(spark, data_dir, curated_dir), ["category", "city"]
    )


def top_products_per_city_month(
    spark: SparkSession, data_dir: str, curated_dir: str | None = None
) -> DataFrame:
    """Return the top 10 products by revenue for each city and month."""
    sales_df = inputs.sales(spark, data_dir, curated_dir)
    return dashboards.top_products_within(sales_df, ["city", *_MONTH])


def revenue_share(
    spark: SparkSession, data_dir: str, curated_dir: str | None = None
) -> DataFrame:
    """Compute revenue and percentage share by category, city, payment method and payment status."""
    return dashboards.revenue_share(inputs.sales(spark, data_dir, curated_dir))


def discount_performance(
    spark: SparkSession, data_dir: str, curated_dir: str | None = None
) -> DataFrame:
    """Aggregate revenue, profit and losses by category and discount band, where neither is null."""
    return dashboards.discount_bands(inputs.sales(spark, data_dir, curated_dir))


def dashboard_cube(
    spark: SparkSession, data_dir: str, curated_dir: str | None = None
) -> DataFrame:
    """Build a cube of dashboard measures over the month, category, city and payment dimensions."""
    return dashboards.build_filter_cube(inputs.sales(spark, data_dir, curated_dir))


def profit_flat_cost(
    spark: SparkSession, data_dir: str, curated_dir: str | None = None
) -> DataFrame:
    """Compare each transaction's profit at a flat 40% cost with the per-category cost model."""
    restated_df = metrics.with_flat_cost(
        inputs.sales(spark, data_dir, curated_dir)
    ).select(
        "transaction_id",
        "revenue",
        "total_cost",
        "profit",
        "profit_margin_pct",
        "profit_change",
    )
    return cast_to_double(
        restated_df, "revenue", "total_cost", "profit", "profit_change"
    )


def profit_floored(
    spark: SparkSession, data_dir: str, curated_dir: str | None = None
) -> DataFrame:
    """Return each transaction's profit floored at zero, along with the loss this excludes."""
    amount_cols = ("revenue", "total_cost", "profit", "hidden_loss")
    sales_df = inputs.sales(spark, data_dir, curated_dir)
    floored_df = cast_to_double(metrics.with_floored_profit(sales_df), *amount_cols)
    return floored_df.select("transaction_id", *amount_cols, "profit_margin_pct")


def weekly_product_trends(
    spark: SparkSession, data_dir: str, curated_dir: str | None = None
) -> DataFrame:
    """Compute weekly revenue per product, with week-over-week, four-week and cumulative metrics."""
    return trends.weekly_product_trends(inputs.sales(spark, data_dir, curated_dir))


def daily_revenue_anomalies(
    spark: SparkSession, data_dir: str, curated_dir: str | None = None
) -> DataFrame:
    """Find days on which a city's revenue deviates sharply from its previous four weeks."""
    return trends.daily_revenue_anomalies(inputs.sales(spark, data_dir, curated_dir))


def seasonality_index(
    spark: SparkSession, data_dir: str, curated_dir: str | None = None
) -> DataFrame:
    """Compute the seasonality of each category's daily quantity by month of year and by weekday."""
    return trends.seasonality(inputs.sales(spark, data_dir, curated_dir, medians=False))
