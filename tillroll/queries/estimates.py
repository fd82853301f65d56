"""Approximate aggregations for datasets where exact results are too expensive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.analytics import sketches
from tillroll.operators.profiling import estimate_cardinality
from tillroll.queries import inputs


def approx_category_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median price per raw category, for low-cost price imputation."""
    return sketches.approximate_category_medians(*inputs.checked(spark, data_dir))


def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customer counts per city and month, with subtotals."""
    return sketches.approximate_distinct_customers(
        inputs.read_purchases(spark, data_dir)
    )


def approx_order_value_quantiles(
    spark: SparkSession, data_dir: str, curated_dir: str | None = None
) -> DataFrame:
    """Estimate order value percentiles per category, since the mean does not show the spread."""
    return sketches.order_value_percentiles(inputs.sales(spark, data_dir, curated_dir))


def approx_heavy_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each city's most frequent products in the raw feeds, with a bounded count error."""
    return sketches.heavy_hitter_products(inputs.read_raw_feeds(spark, data_dir))


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct values in every raw column."""
    return estimate_cardinality(inputs.read_run_tables(spark, data_dir))
