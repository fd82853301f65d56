"""Customer and market basket analysis."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillroll.analytics import baskets, customers
from tillroll.queries import inputs

SCORING_DATE = date(2022, 1, 1)


def customer_rfm(
    spark: SparkSession,
    data_dir: str,
    as_of: date = SCORING_DATE,
    curated_dir: str | None = None,
) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return customers.rfm_scores(inputs.sales(spark, data_dir, curated_dir), as_of)


def customer_cohort_retention(
    spark: SparkSession, data_dir: str, curated_dir: str | None = None
) -> DataFrame:
    """Compute monthly customer retention, with cohorts defined by first-purchase month."""
    return customers.cohort_retention(
        inputs.read_purchases(spark, data_dir, curated_dir)
    )


def customer_identity_clusters(
    spark: SparkSession, data_dir: str, salt: str | None = None
) -> DataFrame:
    """Cluster customer ids linked by a shared masked email or phone number."""
    return customers.identity_clusters(inputs.read_raw_feeds(spark, data_dir), salt)


def product_affinity(
    spark: SparkSession, data_dir: str, curated_dir: str | None = None
) -> DataFrame:
    """Find product pairs that are bought together and measure their association strength."""
    return baskets.product_pairs(inputs.read_purchases(spark, data_dir, curated_dir))


def frequent_product_sets(
    spark: SparkSession, data_dir: str, curated_dir: str | None = None
) -> DataFrame:
    """Find frequent itemsets of any size among products bought together."""
    return baskets.frequent_product_sets(
        inputs.read_purchases(spark, data_dir, curated_dir)
    )
