"""Data quality reports on rows dropped by cleaning and mismatches between feeds and catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.analytics import catalog_quality, feed_quality
from tillroll.operators.dedup import cleaning_funnel
from tillroll.plans.intake import quarantine_rejected_rows
from tillroll.queries import inputs
from tillroll.queries.curation import product_catalog_upsert


def quality_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows loaded, prices imputed, rows dropped and rows exported."""
    return cleaning_funnel(inputs.read_raw_feeds(spark, data_dir))


def cleaning_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row count, order count, revenue and average order value after each cleaning step."""
    return feed_quality.cleaning_impact(*inputs.checked(spark, data_dir))


def resent_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate workbook uploads, whose sales would otherwise be double-counted."""
    return feed_quality.duplicate_uploads(inputs.read_uploads(spark, data_dir))


def rejected_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine each row dropped by cleaning, with the reason and the row retained instead."""
    feeds_df = inputs.read_raw_feeds(spark, data_dir)
    return quarantine_rejected_rows(
        feeds_df, inputs.resolve_output_dir(spark, output_dir)
    )


def feed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile transactions between the two source systems and report the revenue difference."""
    return feed_quality.reconcile_feeds(*inputs.checked(spark, data_dir))


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the columns with conflicting values for each duplicate transaction id."""
    return feed_quality.duplicate_conflicts(inputs.read_raw_feeds(spark, data_dir))


def duplicate_transaction_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster transaction ids that refer to the same sale, linking rows by id or business key."""
    return feed_quality.duplicate_sale_clusters(inputs.read_raw_feeds(spark, data_dir))


def label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw variants of each standard label, to find abbreviations that need an alias."""
    return feed_quality.label_variants(inputs.read_raw_feeds(spark, data_dir))


def late_arrival_impact(
    spark: SparkSession, data_dir: str, curated_dir: str | None = None
) -> DataFrame:
    """Measure how much of each month's sales data arrived after month end."""
    return feed_quality.late_arrivals(inputs.sales(spark, data_dir, curated_dir))


def unmatched_products(
    spark: SparkSession, data_dir: str, curated_dir: str | None = None
) -> DataFrame:
    """Report product ids with no catalog name, along with their sales totals."""
    sales_df = inputs.sales(spark, data_dir, curated_dir)
    return catalog_quality.unmatched_products(sales_df, inputs.catalog(spark, data_dir))


def catalog_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report transactions whose name, category or price differs from the catalog, per product."""
    return catalog_quality.catalog_mismatches(*inputs.checked(spark, data_dir))


def match_orphan_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match rows with an unknown product id to the closest catalog name within edit distance 2."""
    feeds_df = inputs.read_raw_feeds(spark, data_dir)
    return catalog_quality.fuzzy_match_orphans(
        feeds_df, inputs.catalog(spark, data_dir)
    )


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions priced above three times their product's median or below a third of it."""
    return catalog_quality.price_outliers(inputs.read_raw_feeds(spark, data_dir))


def restate_after_catalog_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the curated transactions changed by catalog updates, with old and new values."""
    feeds_df, catalog_df = inputs.checked(spark, data_dir)
    return catalog_quality.restate_sales(
        feeds_df, catalog_df, product_catalog_upsert(spark, data_dir)
    )
