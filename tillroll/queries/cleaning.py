"""Queries that run each cleaning and enrichment step in isolation on the raw feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import dedup, imputation, standardize
from tillroll.operators.catalog import attach_catalog, resolve_products
from tillroll.operators.frames import cast_to_double
from tillroll.operators.metrics import EXACT_METRICS, add_calendar, add_metrics
from tillroll.plans.curation import report_unmatched
from tillroll.queries import inputs
from tillroll.queries.ingestion import union_feeds
from tillroll.schemas import BUSINESS_KEY, LOAD_ORDER, PII_COLUMNS


def _read_feed_columns(spark: SparkSession, data_dir: str, *names: str) -> DataFrame:
    return inputs.read_raw_feeds(spark, data_dir).select(*LOAD_ORDER, *names)


def impute_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing prices and return the price and price source of every feed row."""
    feeds_df, catalog_df = inputs.checked(spark, data_dir)
    return imputation.impute_prices(feeds_df, catalog_df).select(
        *LOAD_ORDER, "price", "price_source"
    )


def impute_prices_fill_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return imputed prices for all null-price rows, with the global median as final fallback."""
    feeds_df, catalog_df = inputs.checked(spark, data_dir)
    null_price_df = feeds_df.filter("price IS NULL")
    imputed_df = imputation.impute_prices(
        null_price_df, catalog_df, evidence=feeds_df, fill_all=True
    )
    return imputed_df.select(*LOAD_ORDER, "price", "price_source")


def dedup_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate identical rows, keeping the first of each group with its count."""
    return dedup.deduplicate_with_counts(inputs.read_raw_feeds(spark, data_dir))


def dedup_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate by transaction id, keeping the first row with a positive quantity unchanged."""
    return dedup.deduplicate_transactions(union_feeds(spark, data_dir))


def dedup_business_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the first row per customer, product, date, quantity and price, regardless of its id."""
    return dedup.deduplicate_with_counts(
        inputs.read_raw_feeds(spark, data_dir), BUSINESS_KEY, ["transaction_id"]
    )


def standardize_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the category, city and payment labels of every feed row."""
    labels_df = _read_feed_columns(
        spark, data_dir, "category", *standardize.LABEL_COLUMNS
    )
    return standardize.standardize_labels(labels_df)


def normalize_product_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the product name of every feed row."""
    return standardize.normalize_product_names(
        _read_feed_columns(spark, data_dir, "product_name")
    )


def parse_mixed_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each feed row's date as a timestamp and add its year, month, ISO week and weekday."""
    return add_calendar(
        standardize.parse_dates(_read_feed_columns(spark, data_dir, "transaction_date"))
    )


def mask_pii(spark: SparkSession, data_dir: str, salt: str | None = None) -> DataFrame:
    """Mask each feed row's name, email and phone with salted hashes usable as join keys."""
    pii_df = _read_feed_columns(spark, data_dir, "transaction_id", *PII_COLUMNS)
    return standardize.mask_personal_data(pii_df, salt)


def enrich_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each feed row with the catalog's product name and category, keeping its own too."""
    feeds_df, catalog_df = inputs.checked(spark, data_dir)
    standardized_df = standardize.standardize_labels(
        standardize.normalize_product_names(feeds_df)
    )
    joined_df = attach_catalog(standardized_df, catalog_df).withColumn(
        "listed", F.isnotnull("catalog")
    )
    enriched_df = resolve_products(
        joined_df.select(
            *LOAD_ORDER, "product_id", "listed", "product_name", "category", "catalog"
        )
    )
    report_unmatched(enriched_df)
    return enriched_df


def transaction_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feed row's revenue, cost, profit, margin and discount rate from raw amounts."""
    feeds_df, catalog_df = inputs.checked(spark, data_dir)
    joined_df = attach_catalog(feeds_df, catalog_df).selectExpr(
        "*", "catalog.category AS category_prod"
    )
    metrics_df = cast_to_double(add_metrics(joined_df), *EXACT_METRICS)
    return metrics_df.select(
        *LOAD_ORDER, *EXACT_METRICS, "profit_margin_pct", "discount_rate"
    )
