"""Data quality reports on mismatches between transactions and the product catalogue."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.config import DEFAULT_RULES, CurationRules
from tillroll.functions.money import total
from tillroll.functions.text import standard_product_name
from tillroll.operators.catalog import (
    UNMATCHED_CONDITION,
    attach_catalog,
    resolve_products,
)
from tillroll.operators.dedup import deduplicate_transactions
from tillroll.operators.frames import cast_to_double, join_lookup
from tillroll.operators.imputation import impute_prices
from tillroll.operators.metrics import add_metrics
from tillroll.operators.name_matching import find_nearest_names
from tillroll.operators.order_statistics import histogram, medians
from tillroll.operators.standardize import normalize_product_names, standardize_labels
from tillroll.schemas import PRODUCT
from tillroll.storage import materialize


def unmatched_products(sales_df: DataFrame, products: DataFrame) -> DataFrame:
    """Return product ids that have no catalogue name, with the reason and their sales totals."""
    unmatched_totals_df = (
        sales_df.filter(UNMATCHED_CONDITION)
        .groupBy("product_id")
        .agg(
            F.expr("count(*) AS transactions"),
            total("quantity").alias("quantity"),
            total("revenue").cast("double").alias("revenue"),
        )
    )
    reason_expr = """CASE WHEN product_id IS NULL THEN 'no_product_id'
                     WHEN catalog IS NULL THEN 'not_listed'
                     ELSE 'listed_without_name' END AS reason"""
    return attach_catalog(unmatched_totals_df, products).selectExpr(
        "product_id", reason_expr, "transactions", "quantity", "revenue"
    )


def catalog_mismatches(
    raw_df: DataFrame, products: DataFrame, rules: CurationRules = DEFAULT_RULES
) -> DataFrame:
    """Count transactions with a mismatched name, category or price for each catalogue product."""

    def normalize(df: DataFrame) -> DataFrame:
        return standardize_labels(
            normalize_product_names(df.select(*PRODUCT.names)), rules
        )

    conditions = {
        "transactions": "true",
        "name_mismatches": "product_name != catalog.product_name",
        "category_mismatches": "category != catalog.category",
        "price_above": "price > catalog.price",
        "price_below": "price < catalog.price",
    }
    counts_df = (
        attach_catalog(normalize(deduplicate_transactions(raw_df)), normalize(products))
        .groupBy("product_id")
        .agg(
            *[
                F.expr(f"count_if({condition}) AS {name}")
                for name, condition in conditions.items()
            ]
        )
    )
    return (
        products.select("product_id")
        .join(counts_df, "product_id", "left")
        .fillna(0, list(conditions))
    )


def _normalised_product_name() -> Column:
    return F.lower(F.trim(standard_product_name(F.col("product_name"))))


def fuzzy_match_orphans(raw_df: DataFrame, products: DataFrame) -> DataFrame:
    """Fuzzy-match the names on rows without a known product id against the catalogue."""
    name_counts_df = (
        raw_df.join(products, "product_id", "left_anti")
        .groupBy("product_name")
        .count()
        .dropna()
    )
    normalized_df = name_counts_df.groupBy(
        _normalised_product_name().alias("name")
    ).agg(F.expr("sum(count) AS row_count"))
    orphans_df = materialize(normalized_df, "orphan-names").filter("name != ''")
    catalog_names_df = products.select(
        _normalised_product_name().alias("known_name"), F.expr("product_id AS known_id")
    )
    matches_df = find_nearest_names(
        orphans_df, catalog_names_df.filter("known_name != ''")
    )
    return orphans_df.join(matches_df, "name", "left").selectExpr(
        "name AS orphan_name", "row_count", "known_id AS product_id", "distance"
    )


def price_outliers(raw_df: DataFrame, factor: int = 3) -> DataFrame:
    """Return transactions priced more than ``factor`` times above or below the product's exact median."""
    deduplicated_df = (
        deduplicate_transactions(raw_df)
        .select("transaction_id", "product_id", "price")
        .dropna()
    )
    prices_df = materialize(deduplicated_df, "prices")
    medians_df = medians(
        histogram(prices_df, ["product_id"], "price"), ["product_id"], "price"
    )
    positive_medians_df = materialize(
        medians_df.filter("median > 0"), "product-medians"
    )
    price, median = F.col("price"), F.col("median")
    direction = F.when(price > median * factor, "high").when(
        price * factor < median, "low"
    )
    return (
        join_lookup(prices_df, positive_medians_df, ["product_id"], "inner")
        .select(
            *prices_df.columns, median.cast("double").alias("median_price"), direction
        )
        .toDF(*prices_df.columns, "median_price", "direction")
        .filter("direction IS NOT NULL")
    )


def restate_sales(
    raw_df: DataFrame,
    old_products: DataFrame,
    new_products: DataFrame,
    rules: CurationRules = DEFAULT_RULES,
) -> DataFrame:
    """Return old and new values for sales whose price, name or category changes with the catalogue.

    Deduplication does not depend on the catalogue, so it runs once and each row is evaluated
    against both catalogue versions in turn. This avoids joining two curated tables.
    """
    source_columns = {
        "price": "price",
        "name": "product_name_standardized",
        "category": "category_prod",
        "revenue": "revenue",
        "profit": "profit",
    }

    def apply_catalog(
        sales_df: DataFrame, products: DataFrame, version: str
    ) -> DataFrame:
        imputed_df = impute_prices(
            sales_df.select("*", "sale.*"),
            products,
            evidence=raw_df,
            fill_all=rules.fill_all_prices,
        )
        return add_metrics(
            resolve_products(normalize_product_names(imputed_df)), rules
        ).selectExpr(
            *sales_df.columns,
            *[
                f"{source} AS {version}_{name}"
                for name, source in source_columns.items()
            ],
        )

    deduplicated_df = deduplicate_transactions(raw_df).select(
        "transaction_id", F.struct(*PRODUCT.names, "quantity", "discount").alias("sale")
    )
    comparison_df = apply_catalog(
        apply_catalog(deduplicated_df, old_products, "old"), new_products, "new"
    )
    unchanged_condition = " AND ".join(
        f"old_{name} <=> new_{name}" for name in ("price", "name", "category")
    )
    changed_df = comparison_df.filter(f"NOT ({unchanged_condition})").select(
        "transaction_id",
        *[f"{version}_{name}" for name in source_columns for version in ("old", "new")],
    )
    return cast_to_double(
        changed_df, "old_revenue", "new_revenue", "old_profit", "new_profit"
    )
