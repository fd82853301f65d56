"""Join the product catalogue to transactions and upsert catalogue updates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.frames import join_lookup, union_by_name
from tillroll.schemas import TEXT

UNMATCHED_CONDITION = "product_name_prod IS NULL"


def attach_catalog(
    rows: DataFrame, products: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Left join the catalogue as a ``catalog`` struct column, null for unmatched products.

    Price imputation and enrichment both read this struct, so they share one join. The catalogue
    must be unique on ``product_id`` to preserve the row count. If the input ids are strings,
    numeric catalogue ids are cast to string and must match exactly.
    """
    if rows.schema["product_id"].dataType == TEXT:
        products = products.withColumn("product_id", F.col("product_id").cast(TEXT))
    lookup = products.selectExpr(
        *scope, "product_id", "struct(product_name, category, price) AS catalog"
    )
    return join_lookup(rows, lookup, [*scope, "product_id"])


def resolve_products(rows: DataFrame) -> DataFrame:
    """Expose the name and category from both the transaction (``_trans``) and catalogue (``_prod``).

    ``product_name_standardized`` prefers the catalogue name, which is used without cleaning.
    """
    resolved_columns = {
        "product_name_prod": F.expr("catalog.product_name"),
        "category_prod": F.expr("catalog.category"),
        "product_name_standardized": F.expr(
            "coalesce(catalog.product_name, product_name_trans)"
        ),
    }
    column_renames = {
        "product_name": "product_name_trans",
        "category": "category_trans",
    }
    return (
        rows.withColumnsRenamed(column_renames)
        .withColumns(resolved_columns)
        .drop("catalog")
    )


def upsert_catalog(products: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert full-row updates into the catalogue and record each product's outcome in ``action``.

    The update with the latest ``updated_at`` wins, with ties broken by the highest ``update_no``,
    so late-arriving updates never overwrite newer ones. Null product ids are dropped.
    """
    attributes = "struct(product_name, category, price)"
    versions = union_by_name(
        [
            products.selectExpr("product_id", f"{attributes} AS stored"),
            updates.selectExpr(
                "product_id",
                f"struct(updated_at, update_no, {attributes} AS entry) AS change",
            ),
        ]
    )
    return (
        versions.filter("product_id IS NOT NULL")
        .groupBy("product_id")
        .agg(F.max("stored").alias("stored"), F.max("change").alias("change"))
        .withColumn("entry", F.coalesce("change.entry", "stored"))
        .selectExpr(
            "product_id",
            "entry.*",
            "change.update_no",
            """CASE WHEN stored IS NULL THEN 'inserted'
                    WHEN entry <=> stored THEN 'unchanged'
                    ELSE 'updated' END AS action""",
        )
    )
