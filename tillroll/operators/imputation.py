"""Impute missing prices from the catalogue, falling back to the exact category median."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.catalog import attach_catalog
from tillroll.operators.frames import join_lookup
from tillroll.operators.order_statistics import histogram, medians
from tillroll.schemas import AMOUNT
from tillroll.storage import materialize


def fill_from_catalog(
    df: DataFrame, products: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Join the catalogue, fill null prices from it, and add ``price_source``."""
    source = """CASE WHEN price IS NOT NULL THEN 'own'
                     WHEN catalog.price IS NOT NULL THEN 'catalog'
                     ELSE 'none' END"""
    return attach_catalog(df, products, scope).withColumns(
        {
            "price": F.expr("coalesce(price, catalog.price)"),
            "price_source": F.expr(source),
        }
    )


def price_histogram(
    df: DataFrame, products: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Count occurrences of each price per raw category label, after filling from the catalogue."""
    prices = df.select(*scope, "product_id", "category", "price")
    return histogram(
        fill_from_catalog(prices, products, scope), [*scope, "category"], "price"
    )


def _overall_medians(counts: DataFrame, scope: Sequence[str]) -> DataFrame:
    overall_counts = counts.groupBy(*scope, "price").agg(
        F.expr("sum(occurrences) AS occurrences")
    )
    return medians(overall_counts, scope, "price").selectExpr(
        *scope, "median AS overall"
    )


def _select_fallbacks(
    medians_df: DataFrame, scope: Sequence[str], overall_median: Column
) -> DataFrame:
    source = F.when(F.expr("median IS NOT NULL"), "category").otherwise("global")
    price = F.coalesce("median", overall_median).cast(AMOUNT)
    return medians_df.select(
        *scope, "category", price.alias("_fallback"), source.alias("_fallback_source")
    ).filter("_fallback IS NOT NULL")


def compute_fallback_prices(
    counts: DataFrame, scope: Sequence[str] = (), fill_all: bool = False
) -> DataFrame:
    """Compute a fallback price for each category with null prices in a :func:`price_histogram`.

    The fallback is the category median. If there is none, the overall median is used for the null
    category or, with ``fill_all``, for any category; it is computed only when needed. The result
    is read from a materialized table, so joining it does not shuffle the transactions unless it
    is too large to broadcast.
    """
    counts = materialize(counts, "price-counts")
    by_category = medians(counts, [*scope, "category"], "price").filter("missing > 0")
    medians_df = materialize(by_category, "category-medians")
    can_use_overall = F.lit(True) if fill_all else F.expr("category IS NULL")
    missing_medians = medians_df.filter("median IS NULL").filter(can_use_overall)
    if missing_medians.isEmpty():
        return _select_fallbacks(medians_df, scope, F.lit(None))

    if scope:
        affected_counts = counts.join(
            missing_medians.select(*scope), list(scope), "left_semi"
        )
        medians_df = join_lookup(
            medians_df, _overall_medians(affected_counts, scope), scope
        )
        overall_median = F.col("overall")
    else:
        overall_median = _overall_medians(counts, scope).scalar()
    return materialize(
        _select_fallbacks(medians_df, scope, F.when(can_use_overall, overall_median)),
        "fallback-prices",
    )


def fill_from_medians(
    df: DataFrame, fallbacks: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Fill prices that are still null after :func:`fill_from_catalog` with category fallbacks."""
    source = "if(price IS NULL, coalesce(_fallback_source, 'none'), price_source)"
    return (
        join_lookup(df, fallbacks, [*scope, "category"])
        .withColumns(
            {
                "price": F.expr("coalesce(price, _fallback)"),
                "price_source": F.expr(source),
            }
        )
        .drop("_fallback", "_fallback_source")
    )


def impute_prices(
    df: DataFrame,
    products: DataFrame,
    *,
    evidence: DataFrame | None = None,
    scope: Sequence[str] = (),
    fill_all: bool = False,
) -> DataFrame:
    """Impute null prices and record the origin of each price in ``price_source``.

    The sources are ``own``, ``catalog``, ``category``, ``global`` and ``none``. Medians are
    computed over ``evidence``, which defaults to ``df``. Passing the raw feeds as ``evidence`` lets
    a caller filter rows first without changing the imputed prices.
    """
    counts = price_histogram(df if evidence is None else evidence, products, scope)
    fallbacks = compute_fallback_prices(counts, scope, fill_all)
    return fill_from_medians(fill_from_catalog(df, products, scope), fallbacks, scope)
