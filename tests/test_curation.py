"""Tests for the curation rules, using a dataset small enough to verify by hand."""

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.support import (
    FEED_1,
    FEED_2,
    catalog,
    feed,
    make_sale,
    make_product_sale,
    make_unioned_feeds,
    collect_sorted_rows,
)
from tillroll import CurationRules
from tillroll.analytics.dashboards import top_products
from tillroll.operators import validation
from tillroll.operators.catalog import upsert_catalog
from tillroll.operators.dedup import cleaning_funnel, get_rejected_rows
from tillroll.operators.frames import union_feeds
from tillroll.operators.imputation import impute_prices
from tillroll.operators.kpis import kpi_report
from tillroll.operators.profiling import null_density
from tillroll.plans.curation import curate, select_output_columns, report_unmatched
from tillroll.schemas import CURATED_COLUMNS, PRODUCT


@pytest.fixture(scope="module")
def rows(spark):
    return make_unioned_feeds(spark, FEED_1, FEED_2)


@pytest.fixture(scope="module")
def sales(spark, rows):
    return curate(rows, catalog(spark))


def test_curate_imputes_prices_deduplicates_and_computes_metrics(sales):
    columns = [
        "transaction_id",
        "price",
        "quantity",
        "category_prod",
        "revenue",
        "total_cost",
    ]
    assert collect_sorted_rows(sales, *columns, "profit") == [
        (1, 100, 2, "Electronics", 190, 160, 30),
        (2, 200, 1, "Furniture", 200, 120, 80),
        (3, 10, 3, "Clothing", 30, 15, 15),
        (4, 115, 1, None, 115, 69, 46),
        (5, 10, 1, "Clothing", 0, 5, -5),
        (6, 50, 2, "Home Appliances", None, 70, None),
        (7, None, 1, None, None, None, None),
        (9, 900, 1, "Electronics", 900, 720, 180),
    ]
    assert report_unmatched(sales) == 2


def test_physical_row_order_does_not_matter(spark, rows, sales):
    shuffled = rows.repartition(3).sortWithinPartitions(
        F.desc("feed"), F.desc("row_no")
    )
    assert collect_sorted_rows(
        select_output_columns(curate(shuffled, catalog(spark)))
    ) == collect_sorted_rows(select_output_columns(sales))


def test_kpis_count_null_revenue_as_zero_and_unmatched_products_only_in_totals(sales):
    report = {
        (kpi, label): value for kpi, label, value, _ in kpi_report(sales).collect()
    }
    assert {kpi: value for (kpi, label), value in report.items() if label == ""} == {
        "Total Revenue": 1435,
        "Total Transactions": 8,
        "Total Quantity Sold": 12,
        "Average Order Value": 179.375,
        "Total Discount Given": 35,
        "Total Profit": 346,
    }
    assert report["Revenue by Category", "Home Appliances"] == 0
    assert (
        sum(n for (kpi, _), n in report.items() if kpi == "Transactions by Category")
        == 6
    )


def test_top_product_ties_are_broken_alphabetically(spark):
    tied_sales = [
        make_sale(n, product_id=None, product_name=name)
        for n, name in enumerate("kjihgfedcba")
    ]
    report = kpi_report(curate(make_unioned_feeds(spark, tied_sales), catalog(spark)))
    top_df = report.filter("kpi = 'Top Products by Revenue'")
    assert collect_sorted_rows(top_df, "rank", "label") == list(
        enumerate("ABCDEFGHIJ", 1)
    )


def test_top_product_profit_is_rounded_once_after_aggregation(spark):
    sales = curate(
        make_unioned_feeds(spark, [make_sale(1, price="5.0251")]), catalog(spark)
    )
    assert collect_sorted_rows(sales, "profit") == [(Decimal("1.00502"),)]
    assert collect_sorted_rows(
        top_products(sales).filter("measure = 'profit'"), "value"
    ) == [(1.01,)]
    assert collect_sorted_rows(
        kpi_report(sales).filter("kpi = 'Most Profitable Products'"), "value"
    ) == [(1.01,)]


def test_kpi_totals_are_zero_for_empty_input(sales):
    report = dict(
        collect_sorted_rows(kpi_report(sales.filter("quantity > 99")), "kpi", "value")
    )
    assert (
        report.pop("Average Order Value") is None and list(report.values()) == [0] * 5
    )


def test_kpi_report_requires_category_column(sales):
    with pytest.raises(ValueError, match="category"):
        kpi_report(sales.drop("category_prod"))


@pytest.mark.parametrize("row_block", [1, 1000])
def test_rejected_rows_are_reported_and_counted(rows, row_block):
    assert collect_sorted_rows(get_rejected_rows(rows, row_block)) == [
        (1, 3, 3, "invalid_quantity", 2, 3),
        (2, 1, 1, "duplicate", 1, 1),
        (2, 2, 2, "duplicate", 1, 2),
        (2, 4, 8, "invalid_quantity", None, None),
    ]
    assert [value for _, value in cleaning_funnel(rows).collect()] == [12, 3, 2, 2, 8]


@pytest.mark.parametrize(
    "fill_all, unpriced", [(False, (None, "none")), (True, (8, "global"))]
)
def test_global_median_imputes_only_null_category_unless_fill_all(
    spark, fill_all, unpriced
):
    prices = [
        ("a", "0.0001"),
        ("a", "0.0002"),
        ("a", None),
        ("b", 8),
        ("b", 9),
        ("b", 50),
    ]
    prices += [(None, None), ("c", None)]
    records = [
        make_product_sale(n, None, category, price, 1, 0)
        for n, (category, price) in enumerate(prices)
    ]
    imputed_df = impute_prices(
        make_unioned_feeds(spark, records), catalog(spark), fill_all=fill_all
    )
    assert collect_sorted_rows(
        imputed_df.filter("price_source != 'own'"), "row_no", "price", "price_source"
    ) == [
        (3, Decimal("0.0002"), "category"),
        (7, 8, "global"),
        (8, *unpriced),
    ]


def test_curates_multiple_feeds_with_extra_columns_and_no_product_name(spark):
    feeds = [
        feed(spark, [make_sale(1), make_sale(n)]).drop("product_name", "order_note")
        for n in (2, 3, 4)
    ]
    feeds[2] = feeds[2].withColumn("till no.", F.lit("x"))
    curated_df = select_output_columns(curate(union_feeds(feeds), catalog(spark)))
    assert curated_df.columns == [*CURATED_COLUMNS, "till no."]
    assert collect_sorted_rows(
        curated_df, "transaction_id", "product_name_standardized", "`till no.`"
    ) == [
        (1, "TV", None),
        (2, "TV", None),
        (3, "TV", None),
        (4, "TV", "x"),
    ]


def test_curate_applies_custom_rules(spark):
    rules = CurationRules(
        {"ELEC": "Gadgets"}, {"Electronics": 0.125}, date_formats=["yyyy.MM.dd"]
    )
    df = make_unioned_feeds(spark, [make_sale(1, transaction_date="2021.05.06")])
    sales = curate(df, catalog(spark), rules=rules)
    assert collect_sorted_rows(
        sales, "category_trans", "total_cost", "transaction_date"
    ) == [("Gadgets", 12.5, datetime(2021, 5, 6))]


def test_validation_reports_first_error(spark):
    valid_df = feed(spark, [make_sale(1)])
    null_id_df = feed(spark, [make_sale(1), make_sale(None, quantity=0)])
    products = catalog(spark)
    cases = [
        (null_id_df, valid_df, products.drop("price"), validation.INVALID_SCHEMA),
        (null_id_df.drop("city"), valid_df, products, validation.MISSING_IDS),
        (
            valid_df.withColumnRenamed("city", "City"),
            null_id_df,
            products,
            validation.INVALID_SCHEMA,
        ),
        (
            valid_df,
            valid_df.withColumn("catalog", F.lit(1)),
            products,
            validation.INVALID_SCHEMA,
        ),
        (valid_df, null_id_df, products.union(products), validation.MISSING_IDS),
        (valid_df, valid_df, products.union(products), validation.DUPLICATE_PRODUCTS),
    ]
    for first_feed, second_feed, catalog_df, reason in cases:
        with pytest.raises(validation.InvalidInputError) as exc_info:
            validation.validate_inputs(
                {"first": first_feed, "second": second_feed}, catalog_df
            )
        assert exc_info.value.reason == reason
    validation.validate_inputs({"first": valid_df.drop("product_name")}, products)


def test_null_density_warns_only_above_25_percent(spark):
    df = spark.createDataFrame([(None, ""), ("a", " ")], "a string, b string")
    assert collect_sorted_rows(null_density(df)) == [(4, 1, 25.0, False)]
    assert collect_sorted_rows(null_density(df.filter("b = ''"))) == [
        (2, 1, 50.0, True)
    ]
    assert collect_sorted_rows(null_density(df.limit(0))) == [(0, 0, None, False)]


def test_catalog_upsert_is_idempotent(spark):
    early = datetime(2021, 1, 1)
    late = datetime(2021, 2, 1)
    changes = [(1, 1, "New", late), (2, 1, "Stale", early), (3, 1, "Undated", None)]
    updates = spark.createDataFrame(
        [*changes, (4, 9, None, None), (5, None, "No id", late)],
        "update_no bigint, product_id bigint, product_name string, updated_at timestamp_ntz",
    ).selectExpr("*", "string(NULL) AS category", "CAST(1 AS decimal(14,4)) AS price")
    first_upsert = upsert_catalog(catalog(spark), updates)
    changed = first_upsert.filter("action != 'unchanged'")
    assert collect_sorted_rows(changed, "product_id", "product_name", "action") == [
        (1, "New", "updated"),
        (9, None, "inserted"),
    ]
    second_upsert = upsert_catalog(first_upsert, updates).filter("action = 'unchanged'")
    assert collect_sorted_rows(second_upsert, *PRODUCT.names) == collect_sorted_rows(
        first_upsert, *PRODUCT.names
    )
