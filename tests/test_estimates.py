"""Tests that approximate queries stay within their documented error bounds."""

from pathlib import Path

import pandas as pd
import pytest

from tests.support import connect_duckdb
from tillroll.analytics.sketches import heavy_hitter_products
from tillroll.queries import estimates


def test_approx_category_medians_are_within_one_percent_rank_error(spark, sample_dir):
    prices = dict(
        connect_duckdb(sample_dir)
        .sql("""SELECT r.category, list(coalesce(r.price, p.price))
               FROM (FROM retail_data1 UNION ALL BY NAME FROM retail_data2) r
               LEFT JOIN product_details p USING (product_id) GROUP BY ALL""")
        .fetchall()
    )
    result = estimates.approx_category_medians(spark, sample_dir).collect()
    assert len(result) == len(prices)
    for category, non_null_count, null_count, median in result:
        non_null_prices = [price for price in prices[category] if price is not None]
        assert (non_null_count, null_count) == (
            len(non_null_prices),
            len(prices[category]) - len(non_null_prices),
        )
        assert (median is None) == (not non_null_prices)
        assert sum(price <= median for price in non_null_prices) >= 0.49 * len(
            non_null_prices
        )
        assert sum(price >= median for price in non_null_prices) >= 0.49 * len(
            non_null_prices
        )


def assert_bounded_heavy_hitters(result: list, input_pdf: pd.DataFrame) -> None:
    city_counts = input_pdf.groupby("city").size()
    product_counts = input_pdf.groupby(["city", "product_id"]).size()
    shares = product_counts.div(city_counts, level="city")
    reported = {(row.city, row.product_id) for row in result}
    assert len(reported) == len(result)
    assert (
        set(shares.index[shares >= 0.01])
        <= reported
        <= set(shares.index[shares >= 0.005])
    )
    for city, product, city_rows, estimate in result:
        assert city_rows == city_counts[city]
        assert abs(estimate - product_counts[city, product]) <= 0.005 * city_rows


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    product_expr = "CASE WHEN id % 100 = 0 THEN -1 WHEN id % 250 = 1 THEN -2 ELSE id END AS product_id"
    df = spark.range(200_000).selectExpr("'Springfield' AS city", product_expr)
    assert_bounded_heavy_hitters(heavy_hitter_products(df).collect(), df.toPandas())


def test_approx_column_cardinality_is_within_five_percent(spark, sample_dir):
    result = estimates.approx_column_cardinality(spark, sample_dir).collect()
    assert len(result) == 15 + 16 + 4
    for table, column, non_null_count, distinct_count in result:
        values = pd.read_parquet(
            Path(sample_dir, f"{table}.parquet"), columns=[column]
        )[column]
        assert distinct_count <= non_null_count == values.count()
        assert distinct_count == pytest.approx(values.nunique(), rel=0.05, abs=1)
