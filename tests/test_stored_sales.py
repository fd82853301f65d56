"""Tests that curate_and_store produces the curated output without shuffling full rows."""

from tests.support import (
    FEED_1,
    FEED_2,
    catalog,
    make_sales_with_notes,
    measure_shuffle_bytes,
    make_unioned_feeds,
    collect_sorted_rows,
)
from tillroll.plans.curation import curate, curate_and_store, stored


def test_stored_sales_match_curated_rows_with_duplicated_input(spark):
    df = make_unioned_feeds(spark, FEED_1, FEED_2)
    args = df.union(df), catalog(spark)
    actual = curate_and_store(*args)
    expected = stored(curate(*args))
    assert actual.schema == expected.schema and collect_sorted_rows(
        actual
    ) == collect_sorted_rows(expected)


def test_storing_sales_does_not_shuffle_full_rows(spark):
    df = make_unioned_feeds(
        spark,
        make_sales_with_notes(range(300), 10_000),
        make_sales_with_notes(range(200, 400), 10_000),
    )
    assert (
        measure_shuffle_bytes(
            spark, lambda: curate_and_store(df, catalog(spark)).collect()
        )
        < 500_000
    )
