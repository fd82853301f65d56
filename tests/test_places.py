"""Tests that bitmap filtering matches a join and that merges avoid reshuffling wide rows."""

from tests.support import (
    catalog,
    feed,
    make_sales_with_notes,
    make_sale,
    measure_shuffle_bytes,
    make_unioned_feeds,
    collect_sorted_rows,
)
from tillroll.operators.dedup import deduplicate_transactions, repartition_by_id_range
from tillroll.operators.places import split_by_key
from tillroll.plans.incremental import IncrementalLoad


def test_split_by_key_matches_semi_and_anti_joins(spark):
    df = spark.range(6000).selectExpr("nullif(id % 3000, 7) AS key", "id")
    keys_df = spark.range(0, 4000, 7).selectExpr("nullif(id, 7) AS key")
    for split_df, join_type in zip(
        split_by_key(df, keys_df, ["key"]), ("semi", "anti")
    ):
        assert collect_sorted_rows(split_df) == collect_sorted_rows(
            df.join(keys_df, "key", join_type)
        )


def test_skewed_id_is_deduplicated_before_range_partitioning(spark):
    df = make_unioned_feeds(
        spark,
        [make_sale(1, quantity=n) for n in range(9)],
        [make_sale(2), make_sale(2), make_sale(1)],
    )
    repartitioned_df = repartition_by_id_range(df, crowd=2)
    assert collect_sorted_rows(
        repartitioned_df, "transaction_id", "feed", "row_no"
    ) == [(1, 1, 2), (2, 2, 1), (2, 2, 2)]
    assert collect_sorted_rows(
        deduplicate_transactions(repartitioned_df)
    ) == collect_sorted_rows(deduplicate_transactions(df))


def test_incremental_merge_shuffles_batch_once(spark, tmp_path, out):
    feed(spark, make_sales_with_notes(range(10_000))).write.parquet(
        str(tmp_path / "feed")
    )
    feeds = {"first": spark.read.parquet(str(tmp_path / "feed"))}
    load = IncrementalLoad(spark, out)
    assert (
        measure_shuffle_bytes(
            spark, lambda: load.merge("monday", feeds, catalog(spark))
        )
        < 15_000_000
    )
    assert load.read().count() == 10_000
