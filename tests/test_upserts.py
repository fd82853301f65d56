"""Upserts, incremental loads and streams give the same result regardless of batching or failures."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    catalog,
    feed,
    make_sales_with_notes,
    make_sale,
    settings,
    measure_shuffle_bytes,
    collect_sorted_rows,
)
from tillroll.operators.validation import MISSING_IDS, InvalidInputError
from tillroll.plans.curation import curate, select_output_columns
from tillroll.sinks.merge_table import MergeTable, keep_earliest
from tillroll.streaming.runtime import read_feed_stream
from tillroll.streaming.sales import (
    read_curated,
    read_daily_kpis,
    start_curation,
    start_daily_kpis,
)


def test_merge_writes_only_changes_and_handles_retries_and_compaction(spark, out):
    def make_df(*records):
        return spark.createDataFrame(records, "id bigint, position int, note string")

    table = MergeTable(spark, out, ["id"], fold_after=2)
    merge_strategy = keep_earliest(["position"])
    table.merge(0, make_df(), merge_strategy)
    table.merge(
        1, make_df((1, 5, "a"), (2, 5, None), (-(2**63), 5, "c")), merge_strategy
    )
    for _ in range(2):
        table.merge(
            2,
            make_df((1, 4, "earlier"), (2, 6, "later"), (2**62, 1, "new")),
            merge_strategy,
        )
    assert collect_sorted_rows(table.changes(2)) == [
        (1, 4, "earlier", "added"),
        (1, 5, "a", "retired"),
        (2**62, 1, "new", "added"),
    ]
    table.merge(3, make_df((1, 3, None), (-(2**63), 1, "d")), merge_strategy)
    expected = [(-(2**63), 1, "d"), (1, 3, None), (2, 5, None), (2**62, 1, "new")]
    assert collect_sorted_rows(MergeTable(spark, out, ["id"]).read()) == expected
    assert table.read(before=2).count() == 3

    table.merge(4, make_df((7, 7, "cut off")), merge_strategy)
    Path(out, "version=4", "_SUCCESS").unlink()
    assert collect_sorted_rows(table.read()) == expected
    assert sorted(path.name for path in Path(out).glob("segment=*")) == [
        "segment=1",
        "segment=3",
    ]
    assert (
        collect_sorted_rows(
            spark.read.parquet(f"{out}/segment=3"), "id", "position", "note"
        )
        == expected
    )

    with pytest.raises(Exception, match="A row has no id"):
        table.merge(4, make_df((None, 1, "keyless")), merge_strategy)


def test_merge_of_sparse_late_keys_skips_unrelated_files(spark, out):
    history_df = spark.range(0, 10**10, 10**7).selectExpr("id", "'old' AS note")
    table = MergeTable(spark, out, ["id"])
    late_ids = {0, 5 * 10**9, 999 * 10**7}
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        table.merge(0, history_df)
    table.merge(1, history_df.limit(0))

    files = Path(out).glob("version=0/change=added/*/*.parquet")
    ids_by_file = {file: pq.read_table(file)["id"].to_pylist() for file in files}
    unrelated_files = {
        file: file.read_bytes()
        for file, ids in ids_by_file.items()
        if late_ids.isdisjoint(ids)
    }
    assert len(unrelated_files) >= 5
    for file in unrelated_files:
        file.write_bytes(b"deliberately corrupted, so that reading it fails")
    table.merge(
        2,
        history_df.filter(history_df.id.isin(late_ids)).selectExpr(
            "id", "'late' AS note"
        ),
    )
    for file, content in unrelated_files.items():
        file.write_bytes(content)
    assert collect_sorted_rows(table.read().groupBy("note").count()) == [
        ("late", 3),
        ("old", 997),
    ]


def test_merge_prunes_partitions_by_key_range(spark, out):
    history_df = spark.range(0, 3 * 10**6, 100).selectExpr("id", "'old' AS note")
    table = MergeTable(spark, out, ["id"], fold_after=3)
    table.merge(0, history_df)
    partitions = list(Path(out).glob("version=0/change=added/_key_range=*"))
    assert len(partitions) == 3

    files = [file for partition in partitions for file in partition.glob("*.parquet")]
    unrelated_files = {
        f: f.read_bytes() for f in files if pq.read_table(f)["id"][0].as_py() >= 10**6
    }
    for file in unrelated_files:
        file.write_bytes(b"made up for this test, so that reading it fails")
    for version in (1, 2):
        table.merge(version, spark.sql(f"SELECT 100L AS id, 'late {version}' AS note"))
    for file, content in unrelated_files.items():
        file.write_bytes(content)
    table.merge(3, spark.sql("SELECT 2000000L AS id, 'after the fold' AS note"))
    expected_counts = [("after the fold", 1), ("late 2", 1), ("old", 29_998)]
    assert collect_sorted_rows(table.read().groupBy("note").count()) == expected_counts
    assert not list(Path(out).rglob("_index"))


def test_partition_count_is_bounded_for_random_keys(spark, out):
    keys_df = spark.range(2000).selectExpr("md5(string(id)) AS id")
    table = MergeTable(spark, out, ["id"])
    for version in range(2):
        table.merge(version, keys_df.selectExpr("id", f"{version} AS note"))
    assert collect_sorted_rows(table.read().groupBy("note").count()) == [(1, 2000)]
    assert 1 < len(list(Path(out).glob("version=1/change=added/_key_range=*"))) <= 32


def test_daily_kpis_restate_superseded_sale_exactly_once_on_batch_replay(
    spark, tmp_path, out, monkeypatch
):
    input_dirs = [str(tmp_path / name) for name in ("first", "second")]

    def append_to_feeds(first_feed, second_feed):
        for input_dir, sales in zip(input_dirs, (first_feed, second_feed)):
            feed(spark, sales).write.mode("append").parquet(input_dir)

    def run_stream():
        start_daily_kpis(
            read_feed_stream(spark, input_dirs), catalog(spark), out
        ).awaitTermination()
        return collect_sorted_rows(
            read_daily_kpis(spark, out), "sale_day", "transactions", "revenue"
        )

    append_to_feeds(
        [],
        [
            make_sale(1, transaction_date="2021-01-01"),
            make_sale(2),
            make_sale(3, transaction_date="?"),
        ],
    )
    assert run_stream() == [(date(2021, 1, 1), 1, 100), (date(2021, 3, 4), 1, 100)]

    original_merge = MergeTable.merge

    def fail_after_last_write(table, *args):
        original_merge(table, *args)
        if table.keys == ["sale_day"]:
            raise RuntimeError("stopped before the batch was committed")

    append_to_feeds([make_sale(1, price=5)], [make_sale(2, price=9, row_no=4)])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(MergeTable, "merge", fail_after_last_write)
        run_stream()
    assert run_stream() == [(date(2021, 3, 4), 2, 105)]


def test_running_stream_processes_new_files(spark, tmp_path, out):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    stream_df = read_feed_stream(spark, [str(input_dir)], files_per_batch=1)
    query = start_curation(stream_df, catalog(spark), out, interval="100 milliseconds")
    try:
        for row_no, price, expected_price in ((5, 50, 50), (6, 60, 50), (4, None, 100)):
            batch_df = feed(spark, [make_sale(1, row_no=row_no, price=price)])
            batch_df.coalesce(1).write.mode("append").parquet(str(input_dir))
            query.processAllAvailable()
            assert collect_sorted_rows(
                read_curated(spark, out), "transaction_id", "price"
            ) == [(1, expected_price)]
    finally:
        query.stop()


def test_micro_batch_shuffles_rows_once(spark, tmp_path, out):
    input_dir = str(tmp_path / "inbox")

    def run_stream():
        start_curation(
            read_feed_stream(spark, [input_dir]), catalog(spark), out
        ).awaitTermination()

    feed(spark, [make_sale(5, row_no=10**6, price=1)]).write.parquet(input_dir)
    run_stream()
    feed(spark, make_sales_with_notes(range(10_000))).write.mode("append").parquet(
        input_dir
    )
    assert measure_shuffle_bytes(spark, run_stream) < 15_000_000
    assert collect_sorted_rows(read_curated(spark, out).groupBy("price").count()) == [
        (100, 10_000)
    ]
