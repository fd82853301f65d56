"""Tests for query plan properties that determine scalability on a cluster."""

import re
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.support import catalog, get_executed_plan, settings
from tillroll import queries, storage
from tillroll.analytics import dashboards
from tillroll.analytics.feed_quality import label_variants
from tillroll.operators.catalog import attach_catalog
from tillroll.plans.curation import curate, select_output_columns
from tillroll.plans.workbook_runs import SCOPE, curate_workbooks
from tillroll.queries import inputs, reports
from tillroll.session import with_settings
from tillroll.sources.tables import read_table
from tillroll.sources.uploads import parse_csv_lines

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
AGGRESSIVE_SKEW_JOIN = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.shuffle.partitions": "32",
}

# The JVM interprets methods with more bytecode than this instead of compiling them.
JIT_METHOD_LIMIT_BYTES = 8000


def test_curation_shuffles_once_after_partial_deduplication(spark, sample_dir):
    plan = get_executed_plan(
        select_output_columns(curate(*inputs.checked(spark, sample_dir)))
    )
    assert re.findall(r"Exchange hashpartitioning\((\w+)", plan) == ["transaction_id"]
    assert re.search(r"WindowGroupLimit .* 1, Partial", plan)
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", plan)


def test_report_uses_column_pruning_and_predicate_pushdown(spark, sample_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_executed_plan(reports.kpi_totals(spark, sample_dir))
    scans = [line for line in plan.splitlines() if "retail_data" in line]
    assert len(scans) == 2
    for scan in scans:
        assert "GreaterThan(quantity,0)" in scan
        assert not re.search("city|product_name|transaction_date|email", scan)


def test_catalog_too_large_to_broadcast_uses_skew_join(spark):
    df = spark.range(0, 60_000, numPartitions=8).withColumn(
        "product_id", F.expr("if(id % 3 = 0, 1, id)")
    )
    with settings(spark, NO_BROADCAST | AGGRESSIVE_SKEW_JOIN):
        assert "SortMergeJoin(skew=true)" in get_executed_plan(
            attach_catalog(df, catalog(spark))
        )


def test_label_with_many_variants_uses_skew_join(spark):
    padding = "translate(bin(id), '01', ' \\t')"
    other_columns = ("category", "payment_method", "payment_status")
    label_exprs = [f"string(id % 500) AS {name}" for name in other_columns]
    df = spark.range(0, 30_000, numPartitions=8).selectExpr(
        f"'a' || {padding} AS city", *label_exprs
    )
    no_coalesce = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with settings(spark, NO_BROADCAST | AGGRESSIVE_SKEW_JOIN | no_coalesce):
        assert "SortMergeJoin(skew=true)" in get_executed_plan(label_variants(df))


def test_cube_customer_partitions_scale_with_sales_volume(
    spark, sample_dir, monkeypatch
):
    monkeypatch.setattr(dashboards, "_SALES_PER_TASK", 500)
    cube = reports.dashboard_cube(spark, sample_dir)
    plan = get_executed_plan(cube)
    partition_match = re.search(
        r"hashpartitioning\(customer_id#\d+L, (\d+)\), REPARTITION_BY_NUM", plan
    )
    assert (
        int(partition_match[1])
        >= max(row.transactions for row in cube.collect()) // 500
    )


def test_profiling_does_not_shuffle_column_values(spark, sample_dir):
    plan = get_executed_plan(
        queries.get_available_queries()["profile_tables"](spark, sample_dir)
    )
    shuffles = [
        line for line in plan.splitlines() if "Exchange hashpartitioning" in line
    ]
    assert len(shuffles) == 3 and not re.search("email|product_name", "".join(shuffles))


def test_with_settings_does_not_modify_shared_session(spark):
    with settings(spark, NO_BROADCAST):
        isolated_df = with_settings(
            spark.range(3), {"spark.sql.shuffle.partitions": "3"}
        )
    assert (
        isolated_df.count() == 3
        and NO_BROADCAST.items() <= isolated_df.sparkSession.conf.getAll.items()
    )
    sessions = (spark, isolated_df.sparkSession)
    assert [
        session.conf.get("spark.sql.shuffle.partitions") for session in sessions
    ] == ["8", "3"]


def test_widest_codegen_stages_stay_below_jit_method_limit(spark, sample_dir, capsys):
    runs = curate_workbooks(read_table(spark, sample_dir, inputs.WORKBOOKS_TABLE))
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        select_output_columns(curate(*inputs.checked(spark, sample_dir))).explain(
            "codegen"
        )
        select_output_columns(runs.sales, SCOPE).explain("codegen")
        parse_csv_lines(read_table(spark, sample_dir, inputs.CSV_LINES_TABLE)).explain(
            "codegen"
        )
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) < JIT_METHOD_LIMIT_BYTES


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    checkpoint_dir = Path(spark.conf.get(storage.CHECKPOINT_SETTING))
    unscoped_df = storage.materialize(spark.range(3), "lasting")
    with storage.scratch_scope(spark):
        assert storage.materialize(unscoped_df, "passing").count() == 3
        assert list(checkpoint_dir.glob("passing-*"))
    assert not list(checkpoint_dir.glob("passing-*")) and unscoped_df.count() == 3


def test_local_session_without_checkpoint_dir_falls_back_to_temp_dir(
    spark, monkeypatch, tmp_path
):
    checkpoint_state = {}
    local_context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: checkpoint_state.get("folder"),
        setCheckpointDir=lambda folder: checkpoint_state.update(folder=folder),
    )
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    local_session = SimpleNamespace(
        conf={}, sparkContext=local_context, _jvm=spark._jvm, _jsc=spark._jsc
    )
    assert (
        Path(storage.create_scratch_folder(local_session, "anything")).parents[1]
        == tmp_path
    )


def test_cluster_without_checkpoint_dir_raises():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=storage.CHECKPOINT_SETTING):
        storage.create_scratch_folder(
            SimpleNamespace(conf={}, sparkContext=cluster_context), "anything"
        )
