"""Test the audited batch job and its CLI."""

import logging
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support import (
    FEED_1,
    FEED_2,
    catalog,
    run_reference_sql,
    feed,
    collect_sorted_rows,
)
from tests.workbook_builder import build_run_sheets, build_workbook
from tillroll import cli, queries
from tillroll.operators import validation
from tillroll.queries.curation import curation_run, failed_run_audit


def make_input_tables(spark, first_feed=FEED_1, second_feed=FEED_2):
    return {
        "retail_data1": feed(spark, first_feed),
        "retail_data2": feed(spark, second_feed),
        "product_details": catalog(spark),
    }


def test_sample_feeds_succeed_and_sample_upload_fails_validation(spark, sample_dir):
    funnel = dict(run_reference_sql(sample_dir, "quality_funnel").fetchall())
    loaded = funnel["Rows Loaded"]
    exported = funnel["Final Records Exported"]
    (audit,) = curation_run(spark, sample_dir).collect()
    assert (*audit[:3], audit.run_status) == (loaded, exported, exported, "SUCCESS")
    assert datetime.fromisoformat(audit.run_timestamp)

    (audit,) = failed_run_audit(spark, sample_dir).collect()
    assert audit[:-1] == ("FAILED", validation.MISSING_IDS, None, None, None)


def test_cli_processes_each_workbook_in_directory(spark, tmp_path, out):
    command = ["run-each", "--input", str(tmp_path), "--output", out]
    assert cli.main(command) == 1
    (tmp_path / "good one.xlsx").write_bytes(build_workbook(build_run_sheets(FEED_1)))
    (tmp_path / "bad.XLSX").write_bytes(b"junk")
    assert cli.main(command) == 0
    assert collect_sorted_rows(spark.read.json(f"{out}/audit"), "run_status") == [
        ("FAILED",),
        ("SUCCESS",),
    ]


def test_cli_lists_queries_and_writes_results(spark, sample_dir, out, capsys):
    assert cli.main(["list"]) == 0 and "quality_funnel: " in capsys.readouterr().out
    assert (
        cli.main(["query", "quality_funnel", "--input", sample_dir, "--output", out])
        == 0
    )
    assert spark.read.parquet(f"{out}/quality_funnel").count() == 5


def test_every_query_is_documented():
    query_docs = (Path(__file__).parents[1] / "QUERIES.md").read_text("utf-8")
    for name, query in queries.get_available_queries().items():
        assert f"| `{name}` | {query.__doc__} |" in query_docs
