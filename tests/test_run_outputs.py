"""Tests for per-workbook exports, workbook consolidation and string IDs. All files are synthetic."""

import csv
import json
from collections import Counter, defaultdict
from pathlib import Path

import pytest

from tests.support import (
    assert_same_rows,
    catalog,
    feed,
    make_sale,
    collect_sorted_rows,
)
from tests.workbook_builder import build_rows_xml, build_run_sheets, build_workbook
from tillroll import CurationRules
from tillroll.plans.table_runs import consolidate_workbooks, run_on_upload
from tillroll.plans.workbook_runs import (
    curate_workbooks,
    export_workbooks,
    read_exports,
    run_workbooks,
)
from tillroll.queries import curation, ingestion
from tillroll.schemas import FEED_TABLES, TRANSACTION
from tillroll.sinks import run_folders
from tillroll.streaming.sales import read_curated, start_curation

STRING_ID_RULES = CurationRules(id_type="string")
NOTE = ' a "quoted",\nline\\ '


def make_sheet_with_extra_columns(extra_columns, *rows):
    """Build a feed sheet with extra columns. Each row is a transaction ID followed by its extra values."""
    data_rows = [
        [*map(make_sale(transaction_id).get, TRANSACTION.names), *extra_values]
        for transaction_id, *extra_values in rows
    ]
    return build_rows_xml([[*TRANSACTION.names, *extra_columns], *data_rows])


SHEETS_WITH_EXTRA_COLUMNS = build_run_sheets() | {
    "retail_data1": make_sheet_with_extra_columns(
        ["note", "revenue", None, "note", "row_no"],
        (1, NOTE, 5, "stray", "second", 9),
        (2,),
    ),
    "retail_data2": make_sheet_with_extra_columns(
        ["Till, no.", "note"], (1, 7, "loses"), (3, 8)
    ),
}


def read_json_output(output_dir: str, run_id: int, output_name: str) -> dict:
    (file,) = Path(output_dir).glob(f"runs/run={run_id}/output={output_name}/*.json")
    return json.loads(file.read_text())


def read_csv_rows(output_dir: str, run_id: int, part: int = 1) -> list[list[str]]:
    with Path(output_dir, f"runs/run={run_id}/output=csv/sales-{part}.csv").open(
        newline=""
    ) as file:
        return list(csv.reader(file))


def test_run_output_is_split_at_row_limit(spark, out):
    df = spark.range(5).selectExpr(
        "1L AS workbook_id", "id", "map('a', '\r') AS extra_cells"
    )
    runs = spark.sql("SELECT 1L AS workbook_id, array('a') AS extra_columns")
    assert collect_sorted_rows(
        run_folders.write_tables(df, runs, out, "id", max_rows=2)
    ) == [("1", 5)]
    assert [len(read_csv_rows(out, 1, part)) for part in (1, 2, 3)] == [3, 3, 2]
    stored_df = run_folders.read_tables(runs, out, df.drop("extra_cells").schema)
    assert collect_sorted_rows(stored_df) == [
        (file_format, 1, n, "a=\r") for file_format in ("csv", "xlsx") for n in range(5)
    ]


def test_new_run_files_are_not_committed_or_listed_on_driver(spark, out):
    df = spark.range(3).selectExpr(
        "id AS workbook_id", "id", "map('a', 'x,y') AS extra_cells"
    )
    runs = df.selectExpr(
        "workbook_id", "slice(array('a', 'b'), 1, int(id)) AS extra_columns"
    )
    run_folders.init_run_folders(runs.select("workbook_id"), out)
    run_folders.write_tables(df, runs, out, "id")
    audits = runs.selectExpr("workbook_id", "string(NULL) AS error")
    run_folders.write_documents(audits, out, "audit", "workbook_id", "error")
    assert read_json_output(out, 2, "audit") == {"workbook_id": 2, "error": None}
    assert not list(Path(out).rglob("part-*"))

    stored_df = run_folders.read_tables(runs, out, df.drop("extra_cells").schema)
    assert not stored_df.inputFiles()
    assert collect_sorted_rows(stored_df) == [
        (file_format, n, n, "a=x,y" if n else "")
        for file_format in ("csv", "xlsx")
        for n in range(3)
    ]


def test_sample_exports_and_quality_metrics_match_source_cells(spark, sample_dir):
    curated = curation.workbook_runs_curated(spark, sample_dir).collect()
    exports = curation.workbook_run_exports(spark, sample_dir).collect()
    expected = [[None if value == "" else value for value in row] for row in curated]
    assert_same_rows([(row[0], *row[2:-1]) for row in exports], expected * 2)

    cells_by_row = defaultdict(dict)
    for cell in sorted(ingestion.read_workbook_cells(spark, sample_dir).collect()):
        if cell.sheet_name in FEED_TABLES and cell.column_name:
            cells_by_row[cell[:3]].setdefault(cell.column_name, cell.cell_text)
    expected_extras = {}
    for row in sorted(
        ingestion.read_workbook_transactions(spark, sample_dir).collect()
    ):
        cells = sorted(
            cells_by_row[row.workbook_id, FEED_TABLES[row.feed - 1], row.row_no].items()
        )
        serialized_extras = "|".join(
            "=".join(cell) for cell in cells if cell[0] not in TRANSACTION.names
        )
        if (row.quantity or 0) > 0:
            expected_extras.setdefault(
                (row.workbook_id, row.transaction_id), serialized_extras
            )
    assert any(expected_extras.values())
    assert all(
        row.extra_cells == expected_extras[row.workbook_id, row.transaction_id]
        for row in exports
    )

    unmatched_counts = Counter(
        row.workbook_id for row in curated if row.product_name_prod is None
    )
    for run in curation.workbook_runs_quality(spark, sample_dir).collect():
        removed_count = run.invalid_quantities + run.duplicates_removed
        assert run.rows_loaded == removed_count + run.rows_exported
        assert run.unmatched_rows == unmatched_counts[run.workbook_id]


def test_string_ids_are_compared_exactly(spark, out):
    transaction_ids = ["12", " 12 ", "+12", "TXN-17", "txn-17", "12", " \t", None]
    product_ids = ["1", "01", " ", "+1", "1", "1", "1", "1"]
    prices = [None, None, "20", "30", "two", "40", "9000", "9000"]
    rows = [
        make_sale(*row[:1], product_id=row[1], price=row[2])
        for row in zip(transaction_ids, product_ids, prices)
    ]
    string_rows = [
        [row[name] and str(row[name]) or None for name in TRANSACTION.names]
        for row in rows
    ]
    schema = ", ".join(
        ["row_no long", *[f"{name} string" for name in TRANSACTION.names]]
    )
    upload_df = spark.createDataFrame(
        [(n, *row) for n, row in enumerate(string_rows)], schema
    )
    curated_df = run_on_upload(upload_df, catalog(spark), out, rules=STRING_ID_RULES)
    assert collect_sorted_rows(
        curated_df, "transaction_id", "product_id", "price", "product_name_prod"
    ) == [
        (" 12 ", "01", 40, None),
        ("+12", None, 20, None),
        ("12", "1", 100, "TV"),
        ("TXN-17", "+1", 30, None),
        ("txn-17", "1", 100, "TV"),
    ]
    assert collect_sorted_rows(spark.read.parquet(f"{out}/quarantine")) == [
        (6, "no_id"),
        (7, "no_id"),
    ]
