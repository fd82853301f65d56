"""Tests for splitting raw uploads into typed and quarantine tables, using synthetic bad records."""

from tests.support import collect_sorted_rows
from tillroll.plans.intake import ingest_csv_lines, ingest_staging, ingest_workbooks
from tillroll.schemas import TRANSACTION


def test_staging_rows_without_valid_id_are_quarantined(spark, out):
    raw_rows = [
        {"transaction_id": " 1", "quantity": "two", "price": "NaN"},
        {"transaction_id": "1.0"},
    ]
    records = [
        (n, *map(row.get, TRANSACTION.names))
        for n, row in enumerate([*raw_rows, {}], 1)
    ]
    schema = ", ".join(
        ["row_no bigint", *[f"{name} string" for name in TRANSACTION.names]]
    )
    ingest_staging(spark.createDataFrame(records, schema), out)

    accepted = spark.read.parquet(f"{out}/transactions/accepted=true")
    assert collect_sorted_rows(accepted, "transaction_id", "failed_columns") == [
        (1, "price,quantity")
    ]
    assert collect_sorted_rows(spark.read.parquet(f"{out}/quarantine")) == [
        (2, "invalid_id"),
        (3, "no_id"),
    ]


def test_malformed_csv_lines_are_quarantined_and_long_lines_are_not_truncated(
    spark, out
):
    long_name = 'a,"b\\' * 50_000
    quoted_name = '"' + long_name.replace('"', '""') + '"'
    padding = "," * 12
    lines = [
        ",".join(TRANSACTION.names),
        f"1,,{quoted_name}{padding}",
        f'2,,a"b{padding}',
        f'"",,{padding}',
        None,
    ]
    records = [(n, "export.csv", line) for n, line in enumerate(lines, 1)]
    schema = "line_no bigint, file_name string, line_text string"
    ingest_csv_lines(spark.createDataFrame(records, schema), out)

    accepted = spark.read.parquet(f"{out}/transactions/line_status=accepted")
    assert collect_sorted_rows(accepted, "transaction_id", "customer_name") == [
        (1, long_name)
    ]
    quarantine = collect_sorted_rows(
        spark.read.parquet(f"{out}/quarantine"), "line_no", "reason"
    )
    assert quarantine == [(3, "malformed"), (4, "no_id"), (5, "malformed")]
