"""Ingest raw uploads: write accepted rows to a typed table and quarantine the rest."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.config import DEFAULT_RULES, CurationRules
from tillroll.operators import validation
from tillroll.operators.dedup import get_rejected_rows
from tillroll.operators.standardize import apply_types
from tillroll.operators.validation import InvalidInputError
from tillroll.schemas import (
    PROVENANCE_COLUMNS,
    REQUIRED_COLUMNS,
    TRANSACTION,
    with_id_type,
)
from tillroll.sources.uploads import convert_staging, parse_csv_lines
from tillroll.sources.workbooks import (
    DATA_ROW,
    HEADER_ROW,
    cell_under,
    sheet_rows,
    workbook_files,
)
from tillroll.storage import materialize, write_table

log = logging.getLogger(__name__)

TYPED_OUTPUT = "transactions"
QUARANTINE_OUTPUT = "quarantine"


def get_quarantined_rows(converted: DataFrame) -> DataFrame:
    """Return the row number and ``reason`` for each rejected row of a converted upload."""
    reason = (
        "if(find_in_set('transaction_id', failed_columns) > 0, 'invalid_id', 'no_id')"
    )
    return converted.filter("NOT accepted").selectExpr("row_no", f"{reason} AS reason")


def ingest_staging(upload: DataFrame, output_dir: str) -> DataFrame:
    """Convert an all-string upload in a single pass, write it and return all written rows.

    ``transactions/accepted=true`` is the input to curation. ``quarantine`` lists rejected rows by
    row number and reason, without PII.
    """
    converted = convert_staging(upload)
    written = write_table(converted, output_dir, TYPED_OUTPUT, "accepted")
    write_table(get_quarantined_rows(written), output_dir, QUARANTINE_OUTPUT)
    return written.select(*converted.columns)


def ingest_csv_lines(lines: DataFrame, output_dir: str) -> DataFrame:
    """Parse CSV export lines in a single pass, write them and return all written rows.

    ``transactions/line_status=accepted`` is the input to curation. ``quarantine`` lists rejected
    lines by file, line number and reason.
    """
    parsed = parse_csv_lines(lines)
    written = write_table(parsed, output_dir, TYPED_OUTPUT, "line_status")
    rejected = written.filter("line_status IN ('malformed', 'no_id')")
    quarantined = rejected.selectExpr("file_name", "line_no", "line_status AS reason")
    write_table(quarantined, output_dir, QUARANTINE_OUTPUT)
    return written.select(*parsed.columns)


def ingest_workbooks(decoded: DataFrame, output_dir: str) -> DataFrame:
    """Write decoded rows to ``sheets`` and return them; ``quarantine`` lists unreadable files."""
    written = write_table(decoded, output_dir, "sheets")
    unreadable = written.selectExpr("workbook_id", "read_error AS reason").filter(
        "reason IS NOT NULL"
    )
    if count := write_table(unreadable, output_dir, QUARANTINE_OUTPUT).count():
        log.warning(
            "%d workbooks are unreadable; they are listed in %s", count, output_dir
        )
    return written


def read_workbook_tables(
    spark: SparkSession, path: str, rules: CurationRules = DEFAULT_RULES
) -> dict[str, DataFrame]:
    """Read one workbook's required sheets as typed DataFrames, leaving extra columns as strings.

    They are backed by a temporary copy containing PII, so call this in a ``scratch_scope``.
    """
    files = workbook_files(spark, path)
    if len(files.inputFiles()) != 1:
        raise InvalidInputError(
            validation.UNREADABLE_WORKBOOK, f"{path} is not one .xlsx file"
        )
    row_filter = F.col("sheet_name").isin(*REQUIRED_COLUMNS) | F.isnotnull("read_error")
    decoded = materialize(
        sheet_rows(files, spread=False).filter(row_filter), "sheet-rows"
    )
    schema = with_id_type(TRANSACTION, rules.id_type)

    tables = {}
    for sheet in decoded.filter(f"{HEADER_ROW} OR read_error IS NOT NULL").collect():
        if sheet.read_error:
            raise InvalidInputError(validation.UNREADABLE_WORKBOOK, sheet.read_error)
        columns = dict.fromkeys(
            c for c in sheet.header if c not in (None, *PROVENANCE_COLUMNS)
        )
        data_rows = decoded.filter(F.col("sheet_name") == sheet.sheet_name).filter(
            DATA_ROW
        )
        raw_table = data_rows.select(
            "row_no", *[cell_under(name).alias(name) for name in columns]
        )
        tables[sheet.sheet_name] = apply_types(raw_table, schema)
    if missing_sheets := [name for name in REQUIRED_COLUMNS if name not in tables]:
        raise InvalidInputError(validation.MISSING_SHEETS, ", ".join(missing_sheets))
    return tables


def quarantine_rejected_rows(df: DataFrame, output_dir: str) -> DataFrame:
    """Write the rows dropped during cleaning with their rejection reasons, excluding PII."""
    return write_table(get_rejected_rows(df), output_dir, "rejected_rows")
