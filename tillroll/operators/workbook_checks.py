"""Validate and profile the sheet rows of many workbooks. Failures are reported, never raised."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.money import total
from tillroll.operators import validation
from tillroll.operators.dedup import VALID_QUANTITY
from tillroll.schemas import CATALOG_TABLE, FEED_TABLES, REQUIRED_COLUMNS

_SHEET_KEY = ("workbook_id", "sheet_name")


def _any_row(condition: Column) -> Column:
    return F.count_if(condition) > 0


def _in_sheet(name: str) -> Column:
    return F.col("sheet_name") == name


def check_sheets_present(
    df: DataFrame, sheet_names: Sequence[str] = tuple(REQUIRED_COLUMNS)
) -> DataFrame:
    """Return ``readable`` (file) and ``present`` (sheet) flags per workbook and required sheet."""
    presence = F.map_from_arrays(
        F.lit(list(sheet_names)),
        F.array(*[_any_row(_in_sheet(name)) for name in sheet_names]),
    )
    return (
        df.groupBy("workbook_id")
        .agg(F.expr("count(read_error) = 0 AS readable"), presence.alias("presence"))
        .selectExpr("*", "explode(presence) AS (sheet_name, present)")
        .select(*_SHEET_KEY, "readable", "present")
    )


def check_columns_present(
    df: DataFrame, required: Mapping[str, Sequence[str]] = REQUIRED_COLUMNS
) -> DataFrame:
    """Report whether each required column is ``present`` in the required sheets that exist."""
    column_names = F.coalesce(
        *[
            F.when(_in_sheet(sheet), F.lit(list(columns)))
            for sheet, columns in required.items()
        ]
    )
    return (
        df.filter("row_no = 1")
        .withColumn("column_name", F.explode(column_names))
        .selectExpr(
            *_SHEET_KEY,
            "column_name",
            "array_position(header, column_name) > 0 AS present",
        )
    )


def profile_sheets(df: DataFrame) -> DataFrame:
    """Count rows, columns, null cells and exact duplicate rows per sheet, regardless of schema."""
    distinct_rows = (
        df.filter("read_error IS NULL")
        .selectExpr(
            *_SHEET_KEY,
            "int(row_no > 1) AS is_data",
            "coalesce(cells, header) AS cells",
        )
        .groupBy(*_SHEET_KEY, "is_data", "cells")
        .agg(F.expr("sum(is_data) AS copies"))
    )
    # Count each row at its first column, so all metrics take a single pass over the cells.
    column_stats = (
        distinct_rows.selectExpr(
            *_SHEET_KEY, "is_data", "copies", "posexplode_outer(cells) AS (at, text)"
        )
        .groupBy(*_SHEET_KEY, "at")
        .agg(
            F.expr("sum(if(at = 0, copies, 0)) AS all_rows"),
            F.expr("sum(if(at = 0, is_data, 0)) AS distinct_rows"),
            F.expr("sum(nvl2(text, copies, 0)) AS filled"),
            F.expr("count(text) > 0 AS used"),
        )
    )
    return column_stats.groupBy(*_SHEET_KEY).agg(
        F.expr("sum(all_rows) AS total_rows"),
        F.expr("int(count_if(used)) AS total_columns"),
        F.expr("sum(all_rows) * count_if(used) - sum(filled) AS null_cells"),
        F.expr("sum(all_rows - distinct_rows) AS duplicate_rows"),
    )


def profile_run_sheets(typed_rows: DataFrame) -> DataFrame:
    """Compute the :func:`profile_sheets` metrics from a run's ``digest`` and ``filled_cells``.

    Only columns with a header are counted.
    """
    sheets = typed_rows.filter("row_no IS NOT NULL").groupBy(*_SHEET_KEY)
    return sheets.agg(
        F.count("digest").alias("total_rows"),
        F.expr(
            "max(array_size(array_distinct(array_compact(header)))) AS total_columns"
        ),
        F.expr(
            "total_rows * total_columns - sum(nvl2(digest, filled_cells, 0)) AS null_cells"
        ),
        F.expr("total_rows - count(DISTINCT digest) AS duplicate_rows"),
    )


def _has_missing_columns(sheet: str) -> Column:
    missing = F.array_except(F.lit(list(REQUIRED_COLUMNS[sheet])), "header")
    return _any_row(F.expr("row_no = 1") & _in_sheet(sheet) & (F.size(missing) > 0))


def _has_missing_ids(sheet: str) -> Column:
    has_column = _in_sheet(sheet) & F.expr("array_contains(header, 'transaction_id')")
    return _any_row(has_column) & _any_row(
        _in_sheet(sheet) & F.expr("row_no > 1 AND transaction_id IS NULL")
    )


def verdicts(typed_rows: DataFrame) -> DataFrame:
    """Return each workbook's first validation ``error``, if any, and its feed metrics.

    The checks and their order match :func:`~tillroll.operators.validation.validate_inputs`.
    """
    is_data = F.expr("row_no > 1")
    product_key = F.when(is_data & _in_sheet(CATALOG_TABLE), F.struct("product_id"))
    checks = [
        (F.expr("count(read_error) > 0"), validation.UNREADABLE_WORKBOOK),
        *[
            (~_any_row(_in_sheet(sheet)), validation.MISSING_SHEETS)
            for sheet in REQUIRED_COLUMNS
        ],
        (_has_missing_columns(CATALOG_TABLE), validation.INVALID_SCHEMA),
    ]
    for sheet in FEED_TABLES:
        checks.append((_has_missing_ids(sheet), validation.MISSING_IDS))
        checks.append((_has_missing_columns(sheet), validation.INVALID_SCHEMA))
    has_duplicate_products = F.count(product_key) > F.count_distinct(product_key)
    checks.append((has_duplicate_products, validation.DUPLICATE_PRODUCTS))
    is_sale = is_data & F.col("sheet_name").isin(*FEED_TABLES)
    headers = [
        F.max(F.when(_in_sheet(sheet), F.col("header"))) for sheet in FEED_TABLES
    ]
    feed_columns = F.array_distinct(F.array_compact(F.concat(*headers)))
    cell_count = F.count_if(is_sale) * F.size(feed_columns)
    return typed_rows.groupBy("workbook_id").agg(
        F.coalesce(*[F.when(failed, reason) for failed, reason in checks]).alias(
            "error"
        ),
        feed_columns.alias("feed_columns"),
        F.count_if(is_sale).alias("rows_loaded"),
        F.count_if(is_sale & F.expr(VALID_QUANTITY)).alias("valid_rows"),
        F.count_if(is_sale & F.isnull("price")).alias("missing_prices"),
        cell_count.alias("cells"),
        (cell_count - total(F.when(is_sale, F.col("filled_cells")))).alias(
            "null_cells"
        ),
    )
