"""Data quality checks and profiles of the raw inputs. Failed checks are reported, not raised."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import NumericType, TimestampNTZType

from tillroll.operators import profiling, validation, workbook_checks
from tillroll.queries import inputs
from tillroll.schemas import CATALOG_TABLE, FEED_TABLES, TRANSACTION
from tillroll.sources.tables import read_table, read_tables
from tillroll.sources.workbooks import sheet_rows


def _read_workbook_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    return sheet_rows(inputs.read_uploads(spark, data_dir), columns=())


def check_required_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which uploaded workbooks are unreadable or missing a required sheet."""
    return workbook_checks.check_sheets_present(_read_workbook_headers(spark, data_dir))


def check_required_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the required sheets of each uploaded workbook for their required columns."""
    return workbook_checks.check_columns_present(
        _read_workbook_headers(spark, data_dir)
    )


def check_key_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing transaction ids in the feeds and the staging table."""
    tables = read_tables(spark, data_dir, [*FEED_TABLES, inputs.STAGING_TABLE])
    return validation.count_missing_keys(tables)


def check_key_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate product ids in the catalog or in the product updates table."""
    tables = read_tables(spark, data_dir, [CATALOG_TABLE, inputs.UPDATES_TABLE])
    return validation.find_duplicate_keys(
        tables, "product_id", ["product_name", "category", "price"]
    )


def check_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cast failures in each numeric or date column of the staging table."""
    numeric_types = {
        f.name: f.dataType for f in TRANSACTION if isinstance(f.dataType, NumericType)
    }
    staging_df = read_table(spark, data_dir, inputs.STAGING_TABLE)
    return validation.conversion_counts(
        staging_df, {**numeric_types, "transaction_date": TimestampNTZType()}
    )


def check_null_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the null rate of the unioned feeds, with a warning if it exceeds 25%."""
    return profiling.null_density(inputs.read_raw_feeds(spark, data_dir))


def profile_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the size, nulls and exact duplicate rows of each input table."""
    return profiling.profile_tables(inputs.read_run_tables(spark, data_dir))


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the data type and null rate of every column in each input table."""
    return profiling.profile_columns(inputs.read_run_tables(spark, data_dir))


def profile_workbook_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the size, empty cells and duplicate rows of every sheet in each uploaded workbook."""
    uploads_df = inputs.read_uploads(spark, data_dir)
    return workbook_checks.profile_sheets(sheet_rows(uploads_df))
