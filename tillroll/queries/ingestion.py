"""Ingestion of feeds, the staging table, CSV exports and workbooks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.plans import intake
from tillroll.queries import inputs
from tillroll.schemas import FEED_TABLES, TRANSACTION
from tillroll.sources import workbooks
from tillroll.sources.tables import read_table


def union_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all feeds by column name and return the rows unchanged, with their load order."""
    return inputs.read_raw_feeds(spark, data_dir).selectExpr(
        "* EXCEPT (received_at)", "received_at"
    )


def load_staging_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cast the staging table's string columns and quarantine rows without a valid id."""
    staging_df = read_table(spark, data_dir, inputs.STAGING_TABLE)
    return intake.ingest_staging(
        staging_df, inputs.resolve_output_dir(spark, output_dir)
    )


def ingest_csv_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the raw CSV exports line by line and quarantine malformed lines."""
    lines_df = read_table(spark, data_dir, inputs.CSV_LINES_TABLE)
    return intake.ingest_csv_lines(
        lines_df, inputs.resolve_output_dir(spark, output_dir)
    )


def read_workbook_cells(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read each non-empty cell of the readable workbooks as a string, with position and header."""
    parsed_df = workbooks.sheet_rows(inputs.read_uploads(spark, data_dir))
    return workbooks.cells(
        intake.ingest_workbooks(parsed_df, inputs.resolve_output_dir(spark, output_dir))
    )


def read_workbook_transactions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read the feed sheets of all readable workbooks into one typed DataFrame."""
    parsed_df = workbooks.table_rows(
        inputs.read_uploads(spark, data_dir), FEED_TABLES, TRANSACTION.names
    )
    output_path = inputs.resolve_output_dir(spark, output_dir)
    return workbooks.transactions(
        intake.ingest_workbooks(parsed_df.drop("digest"), output_path)
    )
