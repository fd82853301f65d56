"""Readers for Parquet tables stored as ``<folder>/<name>.parquet``."""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillroll.session import run_concurrently
from tillroll.storage import join_path, exists


def _table_path(folder: str, name: str) -> str:
    return join_path(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table stored as a single Parquet file or a folder of files."""
    return spark.read.parquet(_table_path(folder, name))


def ensure_row_no(df: DataFrame) -> DataFrame:
    """Add a ``row_no`` sort key from the Parquet file path and row index, if it is missing."""
    if "row_no" in df.columns:
        return df
    return df.selectExpr(
        "struct(_metadata.file_path, _metadata.row_index) AS row_no", "*"
    )


def read_tables(
    spark: SparkSession,
    folder: str,
    names: Iterable[str],
    *,
    skip_missing: bool = False,
) -> dict[str, DataFrame]:
    """Read tables by name. ``skip_missing`` omits missing tables for the caller to report."""
    names_to_read = [
        name
        for name in names
        if not skip_missing or exists(spark, _table_path(folder, name))
    ]
    tables = run_concurrently(
        spark, [partial(read_table, spark, folder, name) for name in names_to_read]
    )
    return dict(zip(names_to_read, tables))
