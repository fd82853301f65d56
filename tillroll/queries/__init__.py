"""Predefined jobs and reports over a directory of Parquet tables: ``query(spark, data_dir)``.

Queries that write take an ``output_dir``, which defaults to a scratch directory. Those that mask
PII take a ``salt``, which defaults to the ``PII_SALT`` environment variable. Reports take an
optional ``curated_dir`` written by ``curated_transactions``, and otherwise read the raw feeds.
"""

from __future__ import annotations

from collections.abc import Callable
from inspect import getmembers, isfunction

from pyspark.sql import DataFrame, SparkSession

from tillroll.queries import (
    checks,
    cleaning,
    curation,
    customers,
    estimates,
    ingestion,
    predictions,
    quality,
    reports,
    streams,
)

_MODULES = (
    ingestion,
    checks,
    cleaning,
    curation,
    quality,
    reports,
    customers,
    streams,
    estimates,
    predictions,
)


def get_available_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public query functions, keyed by name."""
    return {
        name: query
        for module in _MODULES
        for name, query in getmembers(module, isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }
