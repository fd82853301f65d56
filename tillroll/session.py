"""Spark session configuration and concurrent job execution."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# These settings affect performance only, never results.
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "tillroll",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session. Leave ``master`` unset to inherit it from ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def with_settings(df: DataFrame, settings: Mapping[str, str]) -> DataFrame:
    """Bind a batch or streaming DataFrame to a cloned session with isolated ``settings``."""
    spark = df.sparkSession
    view_name = f"rows_{uuid.uuid4().hex}"
    df.createTempView(view_name)
    try:
        cloned_session = SparkSession(
            spark.sparkContext, spark._jsparkSession.cloneSession()
        )
        for key, value in settings.items():
            cloned_session.conf.set(key, value)
        return cloned_session.table(view_name)
    finally:
        spark.catalog.dropTempView(view_name)


def run_concurrently(spark: SparkSession, actions: Iterable[Callable[[], Any]]) -> list:
    """Run independent Spark actions concurrently to make use of idle cores.

    Returns the results in input order. If an action fails, its exception is raised after the
    others finish.
    """
    inherit_job_group = inheritable_thread_target(spark)
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inherit_job_group(action))
            for action in actions
        ]
    return [future.result() for future in futures]
