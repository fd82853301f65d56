"""Materialize intermediate tables in the shared checkpoint directory and estimate task counts."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tillroll.session import with_settings

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# Masked values and digests are hex strings, which Spark's default codec does not compress.
PARQUET_CODEC = "zstd"

_MAX_TASKS = 200_000

_scoped_folders: ContextVar[list[str] | None] = ContextVar(
    "scoped_folders", default=None
)


def join_path(folder: str, *parts: str) -> str:
    """Join path components. Supports both URIs and plain paths."""
    return "/".join([str(folder).rstrip("/"), *parts])


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI that Spark would use for ``path``."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toUri().toASCIIString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    return filesystem.exists(hadoop_path)


def list_folder_numbers(spark: SparkSession, folder: str, prefix: str) -> list[int]:
    """List the numbers of the ``<prefix>=<number>`` subfolders in ascending order."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not filesystem.exists(hadoop_path):
        return []
    names = (
        status.getPath().getName() for status in filesystem.listStatus(hadoop_path)
    )
    return sorted(
        int(name.partition("=")[2]) for name in names if name.startswith(f"{prefix}=")
    )


def list_completed_versions(
    spark: SparkSession,
    folder: str,
    prefix: str,
    after: int = -1,
    before: int | None = None,
) -> list[int]:
    """List the versions from :func:`list_folder_numbers` that have a ``_SUCCESS`` marker."""
    return [
        version
        for version in list_folder_numbers(spark, folder, prefix)
        if after < version
        and (before is None or version < before)
        and exists(spark, join_path(folder, f"{prefix}={version}", "_SUCCESS"))
    ]


def _estimate_source_bytes(rows: DataFrame) -> int | None:
    """Estimate the total stored size of the sources of ``rows``, or return None if unknown."""
    sources = rows._jdf.queryExecution().analyzed().collectLeaves()
    source_bytes = sum(
        int(str(sources.apply(i).stats().sizeInBytes())) for i in range(sources.size())
    )
    return (
        source_bytes
        if source_bytes < rows.sparkSession._jconf.defaultSizeInBytes()
        else None
    )


def estimate_num_tasks(rows: DataFrame, bytes_per_task: int) -> int:
    """Estimate the task count for compute-heavy work, with default parallelism as the minimum.

    Adaptive query execution only considers data size and would coalesce this into too few tasks.
    """
    spark = rows.sparkSession
    source_bytes = _estimate_source_bytes(rows)
    if source_bytes is None:
        num_tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    else:
        num_tasks = min(source_bytes // bytes_per_task, _MAX_TASKS)
    return max(num_tasks, spark.sparkContext.defaultParallelism)


def _checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillroll-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create a uniquely named temporary folder on shared storage.

    It is deleted when the enclosing :func:`scratch_scope` exits, or otherwise at application exit.
    """
    folder = join_path(_checkpoint_root(spark), f"{prefix}-{uuid.uuid4().hex}")
    filesystem, hadoop_path = _get_filesystem_and_path(spark, folder)
    filesystem.mkdirs(hadoop_path)
    scope = _scoped_folders.get()
    if scope is None:
        filesystem.deleteOnExit(hadoop_path)
    else:
        scope.append(folder)
    return folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch folders on exit, so long-running jobs do not accumulate them."""
    created_folders: list[str] = []
    token = _scoped_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in created_folders:
            filesystem, hadoop_path = _get_filesystem_and_path(spark, folder)
            filesystem.delete(hadoop_path, True)


def write_table(
    rows: DataFrame, folder: str, name: str, *partition_by: str
) -> DataFrame:
    """Overwrite the Parquet table ``name`` in ``folder`` with ``rows`` and read it back."""
    path = join_path(folder, name)
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy(*partition_by).parquet(path, compression=PARQUET_CODEC)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(
    rows: DataFrame, prefix: str, *, free_shuffles: bool = False
) -> DataFrame:
    """Checkpoint ``rows`` to a temporary Parquet table and read it back.

    This truncates the lineage and survives executor loss. It also gives Spark accurate size
    statistics, so later joins broadcast the result exactly when it is below the broadcast
    threshold. With ``free_shuffles``, Spark deletes the upstream shuffle files after the write.
    """
    spark = rows.sparkSession
    path = join_path(create_scratch_folder(spark, prefix), "rows")
    writer = (
        with_settings(rows, _SHUFFLE_CLEANUP_SETTINGS) if free_shuffles else rows
    ).write
    writer.parquet(path, compression=PARQUET_CODEC)
    return spark.read.schema(rows.schema).parquet(path)
