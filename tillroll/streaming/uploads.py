"""Run the curation job on each workbook as it is uploaded, exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillroll.config import DEFAULT_RULES, CurationRules
from tillroll.functions.privacy import resolve_salt
from tillroll.plans.workbook_runs import curate_workbooks
from tillroll.storage import join_path, list_completed_versions, write_table
from tillroll.streaming.runtime import start_foreach_batch

_WORKBOOK_RUNS_DIR = "workbook_runs"


def start_workbook_runs(
    uploads_df: DataFrame,
    folder: str,
    salt: str | None = None,
    rules: CurationRules = DEFAULT_RULES,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that writes each micro-batch's curated rows, then its audit rows.

    An invalid workbook fails only its own run.
    """
    resolved_salt = resolve_salt(salt)
    output_dir = join_path(folder, _WORKBOOK_RUNS_DIR)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        runs = curate_workbooks(batch_df, resolved_salt, rules).stored()
        runs.write_curated(join_path(output_dir, "curated"), f"batch={batch_id}")
        audit_df = batch_df.select("workbook_id", "file_name").join(
            runs.outcomes(), "workbook_id"
        )
        write_table(audit_df, join_path(output_dir, "audit"), f"batch={batch_id}")

    return start_foreach_batch(uploads_df, output_dir, process_batch, trigger_interval)


def _read_audited_batches(spark: SparkSession, folder: str, table: str) -> DataFrame:
    batch_ids = list_completed_versions(
        spark, join_path(folder, _WORKBOOK_RUNS_DIR, "audit"), "batch"
    )
    return spark.read.parquet(
        *[
            join_path(folder, _WORKBOOK_RUNS_DIR, table, f"batch={batch_id}")
            for batch_id in batch_ids
        ]
    )


def read_run_audits(spark: SparkSession, folder: str) -> DataFrame:
    """Return one audit row per workbook processed by :func:`start_workbook_runs`."""
    return _read_audited_batches(spark, folder, "audit")


def read_run_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Return the curated sales rows from batches whose audit write has completed."""
    return _read_audited_batches(spark, folder, "curated")
