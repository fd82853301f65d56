"""Queries that build the curated table, export it and audit the pipeline runs."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from tillroll.config import CurationRules
from tillroll.operators.catalog import upsert_catalog
from tillroll.operators.frames import cast_to_double
from tillroll.operators.kpis import kpi_report
from tillroll.operators.standardize import apply_types
from tillroll.operators.validation import InvalidInputError
from tillroll.plans import batch_run, curation, table_runs, workbook_runs
from tillroll.plans.incremental import IncrementalLoad
from tillroll.queries import inputs
from tillroll.schemas import CATALOG_TABLE, FEED_TABLES, LOAD_ORDER, TRANSACTION
from tillroll.sinks import csv_files, kpi_json, workbooks
from tillroll.sinks.audit import RUN_AUDIT, read_audit
from tillroll.sources.tables import read_table, read_tables
from tillroll.storage import write_table
from tillroll.streaming.replay import build_delivery_filters

log = logging.getLogger(__name__)


def _build_curated(
    spark: SparkSession, data_dir: str, salt: str | None = None
) -> DataFrame:
    return curation.select_output_columns(
        curation.curate(*inputs.checked(spark, data_dir), salt)
    )


def clean_transactions(
    spark: SparkSession, data_dir: str, salt: str | None = None
) -> DataFrame:
    """Return one standardized row per transaction, with prices imputed and PII masked."""
    return curation.clean(*inputs.checked(spark, data_dir), salt).drop(
        *curation.WORKING_COLUMNS
    )


def curated_transactions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    salt: str | None = None,
) -> DataFrame:
    """Build and write the table all reports read: cleaned rows with catalog data and metrics."""
    output_path = inputs.resolve_output_dir(spark, output_dir)
    curated_df = curation.curate(*inputs.checked(spark, data_dir), salt).drop(
        *LOAD_ORDER
    )
    stored_df = write_table(curated_df, output_path, inputs.EXACT_OUTPUT)
    curation.report_unmatched(stored_df)
    return curation.select_output_columns(stored_df)


def export_curated_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    salt: str | None = None,
) -> DataFrame:
    """Export the curated table as CSV and read it back."""
    curated_df = _build_curated(spark, data_dir, salt)
    output_path = inputs.resolve_output_dir(spark, output_dir)
    csv_files.write_csv(curated_df, output_path)
    return csv_files.read_csv(spark, output_path, curated_df.schema)


def export_curated_workbooks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    salt: str | None = None,
) -> DataFrame:
    """Export the curated table as workbooks by city and month, then read them back for totals."""
    curated_df = curation.select_output_columns(
        curation.curate_and_store(*inputs.checked(spark, data_dir), salt)
    )
    output_path = inputs.resolve_output_dir(spark, output_dir)
    workbooks.write_workbooks(curated_df, output_path)
    partition_schema = curated_df.select(*workbooks.CITY_AND_MONTH).schema
    return cast_to_double(
        workbooks.measure_workbooks(spark, output_path, partition_schema), "revenue"
    )


def export_kpi_json(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    curated_dir: str | None = None,
) -> DataFrame:
    """Export the 16 KPIs as a single JSON document and read the values back."""
    output_path = inputs.resolve_output_dir(spark, output_dir)
    kpi_json.write_kpi_json(
        kpi_report(inputs.sales(spark, data_dir, curated_dir)), output_path
    )
    return kpi_json.read_kpi_json(spark, output_path)


def curation_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    salt: str | None = None,
) -> DataFrame:
    """Run the full batch pipeline, from validation to export, and return its audit record."""
    audit_df = batch_run.run_on_folder(
        spark, data_dir, inputs.resolve_output_dir(spark, output_dir), salt
    )
    return audit_df.select(
        "rows_loaded", "rows_cleaned", "rows_exported", "run_timestamp", "run_status"
    )


def failed_run_audit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    salt: str | None = None,
) -> DataFrame:
    """Run the pipeline with the unvalidated staging table as feed 2.

    The audit record is returned even if input validation fails.
    """
    output_path = inputs.resolve_output_dir(spark, output_dir)
    feed_names = [FEED_TABLES[0], inputs.STAGING_TABLE]
    tables = read_tables(spark, data_dir, [CATALOG_TABLE, *feed_names])
    tables[inputs.STAGING_TABLE] = apply_types(
        tables[inputs.STAGING_TABLE], TRANSACTION
    )
    try:
        batch_run.run_curation(spark, tables, output_path, salt, feed_names=feed_names)
    except InvalidInputError as exc:
        log.warning("The run was refused: %s", exc)
    return read_audit(spark, output_path)


def restart_after_stop(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    salt: str | None = None,
) -> DataFrame:
    """Interrupt a run between exports, restart it and report the contents of each output."""
    tables = inputs.read_run_tables(spark, data_dir)
    return batch_run.rehearse_restart(
        spark, tables, inputs.resolve_output_dir(spark, output_dir), salt
    )


def workbook_runs_curated(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    salt: str | None = None,
) -> DataFrame:
    """Curate each valid workbook against its own catalog sheet and write the rows."""
    runs = workbook_runs.curate_workbooks(inputs.read_uploads(spark, data_dir), salt)
    return runs.write_curated(inputs.resolve_output_dir(spark, output_dir))


def workbook_runs_kpis(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    salt: str | None = None,
) -> DataFrame:
    """Compute and write the 16 KPIs for each valid workbook."""
    runs = workbook_runs.curate_workbooks(inputs.read_uploads(spark, data_dir), salt)
    return runs.write_kpis(inputs.resolve_output_dir(spark, output_dir))


def workbook_runs_audit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    salt: str | None = None,
) -> DataFrame:
    """Run and audit the pipeline for each workbook. An invalid file fails only its own run."""
    uploads_df = inputs.read_uploads(spark, data_dir)
    output_path = inputs.resolve_output_dir(spark, output_dir)
    return workbook_runs.run_workbooks(uploads_df, output_path, salt).select(
        "workbook_id", *RUN_AUDIT
    )


def workbook_runs_quality(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    salt: str | None = None,
) -> DataFrame:
    """Run the pipeline on every workbook and return data quality metrics for the valid ones."""
    uploads_df = inputs.read_uploads(spark, data_dir)
    output_path = inputs.resolve_output_dir(spark, output_dir)
    audit_df = workbook_runs.run_workbooks(uploads_df, output_path, salt)
    return audit_df.filter("error IS NULL").select(
        "workbook_id",
        "rows_loaded",
        "missing_prices",
        "invalid_quantities",
        "duplicates_removed",
        "rows_exported",
        "unmatched_rows",
        "null_pct",
        "null_warning",
    )


def workbook_run_exports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    salt: str | None = None,
) -> DataFrame:
    """Write CSV, Excel, KPI and audit files per workbook, and read both data exports back."""
    uploads_df = inputs.read_uploads(spark, data_dir)
    output_path = inputs.resolve_output_dir(spark, output_dir)
    return workbook_runs.read_exports(
        workbook_runs.export_workbooks(uploads_df, output_path, salt), output_path
    )


def consolidate_workbooks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    salt: str | None = None,
) -> DataFrame:
    """Merge all valid workbooks into one catalog and one deduplicated curated table."""
    uploads_df = inputs.read_uploads(spark, data_dir)
    output_path = inputs.resolve_output_dir(spark, output_dir)
    return table_runs.consolidate_workbooks(uploads_df, output_path, salt)


def text_id_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    salt: str | None = None,
) -> DataFrame:
    """Run the pipeline on the staging table, treating ids as strings such as TXN-17."""
    staging_df = read_table(spark, data_dir, inputs.STAGING_TABLE)
    catalog_df = inputs.catalog(spark, data_dir)
    output_path = inputs.resolve_output_dir(spark, output_dir)
    return table_runs.run_on_upload(
        staging_df, catalog_df, output_path, salt, CurationRules(id_type="string")
    )


def incremental_curated_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    salt: str | None = None,
) -> DataFrame:
    """Load the curated table incrementally, replaying the last batch to exercise idempotency."""
    feeds = inputs.feeds(spark, data_dir)
    catalog_df = inputs.catalog(spark, data_dir)
    loader = IncrementalLoad(spark, inputs.resolve_output_dir(spark, output_dir))
    batches = list(enumerate(build_delivery_filters(feeds.values()), 1))
    for batch_number, batch_filter in [*batches, batches[-1]]:
        batch_feeds = {name: df.filter(batch_filter) for name, df in feeds.items()}
        loader.merge(f"delivery-{batch_number}", batch_feeds, catalog_df, salt)
    return loader.read()


def product_catalog_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert late and duplicate updates into the catalog and write one row per product."""
    updates_df = read_table(spark, data_dir, inputs.UPDATES_TABLE)
    merged_df = upsert_catalog(inputs.catalog(spark, data_dir), updates_df)
    return write_table(
        merged_df, inputs.resolve_output_dir(spark, output_dir), "catalog"
    )
