"""Run the curation job on many uploaded workbooks at once, each as an independent run.

There is no loop over files. The batch operators are scoped by ``workbook_id``, so the number of
Spark stages is independent of the number of workbooks, and the rows of a large workbook are
distributed across the cluster as soon as they are decoded.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.config import DEFAULT_RULES, CurationRules
from tillroll.functions.money import percentage, total
from tillroll.operators.catalog import UNMATCHED_CONDITION
from tillroll.operators.kpis import kpi_report
from tillroll.operators.profiling import count_null_cells
from tillroll.operators.standardize import apply_types, mask_personal_data
from tillroll.operators.workbook_checks import profile_run_sheets, verdicts
from tillroll.plans.curation import curate, select_output_columns, stored
from tillroll.schemas import (
    CATALOG_TABLE,
    CURATED_COLUMNS,
    REQUIRED_COLUMNS,
    TRANSACTION,
    with_id_type,
)
from tillroll.session import run_concurrently
from tillroll.sinks import audit, run_folders
from tillroll.sinks.kpi_json import kpi_documents, write_kpi_json
from tillroll.sources import workbooks
from tillroll.storage import join_path, exists, materialize, scratch_scope, write_table

log = logging.getLogger(__name__)

SCOPE = ("workbook_id",)
AUDIT_COLUMNS = (*SCOPE, *audit.RUN_AUDIT, *audit.RUN_QUALITY)

_SHEET_COLUMNS = ("read_error", "sheet_name", "header", "digest", "filled_cells")


@dataclass(frozen=True)
class CheckedWorkbooks:
    """The typed and masked rows of all required sheets, and each workbook's validation result."""

    rows: DataFrame
    verdicts: DataFrame

    def _sound_rows(self) -> DataFrame:
        failed = self.verdicts.filter("error IS NOT NULL").select(*SCOPE)
        return self.rows.filter(workbooks.DATA_ROW).join(
            failed, list(SCOPE), "left_anti"
        )

    def feeds(self) -> DataFrame:
        """Return the feed rows of valid workbooks, including their ``extra_cells``."""
        return self._sound_rows().filter("feed IS NOT NULL").drop(*_SHEET_COLUMNS)

    def products(self) -> DataFrame:
        """Return the catalogue rows of valid workbooks."""
        return self._sound_rows().filter(F.col("sheet_name") == CATALOG_TABLE)

    def passed(self) -> DataFrame:
        """Return the valid workbooks and the ``extra_columns`` to include in their exports."""
        known_columns = F.lit([*SCOPE, *TRANSACTION.names, *CURATED_COLUMNS])
        extra_columns = F.array_except("feed_columns", known_columns).alias(
            "extra_columns"
        )
        return self.verdicts.filter("error IS NULL").select(*SCOPE, extra_columns)


def check_workbooks(
    uploads: DataFrame, salt: str | None = None, rules: CurationRules = DEFAULT_RULES
) -> CheckedWorkbooks:
    """Decode each workbook once, materialise its required sheets with PII masked, and validate it."""
    non_null_count = (
        len(TRANSACTION) - count_null_cells(TRANSACTION.names) + F.size("extra_cells")
    )
    raw_rows = workbooks.table_rows(
        uploads, REQUIRED_COLUMNS, TRANSACTION.names
    ).withColumns({"feed": workbooks.feed_number(), "filled_cells": non_null_count})
    typed_rows = apply_types(raw_rows, with_id_type(TRANSACTION, rules.id_type))
    masked_rows = materialize(mask_personal_data(typed_rows, salt), "sheet-rows")
    return CheckedWorkbooks(
        masked_rows, materialize(verdicts(masked_rows), "workbook-verdicts")
    )


@dataclass(frozen=True)
class WorkbookRuns:
    """Checked workbooks, and the curated sales of those that passed validation."""

    checked: CheckedWorkbooks
    sales: DataFrame
    rules: CurationRules

    def stored(self) -> WorkbookRuns:
        """Return a copy with ``sales`` materialised for reuse across outputs."""
        return replace(self, sales=stored(self.sales))

    def write_curated(self, output_dir: str, name: str = "curated") -> DataFrame:
        """Write and return the curated rows of all successful workbooks."""
        return write_table(select_output_columns(self.sales, SCOPE), output_dir, name)

    def kpis(self) -> DataFrame:
        """Return the KPI report for each successful workbook."""
        return kpi_report(self.sales, self.checked.passed().select(*SCOPE))

    def write_kpis(self, output_dir: str) -> DataFrame:
        """Write each successful workbook's KPIs as a table and as JSON, and return the table."""
        report = write_table(self.kpis(), output_dir, "kpis")
        write_kpi_json(report, output_dir, SCOPE)
        return report

    def write_profiles(self, output_dir: str) -> DataFrame:
        """Write and return the profiles of each successful workbook's three sheets."""
        profiles = profile_run_sheets(self.checked.rows)
        valid_profiles = profiles.join(self.checked.passed(), list(SCOPE), "left_semi")
        return write_table(valid_profiles, output_dir, "sheet_profiles")

    def outcomes(self) -> DataFrame:
        """Return each workbook's status and error, plus counts, warnings and totals if it passed."""
        totals = self.sales.groupBy(*SCOPE).agg(
            F.count("*").alias("transactions"),
            F.expr(f"count_if({UNMATCHED_CONDITION}) AS unmatched"),
            *[total(name).cast("double").alias(name) for name in ("revenue", "profit")],
        )
        cleaned_count = F.col("transactions")
        null_count = F.col("null_cells")
        cell_count = F.col("cells")
        metrics = {
            "rows_loaded": F.col("rows_loaded"),
            "rows_cleaned": cleaned_count,
            "rows_exported": cleaned_count,
            "total_revenue": F.col("revenue"),
            "total_profit": F.col("profit"),
            "missing_prices": F.col("missing_prices"),
            "invalid_quantities": F.expr("rows_loaded - valid_rows"),
            "duplicates_removed": F.col("valid_rows") - cleaned_count,
            "unmatched_rows": F.col("unmatched"),
            "null_pct": percentage(null_count, cell_count),
            "null_warning": null_count * 100 > cell_count * self.rules.null_warning_pct,
            "unmatched_warning": F.col("unmatched") > 0,
        }
        joined = self.checked.verdicts.join(totals, list(SCOPE), "left")
        return joined.fillna(0, totals.drop(*SCOPE).columns).select(
            *SCOPE,
            F.expr(f"nvl2(error, '{audit.FAILED}', '{audit.SUCCESS}') AS run_status"),
            "error",
            *[
                F.when(F.isnull("error"), value).alias(name)
                for name, value in metrics.items()
            ],
            F.lit(audit.clock_time()).alias("run_timestamp"),
        )


def curate_workbooks(
    uploads: DataFrame,
    salt: str | None = None,
    rules: CurationRules = DEFAULT_RULES,
    *,
    keep_extras: bool = False,
) -> WorkbookRuns:
    """Validate each workbook, and curate the valid ones against their own catalogue sheet."""
    checked = check_workbooks(uploads, salt, rules)
    feeds = checked.feeds() if keep_extras else checked.feeds().drop("extra_cells")
    return WorkbookRuns(
        checked, curate(feeds, checked.products(), rules=rules, scope=SCOPE), rules
    )


def _log_findings(audits: DataFrame) -> None:
    conditions = {
        "failed": "error IS NOT NULL",
        "have too many null cells": "null_warning",
        "have rows with no product name in their catalogue": "unmatched_warning",
    }
    counts = audits.selectExpr(
        *[f"count_if({condition})" for condition in conditions.values()]
    ).first()
    for message, count in zip(conditions, counts):
        if count:
            log.warning("%d workbooks %s; see their audits", count, message)


def run_workbooks(
    uploads: DataFrame,
    output_dir: str,
    salt: str | None = None,
    rules: CurationRules = DEFAULT_RULES,
) -> DataFrame:
    """Write the curated, KPI and sheet profile tables, then write and return the audit records."""
    spark = uploads.sparkSession
    with scratch_scope(spark):
        runs = curate_workbooks(uploads, salt, rules).stored()
        audits = runs.outcomes().select(*AUDIT_COLUMNS)
        # Clear previous audit records so they cannot report success for outputs being overwritten.
        if exists(spark, join_path(output_dir, audit.AUDIT_OUTPUT)):
            audit.write_audit(audits.limit(0), output_dir)
        writers = (runs.write_curated, runs.write_kpis, runs.write_profiles)
        run_concurrently(spark, [partial(write, output_dir) for write in writers])
        audits = audit.write_audit(audits, output_dir)
    _log_findings(audits)
    return audits


def export_workbooks(
    uploads: DataFrame,
    output_dir: str,
    salt: str | None = None,
    rules: CurationRules = DEFAULT_RULES,
) -> WorkbookRuns:
    """Export each workbook's CSV, Excel and KPI files to its own folder, writing the audit last.

    Exports include any extra feed columns. A failed workbook produces only an audit record.
    """
    runs = curate_workbooks(uploads, salt, rules, keep_extras=True).stored()
    start_times = runs.checked.verdicts.select(
        *SCOPE, F.lit(audit.clock_time()).alias("started_at")
    )
    run_folders.init_run_folders(start_times, output_dir)
    curated = select_output_columns(runs.sales, SCOPE)
    documents = kpi_documents(runs.kpis(), SCOPE)
    valid_workbooks = runs.checked.passed()
    export_counts, _ = run_concurrently(
        uploads.sparkSession,
        [
            lambda: run_folders.write_tables(
                curated, valid_workbooks, output_dir, "transaction_id"
            ),
            lambda: run_folders.write_documents(
                documents, output_dir, "kpis", "kpis.*"
            ),
        ],
    )
    outcomes = (
        runs.outcomes().drop("rows_exported").select("*", run_folders.run_folder_name())
    )
    audits = materialize(
        outcomes.join(export_counts, "run", "left").drop("run"), "audits"
    )
    run_folders.write_documents(audits, output_dir, "audit", *AUDIT_COLUMNS)
    _log_findings(audits)
    return runs


def read_exports(runs: WorkbookRuns, output_dir: str) -> DataFrame:
    """Read the :func:`export_workbooks` output: one row per workbook, ``format`` and transaction."""
    schema = select_output_columns(runs.sales, SCOPE).drop("extra_cells").schema
    df = run_folders.read_tables(runs.checked.passed(), output_dir, schema)
    return df.select(*SCOPE, "format", *CURATED_COLUMNS, "extra_cells")
