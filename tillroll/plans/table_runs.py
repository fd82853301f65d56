"""Audited jobs that produce a single curated Parquet table and its KPI document."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.config import DEFAULT_RULES, CurationRules
from tillroll.operators.dedup import VALID_QUANTITY
from tillroll.operators.frames import union_feeds
from tillroll.operators.kpis import kpi_report
from tillroll.operators.validation import validate_inputs
from tillroll.plans.curation import (
    CURATED_OUTPUT,
    curate,
    select_output_columns,
    compute_audit_metrics,
    stored,
)
from tillroll.plans.intake import QUARANTINE_OUTPUT, get_quarantined_rows
from tillroll.plans.workbook_runs import check_workbooks
from tillroll.schemas import PRODUCT, TRANSACTION, with_id_type
from tillroll.session import run_concurrently
from tillroll.sinks import audit
from tillroll.sinks.kpi_json import write_kpi_json
from tillroll.sources.uploads import convert_staging
from tillroll.storage import materialize, scratch_scope, write_table

log = logging.getLogger(__name__)


def _publish(
    sales: DataFrame,
    extra_tables: Mapping[str, DataFrame],
    metrics: Mapping,
    output_dir: str,
) -> DataFrame:
    """Overwrite the curated table, its KPIs and any extra tables, then write the audit record."""
    spark = sales.sparkSession
    audit.withdraw_success(spark, output_dir)
    tables = {CURATED_OUTPUT: select_output_columns(sales), **extra_tables}
    writes = [partial(write_table, df, output_dir, name) for name, df in tables.items()]
    writes.append(partial(write_kpi_json, kpi_report(sales), output_dir))
    curated, *_ = run_concurrently(spark, writes)
    audit.record_run(
        spark, output_dir, audit.SUCCESS, rows_exported=curated.count(), **metrics
    )
    return curated


def run_on_upload(
    upload: DataFrame,
    products: DataFrame,
    output_dir: str,
    salt: str | None = None,
    rules: CurationRules = DEFAULT_RULES,
) -> DataFrame:
    """Curate an all-string upload as the only feed, and return the written table.

    Ids are parsed according to ``rules.id_type``. Rows without a valid transaction id are listed
    in ``quarantine`` and excluded from further processing.
    """
    spark = upload.sparkSession
    with audit.failures_audited(spark, output_dir), scratch_scope(spark):
        converted = convert_staging(upload, with_id_type(TRANSACTION, rules.id_type))
        accepted = converted.filter("accepted").drop("accepted", "failed_columns")
        validate_inputs({"the upload": accepted}, products)
        feed_rows = union_feeds([accepted])
        sales = stored(curate(feed_rows, products, salt, rules))
        quarantine = {QUARANTINE_OUTPUT: get_quarantined_rows(converted)}
        return _publish(
            sales,
            quarantine,
            compute_audit_metrics(feed_rows, sales, rules),
            output_dir,
        )


def consolidate_workbooks(
    uploads: DataFrame,
    output_dir: str,
    salt: str | None = None,
    rules: CurationRules = DEFAULT_RULES,
) -> DataFrame:
    """Curate all valid workbooks in a single run, and return the written table.

    Uploads are ordered by ``received_at``, then ``workbook_id``. Deduplication keeps each sale from
    its earliest upload and each product in the output ``catalog`` from its latest. The ``uploads``
    column counts the workbooks containing the sale. Invalid workbooks are skipped and listed in
    ``failed_workbooks``.
    """
    spark = uploads.sparkSession
    with audit.failures_audited(spark, output_dir), scratch_scope(spark):
        checked = check_workbooks(uploads, salt, rules)
        failed = checked.verdicts.filter("error IS NOT NULL").select(
            "workbook_id", "error"
        )
        if count := failed.count():
            log.warning(
                "%d workbooks are left out; they are listed in %s", count, output_dir
            )

        upload_order = uploads.selectExpr(
            "workbook_id", "struct(received_at, workbook_id) AS upload"
        )
        latest = F.max(F.struct("upload", *PRODUCT.names)).alias("latest")
        latest_products = (
            checked.products()
            .join(upload_order, "workbook_id")
            .groupBy("product_id")
            .agg(latest)
        )
        catalog = materialize(
            latest_products.select("latest.*").drop("upload"), "catalog"
        )

        feed_rows = checked.feeds().join(upload_order, "workbook_id")
        feed_rows = feed_rows.withColumn("feed", F.struct("upload", "feed")).drop(
            "upload", "extra_cells"
        )
        by_transaction = feed_rows.filter(VALID_QUANTITY).groupBy("transaction_id")
        upload_counts = by_transaction.agg(
            F.count_distinct("workbook_id").alias("uploads")
        )
        sales = stored(
            curate(feed_rows, catalog, rules=rules).join(
                upload_counts, "transaction_id"
            )
        )

        metrics = compute_audit_metrics(feed_rows.drop("workbook_id"), sales, rules)
        extra_tables = {"catalog": catalog, "failed_workbooks": failed}
        return _publish(sales, extra_tables, metrics, output_dir)
