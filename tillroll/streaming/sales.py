"""Incrementally update the curated table and its daily KPIs from the streaming feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.config import DEFAULT_RULES, CurationRules
from tillroll.functions.money import safe_divide, total
from tillroll.functions.privacy import resolve_salt
from tillroll.operators.dedup import repartition_by_id_range
from tillroll.operators.frames import cast_to_double
from tillroll.operators.validation import validate_inputs
from tillroll.plans.curation import curate_without_medians, select_output_columns
from tillroll.schemas import LOAD_ORDER, PII_COLUMNS
from tillroll.sinks.merge_table import MergeTable, sum_measures, keep_earliest
from tillroll.storage import join_path
from tillroll.streaming.runtime import start_foreach_batch

_DAILY_MEASURES = ("transactions", "quantity", "discount", "revenue", "profit")


def _curated_table(spark: SparkSession, folder: str) -> MergeTable:
    return MergeTable(spark, join_path(folder, "curated"), ["transaction_id"])


def start_curation(
    rows: DataFrame,
    products: DataFrame,
    folder: str,
    salt: str | None = None,
    rules: CurationRules = DEFAULT_RULES,
    interval: str | None = None,
) -> StreamingQuery:
    """Curate and upsert each micro-batch.

    Deduplication keeps the earliest record by load order, even if it arrives in a later batch.
    """
    resolved_salt = resolve_salt(salt)
    validate_inputs({}, products)
    table = _curated_table(rows.sparkSession, folder)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        sales_df = curate_without_medians(
            repartition_by_id_range(batch_df), products, resolved_salt, rules
        )
        table.merge(batch_id, sales_df, keep_earliest(LOAD_ORDER), recall=LOAD_ORDER)

    return start_foreach_batch(rows, table.path, upsert_batch, interval)


def read_curated(spark: SparkSession, folder: str) -> DataFrame:
    """Read the table maintained by :func:`start_curation`."""
    return select_output_columns(_curated_table(spark, folder).read())


def _daily_kpis_table(spark: SparkSession, folder: str) -> MergeTable:
    return MergeTable(spark, join_path(folder, "daily_kpis"), ["sale_day"])


def start_daily_kpis(
    rows: DataFrame,
    products: DataFrame,
    folder: str,
    rules: CurationRules = DEFAULT_RULES,
    interval: str | None = None,
) -> StreamingQuery:
    """Update daily sales totals incrementally, without re-aggregating history.

    A narrow ledger table stores each transaction's contribution. For each micro-batch, added ledger
    rows are added to their day's totals and retired rows are subtracted from their original day's.
    """
    validate_inputs({}, products)
    ledger_table = MergeTable(
        rows.sparkSession, join_path(folder, "daily_ledger"), ["transaction_id"]
    )
    kpis_table = _daily_kpis_table(rows.sparkSession, folder)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        sales_df = curate_without_medians(
            repartition_by_id_range(batch_df), products, rules=rules
        )
        contributions_df = sales_df.selectExpr(
            "transaction_id",
            *LOAD_ORDER,
            "date(transaction_date) AS sale_day",
            "1 AS transactions",
            *_DAILY_MEASURES[1:],
        )
        ledger_table.merge(batch_id, contributions_df, keep_earliest(LOAD_ORDER))
        delta_exprs = [
            total(F.expr(f"if(change = 'added', {name}, -{name})")).alias(name)
            for name in _DAILY_MEASURES
        ]
        changes_df = ledger_table.changes(batch_id).filter("sale_day IS NOT NULL")
        kpis_table.merge(
            batch_id,
            changes_df.groupBy("sale_day").agg(*delta_exprs),
            sum_measures(_DAILY_MEASURES),
        )

    unused_columns = [
        *PII_COLUMNS,
        "product_name",
        "city",
        "payment_method",
        "payment_status",
    ]
    return start_foreach_batch(
        rows.drop(*unused_columns, "order_note"),
        kpis_table.path,
        upsert_batch,
        interval,
    )


def read_daily_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Read the table maintained by :func:`start_daily_kpis`."""
    kpis_df = _daily_kpis_table(spark, folder).read().filter("transactions > 0")
    average_order_value = safe_divide(F.col("revenue"), F.col("transactions"))
    return cast_to_double(
        kpis_df.withColumn("average_order_value", average_order_value),
        *_DAILY_MEASURES[2:],
    )
