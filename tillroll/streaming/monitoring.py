"""Daily data quality monitoring and cross-feed reconciliation for the streaming feeds."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.config import DEFAULT_RULES, CurationRules
from tillroll.functions.dates import parse_timestamp, seconds_between
from tillroll.functions.money import percentage
from tillroll.operators.dedup import VALID_QUANTITY
from tillroll.operators.profiling import count_null_cells
from tillroll.schemas import TRANSACTION
from tillroll.sinks.merge_table import MergeTable
from tillroll.storage import join_path
from tillroll.streaming.runtime import start_foreach_batch, with_state_partitions

log = logging.getLogger(__name__)


def daily_quality(rows: DataFrame, rules: CurationRules = DEFAULT_RULES) -> DataFrame:
    """Compute data quality metrics per feed and arrival day, for batch or streaming input.

    ``alert`` is true when the null percentage exceeds ``rules.null_warning_pct``.
    """
    parsed_date = parse_timestamp(F.col("transaction_date"), rules.date_formats)
    null_count = F.sum(count_null_cells(TRANSACTION.names))
    cell_count = F.count("*") * len(TRANSACTION)
    return rows.groupBy("feed", F.expr("date(received_at) AS received_day")).agg(
        F.expr("count(*) AS rows_loaded"),
        F.expr("count_if(price IS NULL) AS missing_prices"),
        F.expr(f"count(*) - count_if({VALID_QUANTITY}) AS invalid_quantities"),
        F.count_if(parsed_date.isNull()).alias("unreadable_dates"),
        percentage(null_count, cell_count).alias("null_pct"),
        (null_count * 100 > cell_count * rules.null_warning_pct).alias("alert"),
    )


def _quality_table(spark: SparkSession, folder: str) -> MergeTable:
    return MergeTable(spark, join_path(folder, "quality"), ["feed", "received_day"])


def start_quality_alerts(
    rows: DataFrame,
    folder: str,
    rules: CurationRules = DEFAULT_RULES,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert :func:`daily_quality` metrics and log alerts. State is one row per feed and day."""
    table = _quality_table(rows.sparkSession, folder)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.merge(batch_id, batch_df)
        if (
            alert_count := table.changes(batch_id)
            .filter("change = 'added' AND alert")
            .count()
        ):
            log.warning(
                "Batch %d: %d feed days have too many null cells", batch_id, alert_count
            )

    metrics_df = with_state_partitions(daily_quality(rows, rules), 4)
    return start_foreach_batch(metrics_df, table.path, upsert_batch, interval)


def read_quality_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Read the table maintained by :func:`start_quality_alerts`."""
    return _quality_table(spark, folder).read()


def _build_feed_match(arrival1: Column, arrival2: Column) -> Column:
    """Build a struct of a transaction's earliest arrivals, their lag and whether amounts agree."""
    lag_seconds = seconds_between(arrival1["received_at"], arrival2["received_at"])
    return F.struct(
        arrival1.alias("arrival1"),
        arrival2.alias("arrival2"),
        lag_seconds.alias("lag_seconds"),
        arrival1["amounts"].eqNullSafe(arrival2["amounts"]).alias("amounts_agree"),
    )


def _merge_earliest_arrivals(stored: Column, incoming: Column) -> Column:
    return _build_feed_match(
        *[F.least(stored[field], incoming[field]) for field in ("arrival1", "arrival2")]
    )


def _feed_matches_table(spark: SparkSession, folder: str) -> MergeTable:
    return MergeTable(spark, join_path(folder, "feed_matches"), ["transaction_id"])


def start_feed_matches(
    rows: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Match each transaction's earliest arrivals in feeds 1 and 2, with no limit on the lag.

    A stream-stream join would need unbounded state and would match every duplicate of an ID.
    Instead, each micro-batch is aggregated to one row per ID and upserted into the table, where
    later batches can match it.
    """
    table = _feed_matches_table(rows.sparkSession, folder)
    arrivals_df = rows.selectExpr(
        "transaction_id",
        "feed",
        "struct(received_at, row_no, struct(price, quantity, discount) AS amounts) AS arrival",
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        earliest_arrivals = [
            F.expr(f"min(if(feed = {feed}, arrival, NULL))") for feed in (1, 2)
        ]
        matches_df = batch_df.groupBy("transaction_id").agg(
            _build_feed_match(*earliest_arrivals).alias("match")
        )
        table.merge(
            batch_id,
            matches_df.select("transaction_id", "match.*"),
            _merge_earliest_arrivals,
        )

    return start_foreach_batch(arrivals_df, table.path, upsert_batch, interval)


def read_feed_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Read the transactions that :func:`start_feed_matches` has found in both feeds."""
    matched_df = (
        _feed_matches_table(spark, folder).read().filter("lag_seconds IS NOT NULL")
    )
    return matched_df.selectExpr(
        "transaction_id",
        "arrival1.row_no AS row_no1",
        "arrival2.row_no AS row_no2",
        "lag_seconds",
        "amounts_agree",
    )
