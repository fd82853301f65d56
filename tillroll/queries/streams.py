"""Streaming jobs backfilled from stored tables in several batches, restarting between batches."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.queries import inputs
from tillroll.schemas import PII_COLUMNS
from tillroll.streaming import monitoring, sales, uploads
from tillroll.streaming.replay import replay
from tillroll.streaming.runtime import read_feed_stream, read_upload_stream


def _redact_pii(df: DataFrame) -> DataFrame:
    """Replace PII values with empty strings, preserving nulls."""
    pii_cols = [name for name in PII_COLUMNS if name in df.columns]
    return df.withColumns({name: F.when(F.isnotnull(name), "") for name in pii_cols})


def _replay_feeds(
    spark: SparkSession,
    data_dir: str,
    start: Callable[[DataFrame], StreamingQuery],
    *,
    personal: bool = False,
) -> None:
    """Replay the feeds into a job's input directories, redacting PII unless ``personal`` is set."""
    source_dfs = inputs.feeds(spark, data_dir).values()
    feed_dfs = [df if personal else _redact_pii(df) for df in source_dfs]
    replay(feed_dfs, lambda input_dirs: start(read_feed_stream(spark, input_dirs)))


def stream_curated_transactions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    salt: str | None = None,
) -> DataFrame:
    """Curate the streaming feeds into one masked, enriched row per transaction."""
    output_path = inputs.resolve_output_dir(spark, output_dir)
    catalog_df = inputs.catalog(spark, data_dir)
    start_query = partial(
        sales.start_curation, products=catalog_df, folder=output_path, salt=salt
    )
    _replay_feeds(spark, data_dir, start_query, personal=True)
    return sales.read_curated(spark, output_path)


def stream_daily_kpis(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain headline KPIs per sales day, handling duplicate and late-arriving rows."""
    output_path = inputs.resolve_output_dir(spark, output_dir)
    catalog_df = inputs.catalog(spark, data_dir)
    start_query = partial(
        sales.start_daily_kpis, products=catalog_df, folder=output_path
    )
    _replay_feeds(spark, data_dir, start_query)
    return sales.read_daily_kpis(spark, output_path)


def stream_quality_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Monitor each feed per arrival day and alert when its null rate exceeds 25%."""
    output_path = inputs.resolve_output_dir(spark, output_dir)
    _replay_feeds(
        spark,
        data_dir,
        lambda stream_df: monitoring.start_quality_alerts(stream_df, output_path),
    )
    return monitoring.read_quality_alerts(spark, output_path)


def stream_feed_matches(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Match transactions across the two feed streams, reporting lag and whether amounts match."""
    output_path = inputs.resolve_output_dir(spark, output_dir)
    start_query = partial(monitoring.start_feed_matches, folder=output_path)
    _replay_feeds(spark, data_dir, start_query)
    return monitoring.read_feed_matches(spark, output_path)


def stream_workbook_runs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    salt: str | None = None,
) -> DataFrame:
    """Run the full pipeline on each workbook as it is uploaded and return its audit record."""
    output_path = inputs.resolve_output_dir(spark, output_dir)
    replay(
        [inputs.read_uploads(spark, data_dir)],
        lambda input_dirs: uploads.start_workbook_runs(
            read_upload_stream(spark, *input_dirs), output_path, salt
        ),
    )
    return uploads.read_run_audits(spark, output_path).select(
        "workbook_id",
        "file_name",
        "run_status",
        "error",
        "rows_loaded",
        "rows_exported",
        "total_revenue",
        "total_profit",
    )
