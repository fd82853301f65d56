"""File stream readers and helpers for running ``foreachBatch`` queries."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillroll.config import DEFAULT_RULES, CurationRules
from tillroll.operators.frames import union_feeds
from tillroll.operators.standardize import apply_types
from tillroll.schemas import FEED, with_id_type
from tillroll.session import with_settings
from tillroll.sources.workbooks import UPLOAD_SCHEMA
from tillroll.storage import join_path, scratch_scope


def _read_parquet_stream(
    spark: SparkSession,
    input_dir: str,
    schema: StructType | str,
    files_per_batch: int | None,
) -> DataFrame:
    options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    return spark.readStream.schema(schema).options(**options).parquet(input_dir)


def read_feed_stream(
    spark: SparkSession,
    input_dirs: Sequence[str],
    files_per_batch: int | None = None,
    rules: CurationRules = DEFAULT_RULES,
) -> DataFrame:
    """Stream Parquet files from one directory per feed and union them like the batch feeds."""
    schema = with_id_type(FEED, rules.id_type)
    streams = (
        _read_parquet_stream(spark, path, schema, files_per_batch)
        for path in input_dirs
    )
    return apply_types(union_feeds(streams), schema)


def read_upload_stream(
    spark: SparkSession, input_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream workbook uploads that arrive in ``input_dir`` as Parquet files."""
    return _read_parquet_stream(spark, input_dir, UPLOAD_SCHEMA, files_per_batch)


def with_state_partitions(stream_df: DataFrame, num_partitions: int) -> DataFrame:
    """Set the number of state store partitions for a stateful stream.

    Otherwise the query would open one state store per shuffle partition, a count sized for the
    session's largest tables, and commit all of them on every micro-batch.
    """
    return with_settings(
        stream_df, {"spark.sql.shuffle.partitions": str(num_partitions)}
    )


def start_foreach_batch(
    stream_df: DataFrame,
    folder: str,
    process_batch: Callable[[DataFrame, int], None],
    interval: str | None = None,
) -> StreamingQuery:
    """Call ``process_batch`` on each micro-batch, resuming from the checkpoint under ``folder``.

    With a trigger ``interval`` such as ``"1 minute"``, the query runs until stopped. Without one,
    it processes all available data and terminates.
    """

    def process_in_scratch_scope(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch_df.sparkSession):
            process_batch(batch_df, batch_id)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", join_path(folder, "progress"))
        .foreachBatch(process_in_scratch_scope)
        .trigger(**trigger)
        .start()
    )
