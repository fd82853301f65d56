"""Replay stored tables in arrival order to backfill a job or test checkpoint recovery."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.operators.frames import union_by_name
from tillroll.session import run_concurrently
from tillroll.storage import create_scratch_folder, scratch_scope

DEFAULT_NUM_DELIVERIES = 3


def build_delivery_filters(
    tables: Iterable[DataFrame], deliveries: int = DEFAULT_NUM_DELIVERIES
) -> list[Column]:
    """Build ``received_at`` filters for consecutive time ranges with similar row counts."""
    probabilities = [i / deliveries for i in range(deliveries + 1)]
    arrivals_df = union_by_name(table.select("received_at") for table in tables)
    quantiles = F.percentile_approx("received_at", probabilities, 100).cast(
        "array<string>"
    )
    boundaries = arrivals_df.select(quantiles).first()[0] or []
    predicates = [
        f"received_at < TIMESTAMP_NTZ '{boundary}'" for boundary in boundaries[1:-1]
    ]
    return [
        F.expr(f"NOT ({before_start}) AND {before_end}")
        for before_start, before_end in zip(
            ["false", *predicates], [*predicates, "true"]
        )
    ]


def replay(
    tables: Sequence[DataFrame],
    start: Callable[[list[str]], StreamingQuery],
    deliveries: int = DEFAULT_NUM_DELIVERIES,
) -> None:
    """Replay the tables one time range at a time through the query created by ``start``.

    ``start`` receives one input directory per table. The query terminates after each delivery and
    is restarted for the next, so every delivery after the first resumes from a checkpoint.
    """
    spark = tables[0].sparkSession
    with scratch_scope(spark):
        input_dirs = [create_scratch_folder(spark, "inbox") for _ in tables]
        for delivery_filter in build_delivery_filters(tables, deliveries):
            writers = [
                table.filter(delivery_filter).write.mode("append") for table in tables
            ]
            run_concurrently(
                spark,
                [partial(w.parquet, path) for w, path in zip(writers, input_dirs)],
            )
            start(input_dirs).awaitTermination()
