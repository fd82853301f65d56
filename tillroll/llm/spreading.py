"""Skew-resistant helpers for distributed prefix sums, pairwise comparisons and counting."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.storage import materialize


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def with_exclusive_prefix_sum(
    df: DataFrame,
    output_col: str,
    weight_col: str,
    order_cols: Sequence[str],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Add ``output_col``, the sum of ``weight_col`` over preceding rows in each non-null group.

    Rows are range-partitioned, so a group of any size is summed across many tasks. Only one
    subtotal per range is shuffled to a single partition.
    """

    def exclusive_sum(*partition_cols: str, order_by: Sequence[str]) -> Column:
        window_spec = Window.partitionBy(*partition_cols).orderBy(*order_by)
        return F.sum(weight_col).over(
            window_spec.rowsBetween(Window.unboundedPreceding, 0)
        ) - F.col(weight_col)

    ranged_df = df.repartitionByRange(*group_cols, *order_cols).withColumn(
        "_range", F.spark_partition_id()
    )
    ranged_df = materialize(ranged_df, "ranges")
    range_keys = [*group_cols, "_range"]
    subtotals = ranged_df.groupBy(*range_keys).agg(F.sum(weight_col).alias(weight_col))
    range_offsets = subtotals.select(
        *range_keys, exclusive_sum(*group_cols, order_by=["_range"]).alias("_carried")
    )
    return (
        ranged_df.join(range_offsets, range_keys)
        .withColumn(
            output_col,
            F.col("_carried") + exclusive_sum(*range_keys, order_by=order_cols),
        )
        .drop("_range", "_carried")
    )


def assign_tiles(
    df: DataFrame,
    cell: Sequence[str],
    identity: Sequence[str],
    probes: int,
    entries: int,
) -> DataFrame:
    """Add a ``tile`` salt so that each probe-entry pair in a cell shares exactly one tile.

    ``is_probe`` distinguishes probes from entries. ``probes`` and ``entries`` are approximate
    per-tile row limits: a larger cell is split into a grid, with each probe replicated across a
    grid row and each entry down a grid column. Cells with no probes or no entries have no pairs
    to compare and are dropped.
    """
    grids = df.groupBy(*cell).agg(
        F.expr(f"ceil(count_if(is_probe) / {probes:d}) AS _height"),
        F.expr(f"ceil(count_if(NOT is_probe) / {entries:d}) AS _width"),
    )
    # Filtering out single-tile cells usually makes this table small enough to broadcast.
    grids = materialize(grids.filter("_height * _width != 1"), "grids")
    joined_df = df.join(grids, list(cell), "left").fillna(1, ["_height", "_width"])
    height = F.col("_height")
    width = F.col("_width")
    identity_hash = F.xxhash64(*identity)
    row_start = F.pmod(identity_hash, height) * width
    probe_tiles = F.sequence(row_start, row_start + width - 1)
    entry_tiles = F.sequence(F.pmod(identity_hash, width), height * width - 1, width)
    tiles = F.explode(F.when(F.col("is_probe"), probe_tiles).otherwise(entry_tiles))
    return joined_df.filter(height * width > 0).select(*df.columns, tiles.alias("tile"))


def aggregate_counters(
    df: DataFrame, count_fn: Callable[[pa.RecordBatch], np.ndarray], n_counters: int
) -> np.ndarray:
    """Sum the length-``n_counters`` arrays that ``count_fn`` returns for each batch."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = sum(map(count_fn, batches), np.zeros(n_counters, np.int64))
        nonzero_idx = np.flatnonzero(counts)
        yield pa.record_batch({"counter": nonzero_idx, "amount": counts[nonzero_idx]})

    subtotals = df.mapInArrow(sum_partition, "counter long, amount long")
    totals = np.zeros(n_counters, np.int64)
    for counter, amount in subtotals.groupBy("counter").sum("amount").collect():
        totals[counter] = amount
    return totals
