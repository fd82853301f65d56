"""Compute exact medians and other order statistics without sorting a whole group in one task.

Spark's ``median`` collects each group's distinct values in memory. Here the input is a histogram,
and ranks are found in two steps: values are counted in coarse buckets to locate the bucket that
contains a rank, and then only that bucket is sorted.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.frames import join_lookup, quoted

# Bucket width grows with the square root of the value. For fixed-point amounts, this keeps both the
# bucket count and the values per bucket near the square root of the number of possible values.
_BUCKET_EXPR = "bigint(signum(_value) * floor(10 * sqrt(abs(double(_value)))))"


def histogram(df: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """Count the ``occurrences`` of each value per group, including nulls."""
    return df.groupBy(*group_cols, value_col).agg(F.expr("count(*) AS occurrences"))


def _with_cumulative_counts(
    counts: DataFrame, group_cols: Sequence[str], order_by: str
) -> DataFrame:
    """Add the cumulative non-null count ``_reached`` and group totals ``known`` and ``missing``."""
    running_window = Window.partitionBy(*group_cols).orderBy(order_by)
    group_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    non_nulls = F.expr(f"sum(nvl2({order_by}, occurrences, 0))")
    nulls = F.expr(f"sum(nvl2({order_by}, 0, occurrences))")
    return counts.withColumns(
        {
            "_reached": non_nulls.over(running_window),
            "known": non_nulls.over(group_window),
            "missing": nulls.over(group_window),
        }
    )


def _with_cumulative_counts_near_ranks(
    values: DataFrame, group_cols: Sequence[str], ranks: Iterable[str]
) -> DataFrame:
    """Like :func:`_with_cumulative_counts`, but only for buckets that contain a requested rank."""
    bucketed = values.selectExpr("*", f"{_BUCKET_EXPR} AS _band")
    bucket_counts = bucketed.groupBy(*group_cols, "_band").agg(
        F.expr("sum(occurrences) AS occurrences")
    )
    contains_rank = [
        f"({rank}) BETWEEN _reached - occurrences + 1 AND _reached" for rank in ranks
    ]
    target_buckets = (
        _with_cumulative_counts(bucket_counts, group_cols, "_band")
        .filter(f"if(_band IS NULL, known = 0, {' OR '.join(contains_rank)})")
        .selectExpr(
            *group_cols, "_band", "known", "missing", "_reached - occurrences AS _below"
        )
    )
    running_count = F.sum("occurrences").over(
        Window.partitionBy(*group_cols, "_band").orderBy("_value")
    )
    return join_lookup(
        bucketed, target_buckets, [*group_cols, "_band"], "inner"
    ).withColumn("_reached", running_count + F.col("_below"))


def values_at_ranks(
    counts: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    ranks: Mapping[str, str],
) -> DataFrame:
    """Return the values at the given ascending ranks for each group of a :func:`histogram`.

    ``ranks`` maps each output column to a 1-based rank, written as a SQL expression over ``known``,
    the group's non-null count. The result also includes ``known`` and the null count, ``missing``.
    A group with only nulls still gets a row, with null at every rank.
    """
    values = counts.selectExpr(
        *group_cols, f"{quoted(value_col)} AS _value", "occurrences"
    )
    ranked = _with_cumulative_counts_near_ranks(values, group_cols, ranks.values())
    return ranked.groupBy(*group_cols, "known", "missing").agg(
        *[
            F.expr(f"min(if(_reached >= ({rank}), _value, NULL)) AS {quoted(name)}")
            for name, rank in ranks.items()
        ]
    )


def medians(counts: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """Compute the exact ``median`` per group of a :func:`histogram`, unrounded for even counts."""
    middle_ranks = {"_low": "(known + 1) div 2", "_high": "known div 2 + 1"}
    return values_at_ranks(counts, group_cols, value_col, middle_ranks).selectExpr(
        *group_cols, "known", "missing", "(_low + _high) * 0.5 AS median"
    )
