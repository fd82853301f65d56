"""Shared DataFrame helpers for unions, joins and reshaping."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.schemas import PROVENANCE_COLUMNS


def quoted(name: str) -> str:
    """Quote a column name so that Spark treats any dots or backticks in it literally."""
    return "`" + name.replace("`", "``") + "`"


def data_columns(df: DataFrame) -> list[str]:
    """Return the column names, excluding provenance metadata."""
    return [name for name in df.columns if name not in PROVENANCE_COLUMNS]


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_feeds(feeds: Iterable[DataFrame]) -> DataFrame:
    """Union any number of feeds, numbering them from 1 in a ``feed`` column.

    Each feed must have its own ``row_no``; ``(feed, row_no)`` defines the load order.
    """
    return union_by_name(
        df.selectExpr(f"{feed_no} AS feed", "*") for feed_no, df in enumerate(feeds, 1)
    )


def cast_to_double(df: DataFrame, *columns: str) -> DataFrame:
    """Cast decimal amounts to double, for presentation after all aggregation is done."""
    return df.withColumns({name: F.expr(f"double({quoted(name)})") for name in columns})


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a lookup table that is unique on ``keys``, using null-safe equality.

    The broadcast hint is deliberately omitted. Given a materialized table, Spark picks the strategy
    from its file size: a small table is broadcast, and a large one uses a shuffle join in which
    adaptive query execution splits skewed partitions.
    """
    aliases = {key: f"_lookup_{position}" for position, key in enumerate(keys)}
    join_condition = " AND ".join(
        f"{quoted(key)} <=> {alias}" for key, alias in aliases.items()
    )
    joined = df.join(lookup_df.withColumnsRenamed(aliases), F.expr(join_condition), how)
    return joined.drop(*aliases.values())


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[Column | str],
    order_by: Sequence[Column | str],
    limit: int,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with their row number in ``rank``.

    Spark also applies the limit within each map task, so large groups are truncated before the
    shuffle.
    """
    rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(f"rank <= {limit:d}")
