"""Data quality profiling for raw tables. Empty strings always count as values, not nulls."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.config import NULL_WARNING_PCT
from tillroll.functions.money import percentage, safe_divide_rounded, total
from tillroll.operators.frames import data_columns, quoted, union_by_name

# HyperLogLog sketches use 2^14 registers, for a standard error under 1%.
SKETCH_PRECISION = 14


def count_null_cells(columns: Sequence[str]) -> Column:
    """Count how many of the given columns are null in each row."""
    return F.expr(" + ".join(f"int({quoted(name)} IS NULL)" for name in columns))


def row_digest(columns: Sequence[str]) -> list[Column]:
    """Return two independent 64-bit hashes of a row's values and null flags."""
    values = [F.col(quoted(name)) for name in columns]
    return [F.xxhash64(F.lit(seed), *values, *map(F.isnull, values)) for seed in (1, 2)]


def content_fingerprint(df: DataFrame) -> str:
    """Compute a table checksum that is independent of row and column order."""
    sums = [total(part.cast("decimal(38)")) for part in row_digest(sorted(df.columns))]
    return "".join(f"{int(part) % 2**64:016x}" for part in df.select(*sums).first())


def _profile_table(name: str, df: DataFrame) -> DataFrame:
    columns = data_columns(df)
    digest_counts = df.groupBy(*row_digest(columns)).agg(
        F.count("*").alias("copies"), F.sum(count_null_cells(columns)).alias("nulls")
    )
    return digest_counts.select(
        F.lit(name).alias("table_name"),
        total("copies").alias("total_rows"),
        F.lit(len(columns)).alias("total_columns"),
        total("nulls").alias("null_cells"),
        total(F.col("copies") - 1).alias("duplicate_rows"),
    )


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count each table's rows, columns, null cells and exact duplicates in a single scan.

    Rows are compared by a 128-bit digest, so no raw values, and therefore no PII, are shuffled.
    """
    return union_by_name(_profile_table(name, df) for name, df in tables.items())


def _aggregate_per_column(
    tables: Mapping[str, DataFrame], build_measures: Callable[[str], Sequence[str]]
) -> DataFrame:
    """Aggregate each table once with the SQL from ``build_measures``, giving one row per column."""

    def profile(name: str, df: DataFrame) -> DataFrame:
        columns, types = data_columns(df), dict(df.dtypes)
        entries = ", ".join(
            f"struct({', '.join(build_measures(quoted(c)))})" for c in columns
        )
        return (
            df.selectExpr(f"array({entries}) AS entries")
            .selectExpr("posexplode(entries) AS (position, entry)")
            .select(
                F.lit(name).alias("table_name"),
                F.get(F.lit(columns), "position").alias("column_name"),
                F.get(F.lit([types[c] for c in columns]), "position").alias(
                    "data_type"
                ),
                "entry.*",
            )
        )

    return union_by_name(profile(name, df) for name, df in tables.items())


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the data type, null count and null percentage of every column."""
    counts = _aggregate_per_column(
        tables,
        lambda column: [
            f"count(*) - count({column}) AS null_count",
            "count(*) AS cells",
        ],
    )
    null_pct = safe_divide_rounded(F.col("null_count") * 100, F.col("cells")).cast(
        "double"
    )
    return counts.withColumn("null_pct", null_pct).drop("cells")


def estimate_cardinality(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Estimate the distinct count of every column in constant memory."""

    def build_measures(column: str) -> list[str]:
        # Hash first so the sketch accepts any type and counts empty strings, which it would ignore.
        sketch = f"hll_sketch_agg(nvl2({column}, xxhash64({column}), NULL), {SKETCH_PRECISION})"
        return [
            f"count({column}) AS non_null_values",
            f"hll_sketch_estimate({sketch}) AS estimate",
        ]

    return _aggregate_per_column(tables, build_measures).selectExpr(
        "table_name",
        "column_name",
        "non_null_values",
        "least(estimate, non_null_values) AS distinct_values",
    )


def null_density(df: DataFrame, threshold_pct: float = NULL_WARNING_PCT) -> DataFrame:
    """Return one row with the null cell percentage; ``warning`` is true above the threshold."""
    columns = data_columns(df)
    cells = F.col("total_cells")
    nulls = F.col("null_cells")
    return df.agg(
        (F.count("*") * len(columns)).alias("total_cells"),
        total(count_null_cells(columns)).alias("null_cells"),
    ).withColumns(
        {
            "null_pct": percentage(nulls, cells),
            "warning": nulls * 100 > cells * threshold_pct,
        }
    )
