"""Checks on inputs. Each returns a table of findings; only :func:`require_valid` stops a run."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType

from tillroll.functions.numbers import convert_text
from tillroll.functions.text import is_blank
from tillroll.operators.frames import quoted, union_by_name
from tillroll.schemas import (
    CATALOG_TABLE,
    PRODUCT,
    REQUIRED_FEED_COLUMNS,
    RESERVED_COLUMNS,
)

# The reasons that an audit record gives for refusing an input.
NO_WORKBOOKS = "No workbooks found"
UNREADABLE_WORKBOOK = "Unreadable workbook"
MISSING_SHEETS = "Required sheets not found in Excel file"
MISSING_TABLES = "Required tables not found"
INVALID_SCHEMA = "Schema validation failed"
MISSING_IDS = "Missing transaction IDs detected"
REUSED_DELIVERY_ID = "Delivery id was already used for other content"
DUPLICATE_PRODUCTS = "Duplicate product_id values found in product dimension"


class InvalidInputError(ValueError):
    """An input cannot be curated. ``reason`` is one of a fixed set; ``detail`` says where."""

    def __init__(self, reason: str, detail: str):
        super().__init__(f"{reason}: {detail}")
        self.reason = reason
        self.detail = detail


def missing_columns(rows: DataFrame, required: Sequence[str]) -> list[str]:
    """The required names that are not columns. Case and white space matter."""
    return [name for name in required if name not in rows.columns]


def _is_key_missing(rows: DataFrame, key: str) -> Column:
    value = F.col(quoted(key))
    return (
        is_blank(value)
        if isinstance(rows.schema[key].dataType, StringType)
        else value.isNull()
    )


def count_missing_keys(
    tables: Mapping[str, DataFrame], key: str = "transaction_id"
) -> DataFrame:
    """Per table, how many rows have a null or blank key, and the first of them."""
    counts = union_by_name(
        rows.select("row_no", _is_key_missing(rows, key).alias("missing")).select(
            F.lit(name).alias("table_name"),
            F.expr("count(*) AS total_rows"),
            F.expr("count_if(missing) AS missing_keys"),
            F.expr("min(if(missing, row_no, NULL)) AS first_missing_row"),
        )
        for name, rows in tables.items()
    )
    return counts.withColumn("passed", F.expr("missing_keys = 0"))


def find_duplicate_keys(
    tables: Mapping[str, DataFrame], key: str, values: Sequence[str]
) -> DataFrame:
    """The keys that a table holds more than once, and in how many ``versions`` of ``values``."""
    rows = union_by_name(
        table.select(F.lit(name).alias("table_name"), key, *values)
        for name, table in tables.items()
    )
    return (
        rows.groupBy("table_name", key, *values)
        .count()
        .groupBy("table_name", key)
        .agg(F.expr("sum(count) AS copies"), F.expr("count(*) AS versions"))
        .filter("copies > 1")
    )


def conversion_counts(rows: DataFrame, types: Mapping[str, DataType]) -> DataFrame:
    """Per text column, how many cells are blank, convert to its type, or fail to."""
    outcomes = rows.select(
        "row_no",
        *[
            F.when(
                ~is_blank(F.col(quoted(name))),
                convert_text(F.col(quoted(name)), data_type).isNotNull(),
            ).alias(name)
            for name, data_type in types.items()
        ],
    )
    findings = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.expr(f"count_if({quoted(name)} IS NULL) AS blank_values"),
            F.expr(f"count_if({quoted(name)}) AS valid_values"),
            F.expr(f"count_if(NOT {quoted(name)}) AS failed_values"),
            F.expr(f"min(if(NOT {quoted(name)}, row_no, NULL)) AS first_failed_row"),
        )
        for name in types
    ]
    return outcomes.agg(F.array(*findings).alias("findings")).select(
        F.inline("findings")
    )


def validate_inputs(feeds: Mapping[str, DataFrame], products: DataFrame) -> None:
    """Raise :class:`InvalidInputError` for the first defect that makes the inputs unusable.

    The catalogue's columns come first, then each feed's ids and columns, then the catalogue's
    key. All checks on data run as one query. The search for null ids is pushed into the scan, so
    Parquet statistics answer it for sound files without reading them.
    """
    problems: list[InvalidInputError] = []
    witnesses: list[DataFrame] = []

    def suspect(reason: str, detail: str, evidence: DataFrame) -> None:
        witnesses.append(evidence.selectExpr(f"{len(problems)} AS problem"))
        problems.append(InvalidInputError(reason, detail))

    def raise_first_confirmed() -> None:
        if witnesses and (first := union_by_name(witnesses).orderBy("problem").first()):
            raise problems[first.problem]

    def refuse_columns(complaint: str, columns: Sequence[str]) -> None:
        if columns:
            raise_first_confirmed()
            raise InvalidInputError(INVALID_SCHEMA, f"{complaint} {', '.join(columns)}")

    refuse_columns(f"{CATALOG_TABLE} lacks", missing_columns(products, PRODUCT.names))
    for name, rows in feeds.items():
        if "transaction_id" in rows.columns:
            suspect(
                MISSING_IDS, name, rows.filter(_is_key_missing(rows, "transaction_id"))
            )
        refuse_columns(
            f"{name} lacks", missing_columns(rows, ["row_no", *REQUIRED_FEED_COLUMNS])
        )
        refuse_columns(
            f"{name} must rename", [c for c in rows.columns if c in RESERVED_COLUMNS]
        )
    repeats = products.groupBy("product_id").count().filter("count > 1")
    suspect(DUPLICATE_PRODUCTS, CATALOG_TABLE, repeats)
    raise_first_confirmed()
