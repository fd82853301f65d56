"""Helpers for building small test inputs and comparing results."""

from __future__ import annotations

import math
import random
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor, wait
from contextlib import contextmanager, suppress
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DecimalType, StructType

from tillroll.operators.frames import union_feeds
from tillroll.queries import sql
from tillroll.schemas import FEED, PRODUCT

# The salt and all names, emails and phone numbers in these tests are synthetic.
SALT = "test-salt"

DEFAULT_SALE = {
    "customer_id": 7,
    "customer_name": "Ann Example",
    "product_id": 1,
    "product_name": "tv",
    "price": 100,
    "quantity": 1,
    "transaction_date": "2021-03-04",
    "city": "Springfield",
    "category": "ELEC",
    "payment_method": "Card",
    "discount": 0,
    "email": "a@example.com",
    "phone": "000123",
    "payment_status": "Successful",
    "received_at": datetime(2021, 3, 4, 12),
}

PRODUCTS = [
    (1, "TV", "Electronics", 100),
    (2, "Sofa", "Furniture", 200),
    (3, "Shirt", "Clothing", 10),
    (4, "Microwave", "Home Appliances", 50),
]


def make_sale(transaction_id: int | None, **values: object) -> dict:
    """Build a feed row from valid defaults, overridden by the given values."""
    return {**DEFAULT_SALE, "transaction_id": transaction_id, **values}


def make_product_sale(transaction_id, product_id, category, price, quantity, discount):
    values = {"price": price, "quantity": quantity, "discount": discount}
    return make_sale(transaction_id, product_id=product_id, category=category, **values)


# Two feeds small enough to verify the curated output by hand.
FEED_1 = [
    make_product_sale(1, 1, "ELEC", 100, 2, 10),
    make_product_sale(2, 2, "furn", None, 1, 0),  # price imputed from the catalog
    make_product_sale(3, 3, "Cloth", 10, 0, 0),  # invalid first occurrence
    make_product_sale(
        4, 99, "ELEC", None, 1, 0
    ),  # not in the catalog: gets median(100, 100, 130, 150)
    make_product_sale(5, 3, "Cloth", 10, 1, 25),  # discount exceeds the gross amount
    make_product_sale(
        6, 4, "HOME", 50, 2, None
    ),  # null discount, so revenue is unknown
    make_product_sale(
        7, 98, "home & garden", None, 1, 0
    ),  # no price in its category to impute from
]
FEED_2 = [
    make_product_sale(
        1, 1, "ELEC", 100, 2, 10
    ),  # exact duplicate, still included in the median
    make_product_sale(
        2, 1, "ELEC", 130, 5, 0
    ),  # conflicting duplicate; feed 1 takes precedence
    make_product_sale(3, 3, "Cloth", 10, 3, 0),  # corrects the invalid row in feed 1
    make_product_sale(
        8, 1, "ELEC", 150, None, 0
    ),  # dropped, but still included in the median
    make_product_sale(
        9, 1, "Electronics", 900, 1, 0
    ),  # different category spelling, so a separate median
]


def make_arrow_table(records: Iterable[dict], schema: StructType) -> pa.Table:
    decimal_cols = [
        field.name for field in schema if isinstance(field.dataType, DecimalType)
    ]
    converted_records = [
        record
        | {
            name: Decimal(str(record[name]))
            for name in decimal_cols
            if record[name] is not None
        }
        for record in records
    ]
    return pa.Table.from_pylist(converted_records, to_arrow_schema(schema))


def add_row_numbers(sales: Iterable[dict]) -> list[dict]:
    return [{"row_no": row_no, **row} for row_no, row in enumerate(sales, 1)]


def feed(spark: SparkSession, sales: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(add_row_numbers(sales), FEED), FEED)


def make_unioned_feeds(spark: SparkSession, *feeds: Iterable[dict]) -> DataFrame:
    return union_feeds(feed(spark, sales) for sales in feeds)


def catalog(spark: SparkSession, products: Iterable[tuple] = PRODUCTS) -> DataFrame:
    records = [dict(zip(PRODUCT.names, product)) for product in products]
    return spark.createDataFrame(make_arrow_table(records, PRODUCT), PRODUCT)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as a sorted list of tuples, optionally selecting only the given columns."""
    selected_df = df.select(*columns) if columns else df
    return sorted(map(tuple, selected_df.collect()), key=_sort_key)


def _sort_key(row: tuple) -> tuple:
    return tuple(
        (1,) if value is None or isinstance(value, float) else (0, value)
        for value in row
    )


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows are equal as multisets, with a small tolerance for floats."""
    actual_rows, expected_rows = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for row, expected_row in zip(actual_rows, expected_rows):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), (row, expected_row)
    assert len(actual_rows) == len(expected_rows)


def _values_match(mine: object, other: object) -> bool:
    if isinstance(mine, float) and isinstance(other, float):
        return math.isclose(mine, other, rel_tol=1e-11, abs_tol=1e-11)
    return mine == other


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in data_dir."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection


def run_reference_sql(data_dir: str, query_name: str) -> duckdb.DuckDBPyRelation:
    """Run the named query's reference SQL in DuckDB."""
    return connect_duckdb(data_dir).sql(sql.load(query_name))


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_values = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)


def measure_shuffle_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run an action and return the total size in bytes of the shuffle files it writes."""
    block_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    local_dirs = [Path(local_dir.getPath()) for local_dir in block_manager.localDirs()]

    def get_file_sizes() -> dict[Path, int]:
        sizes = {}
        for file in (
            file
            for local_dir in local_dirs
            for file in local_dir.glob("*/shuffle_*.data")
        ):
            with suppress(FileNotFoundError):
                sizes[file] = file.stat().st_size
        return sizes

    # Spark cleans up shuffle files during execution, so poll them while the action runs.
    existing, seen = get_file_sizes(), {}
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(action)
        while wait([future], 0.2).not_done:
            seen |= get_file_sizes()
        future.result()
    return sum(
        size for file, size in (seen | get_file_sizes()).items() if file not in existing
    )


def make_sales_with_notes(ids: Iterable[int], note_bytes: int = 1000) -> list[dict]:
    """Build sales with random order notes, so shuffle compression cannot hide their size."""
    return [
        make_sale(n, order_note=random.Random(n).randbytes(note_bytes // 2).hex())
        for n in ids
    ]
