"""Filter invalid rows, deduplicate, and report on the rejected rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.frames import data_columns, join_lookup, quoted
from tillroll.schemas import LOAD_ORDER
from tillroll.storage import materialize

VALID_QUANTITY = "quantity > 0"

# Row numbers are unique within a feed, so a block of row numbers has at most this many rows.
ROW_BLOCK_SIZE = 100_000


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = LOAD_ORDER
) -> DataFrame:
    """Return the first row for each key, without mixing values from different duplicates.

    Each map task emits one row per key, so even a hot key with a third of all rows sends its
    reducer only one row per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_copy_no", row_number).filter("_copy_no = 1").drop("_copy_no")


def deduplicate_transactions(df: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Return the first row with a positive quantity for each transaction.

    Filtering runs first so that a correction is not dropped as a duplicate of an invalid row.
    """
    return keep_first(df.filter(VALID_QUANTITY), [*scope, "transaction_id"])


def repartition_by_id_range(df: DataFrame, crowd: int = ROW_BLOCK_SIZE) -> DataFrame:
    """Return the valid rows, range-partitioned by transaction id.

    Neither :func:`deduplicate_transactions` nor sorting by id needs another shuffle. Ids with more
    than ``crowd`` rows are deduplicated beforehand to avoid partition skew.
    """
    valid_df = df.filter(VALID_QUANTITY)
    keys = ["transaction_id"]
    hot_keys = (
        valid_df.groupBy(*keys).count().filter(F.col("count") > crowd).select(*keys)
    )
    hot_keys = materialize(hot_keys, "crowded-ids")
    if not hot_keys.isEmpty():
        deduplicated = keep_first(
            join_lookup(valid_df, hot_keys, keys, "left_semi"), keys
        )
        valid_df = join_lookup(valid_df, hot_keys, keys, "left_anti").unionByName(
            deduplicated
        )
    return valid_df.repartitionByRange(*keys)


def deduplicate_with_counts(
    df: DataFrame,
    keys: Sequence[str] | None = None,
    extra_cols: Sequence[str] = (),
    order_by: Sequence[str] = LOAD_ORDER,
) -> DataFrame:
    """Deduplicate on ``keys`` (all data columns by default), with the row count in ``copies``.

    The ``order_by`` and ``extra_cols`` values come from each key's first row. Nulls compare equal.
    """
    key_columns = [quoted(name) for name in keys or data_columns(df)]
    # Grouping by a hash first lets the sort aggregate resolve most comparisons on a single number.
    groups = df.groupBy(F.xxhash64(*key_columns), *key_columns).agg(
        F.min(F.struct(*order_by, *extra_cols)).alias("_first"),
        F.count("*").alias("copies"),
    )
    return groups.select("_first.*", *key_columns, "copies")


def get_rejected_rows(df: DataFrame, block_size: int = ROW_BLOCK_SIZE) -> DataFrame:
    """Return the rows :func:`deduplicate_transactions` drops, with the reason and the retained row.

    The retained row is found per block of row numbers, then across a transaction's blocks, and is
    joined back by block. This avoids skew when a till repeats the same id for hours.
    """
    block_keys = ["transaction_id", "feed", "block"]
    records = df.selectExpr(
        *LOAD_ORDER,
        "transaction_id",
        f"coalesce({VALID_QUANTITY}, false) AS valid",
        f"row_no div {block_size:d} AS block",
    )
    first_valid_row = F.expr(
        "min(if(first_valid IS NOT NULL, struct(feed, first_valid), NULL))"
    )
    blocks_with_rejects = (
        records.groupBy(*block_keys)
        .agg(
            F.expr("min(if(valid, row_no, NULL)) AS first_valid"),
            F.expr("count(*) AS size"),
        )
        .withColumn("kept", first_valid_row.over(Window.partitionBy("transaction_id")))
        .filter("size > 1 OR NOT kept <=> struct(feed, first_valid)")
    )
    return (
        records.join(blocks_with_rejects, block_keys)
        .filter("NOT (kept.feed <=> feed AND kept.first_valid <=> row_no)")
        .selectExpr(
            *LOAD_ORDER,
            "transaction_id",
            "if(valid, 'duplicate', 'invalid_quantity') AS reason",
            "kept.feed AS kept_feed",
            "kept.first_valid AS kept_row_no",
        )
    )


def cleaning_funnel(df: DataFrame) -> DataFrame:
    """Count the rows affected by each cleaning step, as ``(metric, value)``.

    The loaded count is the sum of the invalid, duplicate and exported counts. Missing prices are
    counted whether or not they can be imputed.
    """
    per_transaction = df.groupBy("transaction_id").agg(
        F.expr("count(*) AS loaded"),
        F.expr("count_if(price IS NULL) AS unpriced"),
        F.expr(f"count_if({VALID_QUANTITY}) AS valid"),
    )
    metrics = {
        "Rows Loaded": "sum(loaded)",
        "Missing Prices Filled": "sum(unpriced)",
        "Invalid Quantities Removed": "sum(loaded - valid)",
        "Duplicate Records Removed": "sum(greatest(valid - 1, 0))",
        "Final Records Exported": "count_if(valid > 0)",
    }
    totals = per_transaction.selectExpr(
        *[f"coalesce({expr}, 0) AS {quoted(name)}" for name, expr in metrics.items()]
    )
    return totals.unpivot([], None, "metric", "value")
