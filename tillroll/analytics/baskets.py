"""Market basket analysis. A basket is the set of products one customer buys on one day.

All counts are exact, and large baskets are never truncated or skipped.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.frames import union_by_name
from tillroll.storage import materialize, estimate_num_tasks

# Maximum number of a basket's products stored in one row when counting pairs.
BASKET_CHUNK_SIZE = 256

# Maximum number of product occurrences per prefix that a task mines in memory.
MAX_MINING_LOAD = 1_000_000

_BASKET_KEYS = ["customer_id", "day"]
_RAREST_FIRST_EXPR = (
    "sort_array(collect_list(struct(count, product_id))).product_id AS rest"
)
_MINED_SCHEMA = "prefix array<bigint>, baskets bigint"
_BYTES_PER_TASK = 16 << 20
_OUTPUT_BATCH_SIZE = 50_000


def _basket_items(purchases_df: DataFrame) -> DataFrame:
    items_df = purchases_df.selectExpr(
        "customer_id", "date(transaction_date) AS day", "product_id"
    )
    return items_df.dropna().distinct()


def _chunk_baskets(purchases_df: DataFrame, piece_size: int) -> DataFrame:
    """Sort each basket by product id and split it into numbered chunks."""
    basket_window = Window.partitionBy(*_BASKET_KEYS).orderBy("product_id")
    unbounded_window = basket_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        _basket_items(purchases_df)
        .withColumns(
            {
                "place": F.row_number().over(basket_window),
                "size": F.count("*").over(unbounded_window),
            }
        )
        .groupBy(
            *_BASKET_KEYS, "size", F.expr(f"(place - 1) div {piece_size} AS piece")
        )
        .agg(F.expr("sort_array(collect_list(product_id)) AS products"))
        .withColumn("last_piece", F.expr(f"(size - 1) div {piece_size}"))
    )


def _count_pairs_excluding_largest_basket(
    chunks_df: DataFrame, products: DataFrame
) -> DataFrame:
    """Count each product's co-occurrences with higher product ids, excluding its largest basket."""
    excluded_df = products.groupBy(*_BASKET_KEYS, "piece").agg(
        F.collect_list("product_a").alias("idle")
    )
    anchors_df = (
        chunks_df.filter("size > 1")
        .join(excluded_df, [*_BASKET_KEYS, "piece"], "left")
        .selectExpr("*", "posexplode(products) AS (place, product_a)")
        .filter("idle IS NULL OR NOT array_contains(idle, product_a)")
    )
    intra_chunk_df = anchors_df.selectExpr(
        "product_a", "explode(slice(products, place + 2, size(products))) AS product_b"
    )
    cross_chunk_df = (
        anchors_df.filter("piece < last_piece")
        .selectExpr(
            "product_a",
            *_BASKET_KEYS,
            "explode(sequence(piece + 1, last_piece)) AS piece",
        )
        .repartition(
            estimate_num_tasks(chunks_df, _BYTES_PER_TASK), *_BASKET_KEYS, "piece"
        )
        .join(chunks_df.filter("piece > 0"), [*_BASKET_KEYS, "piece"])
        .selectExpr("product_a", "explode(products) AS product_b")
    )
    return (
        union_by_name([intra_chunk_df, cross_chunk_df])
        .groupBy("product_a", "product_b")
        .count()
    )


def product_pairs(
    purchases_df: DataFrame, piece_size: int = BASKET_CHUNK_SIZE
) -> DataFrame:
    """Return product pairs that co-occur in at least two baskets, with their lift and correlation.

    Such a pair must occur at least once outside its first product's largest basket. Pair
    generation therefore skips each product's largest basket and only probes it for pairs found
    elsewhere, so a single outsized basket costs linear work. Other large baskets are processed in
    chunks across tasks, and pair counts are partially aggregated before the shuffle.
    """
    chunks_df = materialize(_chunk_baskets(purchases_df, piece_size), "basket-pieces")
    basket_count = chunks_df.filter("piece = 0").count()
    items_df = chunks_df.selectExpr("*", "explode(products) AS product_a")
    product_stats_df = items_df.groupBy("product_a").agg(
        F.expr("count(*) AS baskets_a"),
        F.max(F.struct("size", *_BASKET_KEYS, "piece")).alias("largest"),
    )
    products = materialize(
        product_stats_df.select("product_a", "baskets_a", "largest.*"), "products"
    )

    largest_basket_items_df = items_df.join(
        products, _BASKET_KEYS, "left_semi"
    ).selectExpr(*_BASKET_KEYS, "product_a AS product_b", "1 AS probed")
    product_b_counts_df = products.selectExpr(
        "product_a AS product_b", "baskets_a AS baskets_b"
    )
    n = f"CAST({basket_count} AS decimal(18))"
    return (
        _count_pairs_excluding_largest_basket(chunks_df, products)
        .join(products, "product_a")
        .join(largest_basket_items_df, [*_BASKET_KEYS, "product_b"], "left")
        .withColumn("baskets_both", F.expr("count + coalesce(probed, 0)"))
        .filter("baskets_both > 1")
        .join(product_b_counts_df, "product_b")
        .selectExpr(
            "product_a",
            "product_b",
            "baskets_both",
            "baskets_a",
            "baskets_b",
            f"double({n} * baskets_both) / (double(baskets_a) * baskets_b) AS lift",
            f"""try_divide(
                double({n} * baskets_both - CAST(baskets_a AS decimal(18)) * baskets_b),
                sqrt(double(baskets_a) * ({n} - baskets_a) * baskets_b * ({n} - baskets_b))
            ) AS correlation""",
        )
    )


def _make_eclat_miner(
    min_baskets: int,
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Return a function that mines each prefix's frequent extensions by bitset intersection (Eclat)."""

    def extend_prefix(
        prefix: list[int], candidates: list[tuple[int, int]]
    ) -> Iterator[tuple]:
        frequent = [
            entry for entry in candidates if entry[1].bit_count() >= min_baskets
        ]
        for position, (product, bitset) in enumerate(frequent):
            itemset = [*prefix, product]
            yield itemset, bitset.bit_count()
            intersections = [
                (other, bitset & other_bitset)
                for other, other_bitset in frequent[position + 1 :]
            ]
            yield from extend_prefix(itemset, intersections)

    def to_bitset(positions: list[int]) -> int:
        bits = bytearray(positions[-1] // 8 + 1)
        for position in positions:
            bits[position // 8] |= 1 << position % 8
        return int.from_bytes(bits, "little")

    def find_frequent_itemsets(rows: Iterator[tuple]) -> Iterator[tuple]:
        for prefix, prefix_rows in groupby(rows, itemgetter(0)):
            baskets_by_product = defaultdict(list)
            for basket_id, (_, suffix) in enumerate(prefix_rows):
                for product in suffix:
                    baskets_by_product[product].append(basket_id)
            rarest_first = sorted(
                baskets_by_product.items(), key=lambda entry: len(entry[1])
            )
            yield from extend_prefix(
                prefix,
                [
                    (p, to_bitset(ids))
                    for p, ids in rarest_first
                    if len(ids) >= min_baskets
                ],
            )

    def mine_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        itemsets = find_frequent_itemsets(
            row for batch in batches for row in zip(*batch.to_pydict().values())
        )
        while chunk := list(islice(itemsets, _OUTPUT_BATCH_SIZE)):
            yield pa.record_batch(list(zip(*chunk)), names=["prefix", "baskets"])

    return mine_partition


def _extend_prefixes(baskets_df: DataFrame) -> DataFrame:
    """Emit a row per product in ``rest``, appending it to ``prefix`` and keeping those after it."""
    return baskets_df.selectExpr(
        "*", "posexplode(rest) AS (place, product)"
    ).selectExpr(
        "array_append(prefix, product) AS prefix",
        "slice(rest, place + 2, size(rest)) AS rest",
    )


def _prune_large_baskets(
    large_basket_items_df: DataFrame, items_df: DataFrame, min_baskets: int
) -> DataFrame:
    """For each product in a large basket, keep the later products it forms a frequent pair with."""
    candidate_items_df = items_df.join(
        large_basket_items_df.select("product_id").distinct(), "product_id", "left_semi"
    )
    pair_structs = ", ".join(
        f"struct(baskets_{side} AS count, product_{side} AS product_id)"
        for side in "ab"
    )
    pairs_df = (
        product_pairs(candidate_items_df.withColumnRenamed("day", "transaction_date"))
        .filter(F.col("baskets_both") >= min_baskets)
        .selectExpr(
            f"least({pair_structs}).product_id AS head",
            f"greatest({pair_structs}) AS partner",
        )
    )
    prefixes_df = large_basket_items_df.selectExpr(*_BASKET_KEYS, "product_id AS head")
    suffixes_df = (
        prefixes_df.join(materialize(pairs_df, "frequent-pairs"), "head")
        .select(*_BASKET_KEYS, "head", "partner.*")
        .join(large_basket_items_df, [*_BASKET_KEYS, "product_id"], "left_semi")
        .groupBy(*_BASKET_KEYS, "head")
        .agg(F.expr(_RAREST_FIRST_EXPR))
    )
    return prefixes_df.join(suffixes_df, [*_BASKET_KEYS, "head"], "left").selectExpr(
        "array(head) AS prefix", "coalesce(rest, array()) AS rest"
    )


def _build_initial_prefixes(
    items_df: DataFrame, min_baskets: int, piece_size: int
) -> DataFrame:
    """Emit each basket's frequent products as ``prefix`` rows, with candidate extensions in ``rest``.

    Products are ordered by ascending frequency, so best sellers have the fewest extensions to mine.
    Baskets with more than ``piece_size`` products are never collected into one row; their
    extensions are found with joins.
    """
    counts_df = (
        items_df.groupBy("product_id").count().filter(F.col("count") >= min_baskets)
    )
    frequent_df = items_df.join(
        materialize(counts_df, "frequent-products"), "product_id"
    )
    sizes_df = (
        items_df.groupBy(*_BASKET_KEYS).count().filter(F.col("count") > piece_size)
    )
    large_baskets_df = materialize(sizes_df.drop("count"), "large-baskets")
    projected_df = _extend_prefixes(
        frequent_df.join(large_baskets_df, _BASKET_KEYS, "left_anti")
        .groupBy(*_BASKET_KEYS)
        .agg(F.expr(_RAREST_FIRST_EXPR))
        .filter("size(rest) > 1")
        .selectExpr("CAST(array() AS array<bigint>) AS prefix", "rest")
    )
    if large_baskets_df.isEmpty():
        return projected_df
    large_basket_items_df = materialize(
        frequent_df.join(large_baskets_df, _BASKET_KEYS, "left_semi"),
        "large-basket-items",
    )
    return projected_df.union(
        _prune_large_baskets(large_basket_items_df, items_df, min_baskets)
    )


def frequent_product_sets(
    purchases_df: DataFrame,
    one_in: int = 10_000,
    min_count: int = 3,
    mining_load: int = MAX_MINING_LOAD,
    piece_size: int = BASKET_CHUNK_SIZE,
) -> DataFrame:
    """Return all frequent itemsets of two or more products.

    An itemset is frequent if its support is at least ``1 / one_in`` and it occurs in at least
    ``min_count`` baskets.

    Baskets are projected by prefix: a product, paired with the products that follow it. A prefix
    whose projected baskets fit within ``mining_load`` is mined in a single task. Any other is split
    again by its next product, so task memory does not depend on product popularity. MLlib's
    FP-growth has no such bound, as it builds each partition's whole tree in memory.
    """
    items_df = materialize(_basket_items(purchases_df), "basket-items")
    basket_count = items_df.select(*_BASKET_KEYS).distinct().count()
    min_baskets = max(min_count, -(-basket_count // one_in))

    pending_df = _build_initial_prefixes(items_df, min_baskets, piece_size)
    itemset_dfs = []
    while True:
        projected_df = materialize(pending_df, "basket-prefixes")
        prefix_stats_df = projected_df.groupBy("prefix").agg(
            F.expr("count(*) AS baskets"),
            F.expr(f"sum(size(rest)) <= {mining_load} AS fits"),
        )
        prefixes_df = materialize(
            prefix_stats_df.filter(f"baskets >= {min_baskets}"), "frequent-prefixes"
        )
        extendable_df = projected_df.filter("size(rest) > 0").join(
            prefixes_df, "prefix"
        )
        partitioned_df = (
            extendable_df.filter("fits")
            .select("prefix", "rest")
            .repartition(
                estimate_num_tasks(projected_df, _BYTES_PER_TASK), F.xxhash64("prefix")
            )
            .sortWithinPartitions(F.xxhash64("prefix"), "prefix")
        )
        itemset_dfs.append(prefixes_df.filter("size(prefix) > 1").drop("fits"))
        itemset_dfs.append(
            partitioned_df.mapInArrow(_make_eclat_miner(min_baskets), _MINED_SCHEMA)
        )
        if prefixes_df.filter("NOT fits").isEmpty():
            break
        pending_df = _extend_prefixes(extendable_df.filter("NOT fits"))

    return union_by_name(itemset_dfs).selectExpr(
        "array_join(CAST(sort_array(prefix) AS array<string>), ',') AS product_ids",
        "size(prefix) AS set_size",
        "baskets",
        f"try_divide(baskets, {basket_count}) AS support",
    )
