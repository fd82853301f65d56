"""Recommend new products to each customer using association rules.

A product's score is its overall popularity plus the highest confidence of any rule whose
antecedent the customer has purchased. Rules are mined from all product pairs in all baskets.

Each antecedent has a ranked candidate list of its consequents, and global popularity is one more
list. For a customer who has purchased ``n`` products, the top ``n + limit`` entries of any list
include ``limit`` new products, which no lower entry can outrank. This gives the exact top-k
without scoring every customer-product pair.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.analytics.baskets import product_pairs
from tillroll.functions.money import total
from tillroll.operators.frames import join_lookup, union_by_name, top_per_group
from tillroll.storage import materialize

# Basket pseudocount that shrinks rule confidence for low-support products.
_SHRINKAGE = 5

# Candidate lists are paginated so that customers with many purchases are spread across tasks.
_PAGE_SIZE = 16
# Up to this depth, all of a customer's pages are shuffled to one task before being exploded.
_SHALLOW = 512
_CANDIDATES_PER_TASK = 2_000_000


def _build_candidate_pages(
    history: DataFrame, popularity: DataFrame, max_depth: int
) -> DataFrame:
    """Paginate the top candidates per antecedent (``cue``, null for the popularity list)."""
    # Subtract one to treat a single co-occurrence as noise.
    confidence = f"(baskets_both - 1) / (baskets + {_SHRINKAGE})"
    directed_pairs = (
        "stack(2, product_a, product_b, baskets_a, product_b, product_a, baskets_b)"
    )
    rules = (
        product_pairs(history)
        .selectExpr("baskets_both", f"{directed_pairs} AS (cue, product_id, baskets)")
        .join(popularity, "product_id")
        .selectExpr("cue", "product_id", f"score + {confidence} AS score")
    )
    order_by = [F.desc("score"), "product_id"]
    top_sellers = popularity.orderBy(*order_by).limit(max_depth)
    ranked = top_per_group(
        union_by_name([rules, top_sellers]), ["cue"], order_by, max_depth
    )
    pages = ranked.groupBy("cue", F.expr(f"(rank - 1) div {_PAGE_SIZE} AS page")).agg(
        F.expr("sort_array(collect_list(struct(rank, product_id, score))) AS entries")
    )
    return materialize(
        pages.select("cue", "page", "entries.product_id", "entries.score"), "lists"
    )


def _select_customer_pages(
    antecedents: DataFrame, candidate_pages: DataFrame
) -> DataFrame:
    """Return each customer's candidate pages as arrays, with the remaining depth in ``wanted``."""
    page_keys = antecedents.withColumn(
        "page", F.expr(f"explode(sequence(0, (depth - 1) div {_PAGE_SIZE}))")
    )
    # A sort-merge join keeps copies of a page adjacent, so they compress well in the next shuffle.
    return join_lookup(
        page_keys, candidate_pages.hint("merge"), ["cue", "page"], "inner"
    ).selectExpr(
        "customer_id",
        f"int(depth - page * {_PAGE_SIZE}) AS wanted",
        "product_id",
        "score",
    )


def _explode_pages(pages: DataFrame) -> DataFrame:
    entries = "slice(arrays_zip(product_id, score), 1, wanted)"
    return pages.selectExpr("customer_id", f"inline({entries}) AS (product_id, score)")


def recommend_products(
    sales: DataFrame, products: DataFrame, cutoff: date, limit: int = 10
) -> DataFrame:
    """Rank each customer's top ``limit`` catalogue products not purchased before ``cutoff``."""
    past_sales = sales.select("customer_id", "product_id", "transaction_date").filter(
        F.isnotnull("customer_id") & (F.expr("date(transaction_date)") < cutoff)
    )
    history = materialize(
        past_sales.join(products, "product_id", "left_semi"), "history"
    )
    purchased = materialize(
        history.groupBy("customer_id", "product_id").count(), "bought"
    )
    depths = purchased.groupBy("customer_id").agg((F.count("*") + limit).alias("depth"))
    depths = materialize(depths, "list-depths")

    by_product = union_by_name([purchased, products.select("product_id")]).groupBy(
        "product_id"
    )
    popularity = by_product.agg(
        (total("count") / max(history.count(), 1)).alias("score")
    )
    max_depth, estimated_candidates = depths.selectExpr(
        f"coalesce(max(depth), {limit:d})",
        f"coalesce(sum(depth * least(depth, {_SHALLOW})), 0)",
    ).first()
    candidate_pages = _build_candidate_pages(
        history, materialize(popularity, "popularity"), max_depth
    )

    antecedents = purchased.selectExpr("customer_id", "product_id AS cue").join(
        depths, "customer_id"
    )
    antecedents = union_by_name([antecedents, depths])
    is_deep = F.col("depth") > _SHALLOW
    # Add purchased products as candidates with a null score, which marks them for exclusion below.
    flat_candidates = purchased.withColumn("score", F.lit(None).cast("double"))
    if max_depth > _SHALLOW:
        deep_candidates = _explode_pages(
            _select_customer_pages(antecedents.filter(is_deep), candidate_pages)
        )
        deep_candidates = deep_candidates.groupBy("customer_id", "product_id").agg(
            F.max("score").alias("score")
        )
        flat_candidates = union_by_name([flat_candidates, deep_candidates])
    page_exprs = ["customer_id", "1 AS wanted", "array(product_id)", "array(score)"]
    pages = _select_customer_pages(antecedents.filter(~is_deep), candidate_pages).union(
        flat_candidates.selectExpr(*page_exprs)
    )
    num_partitions = max(
        estimated_candidates // _CANDIDATES_PER_TASK,
        sales.sparkSession.sparkContext.defaultParallelism,
    )
    new_products = (
        _explode_pages(pages.repartition(num_partitions, "customer_id"))
        .groupBy("customer_id", "product_id")
        .agg(
            F.max("score").alias("score"), F.expr("every(score IS NOT NULL) AS is_new")
        )
        .filter("is_new")
    )
    recommendations = top_per_group(
        new_products, ["customer_id"], [F.desc("score"), "product_id"], limit
    )
    return recommendations.select("customer_id", "rank", "product_id", "score")
