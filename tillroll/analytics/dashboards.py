"""Rankings, revenue shares and the filter cube for dashboards. Ties break by ascending label."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import month_start
from tillroll.functions.money import EXACT_SUM_TYPE, percentage, total
from tillroll.operators.frames import cast_to_double, union_by_name, top_per_group
from tillroll.operators.kpis import TOP_PRODUCTS, aggregate_measures
from tillroll.storage import materialize

# Maps each report dimension to its curated source column.
DIMENSIONS = {
    "category": "category_prod",
    "city": "city",
    "payment_method": "payment_method",
    "payment_status": "payment_status",
}

CUBE_DIMENSIONS = ("month_start", "category", "city", "payment_method")

# Target sales per task for the distinct customer count, which expands each row up to 16x.
_SALES_PER_TASK = 100_000


def top_products(sales: DataFrame, limit: int = TOP_PRODUCTS) -> DataFrame:
    """Return the top product names, ranked separately by revenue, quantity and profit."""
    # Cast explicitly: implicit type coercion would round profit to revenue's four decimal places.
    measures = [
        F.col(name).cast(EXACT_SUM_TYPE) for name in ("revenue", "quantity", "profit")
    ]
    scores = aggregate_measures(sales, "product_name_standardized").unpivot(
        "product_name_standardized", measures, "measure", "score"
    )
    top = top_per_group(
        scores, ["measure"], [F.desc("score"), "product_name_standardized"], limit
    )
    return top.selectExpr(
        "measure",
        "rank",
        "product_name_standardized AS product_name",
        "double(bround(score, 2)) AS value",
    )


def top_products_within(
    sales: DataFrame, group: Sequence[str], limit: int = TOP_PRODUCTS
) -> DataFrame:
    """Return the top product names by revenue within each group."""
    renamed = sales.withColumnRenamed("product_name_standardized", "product_name")
    totals = aggregate_measures(renamed, *group, "product_name")
    return top_per_group(
        totals, group, [F.desc("revenue"), "product_name"], limit
    ).selectExpr(
        *group, "rank", "product_name", "double(revenue) AS revenue", "quantity"
    )


def _revenue_by_label(sales: DataFrame, dimensions: Mapping[str, str]) -> DataFrame:
    label_cols = [F.col(column).alias(name) for name, column in dimensions.items()]
    return (
        sales.unpivot("revenue", label_cols, "dimension", "label")
        .filter("label IS NOT NULL")
        .groupBy("dimension", "label")
        .agg(total("revenue").alias("revenue"))
    )


def top_labels(
    sales: DataFrame, dimensions: Sequence[str], limit: int = 3
) -> DataFrame:
    """Return the top labels by revenue for each of the given :data:`DIMENSIONS`."""
    totals = _revenue_by_label(sales, {name: DIMENSIONS[name] for name in dimensions})
    return top_per_group(
        totals, ["dimension"], [F.desc("revenue"), "label"], limit
    ).selectExpr("dimension", "rank", "label", "double(revenue) AS revenue")


def revenue_share(
    sales: DataFrame, dimensions: Mapping[str, str] = DIMENSIONS
) -> DataFrame:
    """Return each label's revenue and percentage of its dimension's total, ignoring null labels."""
    # Free-text labels can have high cardinality, so avoid a window partitioned by dimension.
    label_totals = materialize(_revenue_by_label(sales, dimensions), "label-revenue")
    dimension_totals = label_totals.groupBy("dimension").agg(
        F.sum("revenue").alias("whole")
    )
    shares = label_totals.join(dimension_totals, "dimension").select(
        *label_totals.columns,
        percentage(F.col("revenue"), F.col("whole")).alias("share_pct"),
    )
    return cast_to_double(shares, "revenue")


def discount_bands(
    sales: DataFrame, limits_pct: Sequence[int] = (0, 5, 20, 50)
) -> DataFrame:
    """Aggregate amounts and count loss-making sales by category and discount band.

    ``up_to_pct`` is the band's inclusive upper bound as a percentage of the gross amount, or null
    above the highest bound. Sales with a null catalogue category, price or discount are excluded.
    """
    discount = F.col("discount")
    gross = F.expr("price * quantity")
    band = F.coalesce(
        *[F.when(discount * 100 <= gross * limit, limit) for limit in limits_pct]
    )
    measures = ("discount", "revenue", "profit")
    return (
        sales.dropna(subset=["category_prod", "price", "discount"])
        .groupBy(F.expr("category_prod AS category"), band.alias("up_to_pct"))
        .agg(
            F.expr("count(*) AS transactions"),
            F.expr("count_if(profit < 0) AS losses"),
            *[F.sum(name).cast("double").alias(name) for name in measures],
        )
    )


def _expand_grouping_sets(df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Replicate each row once per cube grouping set in which all its grouping keys are non-null."""
    bits = {
        name: 1 << position for position, name in enumerate(reversed(CUBE_DIMENSIONS))
    }
    null_bitmask = " + ".join(
        f"if({name} IS NULL, {bit}, 0)" for name, bit in bits.items()
    )
    return (
        df.selectExpr("*", f"{null_bitmask} AS absent")
        .selectExpr("*", f"explode(sequence(0, {sum(bits.values())})) AS rolled_up")
        .filter("rolled_up & absent = absent")
        .selectExpr(
            "rolled_up",
            *[
                f"if(rolled_up & {bit} = 0, {name}, NULL) AS {name}"
                for name, bit in bits.items()
            ],
            *passthrough_cols,
        )
    )


def build_filter_cube(sales: DataFrame) -> DataFrame:
    """Aggregate measures for every combination of month, category, city and payment method filters.

    ``rolled_up`` is a bitmask of the unfiltered dimensions. A plain ``cube`` with a distinct count
    would shuffle 16 rows per sale. Instead, sums are rolled up from the finest grain, and customer
    rows are repartitioned by ``customer_id`` so the 16x expansion is deduplicated and counted
    locally, without being shuffled. Adaptive query execution (AQE) does not account for that
    expansion, so the partition count is derived from the number of sales.
    """
    measures = ("quantity", "revenue", "profit")
    projected = sales.withColumns(
        {
            "month_start": month_start(F.col("transaction_date")),
            "category": F.col("category_prod"),
        }
    ).select(*CUBE_DIMENSIONS, "customer_id", *measures)
    facts = materialize(projected, "cube-facts")
    base_aggregates = facts.groupBy(*CUBE_DIMENSIONS).agg(
        F.expr("count(*) AS transactions"),
        *[F.sum(name).alias(name) for name in measures],
    )
    customers = facts.filter("customer_id IS NOT NULL").select(
        *CUBE_DIMENSIONS, "customer_id"
    )
    default_parallelism = sales.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(facts.count() // _SALES_PER_TASK, default_parallelism)
    expanded = _expand_grouping_sets(
        customers.distinct().repartition(num_partitions, "customer_id"), "customer_id"
    )
    all_bits = 2 ** len(CUBE_DIMENSIONS) - 1
    partial_aggregates = union_by_name(
        [
            _expand_grouping_sets(base_aggregates, "transactions", *measures),
            expanded.distinct().selectExpr(
                "rolled_up", *CUBE_DIMENSIONS, "1 AS customers"
            ),
            sales.sparkSession.range(1, numPartitions=1).selectExpr(
                f"{all_bits} AS rolled_up"
            ),
        ]
    )
    cube = partial_aggregates.groupBy("rolled_up", *CUBE_DIMENSIONS).agg(
        *[total(name).alias(name) for name in ("transactions", "customers", *measures)]
    )
    return cast_to_double(cube, "revenue", "profit")
