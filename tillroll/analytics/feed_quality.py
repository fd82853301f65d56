"""Data quality reports for the feeds: conflicting duplicates, label variants and late arrivals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.config import DEFAULT_RULES, CurationRules
from tillroll.functions import money
from tillroll.functions.dates import parse_timestamp
from tillroll.functions.text import standard_category, standard_label
from tillroll.operators.clusters import cluster_by_link
from tillroll.operators.dedup import VALID_QUANTITY
from tillroll.operators.frames import cast_to_double
from tillroll.operators.imputation import impute_prices
from tillroll.operators.standardize import LABEL_COLUMNS
from tillroll.schemas import BUSINESS_KEY, TRANSACTION
from tillroll.storage import materialize


def reconcile_feeds(df: DataFrame, products: DataFrame) -> DataFrame:
    """Compare each transaction's first valid row in feed 1 with its first valid row in feed 2.

    A single aggregation selects both sides, avoiding two deduplications and an outer join.
    """
    amounts = "struct(product_id, price, quantity, discount) AS amounts"
    first_row_exprs = [
        F.expr(
            f"min(if(feed = {feed}, struct(row_no, {amounts}), NULL)).amounts AS side{feed}"
        )
        for feed in (1, 2)
    ]
    revenue_cols = {
        f"revenue{feed}": money.revenue(
            *[F.col(f"side{feed}.{name}") for name in ("price", "quantity", "discount")]
        )
        for feed in (1, 2)
    }
    return (
        impute_prices(df.filter(VALID_QUANTITY), products, evidence=df)
        .groupBy("transaction_id")
        .agg(*first_row_exprs)
        .withColumns(revenue_cols)
        .selectExpr(
            "transaction_id",
            """CASE WHEN side2 IS NULL THEN 'only_feed1'
                    WHEN side1 IS NULL THEN 'only_feed2'
                    WHEN side1 <=> side2 THEN 'agree'
                    ELSE 'differ' END AS status""",
            "double(revenue1) AS revenue1",
            "double(revenue2) AS revenue2",
            "double(revenue2 - revenue1) AS revenue_gap",
        )
    )


def duplicate_conflicts(df: DataFrame) -> DataFrame:
    """List the columns with conflicting values for each duplicated transaction id.

    Duplicates are detected by id first, so only their rows are compared in full. Those rows are
    then reduced to distinct versions, which spreads even a hot key across many tasks.
    """
    compare_cols = sorted(set(TRANSACTION.names) - {"transaction_id"})
    id_counts = df.groupBy("transaction_id").agg(
        F.expr("count(*) AS copies"),
        F.expr("bit_count(bit_or(shiftleft(1L, feed))) AS feeds"),
    )
    duplicate_ids = materialize(id_counts.filter("copies > 1"), "repeated-ids")
    # The struct hides the partitioning by id from the optimizer, so a skewed key can be split.
    versions = (
        df.join(duplicate_ids, "transaction_id")
        .select(F.struct(*duplicate_ids.columns, *compare_cols).alias("version"))
        .distinct()
        .select("version.*")
    )
    conflict_exprs = [
        f"if(min({name}) != max({name}) OR count({name}) NOT IN (0, count(*)), '{name}', NULL)"
        for name in compare_cols
    ]
    return versions.groupBy(*duplicate_ids.columns).agg(
        F.expr("count(*) AS versions"),
        F.expr(f"concat_ws(',', {', '.join(conflict_exprs)}) AS conflicting_columns"),
    )


def duplicate_sale_clusters(
    df: DataFrame, rules: CurationRules = DEFAULT_RULES
) -> DataFrame:
    """Cluster the transaction ids that share a customer, product, day, quantity and price."""
    sale_date = parse_timestamp(F.col("transaction_date"), rules.date_formats).cast(
        "date"
    )
    has_full_key = " AND ".join(f"{name} IS NOT NULL" for name in BUSINESS_KEY)
    sale_keys = (
        df.filter(VALID_QUANTITY)
        .withColumn("transaction_date", sale_date)
        .selectExpr(
            "transaction_id",
            f"if({has_full_key}, struct({', '.join(BUSINESS_KEY)}), NULL) AS sale",
        )
    )
    return cluster_by_link(
        materialize(sale_keys, "sale-keys"), "transaction_id", "sale"
    )


def label_variants(df: DataFrame, rules: CurationRules = DEFAULT_RULES) -> DataFrame:
    """List each raw spelling with its standardized label, computed once per distinct value."""
    raw_value = F.col("raw_value")
    standard_value = F.when(
        F.col("column_name") == "category",
        standard_category(raw_value, rules.category_aliases),
    ).otherwise(standard_label(raw_value))
    value_counts = (
        df.unpivot([], ["category", *LABEL_COLUMNS], "column_name", "raw_value")
        .filter(raw_value.isNotNull())
        .groupBy("column_name", "raw_value")
        .agg(standard_value.alias("standard_value"), F.expr("count(*) AS row_count"))
    )
    spellings = materialize(value_counts, "spellings")
    join_keys = ["column_name", "standard_value"]
    variant_counts = spellings.groupBy(*join_keys).agg(F.expr("count(*) AS variants"))
    # AQE can only split a skewed label (one with many spellings) if both sides are materialized.
    variant_counts = materialize(variant_counts, "variants")
    return spellings.join(variant_counts, join_keys).select(
        *spellings.columns, "variants"
    )


def cleaning_impact(df: DataFrame, products: DataFrame) -> DataFrame:
    """Compute summary metrics after each cleaning step to show its effect on reported revenue.

    Before deduplication, a transaction id may have several rows but counts as one order.
    """
    quantity = F.col("quantity")
    discount = F.col("discount")
    loaded = df.withColumn(
        "own_revenue", money.revenue(F.col("price"), quantity, discount)
    )
    imputed = impute_prices(loaded, products).withColumn(
        "revenue", money.revenue(F.col("price"), quantity, discount)
    )
    valid_filter = f"FILTER (WHERE {VALID_QUANTITY})"
    steps = {
        "loaded": ("count(*)", "sum(own_revenue)"),
        "prices_filled": ("count(*)", "sum(revenue)"),
        "invalid_removed": (f"count(*) {valid_filter}", f"sum(revenue) {valid_filter}"),
        "duplicates_removed": (
            f"least(1, count(*) {valid_filter})",
            f"(min(struct(feed, row_no, revenue)) {valid_filter}).revenue",
        ),
    }
    order_metrics = imputed.groupBy("transaction_id").agg(
        *[
            F.expr(f"struct({count_expr} AS n, {amount_expr} AS amount) AS {step}")
            for step, (count_expr, amount_expr) in steps.items()
        ]
    )
    step_totals = [
        F.struct(
            F.lit(step_no).alias("step_no"),
            F.lit(step).alias("step"),
            money.total(f"{step}.n").alias("row_count"),
            F.expr(f"count_if({step}.n > 0) AS transactions"),
            money.total(f"{step}.amount").cast("double").alias("revenue"),
        )
        for step_no, step in enumerate(steps, 1)
    ]
    return (
        order_metrics.agg(F.array(*step_totals).alias("steps"))
        .select(F.inline("steps"))
        .withColumn("average_order_value", F.try_divide("revenue", "transactions"))
    )


def duplicate_uploads(uploads: DataFrame) -> DataFrame:
    """Find uploads that are byte-identical to an earlier one, shuffling digests, not content."""
    hashed = uploads.withColumn("digest", F.sha2("content", 256)).drop("content")
    digests = materialize(hashed, "upload-digests")
    digest_counts = digests.groupBy("digest").agg(
        F.expr("min(struct(received_at, workbook_id)).workbook_id AS original_id"),
        F.expr("count(*) AS copies"),
    )
    return (
        digests.join(
            materialize(digest_counts.filter("copies > 1"), "resent-digests"), "digest"
        )
        .filter("workbook_id != original_id")
        .select("workbook_id", "file_name", "original_id", "copies")
    )


def late_arrivals(sales: DataFrame) -> DataFrame:
    """Return monthly transactions and revenue, with the portion received after month end."""
    monthly_totals = (
        sales.filter("transaction_date IS NOT NULL")
        .withColumn(
            "late", F.expr("date(received_at) > last_day(date(transaction_date))")
        )
        .groupBy("transaction_year", "transaction_month")
        .agg(
            F.expr("count(*) AS transactions"),
            money.total("revenue").alias("revenue"),
            F.expr("count_if(late) AS late_transactions"),
            money.total(F.expr("if(late, revenue, NULL)")).alias("late_revenue"),
        )
    )
    return cast_to_double(monthly_totals, "revenue", "late_revenue")
