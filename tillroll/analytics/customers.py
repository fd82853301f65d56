"""Customer analytics: RFM scoring, cohort retention and identity resolution."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import month_start
from tillroll.functions.money import total
from tillroll.functions.privacy import mask, resolve_salt
from tillroll.operators.clusters import cluster_by_link
from tillroll.operators.frames import cast_to_double
from tillroll.operators.order_statistics import histogram, values_at_ranks
from tillroll.storage import materialize

SCORE_LEVELS = 5

# Measure expression for each score, signed so that higher is better.
_RFM_SCORE_EXPRS = {
    "r_score": "-recency_days",
    "f_score": "frequency",
    "m_score": "monetary",
}


def rfm_measures(sales_df: DataFrame, as_of: date) -> DataFrame:
    """Return each customer's recency in days, purchase count and exact revenue before ``as_of``."""
    sale_date = F.expr("date(transaction_date)")
    return (
        sales_df.filter(F.isnotnull("customer_id") & (sale_date < as_of))
        .groupBy("customer_id")
        .agg(
            F.datediff(F.lit(as_of), F.max(sale_date)).alias("recency_days"),
            F.expr("count(*) AS frequency"),
            total("revenue").alias("monetary"),
        )
    )


def rfm_scores(sales_df: DataFrame, as_of: date) -> DataFrame:
    """Score each measure by quintile (1 to 5), based on the share of customers strictly worse.

    A global ranking would run in a single task. A customer ranks above k quintiles exactly when
    their value exceeds the one at rank ``ceil(k * n / 5)``, so four cutoffs per measure are enough.
    """
    customers_df = materialize(rfm_measures(sales_df, as_of), "customer-measures")
    measures_df = customers_df.unpivot(
        [],
        [F.expr(expr).alias(score) for score, expr in _RFM_SCORE_EXPRS.items()],
        "score",
        "merit",
    )
    rank_exprs = {
        f"cut{quintile}": f"(known * {quintile} + {SCORE_LEVELS - 1}) div {SCORE_LEVELS}"
        for quintile in range(1, SCORE_LEVELS)
    }
    cutoffs_df = values_at_ranks(
        histogram(measures_df, ["score"], "merit"), ["score"], "merit", rank_exprs
    )
    cutoffs = {
        row.score: [row[name] for name in rank_exprs] for row in cutoffs_df.collect()
    }

    def build_score_column(score: str) -> Column:
        exceeds_cutoff = [
            (F.expr(_RFM_SCORE_EXPRS[score]) > cutoff).cast("int")
            for cutoff in cutoffs.get(score, [])
        ]
        return sum(exceeds_cutoff, F.lit(1))

    return cast_to_double(
        customers_df.withColumns(
            {score: build_score_column(score) for score in _RFM_SCORE_EXPRS}
        ),
        "monetary",
    )


def cohort_retention(purchases_df: DataFrame) -> DataFrame:
    """Compute monthly active customers and retention for each first-purchase-month cohort."""
    month = month_start(F.col("transaction_date")).alias("month")
    cohort_window = Window.partitionBy("cohort_month")
    return (
        purchases_df.select("customer_id", month)
        .dropna()
        .distinct()
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
        .groupBy(
            "cohort_month",
            F.expr(
                "12 * (year(month) - year(cohort_month)) + month(month) - month(cohort_month)"
            ).alias("months_since"),
        )
        .agg(F.expr("count(*) AS active_customers"))
        .withColumn("cohort_size", F.max("active_customers").over(cohort_window))
        .withColumn("retention", F.expr("active_customers / cohort_size"))
    )


def identity_clusters(raw_df: DataFrame, salt: str | None = None) -> DataFrame:
    """Cluster the customer ids that share a masked email or a masked phone number.

    Contact details are deduplicated per customer before hashing, and only masked values are stored.
    """
    contact_detail = F.col("detail")
    masked_contact = F.when(
        contact_detail != "", F.concat("kind", mask(contact_detail, resolve_salt(salt)))
    )
    contacts_df = (
        raw_df.filter("customer_id IS NOT NULL")
        .unpivot("customer_id", ["email", "phone"], "kind", "detail")
        .distinct()
        .select("customer_id", masked_contact.alias("contact"))
    )
    return cluster_by_link(
        materialize(contacts_df, "contacts"), "customer_id", "contact"
    )
