"""How unusual a transaction's price, quantity, discount and time are, taken together.

Each of the four is put into one of a fixed number of bins, and the model is the count of sales in
every combination of bins. That grid has a few tens of thousands of cells at most, whatever the
number of sales, and assumes no shape: retail data is lumpy, with most discounts exactly zero.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.frames import join_lookup
from tillroll.operators.order_statistics import histogram, medians
from tillroll.storage import materialize

# Missing values map to the null bin.
_BINS = {
    # Log2 ratio to the product's median price, in steps of 0.5.
    "price": """CASE WHEN price <= 0 THEN -9
                     WHEN price > 0 AND median > 0
                     THEN int(greatest(-8, least(8, round(2 * log2(price / median))))) END""",
    "quantity": "int(least(10, floor(log2(quantity))))",
    # Steps of 10% of the undiscounted amount.
    "discount": """CASE WHEN discount < 0 THEN -1
                        WHEN discount >= 0 THEN int(least(11, ceil(10 * discount_rate))) END""",
    # Three-hour bins. Exactly midnight means the point of sale sent a date with no time.
    "time": """if(transaction_date = date(transaction_date), -1,
                  int(hour(transaction_date) div 3))""",
}
_BIN_COLUMNS = [f"{feature}_bin" for feature in _BINS]


def _score_cells(binned: DataFrame) -> DataFrame:
    """Compute the surprisal in bits, rarest feature and tail share of each non-empty cell."""
    global_window = Window.partitionBy()
    total_count = F.sum("count").over(global_window)
    marginals = {
        feature: F.sum("count").over(Window.partitionBy(column)) / total_count
        for feature, column in zip(_BINS, _BIN_COLUMNS)
    }
    # Use leave-one-out counts so a sale does not lower its own score. The cell's probability under
    # feature independence is added as a pseudocount, which also ranks single-sale cells.
    independent_prob = " * ".join(_BINS)
    marginal_structs = ", ".join(
        f"struct({feature} AS share, '{feature}' AS name)" for feature in _BINS
    )
    tail_window = Window.orderBy(F.desc("anomaly_score"))
    return (
        binned.groupBy(*_BIN_COLUMNS)
        .count()
        .withColumns({**marginals, "sales": total_count})
        .selectExpr(
            "*",
            f"log2(sales / (count - 1 + {independent_prob})) AS anomaly_score",
            f"least({marginal_structs}).name AS rarest_feature",
        )
        .withColumn("tail_share", F.sum("count").over(tail_window) / F.col("sales"))
        .select(*_BIN_COLUMNS, "anomaly_score", "rarest_feature", "tail_share")
    )


def score_transactions(sales: DataFrame, contamination: float = 0.01) -> DataFrame:
    """Score every transaction; a higher ``anomaly_score`` is more unusual.

    ``tail_share`` is the fraction of transactions scoring at least as high, ``is_anomaly`` is true
    if that is at most ``contamination``, and ``rarest_feature`` names the most unusual feature.
    """
    output_columns = [
        "transaction_id",
        "product_id",
        "price",
        "quantity",
        "discount",
        "transaction_date",
    ]
    facts = materialize(sales.select(*output_columns, "discount_rate"), "anomaly-facts")
    median_prices = medians(
        histogram(facts, ["product_id"], "price"), ["product_id"], "price"
    )
    median_lookup = materialize(
        median_prices.filter("product_id IS NOT NULL"), "product-medians"
    )
    binned = join_lookup(facts, median_lookup, ["product_id"]).selectExpr(
        *output_columns,
        *[f"{expr} AS {column}" for expr, column in zip(_BINS.values(), _BIN_COLUMNS)],
    )
    return (
        join_lookup(
            binned, materialize(_score_cells(binned), "anomaly-cells"), _BIN_COLUMNS
        )
        .drop(*_BIN_COLUMNS)
        .withColumn("is_anomaly", F.col("tail_share") <= contamination)
    )
