"""Predict customer churn probability from historical snapshots of purchase activity."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Mapping
from datetime import date
from itertools import accumulate

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.storage import materialize

_LOOKBACK_DAYS = (30, 90, 180)

_FEATURES = (
    "ln(recency_days)",
    "sqrt(least(recency_days, 730))",
    "ln(least(tenure_days, 730))",
    "ln(visits)",
    # Expected number of visits since the last one, at the customer's historical visit rate.
    "log1p(least(recency_days, 730) * visits / (least(tenure_days, 730) + 30))",
    *[f"log1p(visits_{days})" for days in _LOOKBACK_DAYS],
)


def _build_snapshots(visits: DataFrame, label_windows: Mapping[int, int]) -> DataFrame:
    """Build point-in-time features and a churn label for each customer and snapshot date.

    ``label_windows`` maps each snapshot's days before the cutoff to its label window in days.
    """
    window_map = F.map_from_arrays(
        F.lit(list(label_windows)), F.lit(list(label_windows.values()))
    )
    return (
        visits.select("*", F.explode(window_map).alias("days_back", "window"))
        .withColumn("age", F.expr("days_before_cutoff - days_back"))
        .groupBy("customer_id", "days_back")
        .agg(
            F.expr("min(if(age > 0, age, NULL)) AS recency_days"),
            F.expr("max(age) AS tenure_days"),
            F.expr("count_if(age > 0) AS visits"),
            *[
                F.expr(f"count_if(age BETWEEN 1 AND {n}) AS visits_{n}")
                for n in _LOOKBACK_DAYS
            ],
            F.expr("count_if(age BETWEEN 1 - window AND 0) = 0 AS churned"),
        )
        .filter("visits > 0")
    )


def _get_label_window_days(visits: DataFrame, horizon: int) -> int:
    """Return the longest label window, up to ``horizon``, that leaves half the visits for features.

    Using the median visit age stops a few placeholder dates from inflating the history length.
    """
    history = visits.filter("days_before_cutoff > 0")
    age_counts = sorted(
        history.groupBy(F.least("days_before_cutoff", F.lit(horizon))).count().collect()
    )
    cumulative = list(accumulate(count for _, count in age_counts))
    return (
        age_counts[bisect_left(cumulative, cumulative[-1] / 2)][0]
        if age_counts
        else horizon
    )


def predict_churn(sales: DataFrame, cutoff: date, horizon: int = 90) -> DataFrame:
    """Predict each customer's probability of no purchase in the ``horizon`` days from ``cutoff``.

    Trains a logistic regression on earlier snapshots whose labels were known by the cutoff. A
    short history forces a shorter label window; churn odds are then assumed to be inversely
    proportional to window length. Without training examples of both classes, falls back to a
    heuristic that starts at 0.5 and increases with the days since the last visit.

    ``churned`` is the ground-truth label, included for evaluation only.
    """
    days_before_cutoff = F.datediff(F.lit(cutoff), F.expr("date(transaction_date)"))
    visits = (
        sales.select("customer_id", days_before_cutoff.alias("days_before_cutoff"))
        .dropna()
        .distinct()
    )
    visits = materialize(visits, "visits")
    label_days = _get_label_window_days(visits, horizon)
    label_windows = {0: horizon} | dict.fromkeys(
        (label_days, label_days * 3 // 2, label_days * 2), label_days
    )
    snapshots = materialize(
        _build_snapshots(visits, label_windows), "churn-snapshots"
    ).withColumn("features", array_to_vector(F.array(*map(F.expr, _FEATURES))))
    training = snapshots.filter("days_back > 0").selectExpr(
        "features", "double(churned) AS label"
    )
    current = snapshots.filter("days_back = 0")

    num_examples, num_churned = training.selectExpr(
        "count(*)", "count_if(label = 1)"
    ).first()
    if 0 < num_churned < num_examples:
        model = LogisticRegression(regParam=0.002, maxIter=30, tol=1e-4).fit(training)
        scored = model.transform(current)
        raw_prob = vector_to_array(F.col("probability"))[1]
        probability = (
            raw_prob * label_days / (raw_prob * label_days + (1 - raw_prob) * horizon)
        )
    else:
        scored = current
        probability = 1 - horizon / (F.col("recency_days") - 1 + 2 * horizon)
    return scored.select(
        "customer_id", "recency_days", "churned", probability.alias("churn_probability")
    )
