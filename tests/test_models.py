"""Tests that evaluate models on held-out data and check for data leakage past the cutoff."""

import random
import re
from collections import Counter
from datetime import date, timedelta
from decimal import Decimal
from itertools import permutations
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from tests.support import (
    catalog,
    get_executed_plan,
    run_reference_sql,
    make_sale,
    make_unioned_feeds,
    collect_sorted_rows,
)
from tillroll.models import recommendations
from tillroll.models.anomalies import score_transactions
from tillroll.models.categories import predict_categories
from tillroll.models.churn import predict_churn
from tillroll.models.demand import forecast_demand
from tillroll.models.recommendations import recommend_products
from tillroll.models.segments import segment_customers
from tillroll.plans.curation import curate_without_medians
from tillroll.queries import inputs, predictions
from tillroll.queries.predictions import CUSTOMER_CUTOFF, FORECAST_CUTOFF


@pytest.fixture(scope="module")
def history(spark, sample_dir) -> pd.DataFrame:
    purchases = inputs.read_purchases(spark, sample_dir).where(
        "transaction_date IS NOT NULL"
    )
    return purchases.selectExpr(
        "customer_id", "product_id", "quantity", "date(transaction_date) AS day"
    ).toPandas()


def make_curated_sales(spark, rows):
    return curate_without_medians(make_unioned_feeds(spark, rows), catalog(spark))


def roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_forecast_outperforms_zero_and_last_week_baselines(spark, sample_dir, history):
    def get_weekly_quantities(week_start: date) -> pd.Series:
        week = history[
            (history.day >= week_start) & (history.day < week_start + timedelta(7))
        ]
        return week.groupby("product_id").quantity.sum()

    result = predictions.demand_forecast(spark, sample_dir).toPandas()
    training_products = set(history[history.day < FORECAST_CUTOFF].product_id.dropna())
    assert set(result.product_id) == training_products and len(result) == 4 * len(
        training_products
    )
    for week_start, week in result.groupby("week_start"):
        assert (
            week.actual_quantity
            == week.product_id.map(get_weekly_quantities(week_start)).fillna(0)
        ).all()

    def sum_squared_errors(forecast) -> float:
        return ((forecast - result.actual_quantity) ** 2).sum()

    naive_forecast = result.product_id.map(
        get_weekly_quantities(FORECAST_CUTOFF - timedelta(7))
    ).fillna(0)
    assert result.forecast_quantity.between(0, np.inf, inclusive="left").all()
    assert sum_squared_errors(result.forecast_quantity) < min(
        sum_squared_errors(0), sum_squared_errors(naive_forecast)
    )


def test_churn_model_outperforms_constant_and_is_comparable_to_recency_baseline(
    spark, sample_dir, history
):
    result = (
        predictions.churn_prediction(spark, sample_dir)
        .toPandas()
        .set_index("customer_id")
    )
    last_purchase = (
        history[history.day < CUSTOMER_CUTOFF].groupby("customer_id").day.max()
    )
    holdout = history[
        history.day.between(CUSTOMER_CUTOFF, CUSTOMER_CUTOFF + timedelta(89))
    ]
    assert dict(result.recency_days) == dict(
        last_purchase.map(lambda d: (CUSTOMER_CUTOFF - d).days)
    )
    assert (result.churned == ~result.index.isin(holdout.customer_id)).all()
    assert_churn_auc_meets_baseline(result)


def test_churn_model_meets_baseline_with_history_shorter_than_horizon(
    spark, sample_dir
):
    larger_sample_dir = str(Path(sample_dir).with_name("sf0.1"))
    result = predictions.churn_prediction(spark, larger_sample_dir, date(2020, 3, 25))
    assert_churn_auc_meets_baseline(result.toPandas())


def assert_churn_auc_meets_baseline(result: pd.DataFrame) -> None:
    assert result.churn_probability.between(0, 1).all()
    assert (
        (result.churn_probability - result.churned) ** 2
    ).mean() < result.churned.var(ddof=0)
    recency_auc = roc_auc(result.recency_days, result.churned)
    assert roc_auc(result.churn_probability, result.churned) >= recency_auc - 0.03


def test_recommendations_outperform_popularity_baseline(spark, sample_dir, history):
    result = predictions.product_recommendations(spark, sample_dir).toPandas()
    catalog_ids = {
        row.product_id for row in inputs.catalog(spark, sample_dir).collect()
    }
    purchases = history[
        history.product_id.isin(catalog_ids) & history.customer_id.notna()
    ]
    train = (
        purchases[purchases.day < CUSTOMER_CUTOFF]
        .groupby("customer_id")
        .product_id.agg(set)
    )
    holdout = (
        purchases[purchases.day >= CUSTOMER_CUTOFF]
        .groupby("customer_id")
        .product_id.agg(set)
    )
    buyer_counts = Counter(product for basket in train for product in basket)
    popularity_ranking = sorted(
        catalog_ids, key=lambda product: (-buyer_counts[product], product)
    )

    assert set(result.customer_id) == set(train.index)
    hits = baseline_hits = 0
    for customer, recs in result.sort_values("rank").groupby("customer_id"):
        recommended = set(recs.product_id)
        relevant = holdout.get(customer, set())
        assert (
            list(recs["rank"]) == list(range(1, 11))
            and recs.score.is_monotonic_decreasing
        )
        assert (
            len(recommended) == 10
            and recommended <= catalog_ids
            and not recommended & train[customer]
        )
        baseline_recs = [
            p
            for p in popularity_ranking[: 10 + len(train[customer])]
            if p not in train[customer]
        ]
        hits += len(recommended & relevant)
        baseline_hits += len(set(baseline_recs[:10]) & relevant)
    assert hits > baseline_hits


def test_anomaly_scores_detect_known_price_outliers(spark, sample_dir):
    result = predictions.transaction_anomaly_scores(spark, sample_dir).toPandas()
    outlier_ids = run_reference_sql(sample_dir, "price_outliers").df().transaction_id
    assert 0 < result.is_anomaly.mean() <= 0.01
    assert roc_auc(result.anomaly_score, result.transaction_id.isin(outlier_ids)) > 0.98


@pytest.mark.parametrize(
    "model, keys, learned",
    [
        (forecast_demand, ["product_id", "week_start"], "forecast_quantity"),
        (predict_churn, ["customer_id"], "churn_probability"),
    ],
)
def test_rows_on_or_after_cutoff_do_not_leak_into_predictions(
    spark, sample_dir, model, keys, learned
):
    cutoff = date(2021, 6, 7)
    purchases = inputs.read_purchases(spark, sample_dir)
    with_future, without_future = (
        model(df, cutoff).toPandas().set_index(keys)[learned].sort_index()
        for df in (purchases, purchases.where(f"date(transaction_date) < '{cutoff}'"))
    )
    pd.testing.assert_series_equal(with_future, without_future, atol=1e-6)


def test_churn_probability_defaults_to_half_without_training_data(spark):
    sales = make_curated_sales(
        spark,
        [
            make_sale(1),
            make_sale(2, customer_id=None),
            make_sale(3, transaction_date=None),
        ],
    )
    assert collect_sorted_rows(predict_churn(sales, date(2021, 3, 5))) == [
        (7, 1, True, 0.5)
    ]


def test_recommendations_favor_co_purchases_and_stop_when_catalog_is_exhausted(spark):
    baskets = {1: [1, 2], 2: [1, 2], 3: [1], 4: [3], 5: [3], 6: [3], 7: [3]}
    baskets |= {8: [1, 2, 3, 4], 9: [99]}
    rows = [
        make_sale(100 * customer + product, customer_id=customer, product_id=product)
        for customer, products in baskets.items()
        for product in products
    ]
    future_sale = make_sale(
        1, customer_id=3, product_id=2, transaction_date="2021-04-01"
    )
    result = recommend_products(
        make_curated_sales(spark, [*rows, future_sale]),
        catalog(spark),
        date(2021, 4, 1),
    )
    recs = collect_sorted_rows(result, "customer_id", "rank", "product_id")
    assert [rec[1:] for rec in recs if rec[0] == 3] == [(1, 2), (2, 3), (3, 4)]
    assert {rec[0] for rec in recs} == {1, 2, 3, 4, 5, 6, 7}


def test_recommendations_match_brute_force_ranking(spark):
    rng = random.Random(5)
    products = range(60)
    cutoff = date(2021, 4, 1)
    baskets = [rng.sample(products, rng.choice([1, 2, 4, 30])) for _ in range(80)]
    baskets += [[1, 2, 3, 4]] * 100 + [[1]]
    purchases = [
        (customer, product)
        for customer, basket in enumerate(baskets)
        for product in basket
    ]
    rows = [
        make_sale(n, customer_id=purchase[0], product_id=purchase[1])
        for n, purchase in enumerate(purchases)
    ]
    future_rows = [
        make_sale(-n, product_id=n % 60, transaction_date=str(cutoff))
        for n in range(1, 99)
    ]
    catalog_df = catalog(spark, [(product, None, None, None) for product in products])
    result = recommend_products(
        make_curated_sales(spark, rows + future_rows), catalog_df, cutoff, limit=3
    )

    product_counts = Counter(product for _, product in purchases)
    pair_counts = Counter(
        pair for basket in baskets for pair in permutations(basket, 2)
    )

    def score(basket: list[int], candidate: int) -> float:
        confidences = [
            (pair_counts[item, candidate] - 1) / (product_counts[item] + 5)
            for item in basket
        ]
        return product_counts[candidate] / len(purchases) + max(0, *confidences)

    expected = []
    for customer, basket in enumerate(baskets):
        ranking = sorted(
            (-score(basket, candidate), candidate)
            for candidate in products
            if candidate not in basket
        )
        expected += [
            (customer, rank, candidate)
            for rank, (_, candidate) in enumerate(ranking[:3], 1)
        ]
    assert collect_sorted_rows(result, "customer_id", "rank", "product_id") == expected
    assert {candidate for _, _, candidate in expected[-3:]} == {2, 3, 4}


def test_individual_candidates_are_shuffled_only_for_long_purchase_histories(
    spark, monkeypatch
):
    sales = spark.range(600).selectExpr(
        "bigint(sqrt(id)) AS customer_id",
        "pmod(xxhash64(id), 70) AS product_id",
        "TIMESTAMP_NTZ '2021-01-01' AS transaction_date",
    )
    args = sales, spark.range(70).toDF("product_id"), date(2021, 4, 1)
    shuffle_pattern = r"Exchange hashpartitioning\(customer_id#\d+L, product_id"
    default_df = recommend_products(*args)
    assert not re.search(shuffle_pattern, get_executed_plan(default_df))
    monkeypatch.setattr(recommendations, "_SHALLOW", 25)
    shuffled_df = recommend_products(*args)
    assert re.search(shuffle_pattern, get_executed_plan(shuffled_df))
    assert (
        collect_sorted_rows(shuffled_df) == collect_sorted_rows(default_df)
        and len(collect_sorted_rows(default_df)) == 250
    )


@pytest.mark.parametrize(
    "prices, used", [([5, 5], 1), ([1, 1, 9], 2), ([1, 2, 3, 4, 900, 900], 5)]
)
def test_small_inputs_get_one_segment_per_distinct_feature_vector(spark, prices, used):
    rows = [make_sale(n, customer_id=n, price=price) for n, price in enumerate(prices)]
    result = segment_customers(make_curated_sales(spark, rows), date(2022, 1, 1))
    assignments = set(collect_sorted_rows(result, "monetary", "segment"))
    assert sorted(segment for _, segment in assignments) == list(range(used))


def test_predicted_category_ignores_case_and_is_null_only_without_training_labels(
    spark,
):
    records = [
        ("sofa_BED", Decimal(1)),
        ("Sofa bed", Decimal(1)),
        (None, None),
        ("", Decimal(-1)),
    ]
    sales = spark.createDataFrame(
        records, "product_name_standardized string, price decimal(14,4)"
    )
    predicted = {
        row[0]: row[-1] for row in predict_categories(sales, catalog(spark)).collect()
    }
    assert predicted["sofa_BED"] == predicted["Sofa bed"] == "Furniture"
    assert len(predicted) == 4 and None not in predicted.values()

    for category, expected in ((None, None), (" elec", "Electronics")):
        result = predict_categories(sales, catalog(spark, [(1, None, category, None)]))
        assert {row.predicted_category for row in result.collect()} == {expected}


def test_detects_injected_anomalies_including_rare_feature_combinations(spark):
    retail = [make_sale(n, transaction_date="2021-03-04 12:00:00") for n in range(200)]
    wholesale = [
        make_sale(n, quantity=40, discount=400, transaction_date="2021-03-04 07:00:00")
        for n in range(200, 400)
    ]
    price_outlier = make_sale(
        1000, price=10_000, transaction_date="2021-03-04 12:00:00"
    )
    bulk_at_full_price = make_sale(
        1001, quantity=40, transaction_date="2021-03-04 12:00:00"
    )
    sale_with_nulls = make_sale(
        1002, product_id=None, price=None, discount=None, transaction_date=None
    )
    sales = make_curated_sales(
        spark, [*retail, *wholesale, price_outlier, bulk_at_full_price, sale_with_nulls]
    )
    result = score_transactions(sales).toPandas().set_index("transaction_id")
    assert len(result) == 403 and np.isfinite(result.anomaly_score).all()
    assert set(result.index[result.is_anomaly]) == {1000, 1001, 1002}
    assert result.rarest_feature[1000] == "price"
