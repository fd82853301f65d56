"""Forecasting, prediction and model scoring queries."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillroll.models.anomalies import score_transactions
from tillroll.models.categories import predict_categories
from tillroll.models.churn import predict_churn
from tillroll.models.demand import forecast_demand
from tillroll.models.recommendations import recommend_products
from tillroll.models.segments import segment_customers
from tillroll.queries import inputs
from tillroll.queries.customers import SCORING_DATE

FORECAST_CUTOFF = date(2021, 11, 29)
CUSTOMER_CUTOFF = date(2021, 10, 1)


def demand_forecast(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = FORECAST_CUTOFF,
    curated_dir: str | None = None,
) -> DataFrame:
    """Forecast each product's demand for the four weeks from the cutoff, alongside actual sales."""
    return forecast_demand(inputs.read_purchases(spark, data_dir, curated_dir), cutoff)


def churn_prediction(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = CUSTOMER_CUTOFF,
    curated_dir: str | None = None,
) -> DataFrame:
    """Predict each customer's probability of making no purchase in the 90 days from the cutoff."""
    return predict_churn(inputs.read_purchases(spark, data_dir, curated_dir), cutoff)


def product_recommendations(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = CUSTOMER_CUTOFF,
    curated_dir: str | None = None,
) -> DataFrame:
    """Recommend 10 catalog products per customer, excluding those they bought before the cutoff."""
    purchases_df = inputs.read_purchases(spark, data_dir, curated_dir)
    return recommend_products(purchases_df, inputs.catalog(spark, data_dir), cutoff)


def customer_segments(
    spark: SparkSession,
    data_dir: str,
    as_of: date = SCORING_DATE,
    curated_dir: str | None = None,
) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and monetary value."""
    return segment_customers(inputs.sales(spark, data_dir, curated_dir), as_of)


def predict_missing_category(
    spark: SparkSession, data_dir: str, curated_dir: str | None = None
) -> DataFrame:
    """Predict categories for transactions with no catalog category, which category KPIs exclude."""
    uncategorized_df = inputs.sales(spark, data_dir, curated_dir).filter(
        "category_prod IS NULL"
    )
    features_df = uncategorized_df.select(
        "transaction_id", "product_name_standardized", "category_trans", "price"
    )
    return predict_categories(features_df, inputs.catalog(spark, data_dir)).drop(
        "price"
    )


def transaction_anomaly_scores(
    spark: SparkSession, data_dir: str, curated_dir: str | None = None
) -> DataFrame:
    """How unusual each transaction's price, quantity, discount and time are together."""
    return score_transactions(inputs.sales(spark, data_dir, curated_dir))
