"""Jobs that train a model on an extract and return its predictions without persisting them."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tillhouse.models import (
    anomalies,
    categories,
    customers,
    deliveries,
    demand,
    discounts,
    recommendations,
)
from tillhouse.quality.cleanse import booked_orders
from tillhouse.settings import EXTRACT_TIME
from tillhouse.sources.extract import Extract
from tillhouse.sources.schemas import RAW_ORDERS, RAW_PURCHASES, RAW_SALES


def customer_segments(
    spark: SparkSession, source: str, as_of: datetime = EXTRACT_TIME
) -> DataFrame:
    """Segment customers into Premium, Standard and Basic by recency, frequency and spend."""
    orders = booked_orders(Extract(spark, source).read(RAW_ORDERS), as_of)
    return customers.customer_segments(orders, as_of)


def repeat_order_model(
    spark: SparkSession,
    source: str,
    as_of: datetime = EXTRACT_TIME,
    held_out_days: int = 90,
) -> DataFrame:
    """Return each customer's 90-day repeat-order probability and the actual outcome."""
    orders = booked_orders(Extract(spark, source).read(RAW_ORDERS), as_of)
    return customers.repeat_order_model(orders, as_of.date() - timedelta(held_out_days))


def delivery_days_model(
    spark: SparkSession,
    source: str,
    as_of: datetime = EXTRACT_TIME,
    held_out_days: int = 180,
) -> DataFrame:
    """Predict delivery days for recent purchases as of their purchase date, alongside actuals."""
    purchases = Extract(spark, source).read(RAW_PURCHASES)
    return deliveries.delivery_days_model(
        purchases, as_of.date() - timedelta(held_out_days)
    )


def store_demand_forecast(
    spark: SparkSession,
    source: str,
    as_of: datetime = EXTRACT_TIME,
    held_out_days: int = 28,
) -> DataFrame:
    """Forecast four weeks of daily units per store, alongside the actual units sold."""
    sales = Extract(spark, source).read(RAW_SALES)
    return demand.store_demand_forecast(sales, as_of.date() - timedelta(held_out_days))


def product_recommendations(
    spark: SparkSession,
    source: str,
    as_of: datetime = EXTRACT_TIME,
    held_out_days: int = 90,
) -> DataFrame:
    """Recommend ten unpurchased products per customer, based on basket co-occurrence."""
    read = Extract(spark, source).read
    cutoff = as_of.date() - timedelta(held_out_days)
    orders = booked_orders(read(RAW_ORDERS), as_of)
    return recommendations.product_recommendations(orders, read(RAW_SALES), cutoff)


def product_category_model(spark: SparkSession, source: str) -> DataFrame:
    """Predict a category for every product, training on the names of categorised products."""
    return categories.product_category_model(Extract(spark, source).read(RAW_SALES))


def discount_response(spark: SparkSession, source: str) -> DataFrame:
    """Estimate each product's change in line quantity per percentage point of discount."""
    return discounts.fit_discount_response(Extract(spark, source).read(RAW_SALES))


def order_anomaly_scores(
    spark: SparkSession, source: str, as_of: datetime = EXTRACT_TIME
) -> DataFrame:
    """Score each valid order for anomalies relative to its customer, store and sales lines."""
    read = Extract(spark, source).read
    return anomalies.order_anomaly_scores(read(RAW_ORDERS), read(RAW_SALES), as_of)
