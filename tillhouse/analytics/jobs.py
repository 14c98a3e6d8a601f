"""Read-only reporting jobs."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics import customers, revenue
from tillhouse.quality.cleanse import booked_orders
from tillhouse.settings import EXTRACT_TIME
from tillhouse.sources.extract import Extract
from tillhouse.sources.schemas import CUSTOMER_PROFILES, RAW_ORDERS, RAW_SALES


def best_sellers_by_month(
    spark: SparkSession, source: str, as_of: datetime = EXTRACT_TIME
) -> DataFrame:
    """Return the top ten products by revenue for each month and category."""
    sales = Extract(spark, source).read(RAW_SALES)
    return revenue.best_sellers_by_month(
        _read_booked_orders(spark, source, as_of), sales, as_of
    )


def revenue_cube(
    spark: SparkSession, source: str, as_of: datetime = EXTRACT_TIME
) -> DataFrame:
    """Aggregate orders, units and revenue by month, category and channel, with all subtotals."""
    sales = Extract(spark, source).read(RAW_SALES)
    return revenue.revenue_cube(_read_booked_orders(spark, source, as_of), sales)


def product_abc_classes(
    spark: SparkSession, source: str, as_of: datetime = EXTRACT_TIME
) -> DataFrame:
    """Rank and classify products by revenue: A for the first 80%, B for the next 15%, else C."""
    sales = Extract(spark, source).read(RAW_SALES)
    return revenue.product_abc_classes(_read_booked_orders(spark, source, as_of), sales)


def store_revenue_trend(
    spark: SparkSession, source: str, as_of: datetime = EXTRACT_TIME
) -> DataFrame:
    """Compute daily store revenue, 7- and 28-day rolling totals and the same weekday last year."""
    return revenue.store_revenue_trend(_read_booked_orders(spark, source, as_of), as_of)


def approx_order_value_quantiles(
    spark: SparkSession, source: str, as_of: datetime = EXTRACT_TIME
) -> DataFrame:
    """Estimate outlier-resistant order value quantiles (p50, p90, p99) per month and channel."""
    return revenue.order_value_quantiles(_read_booked_orders(spark, source, as_of))


def approx_active_customers(
    spark: SparkSession, source: str, as_of: datetime = EXTRACT_TIME
) -> DataFrame:
    """Estimate distinct customers per store and month, with subtotals and a grand total."""
    return customers.active_customers(_read_booked_orders(spark, source, as_of))


def customer_cohort_retention(
    spark: SparkSession, source: str, as_of: datetime = EXTRACT_TIME
) -> DataFrame:
    """Compute monthly retention and revenue for customer cohorts defined by first order month."""
    return customers.cohort_retention(_read_booked_orders(spark, source, as_of))


def customer_rfm_scores(
    spark: SparkSession, source: str, as_of: datetime = EXTRACT_TIME
) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and spend, relative to all others."""
    return customers.rfm_scores(_read_booked_orders(spark, source, as_of), as_of)


def ltv_tier_migration(
    spark: SparkSession, source: str, as_of: datetime = EXTRACT_TIME
) -> DataFrame:
    """Count the customers who enter or move up a lifetime value tier in each month."""
    return customers.tier_migration(_read_booked_orders(spark, source, as_of), as_of)


def revenue_by_segment_at_order_time(
    spark: SparkSession, source: str, as_of: datetime = EXTRACT_TIME
) -> DataFrame:
    """Aggregate monthly order value by customer segment as of the order date."""
    profiles = Extract(spark, source).read(CUSTOMER_PROFILES)
    return customers.revenue_by_segment(
        _read_booked_orders(spark, source, as_of), profiles
    )


def _read_booked_orders(spark: SparkSession, source: str, as_of: datetime) -> DataFrame:
    return booked_orders(Extract(spark, source).read(RAW_ORDERS), as_of)
