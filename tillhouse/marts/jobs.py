"""Jobs that each write one mart from the star schema in `target`, leaving other tables unchanged.

A mart's input star tables are built from `source` only if any of them is missing.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.marts import tables
from tillhouse.marts.build import MART_DEFINITIONS, build_mart, ensure_star
from tillhouse.settings import EXTRACT_TIME
from tillhouse.sources.extract import Extract
from tillhouse.sources.tables import Table
from tillhouse.sources.warehouse import Warehouse
from tillhouse.star.build import with_business_keys
from tillhouse.star.tables import DIM_PRODUCT


def daily_sales_summary(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: datetime = EXTRACT_TIME,
) -> DataFrame:
    """Summarise daily orders, units and revenue, weighting average order value by line count."""
    return _materialise_mart(
        tables.DAILY_SALES_SUMMARY, Warehouse(spark, target), source, as_of
    )


def daily_sales_order_grain(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: datetime = EXTRACT_TIME,
) -> DataFrame:
    """Summarise daily orders, units and revenue; average order value counts each order once."""
    return _materialise_mart(
        tables.DAILY_SALES_ORDER_GRAIN, Warehouse(spark, target), source, as_of
    )


def weekly_sales(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: datetime = EXTRACT_TIME,
) -> DataFrame:
    """Summarise orders, units, revenue and weekend revenue by calendar week, starting on Sunday.

    A week that spans a year boundary is split into two partial weeks.
    """
    return _materialise_mart(
        tables.WEEKLY_SALES, Warehouse(spark, target), source, as_of
    )


def monthly_revenue(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: datetime = EXTRACT_TIME,
) -> DataFrame:
    """Summarise orders, units and revenue by sale month and product category."""
    return _materialise_mart(
        tables.MONTHLY_REVENUE, Warehouse(spark, target), source, as_of
    )


def customer_lifetime_value(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: datetime = EXTRACT_TIME,
) -> DataFrame:
    """Summarise each customer's orders, spend, first and last order dates, and value tier."""
    return _materialise_mart(
        tables.CUSTOMER_LIFETIME_VALUE, Warehouse(spark, target), source, as_of
    )


def top_products(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: datetime = EXTRACT_TIME,
) -> DataFrame:
    """Summarise units, revenue, average price and order count for every product sold."""
    return _materialise_mart(
        tables.TOP_PRODUCTS, Warehouse(spark, target), source, as_of
    )


def store_performance(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: datetime = EXTRACT_TIME,
) -> DataFrame:
    """Summarise orders, revenue and units by store, counting each order total once per line."""
    return _materialise_mart(
        tables.STORE_PERFORMANCE, Warehouse(spark, target), source, as_of
    )


def store_performance_order_grain(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: datetime = EXTRACT_TIME,
) -> DataFrame:
    """Summarise orders, revenue and units by store, counting each order total once."""
    return _materialise_mart(
        tables.STORE_PERFORMANCE_ORDER_GRAIN, Warehouse(spark, target), source, as_of
    )


def supplier_performance(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: datetime = EXTRACT_TIME,
) -> DataFrame:
    """Summarise each supplier's purchases, spend, average delivery days and 14-day on-time rate."""
    return _materialise_mart(
        tables.SUPPLIER_PERFORMANCE, Warehouse(spark, target), source, as_of
    )


def sales_vs_purchases(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: datetime = EXTRACT_TIME,
) -> DataFrame:
    """Compare sales with purchases (units, revenue, cost and margin) by month and product."""
    warehouse = Warehouse(spark, target)
    mart_df = _materialise_mart(tables.SALES_VS_PURCHASES, warehouse, source, as_of)
    return with_business_keys(warehouse, mart_df, [DIM_PRODUCT])


def _materialise_mart(
    mart: Table, warehouse: Warehouse, source: str, as_of: datetime
) -> DataFrame:
    with warehouse.locked() as locked_warehouse:
        ensure_star(
            locked_warehouse,
            Extract(locked_warehouse.spark, source),
            as_of,
            MART_DEFINITIONS[mart].inputs,
        )
        return build_mart(locked_warehouse, mart, as_of)
