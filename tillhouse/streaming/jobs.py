"""Jobs that backfill a live table by replaying an extract through its stream."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.settings import EXTRACT_TIME
from tillhouse.sources.extract import Extract
from tillhouse.sources.schemas import ORDER_UPDATES, RAW_ORDERS, RAW_SALES, SALES_FEED
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming import matching, orders, sales
from tillhouse.streaming.backfill import backfill


def stream_sales_deduplicate(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: datetime = EXTRACT_TIME,
) -> DataFrame:
    """Ingest the order line stream, deduplicating resent lines and keeping amendments."""
    warehouse = Warehouse(spark, target)
    backfill(warehouse, source, as_of, sales.land_distinct_sales, RAW_SALES)
    return warehouse.read(sales.DISTINCT_SALES)


def stream_feed_store_revenue(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: datetime = EXTRACT_TIME,
) -> DataFrame:
    """Aggregate till messages into hourly revenue per store, deduplicating redelivered messages."""
    warehouse = Warehouse(spark, target)
    backfill(warehouse, source, as_of, sales.follow_store_revenue, SALES_FEED)
    return warehouse.read(sales.HOURLY_STORE_REVENUE)


def stream_daily_sales(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: datetime = EXTRACT_TIME,
) -> DataFrame:
    """Maintain daily units and revenue per channel by joining streamed lines to static orders."""
    warehouse = Warehouse(spark, target)
    extract = Extract(spark, source)
    static_orders = extract.read(RAW_ORDERS)
    delivery_id = extract.delivery_id(RAW_ORDERS)
    writer_factory = partial(
        sales.follow_daily_sales,
        orders=static_orders,
        as_of=as_of,
        delivery_id=delivery_id,
    )
    backfill(warehouse, source, as_of, writer_factory, RAW_SALES)
    return warehouse.read(sales.DAILY_CHANNEL_SALES)


def stream_order_line_match(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: datetime = EXTRACT_TIME,
) -> DataFrame:
    """Join the line and order streams, matching rows that arrive within a day of each other."""
    warehouse = Warehouse(spark, target)
    backfill(
        warehouse, source, as_of, matching.match_lines_to_orders, RAW_ORDERS, RAW_SALES
    )
    return warehouse.read(matching.MATCHED_LINES)


def stream_quality_monitor(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: datetime = EXTRACT_TIME,
) -> DataFrame:
    """Split orders into clean and quarantined, and report daily data quality per source system."""
    warehouse = Warehouse(spark, target)
    writer_factory = partial(orders.monitor_order_quality, as_of=as_of)
    backfill(warehouse, source, as_of, writer_factory, RAW_ORDERS)
    return warehouse.read(orders.SOURCE_GRADES)


def stream_customer_value(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: datetime = EXTRACT_TIME,
) -> DataFrame:
    """Update each customer's spend and value tier as orders arrive."""
    warehouse = Warehouse(spark, target)
    writer_factory = partial(orders.follow_customer_value, as_of=as_of)
    backfill(warehouse, source, as_of, writer_factory, RAW_ORDERS)
    return warehouse.read(orders.CUSTOMER_VALUE)


def stream_order_state(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: datetime = EXTRACT_TIME,
) -> DataFrame:
    """Maintain each order's current state, handling duplicate, delete and out-of-order events."""
    warehouse = Warehouse(spark, target)
    backfill(warehouse, source, as_of, orders.follow_order_state, ORDER_UPDATES)
    return orders.get_current_orders(warehouse)


def stream_stalled_orders(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: datetime = EXTRACT_TIME,
) -> DataFrame:
    """Flag orders that stay undelivered without a further change for more than three days."""
    warehouse = Warehouse(spark, target)
    backfill(warehouse, source, as_of, orders.watch_for_stalls, ORDER_UPDATES)
    return orders.get_stalled_orders(warehouse, as_of)
