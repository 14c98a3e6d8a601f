"""Jobs that merge an extract into an incremental table.

The extract is merged in two batches: rows that arrived before the month of the run, then the rest.
Batches are identified by their source files, so rerunning a job is a no-op, while a different
extract is merged into the existing data. Resume an interrupted job with the same `as_of`.
"""

from collections.abc import Iterator
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.dates import format_timestamp
from tillhouse.incremental import customers, orders, products, sales
from tillhouse.settings import EXTRACT_TIME
from tillhouse.sources.extract import Extract, split_by_arrival
from tillhouse.sources.schemas import (
    CUSTOMER_PROFILES,
    ORDER_UPDATES,
    RAW_ORDERS,
    RAW_SALES,
)
from tillhouse.sources.tables import Table
from tillhouse.sources.warehouse import Warehouse


def orders_deduplicate(spark: SparkSession, source: str) -> DataFrame:
    """Deduplicate orders by id, keeping the most recently ingested row."""
    return orders.deduplicate_orders(Extract(spark, source).read(RAW_ORDERS))


def orders_upsert(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: datetime = EXTRACT_TIME,
) -> DataFrame:
    """Load one row per order, then merge the inserts, updates and deletes from the change log."""
    extract = Extract(spark, source)
    warehouse = Warehouse(spark, target)
    orders.load_initial_orders(
        warehouse, extract.read(RAW_ORDERS), extract.delivery_id(RAW_ORDERS)
    )
    for load_id, changes in _iter_load_batches(extract, as_of, ORDER_UPDATES):
        orders.merge_order_changes(warehouse, changes, load_id)
    return orders.current_orders(warehouse)


def customer_history(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: datetime = EXTRACT_TIME,
) -> DataFrame:
    """Maintain the SCD Type 2 customer history. `valid_to` is returned as a string."""
    warehouse = Warehouse(spark, target)
    for load_id, profiles in _iter_load_batches(
        Extract(spark, source), as_of, CUSTOMER_PROFILES
    ):
        customers.merge_profiles(warehouse, profiles, load_id)
    return warehouse.read(customers.CUSTOMER_HISTORY).withColumn(
        "valid_to", format_timestamp("valid_to")
    )


def dim_product_upsert(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: datetime = EXTRACT_TIME,
) -> DataFrame:
    """Merge batches of sales lines into a product dimension with stable surrogate keys."""
    warehouse = Warehouse(spark, target)
    for load_id, lines in _iter_load_batches(Extract(spark, source), as_of, RAW_SALES):
        products.merge_products(warehouse, lines, load_id)
    return products.stable_products(warehouse)


def fact_sales_incremental(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: datetime = EXTRACT_TIME,
) -> DataFrame:
    """Append each batch to the sales fact table, deferring lines until their orders arrive."""
    extract = Extract(spark, source)
    warehouse = Warehouse(spark, target)
    for load_id, headers, lines in _iter_load_batches(
        extract, as_of, RAW_ORDERS, RAW_SALES
    ):
        sales.load_sales(warehouse, headers, lines, load_id, as_of)
    return warehouse.read(sales.BOOKED_SALES).drop(
        "sale_day", "sale_month", "order_key"
    )


def daily_sales_incremental(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: datetime = EXTRACT_TIME,
) -> DataFrame:
    """Maintain daily orders, units and revenue, recomputing only the days affected by a batch."""
    extract = Extract(spark, source)
    warehouse = Warehouse(spark, target)
    for load_id, headers, lines in _iter_load_batches(
        extract, as_of, RAW_ORDERS, RAW_SALES
    ):
        sales.load_sales(warehouse, headers, lines, load_id, as_of)
        sales.recompute_affected_days(warehouse, load_id, as_of)
    return warehouse.read(sales.DAILY_SALES)


def _iter_load_batches(
    extract: Extract, as_of: datetime, *tables: Table
) -> Iterator[tuple]:
    """Iterate over batches as tuples of a load id followed by one DataFrame per table."""
    cutoff_date = as_of.date().replace(day=1)
    delivery_id = extract.delivery_id(*tables)
    table_batches = (
        split_by_arrival(extract.read(table), [cutoff_date]) for table in tables
    )
    return zip((f"{delivery_id}-1", f"{delivery_id}-2"), *table_batches)
