"""Read-only jobs for stock, costing and purchasing."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.inventory import costing, replenishment, stock, suppliers
from tillhouse.settings import EXTRACT_TIME
from tillhouse.sources.extract import Extract
from tillhouse.sources.schemas import (
    OPENING_STOCK,
    RAW_PURCHASES,
    RAW_SALES,
    STOCK_TRANSFERS,
)


def stock_balance(spark: SparkSession, source: str) -> DataFrame:
    """Return daily receipts, sales, returns and closing stock for each product."""
    return stock.stock_balance(*_read_sales_and_purchases(spark, source))


def margin_at_last_cost(spark: SparkSession, source: str) -> DataFrame:
    """Return margin per month and product, with each line costed at the latest purchase price."""
    return costing.margin_at_last_cost(*_read_sales_and_purchases(spark, source))


def fifo_cost_of_sales(spark: SparkSession, source: str) -> DataFrame:
    """Return the FIFO cost of each sales line, based on its product's receipts."""
    return costing.fifo_cost_of_sales(*_read_sales_and_purchases(spark, source))


def supplier_promise_keeping(spark: SparkSession, source: str) -> DataFrame:
    """Return on-time delivery performance per supplier and quarter, with median and tail delay."""
    return suppliers.compute_delivery_performance(
        Extract(spark, source).read(RAW_PURCHASES)
    )


def open_purchases_by_day(
    spark: SparkSession, source: str, as_of: datetime = EXTRACT_TIME
) -> DataFrame:
    """Return the daily count and value of each supplier's open and overdue purchases."""
    return suppliers.open_purchases_by_day(
        Extract(spark, source).read(RAW_PURCHASES), as_of
    )


def replenishment_plan(
    spark: SparkSession, source: str, as_of: datetime = EXTRACT_TIME
) -> DataFrame:
    """Return proposed orders for each store, with the preferred supplier and supporting metrics.

    Opening stock and inter-store transfers are included if present in the extract.
    """
    read = Extract(spark, source).read_optional
    policy = replenishment.ReplenishmentPolicy()
    holdings = stock.store_holdings(
        read(OPENING_STOCK), read(STOCK_TRANSFERS), as_of, policy.open_days
    )
    return replenishment.replenishment_plan(
        *_read_sales_and_purchases(spark, source), holdings, as_of, policy
    )


def _read_sales_and_purchases(
    spark: SparkSession, source: str
) -> tuple[DataFrame, DataFrame]:
    extract = Extract(spark, source)
    return extract.read(RAW_SALES), extract.read(RAW_PURCHASES)
