"""Raw layer ingestion jobs."""

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.ingest import purchase_files, raw, synthetic, till_messages
from tillhouse.settings import EXTRACT_TIME
from tillhouse.sources.extract import Extract
from tillhouse.sources.schemas import (
    PURCHASE_FILES,
    RAW_ORDERS,
    RAW_PURCHASES,
    RAW_SALES,
    SALES_FEED,
)
from tillhouse.sources.warehouse import Warehouse


def raw_layer_load(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: datetime = EXTRACT_TIME,
) -> DataFrame:
    """Overwrite the raw orders, sales and purchases, and return a summary of each table."""
    with Warehouse(spark, target).locked() as warehouse:
        raw.load_raw_layer(warehouse, Extract(spark, source), as_of)
        return raw.raw_layer_report(warehouse, as_of)


def sales_feed_ingest(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Ingest new till messages and return all messages to date with verdicts and parsed fields."""
    warehouse = Warehouse(spark, target)
    messages = Extract(spark, source).read(SALES_FEED)
    till_messages.load_messages(warehouse, messages, uuid.uuid4().hex)
    return warehouse.read(till_messages.MESSAGE_INTAKE).drop("received_at", "payload")


def purchase_files_ingest(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Ingest new purchase file lines; return all lines to date with verdicts and parsed fields."""
    warehouse = Warehouse(spark, target)
    lines = Extract(spark, source).read(PURCHASE_FILES)
    purchase_files.load_lines(warehouse, lines, uuid.uuid4().hex)
    intake = warehouse.read(purchase_files.LINE_INTAKE)
    return intake.drop(*PURCHASE_FILES.columns_except("line_id"))


def generate_orders(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: datetime = EXTRACT_TIME,
) -> DataFrame:
    """Overwrite raw orders with synthetic data, matching the extract's row count."""
    row_count = Extract(spark, source).read(RAW_ORDERS).count()
    orders = synthetic.generate_orders(spark, row_count, as_of=as_of)
    with Warehouse(spark, target).locked() as warehouse:
        return warehouse.replace(RAW_ORDERS, orders)


def generate_sales(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: datetime = EXTRACT_TIME,
) -> DataFrame:
    """Overwrite raw sales with lines for the synthetic orders, matching the extract's row count."""
    extract = Extract(spark, source)
    row_count = extract.read(RAW_SALES).count()
    n_orders = extract.read(RAW_ORDERS).count()
    sales = synthetic.generate_sales(spark, row_count, n_orders=n_orders, as_of=as_of)
    with Warehouse(spark, target).locked() as warehouse:
        return warehouse.replace(RAW_SALES, sales)


def generate_purchases(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: datetime = EXTRACT_TIME,
) -> DataFrame:
    """Overwrite raw purchases with synthetic data, matching the extract's row count."""
    row_count = Extract(spark, source).read(RAW_PURCHASES).count()
    purchases = synthetic.generate_purchases(spark, row_count, as_of=as_of)
    with Warehouse(spark, target).locked() as warehouse:
        return warehouse.replace(RAW_PURCHASES, purchases)
