"""Read-only jobs that diagnose data quality issues in an extract."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.audits import findings, profiles
from tillhouse.functions.dates import month_start
from tillhouse.operators.joins import union_all
from tillhouse.operators.sampling import stratified_sample
from tillhouse.quality.log import read_raw_tables
from tillhouse.settings import EXTRACT_TIME, SEED
from tillhouse.sources.extract import Extract, source_name
from tillhouse.sources.reports import count_table_rows
from tillhouse.sources.schemas import (
    RAW_ORDERS,
    RAW_PURCHASES,
    RAW_SALES,
    RAW_TABLES,
    SOURCE_TABLES,
)


def source_row_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count the rows in each table of an extract. Fail if a table or declared column is missing."""
    read = Extract(spark, source).read
    return count_table_rows(
        {source_name(table): read(table) for table in SOURCE_TABLES}
    )


def orphan_order_ids(spark: SparkSession, source: str) -> DataFrame:
    """Find order ids on sales lines with no matching order, with their line counts and revenue."""
    read = Extract(spark, source).read
    return findings.orphan_order_ids(read(RAW_SALES), read(RAW_ORDERS))


def duplicate_ids(spark: SparkSession, source: str) -> DataFrame:
    """Find duplicate ids in the raw tables, distinguishing identical resends from conflicts."""
    read = Extract(spark, source).read
    return union_all(findings.duplicate_ids(read(table), table) for table in RAW_TABLES)


def amount_mismatches(spark: SparkSession, source: str) -> DataFrame:
    """Find sales lines and purchases whose stated amount does not match quantity and price."""
    read = Extract(spark, source).read
    return findings.amount_mismatches(read(RAW_SALES), read(RAW_PURCHASES))


def order_total_gaps(
    spark: SparkSession, source: str, as_of: datetime = EXTRACT_TIME
) -> DataFrame:
    """Reconcile order and sales revenue by finding orders whose total differs from their lines."""
    read = Extract(spark, source).read
    return findings.order_total_gaps(read(RAW_ORDERS), read(RAW_SALES), as_of)


def product_attribute_conflicts(spark: SparkSession, source: str) -> DataFrame:
    """Find conflicting product names or categories, with the frequency of the dimension's value."""
    return findings.product_attribute_conflicts(Extract(spark, source).read(RAW_SALES))


def column_profile(spark: SparkSession, source: str) -> DataFrame:
    """Profile each raw column: row, null and empty counts, max length and estimated cardinality."""
    return profiles.column_profile(read_raw_tables(Extract(spark, source)))


def approx_hot_keys(spark: SparkSession, source: str) -> DataFrame:
    """Find product, store and order ids that account for about 1% or more of the sales lines."""
    sales = Extract(spark, source).read(RAW_SALES)
    return profiles.hot_keys(sales, ["product_id", "store_id", "order_id"])


def audit_sample(
    spark: SparkSession, source: str, size: int = 20, seed: int = SEED
) -> DataFrame:
    """Draw a weighted random sample of raw orders per source system and month for manual review."""
    orders = Extract(spark, source).read(RAW_ORDERS)
    candidates = orders.select(
        "source_system",
        month_start("ingested_at").alias("ingest_month"),
        "order_id",
        "customer_id",
        "order_status",
        "total_amount",
    )
    return stratified_sample(candidates, ["source_system", "ingest_month"], size, seed)
