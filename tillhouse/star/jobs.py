"""Jobs that write one star schema table along with the parent tables it references.

Replacing a table also rebuilds any stored facts and marts that depend on it.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.dates import format_timestamp
from tillhouse.marts.build import ensure_star, restate_star
from tillhouse.settings import EXTRACT_TIME
from tillhouse.sources.extract import Extract
from tillhouse.sources.tables import Table
from tillhouse.sources.warehouse import Warehouse
from tillhouse.star import tables
from tillhouse.star.build import with_business_keys
from tillhouse.star.export import SALES_EXPORT, denormalize_sales
from tillhouse.star.integrity import check_star_integrity


def dim_customer(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: datetime = EXTRACT_TIME,
) -> DataFrame:
    """Write the dimension of customers with a clean order. `valid_to` is returned as a string."""
    customers = _rebuild_and_read_table(
        tables.DIM_CUSTOMER, spark, source, target, as_of
    )
    return customers.withColumn("valid_to", format_timestamp("valid_to"))


def dim_product(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: datetime = EXTRACT_TIME,
) -> DataFrame:
    """Write the dimension of sold products, each with one name, one category and a list price."""
    return _rebuild_and_read_table(tables.DIM_PRODUCT, spark, source, target, as_of)


def dim_supplier(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: datetime = EXTRACT_TIME,
) -> DataFrame:
    """Write the dimension of suppliers referenced by purchases, each with one name."""
    return _rebuild_and_read_table(tables.DIM_SUPPLIER, spark, source, target, as_of)


def dim_store(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: datetime = EXTRACT_TIME,
) -> DataFrame:
    """Write the dimension of stores referenced by orders or order lines."""
    return _rebuild_and_read_table(tables.DIM_STORE, spark, source, target, as_of)


def fact_orders(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: datetime = EXTRACT_TIME,
) -> DataFrame:
    """Write the orders fact table and return it with business keys joined in."""
    return _rebuild_and_read_table(tables.FACT_ORDERS, spark, source, target, as_of)


def fact_sales(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: datetime = EXTRACT_TIME,
) -> DataFrame:
    """Write the sales fact table and return it with business keys joined in."""
    return _rebuild_and_read_table(tables.FACT_SALES, spark, source, target, as_of)


def fact_purchases(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: datetime = EXTRACT_TIME,
) -> DataFrame:
    """Write the purchases fact table and return it with business keys joined in."""
    return _rebuild_and_read_table(tables.FACT_PURCHASES, spark, source, target, as_of)


def sales_star_export(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: datetime = EXTRACT_TIME,
) -> DataFrame:
    """Export the sales fact as a denormalized table partitioned by month, and read it back.

    The fact is built from `source` only if `target` does not have it yet.
    """
    with Warehouse(spark, target).locked() as warehouse:
        ensure_star(warehouse, Extract(spark, source), as_of, [tables.FACT_SALES])
        return warehouse.replace(SALES_EXPORT, denormalize_sales(warehouse))


def star_key_checks(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: datetime = EXTRACT_TIME,
) -> DataFrame:
    """Validate the star schema's keys and count the facts dated outside the date dimension.

    The star schema is built from `source` only if `target` does not have it yet.
    """
    with Warehouse(spark, target).locked() as warehouse:
        ensure_star(warehouse, Extract(spark, source), as_of, tables.STAR_TABLES)
        return check_star_integrity(warehouse)


def _rebuild_and_read_table(
    table: Table, spark: SparkSession, source: str, target: str | None, as_of: datetime
) -> DataFrame:
    with Warehouse(spark, target).locked() as warehouse:
        restate_star(warehouse, Extract(spark, source), as_of, [table])
        return with_business_keys(
            warehouse, warehouse.read(table), tables.PARENT_TABLES.get(table, ())
        )
