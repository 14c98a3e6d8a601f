"""Exact lists of the rows and ids that disagree with each other."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, max_by, min_by, struct

from tillhouse.functions.money import MONEY, total
from tillhouse.ingest.raw import with_net_amount, with_total_cost
from tillhouse.operators.joins import skew_safe_join, union_all
from tillhouse.quality.cleanse import filter_fact_eligible_sales, booked_orders
from tillhouse.sources.schemas import RAW_PURCHASES, RAW_SALES
from tillhouse.sources.tables import Table


def orphan_order_ids(sales: DataFrame, orders: DataFrame) -> DataFrame:
    """The order ids that lines name but no order has, with the lines and revenue they hold."""
    named = (
        sales.filter(col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            count("*").alias("line_count"),
            total("net_amount").alias("net_amount"),
            F.min("sale_date").alias("first_sale_at"),
            F.max("sale_date").alias("last_sale_at"),
        )
    )
    # An anti join would be moved below the aggregate, where a placeholder id is still a hot key.
    known = orders.groupBy("order_id").agg(count("*").alias("order_rows"))
    return (
        named.join(known, "order_id", "left")
        .filter(isnull("order_rows"))
        .drop("order_rows")
    )


def duplicate_ids(rows: DataFrame, table: Table) -> DataFrame:
    """The repeated ids of a raw table. One version means resends, more mean conflicting rows."""
    versions = rows.groupBy(*table.columns_except("ingested_at")).agg(
        count("*").alias("copies"),
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"),
    )
    ids = versions.groupBy(col(table.id_column).alias("record_id")).agg(
        F.sum("copies").alias("copies"),
        count("*").alias("versions"),
        F.min("first_ingested_at").alias("first_ingested_at"),
        F.max("last_ingested_at").alias("last_ingested_at"),
    )
    return ids.filter(col("copies") > 1).select(
        lit(table.name).alias("table_name"), "*"
    )


def amount_mismatches(sales: DataFrame, purchases: DataFrame) -> DataFrame:
    """Lines and purchases whose amount can be derived and is not the amount that they state."""
    derived = {
        RAW_SALES: with_net_amount(sales, "derived"),
        RAW_PURCHASES: with_total_cost(purchases, "derived"),
    }
    amounts = union_all(
        rows.select(
            lit(table.name).alias("table_name"),
            col(table.id_column).alias("record_id"),
            col(table.control).alias("stated"),
            "derived",
        )
        for table, rows in derived.items()
    )
    differs = col("derived").isNotNull() & ~col("stated").eqNullSafe(col("derived"))
    difference = (col("stated") - col("derived")).cast(MONEY)
    return amounts.filter(differs).withColumn("difference", difference)


def order_total_gaps(orders: DataFrame, sales: DataFrame, as_of: datetime) -> DataFrame:
    """Booked orders whose total is not the sum of their booked lines.

    The gaps add up to the difference between the control totals of the two facts.
    """
    lines = (
        filter_fact_eligible_sales(sales)
        .groupBy("order_id")
        .agg(count("*").alias("line_count"), total("net_amount").alias("lines_amount"))
    )
    totals = booked_orders(orders, as_of).select("order_id", "store_id", "total_amount")
    return (
        skew_safe_join(totals, lines, "order_id", how="left")
        .fillna(0, ["line_count", "lines_amount"])
        .withColumn("gap", (col("total_amount") - col("lines_amount")).cast(MONEY))
        .filter(col("gap") != 0)
    )


def product_attribute_conflicts(sales: DataFrame) -> DataFrame:
    """Products with several names or categories: the usual value, and the dimension's choice."""
    values = (
        sales.filter((col("quantity") > 0) & col("product_id").isNotNull())
        .unpivot("product_id", ["product_name", "category"], "column_name", "value")
        .filter(col("value").isNotNull())
        .groupBy("product_id", "column_name", "value")
        .count()
    )
    return (
        values.groupBy("product_id", "column_name")
        .agg(
            count("*").alias("distinct_values"),
            min_by("value", struct(-col("count"), "value")).alias("usual_value"),
            F.max("count").alias("usual_rows"),
            F.max("value").alias("chosen_value"),
            max_by("count", "value").alias("chosen_rows"),
        )
        .filter(col("distinct_values") > 1)
    )
