"""Denormalized export of the sales fact table, for dashboards that do not support joins."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_date, substring_index

from tillhouse.functions.money import MONEY
from tillhouse.sources.tables import DAY, INT, TEXT, Table, TableSource
from tillhouse.star.tables import (
    DIM_CUSTOMER,
    DIM_PRODUCT,
    DIM_STORE,
    FACT_ORDERS,
    FACT_SALES,
)

SALES_EXPORT = Table(
    "export.sales",
    dict(
        sale_month=TEXT,
        sale_day=DAY,
        sale_id=TEXT,
        order_id=TEXT,
        customer_id=TEXT,
        channel=TEXT,
        payment_method=TEXT,
        product_id=TEXT,
        product_name=TEXT,
        category=TEXT,
        store_id=TEXT,
        quantity=INT,
        net_amount=MONEY,
    ),
    partition_by=("sale_month",),
)


def denormalize_sales(source: TableSource) -> DataFrame:
    """Join each sales fact row to its order, customer, product and store attributes.

    Lines with no sale date get the month `unknown`. The result is rebalanced by month, splitting
    large months across tasks, so each monthly partition is written as a few large files.
    """
    customers = source.read(DIM_CUSTOMER).select("customer_key", "customer_id")
    orders = (
        source.read(FACT_ORDERS)
        .drop("store_key", "loaded_at")
        .join(customers, "customer_key")
    )
    date_key = col("sale_date_key")
    sale_day = make_date(
        (date_key / 10_000).cast("int"),
        (date_key / 100).cast("int") % 100,
        date_key % 100,
    )
    sale_month = substring_index(col("sale_day").cast("string"), "-", 2)
    return (
        source.read(FACT_SALES)
        .join(orders.hint("merge"), "order_key")
        .join(source.read(DIM_PRODUCT), "product_key")
        .join(source.read(DIM_STORE), "store_key")
        .withColumn("sale_day", sale_day)
        .withColumn("sale_month", coalesce(sale_month, lit("unknown")))
        .select(*SALES_EXPORT.columns)
        .hint("rebalance", "sale_month")
    )
