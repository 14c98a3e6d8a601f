"""Build basket items from orders and sales lines."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from tillhouse.operators.joins import filter_by_keys
from tillhouse.operators.lineage import scratch_table
from tillhouse.quality.cleanse import clean_sales


def basket_items(orders: DataFrame, sales: DataFrame) -> DataFrame:
    """Materialize the distinct products on the clean sales lines of each booked order id."""
    lines = clean_sales(sales).filter(col("product_id").isNotNull())
    booked_lines = filter_by_keys(lines, orders, "order_id")
    return scratch_table(
        booked_lines.select(col("order_id").alias("basket"), "product_id").distinct()
    )


def count_baskets(items: DataFrame) -> int:
    return items.select("basket").distinct().count()


def count_baskets_per_product(items: DataFrame) -> DataFrame:
    return items.groupBy("product_id").agg(count("*").alias("baskets"))


def basket_sizes(items: DataFrame) -> DataFrame:
    return items.groupBy("basket").agg(count("*").alias("size"))
