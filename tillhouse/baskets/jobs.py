"""Market basket jobs. A basket is the distinct products on the clean lines of a booked order id."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.baskets import bundles, centrality, pairs
from tillhouse.baskets.items import basket_items
from tillhouse.quality.cleanse import booked_orders
from tillhouse.settings import EXTRACT_TIME
from tillhouse.sources.extract import Extract
from tillhouse.sources.schemas import RAW_ORDERS, RAW_SALES


def basket_pairs(
    spark: SparkSession, source: str, as_of: datetime = EXTRACT_TIME
) -> DataFrame:
    """Find product pairs that co-occur in at least three baskets, with confidence and lift."""
    return pairs.basket_pairs(_read_basket_items(spark, source, as_of))


def frequent_product_sets(
    spark: SparkSession, source: str, as_of: datetime = EXTRACT_TIME
) -> DataFrame:
    """Find itemsets of any size with a support of at least five baskets and at least 1 in 2,000."""
    return bundles.frequent_product_sets(_read_basket_items(spark, source, as_of))


def product_affinity_groups(
    spark: SparkSession, source: str, as_of: datetime = EXTRACT_TIME
) -> DataFrame:
    """Group products that are directly or transitively linked by frequent co-purchases."""
    return pairs.affinity_groups(_read_basket_items(spark, source, as_of))


def product_cross_sell_rank(
    spark: SparkSession, source: str, as_of: datetime = EXTRACT_TIME
) -> DataFrame:
    """Score products by centrality in the co-occurrence graph to identify promotion candidates."""
    return centrality.cross_sell_rank(_read_basket_items(spark, source, as_of))


def _read_basket_items(spark: SparkSession, source: str, as_of: datetime) -> DataFrame:
    read = Extract(spark, source).read
    return basket_items(booked_orders(read(RAW_ORDERS), as_of), read(RAW_SALES))
