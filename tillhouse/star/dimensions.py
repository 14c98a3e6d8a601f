"""Build the five dimensions. Surrogate keys are assigned from 1 in business key order."""

from datetime import datetime
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    create_map,
    date_add,
    date_format,
    dayofmonth,
    dayofweek,
    lit,
    month,
    quarter,
    to_date,
    try_element_at,
    year,
)

from tillhouse.functions.dates import (
    END_OF_TIME,
    calendar_bounds,
    date_key,
    timestamp_ntz_lit,
    week_of_year,
)
from tillhouse.functions.draws import hashed_attribute
from tillhouse.functions.money import ratio
from tillhouse.operators.ordering import with_surrogate_key
from tillhouse.quality.cleanse import clean_orders
from tillhouse.settings import CALENDAR_DAYS
from tillhouse.sources.schemas import CUSTOMER_SEGMENTS
from tillhouse.sources.tables import conform_to_schema
from tillhouse.star.tables import DIM_CUSTOMER, DIM_PRODUCT, DIM_STORE, DIM_SUPPLIER

# Placeholders for attributes missing from the raw tables, assigned by hashing the business key.
CITIES = (
    "London",
    "Manchester",
    "Birmingham",
    "Leeds",
    "Glasgow",
    "Liverpool",
    "Bristol",
    "Sheffield",
    "Edinburgh",
    "Cardiff",
)
STORE_REGIONS = ("North", "South", "East", "West")
STORE_TYPES = ("Flagship", "Standard")
SUPPLIER_COUNTRIES = ("GB", "DE", "FR", "US")
PAYMENT_TERMS = ("Net30", "Net60", "Net90")
HOME_COUNTRY = "GB"
BRAND = "BrandX"

# Category-to-subcategory mapping, with a default for unmapped categories.
SUBCATEGORIES = {
    "Electronics": "Computers",
    "Accessories": "Peripherals",
    "Storage": "Data Storage",
    "Networking": "Infrastructure",
}
OTHER_SUBCATEGORY = "General"

_SUNDAY, _SATURDAY = 1, 7


def dim_date(
    spark: SparkSession, as_of: datetime, days: int = CALENDAR_DAYS
) -> DataFrame:
    """Build the date dimension, covering `days` days up to and including the `as_of` date."""
    first_day, _ = calendar_bounds(as_of, days)
    day = date_add(lit(first_day), col("id").cast("int"))
    return spark.range(days, numPartitions=1).select(
        date_key(day).alias("date_key"),
        day.alias("full_date"),
        year(day).alias("year"),
        quarter(day).alias("quarter"),
        month(day).alias("month"),
        date_format(day, "MMMM").alias("month_name"),
        week_of_year(day).alias("week_of_year"),
        dayofmonth(day).alias("day_of_month"),
        dayofweek(day).alias("day_of_week"),
        date_format(day, "EEEE").alias("day_name"),
        dayofweek(day).isin(_SUNDAY, _SATURDAY).alias("is_weekend"),
    )


def add_validity_columns(df: DataFrame, as_of: datetime) -> DataFrame:
    """Add SCD Type 2 columns for an initial load, marking every row as current from `as_of`."""
    return df.withColumns(
        {
            "valid_from": timestamp_ntz_lit(as_of),
            "valid_to": timestamp_ntz_lit(END_OF_TIME),
            "is_current": lit(True),
        }
    )


def dim_customer(orders: DataFrame, as_of: datetime) -> DataFrame:
    """Build the customer dimension from clean orders, with each customer's first order date."""
    customers = (
        clean_orders(orders, as_of)
        .groupBy("customer_id")
        .agg(to_date(F.min("order_date")).alias("first_order_date"))
    )
    enriched = with_surrogate_key(
        customers, "customer_key", ["customer_id"]
    ).withColumns(
        {
            "customer_name": concat(lit("Customer "), "customer_id"),
            "city": hashed_attribute("customer_id", CITIES),
            "country": lit(HOME_COUNTRY),
            "customer_segment": hashed_attribute("customer_id", CUSTOMER_SEGMENTS),
        }
    )
    return conform_to_schema(add_validity_columns(enriched, as_of), DIM_CUSTOMER)


def derive_products_from_sales(sales: DataFrame) -> DataFrame:
    """Aggregate product attributes from sales lines with a positive quantity.

    Null product ids are grouped as one product. Conflicting names and categories are resolved by
    taking the maximum of each column independently.
    """
    # `max` on strings forces a sort aggregate, so reduce the row count with a hash aggregate first.
    pre_aggregated = (
        sales.filter(col("quantity") > 0)
        .groupBy("product_id", "product_name", "category")
        .agg(
            F.sum("unit_price").alias("price_sum"),
            count("unit_price").alias("price_count"),
        )
    )
    return pre_aggregated.groupBy("product_id").agg(
        F.max("product_name").alias("product_name"),
        F.max("category").alias("category"),
        F.sum("price_sum").alias("price_sum"),
        F.sum("price_count").alias("price_count"),
    )


def dim_product(sales: DataFrame) -> DataFrame:
    """Build the product dimension from sales. List price is the unweighted mean unit price."""
    subcategory_map = create_map(*map(lit, chain(*SUBCATEGORIES.items())))
    subcategory = try_element_at(subcategory_map, col("category"))
    products = with_surrogate_key(
        derive_products_from_sales(sales), "product_key", ["product_id"]
    ).withColumns(
        {
            "subcategory": coalesce(subcategory, lit(OTHER_SUBCATEGORY)),
            "brand": lit(BRAND),
            "list_price": ratio(col("price_sum"), col("price_count")),
        }
    )
    return conform_to_schema(products, DIM_PRODUCT)


def dim_supplier(purchases: DataFrame) -> DataFrame:
    """Build the supplier dimension from all purchases, valid or not, using the maximum name per id."""
    suppliers = (
        purchases.filter(col("supplier_id").isNotNull())
        .groupBy("supplier_id")
        .agg(F.max("supplier_name").alias("supplier_name"))
    )
    enriched = with_surrogate_key(
        suppliers, "supplier_key", ["supplier_id"]
    ).withColumns(
        {
            "country": hashed_attribute("supplier_id", SUPPLIER_COUNTRIES),
            "payment_terms": hashed_attribute("supplier_id", PAYMENT_TERMS),
        }
    )
    return conform_to_schema(enriched, DIM_SUPPLIER)


def dim_store(orders: DataFrame, sales: DataFrame) -> DataFrame:
    """Build the store dimension from all orders and sales lines, valid or not."""
    store_ids = orders.select("store_id").union(sales.select("store_id"))
    stores = store_ids.filter(col("store_id").isNotNull()).distinct()
    enriched = with_surrogate_key(stores, "store_key", ["store_id"]).withColumns(
        {
            "store_name": concat(lit("Store "), "store_id"),
            "city": hashed_attribute("store_id", CITIES),
            "region": hashed_attribute("store_id", STORE_REGIONS),
            "country": lit(HOME_COUNTRY),
            "store_type": hashed_attribute("store_id", STORE_TYPES),
        }
    )
    return conform_to_schema(enriched, DIM_STORE)
