"""Product dimension with surrogate keys that are stable across loads."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, isnull, lit, struct, when, zeroifnull

from tillhouse.functions.money import GRAND_TOTAL, MONEY, ratio
from tillhouse.operators.joins import skew_safe_join
from tillhouse.operators.lineage import materialize
from tillhouse.operators.ordering import with_surrogate_key
from tillhouse.sources.tables import LONG, TEXT, Table
from tillhouse.sources.warehouse import Warehouse
from tillhouse.star.dimensions import derive_products_from_sales

_ATTRIBUTE_COLUMNS = dict(product_name=TEXT, category=TEXT, list_price=MONEY)

# The running sum and count of prices let a load update the mean without rereading earlier lines.
STABLE_PRODUCTS = Table(
    "silver.stable_products",
    dict(
        product_key=LONG,
        product_id=TEXT,
        **_ATTRIBUTE_COLUMNS,
        merge_action=TEXT,
        merged_by=TEXT,
        price_sum=GRAND_TOTAL,
        price_count=LONG,
    ),
    merge_key=("product_key",),
)


def merge_products(warehouse: Warehouse, sales: DataFrame, load_id: str) -> None:
    """Upsert products from a batch of sales lines. New products get the next surrogate keys."""
    existing = warehouse.read_before(STABLE_PRODUCTS, load_id)
    old_values = existing.select("product_id", struct(*existing.columns).alias("old"))
    joined = skew_safe_join(
        derive_products_from_sales(sales),
        old_values,
        "product_id",
        how="left",
        match_nulls=True,
    )

    max_attributes = {
        name: greatest(name, f"old.{name}") for name in ("product_name", "category")
    }
    running_totals = {
        name: zeroifnull(name) + zeroifnull(f"old.{name}")
        for name in ("price_sum", "price_count")
    }
    is_unchanged = struct(*_ATTRIBUTE_COLUMNS) == struct(
        *(f"old.{name}" for name in _ATTRIBUTE_COLUMNS)
    )
    merge_action = (
        when(isnull("old"), "inserted")
        .when(is_unchanged, "unchanged")
        .otherwise("updated")
    )
    merged = materialize(
        joined.withColumns(max_attributes | running_totals)
        .withColumn("list_price", ratio(col("price_sum"), col("price_count")))
        .withColumns({"merge_action": merge_action, "merged_by": lit(load_id)})
        .withColumn("product_key", col("old.product_key"))
        .drop("old")
    )

    is_new = isnull("product_key")
    new_products = with_surrogate_key(
        merged.filter(is_new).drop("product_key"),
        "product_key",
        ["product_id"],
        existing.count() + 1,
    )
    warehouse.upsert(
        STABLE_PRODUCTS, merged.filter(~is_new).unionByName(new_products), load_id
    )


def stable_products(warehouse: Warehouse) -> DataFrame:
    """Return the dimension with each product's `merge_action` for the most recent load."""
    products = warehouse.read(STABLE_PRODUCTS)
    in_last_load = col("merged_by") == warehouse.load_ids(STABLE_PRODUCTS)[-1]
    merge_action = when(in_last_load, col("merge_action")).otherwise("unchanged")
    return products.select(
        "product_key",
        "product_id",
        *_ATTRIBUTE_COLUMNS,
        merge_action.alias("merge_action"),
    )
