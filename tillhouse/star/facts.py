"""Build the three fact tables from cleaned raw rows, replacing business keys with surrogate keys.

Rows with no matching dimension row are dropped. Duplicate rows are kept. Each fact's surrogate key
is assigned in arbitrary order to avoid sorting the largest tables. Rows are materialized through
`staging` while they are counted for key assignment.

Every dimension grows with the data, so it is broadcast only if it is small enough. Larger ones
rely on Spark's skew join handling, for which they should be persisted tables.

The orders and sales facts both end with a sort-merge join on the order id. This clusters lines with
adjacent order keys, which makes them cheap to store and to count by order.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from tillhouse.functions.dates import date_key, days_between
from tillhouse.operators.joins import broadcast_if_small, many_to_many_join
from tillhouse.operators.lineage import Store, scratch_table
from tillhouse.operators.ordering import with_surrogate_key
from tillhouse.quality.cleanse import clean_orders, clean_purchases, clean_sales
from tillhouse.sources.tables import Table
from tillhouse.star.tables import FACT_ORDERS, FACT_PURCHASES, FACT_SALES


def fact_orders(
    orders: DataFrame,
    sales: DataFrame,
    customers: DataFrame,
    stores: DataFrame,
    as_of: datetime,
    staging: Store = scratch_table,
) -> DataFrame:
    """Return one row per clean order. `item_count` counts raw lines, including rejected ones."""
    line_counts = staging(sales.groupBy("order_id").agg(count("*").alias("item_count")))
    keyed_orders = (
        _add_date_key(clean_orders(orders, as_of), "order_date")
        .join(stores.select("store_id", "store_key"), "store_id")
        .join(
            broadcast_if_small(customers.select("customer_id", "customer_key")),
            "customer_id",
        )
    )
    facts = keyed_orders.join(line_counts.hint("merge"), "order_id", "left").fillna(
        {"item_count": 0}
    )
    return _add_surrogate_key(facts, FACT_ORDERS, staging)


def fact_sales(
    sales: DataFrame,
    order_facts: DataFrame,
    products: DataFrame,
    stores: DataFrame,
    staging: Store = scratch_table,
) -> DataFrame:
    """Return one row per clean line and matching order fact row, using the line's own store."""
    keyed_sales = (
        _add_date_key(clean_sales(sales), "sale_date")
        .join(stores.select("store_id", "store_key"), "store_id")
        .join(
            broadcast_if_small(products.select("product_id", "product_key")),
            "product_id",
        )
    )
    order_keys = order_facts.select("order_id", "order_key").hint("merge")
    facts = many_to_many_join(keyed_sales, order_keys, "order_id")
    return _add_surrogate_key(facts, FACT_SALES, staging)


def fact_purchases(
    purchases: DataFrame,
    suppliers: DataFrame,
    products: DataFrame,
    stores: DataFrame,
    staging: Store = scratch_table,
) -> DataFrame:
    """Return one row per clean purchase with a known product and store, adding `delivery_days`."""
    keyed_purchases = (
        _add_date_key(clean_purchases(purchases), "purchase_date")
        .join(stores.select("store_id", "store_key"), "store_id")
        .join(suppliers.select("supplier_id", "supplier_key"), "supplier_id")
        .join(
            broadcast_if_small(products.select("product_id", "product_key")),
            "product_id",
        )
        .withColumn("delivery_days", days_between("purchase_date", "actual_delivery"))
    )
    return _add_surrogate_key(keyed_purchases, FACT_PURCHASES, staging)


def _add_date_key(rows: DataFrame, timestamp_col: str) -> DataFrame:
    """Add the date key. Deriving it before the joins avoids shuffling the full timestamp."""
    return rows.withColumn(f"{timestamp_col}_key", date_key(timestamp_col))


def _add_surrogate_key(rows: DataFrame, fact: Table, staging: Store) -> DataFrame:
    """Select the fact table's columns except `loaded_at`, and add its surrogate key."""
    projected = rows.select(*fact.columns_except(fact.id_column, "loaded_at"))
    return with_surrogate_key(projected, fact.id_column, store=staging)
