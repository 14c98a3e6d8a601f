"""Raw rows rejected from the fact tables, each tagged with its first failing column."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tillhouse.operators.joins import with_membership_flag
from tillhouse.quality import cleanse
from tillhouse.sources.schemas import RAW_ORDERS, RAW_PURCHASES, RAW_SALES, RAW_TABLES
from tillhouse.sources.tables import TEXT, Table, TableSource

# Maps each raw table to the quarantine table for its rejected rows.
QUARANTINE_TABLES = {
    raw: Table(raw.name.replace("raw.", "quarantine."), {**raw.columns, "reason": TEXT})
    for raw in RAW_TABLES
}


def get_rejected_orders(orders: DataFrame, as_of: datetime) -> DataFrame:
    """Return orders that fail cleansing or have a null `store_id`."""
    key_requirements = {"store_id": col("store_id").isNotNull()}
    return _get_invalid_rows(
        orders, cleanse.order_requirements(as_of) | key_requirements
    )


def get_rejected_sales(
    sales: DataFrame, orders: DataFrame, as_of: datetime
) -> DataFrame:
    """Return sales lines that fail cleansing or lack a booked order, product ID or store ID."""
    flagged = with_membership_flag(
        sales, cleanse.booked_orders(orders, as_of), "order_id", "_booked"
    )
    key_requirements = {
        "order_id": col("_booked"),
        "product_id": col("product_id").isNotNull(),
        "store_id": col("store_id").isNotNull(),
    }
    return _get_invalid_rows(
        flagged, cleanse.sale_requirements() | key_requirements
    ).drop("_booked")


def get_rejected_purchases(
    purchases: DataFrame, orders: DataFrame, sales: DataFrame
) -> DataFrame:
    """Return purchases that fail cleansing or reference a never-sold product or unknown store."""
    stores = orders.select("store_id").union(sales.select("store_id"))
    flagged = with_membership_flag(
        purchases, sales.filter(col("quantity") > 0), "product_id", "_sold"
    )
    flagged = with_membership_flag(flagged, stores, "store_id", "_trades")
    key_requirements = {"product_id": col("_sold"), "store_id": col("_trades")}
    return _get_invalid_rows(
        flagged, cleanse.purchase_requirements() | key_requirements
    ).drop("_sold", "_trades")


def get_rejected_rows(source: TableSource, as_of: datetime) -> dict[Table, DataFrame]:
    """Return the rejected rows for each raw table."""
    orders, sales, purchases = (source.read(table) for table in RAW_TABLES)
    return {
        RAW_ORDERS: get_rejected_orders(orders, as_of),
        RAW_SALES: get_rejected_sales(sales, orders, as_of),
        RAW_PURCHASES: get_rejected_purchases(purchases, orders, sales),
    }


def _get_invalid_rows(df: DataFrame, requirements: dict[str, Column]) -> DataFrame:
    with_reason = df.withColumn(
        "reason", cleanse.first_failed_requirement(requirements)
    )
    return with_reason.filter(col("reason").isNotNull())
