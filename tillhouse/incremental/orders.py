"""Maintain one current row per order from the order system's change data capture (CDC) log."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, struct

from tillhouse.operators.joins import filter_by_keys
from tillhouse.operators.versions import get_latest_per_key
from tillhouse.sources.schemas import RAW_ORDERS
from tillhouse.sources.tables import BOOLEAN, LONG, TIMESTAMP, Table
from tillhouse.sources.warehouse import Warehouse

# Deleted orders are kept as tombstones so that an older, late-arriving change cannot restore them.
CURRENT_ORDERS = Table(
    "silver.current_orders",
    dict(**RAW_ORDERS.columns, change_id=LONG, changed_at=TIMESTAMP, deleted=BOOLEAN),
    merge_key=("order_id",),
)

# Sequence columns for changes to the same order; the highest value takes precedence.
CHANGE_ORDER = ("changed_at", "change_id")


def deduplicate_orders(orders: DataFrame) -> DataFrame:
    """Return the most recently ingested row for each order id, whether or not it is valid."""
    return get_latest_per_key(orders, ["order_id"], ["ingested_at"])


def load_initial_orders(warehouse: Warehouse, orders: DataFrame, load_id: str) -> None:
    """Upsert the initial snapshot without overwriting applied changes or rows ingested later."""
    existing = filter_by_keys(
        warehouse.read_before(CURRENT_ORDERS, load_id), orders, "order_id"
    )
    versions = existing.unionByName(orders, allowMissingColumns=True).fillna(
        {"deleted": False}
    )
    latest_orders = get_latest_per_key(
        versions, ["order_id"], [*CHANGE_ORDER, "ingested_at"]
    )
    warehouse.upsert(CURRENT_ORDERS, latest_orders, load_id)


def merge_order_changes(warehouse: Warehouse, changes: DataFrame, load_id: str) -> None:
    """Apply each order's latest change in a batch if it is newer than any already applied."""
    changed_keys = changes.select("order_id").distinct()
    applied_changes = (
        warehouse.read_before(CURRENT_ORDERS, load_id)
        .filter(col("change_id").isNotNull())
        .join(changed_keys, "order_id", "left_semi")
        .select("order_id", struct(*CHANGE_ORDER).alias("applied"))
    )
    changes_to_apply = (
        get_latest_per_key(changes, ["order_id"], CHANGE_ORDER)
        .join(applied_changes, "order_id", "left")
        .filter(isnull("applied") | (struct(*CHANGE_ORDER) > col("applied")))
        .withColumn("deleted", col("change_type") == "DELETE")
    )
    warehouse.upsert(CURRENT_ORDERS, changes_to_apply, load_id)


def current_orders(warehouse: Warehouse) -> DataFrame:
    """Return the non-deleted orders, each with the id of its last applied change, if any."""
    active_orders = warehouse.read(CURRENT_ORDERS).filter(~col("deleted"))
    return active_orders.drop("ingested_at", "changed_at", "deleted")
