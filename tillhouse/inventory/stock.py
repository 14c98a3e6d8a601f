"""Stock movements and balances."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, to_date, when, zeroifnull

from tillhouse.functions.dates import days_between, timestamp_ntz_lit

# Statuses of purchases that have not been cancelled.
LIVE_PURCHASE_STATUSES = ("ORDERED", "IN_TRANSIT", "DELIVERED")


def filter_received_purchases(purchases: DataFrame) -> DataFrame:
    """Return delivered purchases with a positive quantity, a product ID and a delivery date."""
    delivered = purchases.filter(
        (col("purchase_status") == "DELIVERED") & (col("quantity") > 0)
    )
    return delivered.filter(
        col("product_id").isNotNull() & col("actual_delivery").isNotNull()
    )


def stock_movements(sales: DataFrame, purchases: DataFrame) -> DataFrame:
    """Build one row per receipt, sale and return, with its product, store and timestamp.

    A return is a sales line with a negative quantity. Lines move stock regardless of order status.
    """
    quantity = col("quantity").cast("long")
    zero = lit(0)
    receipts = filter_received_purchases(purchases).select(
        "product_id", "store_id", "actual_delivery", quantity, zero, zero
    )
    lines = sales.filter(col("product_id").isNotNull() & col("sale_date").isNotNull())
    sales_and_returns = lines.filter(col("quantity") != 0).select(
        "product_id",
        "store_id",
        "sale_date",
        zero,
        greatest(quantity, zero),
        greatest(-quantity, zero),
    )
    return receipts.union(sales_and_returns).toDF(
        "product_id", "store_id", "moved_at", "received", "sold", "returned"
    )


def store_holdings(
    opening_stock: DataFrame, transfers: DataFrame, as_of: datetime, open_days: int
) -> DataFrame:
    """Sum opening stock and net transfers (`held`) and in-transit units per store and product.

    Stock leaves the source store when sent and reaches the destination when received. Transfers are
    deduplicated, and those in transit (`under_way`) for more than `open_days` are treated as lost.
    """
    quantity = col("quantity").cast("long")
    as_of_ts = timestamp_ntz_lit(as_of)
    zero = lit(0)
    sent_transfers = transfers.distinct().filter(
        (quantity > 0) & (col("sent_at") <= as_of_ts)
    )
    is_received = (col("received_at") <= as_of_ts).eqNullSafe(True)
    is_in_transit = ~is_received & (days_between("sent_at", as_of_ts) <= open_days)
    inbound_cols = when(is_received, quantity).otherwise(0), when(
        is_in_transit, quantity
    ).otherwise(0)
    return (
        opening_stock.select("store_id", "product_id", zeroifnull(quantity), zero)
        .union(sent_transfers.select("from_store_id", "product_id", -quantity, zero))
        .union(sent_transfers.select("to_store_id", "product_id", *inbound_cols))
        .toDF("store_id", "product_id", "held", "under_way")
        .groupBy("store_id", "product_id")
        .agg(F.sum("held").alias("held"), F.sum("under_way").alias("under_way"))
    )


def stock_balance(sales: DataFrame, purchases: DataFrame) -> DataFrame:
    """Compute each product's daily movements and closing balance, from an opening balance of 0."""
    daily_movements = (
        stock_movements(sales, purchases)
        .groupBy("product_id", to_date("moved_at").alias("full_date"))
        .agg(*(F.sum(name).alias(name) for name in ("received", "sold", "returned")))
    )
    # With at most one row per product per day, high-volume products cannot skew the window.
    net_change = col("received") - col("sold") + col("returned")
    balance = F.sum(net_change).over(
        Window.partitionBy("product_id").orderBy("full_date")
    )
    return daily_movements.withColumn("balance", balance)
