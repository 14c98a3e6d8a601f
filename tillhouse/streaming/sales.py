"""Ready-to-start streaming writers for order lines and till messages."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, lit, sha2, to_date, to_json, unhex
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.functions.dates import hour_start, in_calendar
from tillhouse.functions.money import MONEY
from tillhouse.ingest.till_messages import QUARANTINED_MESSAGES, parse_messages
from tillhouse.ingest.verdicts import ACCEPTED
from tillhouse.operators.joins import skew_safe_join
from tillhouse.operators.lineage import materialize
from tillhouse.operators.parallel import run_concurrently
from tillhouse.quality.cleanse import (
    filter_fact_eligible_sales,
    booked_orders,
    clean_sales,
)
from tillhouse.sources.schemas import RAW_SALES
from tillhouse.sources.tables import DAY, INT, LONG, TEXT, TIMESTAMP, Table
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.sinks import add_to_totals, deduplicating_sink, warehouse_sink

_TOTAL_COLUMNS = dict(line_count=LONG, total_quantity=LONG, net_revenue=MONEY)

DISTINCT_SALES = Table("live.sales", RAW_SALES.columns_except("ingested_at"))
REJECTED_MESSAGES = Table("quarantine.live_sales_feed", QUARANTINED_MESSAGES.columns)
HOURLY_STORE_REVENUE = Table(
    "live.hourly_store_revenue",
    dict(store_id=TEXT, sale_hour=TIMESTAMP, **_TOTAL_COLUMNS),
    merge_key=("store_id", "sale_hour"),
)
DAILY_CHANNEL_SALES = Table(
    "live.daily_channel_sales",
    dict(full_date=DAY, channel=TEXT, **_TOTAL_COLUMNS),
    merge_key=("full_date", "channel"),
)

# Order-to-channel lookup for daily sales, sorted by order id so a range scan reads few files.
ORDER_CHANNELS = Table(
    "live.delivered_order_channels",
    dict(order_id=TEXT, channel=TEXT, copies=LONG, delivery_no=INT),
)
# Each batch's line totals, retained to join with late-arriving orders. `deliveries` is the number
# of order deliveries that were visible to the batch.
ORDER_DAYS = Table(
    "live.order_days",
    dict(order_id=TEXT, full_date=DAY, **_TOTAL_COLUMNS, deliveries=INT),
)
_ORDERS_LOAD_PREFIX = "orders-"


def land_distinct_sales(warehouse: Warehouse, sales: DataFrame) -> DataStreamWriter:
    """Append deduplicated lines, however late the duplicates arrive. Amended lines are all kept."""
    string_values = array(
        *(col(name).cast("string") for name in DISTINCT_SALES.columns)
    )
    row_hash = unhex(sha2(to_json(string_values), 256))
    write_batch = partial(warehouse.append, DISTINCT_SALES)
    return deduplicating_sink(
        warehouse, sales.drop("ingested_at"), row_hash, "sales", write_batch
    )


def follow_store_revenue(warehouse: Warehouse, messages: DataFrame) -> DataStreamWriter:
    """Maintain hourly revenue per store from till messages, and quarantine malformed messages."""

    def write_batch(batch: DataFrame, load_id: str) -> None:
        parsed = materialize(parse_messages(batch))
        rejected = parsed.filter(col("verdict") != ACCEPTED)
        amounts = (
            clean_sales(parsed)
            .dropna(subset=["store_id", "sale_date"])
            .select(
                "store_id", hour_start("sale_date"), lit(1), "quantity", "net_amount"
            )
            .toDF(*HOURLY_STORE_REVENUE.columns)
        )
        writes = [
            partial(warehouse.append, REJECTED_MESSAGES, rejected, load_id),
            partial(add_to_totals, warehouse, HOURLY_STORE_REVENUE, load_id, amounts),
        ]
        run_concurrently(warehouse.spark, writes)

    return deduplicating_sink(
        warehouse, messages, col("message_id"), "store_revenue", write_batch
    )


def follow_daily_sales(
    warehouse: Warehouse,
    sales: DataFrame,
    orders: DataFrame,
    as_of: datetime,
    delivery_id: str | None = None,
) -> DataStreamWriter:
    """Maintain units and revenue per calendar day and channel, joining lines to static `orders`.

    The orders are read once, when this function is called. Each batch looks up only its own range
    of order ids. With a `delivery_id`, the orders are appended idempotently to the existing ones
    and also matched to earlier lines. Without one, they replace the existing orders and apply only
    to future lines.
    """
    counts = booked_orders(orders, as_of).groupBy("order_id", "channel").count()
    next_delivery_no = lit(len(warehouse.load_ids(ORDER_CHANNELS)))
    lookup = counts.withColumnRenamed("count", "copies").withColumn(
        "delivery_no", next_delivery_no
    )
    if delivery_id is None:
        warehouse.replace(ORDER_CHANNELS, lookup.orderBy("order_id"))
    else:
        warehouse.append(
            ORDER_CHANNELS,
            lookup.orderBy("order_id"),
            _ORDERS_LOAD_PREFIX + delivery_id,
        )
    channels = warehouse.read(ORDER_CHANNELS)
    order_load_ids = warehouse.load_ids(ORDER_CHANNELS)

    def update_daily_totals(
        order_channels: DataFrame, order_days: DataFrame, load_id: str
    ) -> None:
        scaled_totals = {name: col(name) * col("copies") for name in _TOTAL_COLUMNS}
        amounts = skew_safe_join(order_channels, order_days, "order_id").withColumns(
            scaled_totals
        )
        add_to_totals(warehouse, DAILY_CHANNEL_SALES, load_id, amounts)

    if warehouse.load_ids(ORDER_DAYS):
        applied_load_ids = set(warehouse.load_ids(DAILY_CHANNEL_SALES))
        for delivery_no, late_load_id in enumerate(order_load_ids[1:], start=1):
            if (
                late_load_id.startswith(_ORDERS_LOAD_PREFIX)
                and late_load_id not in applied_load_ids
            ):
                earlier_lines = warehouse.read(ORDER_DAYS).filter(
                    col("deliveries") <= delivery_no
                )
                update_daily_totals(
                    warehouse.read_load(ORDER_CHANNELS, late_load_id),
                    earlier_lines,
                    late_load_id,
                )

    def write_batch(batch: DataFrame, load_id: str) -> None:
        order_days = (
            filter_fact_eligible_sales(batch)
            .filter(in_calendar("sale_date", as_of))
            .groupBy("order_id", to_date("sale_date").alias("full_date"))
            .agg(
                count("*").alias("line_count"),
                F.sum("quantity").alias("total_quantity"),
                F.sum("net_amount").alias("net_revenue"),
            )
            .withColumn("deliveries", lit(len(order_load_ids)))
        )
        warehouse.append(ORDER_DAYS, order_days, load_id)
        # A retried batch uses only the order deliveries visible on its first attempt, because
        # later deliveries have already added their matches with its lines to the totals.
        order_days = warehouse.read_load(ORDER_DAYS, load_id)
        bounds = order_days.agg(
            F.min("order_id"), F.max("order_id"), F.max("deliveries")
        )
        min_order_id, max_order_id, num_deliveries = bounds.first()
        in_range = channels.filter(col("order_id").between(min_order_id, max_order_id))
        update_daily_totals(
            in_range.filter(col("delivery_no") < num_deliveries), order_days, load_id
        )

    required_columns = [
        "order_id",
        "product_id",
        "store_id",
        "quantity",
        "net_amount",
        "sale_date",
    ]
    return warehouse_sink(
        warehouse, sales.select(*required_columns), "daily_sales", write_batch
    )
