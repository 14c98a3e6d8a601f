"""Incremental loading of the sales fact table and its daily aggregates."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit, to_date

from tillhouse.functions.dates import in_calendar, month_start
from tillhouse.functions.money import MONEY, total
from tillhouse.operators.joins import many_to_many_join, incremental_join
from tillhouse.operators.ordering import with_surrogate_key
from tillhouse.operators.parallel import run_concurrently
from tillhouse.operators.sieve import apply_bloom_filter
from tillhouse.quality.cleanse import filter_fact_eligible_sales, booked_orders
from tillhouse.sources.tables import DAY, BOOLEAN, INT, LONG, TEXT, Table
from tillhouse.sources.warehouse import Warehouse

_LINE_COLUMNS = dict(
    sale_id=TEXT,
    order_id=TEXT,
    product_id=TEXT,
    quantity=INT,
    net_amount=MONEY,
    sale_day=DAY,
)

ARRIVED_ORDERS = Table("silver.arrived_orders", dict(order_key=LONG, order_id=TEXT))

# Retain both matched and unmatched lines, since a later duplicate of an order joins to them again.
ARRIVED_LINES = Table("silver.arrived_lines", dict(**_LINE_COLUMNS, arrived_in=INT))

BOOKED_SALES = Table(
    "silver.booked_sales",
    dict(**_LINE_COLUMNS, order_key=LONG, load_no=INT, waited=BOOLEAN, sale_month=DAY),
    partition_by=("sale_month",),
)

DAILY_SALES = Table(
    "semantic.daily_sales",
    dict(
        full_date=DAY,
        total_orders=LONG,
        total_quantity=LONG,
        net_revenue=MONEY,
        last_load=INT,
    ),
    merge_key=("full_date",),
)


def load_sales(
    warehouse: Warehouse,
    orders: DataFrame,
    sales: DataFrame,
    load_id: str,
    as_of: datetime,
) -> None:
    """Append a fact row for each line-order match where either side arrived in this load.

    Historical rows are Bloom-filtered on this load's order IDs at scan time, so only the affected
    rows are shuffled, regardless of the size of the history.
    """
    load_no = _get_load_number(warehouse, load_id)
    existing_orders = warehouse.read_before(ARRIVED_ORDERS, load_id)
    existing_lines = warehouse.read_before(ARRIVED_LINES, load_id)

    def append_orders() -> None:
        order_ids = booked_orders(orders, as_of).select("order_id")
        keyed_orders = with_surrogate_key(
            order_ids, "order_key", start=existing_orders.count() + 1
        )
        warehouse.append(ARRIVED_ORDERS, keyed_orders, load_id)

    def append_lines() -> None:
        derived_cols = {"sale_day": to_date("sale_date"), "arrived_in": lit(load_no)}
        warehouse.append(
            ARRIVED_LINES,
            filter_fact_eligible_sales(sales).withColumns(derived_cols),
            load_id,
        )

    run_concurrently(warehouse.spark, [append_orders, append_lines])
    new_orders = warehouse.read_load(ARRIVED_ORDERS, load_id)
    new_lines = warehouse.read_load(ARRIVED_LINES, load_id)
    matched_lines = incremental_join(
        apply_bloom_filter(existing_lines, new_orders, "order_id"),
        new_lines,
        apply_bloom_filter(existing_orders, new_lines, "order_id"),
        new_orders,
        join=lambda lines, headers: many_to_many_join(lines, headers, "order_id"),
    )
    derived_cols = {
        "load_no": lit(load_no),
        "waited": col("arrived_in") != load_no,
        "sale_month": month_start("sale_day"),
    }
    rebalanced = matched_lines.withColumns(derived_cols).hint("rebalance", "sale_month")
    warehouse.append(
        BOOKED_SALES, rebalanced.sortWithinPartitions("sale_month", "sale_day"), load_id
    )


def recompute_affected_days(
    warehouse: Warehouse, load_id: str, as_of: datetime
) -> None:
    """Recompute and upsert daily totals for only the calendar days affected by a load.

    Distinct order counts are not additive, so each day is fully recomputed from the fact table.
    """
    new_sales = warehouse.read_load(BOOKED_SALES, load_id)
    # Collects at most one row per calendar day. Literal month and day filters push down to Parquet.
    affected_days = (
        new_sales.filter(in_calendar("sale_day", as_of)).select("sale_day").distinct()
    )
    days = [day for (day,) in affected_days.collect()]
    daily_totals = (
        warehouse.read_before(BOOKED_SALES, load_id)
        .unionByName(new_sales)
        .filter(col("sale_month").isin(sorted({day.replace(day=1) for day in days})))
        .filter(col("sale_day").isin(days))
        .groupBy(col("sale_day").alias("full_date"))
        .agg(
            count_distinct("order_key").alias("total_orders"),
            F.sum("quantity").alias("total_quantity"),
            total("net_amount").alias("net_revenue"),
            lit(_get_load_number(warehouse, load_id)).alias("last_load"),
        )
    )
    warehouse.upsert(DAILY_SALES, daily_totals, load_id)


def _get_load_number(warehouse: Warehouse, load_id: str) -> int:
    """Return the 1-based sequence number of a load. A new load gets the next number."""
    return [*warehouse.load_ids(ARRIVED_LINES), load_id].index(load_id) + 1
