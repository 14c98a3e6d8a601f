"""Ready-to-start streaming writers for orders and order change events."""

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    isnull,
    lit,
    max_by,
    struct,
    to_date,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.functions.dates import in_calendar, timestamp_ntz_lit
from tillhouse.functions.money import MONEY, total
from tillhouse.incremental.orders import CHANGE_ORDER
from tillhouse.marts.summaries import value_tier
from tillhouse.operators.joins import filter_by_keys
from tillhouse.operators.ordering import FirstAfter, with_window_columns
from tillhouse.operators.parallel import run_concurrently
from tillhouse.quality.checks import PASS_RATE_TYPE, with_check_status
from tillhouse.quality.cleanse import (
    booked_orders,
    first_failed_requirement,
    order_requirements,
)
from tillhouse.quality.log import build_order_row_checks
from tillhouse.sources.schemas import RAW_ORDERS
from tillhouse.sources.tables import DAY, LONG, TEXT, TIMESTAMP, Table
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.sinks import (
    deduplicating_sink,
    aggregate_with_stored,
    warehouse_sink,
)

CLEAN_ORDERS = Table("live.clean_orders", RAW_ORDERS.columns)
REJECTED_ORDERS = Table(
    "quarantine.live_orders", dict(**RAW_ORDERS.columns, reason=TEXT)
)
SOURCE_GRADES = Table(
    "live.source_grades",
    dict(
        ingest_day=DAY,
        source_system=TEXT,
        check_name=TEXT,
        total_records=LONG,
        failed_records=LONG,
        pass_rate=PASS_RATE_TYPE,
        status=TEXT,
    ),
    merge_key=("ingest_day", "source_system", "check_name"),
)

CUSTOMER_VALUE = Table(
    "live.customer_value",
    dict(
        customer_id=TEXT,
        total_orders=LONG,
        total_spend=MONEY,
        first_purchase_date=DAY,
        last_purchase_date=DAY,
        ltv_tier=TEXT,
    ),
    merge_key=("customer_id",),
)

# Deleted orders are kept as tombstones, so a late-arriving older change cannot recreate them.
ORDER_STATE = Table(
    "live.order_state",
    dict(
        order_id=TEXT,
        change_id=LONG,
        changed_at=TIMESTAMP,
        change_type=TEXT,
        customer_id=TEXT,
        order_status=TEXT,
        total_amount=MONEY,
        store_id=TEXT,
        change_count=LONG,
    ),
    merge_key=("order_id",),
)

# One row per change. It counts as stalled after `stalled_from` unless another change comes first.
ORDER_WAITS = Table(
    "live.order_waits",
    dict(
        change_id=LONG,
        order_id=TEXT,
        order_status=TEXT,
        changed_at=TIMESTAMP,
        next_changed_at=TIMESTAMP,
        stalled_from=TIMESTAMP,
    ),
    merge_key=("change_id",),
)

UNDELIVERED_STATUSES = ("PENDING", "PROCESSING", "SHIPPED")


def monitor_order_quality(
    warehouse: Warehouse, orders: DataFrame, as_of: datetime
) -> DataStreamWriter:
    """Route orders to the clean or quarantine table, and update daily check results per source."""
    check_results = array(
        *(
            struct(
                lit(check.name).alias("check_name"),
                count("*").alias("total_records"),
                check.rule.failures.alias("failed_records"),
            )
            for check in build_order_row_checks(as_of)
        )
    )

    def update_source_grades(batch: DataFrame, load_id: str) -> None:
        counts = (
            batch.groupBy(to_date("ingested_at").alias("ingest_day"), "source_system")
            .agg(check_results.alias("outcomes"))
            .select("ingest_day", "source_system", inline("outcomes"))
        )
        sums = {name: F.sum(name) for name in ("total_records", "failed_records")}
        totals = aggregate_with_stored(
            warehouse, SOURCE_GRADES, load_id, counts, **sums
        )
        warehouse.upsert(SOURCE_GRADES, with_check_status(totals), load_id)

    def write_batch(batch: DataFrame, load_id: str) -> None:
        is_valid = isnull("reason")
        writes = [
            partial(warehouse.append, CLEAN_ORDERS, batch.filter(is_valid), load_id),
            partial(
                warehouse.append, REJECTED_ORDERS, batch.filter(~is_valid), load_id
            ),
            partial(update_source_grades, batch, load_id),
        ]
        run_concurrently(warehouse.spark, writes)

    checked_orders = orders.withColumn(
        "reason", first_failed_requirement(order_requirements(as_of))
    )
    return warehouse_sink(warehouse, checked_orders, "order_quality", write_batch)


def follow_customer_value(
    warehouse: Warehouse, orders: DataFrame, as_of: datetime
) -> DataStreamWriter:
    """Maintain order count, spend and tier per customer. Each batch upserts only its customers."""
    customers = (
        booked_orders(orders, as_of)
        .filter(in_calendar("order_date", as_of))
        .groupBy("customer_id")
        .agg(
            count("*").alias("total_orders"),
            total("total_amount").alias("total_spend"),
            to_date(F.min("order_date")).alias("first_purchase_date"),
            to_date(F.max("order_date")).alias("last_purchase_date"),
        )
        .withColumn("ltv_tier", value_tier(col("total_spend")))
    )
    write_batch = partial(warehouse.upsert, CUSTOMER_VALUE)
    return warehouse_sink(warehouse, customers, "customer_value", write_batch)


def follow_order_state(warehouse: Warehouse, changes: DataFrame) -> DataStreamWriter:
    """Maintain the latest change and the count of distinct changes for each order."""
    state_columns = ORDER_STATE.columns_except("order_id", "change_count")
    aggregations = {name: max_by(name, struct(*CHANGE_ORDER)) for name in state_columns}
    aggregations["change_count"] = F.sum("change_count")

    def write_batch(batch: DataFrame, load_id: str) -> None:
        with_count = batch.withColumn("change_count", lit(1))
        states = aggregate_with_stored(
            warehouse, ORDER_STATE, load_id, with_count, **aggregations
        )
        warehouse.upsert(ORDER_STATE, states, load_id)

    projected = changes.select("order_id", *state_columns)
    return deduplicating_sink(
        warehouse, projected, col("change_id"), "order_state", write_batch
    )


def get_current_orders(warehouse: Warehouse) -> DataFrame:
    """Return the stored orders whose latest change is not a delete."""
    return (
        warehouse.read(ORDER_STATE)
        .filter(col("change_type") != "DELETE")
        .drop("change_type")
    )


def watch_for_stalls(
    warehouse: Warehouse, changes: DataFrame, patience: timedelta = timedelta(hours=72)
) -> DataStreamWriter:
    """Flag changes that leave an order undelivered with no further change within `patience`.

    A late change can fall between two stored ones, so every order in a batch is re-evaluated.
    """
    is_undelivered = (col("change_type") != "DELETE") & col("order_status").isin(
        *UNDELIVERED_STATUSES
    )
    with_deadline = changes.withColumn(
        "stalled_from", when(is_undelivered, col("changed_at") + patience)
    )

    def write_batch(batch: DataFrame, load_id: str) -> None:
        stored = filter_by_keys(
            warehouse.read_before(ORDER_WAITS, load_id), batch, "order_id"
        )
        incoming = batch.withColumn("is_new", lit(True))
        history = stored.unionByName(incoming, allowMissingColumns=True)
        with_next_change = with_window_columns(
            history, ["order_id"], CHANGE_ORDER, following=FirstAfter(col("changed_at"))
        )
        # The gap to the next change can only shrink, so a cleared flag never needs to be restored.
        next_changed_at = col("following")
        stalled_from = col("stalled_from")
        new_stalled_from = when(
            next_changed_at.isNull() | (next_changed_at > stalled_from), stalled_from
        )
        changed = with_next_change.filter(
            col("is_new") | ~next_changed_at.eqNullSafe(col("next_changed_at"))
        )
        updates = changed.withColumns(
            {"next_changed_at": next_changed_at, "stalled_from": new_stalled_from}
        )
        warehouse.upsert(ORDER_WAITS, updates, load_id)

    projected = with_deadline.select(*ORDER_WAITS.columns_except("next_changed_at"))
    return deduplicating_sink(
        warehouse, projected, col("change_id"), "order_waits", write_batch
    )


def get_stalled_orders(warehouse: Warehouse, as_of: datetime) -> DataFrame:
    """Return changes whose next change missed the deadline or is still overdue at `as_of`."""
    is_stalled = col("stalled_from") < coalesce(
        "next_changed_at", timestamp_ntz_lit(as_of)
    )
    return warehouse.read(ORDER_WAITS).filter(is_stalled).drop("stalled_from")
