"""Supplier delivery performance and open purchase metrics."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    greatest,
    inline,
    isnull,
    lead,
    least,
    lit,
    sequence,
    struct,
    to_date,
    trunc,
    when,
)

from tillhouse.functions.dates import calendar_bounds, days_between
from tillhouse.functions.money import MONEY, percentage
from tillhouse.inventory.stock import LIVE_PURCHASE_STATUSES
from tillhouse.operators.histograms import histogram_by, quantile


def compute_delivery_performance(purchases: DataFrame) -> DataFrame:
    """Compute the on-time delivery rate and exact delay quantiles per supplier and quarter.

    Deliveries are pre-aggregated by days of delay, so quantiles come from a small histogram even
    for the largest supplier.
    """
    delays = (
        purchases.filter(col("purchase_status") == "DELIVERED")
        .dropna(subset=["supplier_id", "expected_delivery", "actual_delivery"])
        .withColumn("due_quarter", trunc(to_date("expected_delivery"), "quarter"))
        .withColumn("delay", days_between("expected_delivery", "actual_delivery"))
    )
    delivery_count = F.sum("count")
    late_count = F.sum(when(col("delay") > 0, col("count")).otherwise(0))
    return histogram_by(delays, ["supplier_id", "due_quarter"], "delay").agg(
        delivery_count.alias("deliveries"),
        late_count.alias("late_deliveries"),
        percentage(delivery_count - late_count, delivery_count).alias("kept_pct"),
        quantile("delay", 50).alias("median_delay"),
        quantile("delay", 90).alias("p90_delay"),
        F.max("delay").alias("max_delay"),
    )


def open_purchases_by_day(purchases: DataFrame, as_of: datetime) -> DataFrame:
    """Build an end-of-day snapshot of open and overdue purchases per supplier and calendar day.

    To avoid exploding each purchase into one row per open day, it emits up to three events
    (opened, overdue, delivered). A running sum of each supplier's daily deltas gives the balances.
    """
    first_day, last_day = calendar_bounds(as_of)
    missing_delivery_date = (col("purchase_status") == "DELIVERED") & isnull(
        "actual_delivery"
    )
    open_date = col("opens")
    close_date = col("closes")
    overdue_date = col("overdue_from")
    open_intervals = (
        purchases.dropna(subset=["supplier_id", "purchase_date"])
        .filter(
            col("purchase_status").isin(*LIVE_PURCHASE_STATUSES)
            & ~missing_delivery_date
        )
        .filter(col("total_cost") >= 0)
        .select(
            "supplier_id",
            "total_cost",
            greatest(to_date("purchase_date"), lit(first_day)).alias("opens"),
            least(to_date("actual_delivery"), lit(last_day + timedelta(1))).alias(
                "closes"
            ),
            (to_date("expected_delivery") + 1).alias("overdue_from"),
        )
        .filter(open_date < close_date)
    )

    def make_event(day: Column, open_delta: int, overdue_delta: Column) -> Column:
        return struct(
            day.alias("day"),
            lit(open_delta).alias("opened"),
            overdue_delta.alias("overdue"),
        )

    overdue_flag = when(overdue_date < close_date, 1).otherwise(0)
    events = array(
        make_event(open_date, 1, lit(0)),
        make_event(
            least(greatest(overdue_date, open_date), close_date), 0, overdue_flag
        ),
        make_event(close_date, -1, -overdue_flag),
    )
    daily_deltas = (
        open_intervals.select("supplier_id", "total_cost", inline(events))
        .groupBy("supplier_id", "day")
        .agg(
            F.sum("opened").alias("open_purchases"),
            F.sum(col("opened") * col("total_cost")).alias("open_cost"),
            F.sum("overdue").alias("overdue_purchases"),
        )
    )

    supplier_window = Window.partitionBy("supplier_id").orderBy("day")
    measures = ["open_purchases", "open_cost", "overdue_purchases"]
    balances = daily_deltas.withColumns(
        {name: F.sum(name).over(supplier_window) for name in measures}
    )
    return (
        balances.withColumn("until", lead("day").over(supplier_window) - 1)
        .filter(col("open_purchases") > 0)
        .withColumn("open_cost", col("open_cost").cast(MONEY))
        .select(
            "supplier_id",
            explode(sequence("day", "until")).alias("full_date"),
            *measures
        )
    )
