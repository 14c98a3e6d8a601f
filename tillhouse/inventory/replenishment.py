"""Store replenishment planning under a periodic-review, order-up-to policy."""

from dataclasses import dataclass
from datetime import datetime
from statistics import NormalDist

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    date_add,
    greatest,
    lit,
    sqrt,
    struct,
    var_pop,
    when,
)

from tillhouse.functions.dates import days_between, timestamp_ntz_lit
from tillhouse.functions.money import total_cost
from tillhouse.inventory.stock import LIVE_PURCHASE_STATUSES, stock_movements
from tillhouse.operators.joins import skew_safe_join
from tillhouse.operators.versions import get_latest_per_key


@dataclass(frozen=True)
class ReplenishmentPolicy:
    """Parameters of the order-up-to policy.

    Attributes:
        cycle_days: review period, which an order must cover in addition to the lead time.
        service_level: target probability of no stockout before the next order arrives.
        demand_days: lookback window for measuring demand.
        open_days: maximum age at which an undelivered purchase still counts as on order.
        price_days: suppliers with a purchase in this lookback window are preferred.
        default_lead_days: fallback lead time when there is no delivery history.
    """

    cycle_days: int = 7
    service_level: float = 0.95
    demand_days: int = 91
    open_days: int = 90
    price_days: int = 365
    default_lead_days: float = 14.0


def replenishment_plan(
    sales: DataFrame,
    purchases: DataFrame,
    holdings: DataFrame,
    as_of: datetime,
    policy: ReplenishmentPolicy = ReplenishmentPolicy(),
) -> DataFrame:
    """Propose an order for each store and product whose inventory position is below target.

    The target is expected demand over the lead time and review period, plus safety stock for demand
    and lead time variability, rounded to the nearest unit. Stock on hand and on order is deducted.
    Products with no purchase history are listed without a supplier, for a buyer to source.

    `holdings` is the output of `store_holdings`. Negative on-hand balances are clamped to 0.
    """
    placed_purchases = purchases.filter(
        col("purchase_date") <= timestamp_ntz_lit(as_of)
    )
    join_keys = ["store_id", "product_id"]
    inventory = (
        _compute_stock_and_demand(sales, purchases, as_of, policy)
        .join(
            _compute_on_order_quantity(placed_purchases, as_of, policy),
            join_keys,
            "left",
        )
        .join(holdings, join_keys, "left")
        .fillna(0, ["on_order", "held", "under_way"])
        .withColumn("on_hand", greatest(col("traded") + col("held"), lit(0)))
        .withColumn("on_order", col("on_order") + col("under_way"))
    )
    suppliers = preferred_suppliers(placed_purchases, as_of, policy)
    with_suppliers = skew_safe_join(
        inventory, suppliers, "product_id", how="left"
    ).fillna({"lead_days": policy.default_lead_days, "lead_variance": 0.0})

    demand = col("daily_demand")
    coverage_days = col("lead_days") + policy.cycle_days
    demand_stddev = sqrt(
        coverage_days * col("demand_variance") + demand * demand * col("lead_variance")
    )
    target_stock = F.round(
        demand * coverage_days
        + NormalDist().inv_cdf(policy.service_level) * demand_stddev
    )
    shortfall = col("target_stock") - col("on_hand") - col("on_order")
    return (
        with_suppliers.withColumn("target_stock", target_stock.cast("long"))
        .filter(shortfall > 0)
        .select(
            "store_id",
            "product_id",
            "supplier_id",
            shortfall.alias("order_quantity"),
            "unit_cost",
            total_cost(shortfall, col("unit_cost")).alias("order_cost"),
            date_add(lit(as_of.date()), ceil("lead_days").cast("int")).alias(
                "arrives_on"
            ),
            "lead_days",
            "daily_demand",
            "on_hand",
            "on_order",
            "target_stock",
            (col("on_hand") / demand).alias("days_of_stock"),
        )
    )


def preferred_suppliers(
    purchases: DataFrame, as_of: datetime, policy: ReplenishmentPolicy
) -> DataFrame:
    """Pick each product's cheapest recent supplier by latest price, breaking ties on lead time."""
    active_purchases = purchases.filter(
        col("purchase_status").isin(*LIVE_PURCHASE_STATUSES)
    )
    priced_purchases = active_purchases.filter(col("unit_cost") > 0).dropna(
        subset=["product_id", "supplier_id"]
    )
    latest_prices = get_latest_per_key(
        priced_purchases.select(
            "product_id", "supplier_id", "purchase_date", "unit_cost"
        ),
        ["product_id", "supplier_id"],
        ["purchase_date"],
    )

    lead_days = days_between("purchase_date", "actual_delivery")
    lead_time_stats = (
        active_purchases.filter(
            (lead_days >= 0) & (col("actual_delivery") <= timestamp_ntz_lit(as_of))
        )
        .groupBy("supplier_id")
        .agg(
            avg(lead_days).alias("lead_days"), var_pop(lead_days).alias("lead_variance")
        )
    )
    candidates = skew_safe_join(
        latest_prices, lead_time_stats, "supplier_id", how="left"
    )
    candidates = candidates.fillna({"lead_days": policy.default_lead_days})

    is_stale = (
        days_between("purchase_date", timestamp_ntz_lit(as_of)) > policy.price_days
    )
    ranking_cols = ["unit_cost", "lead_days", "supplier_id", "lead_variance"]
    best = F.min(struct(is_stale.alias("lapsed"), *ranking_cols)).alias("best")
    return (
        candidates.groupBy("product_id")
        .agg(best)
        .select("product_id", "best.*")
        .drop("lapsed")
    )


def _compute_stock_and_demand(
    sales: DataFrame, purchases: DataFrame, as_of: datetime, policy: ReplenishmentPolicy
) -> DataFrame:
    """Compute net stock movement and daily demand for each store and product with recent sales."""
    daily_movements = (
        stock_movements(sales, purchases)
        .filter(
            col("store_id").isNotNull() & (col("moved_at") <= timestamp_ntz_lit(as_of))
        )
        .groupBy(
            "store_id",
            "product_id",
            days_between("moved_at", timestamp_ntz_lit(as_of)).alias("age"),
        )
        .agg(
            F.sum("sold").alias("sold"),
            F.sum(col("received") - col("sold") + col("returned")).alias("change"),
        )
    )
    # Days without sales may have no row, so divide by the window length rather than the row count.
    recent_sold = when(col("age") < policy.demand_days, col("sold").cast("double"))
    demand = F.sum(recent_sold) / policy.demand_days
    variance = F.sum(recent_sold * recent_sold) / policy.demand_days - demand * demand
    inventory = daily_movements.groupBy("store_id", "product_id").agg(
        F.sum("change").alias("traded"),
        demand.alias("daily_demand"),
        greatest(variance, lit(0.0)).alias("demand_variance"),
    )
    return inventory.filter(col("daily_demand") > 0)


def _compute_on_order_quantity(
    purchases: DataFrame, as_of: datetime, policy: ReplenishmentPolicy
) -> DataFrame:
    status = col("purchase_status")
    delivered_at = col("actual_delivery")
    is_open = status.isin("ORDERED", "IN_TRANSIT") | (
        (status == "DELIVERED") & (delivered_at > timestamp_ntz_lit(as_of))
    )
    is_recent = (
        days_between("purchase_date", timestamp_ntz_lit(as_of)) <= policy.open_days
    )
    return (
        purchases.filter(is_open & is_recent & (col("quantity") > 0))
        .groupBy("store_id", "product_id")
        .agg(F.sum("quantity").alias("on_order"))
    )
