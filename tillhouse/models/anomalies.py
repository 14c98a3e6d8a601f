"""Anomaly detection for orders that pass validation but may need manual review."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    greatest,
    lit,
    log1p,
    nullifzero,
    sqrt,
    struct,
    var_pop,
    zeroifnull,
)

from tillhouse.functions.money import MONEY
from tillhouse.ingest.raw import with_net_amount
from tillhouse.operators.joins import skew_safe_join
from tillhouse.operators.lineage import materialize, scratch_table
from tillhouse.quality.cleanse import booked_orders

# Orders with at least this absolute z-score are flagged for manual review.
REVIEW_SCORE_THRESHOLD = 4.0

# Weight, in orders, of the prior that shrinks customer and store statistics toward the global ones.
_PRIOR_ORDERS = 5

# Floor on the standard deviation, so very consistent customers are not flagged for tiny changes.
_MIN_STDDEV = 0.25

# Signal name -> (feature, grouping column). Each signal compares an order with its peer group.
_SIGNALS = {
    "total_for_customer": ("value", "customer_id"),
    "total_for_store": ("value", "store_id"),
    "total_for_lines": ("markup", "store_id"),
    "units_for_store": ("bulk", "store_id"),
}
_DETAIL_COLUMNS = ("order_id", "customer_id", "store_id", "order_date", "total_amount")


def order_anomaly_scores(
    orders: DataFrame, sales: DataFrame, as_of: datetime
) -> DataFrame:
    """Score each booked order that has a unique id and report its strongest anomaly signal.

    The four signals are z-scores on a log scale: the total against the customer's other orders, the
    total against the store's other orders, the total against the order's own lines, and the units
    against the store's other orders. The anomaly score is the largest absolute z-score.
    """
    order_features = materialize(_build_order_features(orders, sales, as_of))
    stat_exprs = [
        struct(avg(x), var_pop(x)).alias(x) for x in ("value", "markup", "bulk")
    ]
    global_stats = order_features.agg(*stat_exprs).first()

    scored = order_features
    for group_key in ("customer_id", "store_id"):
        signal_features = {
            signal: feature
            for signal, (feature, key) in _SIGNALS.items()
            if key == group_key
        }
        moments = [
            _aggregate_moments(feature).alias(signal)
            for signal, feature in signal_features.items()
        ]
        z_scores = {
            signal: _leave_one_out_z_score(feature, col(signal), *global_stats[feature])
            for signal, feature in signal_features.items()
        }
        group_moments = scratch_table(order_features.groupBy(group_key).agg(*moments))
        scored = skew_safe_join(scored, group_moments, group_key).withColumns(z_scores)

    top_signal = greatest(
        *(
            struct(F.abs(name).alias("score"), lit(name).alias("reason"))
            for name in _SIGNALS
        )
    )
    return scored.select(
        *_DETAIL_COLUMNS,
        "line_count",
        "lines_amount",
        *_SIGNALS,
        top_signal["score"].alias("anomaly_score"),
        top_signal["reason"].alias("main_reason"),
        (top_signal["score"] >= REVIEW_SCORE_THRESHOLD).alias("needs_check"),
    )


def _build_order_features(
    orders: DataFrame, sales: DataFrame, as_of: datetime
) -> DataFrame:
    """Return the orders to score, with log-scaled total, markup and unit count features."""
    # Sources use 0.00 for amounts they have not computed, so treat it as missing, not anomalous.
    amount = coalesce(nullifzero("net_amount"), "derived")
    line_totals = (
        with_net_amount(sales, "derived")
        .groupBy("order_id")
        .agg(
            count("*").alias("line_count"),
            F.sum(amount).cast(MONEY).alias("lines_amount"),
            log1p(F.sum(F.abs(col("quantity").cast("long")))).alias("bulk"),
        )
    )
    duplicate_ids = orders.groupBy("order_id").count().filter(col("count") > 1)
    return (
        skew_safe_join(
            booked_orders(orders, as_of), duplicate_ids, "order_id", how="left_anti"
        )
        .select(*_DETAIL_COLUMNS)
        .join(line_totals, "order_id", "left")
        .fillna({"line_count": 0})
        .withColumn("value", log1p("total_amount"))
        .withColumn("markup", col("value") - log1p(F.abs("lines_amount")))
    )


def _aggregate_moments(feature: str) -> Column:
    x = col(feature)
    return struct(
        count(x).alias("n"), F.sum(x).alias("sum"), F.sum(x * x).alias("squares")
    )


def _leave_one_out_z_score(
    feature: str, moments: Column, mean: float | None, variance: float | None
) -> Column:
    """Return an order's z-score against its peer group, excluding the order itself."""
    x = col(feature)
    mean = mean or 0.0
    variance = variance or 0.0
    weight = moments["n"] - 1 + _PRIOR_ORDERS
    peer_mean = (moments["sum"] - x + _PRIOR_ORDERS * mean) / weight
    second_moment = (
        moments["squares"] - x * x + _PRIOR_ORDERS * (variance + mean * mean)
    ) / weight
    stddev = sqrt(greatest(second_moment - peer_mean * peer_mean, lit(_MIN_STDDEV**2)))
    return zeroifnull(F.round((x - peer_mean) / stddev, 6))
