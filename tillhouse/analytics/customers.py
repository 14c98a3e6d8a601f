"""Customer behavior analytics. Every `orders` argument is expected to contain booked orders.

Orders are aggregated per customer, or per customer and month, before window functions are applied.
This avoids skew from hot keys, such as a guest account with a third of all orders.
"""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    count_distinct,
    get,
    grouping_id,
    isnull,
    lit,
    month,
    when,
    year,
    zeroifnull,
)

from tillhouse.functions.dates import (
    days_between,
    in_calendar,
    timestamp_ntz_lit,
    month_start,
)
from tillhouse.functions.money import MONEY, percentage, total
from tillhouse.functions.sketches import distinct_estimate, distinct_sketch
from tillhouse.marts.summaries import value_tier
from tillhouse.operators.lineage import materialize
from tillhouse.operators.ordering import SumBefore, as_of_join, with_window_columns

NUM_RFM_BUCKETS = 5


def customer_activity(orders: DataFrame, as_of: datetime) -> DataFrame:
    """Compute days since the last order, order count and total spend for each customer."""
    return orders.groupBy("customer_id").agg(
        days_between(F.max("order_date"), timestamp_ntz_lit(as_of)).alias(
            "recency_days"
        ),
        count("*").alias("total_orders"),
        total("total_amount").alias("total_spend"),
    )


def rfm_scores(orders: DataFrame, as_of: datetime) -> DataFrame:
    """Score customers from 1 to 5 on recency, frequency and spend.

    Each score is based on the fraction of customers who rank strictly lower. Scores are monotonic
    in their metric, so the exact lower bound of each score is enough to score every customer.
    These few thresholds are derived from cumulative counts over the distinct metric values.
    """
    customers = materialize(customer_activity(orders, as_of))
    metrics = {
        "recency_score": -col("recency_days"),
        "frequency_score": col("total_orders"),
        "spend_score": col("total_spend"),
    }
    value_counts = (
        customers.select(
            *(metric.cast(MONEY).alias(name) for name, metric in metrics.items())
        )
        .unpivot([], list(metrics), "measure", "merit")
        .groupBy("measure", "merit")
        .count()
    )
    ranked = with_window_columns(
        value_counts, ["measure"], ["merit"], worse=SumBefore(col("count"))
    )
    score_expr = (
        call_function("div", col("worse") * NUM_RFM_BUCKETS, lit(customers.count())) + 1
    )
    thresholds = ranked.groupBy("measure", score_expr).agg(F.min("merit")).collect()

    scores = dict.fromkeys(metrics, lit(1))
    for measure, score, lower_bound in sorted(thresholds):
        scores[measure] = when(metrics[measure] >= lower_bound, score).otherwise(
            scores[measure]
        )
    return customers.withColumns(scores)


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Compute monthly retention and revenue for customer cohorts defined by first order month."""
    first_month = F.min("order_month").over(Window.partitionBy("customer_id"))
    year_diff = year("order_month") - year("cohort_month")
    months_since = year_diff * 12 + month("order_month") - month("cohort_month")
    cohorts = (
        _monthly_spend(orders)
        .withColumn("cohort_month", first_month)
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(count("*").alias("active_customers"), total("spend").alias("revenue"))
    )
    # Every customer is active in their first month, so the maximum active count is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return cohorts.select(
        "cohort_month",
        "months_since",
        cohort_size.alias("cohort_size"),
        "active_customers",
        "revenue",
    ).withColumn(
        "retention_pct", percentage(col("active_customers"), col("cohort_size"))
    )


def tier_migration(orders: DataFrame, as_of: datetime) -> DataFrame:
    """Count the customers who enter or move up a lifetime value tier in each calendar month."""
    customer_window = Window.partitionBy("customer_id").orderBy("order_month")
    prior_spend = F.sum("spend").over(
        customer_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    tier_cols = {
        "from_tier": when(isnull("before"), "New").otherwise(value_tier(col("before"))),
        "to_tier": value_tier(zeroifnull("before") + col("spend")),
    }
    return (
        _monthly_spend(orders.filter(in_calendar("order_date", as_of)))
        .withColumn("before", prior_spend)
        .withColumns(tier_cols)
        .filter(col("from_tier") != col("to_tier"))
        .groupBy("order_month", "from_tier", "to_tier")
        .agg(count("*").alias("customers"), total("spend").alias("spend"))
    )


def revenue_by_segment(orders: DataFrame, profiles: DataFrame) -> DataFrame:
    """Aggregate monthly order value by customer segment as of the order date."""
    order_amounts = orders.select("customer_id", "order_date", "total_amount")
    segments = profiles.select(
        "customer_id", "effective_at", "profile_id", "customer_segment"
    )
    return (
        as_of_join(
            order_amounts,
            segments,
            "customer_id",
            at="order_date",
            valid_from="effective_at",
        )
        .groupBy(month_start("order_date").alias("order_month"), "customer_segment")
        .agg(
            count("*").alias("total_orders"),
            count_distinct("customer_id").alias("customers"),
            total("total_amount").alias("total_amount"),
        )
    )


def active_customers(orders: DataFrame) -> DataFrame:
    """Estimate distinct active customers per store and month, per store, per month and overall.

    Sketches are built once at store-month grain, then merged to produce the rollups.
    """
    dimensions = ["store_id", "order_month"]
    sketches = orders.groupBy(
        "store_id", month_start("order_date").alias("order_month")
    ).agg(count("*").alias("orders"), distinct_sketch("customer_id").alias("customers"))
    grain = get(
        lit(["store_month", "store", "month", "all"]), grouping_id().cast("int")
    )
    cube = sketches.cube(*dimensions).agg(
        grain.alias("grain"),
        F.sum("orders").alias("total_orders"),
        distinct_estimate("customers").alias("customers_estimate"),
    )
    return cube.select("grain", *dimensions, "total_orders", "customers_estimate")


def _monthly_spend(orders: DataFrame) -> DataFrame:
    grouped = orders.groupBy(
        "customer_id", month_start("order_date").alias("order_month")
    )
    return grouped.agg(total("total_amount").alias("spend"))
