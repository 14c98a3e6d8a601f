"""Aggregations that compute each mart from the facts and dimensions of the star schema.

Facts are aggregated before joining where possible, so a skewed key such as a best seller or a guest
account reaches the join as a single row. Amounts are summed separately from order-level metrics
where combining them would shuffle the amounts for nearly every line. The results are the same,
because each line's order key matches exactly one row of the orders fact.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    shiftright,
    when,
    zeroifnull,
)

from tillhouse.functions.money import MONEY, mean, percentage, ratio, total
from tillhouse.marts.tables import MEAN_DAYS_TYPE
from tillhouse.operators.joins import broadcast_if_small

# Minimum spend for each lifetime value tier, and the default tier below all thresholds.
VALUE_TIERS = {"Gold": 5000, "Silver": 2000, "Bronze": 500}
BASE_TIER = "Standard"

# A delivery is on time if it takes at most this many days, regardless of the promised date.
ON_TIME_DAYS = 14


def value_tier(spend: Column) -> Column:
    """Return the lifetime value tier for a customer's spend."""
    tier_cases = [
        when(spend >= threshold, tier) for tier, threshold in VALUE_TIERS.items()
    ]
    return coalesce(*tier_cases, lit(BASE_TIER))


def daily_sales_summary(
    sales: DataFrame, orders: DataFrame, dates: DataFrame, order_grain: bool = False
) -> DataFrame:
    """Aggregate orders, units and revenue for each sale date in the date dimension.

    `avg_order_value` weights each order by its line count that day, unless `order_grain` is set.
    """
    lines = _join_date_dimension(sales, "sale_date_key", dates, "full_date")
    sales_totals = lines.groupBy("full_date").agg(
        F.sum("quantity").alias("total_quantity"),
        F.sum(col("quantity") * col("unit_price")).cast(MONEY).alias("gross_revenue"),
        total("net_amount").alias("net_revenue"),
    )
    order_days = lines.select("order_key", "full_date")
    avg_order_values = (
        (order_days.distinct() if order_grain else order_days)
        .join(orders.select("order_key", "total_amount").hint("merge"), "order_key")
        .groupBy("full_date")
        .agg(ratio(F.sum("total_amount"), count("*")).alias("avg_order_value"))
    )
    order_counts = _count_distinct_orders(lines, ["full_date"], "total_orders")
    return order_counts.join(sales_totals, "full_date").join(
        avg_order_values, "full_date"
    )


def weekly_sales(sales: DataFrame, dates: DataFrame) -> DataFrame:
    """Aggregate orders, units, revenue and weekend (Sunday and Saturday) revenue by calendar week."""
    week_columns = ["year", "week_of_year"]
    return (
        _join_date_dimension(
            sales, "sale_date_key", dates, *week_columns, "full_date", "is_weekend"
        )
        .groupBy(*week_columns)
        .agg(
            F.min("full_date").alias("first_sale_day"),
            count_distinct("order_key").alias("total_orders"),
            F.sum("quantity").alias("total_quantity"),
            total("net_amount").alias("net_revenue"),
            total(when(col("is_weekend"), col("net_amount"))).alias("weekend_revenue"),
        )
    )


def monthly_revenue(
    sales: DataFrame, dates: DataFrame, products: DataFrame
) -> DataFrame:
    """Aggregate orders, units and revenue by calendar month of sale and product category."""
    month_columns = ["year", "month", "month_name"]
    categories = broadcast_if_small(products.select("product_key", "category"))
    return _count_distinct_orders(
        _join_date_dimension(sales, "sale_date_key", dates, *month_columns).join(
            categories, "product_key"
        ),
        [*month_columns, "category"],
        "total_orders",
        total_quantity=F.sum("quantity"),
        net_revenue=F.sum("net_amount"),
    ).withColumn("net_revenue", zeroifnull("net_revenue").cast(MONEY))


def customer_lifetime_value(
    orders: DataFrame, customers: DataFrame, dates: DataFrame
) -> DataFrame:
    """Compute each customer's orders, spend and tier over the range of the date dimension."""
    customer_metrics = (
        _join_date_dimension(orders, "order_date_key", dates, "full_date")
        .groupBy("customer_key")
        .agg(
            count("*").alias("total_orders"),
            total("total_amount").alias("total_spend"),
            mean("total_amount").alias("avg_order_value"),
            F.min("full_date").alias("first_purchase_date"),
            F.max("full_date").alias("last_purchase_date"),
        )
        .withColumn("ltv_tier", value_tier(col("total_spend")))
    )
    attributes = customers.select(
        "customer_key", "customer_id", "customer_name", "customer_segment"
    )
    return attributes.join(customer_metrics, "customer_key")


def top_products(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate units, revenue, average price and orders for every product sold, unranked."""
    product_metrics = sales.groupBy("product_key").agg(
        F.sum("quantity").alias("total_quantity_sold"),
        total("net_amount").alias("total_revenue"),
        mean("unit_price").alias("avg_unit_price"),
    )
    order_counts = _count_distinct_orders(sales, ["product_key"], "order_count")
    attributes = products.select(
        "product_key", "product_id", "product_name", "category"
    )
    return attributes.join(
        product_metrics.join(order_counts, "product_key"), "product_key"
    )


def store_performance(
    orders: DataFrame, stores: DataFrame, sales: DataFrame, order_grain: bool = False
) -> DataFrame:
    """Aggregate orders, revenue and units by the order's store, ignoring the store on its lines.

    By default an order total is counted once per line (once if it has no lines), which overstates
    revenue. With `order_grain`, each total is counted once.
    """
    line_totals = sales.groupBy("order_key").agg(
        count("*").alias("lines"), F.sum("quantity").alias("quantity")
    )
    weight = lit(1) if order_grain else coalesce("lines", lit(1))
    revenue = F.sum(weight * col("total_amount"))
    store_metrics = (
        orders.join(line_totals.hint("merge"), "order_key", "left")
        .groupBy("store_key")
        .agg(
            count("*").alias("total_orders"),
            revenue.cast(MONEY).alias("total_revenue"),
            ratio(revenue, F.sum(weight)).alias("avg_order_value"),
            _sum_units("quantity").alias("total_quantity"),
        )
    )
    return stores.select("store_key", "store_id", "store_name", "region").join(
        store_metrics, "store_key"
    )


def supplier_performance(
    purchases: DataFrame, suppliers: DataFrame, on_time_days: int = ON_TIME_DAYS
) -> DataFrame:
    """Aggregate purchases and spend (including cancellations) and delivery metrics by supplier."""
    is_delivered = col("purchase_status") == "DELIVERED"
    is_on_time = is_delivered & (col("delivery_days") <= on_time_days)
    supplier_metrics = purchases.groupBy("supplier_key").agg(
        count("*").alias("total_purchases"),
        total("total_cost").alias("total_spend"),
        mean("delivery_days", MEAN_DAYS_TYPE).alias("avg_delivery_days"),
        percentage(count_if(is_on_time), count_if(is_delivered)).alias("on_time_pct"),
    )
    attributes = suppliers.select("supplier_key", "supplier_id", "supplier_name")
    return attributes.join(supplier_metrics, "supplier_key")


def sales_vs_purchases(
    sales: DataFrame, purchases: DataFrame, dates: DataFrame, products: DataFrame
) -> DataFrame:
    """Compare sales with purchases by calendar month and product.

    Unioning and grouping the two facts aligns them like a full outer join, in a single shuffle.
    """
    sale_rows = sales.select(
        "product_key", "sale_date_key", col("quantity").alias("sold"), "net_amount"
    ).withColumnRenamed("sale_date_key", "day_key")
    purchase_rows = purchases.select(
        "product_key",
        "purchase_date_key",
        col("quantity").alias("bought"),
        "total_cost",
    ).withColumnRenamed("purchase_date_key", "day_key")
    transactions = sale_rows.unionByName(purchase_rows, allowMissingColumns=True)

    margin_pct = percentage(col("gross_margin"), col("revenue"), MONEY)
    monthly_metrics = (
        _join_date_dimension(transactions, "day_key", dates, "year", "month")
        .groupBy("year", "month", "product_key")
        .agg(
            _sum_units("sold").alias("total_sold"),
            _sum_units("bought").alias("total_purchased"),
            total("net_amount").alias("revenue"),
            total("total_cost").alias("cost"),
        )
        .withColumn("gross_margin", (col("revenue") - col("cost")).cast(MONEY))
        .withColumn("margin_pct", coalesce(margin_pct, lit(0)))
    )
    attributes = broadcast_if_small(
        products.select("product_key", "product_name", "category")
    )
    return monthly_metrics.join(attributes, "product_key")


def _count_distinct_orders(
    lines: DataFrame, group_by: list[str], alias: str, **sums: Column
) -> DataFrame:
    """Compute the exact distinct order count (as `alias`) and additive aggregates per group.

    Order keys are bucketed into 64-bit bitmaps, so each task shuffles one row per group and bucket.
    """
    order_key = col("order_key")
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), order_key.bitwiseAND(63).cast("int")
    )
    buckets = lines.groupBy(*group_by, shiftright(order_key, 6)).agg(
        bit_count(bit_or(bit_mask)).alias(alias),
        *(expr.alias(n) for n, expr in sums.items())
    )
    return buckets.groupBy(*group_by).agg(
        _sum_units(alias).alias(alias), *(F.sum(n).alias(n) for n in sums)
    )


def _join_date_dimension(
    facts: DataFrame, join_key: str, dates: DataFrame, *date_columns: str
) -> DataFrame:
    """Inner join facts to the date dimension (one row per day), adding `date_columns`."""
    return facts.join(
        broadcast(dates.select(col("date_key").alias(join_key), *date_columns)),
        join_key,
    )


def _sum_units(column: str) -> Column:
    return coalesce(F.sum(column), lit(0))
