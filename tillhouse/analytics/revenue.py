"""Revenue analytics. In this module, `orders` are booked orders and `sales` are raw sales lines."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    grouping,
    grouping_id,
    lag,
    lead,
    lit,
    percentile_approx,
    row_number,
    sequence,
    to_date,
    when,
)

from tillhouse.functions.dates import calendar_bounds, in_calendar, month_start
from tillhouse.functions.money import MONEY, total
from tillhouse.operators.joins import skew_safe_join
from tillhouse.operators.lineage import materialize
from tillhouse.operators.ordering import SumBefore, with_window_columns
from tillhouse.quality.cleanse import filter_fact_eligible_sales
from tillhouse.star.dimensions import derive_products_from_sales

# A product qualifies for a class if higher-ranked products total less than this percent of revenue.
ABC_THRESHOLDS = {"A": 80, "B": 95}
DEFAULT_ABC_CLASS = "C"

# Accuracy for percentile_approx: the relative rank error within a group is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000


def booked_amounts(orders: DataFrame, sales: DataFrame) -> DataFrame:
    """Return the raw lines included in the sales fact, with the `units` and `revenue` they add.

    Duplicate order rows fan out their lines in the fact table. Weighting each line by its order's
    row count gives the same totals without the join fan-out.
    """
    order_counts = orders.groupBy("order_id").agg(count("*").alias("copies"))
    return skew_safe_join(
        filter_fact_eligible_sales(sales), order_counts, "order_id"
    ).withColumns(
        {
            "units": col("copies") * col("quantity"),
            "revenue": (col("copies") * col("net_amount")).cast(MONEY),
        }
    )


def best_sellers_by_month(
    orders: DataFrame, sales: DataFrame, as_of: datetime, top_n: int = 10
) -> DataFrame:
    """Return the `top_n` products by revenue for each calendar month and category."""
    monthly_sales = (
        booked_amounts(orders, sales.filter(in_calendar("sale_date", as_of)))
        .groupBy(month_start("sale_date").alias("sale_month"), "product_id")
        .agg(
            total("revenue").alias("net_revenue"),
            F.sum("units").alias("total_quantity"),
        )
        .join(_get_product_categories(sales), "product_id")
    )
    # Spark applies the row_number limit within each task before the shuffle.
    partition_cols = ["sale_month", "category"]
    rank_window = Window.partitionBy(*partition_cols).orderBy(
        desc("net_revenue"), "product_id"
    )
    return (
        monthly_sales.withColumn("sales_rank", row_number().over(rank_window))
        .filter(col("sales_rank") <= top_n)
        .select(
            *partition_cols, "sales_rank", "product_id", "net_revenue", "total_quantity"
        )
    )


def revenue_cube(orders: DataFrame, sales: DataFrame) -> DataFrame:
    """Aggregate orders, units and revenue by sale month, category and channel, with all subtotals.

    An order can span months and categories, so order counts are not additive. To avoid a distinct
    count for each of the eight grouping sets, one row per order is flagged in each subtotal group.
    The flags are additive, so the cube runs on a small, pre-aggregated table.
    """
    order_sales = (
        skew_safe_join(
            filter_fact_eligible_sales(sales).drop("category"),
            _get_product_categories(sales),
            "product_id",
        )
        .groupBy("order_id", month_start("sale_date").alias("sale_month"), "category")
        .agg(F.sum("quantity").alias("units"), total("net_amount").alias("revenue"))
    )
    flags = {"in_all": [], "in_month": ["sale_month"], "in_category": ["category"]}
    for flag, partition_cols in flags.items():
        window = Window.partitionBy("order_id", *partition_cols).orderBy(
            "sale_month", "category"
        )
        order_sales = order_sales.withColumn(
            flag, (row_number().over(window) == 1).cast("int")
        )

    order_headers = orders.groupBy("order_id", "channel").agg(
        count("*").alias("copies")
    )
    copies = col("copies")
    dimensions = ["sale_month", "category", "channel"]
    weighted_sums = [
        F.sum(copies * col(name)).alias(name) for name in (*flags, "units", "revenue")
    ]
    booked_sales = order_sales.join(order_headers, "order_id")
    pre_aggregated = booked_sales.groupBy(*dimensions).agg(
        F.sum(copies).alias("orders"), *weighted_sums
    )

    all_months = grouping("sale_month") == 1
    all_categories = grouping("category") == 1
    order_count = (
        when(all_months & all_categories, F.sum("in_all"))
        .when(all_months, F.sum("in_category"))
        .when(all_categories, F.sum("in_month"))
        .otherwise(F.sum("orders"))
    )
    cube = pre_aggregated.cube(*dimensions).agg(
        grouping_id().cast("int").alias("rollup_id"),
        order_count.alias("total_orders"),
        F.sum("units").alias("total_quantity"),
        total("revenue").alias("net_revenue"),
    )
    return cube.select(
        "rollup_id", *dimensions, "total_orders", "total_quantity", "net_revenue"
    )


def product_abc_classes(orders: DataFrame, sales: DataFrame) -> DataFrame:
    """Rank sold products by revenue and assign ABC classes by the preceding cumulative share."""
    products = materialize(
        booked_amounts(orders, sales)
        .groupBy("product_id")
        .agg(total("revenue").alias("total_revenue"))
    )
    revenue = col("total_revenue")
    preceding_revenue = col("revenue_before")
    (grand_total,) = products.agg(F.sum(revenue)).first()
    ranked = with_window_columns(
        products,
        [],
        [revenue.desc(), "product_id"],
        products_before=SumBefore(lit(1)),
        revenue_before=SumBefore(revenue),
    )
    class_exprs = [
        when(preceding_revenue * 100 < lit(grand_total) * threshold_pct, abc_class)
        for abc_class, threshold_pct in ABC_THRESHOLDS.items()
    ]
    return ranked.select(
        "product_id",
        revenue,
        (col("products_before") + 1).alias("revenue_rank"),
        (preceding_revenue + revenue).cast(MONEY).alias("cumulative_revenue"),
        coalesce(*class_exprs, lit(DEFAULT_ABC_CLASS)).alias("abc_class"),
    )


def store_revenue_trend(orders: DataFrame, as_of: datetime) -> DataFrame:
    """Compute gap-filled daily revenue per active store, with rolling totals and prior-year values.

    The prior-year value uses a 364-day lag so that it falls on the same weekday.
    """
    daily_revenue = (
        orders.filter(in_calendar("order_date", as_of))
        .groupBy("store_id", to_date("order_date").alias("traded_on"))
        .agg(total("total_amount").alias("takings"))
    )
    # Each store now has at most one row per calendar day, so window partitions are small.
    first_day, last_day = calendar_bounds(as_of)
    store_window = Window.partitionBy("store_id").orderBy("traded_on")
    # Fill date gaps: each row covers the gap after it, and the first also covers the gap before it.
    order_date = col("traded_on")
    start = when(row_number().over(store_window) == 1, first_day).otherwise(order_date)
    end = coalesce(lead(order_date).over(store_window) - 1, lit(last_day))
    revenue = when(col("full_date") == order_date, col("takings")).otherwise(0)
    gap_filled = (
        daily_revenue.withColumn("span", sequence(start, end))
        .withColumn("full_date", explode("span"))
        .select("store_id", "full_date", revenue.alias("revenue"))
    )

    daily_window = Window.partitionBy("store_id").orderBy("full_date")
    running_total = F.sum("revenue").over(
        daily_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    rolling_totals = {
        f"revenue_{n}d": (col("so_far") - lag("so_far", n, 0).over(daily_window)).cast(
            MONEY
        )
        for n in (7, 28)
    }
    prior_year = {"revenue_year_before": lag("revenue", 364).over(daily_window)}
    return (
        gap_filled.withColumn("so_far", running_total)
        .withColumns(rolling_totals | prior_year)
        .drop("so_far")
    )


def order_value_quantiles(orders: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 order values per month and channel, without interpolation."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    estimates = percentile_approx(
        "total_amount", list(quantiles.values()), _QUANTILE_ACCURACY
    )
    return orders.groupBy(
        month_start("order_date").alias("order_month"), "channel"
    ).agg(
        count("*").alias("total_orders"),
        *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
    )


def _get_product_categories(sales: DataFrame) -> DataFrame:
    return derive_products_from_sales(sales).select("product_id", "category")
