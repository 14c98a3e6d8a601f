"""Cost of goods sold, using the latest purchase price or first in, first out (FIFO)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    isnull,
    least,
    lit,
    struct,
    zeroifnull,
)

from tillhouse.functions.dates import month_start
from tillhouse.functions.money import total, total_cost
from tillhouse.inventory.stock import LIVE_PURCHASE_STATUSES, filter_received_purchases
from tillhouse.operators.ordering import (
    LastBefore,
    SumBefore,
    as_of_join,
    with_window_columns,
)
from tillhouse.quality.cleanse import clean_sales


def margin_at_last_cost(sales: DataFrame, purchases: DataFrame) -> DataFrame:
    """Compute margin per month and product, using the latest purchase price as of each sale.

    Lines sold before their product's first purchase add to revenue, but not to cost or margin.
    """
    lines = _filter_dated_product_sales(clean_sales(sales)).select(
        "product_id", "sale_date", "quantity", "net_amount"
    )
    prices = purchases.filter(
        (col("unit_cost") >= 0) & col("purchase_status").isin(*LIVE_PURCHASE_STATUSES)
    ).select("product_id", "purchase_date", "unit_cost")

    cost = total_cost(col("quantity"), col("unit_cost"))
    return (
        as_of_join(
            lines, prices, "product_id", at="sale_date", valid_from="purchase_date"
        )
        .groupBy(month_start("sale_date").alias("sale_month"), "product_id")
        .agg(
            count("*").alias("line_count"),
            count_if(isnull("unit_cost")).alias("uncosted_lines"),
            total("net_amount").alias("revenue"),
            total(cost).alias("cost"),
            total(col("net_amount") - cost).alias("margin"),
        )
    )


def fifo_cost_of_sales(sales: DataFrame, purchases: DataFrame) -> DataFrame:
    """Compute FIFO cost per line, matching a product's k-th unit sold to its k-th unit received.

    Each purchase lot and sales line covers a range of the product's cumulative units. When a lot
    and a line overlap, one range starts inside the other. Pairing each range start with the lot or
    line open at that point therefore finds every overlap exactly once, without a range join.
    Units beyond the last lot are not costed.
    """
    receipts = filter_received_purchases(purchases).filter(col("unit_cost") >= 0)
    lots = _with_cumulative_unit_range(
        receipts, ["actual_delivery", "purchase_id", "unit_cost", "quantity"]
    )
    lots = lots.select("product_id", "start", struct("end", "unit_cost").alias("lot"))

    line_sort_cols = ["sale_date", "sale_id", "quantity"]
    lines = _with_cumulative_unit_range(
        _filter_dated_product_sales(sales).filter(col("quantity") > 0), line_sort_cols
    )
    lines = lines.select(
        "product_id", "start", struct("end", *line_sort_cols).alias("line")
    )

    range_starts = with_window_columns(
        lots.unionByName(lines, allowMissingColumns=True),
        ["product_id"],
        ["start"],
        open_lot=LastBefore(col("lot")),
        open_line=LastBefore(col("line")),
    )
    overlaps = range_starts.withColumns(
        {"lot": coalesce("lot", "open_lot"), "line": coalesce("line", "open_line")}
    )
    overlap_end = least(zeroifnull("lot.end"), "line.end")
    overlap_units = greatest(overlap_end - col("start"), lit(0))
    costs = (
        overlaps.filter(col("line").isNotNull())
        .groupBy(
            "line.sale_id", "product_id", "line.sale_date", "line.quantity", "line.end"
        )
        .agg(
            F.sum(overlap_units).alias("costed_quantity"),
            total(total_cost(overlap_units, col("lot.unit_cost"))).alias("cost"),
        )
    )
    return costs.drop("end")


def _with_cumulative_unit_range(df: DataFrame, order_by: list[str]) -> DataFrame:
    """Add each row's [`start`, `end`) range within its product's cumulative quantity."""
    projected = df.select("product_id", *order_by)
    quantity = col("quantity")
    with_start = with_window_columns(
        projected, ["product_id"], order_by, start=SumBefore(quantity)
    )
    return with_start.withColumn("end", col("start") + quantity)


def _filter_dated_product_sales(sales: DataFrame) -> DataFrame:
    return sales.filter(col("product_id").isNotNull() & col("sale_date").isNotNull())
