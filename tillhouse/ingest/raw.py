"""The raw layer: unfiltered source rows with their derived amounts recomputed."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, isnull, lit

from tillhouse.functions.dates import timestamp_ntz_lit
from tillhouse.functions.money import GRAND_TOTAL, net_amount, total, total_cost
from tillhouse.operators.joins import union_all
from tillhouse.operators.parallel import run_concurrently
from tillhouse.sources.schemas import RAW_ORDERS, RAW_PURCHASES, RAW_SALES, RAW_TABLES
from tillhouse.sources.tables import TableSource
from tillhouse.sources.warehouse import Warehouse


def with_net_amount(sales: DataFrame, output_col: str = "net_amount") -> DataFrame:
    """Compute each line's net amount from its quantity, price and discount."""
    amount = net_amount(col("quantity"), col("unit_price"), col("discount_pct"))
    return sales.withColumn(output_col, amount)


def with_total_cost(purchases: DataFrame, output_col: str = "total_cost") -> DataFrame:
    """Compute each purchase's total cost from its quantity and unit cost."""
    return purchases.withColumn(
        output_col, total_cost(col("quantity"), col("unit_cost"))
    )


def load_raw_layer(warehouse: Warehouse, source: TableSource, as_of: datetime) -> None:
    """Overwrite the three raw tables. No rows are dropped; a missing ID fails the load."""
    tables = {
        RAW_ORDERS: source.read(RAW_ORDERS),
        RAW_SALES: with_net_amount(source.read(RAW_SALES)),
        RAW_PURCHASES: with_total_cost(source.read(RAW_PURCHASES)),
    }
    warehouse.ensure_layers()
    tasks = [
        partial(warehouse.replace, table, df, as_of) for table, df in tables.items()
    ]
    run_concurrently(warehouse.spark, tasks)


def raw_layer_report(warehouse: Warehouse, as_of: datetime) -> DataFrame:
    """Report row count, control total, null amounts and rows ingested at `as_of` per raw table."""
    return union_all(
        warehouse.read(table).agg(
            lit(table.name).alias("tbl"),
            count("*").alias("n"),
            total(table.control, GRAND_TOTAL).alias("amount_sum"),
            count_if(isnull(table.control)).alias("null_amounts"),
            count_if(col("ingested_at") == timestamp_ntz_lit(as_of)).alias(
                "stamped_rows"
            ),
        )
        for table in RAW_TABLES
    )
