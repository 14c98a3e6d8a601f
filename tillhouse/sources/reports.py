"""Row counts and control totals for reconciling a load against its source."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, lit, when

from tillhouse.functions.money import GRAND_TOTAL, MONEY, total
from tillhouse.operators.joins import union_all
from tillhouse.sources.tables import Table
from tillhouse.sources.warehouse import Warehouse


def count_table_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the name (`tbl`) and row count (`n`) of each table, including empty tables."""
    return _summarise({name: df.select() for name, df in tables.items()})


def compute_control_totals(warehouse: Warehouse, tables: Sequence[Table]) -> DataFrame:
    """Return each stored table's row count, plus its `control_total` if it has a control column."""
    amounts = {
        table.name: warehouse.read(table).select(
            (col(table.control) if table.control else lit(None).cast(MONEY)).alias(
                "amount"
            )
        )
        for table in tables
    }
    has_control_column = col("tbl").isin(
        [table.name for table in tables if table.control]
    )
    control_total = when(has_control_column, total("amount", GRAND_TOTAL))
    return _summarise(amounts, control_total.alias("control_total"))


def _summarise(tables: Mapping[str, DataFrame], *aggregates: Column) -> DataFrame:
    """Aggregate same-schema tables in one shuffle, using placeholder rows to include empty ones."""
    combined = union_all(
        df.withColumns({"tbl": lit(name), "_row": lit(1)})
        for name, df in tables.items()
    )
    placeholders = combined.sparkSession.tvf.explode(lit(list(tables))).toDF("tbl")
    padded = combined.unionByName(placeholders, allowMissingColumns=True)
    return padded.groupBy("tbl").agg(count("_row").alias("n"), *aggregates)
