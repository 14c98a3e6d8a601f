"""Reconciliation of each raw table's amounts across the source, fact and mart layers."""

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from tillhouse.functions.money import GRAND_TOTAL, total
from tillhouse.marts.tables import (
    CUSTOMER_LIFETIME_VALUE,
    DAILY_SALES_SUMMARY,
    SALES_VS_PURCHASES,
)
from tillhouse.operators.joins import skew_safe_join, union_all
from tillhouse.quality.cleanse import filter_fact_eligible_sales, booked_orders
from tillhouse.quality.rejects import get_rejected_rows
from tillhouse.sources.schemas import RAW_ORDERS, RAW_PURCHASES, RAW_SALES
from tillhouse.sources.tables import Table, TableSource
from tillhouse.star.tables import DIM_DATE, FACT_ORDERS, FACT_PURCHASES, FACT_SALES


class _ReconciliationSpec(NamedTuple):
    raw: Table
    fact: Table
    date_key: str
    mart: Table
    mart_amount: str


_RECONCILIATION_SPECS = (
    _ReconciliationSpec(
        RAW_ORDERS,
        FACT_ORDERS,
        "order_date_key",
        CUSTOMER_LIFETIME_VALUE,
        "total_spend",
    ),
    _ReconciliationSpec(
        RAW_SALES, FACT_SALES, "sale_date_key", DAILY_SALES_SUMMARY, "net_revenue"
    ),
    _ReconciliationSpec(
        RAW_PURCHASES, FACT_PURCHASES, "purchase_date_key", SALES_VS_PURCHASES, "cost"
    ),
)


def reconcile(
    warehouse: TableSource, source: TableSource, as_of: datetime
) -> DataFrame:
    """Return each raw table's total per layer, known adjustments and unexplained differences.

    Between source and fact, amounts are `recomputed`, rows are `rejected`, and lines of duplicate
    orders are `multiplied` by join fan-out. Between fact and mart, rows with no match in the date
    dimension are dropped (`outside_calendar`). `fact_gap` and `mart_gap` hold any remaining
    difference and are 0 in a consistent warehouse.
    """
    rejected = get_rejected_rows(warehouse, as_of)
    date_keys = warehouse.read(DIM_DATE).select("date_key")

    def reconcile_table(spec: _ReconciliationSpec) -> DataFrame:
        amount = col(spec.raw.control)
        fact = warehouse.read(spec.fact)
        keyed_fact = fact.withColumnRenamed(spec.date_key, "date_key")
        entries = {
            "source": source.read(spec.raw).select(amount),
            "raw": warehouse.read(spec.raw).select(amount),
            "rejected": rejected[spec.raw].select(amount),
            "fact": fact.select(amount),
            "outside": keyed_fact.join(date_keys, "date_key", "left_anti").select(
                amount
            ),
            "mart": warehouse.read(spec.mart).select(spec.mart_amount),
        }
        if spec.raw is RAW_SALES:
            entries["multiplied"] = _get_duplicated_amounts(warehouse, as_of)
        return _summarise_ledger(spec.raw, entries)

    return union_all(map(reconcile_table, _RECONCILIATION_SPECS))


def _get_duplicated_amounts(warehouse: TableSource, as_of: datetime) -> DataFrame:
    """Return the extra amount that join fan-out adds for each line of a duplicated order."""
    order_counts = (
        booked_orders(warehouse.read(RAW_ORDERS), as_of).groupBy("order_id").count()
    )
    lines = filter_fact_eligible_sales(warehouse.read(RAW_SALES))
    duplicated_lines = skew_safe_join(
        lines, order_counts.filter("count > 1"), "order_id"
    )
    return duplicated_lines.select(col("net_amount") * (col("count") - 1))


def _summarise_ledger(raw_table: Table, entries: dict[str, DataFrame]) -> DataFrame:
    ledger = union_all(
        amounts.toDF("amount").withColumn("entry", lit(name))
        for name, amounts in entries.items()
    )
    source, raw, rejected, multiplied, fact, outside_calendar, mart = (
        total(when(col("entry") == name, col("amount")), GRAND_TOTAL)
        for name in (
            "source",
            "raw",
            "rejected",
            "multiplied",
            "fact",
            "outside",
            "mart",
        )
    )
    metrics = {
        "source_amount": source,
        "recomputed": raw - source,
        "rejected": rejected,
        "multiplied": multiplied,
        "fact_amount": fact,
        "outside_calendar": outside_calendar,
        "mart_amount": mart,
        "fact_gap": raw - rejected + multiplied - fact,
        "mart_gap": fact - outside_calendar - mart,
    }
    return ledger.agg(
        lit(raw_table.name).alias("table_name"),
        *(metric.cast(GRAND_TOTAL).alias(name) for name, metric in metrics.items()),
    )
