"""Diff the published marts between two refreshes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, expr, lit, struct, when

from tillhouse.functions.money import MONEY
from tillhouse.marts import tables
from tillhouse.operators.joins import broadcast_if_small, union_all
from tillhouse.sources.tables import DAY, TEXT, Table
from tillhouse.sources.warehouse import Warehouse
from tillhouse.star.tables import DIM_PRODUCT

MART_CHANGES = Table(
    "audit.mart_changes",
    dict(
        tbl=TEXT,
        period=DAY,
        member=TEXT,
        change=TEXT,
        changed_columns=TEXT,
        old_amount=MONEY,
        new_amount=MONEY,
    ),
)

_MONTH_START_EXPR = "make_date(year, month, 1)"

# Each mart's business key as (period, member). Unlike surrogate keys, it is stable across runs.
_ROW_KEY_EXPRS = {
    tables.DAILY_SALES_SUMMARY: ("full_date", "NULL"),
    tables.MONTHLY_REVENUE: (_MONTH_START_EXPR, "category"),
    tables.CUSTOMER_LIFETIME_VALUE: ("NULL", "customer_id"),
    tables.TOP_PRODUCTS: ("NULL", "product_id"),
    tables.STORE_PERFORMANCE: ("NULL", "store_id"),
    tables.SUPPLIER_PERFORMANCE: ("NULL", "supplier_id"),
    tables.SALES_VS_PURCHASES: (_MONTH_START_EXPR, "product_id"),
}


def mart_changes(old: Warehouse, new: Warehouse) -> DataFrame:
    """Return one row for each added, removed or restated row in the standard marts.

    The comparison is null-safe and ignores surrogate keys and the refresh timestamp.
    """
    return union_all(_diff_mart(mart, old, new) for mart in tables.MARTS)


def _diff_mart(mart: Table, old: Warehouse, new: Warehouse) -> DataFrame:
    compared_columns = sorted(
        n for n in mart.columns_except("refreshed_at") if not n.endswith("_key")
    )
    period, member = map(expr, _ROW_KEY_EXPRS[mart])
    # Use a struct as the join key: null fields match each other, unlike null columns.
    join_key = struct(
        period.cast(DAY).alias("period"), member.cast(TEXT).alias("member")
    )

    def read_snapshot(warehouse: Warehouse, alias: str) -> DataFrame:
        df = warehouse.read(mart)
        if mart is tables.SALES_VS_PURCHASES:
            product_ids = warehouse.read(DIM_PRODUCT).select(
                "product_key", "product_id"
            )
            df = df.join(broadcast_if_small(product_ids), "product_key")
        return df.select(
            join_key.alias("identity"), struct(*compared_columns).alias(alias)
        )

    before, after = col("old"), col("new")
    change_type = (
        when(before.isNull(), "added")
        .when(after.isNull(), "removed")
        .otherwise("restated")
    )
    changed_columns = (
        when(~before[name].eqNullSafe(after[name]), name) for name in compared_columns
    )
    joined = read_snapshot(old, "old").join(
        read_snapshot(new, "new"), "identity", "full_outer"
    )
    return joined.filter(~before.eqNullSafe(after)).select(
        lit(mart.name).alias("tbl"),
        "identity.*",
        change_type.alias("change"),
        when(change_type == "restated", concat_ws(",", *changed_columns)).alias(
            "changed_columns"
        ),
        before[mart.control].alias("old_amount"),
        after[mart.control].alias("new_amount"),
    )
