"""Requirements for loading raw rows into the star schema. Nulls fail every requirement.

Requirements are keyed by column name so that rejected rows can be tagged with the failing column.
"""

from collections.abc import Mapping
from datetime import datetime
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, when

from tillhouse.functions.dates import timestamp_ntz_lit
from tillhouse.sources.schemas import ORDER_STATUSES, PURCHASE_STATUSES


def order_requirements(as_of: datetime) -> dict[str, Column]:
    return {
        "customer_id": col("customer_id").isNotNull(),
        "total_amount": col("total_amount") >= 0,
        "order_date": col("order_date") <= timestamp_ntz_lit(as_of),
        "order_status": col("order_status").isin(*ORDER_STATUSES),
    }


def sale_requirements() -> dict[str, Column]:
    return {"quantity": col("quantity") > 0, "net_amount": col("net_amount") >= 0}


def purchase_requirements() -> dict[str, Column]:
    return {
        "supplier_id": col("supplier_id").isNotNull(),
        "total_cost": col("total_cost") >= 0,
        "purchase_status": col("purchase_status").isin(*PURCHASE_STATUSES),
    }


def first_failed_requirement(requirements: Mapping[str, Column]) -> Column:
    """Return the name of the first requirement a row fails, or null if it meets them all."""
    return coalesce(
        *(
            when(~condition.eqNullSafe(True), name)
            for name, condition in requirements.items()
        )
    )


def clean_orders(orders: DataFrame, as_of: datetime) -> DataFrame:
    """Return orders with a customer, non-negative total, date up to `as_of` and valid status."""
    return orders.filter(reduce(and_, order_requirements(as_of).values()))


def clean_sales(sales: DataFrame) -> DataFrame:
    """Return sales lines with a positive quantity and a non-negative net amount."""
    return sales.filter(reduce(and_, sale_requirements().values()))


def clean_purchases(purchases: DataFrame) -> DataFrame:
    """Return purchases with a supplier, a non-negative cost and a valid status."""
    return purchases.filter(reduce(and_, purchase_requirements().values()))


def booked_orders(orders: DataFrame, as_of: datetime) -> DataFrame:
    """Return the raw rows eligible for the orders fact: clean orders with a non-null `store_id`."""
    return clean_orders(orders, as_of).filter(col("store_id").isNotNull())


def filter_fact_eligible_sales(sales: DataFrame) -> DataFrame:
    """Return clean sales lines with non-null order, product and store IDs.

    Each line is loaded into the sales fact once per matching row of `booked_orders`.
    """
    not_null_conditions = [
        col(name).isNotNull() for name in ("order_id", "product_id", "store_id")
    ]
    return clean_sales(sales).filter(reduce(and_, not_null_conditions))
