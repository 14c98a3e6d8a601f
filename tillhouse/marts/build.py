"""Build and write the marts. Marts read only from the stored star schema."""

import logging
from collections.abc import Callable, Iterable, Sequence
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from tillhouse.marts import summaries, tables
from tillhouse.operators.parallel import run_concurrently
from tillhouse.sources.tables import Table, TableSource
from tillhouse.sources.warehouse import Warehouse
from tillhouse.star.build import build_star
from tillhouse.star.tables import (
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_PRODUCT,
    DIM_STORE,
    DIM_SUPPLIER,
    FACT_ORDERS,
    FACT_PURCHASES,
    FACT_SALES,
)

logger = logging.getLogger(__name__)


class MartDefinition(NamedTuple):
    """A mart's aggregation function and the star tables passed to it as arguments."""

    summarise: Callable[..., DataFrame]
    inputs: tuple[Table, ...]


MART_DEFINITIONS = {
    tables.DAILY_SALES_SUMMARY: MartDefinition(
        summaries.daily_sales_summary, (FACT_SALES, FACT_ORDERS, DIM_DATE)
    ),
    tables.MONTHLY_REVENUE: MartDefinition(
        summaries.monthly_revenue, (FACT_SALES, DIM_DATE, DIM_PRODUCT)
    ),
    tables.CUSTOMER_LIFETIME_VALUE: MartDefinition(
        summaries.customer_lifetime_value, (FACT_ORDERS, DIM_CUSTOMER, DIM_DATE)
    ),
    tables.TOP_PRODUCTS: MartDefinition(
        summaries.top_products, (FACT_SALES, DIM_PRODUCT)
    ),
    tables.STORE_PERFORMANCE: MartDefinition(
        summaries.store_performance, (FACT_ORDERS, DIM_STORE, FACT_SALES)
    ),
    tables.SUPPLIER_PERFORMANCE: MartDefinition(
        summaries.supplier_performance, (FACT_PURCHASES, DIM_SUPPLIER)
    ),
    tables.SALES_VS_PURCHASES: MartDefinition(
        summaries.sales_vs_purchases,
        (FACT_SALES, FACT_PURCHASES, DIM_DATE, DIM_PRODUCT),
    ),
    tables.DAILY_SALES_ORDER_GRAIN: MartDefinition(
        partial(summaries.daily_sales_summary, order_grain=True),
        (FACT_SALES, FACT_ORDERS, DIM_DATE),
    ),
    tables.STORE_PERFORMANCE_ORDER_GRAIN: MartDefinition(
        partial(summaries.store_performance, order_grain=True),
        (FACT_ORDERS, DIM_STORE, FACT_SALES),
    ),
    tables.WEEKLY_SALES: MartDefinition(summaries.weekly_sales, (FACT_SALES, DIM_DATE)),
}


def build_mart(warehouse: Warehouse, mart: Table, as_of: datetime) -> DataFrame:
    """Rebuild one mart with `as_of` as its refresh time and return the stored table."""
    summarise, inputs = MART_DEFINITIONS[mart]
    return warehouse.replace(mart, summarise(*map(warehouse.read, inputs)), as_of)


def build_marts(
    warehouse: Warehouse, as_of: datetime, marts: Iterable[Table] = tables.MARTS
) -> None:
    """Rebuild marts concurrently. Defaults to the seven standard marts."""
    run_concurrently(
        warehouse.spark, [partial(build_mart, warehouse, mart, as_of) for mart in marts]
    )


def restate_star(
    warehouse: Warehouse,
    source: TableSource,
    as_of: datetime,
    star_tables: Sequence[Table],
) -> None:
    """Rebuild star tables from `source`, then refresh the existing marts that depend on them."""
    rebuilt_tables = build_star(warehouse, source, as_of, star_tables)
    affected = [
        mart
        for mart, definition in MART_DEFINITIONS.items()
        if rebuilt_tables.intersection(definition.inputs)
    ]
    build_marts(
        warehouse, as_of, [mart for mart in affected if warehouse.load_ids(mart)]
    )


def ensure_star(
    warehouse: Warehouse,
    source: TableSource,
    as_of: datetime,
    star_tables: Sequence[Table],
) -> None:
    """Build the star tables if any of them is missing; otherwise leave them unchanged."""
    if warehouse.missing(star_tables):
        restate_star(warehouse, source, as_of, star_tables)
    else:
        logger.info(
            "using the star schema stored under %s, and not the source", warehouse.root
        )
