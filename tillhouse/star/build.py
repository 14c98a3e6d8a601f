"""Build the star schema and resolve its surrogate keys to business keys."""

from collections.abc import Iterable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from tillhouse.operators.lineage import scratch_space
from tillhouse.operators.parallel import run_concurrently
from tillhouse.settings import CALENDAR_DAYS
from tillhouse.sources.schemas import RAW_ORDERS, RAW_PURCHASES, RAW_SALES
from tillhouse.sources.tables import COMPACT_PARQUET, Table, TableSource
from tillhouse.sources.warehouse import Warehouse
from tillhouse.star import dimensions, facts
from tillhouse.star.tables import (
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_PRODUCT,
    DIM_STORE,
    DIM_SUPPLIER,
    DIMENSIONS,
    FACT_ORDERS,
    FACT_PURCHASES,
    FACT_SALES,
    PARENT_TABLES,
    STAR_TABLES,
)


def build_star(
    warehouse: Warehouse,
    source: TableSource,
    as_of: datetime,
    tables: Iterable[Table] = STAR_TABLES,
    calendar_days: int = CALENDAR_DAYS,
) -> set[Table]:
    """Rebuild `tables` and the parent tables they reference from the raw tables in `source`.

    Facts look up foreign keys in parents that are already stored, ensuring referential integrity.
    Every build regenerates surrogate keys, so existing facts that reference a rebuilt table are
    rebuilt too. Returns all tables that were rebuilt.
    """
    read_raw = source.read
    dimension_builders = {
        DIM_DATE: lambda: dimensions.dim_date(warehouse.spark, as_of, calendar_days),
        DIM_CUSTOMER: lambda: dimensions.dim_customer(read_raw(RAW_ORDERS), as_of),
        DIM_PRODUCT: lambda: dimensions.dim_product(read_raw(RAW_SALES)),
        DIM_SUPPLIER: lambda: dimensions.dim_supplier(read_raw(RAW_PURCHASES)),
        DIM_STORE: lambda: dimensions.dim_store(
            read_raw(RAW_ORDERS), read_raw(RAW_SALES)
        ),
    }
    fact_builders = {
        FACT_ORDERS: (partial(facts.fact_orders, as_of=as_of), [RAW_ORDERS, RAW_SALES]),
        FACT_SALES: (facts.fact_sales, [RAW_SALES]),
        FACT_PURCHASES: (facts.fact_purchases, [RAW_PURCHASES]),
    }

    def rebuild_table(table: Table) -> None:
        if table in dimension_builders:
            warehouse.replace(table, dimension_builders[table](), as_of)
            return
        build_fact, raw_tables = fact_builders[table]
        inputs = [
            *map(read_raw, raw_tables),
            *map(warehouse.read, PARENT_TABLES[table]),
        ]
        with scratch_space(warehouse.spark, **COMPACT_PARQUET) as staging:
            warehouse.replace(table, build_fact(*inputs, staging=staging), as_of)

    targets = _resolve_dependencies(tables)
    existing_facts = {fact for fact in PARENT_TABLES if warehouse.load_ids(fact)}
    while stale := {
        fact
        for fact in existing_facts - targets
        if targets.intersection(PARENT_TABLES[fact])
    }:
        targets |= _resolve_dependencies(stale)
    for phase in (DIMENSIONS, (FACT_ORDERS, FACT_PURCHASES), (FACT_SALES,)):
        run_concurrently(
            warehouse.spark,
            [partial(rebuild_table, table) for table in phase if table in targets],
        )
    return targets


def with_business_keys(
    warehouse: Warehouse, df: DataFrame, parents: Iterable[Table]
) -> DataFrame:
    """Join each parent table and add its business key after the corresponding surrogate key."""
    columns = df.columns
    for parent in parents:
        surrogate_key, business_key, *_ = parent.columns
        lookup = warehouse.read(parent).select(surrogate_key, business_key)
        df = df.join(lookup.hint("merge") if parent.compact else lookup, surrogate_key)
        columns.insert(columns.index(surrogate_key) + 1, business_key)
    return df.select(*columns)


def _resolve_dependencies(tables: Iterable[Table]) -> set[Table]:
    return {
        dep
        for table in tables
        for dep in (table, *_resolve_dependencies(PARENT_TABLES.get(table, ())))
    }
