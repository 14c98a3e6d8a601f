"""Jobs that rebuild entire layers. Most return row counts and control totals for their tables."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tillhouse.marts.build import build_marts
from tillhouse.marts.changes import MART_CHANGES, mart_changes
from tillhouse.operators.parallel import run_concurrently
from tillhouse.plans.drill import (
    InterruptedWarehouse,
    run_recovery_drill,
    run_stage_drill,
)
from tillhouse.plans.reconciliation import reconcile
from tillhouse.plans.refresh import (
    SEMANTIC_STAGE,
    SILVER_STAGE,
    WAREHOUSE_TABLES,
    check_and_build_star,
    refresh,
)
from tillhouse.settings import EXTRACT_TIME
from tillhouse.sources.extract import Extract, FilteredSource, arrived_by
from tillhouse.sources.reports import compute_control_totals
from tillhouse.sources.warehouse import Warehouse
from tillhouse.star.build import build_star
from tillhouse.star.tables import FACT_SALES


def warehouse_refresh(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: datetime = EXTRACT_TIME,
    run_id: str | None = None,
) -> DataFrame:
    """Rebuild all 19 tables: raw layer, quality log, star schema and marts.

    Pass the `run_id` of a failed run to resume from the stage that failed.
    """
    warehouse = Warehouse(spark, target)
    refresh(warehouse, Extract(spark, source), as_of, run_id)
    return compute_control_totals(warehouse, WAREHOUSE_TABLES)


def warehouse_restart(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: datetime = EXTRACT_TIME,
) -> DataFrame:
    """Run a recovery drill: interrupt a full refresh before the sales fact write, then resume."""
    warehouse = InterruptedWarehouse(spark, target, stop_at=FACT_SALES)
    return run_recovery_drill(warehouse, Extract(spark, source), as_of)


def warehouse_stage_runs(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: datetime = EXTRACT_TIME,
) -> DataFrame:
    """Run a drill that executes the stages individually, including one that times out."""
    return run_stage_drill(Warehouse(spark, target), Extract(spark, source), as_of)


def quality_silver_build(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: datetime = EXTRACT_TIME,
) -> DataFrame:
    """Log the standard checks and rebuild the star schema without recomputing source amounts."""
    with Warehouse(spark, target).locked() as warehouse:
        check_and_build_star(warehouse, Extract(spark, source), as_of)
        return compute_control_totals(warehouse, SILVER_STAGE.tables)


def semantic_layer_refresh(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: datetime = EXTRACT_TIME,
) -> DataFrame:
    """Write the star schema for an extract, then rebuild the seven marts from it."""
    with Warehouse(spark, target).locked() as warehouse:
        build_star(warehouse, Extract(spark, source), as_of)
        build_marts(warehouse, as_of)
        return compute_control_totals(warehouse, SEMANTIC_STAGE.tables)


def warehouse_reconciliation(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: datetime = EXTRACT_TIME,
) -> DataFrame:
    """Reconcile totals across the extract, the fact tables and the marts.

    An existing warehouse is audited as is, and `as_of` must match its refresh time. An empty
    warehouse is refreshed first.
    """
    warehouse = Warehouse(spark, target)
    extract = Extract(spark, source)
    if len(warehouse.missing(WAREHOUSE_TABLES)) == len(WAREHOUSE_TABLES):
        refresh(warehouse, extract, as_of)
    with warehouse.locked() as locked_warehouse:
        return reconcile(locked_warehouse, extract, as_of)


def refresh_changes(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: datetime = EXTRACT_TIME,
) -> DataFrame:
    """Refresh for `as_of` and the previous month end, then write the mart rows that differ.

    The month-end run reads only rows ingested by that time and writes to `target/previous`.
    """
    current = Warehouse(spark, target)
    extract = Extract(spark, source)
    previous = Warehouse(spark, f"{current.root}/previous")
    cutoff = as_of.replace(day=1) - timedelta(days=1)
    previous_source = FilteredSource(extract, arrived_by(cutoff))
    run_concurrently(
        spark,
        [
            lambda: refresh(previous, previous_source, cutoff),
            lambda: refresh(current, extract, as_of),
        ],
    )
    with current.locked() as locked_warehouse:
        return locked_warehouse.replace(
            MART_CHANGES, mart_changes(previous, locked_warehouse)
        )
