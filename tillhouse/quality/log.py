"""Standard data quality checks for the raw tables, and the audit log of their results."""

import uuid
from collections.abc import Mapping
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, lag

from tillhouse.quality.checks import (
    PASS_RATE_TYPE,
    Check,
    accepted_values,
    lower_bound,
    not_future,
    not_null,
    references,
    run_checks,
    unique,
)
from tillhouse.sources.extract import arrived_by
from tillhouse.sources.schemas import (
    ORDER_STATUSES,
    PURCHASE_STATUSES,
    RAW_ORDERS,
    RAW_PURCHASES,
    RAW_SALES,
    RAW_TABLES,
)
from tillhouse.sources.tables import LONG, TEXT, TIMESTAMP, Table, TableSource
from tillhouse.sources.warehouse import Warehouse

QUALITY_LOG = Table(
    "audit.quality_log",
    dict(
        log_id=LONG,
        run_id=TEXT,
        table_name=TEXT,
        check_name=TEXT,
        check_type=TEXT,
        total_records=LONG,
        failed_records=LONG,
        pass_rate=PASS_RATE_TYPE,
        status=TEXT,
        logged_at=TIMESTAMP,
    ),
    control="failed_records",
)

# Results across runs. Stored in a separate table because every refresh overwrites QUALITY_LOG.
QUALITY_HISTORY = replace(QUALITY_LOG, name="audit.quality_history")


def build_order_row_checks(as_of: datetime) -> list[Check]:
    """Build the standard row-level checks for orders."""
    orders = RAW_ORDERS.name
    return [
        Check(orders, "NULL customer_id", not_null("customer_id")),
        Check(orders, "Negative amount", lower_bound("total_amount", 0)),
        Check(orders, "Future order_date", not_future("order_date", as_of)),
        Check(
            orders, "Invalid status", accepted_values("order_status", ORDER_STATUSES)
        ),
    ]


def build_standard_checks(as_of: datetime) -> list[Check]:
    """Build the twelve standard checks, named and ordered as they appear in the log."""
    orders = RAW_ORDERS.name
    sales = RAW_SALES.name
    purchases = RAW_PURCHASES.name
    return [
        *build_order_row_checks(as_of),
        Check(orders, "Duplicate order_id", unique("order_id")),
        Check(sales, "NULL order_id", not_null("order_id")),
        Check(sales, "Orphaned order_id", references("order_id", orders, "order_id")),
        Check(sales, "Zero/neg quantity", lower_bound("quantity", 0, strict=True)),
        Check(sales, "Negative net_amount", lower_bound("net_amount", 0)),
        Check(purchases, "NULL supplier_id", not_null("supplier_id")),
        Check(
            purchases,
            "Invalid status",
            accepted_values("purchase_status", PURCHASE_STATUSES),
        ),
        Check(purchases, "Negative cost", lower_bound("total_cost", 0)),
    ]


def read_raw_tables(source: TableSource) -> dict[str, DataFrame]:
    """Read the three raw tables, keyed by the table names used in the log."""
    return {table.name: source.read(table) for table in RAW_TABLES}


def log_checks(
    warehouse: Warehouse, tables: Mapping[str, DataFrame], as_of: datetime
) -> str:
    """Run the standard checks, overwrite the log with the results, and return the new run ID."""
    run_id = str(uuid.uuid4())
    warehouse.replace(QUALITY_LOG, _run_standard_checks(tables, run_id, as_of))
    return run_id


def append_to_history(
    warehouse: Warehouse, tables: Mapping[str, DataFrame], as_of: datetime
) -> None:
    """Append check results for rows ingested by `as_of`. Idempotent for a given `as_of`."""
    snapshots = {name: df.filter(arrived_by(as_of)) for name, df in tables.items()}
    results = _run_standard_checks(snapshots, str(uuid.uuid4()), as_of)
    warehouse.append(QUALITY_HISTORY, results, as_of.isoformat())


def summarise_by_status(log: DataFrame, run_id: str) -> DataFrame:
    """Return the check count `n` per status for one run."""
    return (
        log.filter(col("run_id") == run_id).groupBy("status").agg(count("*").alias("n"))
    )


def summarise_by_type(log: DataFrame) -> DataFrame:
    """Return the count of logged `checks`, grouped and sorted by type and status."""
    group_keys = ["check_type", "status"]
    return log.groupBy(*group_keys).agg(count("*").alias("checks")).orderBy(*group_keys)


def compute_pass_rate_changes(log: DataFrame) -> DataFrame:
    """Return each logged check with its change in pass rate since the previous run."""
    window = Window.partitionBy("table_name", "check_name").orderBy("logged_at")
    change = (col("pass_rate") - lag("pass_rate").over(window)).cast(PASS_RATE_TYPE)
    check_columns = ["logged_at", "table_name", "check_name", "run_id"]
    result_columns = ["total_records", "failed_records", "pass_rate", "status"]
    return log.select(*check_columns, *result_columns, change.alias("pass_rate_change"))


def _run_standard_checks(
    tables: Mapping[str, DataFrame], run_id: str, as_of: datetime
) -> DataFrame:
    """Return a run's twelve log rows in a single partition so they are written as one file."""
    return run_checks(tables, build_standard_checks(as_of), run_id, as_of).repartition(
        1
    )
