"""Jobs that validate and cleanse the raw tables."""

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillhouse.operators.joins import union_all
from tillhouse.operators.parallel import run_concurrently
from tillhouse.quality import cleanse, log, spellings
from tillhouse.quality.rejects import QUARANTINE_TABLES, get_rejected_rows
from tillhouse.quality.rules import RULE_RESULTS, run_rules
from tillhouse.settings import EXTRACT_TIME
from tillhouse.sources.extract import Extract, source_name
from tillhouse.sources.schemas import (
    QUALITY_RULES,
    RAW_ORDERS,
    RAW_PURCHASES,
    RAW_SALES,
    RAW_TABLES,
)
from tillhouse.sources.warehouse import Warehouse


def quality_log(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: datetime = EXTRACT_TIME,
) -> DataFrame:
    """Run the twelve standard checks and overwrite the log with one result row per check."""
    return _run_and_log_checks(spark, source, target, as_of)[0]


def quality_status_summary(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: datetime = EXTRACT_TIME,
) -> DataFrame:
    """Run and log the standard checks, and count them by status (PASS, WARN or FAIL)."""
    return log.summarise_by_status(*_run_and_log_checks(spark, source, target, as_of))


def quality_type_summary(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: datetime = EXTRACT_TIME,
) -> DataFrame:
    """Run and log the standard checks, and count them by type and status."""
    return log.summarise_by_type(quality_log(spark, source, target, as_of))


def quality_log_history(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: datetime = EXTRACT_TIME,
    lookback_months: int = 2,
) -> DataFrame:
    """Log the checks for recent month ends and `as_of`, and return the pass rate changes.

    Each run reads only the rows ingested by its run time.
    """
    run_times = [as_of]
    for _ in range(lookback_months):
        run_times.insert(0, run_times[0].replace(day=1) - timedelta(days=1))
    warehouse = Warehouse(spark, target)
    tables = log.read_raw_tables(Extract(spark, source))
    for run_time in run_times:
        log.append_to_history(warehouse, tables, run_time)
    return log.compute_pass_rate_changes(warehouse.read(log.QUALITY_HISTORY))


def quality_rule_checks(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: datetime = EXTRACT_TIME,
) -> DataFrame:
    """Run the user-defined checks in the rules table and write one result per rule."""
    extract = Extract(spark, source)
    tables = {source_name(table): extract.read(table) for table in RAW_TABLES}
    results = run_rules(tables, extract.read(QUALITY_RULES), as_of)
    return Warehouse(spark, target).replace(RULE_RESULTS, results)


def clean_orders(
    spark: SparkSession, source: str, as_of: datetime = EXTRACT_TIME
) -> DataFrame:
    """Return raw orders with a customer, valid status, non-negative total and no future date."""
    return cleanse.clean_orders(Extract(spark, source).read(RAW_ORDERS), as_of)


def clean_sales(spark: SparkSession, source: str) -> DataFrame:
    """Return raw sales lines with a positive quantity and a non-negative net amount."""
    return cleanse.clean_sales(Extract(spark, source).read(RAW_SALES))


def clean_purchases(spark: SparkSession, source: str) -> DataFrame:
    """Return raw purchases with a supplier, a valid status and a non-negative cost."""
    return cleanse.clean_purchases(Extract(spark, source).read(RAW_PURCHASES))


def silver_rejects(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: datetime = EXTRACT_TIME,
) -> DataFrame:
    """Quarantine raw rows rejected from the fact tables, and return their IDs and reasons."""
    warehouse = Warehouse(spark, target)
    rejected = get_rejected_rows(Extract(spark, source), as_of).items()
    writes = [
        partial(warehouse.replace, QUARANTINE_TABLES[raw], df) for raw, df in rejected
    ]
    run_concurrently(spark, writes)
    return union_all(
        warehouse.read(quarantine).select(
            lit(raw.name).alias("table_name"),
            col(raw.id_column).alias("record_id"),
            "reason",
        )
        for raw, quarantine in QUARANTINE_TABLES.items()
    )


def conform_ids(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write copies of the raw tables with standardised IDs, and return the corrections made."""
    with Warehouse(spark, target).locked() as warehouse:
        return spellings.write_conformed_tables(warehouse, Extract(spark, source))


def _run_and_log_checks(
    spark: SparkSession, source: str, target: str | None, as_of: datetime
) -> tuple[DataFrame, str]:
    with Warehouse(spark, target).locked() as warehouse:
        run_id = log.log_checks(
            warehouse, log.read_raw_tables(Extract(spark, source)), as_of
        )
        return warehouse.read(log.QUALITY_LOG), run_id
