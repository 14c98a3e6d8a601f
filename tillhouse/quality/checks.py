"""Declarative data quality checks for any table, evaluated within the query plan.

Nulls fail only `not_null` and `unique`. The cleansing filters are stricter, so passing every check
is not the same as being loaded into the star schema.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    inline,
    isnull,
    lit,
    struct,
    when,
)
from pyspark.sql.types import DecimalType

from tillhouse.functions.dates import timestamp_ntz_lit
from tillhouse.functions.money import percentage
from tillhouse.operators.joins import union_all

PASS_RATE_TYPE = DecimalType(8, 4)

# A check is marked FAIL at or above this failure rate, and WARN at any lower non-zero rate.
FAIL_THRESHOLD_PERCENT = 10


@dataclass(frozen=True, eq=False)
class CountRule:
    """A single-table rule. `failures` is an aggregate expression that counts failing rows."""

    check_type: str
    failures: Column


@dataclass(frozen=True)
class ForeignKeyRule:
    """A referential integrity rule: each value of `column` must exist in the parent column."""

    column: str
    parent: str
    parent_column: str
    check_type: str = "Ref. Integrity"


@dataclass(frozen=True)
class Check:
    """A named rule applied to a table."""

    table: str
    name: str
    rule: CountRule | ForeignKeyRule


def not_null(column: str) -> CountRule:
    """Build a rule that flags null values."""
    return CountRule("Completeness", count_if(isnull(column)))


def lower_bound(column: str, bound: int | Decimal, strict: bool = False) -> CountRule:
    """Build a rule that flags values below `bound`, or at or below it if `strict`."""
    value = col(column)
    return CountRule("Validity", count_if(value <= bound if strict else value < bound))


def not_future(column: str, as_of: datetime) -> CountRule:
    """Build a rule that flags timestamps after `as_of`."""
    return CountRule("Validity", count_if(col(column) > timestamp_ntz_lit(as_of)))


def accepted_values(column: str, values: Sequence[str]) -> CountRule:
    """Build a rule that flags non-null values that are not in `values`."""
    value = col(column)
    return CountRule("Validity", count_if(value.isNotNull() & ~value.isin(*values)))


def unique(column: str) -> CountRule:
    """Build a rule that flags all nulls and any duplicates after a value's first occurrence."""
    return CountRule("Uniqueness", count("*") - count_distinct(column))


def references(column: str, parent: str, parent_column: str) -> ForeignKeyRule:
    """Build a rule that flags orphaned keys. If the parent table is empty, every row fails."""
    return ForeignKeyRule(column, parent, parent_column)


def measure(tables: Mapping[str, DataFrame], checks: Mapping[int, Check]) -> DataFrame:
    """Count total and failed records for one or more checks, keyed by check number.

    Count rules on the same table share one scan. Each foreign key rule shuffles distinct keys once.
    """
    results = []
    entries_by_table = defaultdict(list)
    for check_no, check in checks.items():
        if isinstance(check.rule, ForeignKeyRule):
            results.append(_count_orphans(tables, check_no, check))
        else:
            entries_by_table[check.table].append(
                _entry(check_no, check, count("*"), check.rule.failures)
            )
    for table_name, entries in entries_by_table.items():
        aggregated = tables[table_name].agg(array(*entries).alias("entries"))
        results.append(aggregated.select(inline("entries")))
    return union_all(results)


def with_check_status(counts: DataFrame) -> DataFrame:
    """Add `pass_rate` and `status` columns derived from `total_records` and `failed_records`.

    An empty table is logged as one passing record.
    """
    total = col("total_records")
    failed = col("failed_records")
    status = (
        when(failed == 0, "PASS")
        .when(failed * 100 < total * FAIL_THRESHOLD_PERCENT, "WARN")
        .otherwise("FAIL")
    )
    return counts.withColumn("total_records", greatest(total, lit(1))).withColumns(
        {
            "pass_rate": percentage(total - failed, total, PASS_RATE_TYPE),
            "status": status,
        }
    )


def run_checks(
    tables: Mapping[str, DataFrame],
    checks: Sequence[Check],
    run_id: str,
    as_of: datetime,
) -> DataFrame:
    """Run the checks and return one log row per check, with `log_id` numbered from 1."""
    results = with_check_status(measure(tables, dict(enumerate(checks, start=1))))
    run_metadata = {"run_id": lit(run_id), "logged_at": timestamp_ntz_lit(as_of)}
    return results.withColumnRenamed("check_no", "log_id").withColumns(run_metadata)


def _count_orphans(
    tables: Mapping[str, DataFrame], check_no: int, check: Check
) -> DataFrame:
    """Count orphaned rows with a union and group-by, avoiding a join and reducing hot keys early."""
    rule = check.rule
    child_keys = tables[check.table].select(rule.column, lit(1), lit(0))
    parent_keys = tables[rule.parent].select(rule.parent_column, lit(0), lit(1))
    key_counts = (
        child_keys.union(parent_keys)
        .toDF("key", "children", "parents")
        .groupBy("key")
        .agg(F.sum("children").alias("children"), F.sum("parents").alias("parents"))
    )
    is_orphan = col("key").isNotNull() & (col("parents") == 0)
    total = coalesce(F.sum("children"), lit(0))
    orphan_count = F.sum(when(is_orphan, col("children")).otherwise(0))
    failed = when(F.sum("parents") > 0, orphan_count).otherwise(total)
    return key_counts.agg(_entry(check_no, check, total, failed).alias("entry")).select(
        "entry.*"
    )


def _entry(check_no: int, check: Check, total: Column, failed: Column) -> Column:
    return struct(
        lit(check_no).cast("long").alias("check_no"),
        lit(check.table).alias("table_name"),
        lit(check.name).alias("check_name"),
        lit(check.rule.check_type).alias("check_type"),
        total.alias("total_records"),
        failed.alias("failed_records"),
    )
