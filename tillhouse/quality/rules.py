"""User-defined data quality checks, configured in a rules table."""

from collections.abc import Mapping
from datetime import datetime
from itertools import islice

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, lit
from pyspark.sql.types import DataType, NumericType

from tillhouse.operators.joins import union_all
from tillhouse.operators.lineage import scratch_table
from tillhouse.quality import checks
from tillhouse.quality.checks import PASS_RATE_TYPE, Check, CountRule, ForeignKeyRule
from tillhouse.sources.tables import LONG, TEXT, TIMESTAMP, Table, conform_to_schema

_RESULT_COLUMNS = dict(
    total_records=LONG, failed_records=LONG, pass_rate=PASS_RATE_TYPE, status=TEXT
)

RULE_RESULTS = Table(
    "audit.rule_results",
    dict(
        rule_id=LONG,
        table_name=TEXT,
        column_name=TEXT,
        rule_kind=TEXT,
        **_RESULT_COLUMNS,
    ),
)

# Rules compile to query expressions. Each batch shares one query plan and its table scans.
RULES_PER_BATCH = 200


def run_rules(
    tables: Mapping[str, DataFrame], rules: DataFrame, as_of: datetime
) -> DataFrame:
    """Evaluate all rules. Rules that cannot run are marked INVALID and do not block the others."""
    valid_checks = (
        (row.rule_id, Check(row.table_name, row.rule_kind, rule))
        for row in rules.toLocalIterator()
        if (rule := parse_rule(row, tables, as_of))
    )
    counts = []
    while batch := dict(islice(valid_checks, RULES_PER_BATCH)):
        counts.append(scratch_table(checks.measure(tables, batch)))
    if counts:
        check_results = checks.with_check_status(union_all(counts))
        rule_metrics = check_results.select(
            col("check_no").alias("rule_id"), *_RESULT_COLUMNS
        )
        results = rules.join(rule_metrics, "rule_id", "left")
    else:
        results = rules.withColumns(dict.fromkeys(_RESULT_COLUMNS, lit(None)))
    return conform_to_schema(results, RULE_RESULTS).fillna({"status": "INVALID"})


def parse_rule(
    row: Row, tables: Mapping[str, DataFrame], as_of: datetime
) -> CountRule | ForeignKeyRule | None:
    """Parse a row into a rule, or return None if a name, parameter or column type is invalid."""
    column = row.column_name
    data_type = _get_column_type(tables, row.table_name, column)
    if data_type is None:
        return None
    is_numeric = isinstance(data_type, NumericType)

    match row.rule_kind:
        case "not_null":
            return checks.not_null(column)
        case "unique":
            return checks.unique(column)
        case "at_least" | "above" if is_numeric and row.lower_bound is not None:
            return checks.lower_bound(
                column, row.lower_bound, strict=row.rule_kind == "above"
            )
        case "not_future" if data_type == TIMESTAMP:
            return checks.not_future(column, as_of)
        case "accepted_values" if data_type == TEXT and row.accepted is not None:
            accepted = [value for value in row.accepted if value is not None]
            return checks.accepted_values(column, accepted)
        case "references":
            parent_type = _get_column_type(tables, row.parent_table, row.parent_column)
            if parent_type == data_type or (
                is_numeric and isinstance(parent_type, NumericType)
            ):
                return checks.references(column, row.parent_table, row.parent_column)
    return None


def _get_column_type(
    tables: Mapping[str, DataFrame], table: str, column: str
) -> DataType | None:
    if table in tables and column in tables[table].columns:
        return tables[table].schema[column].dataType
    return None
