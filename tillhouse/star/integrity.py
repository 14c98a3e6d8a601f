"""Check a stored star schema against the key constraints that Parquet cannot enforce."""

from pyspark.sql import DataFrame

from tillhouse.quality.checks import (
    Check,
    with_check_status,
    measure,
    references,
    unique,
)
from tillhouse.sources.tables import TableSource
from tillhouse.star.tables import DIM_DATE, PARENT_TABLES, STAR_TABLES


def build_key_checks() -> list[Check]:
    """Build primary key uniqueness checks for every table and foreign key checks for the facts."""
    checks = [
        Check(t.name, f"Duplicate {t.id_column}", unique(t.id_column))
        for t in STAR_TABLES
    ]
    for fact, parents in PARENT_TABLES.items():
        foreign_keys = {parent.id_column: parent for parent in parents}
        foreign_keys |= {
            name: DIM_DATE for name in fact.columns if name.endswith("_date_key")
        }
        checks += [
            Check(
                fact.name,
                f"Orphaned {key}",
                references(key, parent.name, parent.id_column),
            )
            for key, parent in foreign_keys.items()
        ]
    return checks


def check_star_integrity(source: TableSource) -> DataFrame:
    """Run the key checks and return one row per check with its status.

    After a build, only date key checks can fail. Those failures are facts dated outside the date
    dimension, which the daily and monthly marts exclude.
    """
    tables = {table.name: source.read(table) for table in STAR_TABLES}
    return with_check_status(measure(tables, dict(enumerate(build_key_checks())))).drop(
        "check_no"
    )
