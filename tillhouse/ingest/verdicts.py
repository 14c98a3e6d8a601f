"""Shared parser helpers for validating text records and routing them by verdict."""

from collections.abc import Mapping
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, when

from tillhouse.operators.joins import skew_safe_join
from tillhouse.operators.parallel import run_concurrently
from tillhouse.sources.tables import Table
from tillhouse.sources.warehouse import Warehouse

ACCEPTED = "accepted"


def parse_timestamp(text: Column, separator: str) -> Column:
    """Parse `yyyy-MM-dd<separator>HH:mm:ss`; return null for other formats and invalid dates."""
    pattern = rf"\A(?!0000)\d{{4}}-\d\d-\d\d{separator}\d\d:\d\d:\d\d\z"
    return when(text.rlike(pattern), text.try_cast("timestamp_ntz"))


def with_verdict(
    records: DataFrame,
    raw: Table,
    *,
    text: str,
    malformed: Column,
    given: Mapping[str, Column],
) -> DataFrame:
    """Add a validation verdict to records with a source `text` column and `raw`'s typed columns.

    `given` maps column names to whether the source supplied a value. If it did but the typed column
    is null, the conversion failed. The source text is set to null for accepted records, and the
    typed columns are set to null for rejected records.
    """
    cast_failures = [has_value & isnull(name) for name, has_value in given.items()]
    verdict = (
        when(malformed, "malformed")
        .when(reduce(or_, cast_failures), "bad_value")
        .when(isnull(raw.id_column), "missing_id")
        .otherwise(ACCEPTED)
    )
    is_accepted = col("verdict") == ACCEPTED
    output_cols = {
        name: when(is_accepted, col(name)) for name in raw.columns_except("ingested_at")
    }
    output_cols[text] = when(~is_accepted, col(text))
    return records.withColumn("verdict", verdict).withColumns(output_cols)


def filter_new_records(
    warehouse: Warehouse, records: DataFrame, intake: Table, load_id: str
) -> DataFrame:
    """Return records whose ID was not written to the `intake` table by an earlier load."""
    existing_ids = warehouse.read_before(intake, load_id).select(intake.id_column)
    return skew_safe_join(records, existing_ids, intake.id_column, how="left_anti")


def write_by_verdict(
    warehouse: Warehouse,
    parsed: DataFrame,
    load_id: str,
    *,
    intake: Table,
    raw: Table,
    quarantine: Table,
) -> None:
    """Append all records to `intake`, then route each to `raw` or `quarantine` by its verdict.

    Also backfills any earlier load that was interrupted between these writes.
    """
    warehouse.append(intake, parsed, load_id)

    def copy_pending_loads(table: Table, condition: Column) -> None:
        copied_load_ids = set(warehouse.load_ids(table))
        for intake_load_id in warehouse.load_ids(intake):
            if intake_load_id not in copied_load_ids:
                df = warehouse.read_load(intake, intake_load_id).filter(condition)
                warehouse.append(
                    table, df.withColumn("ingested_at", df.received_at), intake_load_id
                )

    is_accepted = col("verdict") == ACCEPTED
    tasks = [
        partial(copy_pending_loads, raw, is_accepted),
        partial(copy_pending_loads, quarantine, ~is_accepted),
    ]
    run_concurrently(warehouse.spark, tasks)
