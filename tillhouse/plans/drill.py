"""Failure drills that verify tables stay correct when a stage is interrupted or times out."""

from datetime import datetime, timedelta
from functools import partial
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, java_method, lit, when

from tillhouse.functions.dates import timestamp_ntz_lit
from tillhouse.operators.joins import union_all
from tillhouse.operators.lineage import scratch_table
from tillhouse.plans.refresh import (
    RAW_STAGE,
    SEMANTIC_STAGE,
    SILVER_STAGE,
    STAGES,
    WAREHOUSE_TABLES,
    StageFailedError,
    refresh_with_retry,
    run_stage,
)
from tillhouse.sources.extract import FilteredSource
from tillhouse.sources.reports import compute_control_totals
from tillhouse.sources.tables import Table, TableSource
from tillhouse.sources.warehouse import Warehouse

_SHORT_TIMEOUT = timedelta(seconds=1)
_STALL_MILLISECONDS = 60_000


class InterruptedWarehouse(Warehouse):
    """A warehouse that fails the first `stops` attempts to replace the `stop_at` table."""

    def __init__(
        self, spark: SparkSession, root: str | None, stop_at: Table, stops: int = 1
    ):
        super().__init__(spark, root)
        self._stop_at = stop_at
        self._stops, self._attempts = stops, count()

    def replace(
        self, table: Table, df: DataFrame, as_of: datetime | None = None
    ) -> DataFrame:
        if table is self._stop_at and next(self._attempts) < self._stops:
            raise InterruptedError(
                f"the drill stops the run before {table.name} is stored"
            )
        return super().replace(table, df, as_of)


class StalledWarehouse(Warehouse):
    """A warehouse in which a Spark task hangs for a minute before any table is replaced."""

    def replace(
        self, table: Table, df: DataFrame, as_of: datetime | None = None
    ) -> DataFrame:
        delay_ms = lit(_STALL_MILLISECONDS).cast("long")
        sleep = java_method(lit("java.lang.Thread"), lit("sleep"), delay_ms)
        self.spark.range(1, numPartitions=1).select(sleep).collect()
        return super().replace(table, df, as_of)


def run_stage_drill(
    warehouse: Warehouse, source: TableSource, as_of: datetime
) -> DataFrame:
    """Update last month's warehouse stage by stage, reporting control totals after each run.

    The initial full refresh is followed by the raw load, a mart build on the stale star schema,
    a star build that times out, a successful star build, and a final mart build.
    """
    previous_source = FilteredSource(
        source, col("ingested_at") < timestamp_ntz_lit(as_of.date().replace(day=1))
    )
    stalled = StalledWarehouse(warehouse.spark, warehouse.root)
    runs = [
        partial(refresh_with_retry, warehouse, previous_source, as_of),
        partial(run_stage, RAW_STAGE, warehouse, as_of, source=source),
        partial(run_stage, SEMANTIC_STAGE, warehouse, as_of),
        partial(run_stage, SILVER_STAGE, stalled, as_of, _SHORT_TIMEOUT),
        partial(run_stage, SILVER_STAGE, warehouse, as_of),
        partial(run_stage, SEMANTIC_STAGE, warehouse, as_of),
    ]
    reports = []
    for run_no, run in enumerate(runs, start=1):
        outcome = "succeeded"
        try:
            run(pause=timedelta(0))
        except StageFailedError as error:
            if not error.timed_out:
                raise
            outcome = "timed_out"
        totals = scratch_table(compute_control_totals(warehouse, WAREHOUSE_TABLES))
        reports.append(
            totals.withColumns({"run_no": lit(run_no), "outcome": lit(outcome)})
        )
    return union_all(reports).select("run_no", "tbl", "outcome", "n", "control_total")


def run_recovery_drill(
    warehouse: InterruptedWarehouse, source: TableSource, as_of: datetime
) -> DataFrame:
    """Run an interrupted refresh with retries and report each table's totals and stage attempts."""
    journal = refresh_with_retry(warehouse, source, as_of, pause=timedelta(0))
    return compute_control_totals(warehouse, WAREHOUSE_TABLES).select(
        "tbl",
        _lookup_stage_value([stage.number for stage in STAGES]).alias("stage"),
        _lookup_stage_value([journal.attempts(stage) for stage in STAGES]).alias(
            "stage_attempts"
        ),
        "n",
        "control_total",
    )


def _lookup_stage_value(values: list[int]) -> Column:
    return coalesce(
        *(
            when(col("tbl").isin([table.name for table in stage.tables]), value)
            for stage, value in zip(STAGES, values, strict=True)
        )
    )
