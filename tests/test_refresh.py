"""Test the full refresh: output tables, failure recovery, reruns and concurrent runs."""

import shutil
import time
from datetime import timedelta
from decimal import ROUND_HALF_UP, Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, greatest, lit

from tests.support import (
    to_sorted_lines,
    assert_matches_definition,
    bag,
    read_records,
    run_sql,
    write_extract,
)
from tillhouse.definitions import load_definition
from tillhouse.ingest import jobs as ingest_jobs
from tillhouse.marts import jobs as mart_jobs
from tillhouse.marts.tables import SALES_VS_PURCHASES, STORE_PERFORMANCE, TOP_PRODUCTS
from tillhouse.plans import jobs
from tillhouse.plans.drill import InterruptedWarehouse, StalledWarehouse
from tillhouse.plans.refresh import (
    RAW_STAGE,
    SILVER_STAGE,
    STAGES,
    WAREHOUSE_TABLES,
    StageFailedError,
    refresh,
    refresh_with_retry,
    run_stage,
)
from tillhouse.quality import jobs as quality_jobs
from tillhouse.quality.log import QUALITY_LOG
from tillhouse.settings import EXTRACT_TIME
from tillhouse.sources.extract import Extract
from tillhouse.sources.folders import LockHeldError
from tillhouse.sources.reports import compute_control_totals
from tillhouse.sources.schemas import RAW_ORDERS, RAW_PURCHASES, RAW_SALES, RAW_TABLES
from tillhouse.sources.warehouse import LAYERS, Warehouse
from tillhouse.star import jobs as star_jobs
from tillhouse.star.export import SALES_EXPORT
from tillhouse.star.integrity import check_star_integrity
from tillhouse.star.tables import DIM_DATE, DIM_STORE, FACT_ORDERS, FACT_SALES, FACTS


@pytest.fixture(scope="module")
def expected_report(awkward_extract, tmp_path_factory) -> set:
    """Run the three stages' SQL definitions on an extract with independently derived amounts."""
    tables = {table: read_records(awkward_extract, table) for table in RAW_TABLES}

    def compute_amount(quantity, price, discount_pct=Decimal(0)):
        if None not in (quantity, price, discount_pct):
            unrounded = quantity * price * (1 - discount_pct / 100)
            return unrounded.quantize(Decimal("0.01"), ROUND_HALF_UP)

    for line in tables[RAW_SALES]:
        line["net_amount"] = compute_amount(
            line["quantity"], line["unit_price"], line["discount_pct"]
        )
    for purchase in tables[RAW_PURCHASES]:
        purchase["total_cost"] = compute_amount(
            purchase["quantity"], purchase["unit_cost"]
        )
    derived_extract = write_extract(tmp_path_factory.mktemp("derived"), tables)
    stages = [
        "ingest/raw_layer_load",
        "plans/quality_silver_build",
        "plans/semantic_layer_refresh",
    ]
    return {
        row[:3]
        for stage in stages
        for row in run_sql(derived_extract, load_definition(stage))[1]
    }


@pytest.fixture(scope="module")
def refreshed(spark, awkward_extract, tmp_path_factory) -> Warehouse:
    target = str(tmp_path_factory.mktemp("refreshed"))
    jobs.warehouse_refresh(spark, awkward_extract, target)
    return Warehouse(spark, target)


@pytest.fixture
def copied(refreshed, warehouse) -> Warehouse:
    """Return a copy of the refreshed warehouse that a test can safely modify."""
    shutil.copytree(refreshed.root, warehouse.root)
    return warehouse


def get_failed_key_checks(warehouse: Warehouse) -> list[str]:
    failed_df = check_star_integrity(warehouse).filter(
        "failed_records > 0 AND check_name NOT LIKE '%date_key'"
    )
    return to_sorted_lines(failed_df, "table_name", "check_name")


def test_refresh_writes_all_tables_using_derived_amounts(refreshed, expected_report):
    assert len(expected_report) == 19
    assert (
        set(bag(compute_control_totals(refreshed, WAREHOUSE_TABLES))) == expected_report
    )
    assert all(Path(refreshed.root, layer).is_dir() for layer in LAYERS)


def test_parquet_files_match_declared_schemas(spark, refreshed):
    for table in WAREHOUSE_TABLES:
        assert spark.read.parquet(*refreshed.folders(table)).schema == table.schema


def test_fact_keys_are_dense_and_foreign_keys_resolve(refreshed):
    for fact in FACTS:
        keys = sorted(
            key for (key,) in refreshed.read(fact).select(fact.id_column).collect()
        )
        assert keys == list(range(1, len(keys) + 1))
    assert get_failed_key_checks(refreshed) == []


def test_dim_date_matches_definition(refreshed, awkward_extract):
    assert_matches_definition(
        refreshed.read(DIM_DATE), "star/dim_date", awkward_extract
    )


def test_key_checks_detect_out_of_range_dates_and_corrupted_keys(
    spark, awkward_extract, warehouse
):
    checks_df = star_jobs.star_key_checks(spark, awkward_extract, warehouse.root)
    out_of_range_df = warehouse.read(FACT_SALES).filter(
        ~col("sale_date_key").between(20230702, 20250630)
    )
    orphan_count = (
        checks_df.filter("check_name = 'Orphaned sale_date_key'").first().failed_records
    )
    assert orphan_count == out_of_range_df.count() > 0

    stores_df = warehouse.read(DIM_STORE)
    warehouse.replace(
        DIM_STORE, stores_df.withColumn("store_key", greatest("store_key", lit(2)))
    )
    assert get_failed_key_checks(warehouse) == [
        "silver.dim_store Duplicate store_key",
        *(
            f"silver.fact_{name} Orphaned store_key"
            for name in ("orders", "purchases", "sales")
        ),
    ]


def test_second_refresh_overwrites_all_previous_rows(
    spark, awkward_extract, empty_extract, tmp_path
):
    jobs.warehouse_refresh(spark, awkward_extract, str(tmp_path))
    report_df = jobs.warehouse_refresh(spark, empty_extract, str(tmp_path))
    non_empty_tables = to_sorted_lines(report_df.filter("n > 0"), "tbl", "n")
    assert non_empty_tables == ["audit.quality_log 12", "silver.dim_date 730"]


def test_restart_produces_same_tables_as_uninterrupted_run(
    spark, awkward_extract, expected_report, warehouse
):
    report_df = jobs.warehouse_restart(spark, awkward_extract, warehouse.root)
    assert set(bag(report_df.drop("stage", "stage_attempts"))) == expected_report
    assert bag(report_df.select("stage", "stage_attempts")) == {
        (1, 1): 3,
        (2, 2): 9,
        (3, 1): 7,
    }
    assert [
        len(warehouse.load_ids(t)) for t in (RAW_ORDERS, FACT_ORDERS, FACT_SALES)
    ] == [1, 2, 1]
    assert list(bag(warehouse.read(QUALITY_LOG).select("run_id")).values()) == [12]
    assert get_failed_key_checks(warehouse) == []


def test_another_process_can_resume_interrupted_run(spark, empty_extract, warehouse):
    source = Extract(spark, empty_extract)
    with pytest.raises(StageFailedError, match="stage 2") as exc_info:
        refresh(
            InterruptedWarehouse(spark, warehouse.root, FACT_SALES),
            source,
            EXTRACT_TIME,
            "a",
        )
    assert exc_info.value.stage == SILVER_STAGE and exc_info.value.can_retry
    assert warehouse.folders(FACT_ORDERS) and not warehouse.folders(TOP_PRODUCTS)

    journal = refresh(warehouse, source, EXTRACT_TIME, "a")
    assert [journal.attempts(stage) for stage in STAGES] == [1, 2, 1]


def test_retries_are_exhausted_after_second_failure(spark, empty_extract, warehouse):
    source = Extract(spark, empty_extract)
    failing_warehouse = InterruptedWarehouse(spark, warehouse.root, RAW_SALES, stops=2)
    with pytest.raises(StageFailedError, match="attempt 2 of 2"):
        refresh_with_retry(
            failing_warehouse, source, EXTRACT_TIME, "a", pause=timedelta(0)
        )
    with pytest.raises(StageFailedError):
        refresh(warehouse, source, EXTRACT_TIME, "a")
    assert not warehouse.folders(RAW_SALES) and not warehouse.folders(QUALITY_LOG)


def test_run_cannot_resume_after_another_run_has_written(
    spark, empty_extract, warehouse
):
    source = Extract(spark, empty_extract)
    failing_warehouse = InterruptedWarehouse(spark, warehouse.root, RAW_SALES, stops=2)
    for run_id in ("first", "second"):
        with pytest.raises(StageFailedError):
            refresh(failing_warehouse, source, EXTRACT_TIME, run_id)
    with pytest.raises(ValueError, match="cannot be resumed"):
        refresh(warehouse, source, EXTRACT_TIME, "first")


def test_null_id_fails_raw_stage(spark, warehouse, tmp_path):
    source = write_extract(tmp_path / "extract", {RAW_SALES: [{"order_id": "O1"}]})
    with pytest.raises(StageFailedError) as exc_info:
        jobs.warehouse_refresh(spark, source, warehouse.root)
    assert exc_info.value.stage == RAW_STAGE
    assert "raw.sales.sale_id is null" in str(exc_info.value.__cause__)


@pytest.mark.parametrize(
    "job",
    [
        jobs.warehouse_refresh,
        jobs.quality_silver_build,
        jobs.semantic_layer_refresh,
        jobs.warehouse_stage_runs,
        ingest_jobs.raw_layer_load,
        ingest_jobs.generate_orders,
        quality_jobs.quality_log,
        star_jobs.dim_store,
        mart_jobs.supplier_performance,
    ],
)
def test_warehouse_lock_prevents_concurrent_runs(spark, empty_extract, warehouse, job):
    with warehouse.locked(), pytest.raises(LockHeldError):
        job(spark, empty_extract, warehouse.root)
    assert len(warehouse.missing(WAREHOUSE_TABLES)) == 19


def test_rebuilding_dimension_rebuilds_dependent_facts_and_marts(
    spark, empty_extract, copied
):
    star_jobs.dim_customer(spark, empty_extract, copied.root)
    empty_tables = [
        table for table in (*FACTS, STORE_PERFORMANCE) if copied.read(table).isEmpty()
    ]
    assert {FACT_ORDERS, FACT_SALES, STORE_PERFORMANCE} <= set(empty_tables)


def test_marts_and_key_checks_reuse_existing_star_schema(
    spark, expected_report, copied
):
    mart_jobs.supplier_performance(spark, "no such extract", copied.root)
    assert set(bag(compute_control_totals(copied, WAREHOUSE_TABLES))) == expected_report

    copied.replace(DIM_STORE, copied.read(DIM_STORE).limit(0))
    checks_df = star_jobs.star_key_checks(spark, "no such extract", copied.root)
    assert (
        checks_df.filter(
            "check_name = 'Orphaned store_key' AND status = 'FAIL'"
        ).count()
        == 3
    )


def test_stage_timeout_cancels_jobs_on_both_attempts_and_commits_nothing(spark, copied):
    stalled_warehouse = StalledWarehouse(spark, copied.root)
    start_time = time.monotonic()
    with pytest.raises(StageFailedError, match="attempt 2 of 2") as exc_info:
        run_stage(
            SILVER_STAGE,
            stalled_warehouse,
            EXTRACT_TIME,
            timedelta(seconds=2),
            pause=timedelta(0),
        )
    while spark.sparkContext.statusTracker().getActiveJobsIds():
        time.sleep(0.1)
    assert exc_info.value.timed_out and time.monotonic() - start_time < 40
    assert {len(copied.load_ids(table)) for table in WAREHOUSE_TABLES} == {1}


def test_single_stage_run_replaces_only_its_own_tables(
    spark, awkward_extract, expected_report
):
    rows = jobs.warehouse_stage_runs(spark, awkward_extract).collect()
    runs = {
        n: {(r.tbl, r.n, r.control_total) for r in rows if r.run_no == n}
        for n in range(1, 7)
    }

    def get_expected_totals(*refreshed_layers: str) -> set:
        refreshed_totals = {
            row for row in expected_report if row[0].startswith(refreshed_layers)
        }
        return refreshed_totals | {
            row for row in runs[1] if not row[0].startswith(refreshed_layers)
        }

    assert len(rows) == 114 and runs[1] != runs[2] != runs[5] != runs[6]
    assert runs[2] == runs[3] == runs[4] == get_expected_totals("raw")
    assert (
        runs[5] == get_expected_totals("raw", "audit", "silver")
        and runs[6] == expected_report
    )
    assert {(r.run_no, r.outcome) for r in rows if r.outcome != "succeeded"} == {
        (4, "timed_out")
    }


def test_reconciliation_detects_missing_and_duplicated_amounts(
    spark, awkward_extract, copied
):
    def run_reconciliation() -> dict:
        rows = jobs.warehouse_reconciliation(
            spark, awkward_extract, copied.root
        ).collect()
        return {row.table_name: row for row in rows}

    baseline = run_reconciliation()
    assert {row[-2:] for row in baseline.values()} == {(0, 0)}
    sales_totals = baseline["raw.sales"]
    purchase_amount = baseline["raw.purchases"].mart_amount

    copied.replace(FACT_SALES, copied.read(FACT_SALES).limit(0))
    copied.append(SALES_VS_PURCHASES, copied.read(SALES_VS_PURCHASES), "again")
    assert {name: row[-2:] for name, row in run_reconciliation().items()} == {
        "raw.orders": (0, 0),
        "raw.sales": (sales_totals.fact_amount, -sales_totals.mart_amount),
        "raw.purchases": (0, -purchase_amount),
    }


def test_export_month_partitions_are_independently_readable(
    spark, awkward_extract, warehouse
):
    first_result = bag(
        star_jobs.sales_star_export(spark, awkward_extract, warehouse.root)
    )
    export_df = star_jobs.sales_star_export(spark, awkward_extract, warehouse.root)
    assert bag(export_df) == first_result

    (export_dir,) = warehouse.folders(SALES_EXPORT)
    partition_dirs = Path(export_dir).glob("sale_month=*")
    partition_counts = {
        path.name: pq.read_table(path).num_rows for path in partition_dirs
    }
    monthly_counts = export_df.groupBy("sale_month").count().collect()
    assert partition_counts == {
        f"sale_month={month}": count for month, count in monthly_counts
    }
    assert "sale_month=unknown" in partition_counts
