"""Verify that every job with a SQL definition returns the same rows as that SQL."""

import pytest

from tests.support import assert_matches_definition
from tillhouse.catalog import all_jobs, get_job_area

# Approximation, ML, sampling, data generation, parsing and pipeline scenario jobs.
# Every other job must have a SQL definition file.
JOBS_TESTED_SEPARATELY = """
    warehouse_refresh warehouse_restart warehouse_stage_runs warehouse_reconciliation
    refresh_changes sales_feed_ingest purchase_files_ingest generate_orders generate_sales
    generate_purchases quality_rule_checks star_key_checks stream_feed_store_revenue column_profile
    approx_hot_keys audit_sample approx_order_value_quantiles approx_active_customers
    replenishment_plan customer_segments repeat_order_model delivery_days_model
    store_demand_forecast product_recommendations product_category_model order_anomaly_scores
""".split()

JOBS_BY_DEFINITION = {
    f"{get_job_area(job)}/{name}": job
    for name, job in all_jobs().items()
    if name not in JOBS_TESTED_SEPARATELY
}


@pytest.mark.parametrize("name", JOBS_BY_DEFINITION)
def test_matches_sql_on_sample_extract(spark, sample_extract, name):
    assert_matches_definition(
        JOBS_BY_DEFINITION[name](spark, sample_extract), name, sample_extract
    )


@pytest.mark.usefixtures("spread_out")
@pytest.mark.parametrize("name", JOBS_BY_DEFINITION)
def test_matches_sql_on_edge_cases_across_partitions(spark, awkward_extract, name):
    assert_matches_definition(
        JOBS_BY_DEFINITION[name](spark, awkward_extract), name, awkward_extract
    )


@pytest.mark.parametrize("name", JOBS_BY_DEFINITION)
def test_matches_sql_on_empty_tables(spark, empty_extract, name):
    assert_matches_definition(
        JOBS_BY_DEFINITION[name](spark, empty_extract), name, empty_extract
    )
