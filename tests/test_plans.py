"""Test the properties of the jobs' physical plans that affect performance on large tables."""

import re

import pytest

from tillhouse.analytics.jobs import best_sellers_by_month
from tillhouse.audits.jobs import audit_sample, orphan_order_ids
from tillhouse.incremental.jobs import orders_deduplicate
from tillhouse.ingest.synthetic import generate_sales
from tillhouse.ingest.till_messages import parse_messages
from tillhouse.quality.checks import run_checks
from tillhouse.quality.jobs import clean_sales
from tillhouse.quality.log import read_raw_tables, build_standard_checks
from tillhouse.settings import EXTRACT_TIME
from tillhouse.sources.extract import Extract
from tillhouse.sources.schemas import SALES_FEED


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df, mode="formatted") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


def test_cleansing_filters_are_pushed_down(spark, sample_extract, plan_of):
    (pushed_filters,) = re.findall(
        r"PushedFilters: (.*)", plan_of(clean_sales(spark, sample_extract))
    )
    assert (
        "GreaterThan(quantity,0)" in pushed_filters
        and "GreaterThanOrEqual(net_amount,0.00)" in pushed_filters
    )


def test_unused_columns_are_pruned(spark, sample_extract, plan_of):
    scans = re.findall(
        r"ReadSchema: (.*)", plan_of(orphan_order_ids(spark, sample_extract))
    )
    columns = [re.findall(r"(\w+):", scan) for scan in scans]
    assert columns == [["order_id", "net_amount", "sale_date"], ["order_id"]]


def test_standard_checks_use_five_scans_and_no_join(spark, sample_extract, plan_of):
    tables = read_raw_tables(Extract(spark, sample_extract))
    plan = plan_of(
        run_checks(tables, build_standard_checks(EXTRACT_TIME), "run", EXTRACT_TIME)
    )
    assert plan.count("ReadSchema") == 5 and "Join" not in plan


def test_generate_sales_does_not_shuffle(spark, plan_of):
    assert "Exchange" not in plan_of(generate_sales(spark, 10**9, as_of=EXTRACT_TIME))


def test_json_payload_is_parsed_once(spark, sample_extract, plan_of):
    plan = plan_of(parse_messages(Extract(spark, sample_extract).read(SALES_FEED)))
    assert plan.count("from_json") == 1


def test_deduplication_uses_partial_aggregation_before_shuffle(
    spark, sample_extract, plan_of
):
    plan = plan_of(orders_deduplicate(spark, sample_extract))
    assert "partial_max" in plan and "Window" not in plan


@pytest.mark.parametrize("job", [best_sellers_by_month, audit_sample])
def test_top_n_limit_is_applied_before_shuffle(spark, sample_extract, plan_of, job):
    assert re.search(
        r"WindowGroupLimit .* Partial", plan_of(job(spark, sample_extract), "simple")
    )
