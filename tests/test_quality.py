from decimal import ROUND_HALF_UP, Decimal
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, count_if

from tests.support import (
    to_sorted_lines,
    bag,
    create_df,
    read_records,
    create_table_df,
    write_extract,
)
from tillhouse.quality import checks, jobs, spellings
from tillhouse.quality.checks import Check, CountRule
from tillhouse.quality.cleanse import booked_orders
from tillhouse.quality.log import QUALITY_HISTORY, summarise_by_status
from tillhouse.quality.rejects import QUARANTINE_TABLES
from tillhouse.quality.rules import run_rules
from tillhouse.settings import EXTRACT_TIME
from tillhouse.sources.extract import Extract, source_name
from tillhouse.sources.schemas import QUALITY_RULES, RAW_ORDERS, RAW_SALES, RAW_TABLES


def test_check_status_at_threshold_boundaries(spark):
    cases = [(0, 0), (10, 1), (11, 1), (128, 3)]
    counts_df = create_df(spark, "total_records long, failed_records long", cases)
    assert to_sorted_lines(checks.with_check_status(counts_df)) == [
        "1 0 100.0000 PASS",
        "10 1 90.0000 FAIL",
        "11 1 90.9091 WARN",
        "128 3 97.6563 WARN",
    ]


@pytest.mark.parametrize(
    ("parent_keys", "orphans"), [([1], 2), ([1, 1, None], 2), ([None], 3), ([], 4)]
)
def test_referential_integrity_check_counts_orphans(spark, parent_keys, orphans):
    tables = {
        "child": create_df(spark, "key int", [(1,), (2,), (2,), (None,)]),
        "parent": create_df(spark, "id long", [(key,) for key in parent_keys]),
    }
    check = Check("child", "orphans", checks.references("key", "parent", "id"))
    counts_df = checks.measure(tables, {1: check})
    assert to_sorted_lines(counts_df, "total_records", "failed_records") == [
        f"4 {orphans}"
    ]


def test_check_accepts_custom_aggregate(spark):
    parity_check = Check(
        "numbers", "odd", CountRule("Parity", count_if(col("id") % 2 == 1))
    )
    log_df = checks.run_checks(
        {"numbers": spark.range(5)}, [parity_check], "run", EXTRACT_TIME
    )
    assert to_sorted_lines(
        log_df, "log_id", "run_id", "check_type", "failed_records"
    ) == ["1 run Parity 2"]


def test_history_has_one_run_id_per_run_and_is_idempotent(
    spark, awkward_extract, warehouse
):
    first_result = bag(jobs.quality_log_history(spark, awkward_extract, warehouse.root))
    history_df = jobs.quality_log_history(spark, awkward_extract, warehouse.root)
    assert bag(history_df) == first_result

    rows_per_run = bag(history_df.select("run_id"))
    assert list(rows_per_run.values()) == [12, 12, 12]
    summary_df = summarise_by_status(
        warehouse.read(QUALITY_HISTORY), *next(iter(rows_per_run))
    )
    assert sum(row.n for row in summary_df.collect()) == 12


def test_quarantined_and_booked_orders_reconcile_to_raw_table(
    spark, awkward_extract, warehouse
):
    jobs.silver_rejects(spark, awkward_extract, warehouse.root)
    orders_df = Extract(spark, awkward_extract).read(RAW_ORDERS)
    rejected_df = warehouse.read(QUARANTINE_TABLES[RAW_ORDERS]).drop("reason")
    assert bag(rejected_df) + bag(booked_orders(orders_df, EXTRACT_TIME)) == bag(
        orders_df
    )


def test_declared_rules_match_reference_implementation(spark, sample_extract):
    tables = {
        source_name(table): read_records(sample_extract, table) for table in RAW_TABLES
    }

    def compute_expected_result(rule):
        rows = tables[rule["table_name"]]
        kind = rule["rule_kind"]
        missing_bound = kind in ("at_least", "above") and rule["lower_bound"] is None
        if missing_bound or rule["column_name"] not in rows[0]:
            return (None, None, None, "INVALID")
        non_null_values = [
            row[rule["column_name"]]
            for row in rows
            if row[rule["column_name"]] is not None
        ]
        parent_keys = {
            row[rule["parent_column"]] for row in tables.get(rule["parent_table"], [])
        }
        failed_count = {
            "not_null": lambda: len(rows) - len(non_null_values),
            "unique": lambda: len(rows) - len(set(non_null_values)),
            "at_least": lambda: sum(
                value < rule["lower_bound"] for value in non_null_values
            ),
            "above": lambda: sum(
                value <= rule["lower_bound"] for value in non_null_values
            ),
            "not_future": lambda: sum(
                value > EXTRACT_TIME for value in non_null_values
            ),
            "accepted_values": lambda: sum(
                value not in rule["accepted"] for value in non_null_values
            ),
            "references": lambda: sum(
                value not in parent_keys for value in non_null_values
            ),
        }[kind]()
        pass_rate = Decimal(100) * (len(rows) - failed_count) / len(rows)
        rounded_rate = pass_rate.quantize(Decimal("0.0001"), ROUND_HALF_UP)
        status = (
            "PASS"
            if not failed_count
            else "WARN" if failed_count * 10 < len(rows) else "FAIL"
        )
        return (len(rows), failed_count, rounded_rate, status)

    actual = {
        row[0]: row[4:]
        for row in jobs.quality_rule_checks(spark, sample_extract).collect()
    }
    rules = read_records(sample_extract, QUALITY_RULES)
    assert actual == {rule["rule_id"]: compute_expected_result(rule) for rule in rules}


SALES_REFERENCE_RULE = dict(rule_kind="references", parent_table="raw_sales")
INVALID_RULES = [
    dict(table_name="raw_nothing", column_name="sale_id", rule_kind="not_null"),
    dict(column_name="SALE_ID", rule_kind="not_null"),
    dict(column_name="sale_id", rule_kind="Unique"),
    dict(column_name="quantity", rule_kind="above"),
    dict(column_name="region", rule_kind="at_least", lower_bound="0"),
    dict(column_name="quantity", rule_kind="not_future"),
    dict(column_name="quantity", rule_kind="accepted_values", accepted=["1"]),
    dict(column_name="region", rule_kind="accepted_values"),
    dict(column_name="region", **SALES_REFERENCE_RULE),
    dict(column_name="region", **SALES_REFERENCE_RULE, parent_column="quantity"),
]


def get_rule_results(spark, rules: list[dict]) -> list[str]:
    sales_rows = [
        dict(sale_id="1", region="North", quantity=1, unit_price="1"),
        dict(sale_id="2", region="north", quantity=2),
        dict(sale_id="3"),
    ]
    rule_rows = [
        {"rule_id": n, "table_name": "raw_sales", **rule}
        for n, rule in enumerate(rules)
    ]
    tables = {"raw_sales": create_table_df(spark, RAW_SALES, sales_rows)}
    result_df = run_rules(
        tables, create_table_df(spark, QUALITY_RULES, rule_rows), EXTRACT_TIME
    )
    return [
        f"{row.failed_records} {row.status}"
        for row in result_df.orderBy("rule_id").collect()
    ]


def test_every_rule_gets_a_result_across_multiple_batches(spark, monkeypatch):
    monkeypatch.setattr("tillhouse.quality.rules.RULES_PER_BATCH", 2)
    bound_rules = [
        dict(column_name="quantity", rule_kind="above", lower_bound=n) for n in range(5)
    ]
    unknown_rules = [dict(column_name="quantity", rule_kind="odd")] * 10_000
    expected_valid = ["0 PASS", "1 FAIL", "2 FAIL", "2 FAIL", "2 FAIL"]
    assert (
        get_rule_results(spark, unknown_rules + bound_rules)
        == ["None INVALID"] * 10_000 + expected_valid
    )


def test_ids_are_conformed_to_normalised_or_most_frequent_variant(
    spark, tmp_path, warehouse
):
    store_ids = [
        "s1",
        "s1",
        "\u00a0S1\t",
        "s2",
        "S2 ",
        "s3 ",
        "s3 ",
        "s3",
        " ",
        "",
        None,
        "é",
        "É",
    ]
    tables = {
        RAW_ORDERS: [dict(order_id="S2", store_id=store_id) for store_id in store_ids],
        RAW_SALES: [dict(sale_id="l", order_id="s2", store_id="S1", region="s1")],
    }
    source = write_extract(tmp_path / "extract", tables)
    assert set(bag(jobs.conform_ids(spark, source, warehouse.root))) == {
        ("order_id", "s2", "S2", 0, 1, 0),
        ("store_id", "s1", "S1", 2, 0, 0),
        ("store_id", "\u00a0S1\t", "S1", 1, 0, 0),
        ("store_id", "s2", "S2 ", 1, 0, 0),
        ("store_id", "s3", "s3 ", 1, 0, 0),
    }

    conformed = SimpleNamespace(
        read=lambda table: warehouse.read(spellings.CONFORMED_TABLES[table])
    )
    assert conformed.read(RAW_ORDERS).count() == len(store_ids)
    assert to_sorted_lines(
        conformed.read(RAW_SALES), "sale_id", "order_id", "region"
    ) == ["l S2 s1"]
    assert spellings.id_repairs(conformed).isEmpty()


def test_invalid_rules_do_not_block_valid_rules(spark):
    edge_case_rules = [
        dict(
            column_name="region", rule_kind="accepted_values", accepted=["North", None]
        ),
        dict(column_name="region", rule_kind="accepted_values", accepted=[]),
        dict(column_name="quantity", rule_kind="at_least", lower_bound="1.01"),
        dict(column_name="region", rule_kind="unique"),
        dict(
            column_name="quantity", **SALES_REFERENCE_RULE, parent_column="unit_price"
        ),
    ]
    expected_invalid = ["None INVALID"] * len(INVALID_RULES)
    expected_valid = ["1 FAIL", "2 FAIL", "1 FAIL", "1 FAIL", "1 FAIL"]
    assert (
        get_rule_results(spark, INVALID_RULES + edge_case_rules)
        == expected_invalid + expected_valid
    )
    assert get_rule_results(spark, INVALID_RULES) == expected_invalid
    assert get_rule_results(spark, []) == []
