"""Incremental merges match their SQL definitions after crashes, replays and out-of-order loads."""

import re
from datetime import date

import pytest

from tests.support import (
    CrashingWarehouse,
    RecordingWarehouse,
    to_sorted_lines,
    assert_matches_definition,
    assert_same_rows,
    bag,
    split_extract,
    create_table_df,
)
from tillhouse.definitions import load_definition
from tillhouse.functions.dates import format_timestamp
from tillhouse.incremental import customers, jobs, orders, products, sales
from tillhouse.settings import EXTRACT_TIME
from tillhouse.sources.extract import Extract, split_by_arrival
from tillhouse.sources.schemas import (
    CUSTOMER_PROFILES,
    ORDER_UPDATES,
    RAW_ORDERS,
    RAW_SALES,
)

CUTOFF_DATES = [date(2024, 3, 11), date(2025, 6, 1)]


@pytest.mark.parametrize(
    ("job", "crash_after"),
    [
        (jobs.orders_upsert, 2),
        (jobs.customer_history, 3),
        (jobs.dim_product_upsert, 2),
        (jobs.fact_sales_incremental, 4),
        (jobs.daily_sales_incremental, 7),
    ],
)
def test_rerun_recovers_from_crash(
    spark, awkward_extract, tmp_path, monkeypatch, job, crash_after
):
    crashing_warehouse = CrashingWarehouse(spark, str(tmp_path), crash_after)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(jobs, "Warehouse", lambda *_: crashing_warehouse)
        job(spark, awkward_extract)
    result = job(spark, awkward_extract, str(tmp_path))
    assert_matches_definition(result, f"incremental/{job.__name__}", awkward_extract)


@pytest.mark.parametrize(
    ("job", "tells_of_the_loads"),
    [
        (jobs.orders_upsert, []),
        (jobs.customer_history, []),
        (jobs.dim_product_upsert, ["product_key", "merge_action"]),
        (jobs.fact_sales_incremental, ["load_no", "waited"]),
        (jobs.daily_sales_incremental, ["last_load"]),
    ],
)
def test_merges_new_extract_and_ignores_replay(
    spark, awkward_extract, tmp_path, warehouse, job, tells_of_the_loads
):
    first, second = split_extract(tmp_path, awkward_extract)
    for source in (first, second, first):
        result = job(spark, source, warehouse.root).drop(*tells_of_the_loads)
    query = load_definition(f"incremental/{job.__name__}")
    assert_same_rows(
        result, f"SELECT {', '.join(result.columns)} FROM ({query})", awkward_extract
    )


def test_split_by_arrival_preserves_all_rows(spark, awkward_extract):
    orders_df = Extract(spark, awkward_extract).read(RAW_ORDERS)
    first, second, third = map(bag, split_by_arrival(orders_df, CUTOFF_DATES))
    assert first and second and first + second + third == bag(orders_df)


def test_order_merge_handles_out_of_order_and_duplicate_batches(
    spark, awkward_extract, warehouse
):
    read = Extract(spark, awkward_extract).read
    orders.load_initial_orders(warehouse, read(RAW_ORDERS), "start")
    first, second, third = split_by_arrival(read(ORDER_UPDATES), CUTOFF_DATES)
    for load_id, changes_df in enumerate([third, second, first, third]):
        orders.merge_order_changes(warehouse, changes_df, str(load_id))
    result = orders.current_orders(warehouse)
    assert_matches_definition(result, "incremental/orders_upsert", awkward_extract)
    assert warehouse.read_load(orders.CURRENT_ORDERS, "3").isEmpty()


def test_profiles_merge_from_out_of_order_and_duplicate_batches(
    spark, awkward_extract, warehouse
):
    profiles_df = Extract(spark, awkward_extract).read(CUSTOMER_PROFILES)
    first, second, third = split_by_arrival(profiles_df, CUTOFF_DATES)
    for load_id, batch_df in enumerate([third, second, first, third]):
        customers.merge_profiles(warehouse, batch_df, str(load_id))
    history_df = warehouse.read(customers.CUSTOMER_HISTORY)
    result = history_df.withColumn("valid_to", format_timestamp("valid_to"))
    assert_matches_definition(result, "incremental/customer_history", awkward_extract)


def test_product_surrogate_keys_are_stable_and_sequential(spark, warehouse):
    loads = [
        [("M", "10"), ("N", "1")],
        [("A", "5"), ("M", "10")],
        [(None, None), ("N", "2")],
    ]
    for load_id, load in enumerate(loads):
        lines = [
            dict(sale_id="L", product_id=p, quantity=1, unit_price=price)
            for p, price in load
        ]
        products.merge_products(
            warehouse, create_table_df(spark, RAW_SALES, lines), str(load_id)
        )
    result = products.stable_products(warehouse).drop("product_name", "category")
    assert to_sorted_lines(result) == [
        "1 M 10.00 unchanged",
        "2 N 1.50 updated",
        "3 A 5.00 unchanged",
        "4 None None inserted",
    ]


def test_late_order_loads_pending_line_and_recomputes_only_affected_day(
    spark, tmp_path, capsys
):
    warehouse = RecordingWarehouse(spark, str(tmp_path))
    order = dict(
        customer_id="C", store_id="S", order_status="SHIPPED", total_amount="9"
    )
    line = dict(sale_id="L", product_id="P", store_id="S", quantity=1, net_amount="9")
    lines = [
        {**line, "order_id": "prompt", "sale_date": "2025-01-01"},
        {**line, "order_id": "late", "sale_date": "2025-01-02"},
    ]
    for load_no, (order_id, new_lines) in enumerate(
        [("prompt", lines), ("late", [])], start=1
    ):
        headers = [{**order, "order_id": order_id, "order_date": "2025-01-01"}]
        batch = create_table_df(spark, RAW_ORDERS, headers), create_table_df(
            spark, RAW_SALES, new_lines
        )
        sales.load_sales(warehouse, *batch, str(load_no), EXTRACT_TIME)
        sales.recompute_affected_days(warehouse, str(load_no), EXTRACT_TIME)

    result = warehouse.read(sales.BOOKED_SALES)
    assert to_sorted_lines(result, "order_id", "load_no", "waited") == [
        "late 2 True",
        "prompt 1 False",
    ]
    assert to_sorted_lines(warehouse.read_load(sales.DAILY_SALES, "2")) == [
        "2025-01-02 1 1 9.00 2"
    ]

    warehouse.written[sales.DAILY_SALES].explain("formatted")
    filters = re.findall(r"PartitionFilters: (.*)", capsys.readouterr().out)
    assert len(filters) == 2 and all(
        re.search(r"sale_month\S* = 2025-01-01", f) for f in filters
    )


def test_incremental_load_prunes_history_before_join(spark, warehouse, monkeypatch):
    order = dict(
        customer_id="C",
        order_status="SHIPPED",
        total_amount="9",
        order_date="2025-01-01",
    )
    line = dict(
        sale_id="L", product_id="P", quantity=1, net_amount="9", sale_date="2025-01-01"
    )

    def load_batch(load_id: str, num_orders: int) -> None:
        keys = [dict(order_id=f"O{i}", store_id="S") for i in range(num_orders)]
        headers_df = create_table_df(spark, RAW_ORDERS, [order | key for key in keys])
        lines_df = create_table_df(spark, RAW_SALES, [line | key for key in keys])
        sales.load_sales(warehouse, headers_df, lines_df, load_id, EXTRACT_TIME)

    def join_spy(lines_df, headers_df, key):
        join_input_counts.append(lines_df.count() + headers_df.count())
        return lines_df.join(headers_df, key)

    join_input_counts = []
    load_batch("history", 2000)
    monkeypatch.setattr(sales, "many_to_many_join", join_spy)
    load_batch("resent", 20)
    assert warehouse.read_load(sales.BOOKED_SALES, "resent").count() == 3 * 20
    assert 5 * 20 <= sum(join_input_counts) < 200
