"""End-to-end warehouse tests on 22 synthetic rows, with hand-calculated expected results."""

from datetime import datetime

import pytest

from tests.support import to_sorted_lines, write_extract
from tillhouse.marts import tables as marts
from tillhouse.marts.build import build_mart
from tillhouse.plans.refresh import refresh
from tillhouse.quality.log import QUALITY_LOG
from tillhouse.sources.extract import Extract
from tillhouse.sources.schemas import RAW_ORDERS, RAW_PURCHASES, RAW_SALES
from tillhouse.sources.warehouse import Warehouse
from tillhouse.star import tables as star

AS_OF = datetime(2024, 3, 31, 12)

# Format: column names, a blank line, then the rows. A dash represents null.
ORDERS = """
order_id customer_id order_date order_status total_amount store_id

O1 C1 2024-01-06 DELIVERED 100  A
O2 C1 2024-02-10 SHIPPED   400  A
O3 C2 2024-02-10 PENDING   5000 B
O4 -  2024-02-11 PENDING   10   A
O5 C3 2024-02-11 PENDING   -5   A
O6 C3 2024-04-02 PENDING   10   A
O7 C3 2024-02-11 UNKNOWN   10   A
O8 C3 2024-02-11 -         10   C
"""
SALES = """
sale_id order_id product_id product_name category
quantity unit_price discount_pct sale_date store_id

L1 O1 P1 Mouse Accessories 2  10 0  2024-02-10 A
L2 O1 P2 Disk  Storage     1  50 10 2024-02-10 B
L3 O2 P1 Cable Electronics 3  20 0  2024-02-10 A
L4 O9 P1 Cable Electronics 1  30 0  2024-02-11 A
L5 -  P2 Disk  Storage     1  50 0  2024-02-11 A
L6 O4 P2 Disk  Storage     1  50 0  2024-02-11 A
L7 O2 P3 Hub   Networking  -1 5  0  2024-02-11 A
"""
PURCHASES = """
purchase_id supplier_id product_id quantity unit_cost
purchase_date actual_delivery purchase_status store_id

U1 V1 P1 100 10 2024-02-01T23:00 2024-02-15T01:00 DELIVERED A
U2 V1 P2 1   30 2024-03-01       2024-03-16       DELIVERED A
U3 V2 P2 2   5  2024-03-05       -                CANCELLED B
U4 -  P1 1   1  2024-03-05       -                ORDERED   A
U5 V2 P1 1   -1 2024-03-05       -                LOST      A
U6 V2 P3 1   1  2024-03-05       -                ORDERED   A
U7 V2 P1 1   1  2024-03-05       -                ORDERED   Z
"""

EXPECTED = {
    star.DIM_CUSTOMER: """customer_key customer_id first_order_date valid_to is_current
        1 C1 2024-01-06 9999-12-31 00:00:00 True
        2 C2 2024-02-10 9999-12-31 00:00:00 True""",
    star.DIM_PRODUCT: """product_key product_id product_name category subcategory list_price
        1 P1 Mouse Electronics Computers 20.00
        2 P2 Disk Storage Data Storage 50.00""",
    star.DIM_SUPPLIER: """supplier_key supplier_id
        1 V1
        2 V2""",
    star.DIM_STORE: """store_key store_name
        1 Store A
        2 Store B
        3 Store C""",
    star.FACT_ORDERS: """order_id customer_key store_key order_date_key item_count
        O1 1 1 20240106 2
        O2 1 1 20240210 2
        O3 2 2 20240210 0""",
    star.FACT_SALES: """sale_id product_key store_key net_amount
        L1 1 1 20.00
        L2 2 2 45.00
        L3 1 1 60.00""",
    star.FACT_PURCHASES: """purchase_id total_cost delivery_days
        U1 1000.00 14
        U2 30.00 15
        U3 10.00 None""",
    marts.DAILY_SALES_SUMMARY: """full_date total_orders gross_revenue net_revenue avg_order_value
        2024-02-10 2 130.00 125.00 200.00""",
    marts.MONTHLY_REVENUE: """year month_name category total_orders total_quantity net_revenue
        2024 February Electronics 2 5 80.00
        2024 February Storage 1 1 45.00""",
    marts.CUSTOMER_LIFETIME_VALUE: """customer_id total_orders total_spend avg_order_value ltv_tier
        C1 2 500.00 250.00 Bronze
        C2 1 5000.00 5000.00 Gold""",
    marts.TOP_PRODUCTS: """product_id total_quantity_sold total_revenue avg_unit_price order_count
        P1 5 80.00 15.00 2
        P2 1 45.00 50.00 1""",
    marts.STORE_PERFORMANCE: """store_id total_orders total_revenue avg_order_value total_quantity
        A 2 600.00 200.00 6
        B 1 5000.00 5000.00 0""",
    marts.SUPPLIER_PERFORMANCE: """supplier_id total_spend avg_delivery_days on_time_pct
        V1 1030.00 14.50 50.00
        V2 10.00 None None""",
    marts.SALES_VS_PURCHASES: """\
        month product_key total_sold total_purchased gross_margin margin_pct
        2 1 5 100 -920.00 -1150.00
        2 2 1 0 45.00 100.00
        3 2 0 3 -40.00 0.00""",
}


def parse_records(text: str) -> list[dict]:
    header, body = text.strip().split("\n\n")
    columns = header.split()
    rows = map(str.split, body.splitlines())
    return [
        {
            name: int(value) if name == "quantity" else value
            for name, value in zip(columns, row, strict=True)
            if value != "-"
        }
        for row in rows
    ]


@pytest.fixture(scope="module")
def example(spark, tmp_path_factory) -> Warehouse:
    base_dir = tmp_path_factory.mktemp("example")
    tables = {RAW_ORDERS: ORDERS, RAW_SALES: SALES, RAW_PURCHASES: PURCHASES}
    source = write_extract(
        base_dir / "extract", {t: parse_records(text) for t, text in tables.items()}
    )
    warehouse = Warehouse(spark, str(base_dir / "warehouse"))
    refresh(warehouse, Extract(spark, source), AS_OF)
    return warehouse


def test_quality_log_records_check_results(example):
    log_rows = example.read(QUALITY_LOG).orderBy("log_id").collect()
    results = [f"{row.failed_records} {row.pass_rate} {row.status}" for row in log_rows]
    assert (
        results == ["1 87.5000 FAIL"] * 4 + ["0 100.0000 PASS"] + ["1 85.7143 FAIL"] * 7
    )
    assert len({(row.run_id, row.logged_at) for row in log_rows}) == 1


@pytest.mark.parametrize("table", EXPECTED, ids=lambda table: table.name)
def test_table_matches_expected_rows(example, table):
    header, *expected_rows = (line.strip() for line in EXPECTED[table].splitlines())
    assert to_sorted_lines(example.read(table), *header.split()) == expected_rows


def test_order_grain_marts_count_each_order_once(example):
    daily_sales = build_mart(example, marts.DAILY_SALES_ORDER_GRAIN, AS_OF)
    store_performance = build_mart(example, marts.STORE_PERFORMANCE_ORDER_GRAIN, AS_OF)
    assert to_sorted_lines(daily_sales, "avg_order_value") == ["250.00"]
    revenues = to_sorted_lines(store_performance, "total_revenue", "avg_order_value")
    assert revenues == ["500.00 250.00", "5000.00 5000.00"]
