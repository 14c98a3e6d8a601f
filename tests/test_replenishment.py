from datetime import date, datetime, timedelta

import pytest

from tests.support import to_sorted_lines, create_table_df
from tillhouse.inventory import jobs
from tillhouse.inventory.replenishment import ReplenishmentPolicy, replenishment_plan
from tillhouse.inventory.stock import store_holdings
from tillhouse.sources.schemas import (
    OPENING_STOCK,
    RAW_PURCHASES,
    RAW_SALES,
    STOCK_TRANSFERS,
)

AS_OF = datetime(2025, 3, 31, 18)
POLICY = ReplenishmentPolicy(demand_days=10)


def sold(quantity, days_ago, product="P", store="S"):
    sold_at = AS_OF - timedelta(days_ago)
    return dict(
        sale_id="L",
        product_id=product,
        store_id=store,
        quantity=quantity,
        sale_date=sold_at,
    )


def bought(
    quantity, days_ago, took=None, supplier="V", cost="3", store="S", status=None
):
    ordered_at = AS_OF - timedelta(days_ago)
    return dict(
        purchase_id="U",
        product_id="P",
        store_id=store,
        supplier_id=supplier,
        quantity=quantity,
        unit_cost=cost,
        purchase_date=ordered_at,
        actual_delivery=took and ordered_at + timedelta(took),
        purchase_status=status or ("DELIVERED" if took else "ORDERED"),
    )


@pytest.fixture
def plan(spark):
    def build_plan(sales, purchases, opening_stock=(), transfers=()):
        stock_dfs = create_table_df(
            spark, OPENING_STOCK, opening_stock
        ), create_table_df(spark, STOCK_TRANSFERS, transfers)
        transaction_dfs = create_table_df(spark, RAW_SALES, sales), create_table_df(
            spark, RAW_PURCHASES, purchases
        )
        return replenishment_plan(
            *transaction_dfs, store_holdings(*stock_dfs, AS_OF, 90), AS_OF, POLICY
        )

    return build_plan


STEADY_DAILY_SALES = [sold(2, days_ago) for days_ago in range(10)]


def test_order_covers_steady_demand_over_lead_time_and_review_period(plan):
    # Target stock is 2 a day for 5 + 7 days = 24. Subtract 25 - 20 + 1 on hand and 4 on order.
    ignored_purchases = [
        bought(50, 200),
        bought(50, 1, status="CANCELLED"),
        bought(50, -1),
        bought(-5, 1),
    ]
    invalid_sales = [
        sold(None, 0),
        sold(9, -1),
        sold(9, 0, product=None),
        sold(9, 0, store=None),
    ]
    (order,) = plan(
        [*STEADY_DAILY_SALES, sold(-1, 3), *invalid_sales],
        [bought(25, 30, took=5), bought(4, 2), *ignored_purchases],
    ).collect()
    assert (order.target_stock, order.on_hand, order.on_order) == (24, 6, 4)
    assert (order.order_quantity, order.order_cost, order.days_of_stock) == (14, 42, 3)
    assert order.arrives_on == date(2025, 4, 5)


def test_opening_stock_and_transfers_are_counted_once(plan):
    def make_transfer(transfer_id, quantity, route, days_ago, took=None):
        sent_at = AS_OF - timedelta(days_ago)
        store_ids = dict(from_store_id=route[0], to_store_id=route[1])
        timestamps = dict(
            sent_at=sent_at, received_at=took and sent_at + timedelta(took)
        )
        return dict(
            transfer_id=transfer_id,
            product_id="P",
            quantity=quantity,
            **store_ids,
            **timestamps
        )

    opening_stock = [
        dict(store_id="S", product_id="P", quantity=units) for units in (10, 10, None)
    ]
    duplicates = [make_transfer(1, 9, "DS", 20, took=1)] * 2
    transfers = [
        *duplicates,
        make_transfer(2, 2, "SD", 5),
        make_transfer(3, 4, "DS", 1, took=3),
    ]
    ignored_transfers = [
        make_transfer(4, 50, "DS", 200),
        make_transfer(5, 50, "DS", -1),
        make_transfer(6, -50, "DS", 9, took=1),
    ]
    # On-hand stock is 20 opening + 9 transferred in - 2 transferred out - 20 sold.
    plan_df = plan(STEADY_DAILY_SALES, [], opening_stock, transfers + ignored_transfers)
    assert to_sorted_lines(plan_df, "on_hand", "on_order") == ["7 4"]


def test_variable_demand_adds_safety_stock(plan):
    # Selling 20 on one day in ten gives variance 36, so safety stock is 1.645 * sqrt(12 * 36).
    assert to_sorted_lines(
        plan([sold(20, 4)], [bought(20, 30, took=5)]), "order_quantity"
    ) == ["58"]


def test_no_order_when_stock_meets_target(plan):
    assert plan(STEADY_DAILY_SALES, [bought(44, 30, took=5)]).isEmpty()


def test_selects_cheapest_recent_supplier_and_breaks_ties_by_lead_time(plan):
    purchases = [
        bought(1, 400, took=2, supplier="lapsed", cost="1"),
        bought(1, 90, took=2, supplier="dearer now", cost="1"),
        bought(1, 30, took=2, supplier="dearer now", cost="9"),
        bought(1, 30, took=9, supplier="a slow", cost="2"),
        bought(1, 30, took=4, supplier="b fast", cost="2", store="elsewhere"),
        bought(1, 30, took=1, supplier=None, cost="1"),
    ]
    assert to_sorted_lines(
        plan(STEADY_DAILY_SALES, purchases), "supplier_id", "lead_days"
    ) == ["b fast 4.0"]


def test_product_with_no_purchase_history_is_listed_without_supplier(plan):
    assert to_sorted_lines(
        plan(STEADY_DAILY_SALES, []), "supplier_id", "on_hand", "order_quantity"
    ) == ["None 0 42"]


@pytest.mark.parametrize("extract", ["sample_extract", "awkward_extract"])
def test_orders_are_unique_per_store_and_product_and_reach_target_stock(
    spark, request, extract
):
    rows = jobs.replenishment_plan(spark, request.getfixturevalue(extract)).collect()
    assert len({(row.store_id, row.product_id) for row in rows}) == len(rows) > 0
    assert all(
        0 < r.order_quantity == r.target_stock - r.on_hand - r.on_order for r in rows
    )
