"""Marts shuffle keys instead of full sales rows and still count each order exactly once."""

import re
from decimal import Decimal

import pytest

from tests.support import create_df, session_settings, create_table_df
from tillhouse.marts import summaries
from tillhouse.operators import joins
from tillhouse.settings import EXTRACT_TIME
from tillhouse.star.dimensions import dim_date
from tillhouse.star.tables import DIM_PRODUCT, FACT_ORDERS, FACT_SALES

ORDER_KEYS = [1, 31, 33, 63, 64, 65, 127, 2**32 + 1, 2**40 + 63]


@pytest.fixture
def sales(spark):
    line = dict(
        product_key=1,
        sale_date_key=20250601,
        quantity=2,
        unit_price="3",
        net_amount="5",
    )
    return create_table_df(
        spark, FACT_SALES, [line | dict(order_key=key) for key in ORDER_KEYS * 2]
    )


@pytest.fixture
def products(spark):
    return create_table_df(spark, DIM_PRODUCT, [dict(product_key=1, product_id="P")])


def test_top_products_shuffles_sums_by_product_key_only(sales, products, capsys):
    summaries.top_products(sales, products).explain("formatted")
    shuffles = re.findall(
        r"\) Exchange\nInput (.*)\nArguments: (.*)", capsys.readouterr().out
    )
    sum_partitionings = [
        partitioning for columns, partitioning in shuffles if "sum#" in columns
    ]
    product_key_pattern = re.compile(r"hashpartitioning\(product_key#\w+, \d+\)")
    assert sum_partitionings and all(map(product_key_pattern.match, sum_partitionings))


def test_counts_distinct_orders_across_keys_and_partitions(
    spark, sales, products, spread_out
):
    sales = sales.repartition(3)
    dates = dim_date(spark, EXTRACT_TIME)
    orders = create_table_df(
        spark, FACT_ORDERS, [dict(order_key=k, total_amount="7") for k in ORDER_KEYS]
    )
    (day,) = summaries.daily_sales_summary(sales, orders, dates).collect()
    (month,) = summaries.monthly_revenue(sales, dates, products).collect()
    (product,) = summaries.top_products(sales, products).collect()
    assert day[1:] == (9, 36, Decimal(108), Decimal(90), Decimal(7))
    assert month == (2025, 6, "June", None, 9, 36, Decimal(90))
    assert product.order_count == 9


@pytest.mark.parametrize(
    ("length", "threshold", "sent"),
    [(10, "1", True), (1000, "1", False), (10, "-1", False)],
)
def test_lookup_is_broadcast_based_on_actual_size(
    spark, monkeypatch, capsys, length, threshold, sent
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 1000)
    lookup = create_df(spark, "id long, name string", [(1, "x" * length), (2, None)])
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        spark.range(9).join(joins.broadcast_if_small(lookup), "id").explain()
    assert ("BroadcastHashJoin" in capsys.readouterr().out) == sent
