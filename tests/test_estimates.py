"""Verify that estimates and samples match brute-force results within their stated error bounds."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tests.support import bag, read_records, query_shared_cte
from tillhouse.analytics import jobs as analytics
from tillhouse.audits import jobs as audits
from tillhouse.audits.profiles import hot_keys
from tillhouse.sources.schemas import RAW_ORDERS, RAW_SALES, RAW_TABLES
from tillhouse.sources.tables import TEXT


@pytest.fixture(params=["sample_extract", "awkward_extract", "empty_extract"])
def source(request) -> str:
    return request.getfixturevalue(request.param)


def truncate_to_month(timestamp):
    return timestamp and timestamp.date().replace(day=1)


def test_column_profile(spark, source):
    actual = {
        row[:2]: row[2:] for row in audits.column_profile(spark, source).collect()
    }
    assert len(actual) == 38
    for table in RAW_TABLES:
        rows = read_records(source, table)
        for name, data_type in table.columns.items():
            non_null_values = [row[name] for row in rows if row[name] is not None]
            *exact_stats, approx_distinct = actual[table.name, name]
            assert exact_stats[:2] == [len(rows), len(rows) - len(non_null_values)]
            if data_type == TEXT:
                assert exact_stats[2:] == [
                    non_null_values.count(""),
                    max(map(len, non_null_values), default=None),
                ]
            else:
                assert exact_stats[2:] == [None, None]
            assert approx_distinct == pytest.approx(len(set(non_null_values)), rel=0.05)


def test_hot_keys(spark, source):
    rows = read_records(source, RAW_SALES)
    columns = ("product_id", "store_id", "order_id")
    counts = Counter(
        (name, row[name]) for row in rows for name in columns if row[name] is not None
    )
    actual = {
        row[:2]: row.rows_estimate
        for row in audits.approx_hot_keys(spark, source).collect()
    }
    assert {key for key, n in counts.items() if n >= len(rows) / 100} <= set(actual)
    for key, estimate in actual.items():
        assert counts[key] >= len(rows) / 200 >= abs(estimate - counts[key])


def test_hot_keys_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = col("id") % 1000
    key = (
        when(bucket < 10, "one percent")
        .when(bucket < 14, "too rare")
        .when(bucket < 900, F.hex("id"))
    )
    df = spark.range(500_000, numPartitions=7).select(key.alias("key"))
    (actual,) = hot_keys(df, ["key"]).collect()
    assert (actual.key_value, actual.rows_estimate) == (
        "one percent",
        pytest.approx(5000, abs=500),
    )


def test_audit_sample(spark, source):
    order_columns = ("order_id", "customer_id", "order_status", "total_amount")
    rows = [
        (
            row["source_system"],
            truncate_to_month(row["ingested_at"]),
            *(row[name] for name in order_columns),
        )
        for row in read_records(source, RAW_ORDERS)
    ]
    sample = audits.audit_sample(spark, source)
    assert bag(sample.drop("stratum_rows", "weight")) <= Counter(rows)
    assert bag(sample.drop(*order_columns)) == {
        (*stratum, n, n / min(n, 20)): min(n, 20)
        for stratum, n in Counter(row[:2] for row in rows).items()
    }


def test_active_customers(spark, source):
    groups = defaultdict(list)
    for order in query_shared_cte(source, "booked_orders"):
        store = order["store_id"]
        month = truncate_to_month(order["order_date"])
        keys_by_grain = {
            "store_month": (store, month),
            "store": (store, None),
            "month": (None, month),
            "all": (None, None),
        }
        for grain, key in keys_by_grain.items():
            groups[grain, *key].append(order["customer_id"])

    actual = analytics.approx_active_customers(spark, source).collect()
    assert len(actual) == len(groups)
    assert {row[:3]: row[3:] for row in actual} == {
        key: (len(ids), pytest.approx(len(set(ids)), rel=0.05))
        for key, ids in groups.items()
    }


def test_order_value_quantiles(spark, source):
    groups = defaultdict(list)
    for order in query_shared_cte(source, "booked_orders"):
        groups[truncate_to_month(order["order_date"]), order["channel"]].append(
            order["total_amount"]
        )

    actual = analytics.approx_order_value_quantiles(spark, source).collect()
    assert len(actual) == len(groups)
    for month, channel, n, *estimates in actual:
        amounts = groups[month, channel]
        assert n == len(amounts) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            assert estimate in amounts
            assert (
                sum(amount < estimate for amount in amounts)
                <= (quantile + 0.005) * n + 1
            )
            assert (
                sum(amount <= estimate for amount in amounts)
                >= (quantile - 0.005) * n - 1
            )
