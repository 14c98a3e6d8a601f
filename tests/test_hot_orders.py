"""Joins on an order_id that is skewed in both orders and sales lines span multiple tasks."""

from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.support import write_extract
from tillhouse.incremental import sales
from tillhouse.incremental.jobs import fact_sales_incremental
from tillhouse.operators.joins import many_to_many_join
from tillhouse.sources.schemas import RAW_ORDERS, RAW_SALES
from tillhouse.star import facts
from tillhouse.star.jobs import fact_sales
from tillhouse.streaming import matching
from tillhouse.streaming.jobs import stream_order_line_match

NUM_DUPLICATES = 2000


@pytest.mark.parametrize(
    ("job", "module"),
    [
        (fact_sales, facts),
        (fact_sales_incremental, sales),
        (stream_order_line_match, matching),
    ],
)
def test_skewed_join_is_split_at_default_thresholds(
    spark, tmp_path, monkeypatch, job, module
):
    common = dict(order_id="O", store_id="S", ingested_at="2025-06-02")
    order = dict(
        customer_id="C",
        order_status="SHIPPED",
        total_amount="9",
        order_date="2025-06-01",
    )
    line = dict(sale_id="L", product_id="P", quantity=1, net_amount="9")
    tables = {
        RAW_ORDERS: [common | order] * NUM_DUPLICATES,
        RAW_SALES: [common | line] * NUM_DUPLICATES,
    }
    rows_per_task = Counter()

    def join_spy(*args):
        joined_df = many_to_many_join(*args)
        rows_per_task.update(
            dict(joined_df.groupBy(spark_partition_id()).count().collect())
        )
        return joined_df

    monkeypatch.setattr(module, "many_to_many_join", join_spy)
    assert (
        job(spark, write_extract(tmp_path, tables)).count()
        == NUM_DUPLICATES**2
        == rows_per_task.total()
    )
    assert max(rows_per_task.values()) < NUM_DUPLICATES**2 / 3
