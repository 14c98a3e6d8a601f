"""Streams end with the right tables when rows come in any order and a batch dies midway."""

import re
from collections import Counter, defaultdict
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, udf

from tests.plain_parsers import parse_message
from tests.support import (
    CrashingWarehouse,
    RecordingWarehouse,
    assert_matches_definition,
    bag,
    split_extract,
    read_records,
    session_settings,
    create_table_df,
)
from tillhouse.settings import EXTRACT_TIME
from tillhouse.sources.extract import Extract
from tillhouse.sources.folders import Folder
from tillhouse.sources.schemas import ORDER_UPDATES, RAW_ORDERS, RAW_SALES, SALES_FEED
from tillhouse.streaming import jobs, matching, orders, sales
from tillhouse.streaming.inbox import Inbox


def run_stream_to_completion(writer):
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


@pytest.fixture
def run_roughly(spark, warehouse):
    """Deal the rows into files at random, take one file per batch, and crash in the second."""

    def run(source, writer_for, *tables, writes_per_batch=1):
        inboxes = [Inbox(warehouse, table) for table in tables]
        for inbox, table, files in zip(inboxes, tables, (3, 2), strict=False):
            inbox.deliver(Extract(spark, source).read(table).repartition(files), "all")

        def streams():
            return [inbox.stream(bytes_per_batch=1) for inbox in inboxes]

        crashing = CrashingWarehouse(
            spark, warehouse.root, crash_after=writes_per_batch + 1
        )
        with pytest.raises(StreamingQueryException, match="planned crash"):
            run_stream_to_completion(writer_for(crashing, *streams()))
        run_stream_to_completion(writer_for(warehouse, *streams()))

    return run


def test_distinct_sales(run_roughly, awkward_extract, warehouse):
    run_roughly(awkward_extract, sales.land_distinct_sales, RAW_SALES)
    result = warehouse.read(sales.DISTINCT_SALES)
    assert_matches_definition(
        result, "streaming/stream_sales_deduplicate", awkward_extract
    )
    assert len(warehouse.load_ids(sales.DISTINCT_SALES)) == 3


def test_daily_sales(spark, run_roughly, awkward_extract, warehouse):
    at_rest = Extract(spark, awkward_extract).read(RAW_ORDERS)
    follow = partial(sales.follow_daily_sales, orders=at_rest, as_of=EXTRACT_TIME)
    run_roughly(awkward_extract, follow, RAW_SALES)
    result = warehouse.read(sales.DAILY_CHANNEL_SALES)
    assert_matches_definition(result, "streaming/stream_daily_sales", awkward_extract)


def test_matched_lines(run_roughly, awkward_extract, warehouse):
    follow = matching.match_lines_to_orders
    run_roughly(awkward_extract, follow, RAW_ORDERS, RAW_SALES, writes_per_batch=2)
    result = warehouse.read(matching.MATCHED_LINES)
    assert_matches_definition(
        result, "streaming/stream_order_line_match", awkward_extract
    )


def test_order_quality(spark, run_roughly, awkward_extract, warehouse):
    monitor = partial(orders.monitor_order_quality, as_of=EXTRACT_TIME)
    run_roughly(awkward_extract, monitor, RAW_ORDERS, writes_per_batch=3)
    grades = warehouse.read(orders.SOURCE_GRADES)
    clean = warehouse.read(orders.CLEAN_ORDERS)
    assert_matches_definition(
        grades, "streaming/stream_quality_monitor", awkward_extract
    )
    assert_matches_definition(clean, "quality/clean_orders", awkward_extract)
    rejected = warehouse.read(orders.REJECTED_ORDERS).drop("reason")
    assert bag(clean) + bag(rejected) == bag(
        Extract(spark, awkward_extract).read(RAW_ORDERS)
    )


def test_customer_value(run_roughly, awkward_extract, warehouse):
    follow = partial(orders.follow_customer_value, as_of=EXTRACT_TIME)
    run_roughly(awkward_extract, follow, RAW_ORDERS)
    result = warehouse.read(orders.CUSTOMER_VALUE)
    assert_matches_definition(
        result, "streaming/stream_customer_value", awkward_extract
    )


def test_order_state(run_roughly, awkward_extract, warehouse):
    run_roughly(awkward_extract, orders.follow_order_state, ORDER_UPDATES)
    result = orders.get_current_orders(warehouse)
    assert_matches_definition(result, "streaming/stream_order_state", awkward_extract)


def test_stalled_orders(run_roughly, awkward_extract, warehouse):
    run_roughly(awkward_extract, orders.watch_for_stalls, ORDER_UPDATES)
    result = orders.get_stalled_orders(warehouse, EXTRACT_TIME)
    assert_matches_definition(
        result, "streaming/stream_stalled_orders", awkward_extract
    )


@pytest.mark.parametrize(
    ("follow", "table", "name"),
    [
        (orders.watch_for_stalls, ORDER_UPDATES, "order_waits"),
        (sales.follow_store_revenue, SALES_FEED, "store_revenue"),
    ],
)
def test_the_state_is_one_count_per_id_and_lies_in_rocksdb_on_any_session(
    spark, sample_extract, warehouse, follow, table, name
):
    rows = Extract(spark, sample_extract).read(table)
    inbox = Inbox(warehouse, table)
    inbox.deliver(rows, "all")
    on_heap = (
        "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    )
    with session_settings(
        spark, {"spark.sql.streaming.stateStore.providerClass": on_heap}
    ):
        (state,) = run_stream_to_completion(
            follow(warehouse, inbox.stream())
        ).lastProgress.stateOperators
    assert state.numRowsUpdated == rows.distinct().count()
    assert any(metric.startswith("rocksdb") for metric in state.customMetrics)

    held = spark.read.format("statestore").load(f"{warehouse.root}/_streams/{name}")
    assert [kind for _, kind in held.select("key.*", "value.*").dtypes] == [
        "bigint",
        "bigint",
    ]


def test_a_batch_of_lines_reads_only_the_arrivals_around_it(spark, tmp_path, capsys):
    warehouse = RecordingWarehouse(spark, str(tmp_path))
    headers = Inbox(warehouse, RAW_ORDERS)
    lines = Inbox(warehouse, RAW_SALES)
    writer = matching.match_lines_to_orders(warehouse, headers.stream(), lines.stream())
    arrivals = [
        dict(order_id="O", ingested_at=day) for day in ("2024-01-10", "2025-01-10")
    ]
    headers.deliver(create_table_df(spark, RAW_ORDERS, arrivals), "orders")
    run_stream_to_completion(writer)
    lines.deliver(
        create_table_df(spark, RAW_SALES, [{**arrivals[1], "sale_id": "L"}]), "line"
    )
    run_stream_to_completion(writer)

    warehouse.written[matching.MATCHED_LINES].explain("formatted")
    filters = re.findall(r"PartitionFilters: (.*)", capsys.readouterr().out)
    assert filters and all(re.search(r"folder_no\S* = 628", one) for one in filters)
    assert warehouse.read(matching.MATCHED_LINES).count() == 1


def test_the_orders_at_rest_are_read_once_for_all_batches(
    spark, awkward_extract, warehouse
):
    read = Extract(spark, awkward_extract).read
    inbox = Inbox(warehouse, RAW_SALES)
    inbox.deliver(read(RAW_SALES).repartition(2), "all")
    reads = spark.sparkContext.accumulator(0)
    counted = udf(lambda channel: reads.add(1) or channel).asNondeterministic()
    at_rest = read(RAW_ORDERS).withColumn("channel", counted("channel"))
    run_stream_to_completion(
        sales.follow_daily_sales(warehouse, inbox.stream(1), at_rest, EXTRACT_TIME)
    )
    assert len(warehouse.load_ids(sales.DAILY_CHANNEL_SALES)) == 2
    assert reads.value == read(RAW_ORDERS).count()


def assert_store_revenue(warehouse, source):
    payloads = {
        row["message_id"]: row["payload"] for row in read_records(source, SALES_FEED)
    }
    lines = {message: parse_message(payload) for message, payload in payloads.items()}
    hours = defaultdict(list)
    for line in lines.values():
        known = None not in (line["net_amount"], line["store_id"], line["sale_date"])
        if known and line["quantity"] > 0 and line["net_amount"] >= 0:
            hours[
                line["store_id"], line["sale_date"].replace(minute=0, second=0)
            ].append(line)

    assert bag(warehouse.read(sales.HOURLY_STORE_REVENUE)) == Counter(
        (
            *key,
            len(sold),
            sum(s["quantity"] for s in sold),
            sum(s["net_amount"] for s in sold),
        )
        for key, sold in hours.items()
    )
    assert bag(warehouse.read(sales.REJECTED_MESSAGES).drop("received_at")) == Counter(
        (message, payloads[message], line["verdict"])
        for message, line in lines.items()
        if line["verdict"] != "accepted"
    )


def test_store_revenue(run_roughly, sample_extract, warehouse):
    run_roughly(
        sample_extract, sales.follow_store_revenue, SALES_FEED, writes_per_batch=2
    )
    assert_store_revenue(warehouse, sample_extract)


def test_a_backfill_comes_in_three_batches_and_is_not_repeated(
    spark, sample_extract, warehouse
):
    for _ in range(2):
        jobs.stream_feed_store_revenue(spark, sample_extract, warehouse.root)
    assert len(warehouse.load_ids(sales.HOURLY_STORE_REVENUE)) == 3
    assert_store_revenue(warehouse, sample_extract)


@pytest.mark.parametrize(
    "job",
    [
        jobs.stream_sales_deduplicate,
        jobs.stream_feed_store_revenue,
        jobs.stream_daily_sales,
        jobs.stream_order_line_match,
        jobs.stream_quality_monitor,
        jobs.stream_customer_value,
        jobs.stream_order_state,
        jobs.stream_stalled_orders,
    ],
)
def test_a_delivery_that_stops_counts_once_and_a_second_extract_is_added(
    spark, awkward_extract, sample_extract, tmp_path, warehouse, monkeypatch, job
):
    def stop(*_):
        raise InterruptedError

    whole = sample_extract if job is jobs.stream_feed_store_revenue else awkward_extract
    first, second = split_extract(tmp_path, whole)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "rename", stop)
        job(spark, first, warehouse.root)
    assert any(Path(warehouse.root, "inbox").rglob("*.parquet"))

    job(spark, first, warehouse.root)
    result = job(spark, second, warehouse.root)
    if job is jobs.stream_feed_store_revenue:
        assert_store_revenue(warehouse, whole)
    else:
        assert_matches_definition(result, f"streaming/{job.__name__}", whole)


def test_a_running_stream_takes_deliveries_as_they_come(
    spark, awkward_extract, warehouse
):
    lines = Extract(spark, awkward_extract).read(RAW_SALES)
    inbox = Inbox(warehouse, RAW_SALES)
    query = sales.land_distinct_sales(warehouse, inbox.stream()).start()
    try:
        for name, delivery in {
            "some": lines.filter(col("quantity") == 1),
            "all": lines,
        }.items():
            inbox.deliver(delivery, name)
            query.processAllAvailable()
            expected = bag(delivery.drop("ingested_at").distinct())
            assert bag(warehouse.read(sales.DISTINCT_SALES)) == expected
    finally:
        query.stop()
