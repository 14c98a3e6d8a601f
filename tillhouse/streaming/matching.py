"""Join the stream of order lines to the stream of orders.

A native stream-stream join would have to drop rows behind a watermark or keep unbounded state, and
it sends all rows with a placeholder order id to one task. Instead, rows from both streams are
persisted in a table, and each micro-batch is joined to the stored rows from nearby arrival days.
"""

from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    to_date,
    unix_date,
)
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.functions.money import MONEY
from tillhouse.operators.joins import many_to_many_join, incremental_join
from tillhouse.operators.parallel import run_concurrently
from tillhouse.sources.tables import INT, TEXT, TIMESTAMP, Table
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.sinks import warehouse_sink

_LINE_COLUMNS = dict(
    sale_id=TEXT, product_id=TEXT, net_amount=MONEY, sale_ingested_at=TIMESTAMP
)
_ORDER_COLUMNS = dict(customer_id=TEXT, channel=TEXT, order_ingested_at=TIMESTAMP)

MATCHED_LINES = Table(
    "live.matched_lines", dict(order_id=TEXT, **_LINE_COLUMNS, **_ORDER_COLUMNS)
)

# Union of lines and orders, each with nulls in the other's columns. `arrival_day` is in epoch days.
ARRIVALS = Table(
    "live.match_arrivals",
    dict(**MATCHED_LINES.columns, arrival_day=INT, folder_no=INT),
    partition_by=("folder_no",),
)

# Arrivals are partitioned by day range. Partition numbers wrap around to keep any list of them bounded.
_DAYS_PER_PARTITION = 32
_NUM_PARTITIONS = 1024


def match_lines_to_orders(
    warehouse: Warehouse, orders: DataFrame, sales: DataFrame, within_days: int = 1
) -> DataStreamWriter:
    """Return a writer that appends all matching line-order pairs arriving within `within_days`."""
    arrivals = _normalize_arrivals(
        sales, "sale_ingested_at", _LINE_COLUMNS
    ).unionByName(
        _normalize_arrivals(orders, "order_ingested_at", _ORDER_COLUMNS),
        allowMissingColumns=True,
    )

    def write_batch(batch: DataFrame, load_id: str) -> None:
        stored = _prune_stored_arrivals(
            warehouse.read_before(ARRIVALS, load_id), batch, within_days
        )
        rebalanced = batch.hint("rebalance", "folder_no")
        sorted_batch = rebalanced.sortWithinPartitions("folder_no", "arrival_day")

        join = partial(_join_within_days, within_days=within_days)
        matches = incremental_join(
            _select_lines(stored),
            _select_lines(batch),
            _select_orders(stored),
            _select_orders(batch),
            join,
        )
        writes = [
            partial(warehouse.append, MATCHED_LINES, matches, load_id),
            partial(warehouse.append, ARRIVALS, sorted_batch, load_id),
        ]
        run_concurrently(warehouse.spark, writes)

    return warehouse_sink(warehouse, arrivals, "matched_lines", write_batch)


def _prune_stored_arrivals(
    stored: DataFrame, batch: DataFrame, within_days: int
) -> DataFrame:
    """Return stored arrivals that could match the batch, using literal predicates to skip files."""
    arrival_day = col("arrival_day")
    candidate_day = explode(
        sequence(arrival_day - within_days, arrival_day + within_days)
    ).alias("day")
    days = batch.select(arrival_day).distinct().select(candidate_day)
    day_ranges = (
        days.groupBy(_partition_number(col("day")))
        .agg(F.min("day"), F.max("day"))
        .collect()
    )
    if not day_ranges:
        return stored.limit(0)
    partitions, min_days, max_days = zip(*day_ranges)
    pruned = stored.filter(col("folder_no").isin(*partitions))
    return pruned.filter(arrival_day.between(min(min_days), max(max_days)))


def _partition_number(day: Column) -> Column:
    return pmod(floor(day / _DAYS_PER_PARTITION), lit(_NUM_PARTITIONS)).cast("int")


def _join_within_days(
    lines: DataFrame, orders: DataFrame, within_days: int
) -> DataFrame:
    """Join on order id and time bucket, so a hot key is not compared across its entire history.

    Buckets are twice as wide as the allowed gap, so two of them cover an order's candidate lines.
    """

    def time_bucket(day: Column) -> Column:
        return floor(unix_date(day) / (2 * within_days))

    first_bucket = time_bucket(to_date("order_ingested_at") - within_days)
    bucketed_orders = orders.withColumn(
        "period", explode(array(first_bucket, first_bucket + 1))
    )
    bucketed_lines = lines.withColumn(
        "period", time_bucket(to_date("sale_ingested_at"))
    )
    gap = F.abs(col("sale_ingested_at") - col("order_ingested_at"))
    candidates = many_to_many_join(
        bucketed_lines, bucketed_orders, "order_id", "period"
    )
    return candidates.filter(gap <= timedelta(within_days))


def _normalize_arrivals(
    stream: DataFrame, timestamp_col: str, columns: dict
) -> DataFrame:
    valid = stream.withColumnRenamed("ingested_at", timestamp_col).dropna(
        subset=["order_id", timestamp_col]
    )
    day = unix_date(to_date(timestamp_col))
    arrivals = valid.withColumns(
        {"arrival_day": day, "folder_no": _partition_number(day)}
    )
    return arrivals.select("order_id", *columns, "arrival_day", "folder_no")


def _select_lines(arrivals: DataFrame) -> DataFrame:
    return arrivals.filter(col("sale_ingested_at").isNotNull()).select(
        "order_id", *_LINE_COLUMNS
    )


def _select_orders(arrivals: DataFrame) -> DataFrame:
    return arrivals.filter(col("order_ingested_at").isNotNull()).select(
        "order_id", *_ORDER_COLUMNS
    )
