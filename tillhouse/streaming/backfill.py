"""Backfill a live table from an extract, using the stream that will keep it up to date."""

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql.streaming import DataStreamWriter

from tillhouse.operators.parallel import estimate_num_partitions, run_concurrently
from tillhouse.session import build_streaming_session
from tillhouse.sources.extract import Extract, split_by_arrival
from tillhouse.sources.tables import Table
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.inbox import Inbox


def backfill(
    warehouse: Warehouse,
    source: str,
    as_of: datetime,
    writer_factory: Callable[..., DataStreamWriter],
    *tables: Table,
) -> None:
    """Replay an extract's `tables` through `writer_factory(warehouse, *streams)`.

    Each table is written to its inbox as three deliveries, split by arrival time: previous years,
    earlier months of the current year, and the current month. For each delivery, the stream resumes
    from its checkpoint, processes the new data and stops. It can then be left running to consume
    further deliveries. Delivery ids are derived from the source files, so replaying the same
    extract is idempotent, while a different extract is appended.
    """
    spark = warehouse.spark
    extract = Extract(warehouse.spark, source)
    inboxes = [Inbox(warehouse, table) for table in tables]
    source_dfs = [extract.read(table) for table in tables]
    delivery_ids = [extract.delivery_id(table) for table in tables]
    month_start = as_of.date().replace(day=1)
    deliveries = [
        split_by_arrival(df, [month_start.replace(month=1), month_start])
        for df in source_dfs
    ]

    session = build_streaming_session(
        spark, estimate_num_partitions(spark, sum(df.count() for df in source_dfs))
    )
    writer = writer_factory(
        warehouse, *(inbox.stream(session=session) for inbox in inboxes)
    )

    for delivery_no, delivery_dfs in enumerate(zip(*deliveries, strict=True), start=1):
        writes = [
            partial(inbox.deliver, df, f"{delivery_id}-{delivery_no}")
            for inbox, df, delivery_id in zip(
                inboxes, delivery_dfs, delivery_ids, strict=True
            )
        ]
        run_concurrently(spark, writes)
        writer.trigger(availableNow=True).start().awaitTermination()
