"""Sinks that write each micro-batch to the warehouse exactly once."""

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import any_value, count, struct
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.operators.joins import filter_by_keys
from tillhouse.operators.lineage import materialize
from tillhouse.sources.tables import Table
from tillhouse.sources.warehouse import Warehouse

BatchWriter = Callable[[DataFrame, str], None]


def warehouse_sink(
    warehouse: Warehouse, stream: DataFrame, name: str, write_batch: BatchWriter
) -> DataStreamWriter:
    """Return a writer that calls `write_batch(batch, load_id)` for each micro-batch.

    The caller sets a trigger and starts the writer. The checkpoint is stored in the warehouse under
    `name`. After a restart, Spark replays the unfinished batch with the same rows and load id, and
    tables that already have that load skip it.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        # Streaming state requires the batch to be fully computed exactly once, however often
        # `write_batch` reads it, and even if it skips a batch that is already stored.
        write_batch(
            _rebind_to_session(warehouse.spark, materialize(batch)),
            f"{name}-{batch_id}",
        )

    writer = stream.writeStream.outputMode("update").foreachBatch(process_batch)
    return writer.option("checkpointLocation", f"{warehouse.root}/_streams/{name}")


def deduplicating_sink(
    warehouse: Warehouse,
    stream: DataFrame,
    dedup_key: Column,
    name: str,
    write_batch: BatchWriter,
) -> DataStreamWriter:
    """Like `warehouse_sink`, but pass `write_batch` one row per `dedup_key` across all batches.

    The streaming state holds only each key and its running row count. The rows themselves bypass
    the state store, and a key is new if its count in the batch equals its running count. Unlike
    `dropDuplicates`, both counts collapse duplicates by partial aggregation before any shuffle.
    """
    keyed_rows = stream.select(dedup_key.alias("identity"), struct("*").alias("row"))
    running_counts = keyed_rows.groupBy("identity").agg(count("*").alias("so_far"))

    def write_new_rows(batch: DataFrame, load_id: str) -> None:
        deduplicated = batch.groupBy("identity").agg(
            any_value("row", True).alias("row"),
            (count("row") == F.max("so_far")).alias("new"),
        )
        write_batch(materialize(deduplicated.filter("new").select("row.*")), load_id)

    rows_and_counts = keyed_rows.unionByName(running_counts, allowMissingColumns=True)
    return warehouse_sink(warehouse, rows_and_counts, name, write_new_rows)


def aggregate_with_stored(
    warehouse: Warehouse,
    table: Table,
    load_id: str,
    rows: DataFrame,
    **aggregations: Column,
) -> DataFrame:
    """Combine new rows with the stored rows that share their merge key, using `aggregations`."""
    keys = table.merge_key
    agg_exprs = [expr.alias(name) for name, expr in aggregations.items()]
    changes = materialize(rows.groupBy(*keys).agg(*agg_exprs))
    stored = warehouse.read_before(table, load_id).select(*changes.columns)
    matched = filter_by_keys(stored, changes, *keys, match_nulls=True)
    return matched.unionByName(changes).groupBy(*keys).agg(*agg_exprs)


def add_to_totals(
    warehouse: Warehouse, table: Table, load_id: str, amounts: DataFrame
) -> None:
    """Add a batch's amounts to the running totals of a table whose non-key columns are all sums."""
    sums = {name: F.sum(name) for name in table.columns_except(*table.merge_key)}
    warehouse.upsert(
        table,
        aggregate_with_stored(warehouse, table, load_id, amounts, **sums),
        load_id,
    )


def _rebind_to_session(spark: SparkSession, batch: DataFrame) -> DataFrame:
    """Rebind the batch to `spark`, since the streaming session has no AQE to handle skewed keys."""
    view = f"batch_{uuid.uuid4().hex}"
    batch.createGlobalTempView(view)
    try:
        return spark.table(f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view}")
    finally:
        spark.catalog.dropGlobalTempView(view)
