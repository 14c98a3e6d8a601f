"""Landing directories that serve as file sources for streams."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from tillhouse.session import build_streaming_session
from tillhouse.sources.extract import source_name
from tillhouse.sources.tables import Table, conform_to_schema
from tillhouse.sources.warehouse import Warehouse

# Approximate amount of Parquet data to read per micro-batch when processing a backlog.
BYTES_PER_BATCH = 64 * 2**30


class Inbox:
    """Landing directory for one source table. Each delivery is a subdirectory of Parquet files."""

    def __init__(self, warehouse: Warehouse, table: Table):
        self._warehouse = warehouse
        self._table = table
        self._folder = f"inbox/{source_name(table)}"

    def deliver(self, df: DataFrame, delivery_id: str) -> None:
        """Write a delivery, unless one with this id already exists.

        Data is written to a path that streams ignore and then renamed, so it appears atomically.
        """
        inbox = self._warehouse.folder(self._folder)
        delivery_dir = f"delivery-{delivery_id}"
        if not inbox.has(delivery_dir):
            staging_dir = f"attempt-{uuid.uuid4().hex}"
            conform_to_schema(df, self._table).write.parquet(
                f"{inbox.uri}/{staging_dir}"
            )
            inbox.rename(staging_dir, delivery_dir)

    def stream(
        self,
        bytes_per_batch: int = BYTES_PER_BATCH,
        session: SparkSession | None = None,
    ) -> DataFrame:
        """Stream all existing and future deliveries, oldest first.

        Uses a new session from `build_streaming_session` unless `session` is given.
        """
        session = session or build_streaming_session(self._warehouse.spark)
        reader = session.readStream.schema(self._table.schema)
        path_glob = f"{self._warehouse.root}/{self._folder}/delivery-*"
        return reader.option("maxBytesPerTrigger", bytes_per_batch).parquet(path_glob)
