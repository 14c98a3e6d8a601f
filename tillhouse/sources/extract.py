"""Read an extract: a directory with one Parquet file or subdirectory per source table."""

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, col, isnull, xxhash64

from tillhouse.functions.dates import timestamp_ntz_lit
from tillhouse.sources.folders import Folder
from tillhouse.sources.tables import Table, TableSource


class Extract:
    """The source tables under `folder`, where `raw.orders` is `raw_orders.parquet`."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self._tables: dict[Table, DataFrame] = {}

    def read(self, table: Table) -> DataFrame:
        """Read a table with its declared schema. Raises `SchemaError` if a column is missing."""
        if table not in self._tables:
            path = f"{self.folder}/{_file_name(table)}"
            # With an explicit schema Spark reads missing columns as null, so check the files first.
            table.expect_columns(self.spark.read.parquet(path).columns)
            self._tables[table] = self.spark.read.schema(table.schema).parquet(path)
        return self._tables[table]

    def read_optional(self, table: Table) -> DataFrame:
        """Like `read`, but return an empty DataFrame if the table is not in the extract."""
        if Folder(self.spark, self.folder).has(_file_name(table)):
            return self.read(table)
        return self.spark.createDataFrame([], table.schema)

    def delivery_id(self, *tables: Table) -> str:
        """Return a fingerprint of the tables' file paths, sizes and modification times.

        An extract is a single delivery, so later data must go in a new directory.
        """
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        files = reader.load([f"{self.folder}/{_file_name(table)}" for table in tables])
        fingerprint = files.agg(bit_xor(xxhash64("path", "length", "modificationTime")))
        return hashlib.sha256(str(fingerprint.first()[0]).encode()).hexdigest()[:16]


@dataclass(frozen=True, eq=False)
class FilteredSource:
    """A source wrapper that filters every table by `condition`."""

    source: TableSource
    condition: Column

    def read(self, table: Table) -> DataFrame:
        return self.source.read(table).filter(self.condition)


def source_name(table: Table) -> str:
    """Return the table's name in the source systems."""
    return table.name.replace(".", "_")


def _file_name(table: Table) -> str:
    return f"{source_name(table)}.parquet"


def arrived_by(as_of: datetime) -> Column:
    """Return a predicate for rows whose `ingested_at` is null or no later than `as_of`."""
    return isnull("ingested_at") | (col("ingested_at") <= timestamp_ntz_lit(as_of))


def split_by_arrival(df: DataFrame, cutoffs: Sequence[date]) -> list[DataFrame]:
    """Split `df` into batches by arrival time at `cutoffs`, which must be ascending.

    Returns `len(cutoffs) + 1` batches. Rows with a null arrival time go in the last batch.
    """
    arrival_time = col("ingested_at" if "ingested_at" in df.columns else "received_at")
    bounds = [timestamp_ntz_lit(cutoff) for cutoff in cutoffs]
    return [
        df.filter(arrival_time < bounds[0]),
        *(
            df.filter((arrival_time >= start) & (arrival_time < end))
            for start, end in pairwise(bounds)
        ),
        df.filter((arrival_time >= bounds[-1]) | arrival_time.isNull()),
    ]
