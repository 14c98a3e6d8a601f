"""Parquet table storage with atomic overwrite, append and upsert.

An in-place Parquet overwrite loses the table if the job fails, and cannot read from the table it
replaces. Each write therefore goes to a new directory, `<layer>/<table>/load=<number>`, and is
committed by an empty marker file in `_loads`. A table consists of its latest full load and all
subsequent incremental loads.

A table with a merge key is hash-partitioned into buckets on that key. An upsert rewrites only the
affected buckets, so each bucket is read from the latest load that contains it.
"""

import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from copy import copy
from datetime import datetime, timedelta
from itertools import takewhile
from typing import NamedTuple, Self
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64

from tillhouse.operators.joins import skew_safe_join
from tillhouse.operators.lineage import get_checkpoint_dir
from tillhouse.sources.folders import Folder
from tillhouse.sources.tables import (
    COMPACT_PARQUET,
    BOOLEAN,
    TEXT,
    Table,
    conform_to_schema,
)

LAYERS = ("raw", "silver", "semantic", "audit")

# Part of the storage layout: a table must be read with the bucket count it was written with.
NUM_KEY_BUCKETS = 16

# A run that has not renewed its lock for this long is assumed to have crashed.
LOCK_LEASE = timedelta(minutes=15)

_FULL, _PART = "full", "part"
_BUCKET_COLUMN = "key_bucket"
# True for unchanged rows that an upsert copied when rewriting their bucket.
_CARRIED_OVER_COLUMN = "_carried"


class _Load(NamedTuple):
    number: str
    extent: str
    load_id: str


class Warehouse:
    """Table storage under `root`, by default a new directory in the shared checkpoint directory.

    Each table supports one writer at a time. Writing with an already committed `load_id` is a
    no-op, which makes replaying deliveries and micro-batches idempotent.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(
            root or f"{get_checkpoint_dir(spark)}/warehouse-{uuid.uuid4().hex}"
        ).rstrip("/")
        self._guards: tuple[Callable[[], None], ...] = ()

    def guarded(self, guard: Callable[[], None]) -> Self:
        """Return a copy of this warehouse that neither starts nor commits a write if `guard` raises."""
        clone = copy(self)
        clone._guards = (*self._guards, guard)
        return clone

    def confirm(self) -> None:
        """Run the write guards, which raise if writes are no longer allowed."""
        for guard in self._guards:
            guard()

    @contextmanager
    def locked(self) -> Iterator[Self]:
        """Acquire the exclusive warehouse lock, or raise `LockHeldError`.

        Yields a guarded warehouse for writes, which cannot commit once the lock is lost or released.
        """
        with self.folder("_lock").lock(LOCK_LEASE) as renew_lease:
            yield self.guarded(renew_lease)

    def folder(self, relative_path: str) -> Folder:
        return Folder(self.spark, f"{self.root}/{relative_path}")

    def ensure_layers(self) -> None:
        """Create the four layer directories if they do not exist."""
        for layer in LAYERS:
            self.folder(layer).make()

    def read(self, table: Table) -> DataFrame:
        """Read the table's current snapshot. Raises `LookupError` if it was never written."""
        loads = self._loads(table)
        if not loads:
            raise LookupError(f"{table.name} is not stored under {self.root}")
        return self._rows(table, loads)

    def read_before(self, table: Table, load_id: str) -> DataFrame:
        """Read the snapshot before `load_id`, which is empty if the table did not exist yet.

        A merge that reads its tables this way produces the same result when retried after writing
        only some of them.
        """
        previous_loads = list(
            takewhile(lambda load: load.load_id != load_id, self._loads(table))
        )
        return self._rows(table, previous_loads)

    def read_load(self, table: Table, load_id: str) -> DataFrame:
        """Read the input rows of a single append or upsert."""
        loads = [load for load in self._loads(table) if load.load_id == load_id]
        df = self._scan(table, self._folders(table, loads))
        if table.merge_key:
            df = df.filter(col(_CARRIED_OVER_COLUMN).isNull())
        return df.select(*table.columns)

    def load_ids(self, table: Table) -> list[str]:
        """Return the ids of the table's committed loads, oldest first."""
        return [load.load_id for load in self._loads(table)]

    def missing(self, tables: Iterable[Table]) -> list[str]:
        """Return the names of the tables that have never been written."""
        return [table.name for table in tables if not self._loads(table)]

    def replace(
        self, table: Table, df: DataFrame, as_of: datetime | None = None
    ) -> DataFrame:
        """Atomically overwrite the table with `df` and return the stored result."""
        self._write(table, conform_to_schema(df, table, as_of), _FULL, uuid.uuid4().hex)
        return self.read(table)

    def append(self, table: Table, df: DataFrame, load_id: str) -> None:
        """Append `df` to a table that has no merge key."""
        if table.merge_key:
            raise ValueError(
                f"{table.name} has a merge key, so its rows must be upserted"
            )
        if load_id not in self.load_ids(table):
            self._write(table, conform_to_schema(df, table), _PART, load_id)

    def upsert(self, table: Table, df: DataFrame, load_id: str) -> None:
        """Upsert `df`, replacing all existing rows that have a matching merge key."""
        if not table.merge_key:
            raise ValueError(f"{table.name} has no merge key to upsert by")
        loads = self._loads(table)
        if any(load.load_id == load_id for load in loads):
            return
        df = conform_to_schema(df, table)
        self.confirm()
        # Stage the input so it is evaluated once. Recomputing it could yield rows in other buckets.
        with Folder(self.spark, self._path(table)).temporary_child() as staging_dir:
            df.write.parquet(f"{staging_dir}/rows")
            df = self.spark.read.schema(table.schema).parquet(f"{staging_dir}/rows")
            bucket_ids = df.select(_merge_key_bucket(table)).distinct().collect()
            affected_buckets = {
                f"{_BUCKET_COLUMN}={bucket_id}" for (bucket_id,) in bucket_ids
            }
            buckets = self._buckets(table, loads)
            existing = self._scan(
                table, [buckets[name] for name in buckets if name in affected_buckets]
            )
            keys = df.select(*table.merge_key).distinct()
            unchanged = skew_safe_join(
                existing, keys, *table.merge_key, how="left_anti", match_nulls=True
            )
            unchanged = unchanged.select(
                *table.columns, lit(True).alias(_CARRIED_OVER_COLUMN)
            )
            self._write(
                table,
                unchanged.unionByName(df, allowMissingColumns=True),
                _PART,
                load_id,
            )

    def folders(self, table: Table) -> list[str]:
        """Return the Parquet directories in the table's current snapshot."""
        return self._folders(table, self._loads(table))

    def superseded_folders(self, table: Table) -> list[str]:
        """Return the directories of superseded loads, superseded buckets and failed writes.

        They are never deleted here, as a reader may still be scanning them. Cleanup is left to the
        owner's retention policy.
        """
        loads = self._loads(table)
        active_paths = set(self._folders(table, loads))
        superseded = []
        for name in Folder(self.spark, self._path(table)).names():
            path = f"{self._path(table)}/{name}"
            if (
                loads
                and "load=" < name < f"load={loads[-1].number}"
                and path not in active_paths
            ):
                children = Folder(self.spark, path).names()
                buckets = {
                    f"{path}/{child}"
                    for child in children
                    if child.startswith(_BUCKET_COLUMN)
                }
                superseded += (
                    sorted(buckets - active_paths) if buckets & active_paths else [path]
                )
        return superseded

    def register(self, tables: Iterable[Table]) -> None:
        """Let Spark SQL query tables without a merge key by name, as in `FROM silver.fact_sales`.

        The views show the loads that are current now, so register again after a refresh.
        """
        for table in tables:
            paths = [path.replace("`", "``") for path in self.folders(table)]
            if table.merge_key or not paths:
                raise ValueError(f"{table.name} is not stored as plain Parquet folders")
            layer, _ = table.name.split(".")
            query = " UNION ALL ".join(
                f"SELECT * FROM parquet.`{path}`" for path in paths
            )
            self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {layer}")
            self.spark.sql(f"CREATE OR REPLACE VIEW {table.name} AS {query}")

    def _write(self, table: Table, df: DataFrame, load_type: str, load_id: str) -> None:
        # The random suffix prevents a retry from reusing a failed attempt's directory.
        load_number = f"{len(self._loads(table)) + 1:08d}-{uuid.uuid4().hex[:8]}"
        partition_columns = table.partition_by
        if table.merge_key:
            partition_columns = (_BUCKET_COLUMN, *partition_columns)
            df = df.withColumn(_BUCKET_COLUMN, _merge_key_bucket(table)).hint(
                "rebalance", *partition_columns
            )
        writer = df.write.options(**COMPACT_PARQUET) if table.compact else df.write
        self.confirm()
        writer.partitionBy(*partition_columns).parquet(
            self._load_path(table, load_number)
        )
        self.confirm()
        self._markers(table).mark(
            f"{load_number}.{load_type}.{quote(load_id, safe='')}"
        )

    def _rows(self, table: Table, loads: list[_Load]) -> DataFrame:
        return self._scan(table, self._folders(table, loads)).select(*table.columns)

    def _scan(self, table: Table, paths: list[str]) -> DataFrame:
        schema = table.schema.add(_CARRIED_OVER_COLUMN, BOOLEAN).add("load", TEXT)
        if not paths:
            # The always-false filter lets the optimizer detect an empty relation and prune joins.
            return self.spark.createDataFrame([], schema).filter(lit(False))
        reader = self.spark.read.schema(schema)
        return reader.option("basePath", self._path(table)).parquet(*paths)

    def _folders(self, table: Table, loads: list[_Load]) -> list[str]:
        if table.merge_key:
            return sorted(self._buckets(table, loads).values())
        return [
            self._load_path(table, load.number) for load in _get_active_loads(loads)
        ]

    def _buckets(self, table: Table, loads: list[_Load]) -> dict[str, str]:
        """Map each bucket name to the path of its latest version."""
        latest_paths = {}
        for load in reversed(_get_active_loads(loads)):
            path = self._load_path(table, load.number)
            for name in Folder(self.spark, path).names():
                if name.startswith(_BUCKET_COLUMN):
                    latest_paths.setdefault(name, f"{path}/{name}")
                elif not name.startswith(("_", ".")):
                    raise ValueError(
                        f"{path} is not in key buckets; load {table.name} afresh"
                    )
            if len(latest_paths) == NUM_KEY_BUCKETS:
                break
        return latest_paths

    def _loads(self, table: Table) -> list[_Load]:
        markers = (name.split(".", 2) for name in self._markers(table).names())
        return [
            _Load(number, load_type, unquote(load_id))
            for number, load_type, load_id in markers
        ]

    def _markers(self, table: Table) -> Folder:
        return Folder(self.spark, f"{self._path(table)}/_loads")

    def _load_path(self, table: Table, load_number: str) -> str:
        return f"{self._path(table)}/load={load_number}"

    def _path(self, table: Table) -> str:
        return f"{self.root}/{table.name.replace('.', '/')}"


def _merge_key_bucket(table: Table) -> Column:
    return pmod(xxhash64(*table.merge_key), lit(NUM_KEY_BUCKETS))


def _get_active_loads(loads: list[_Load]) -> list[_Load]:
    """Return the latest full load and all subsequent loads."""
    full_load_indices = [i for i, load in enumerate(loads) if load.extent == _FULL]
    return loads[max(full_load_indices, default=0) :]
