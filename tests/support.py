"""Helpers for building test tables and comparing results."""

from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime
from decimal import Decimal
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DecimalType, StructType

from tillhouse.definitions import load_definition, with_shared_ctes
from tillhouse.sources.extract import source_name
from tillhouse.sources.schemas import SOURCE_TABLES
from tillhouse.sources.tables import TIMESTAMP, Table
from tillhouse.sources.warehouse import Warehouse


def make_arrow_table(schema: StructType, records: list[dict]) -> pa.Table:
    """Build an Arrow table. Decimals and timestamps may be strings; missing columns are null."""

    def cast_value(value, data_type):
        if value is not None and isinstance(data_type, DecimalType):
            return Decimal(value)
        if isinstance(value, str) and data_type == TIMESTAMP:
            return datetime.fromisoformat(value)
        return value

    unknown_columns = {name for record in records for name in record} - set(
        schema.names
    )
    assert not unknown_columns, f"no such columns: {unknown_columns}"
    typed_records = [
        {f.name: cast_value(row.get(f.name), f.dataType) for f in schema}
        for row in records
    ]
    return pa.Table.from_pylist(typed_records, to_arrow_schema(schema))


def create_table_df(
    spark: SparkSession, table: Table, records: list[dict]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table.schema, records), table.schema)


def create_df(spark: SparkSession, ddl: str, rows) -> DataFrame:
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(make_arrow_table(schema, records), schema)


def write_extract(extract_dir: Path, tables: dict[Table, list[dict]]) -> str:
    """Write the records as a Parquet extract and return its path. Omitted tables are empty."""
    extract_dir.mkdir(parents=True, exist_ok=True)
    for table in SOURCE_TABLES:
        arrow_table = make_arrow_table(table.schema, tables.get(table, []))
        pq.write_table(arrow_table, extract_dir / f"{source_name(table)}.parquet")
    return str(extract_dir)


def read_records(extract_dir: Path | str, table: Table) -> list[dict]:
    return pq.read_table(
        Path(extract_dir) / f"{source_name(table)}.parquet"
    ).to_pylist()


def to_sorted_lines(rows: DataFrame, *columns: str) -> list[str]:
    """Collect rows as sorted lines of space-separated values for concise assertions."""
    selected_df = rows.select(*columns) if columns else rows
    return sorted(" ".join(map(str, row)) for row in selected_df.collect())


def bag(rows: DataFrame) -> Counter:
    return Counter(map(tuple, rows.collect()))


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override the Spark session configuration, restoring it on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def max_partition_rows(rows: DataFrame) -> int:
    return rows.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


def split_extract(output_dir: Path, source: str) -> list[str]:
    """Split the rows of `source` into two extracts and return their paths."""
    tables = {table: read_records(source, table) for table in SOURCE_TABLES}
    return [
        write_extract(
            output_dir / f"half-{n}",
            {table: rows[n::2] for table, rows in tables.items()},
        )
        for n in range(2)
    ]


def run_sql(extract_dir: Path | str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query against an extract and return the column names and rows."""
    with duckdb.connect() as db:
        for name in map(source_name, SOURCE_TABLES):
            db.execute(f"CREATE VIEW {name} AS FROM '{extract_dir}/{name}.parquet'")
        result = db.sql(sql)
        return list(result.columns), result.fetchall()


def query_shared_cte(extract_dir: Path | str, cte_name: str) -> list[dict]:
    """Return the rows of a CTE shared by the SQL definitions, such as `booked_orders`."""
    columns, rows = run_sql(extract_dir, with_shared_ctes(f"SELECT * FROM {cte_name}"))
    return [dict(zip(columns, row, strict=True)) for row in rows]


def assert_matches_definition(
    result: DataFrame, name: str, extract_dir: Path | str
) -> None:
    """Assert the result matches its SQL definition, ignoring columns that SQL cannot reproduce."""
    comparable_df = result.drop("run_id", "order_key", "sale_key", "purchase_key")
    assert_same_rows(comparable_df, load_definition(name), extract_dir)


def assert_same_rows(result: DataFrame, sql: str, extract_dir: Path | str) -> None:
    """Assert the result matches the query output, ignoring row order.

    Floats use a relative tolerance of 1e-9; all other values must match exactly.
    """
    columns, expected = run_sql(extract_dir, sql)
    assert result.columns == columns

    def get_sort_key(row):
        return repr([value for value in row if not isinstance(value, float)])

    def with_float_tolerance(row):
        return tuple(
            pytest.approx(v, rel=1e-9) if isinstance(v, float) else v for v in row
        )

    actual = sorted(map(tuple, result.collect()), key=get_sort_key)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        actual, sorted(expected, key=get_sort_key), strict=True
    ):
        assert actual_row == with_float_tolerance(expected_row)


class RecordingWarehouse(Warehouse):
    """Records the last DataFrame appended or upserted to each table for query plan inspection."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.written: dict[Table, DataFrame] = {}

    def append(self, table, rows, load_id):
        self.written[table] = rows
        super().append(table, rows, load_id)

    def upsert(self, table, rows, load_id):
        self.written[table] = rows
        super().upsert(table, rows, load_id)


class CrashingWarehouse(Warehouse):
    """Simulates a single crash right after the `crash_after`-th append or upsert is committed."""

    def __init__(self, spark: SparkSession, root: str, crash_after: int):
        super().__init__(spark, root)
        self._writes = count(1)
        self._crash_after = crash_after

    def append(self, table, rows, load_id):
        super().append(table, rows, load_id)
        self._maybe_crash()

    def upsert(self, table, rows, load_id):
        super().upsert(table, rows, load_id)
        self._maybe_crash()

    def _maybe_crash(self):
        if next(self._writes) == self._crash_after:
            raise InterruptedError("planned crash")
