"""Table definitions and schema enforcement."""

from dataclasses import dataclass
from datetime import datetime
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, raise_error
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tillhouse.functions.dates import timestamp_ntz_lit

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
BOOLEAN = BooleanType()
DAY = DateType()
TIMESTAMP = TimestampNTZType()

# Audit timestamps default to the run timestamp, and flags default to true.
_AUDIT_TIMESTAMP_COLUMNS = ("ingested_at", "logged_at", "loaded_at", "refreshed_at")
_FLAG_COLUMNS = ("is_current", "is_active")

# Parquet v2 delta-encodes ids, keys and timestamps, so they are small even before compression.
COMPACT_PARQUET = {
    "compression": "zstd",
    "parquet.writer.version": "v2",
    # Orders repeat across lines just enough for Parquet to pick dictionary over delta encoding.
    "parquet.enable.dictionary#order_id": "false",
    "parquet.enable.dictionary#order_key": "false",
}


class SchemaError(ValueError):
    """Raised when data is missing a column that its table declares."""


@dataclass(frozen=True, eq=False)
class Table:
    """A table's schema, constraints and storage options.

    Attributes:
        name: `layer.table` for a stored table.
        columns: column names and types, in storage order.
        required: non-nullable columns. A null in any of them fails the write.
        control: the amount column summed as the control total after a load.
        merge_key: the columns that an upsert matches rows on.
        partition_by: the partition columns.
        compact: whether to write with `COMPACT_PARQUET`. Spark estimates join input size from file
            size, so joins to a compact table should specify whether it may be broadcast.
    """

    name: str
    columns: dict[str, DataType]
    required: tuple[str, ...] = ()
    control: str | None = None
    merge_key: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()
    compact: bool = False

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(name, dtype) for name, dtype in self.columns.items()]
        )

    @property
    def id_column(self) -> str:
        return next(iter(self.columns))

    def columns_except(self, *names: str) -> dict[str, DataType]:
        return {
            name: dtype for name, dtype in self.columns.items() if name not in names
        }

    def expect_columns(self, actual_columns: list[str]) -> None:
        """Raise `SchemaError` unless every declared column is present."""
        missing = [name for name in self.columns if name not in actual_columns]
        if missing:
            raise SchemaError(f"{self.name} lacks the columns {', '.join(missing)}")


class TableSource(Protocol):
    """Interface for reading tables from an extract, a warehouse or a data generator."""

    def read(self, table: Table) -> DataFrame: ...


def conform_to_schema(
    df: DataFrame, table: Table, as_of: datetime | None = None
) -> DataFrame:
    """Select the table's columns from `df` in schema order and cast them to their declared types.

    Missing or null flags default to true. Missing or null audit timestamps default to `as_of`, if
    given. Parquet enforces no constraints, so a null in a required column raises an error when the
    DataFrame is evaluated.
    """
    defaults = dict.fromkeys(_FLAG_COLUMNS, lit(True))
    if as_of is not None:
        defaults.update(
            dict.fromkeys(_AUDIT_TIMESTAMP_COLUMNS, timestamp_ntz_lit(as_of))
        )
    input_types = {field.name: field.dataType for field in df.schema}
    table.expect_columns([*input_types, *defaults])

    def conform_column(name: str, dtype: DataType) -> Column:
        if name not in input_types:
            return defaults[name].alias(name)
        value = (
            col(name)
            if input_types[name] == dtype
            else col(name).cast(dtype).alias(name)
        )
        if name in defaults:
            return coalesce(value, defaults[name]).alias(name)
        if name in table.required:
            return coalesce(value, raise_error(f"{table.name}.{name} is null")).alias(
                name
            )
        return value

    return df.select(
        *(conform_column(name, dtype) for name, dtype in table.columns.items())
    )
