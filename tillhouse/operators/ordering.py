"""Row numbers, running totals and as-of joins over groups of any size.

A standard window processes each group in one task, which fails when a hot key, such as a product
or a guest account, makes up much of a table. These operators instead range-partition the table
into roughly equal partitions, splitting groups where necessary. Each partition is processed
independently and needs only one or two summary rows from each of the others.

Range boundaries come from sampling, so the partitions are materialized before they are summarised.
Otherwise a retried stage could produce partitions that no longer match the summaries.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    last,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    split,
    struct,
    when,
)

from tillhouse.operators.joins import skew_safe_join
from tillhouse.operators.lineage import Store, materialize

_PARTITION_ID_COLUMN = "_slice"
_POSITION_COLUMN = "_position"


def with_surrogate_key(
    rows: DataFrame,
    key_col: str,
    order_by: Sequence[Column | str] = (),
    start: int = 1,
    store: Store = materialize,
) -> DataFrame:
    """Prepend a surrogate key column of consecutive integers beginning at `start`.

    Keys are deterministic if `order_by` has no ties. Without `order_by`, rows are numbered in their
    current partition order, which avoids a shuffle. `store` materializes the rows before they are
    counted; with Parquet, the count reads only two columns.
    """
    partitioned = store(
        _sort_with_partition_positions(rows, order_by)
        if order_by
        else _with_partition_positions(rows)
    )
    partition_stats = (
        partitioned.groupBy(_PARTITION_ID_COLUMN)
        .agg(F.min(_POSITION_COLUMN), count("*"))
        .collect()
    )

    offsets = [0] * (max((stats[0] for stats in partition_stats), default=0) + 1)
    next_key = start
    for partition_id, first_position, row_count in sorted(partition_stats):
        offsets[partition_id] = next_key - first_position
        next_key += row_count

    # A single string literal keeps the query plan small regardless of the partition count.
    offset = split(lit(",".join(map(str, offsets))), ",").cast("array<bigint>")[
        col(_PARTITION_ID_COLUMN)
    ]
    return partitioned.select(
        (col(_POSITION_COLUMN) + offset).alias(key_col), *rows.columns
    )


@dataclass(frozen=True, eq=False)
class WindowFunction(ABC):
    """A window function over `value` in the preceding or following rows of a group."""

    value: Column

    @abstractmethod
    def of_slice(self) -> Column:
        """Return the partial aggregate of a group's rows in one partition."""

    @abstractmethod
    def along(
        self, value: Column, partition_by: Sequence[str], order_col: str
    ) -> Column:
        """Return the window expression, applied to both partition rows and partition summaries."""

    def combine(self, local_result: Column, carry_over: Column) -> Column:
        """Merge the partition-local result with the value carried over from other partitions."""
        return coalesce(local_result, carry_over)


class SumBefore(WindowFunction):
    """The running sum of `value` over the group's preceding rows, or 0 for its first row."""

    def of_slice(self) -> Column:
        return F.sum(self.value)

    def along(
        self, value: Column, partition_by: Sequence[str], order_col: str
    ) -> Column:
        return F.sum(value).over(_preceding_rows_window(partition_by, asc(order_col)))

    def combine(self, local_result: Column, carry_over: Column) -> Column:
        return coalesce(local_result, lit(0)) + coalesce(carry_over, lit(0))


class LastBefore(WindowFunction):
    """The last non-null `value` among the group's preceding rows."""

    def of_slice(self) -> Column:
        return max_by(self.value, when(self.value.isNotNull(), col(_POSITION_COLUMN)))

    def along(
        self, value: Column, partition_by: Sequence[str], order_col: str
    ) -> Column:
        return last(value, ignorenulls=True).over(
            _preceding_rows_window(partition_by, asc(order_col))
        )


class FirstAfter(WindowFunction):
    """The first non-null `value` among the group's following rows."""

    def of_slice(self) -> Column:
        return min_by(self.value, when(self.value.isNotNull(), col(_POSITION_COLUMN)))

    def along(
        self, value: Column, partition_by: Sequence[str], order_col: str
    ) -> Column:
        # Unbounded following frames take quadratic time in Spark, so reverse the sort instead.
        return last(value, ignorenulls=True).over(
            _preceding_rows_window(partition_by, desc(order_col))
        )


def with_window_columns(
    rows: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    **wanted: WindowFunction,
) -> DataFrame:
    """Add a column for each window function in `wanted`, evaluated over each sorted group.

    Null keys form their own group. If `group_by` is empty, the whole table is one group.
    """
    if not group_by:
        single_group = rows.withColumn("_whole", lit(True))
        return with_window_columns(single_group, ["_whole"], order_by, **wanted).drop(
            "_whole"
        )

    partitioned = materialize(
        _sort_with_partition_positions(rows, [*group_by, *order_by])
    )
    partition_keys = [*group_by, _PARTITION_ID_COLUMN]
    carry_cols = {name: f"_carried_{name}" for name in wanted}

    summaries = partitioned.groupBy(*partition_keys).agg(
        *(func.of_slice().alias(name) for name, func in wanted.items())
    )
    carry_exprs = [
        func.along(col(name), group_by, _PARTITION_ID_COLUMN).alias(carry_cols[name])
        for name, func in wanted.items()
    ]
    # At most two rows per partition: only its first and last groups can cross a boundary.
    carry_over = summaries.select(*partition_keys, *carry_exprs).dropna(
        "all", subset=[*carry_cols.values()]
    )

    joined = skew_safe_join(
        partitioned,
        broadcast(carry_over),
        *partition_keys,
        how="left",
        match_nulls=True,
    )
    result_cols = [
        func.combine(
            func.along(func.value, partition_keys, _POSITION_COLUMN),
            col(carry_cols[name]),
        ).alias(name)
        for name, func in wanted.items()
    ]
    return joined.select(*rows.columns, *result_cols)


def as_of_join(
    rows: DataFrame, history: DataFrame, key: str, at: str, valid_from: str
) -> DataFrame:
    """Join each row to the `history` record in effect for its key at the row's `at` time.

    The match is the record with the latest `valid_from` not after `at`, with ties broken by the
    greatest values in the other columns. Unmatched rows get nulls. Both sides are unioned and
    sorted, so matching is linear even for a key with many rows and many history records.
    """
    value_cols = [name for name in history.columns if name != key]
    versions = history.filter(
        col(key).isNotNull() & col(valid_from).isNotNull()
    ).select(key, col(valid_from).alias(at), struct(*value_cols).alias("_entry"))
    version = col("_entry")
    timeline = with_window_columns(
        rows.unionByName(versions, allowMissingColumns=True),
        [key],
        [at, version.asc_nulls_last()],
        _match=LastBefore(version),
    )
    return timeline.filter(version.isNull()).select(*rows.columns, "_match.*")


def _sort_with_partition_positions(
    rows: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    # Salt the sort key with the input partition ID so that even long runs of equal keys are split.
    # Unlike a random salt, it is stable across task retries.
    salted = rows.withColumn("_salt", spark_partition_id())
    sorted_df = salted.repartitionByRange(*order_by, "_salt").sortWithinPartitions(
        *order_by
    )
    return _with_partition_positions(sorted_df.drop("_salt"))


def _with_partition_positions(rows: DataFrame) -> DataFrame:
    """Add each row's partition ID and a position that increments within the partition."""
    position_cols = {
        _PARTITION_ID_COLUMN: spark_partition_id(),
        _POSITION_COLUMN: monotonically_increasing_id(),
    }
    return rows.withColumns(position_cols)


def _preceding_rows_window(partition_by: Sequence[str], order_by: Column) -> WindowSpec:
    return (
        Window.partitionBy(*partition_by)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
