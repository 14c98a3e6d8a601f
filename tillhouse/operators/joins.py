"""Joins and unions."""

from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    explode,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    xxhash64,
    zeroifnull,
)

from tillhouse.operators.lineage import materialize, scratch_table

# Join fan-out is negligible for a key with at most this many rows on one side.
SMALL_REPLICATION_FACTOR = 32

# A key that is hot on both sides is salted into grid cells of about this many rows per side.
CELL_ROWS = 500

_MAX_TASKS = 50_000

# Size limit for `broadcast_if_small`, and the estimated in-memory row size excluding strings.
BROADCAST_BYTES = 128 << 20
_ROW_BYTES = 48


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized lookup table if it fits in `BROADCAST_BYTES`.

    Use this when the other side is many times larger, so shuffling it costs far more than Spark's
    own threshold assumes. No hint is added if the session has disabled automatic broadcast joins.
    """
    if lookup.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith(
        "-"
    ):
        return lookup
    string_sizes = [
        zeroifnull(octet_length(name))
        for name, dtype in lookup.dtypes
        if dtype == "string"
    ]
    estimated_bytes = (
        lookup.agg(F.sum(sum(string_sizes, lit(_ROW_BYTES)))).first()[0] or 0
    )
    return broadcast(lookup) if estimated_bytes <= BROADCAST_BYTES else lookup


def skew_safe_join(
    rows: DataFrame,
    other: DataFrame,
    *keys: str,
    how: str = "inner",
    match_nulls: bool = False,
) -> DataFrame:
    """Perform an inner, left, semi or anti equi-join that lets Spark split hot keys in `rows`.

    Adaptive query execution (AQE) splits a skewed join partition only if both sides come directly
    from a shuffle and no downstream step relies on the join's partitioning. A plain join to a table
    just grouped by the join key breaks the first condition, and grouping its result by that key
    breaks the second. A null-safe comparison shuffles on derived expressions, so it meets both.
    A small `other` is still broadcast once Spark knows its runtime size.
    """
    if not match_nulls:
        for key in keys:
            other = other.filter(col(key).isNotNull())
    aliases = {key: f"_other_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return rows.join(other.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def many_to_many_join(rows: DataFrame, other: DataFrame, *keys: str) -> DataFrame:
    """Perform an inner equi-join, salting keys that are hot on both sides across many tasks.

    AQE detects skew from input sizes, so it misses a key whose few thousand rows per side produce
    millions of output rows. Such keys are salted into a two-dimensional grid whose cells are joined
    independently. `other` should be the side whose keys are usually unique: if none are heavily
    duplicated, the only overhead over a plain join is one count of its keys.
    """
    right_counts = (
        other.dropna(subset=keys).groupBy(*keys).agg(F.count("*").alias("_across"))
    )
    frequent_keys = right_counts.filter(col("_across") > SMALL_REPLICATION_FACTOR)
    if not frequent_keys.count():
        return rows.join(other, list(keys))

    key_counts = (
        rows.groupBy(*keys)
        .agg(F.count("*").alias("_down"))
        .join(frequent_keys, list(keys))
    )
    hot_keys = key_counts.filter(
        col("_down").cast("double") * col("_across") > CELL_ROWS**2
    )
    salt_counts = {axis: ceil(col(axis) / CELL_ROWS) for axis in ("_down", "_across")}
    salt_grids = scratch_table(hot_keys.withColumns(salt_counts))
    num_cells = salt_grids.agg(F.sum(col("_down") * col("_across"))).first()[0]
    if not num_cells:
        return rows.join(other, list(keys))

    def salt_and_replicate(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        # Duplicates hash identically, so salt by row ID. Materialize to keep salts stable on retry.
        salt = pmod(xxhash64(monotonically_increasing_id()), col(salt_col))
        salted = materialize(
            skew_safe_join(df, salt_grids, *keys).withColumn(salt_col, salt)
        )
        replicated = salted.withColumn(replica_col, _explode_range(replica_col))
        return replicated.repartition(min(num_cells, _MAX_TASKS), *salted_keys)

    salted_keys = [*keys, "_down", "_across"]
    salted_join = salt_and_replicate(rows, "_down", "_across").join(
        salt_and_replicate(other, "_across", "_down").hint("merge"), salted_keys
    )
    non_skewed = skew_safe_join(other, salt_grids.select(*keys), *keys, how="left_anti")
    return rows.join(non_skewed, list(keys)).unionByName(
        salted_join.drop("_down", "_across")
    )


def _explode_range(count: str) -> Column:
    return explode(sequence(lit(0), col(count) - 1))


def filter_by_keys(
    rows: DataFrame, lookup: DataFrame, *keys: str, match_nulls: bool = False
) -> DataFrame:
    """Return the rows whose keys exist in `lookup`. Either side may contain hot keys."""
    distinct_keys = lookup.select(*keys).distinct()
    return skew_safe_join(
        rows, distinct_keys, *keys, how="left_semi", match_nulls=match_nulls
    )


def with_membership_flag(
    rows: DataFrame, lookup: DataFrame, key: str, flag_col: str
) -> DataFrame:
    """Add `flag_col`, indicating whether the row's key is in `lookup`. Null keys never match."""
    flagged_keys = lookup.select(key).distinct().withColumn(flag_col, lit(True))
    return skew_safe_join(rows, flagged_keys, key, how="left").fillna({flag_col: False})


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames with the same columns, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def incremental_join(
    left_existing: DataFrame,
    left_new: DataFrame,
    right_existing: DataFrame,
    right_new: DataFrame,
    join: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    """Return the delta of an inner join after appends to both sides, with each new match once."""
    right_all = right_existing.unionByName(right_new)
    return join(left_new, right_all).unionByName(join(left_existing, right_new))
