"""Stratified sampling that is deterministic for a seed, regardless of row order or partitioning."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    explode,
    isnull,
    least,
    lit,
    log,
    row_number,
    sequence,
    struct,
    xxhash64,
)

from tillhouse.functions.draws import random_fraction
from tillhouse.operators.joins import skew_safe_join


def stratified_sample(
    rows: DataFrame, strata: Sequence[str], size: int, seed: int
) -> DataFrame:
    """Sample `size` rows per stratum without replacement, keeping all rows of smaller strata.

    Adds `stratum_rows` and the sampling `weight`, the number of rows each sampled row represents.

    Each row gets an exponentially distributed arrival time, and the earliest `size` are selected.
    Duplicate rows hash identically but need independent times. For `n` duplicates, the intervals
    between successive arrivals are exponential with rates n, n - 1, and so on, so only the first
    `size` arrivals are computed, regardless of the number of duplicates.
    """
    distinct_rows = rows.groupBy(*rows.columns).agg(count("*").alias("_copies"))
    candidates = distinct_rows.withColumn(
        "_copy", explode(sequence(lit(0), least("_copies", lit(size)) - 1))
    )

    # xxhash64 skips nulls, so add null flags to distinguish (x, null) from (null, x).
    row_hash = xxhash64(*rows.columns, *map(isnull, rows.columns))

    def add_interval(acc, index):
        exp_sample = -log(random_fraction(struct(row_hash, index), seed, "sample"))
        return acc + exp_sample / (col("_copies") - index)

    arrival_time = aggregate(sequence(lit(0), "_copy"), lit(0.0), add_interval)
    # Spark applies a limit on row_number within each task before the shuffle.
    rank = row_number().over(
        Window.partitionBy(*strata).orderBy("_finish", *rows.columns)
    )
    sampled = candidates.withColumn("_finish", arrival_time).withColumn("_place", rank)
    sampled = sampled.filter(col("_place") <= size).select(*rows.columns)

    counts = rows.groupBy(*strata).agg(count("*").alias("stratum_rows"))
    weight = col("stratum_rows") / least("stratum_rows", lit(size))
    return skew_safe_join(sampled, counts, *strata, match_nulls=True).withColumn(
        "weight", weight
    )
