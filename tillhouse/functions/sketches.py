"""Mergeable HyperLogLog sketches for approximate distinct counts."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    when,
    xxhash64,
)

# HyperLogLog sketches with 2^14 registers have a standard error of 0.8%.
_PRECISION = 14


def distinct_sketch(column: str) -> Column:
    """Aggregate: sketch the non-null values, hashed first to support any type and empty strings."""
    return hll_sketch_agg(when(isnotnull(column), xxhash64(column)), _PRECISION)


def distinct_estimate(sketch_column: str) -> Column:
    """Aggregate: merge the sketches and return the approximate distinct count."""
    return hll_sketch_estimate(hll_union_agg(sketch_column))
