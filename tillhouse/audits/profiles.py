"""Single-pass table profiling that shuffles fixed-size sketches instead of raw values."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    count_if,
    expr,
    inline,
    length,
    lit,
    spark_partition_id,
    struct,
)

from tillhouse.functions.sketches import distinct_estimate, distinct_sketch
from tillhouse.operators.joins import union_all
from tillhouse.sources.tables import TEXT

# Per-task sketches are first merged into this many groups, so no single task merges them all.
_NUM_MERGE_GROUPS = 256

# A frequent-items sketch of this size overestimates a count by at most 0.1% of the total rows.
_MAX_TRACKED_VALUES = 3000


def column_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Profile each column: row, null and empty counts, max length and estimated cardinality."""
    partial_profiles = union_all(
        _compute_partial_profiles(name, df) for name, df in tables.items()
    )
    return partial_profiles.groupBy("table_name", "column_name").agg(
        F.sum("rows").alias("total_records"),
        F.sum("nulls").alias("null_records"),
        F.sum("empties").alias("empty_records"),
        F.max("longest").alias("max_length"),
        distinct_estimate("values").alias("distinct_estimate"),
    )


def hot_keys(
    df: DataFrame, columns: Sequence[str], min_share: float = 0.01
) -> DataFrame:
    """Find string column values that occur in at least `min_share` of rows, with estimated counts.

    Values down to 75% of `min_share` are also reported, to allow for sketch estimation error.
    """
    sketch_exprs = [
        call_function(
            "approx_top_k_accumulate", col(name), lit(_MAX_TRACKED_VALUES)
        ).alias(name)
        for name in columns
    ]
    partial_sketches = _group_by_partition_bucket(df).agg(
        count("*").alias("_rows"), *sketch_exprs
    )
    merged_sketches = (
        partial_sketches.unpivot("_rows", list(columns), "column_name", "sketch")
        .groupBy("column_name")
        .agg(
            F.sum("_rows").alias("rows"),
            expr(f"approx_top_k_combine(sketch, {_MAX_TRACKED_VALUES})").alias(
                "sketch"
            ),
        )
    )
    frequent_items = inline(
        expr(f"approx_top_k_estimate(sketch, {_MAX_TRACKED_VALUES})")
    )
    return (
        merged_sketches.select("column_name", "rows", frequent_items)
        .filter(
            col("item").isNotNull() & (col("count") >= col("rows") * min_share * 0.75)
        )
        .selectExpr("column_name", "item AS key_value", "count AS rows_estimate")
    )


def _compute_partial_profiles(table_name: str, df: DataFrame) -> DataFrame:
    profiles_expr = array(
        *(
            _build_column_profile(field.name, field.dataType == TEXT)
            for field in df.schema
        )
    )
    partial_profiles = (
        _group_by_partition_bucket(df)
        .agg(profiles_expr.alias("profiles"))
        .select("profiles")
    )
    # Add a zero-count profile so that the columns of an empty table still appear in the output.
    empty_profile = df.filter(lit(False)).agg(profiles_expr.alias("profiles"))
    return partial_profiles.union(empty_profile).select(
        lit(table_name).alias("table_name"), inline("profiles")
    )


def _build_column_profile(column_name: str, is_string: bool) -> Column:
    column = col(column_name)
    empty_count = count_if(column == "") if is_string else lit(None).cast("long")
    max_length = F.max(length(column)) if is_string else lit(None).cast("int")
    return struct(
        lit(column_name).alias("column_name"),
        count("*").alias("rows"),
        count_if(column.isNull()).alias("nulls"),
        empty_count.alias("empties"),
        max_length.alias("longest"),
        distinct_sketch(column_name).alias("values"),
    )


def _group_by_partition_bucket(df: DataFrame) -> GroupedData:
    return df.withColumn("_group", spark_partition_id() % _NUM_MERGE_GROUPS).groupBy(
        "_group"
    )
