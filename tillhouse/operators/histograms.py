"""Exact quantiles of a low-cardinality column, for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when


def histogram_by(
    rows: DataFrame, group_by: Sequence[str], value_col: str
) -> GroupedData:
    """Build a per-group histogram with a `count` per value, to be aggregated with `quantile`."""
    group_window = Window.partitionBy(*group_by)
    count_cols = {
        "_so_far": F.sum("count").over(group_window.orderBy(value_col)),
        "_all": F.sum("count").over(group_window),
    }
    return (
        rows.groupBy(*group_by, value_col)
        .count()
        .withColumns(count_cols)
        .groupBy(*group_by)
    )


def quantile(value_col: str, percent: int) -> Column:
    """Aggregate a histogram to the smallest value whose cumulative percentage reaches `percent`."""
    return F.min(when(col("_so_far") * 100 >= col("_all") * percent, col(value_col)))
