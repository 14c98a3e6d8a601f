"""Deduplication of versioned rows by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest `order_by` values for each key. Nulls sort lowest.

    Ties are broken by the greatest value in the remaining columns, in column order, so the result
    is deterministic. Aggregating instead of using a window reduces hot keys before the shuffle.
    """
    other_columns = [name for name in df.columns if name not in (*keys, *order_by)]
    latest = df.groupBy(*keys).agg(
        F.max(struct(*order_by, *other_columns)).alias("_latest")
    )
    return latest.select(*keys, "_latest.*").select(*df.columns)
