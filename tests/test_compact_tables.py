"""Verify that the large tables written by a refresh are stored compactly."""

from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit

from tillhouse.marts.tables import CUSTOMER_LIFETIME_VALUE
from tillhouse.sources.schemas import RAW_SALES
from tillhouse.star.tables import FACT_SALES

NUM_ROWS = 100_000


@pytest.mark.parametrize("table", [RAW_SALES, FACT_SALES, CUSTOMER_LIFETIME_VALUE])
def test_sequential_ids_compress_to_under_one_byte_per_row(spark, warehouse, table):
    null_columns = {
        name: lit(None).cast(data_type) for name, data_type in table.columns.items()
    }
    df = spark.range(NUM_ROWS, numPartitions=1).withColumns(
        null_columns | {table.id_column: col("id")}
    )
    stored_ids = warehouse.replace(table, df).select(col(table.id_column).cast("long"))
    assert sorted(stored_ids.toArrow()[0].to_pylist()) == list(range(NUM_ROWS))
    assert (
        sum(file.stat().st_size for file in Path(warehouse.root).rglob("*.parquet"))
        < NUM_ROWS
    )
