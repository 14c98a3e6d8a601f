"""Each fact build attempt writes staging files, which must be no larger than the fact table."""

import pyarrow.parquet as pq

from tillhouse.settings import EXTRACT_TIME
from tillhouse.sources.extract import Extract
from tillhouse.star.build import build_star
from tillhouse.star.tables import FACT_ORDERS


def test_staging_files_use_zstd_and_delta_encoding(
    spark, awkward_extract, warehouse, monkeypatch
):
    original_replace = warehouse.replace
    staged_metadata = []

    def spy_replace(table, rows, as_of):
        if table is FACT_ORDERS:
            staged_metadata.extend(pq.read_metadata(file) for file in rows.inputFiles())
        return original_replace(table, rows, as_of)

    monkeypatch.setattr(warehouse, "replace", spy_replace)
    build_star(warehouse, Extract(spark, awkward_extract), EXTRACT_TIME, [FACT_ORDERS])
    id_columns = [
        metadata.row_group(0).column(0)
        for metadata in staged_metadata
        if metadata.num_rows
    ]
    assert {(c.path_in_schema, c.compression) for c in id_columns} == {
        ("order_id", "ZSTD")
    }
    assert all("DELTA_BYTE_ARRAY" in column.encodings for column in id_columns)
