"""Normalise ids that differ only in case or surrounding whitespace.

Strings are compared exactly everywhere else, so these variants would otherwise create duplicate
dimension members and orphaned order lines.
"""

from dataclasses import replace
from functools import partial
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    count,
    count_if,
    lit,
    min_by,
    struct,
    translate,
)

from tillhouse.operators.joins import skew_safe_join, union_all
from tillhouse.operators.lineage import scratch_table
from tillhouse.operators.parallel import run_concurrently
from tillhouse.sources.schemas import RAW_ORDERS, RAW_PURCHASES, RAW_SALES, RAW_TABLES
from tillhouse.sources.tables import LONG, TEXT, Table, TableSource
from tillhouse.sources.warehouse import Warehouse

ID_COLUMNS = ("order_id", "customer_id", "product_id", "store_id", "supplier_id")

_ROW_COUNT_COLUMNS = {
    RAW_ORDERS: "order_rows",
    RAW_SALES: "sales_rows",
    RAW_PURCHASES: "purchase_rows",
}

ID_REPAIRS = Table(
    "audit.id_repairs",
    dict(
        id_column=TEXT,
        raw_id=TEXT,
        conformed_id=TEXT,
        **dict.fromkeys(_ROW_COUNT_COLUMNS.values(), LONG),
    ),
)

# Maps each raw table to its copy with conformed ids.
CONFORMED_TABLES = {
    raw: replace(raw, name=raw.name.replace("raw.", "conformed.")) for raw in RAW_TABLES
}


def normalise_id(raw_id: Column) -> Column:
    """Trim spaces, tabs and non-breaking spaces from an id and uppercase its ASCII letters."""
    return translate(btrim(raw_id, lit(" \t\u00a0")), ascii_lowercase, ascii_uppercase)


def id_repairs(source: TableSource) -> DataFrame:
    """Return each raw id that needs replacing, with its conformed id and row counts per raw table.

    Variants with the same normalised form are treated as one id. The conformed id is the normalised
    form if it occurs in the data, and otherwise the most frequent variant, with ties going to the
    lowest value. Null and blank ids are ignored.

    Only non-normalised variants are counted. The far more numerous normalised ids are just
    semi-joined against them.
    """
    ids = union_all(_unpivot_ids(table, source.read(table)) for table in RAW_TABLES)
    ids = ids.withColumn("plain", normalise_id(col("raw_id"))).filter("plain != ''")
    group_keys = ["id_column", "plain"]
    is_normalised = col("raw_id") == col("plain")
    variant_counts = scratch_table(
        ids.filter(~is_normalised)
        .groupBy(*group_keys, "raw_id")
        .agg(
            count("*").alias("rows"),
            *(
                count_if(col("tally") == name).alias(name)
                for name in _ROW_COUNT_COLUMNS.values()
            ),
        )
    )

    most_frequent = min_by("raw_id", struct(-col("rows"), "raw_id")).alias("commonest")
    groups = scratch_table(variant_counts.groupBy(*group_keys).agg(most_frequent))
    matches = skew_safe_join(
        ids.filter(is_normalised), groups, *group_keys, how="left_semi"
    )
    matched_ids = matches.select(*group_keys, col("plain").alias("sighted")).distinct()
    conformed_ids = groups.join(matched_ids, group_keys, "left").select(
        *group_keys, coalesce("sighted", "commonest").alias("conformed_id")
    )
    repairs = skew_safe_join(variant_counts, conformed_ids, *group_keys).filter(
        "raw_id != conformed_id"
    )
    return repairs.select(*ID_REPAIRS.columns)


def with_conformed_ids(df: DataFrame, repairs: DataFrame) -> DataFrame:
    """Replace the ids listed in `repairs`, preserving all rows and all other values."""
    columns = df.columns
    for name in (name for name in ID_COLUMNS if name in columns):
        id_mapping = repairs.filter(col("id_column") == name)
        id_mapping = id_mapping.select(col("raw_id").alias(name), "conformed_id")
        joined = skew_safe_join(df, id_mapping, name, how="left")
        df = joined.withColumn(name, coalesce("conformed_id", name)).select(*columns)
    return df


def write_conformed_tables(warehouse: Warehouse, source: TableSource) -> DataFrame:
    """Overwrite the id repairs table and the conformed tables, and return the stored repairs."""
    repairs = warehouse.replace(ID_REPAIRS, id_repairs(source))
    writes = [
        partial(
            warehouse.replace, conformed, with_conformed_ids(source.read(raw), repairs)
        )
        for raw, conformed in CONFORMED_TABLES.items()
    ]
    run_concurrently(warehouse.spark, writes)
    return repairs


def _unpivot_ids(table: Table, df: DataFrame) -> DataFrame:
    id_columns = [name for name in ID_COLUMNS if name in table.columns]
    tagged = df.withColumn("tally", lit(_ROW_COUNT_COLUMNS[table]))
    return tagged.unpivot("tally", id_columns, "id_column", "raw_id")
