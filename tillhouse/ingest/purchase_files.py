"""Purchase file ingestion: CSV with a header line and one purchase per line."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    get,
    isnull,
    length,
    lit,
    regexp_extract_all,
    substring,
    transform,
    when,
)

from tillhouse.functions.money import GRAND_TOTAL, MONEY, total_cost
from tillhouse.ingest.verdicts import (
    filter_new_records,
    parse_timestamp,
    write_by_verdict,
    with_verdict,
)
from tillhouse.sources.schemas import PURCHASE_FILES, RAW_PURCHASES
from tillhouse.sources.tables import INT, TEXT, TIMESTAMP, Table
from tillhouse.sources.warehouse import Warehouse

# A separate table with the raw schema, since a refresh overwrites `raw.purchases` from the extract.
FILE_PURCHASES = replace(RAW_PURCHASES, name="raw.file_purchases")
QUARANTINED_LINES = Table(
    "quarantine.purchase_files", {**PURCHASE_FILES.columns, "verdict": TEXT}
)
LINE_INTAKE = Table(
    "audit.purchase_files_intake",
    {**QUARANTINED_LINES.columns, **RAW_PURCHASES.columns_except("ingested_at")},
)

_FIELDS = RAW_PURCHASES.columns_except("total_cost", "ingested_at")

# Spark's CSV reader silently repairs unclosed quotes, so fields are matched with a strict regex.
# A field is either quoted, with inner quotes doubled, or does not begin with a quote.
_CSV_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|(?!")[^,]*+'
_NUMBER_PATTERNS = {
    INT: r"\A[+-]?\d+\z",
    MONEY: r"\A[+-]?(\d+\.?\d*+|\.\d+)([eE][+-]?\d{1,3})?\z",
}


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse non-header lines and add a verdict. Typed fields replace the text of accepted lines."""
    text = concat("line_text", lit(","))
    is_well_formed = text.rlike(rf"\A(?:(?:{_CSV_FIELD_PATTERN}),){{{len(_FIELDS)}}}\z")
    cells = when(
        is_well_formed, regexp_extract_all(text, lit(f"({_CSV_FIELD_PATTERN}),"))
    )
    tokenized = lines.filter(col("line_no") != 1).withColumn(
        "cells", transform(cells, _unquote_field)
    )

    raw_fields = {name: get("cells", index) for index, name in enumerate(_FIELDS)}
    purchases = tokenized.withColumns(
        {name: _cast_field(raw_fields[name], name) for name in _FIELDS}
    )
    cost = total_cost(col("quantity"), col("unit_cost"), GRAND_TOTAL)
    return with_verdict(
        purchases.withColumn("total_cost", cost.try_cast(MONEY)),
        FILE_PURCHASES,
        text="line_text",
        malformed=isnull("cells"),
        given={
            name: value.isNotNull()
            for name, value in {**raw_fields, "total_cost": cost}.items()
        },
    ).select(*LINE_INTAKE.columns)


def load_lines(warehouse: Warehouse, lines: DataFrame, load_id: str) -> None:
    """Load purchases from lines not yet ingested, and quarantine invalid lines."""
    new_lines = filter_new_records(warehouse, lines, LINE_INTAKE, load_id)
    write_by_verdict(
        warehouse,
        parse_lines(new_lines),
        load_id,
        intake=LINE_INTAKE,
        raw=FILE_PURCHASES,
        quarantine=QUARANTINED_LINES,
    )


def _unquote_field(cell: Column) -> Column:
    unquoted = F.replace(substring(cell, 2, length(cell) - 2), lit('""'), lit('"'))
    value = when(cell.startswith('"'), unquoted).otherwise(cell)
    return when(value != "", value)


def _cast_field(cell: Column, name: str) -> Column:
    data_type = _FIELDS[name]
    if data_type == TIMESTAMP:
        return parse_timestamp(cell, " ")
    if data_type in _NUMBER_PATTERNS:
        return when(cell.rlike(_NUMBER_PATTERNS[data_type]), cell.try_cast(data_type))
    return cell
