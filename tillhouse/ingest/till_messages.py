"""Till message ingestion: each message is a JSON object containing one order line."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    from_json,
    get,
    isnull,
    json_object_keys,
    lit,
    schema_of_variant,
    try_variant_get,
    when,
    xxhash64,
)

from tillhouse.functions.money import GRAND_TOTAL, MONEY, net_amount
from tillhouse.ingest.verdicts import (
    filter_new_records,
    parse_timestamp,
    write_by_verdict,
    with_verdict,
)
from tillhouse.sources.schemas import RAW_SALES, SALES_FEED
from tillhouse.sources.tables import TEXT, Table
from tillhouse.sources.warehouse import Warehouse

# A separate table with the raw schema, since a refresh overwrites `raw.sales` from the extract.
TILL_SALES = replace(RAW_SALES, name="raw.till_sales")
QUARANTINED_MESSAGES = Table(
    "quarantine.sales_feed", {**SALES_FEED.columns, "verdict": TEXT}
)
MESSAGE_INTAKE = Table(
    "audit.sales_feed_intake",
    {**QUARANTINED_MESSAGES.columns, **RAW_SALES.columns_except("ingested_at")},
)

_FIELDS = RAW_SALES.columns_except("net_amount", "ingested_at")
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Matches text whose strings are all double-quoted, terminated and free of raw control characters.
_STRICT_STRINGS_PATTERN = r"""\A(?:[^"']++|"(?:[^"\\\x00-\x1f]++|\\[^'])*+")*+\z"""


def parse_messages(messages: DataFrame) -> DataFrame:
    """Parse messages and add a verdict. Typed fields replace the payload of accepted messages."""
    parsed = _with_parsed_payload(messages)
    typed_cols = {
        "quantity": _extract_number("quantity", "BIGINT"),
        "unit_price": _extract_number("unit_price", "BIGINT|DECIMAL|DOUBLE"),
        "discount_pct": _extract_number("discount_pct", "BIGINT|DECIMAL|DOUBLE"),
        "sale_date": parse_timestamp(col("line.sale_date").cast("string"), "T"),
    }
    lines = parsed.withColumns(
        {name: typed_cols.get(name, col(f"line.{name}")) for name in _FIELDS}
    )
    amount = net_amount(
        col("quantity"), col("unit_price"), col("discount_pct"), GRAND_TOTAL
    )
    has_value = {name: _json_type(name) != "VOID" for name in typed_cols}
    has_value["net_amount"] = amount.isNotNull() | isnull("line")
    return with_verdict(
        lines.withColumn("net_amount", amount.try_cast(MONEY)),
        TILL_SALES,
        text="payload",
        malformed=isnull("line") & ~_is_single_json_object("payload"),
        given=has_value,
    ).select(*MESSAGE_INTAKE.columns)


def load_messages(warehouse: Warehouse, messages: DataFrame, load_id: str) -> None:
    """Load sales lines from messages not yet ingested, and quarantine invalid messages."""
    new_messages = filter_new_records(
        warehouse, messages.distinct(), MESSAGE_INTAKE, load_id
    )
    write_by_verdict(
        warehouse,
        parse_messages(new_messages),
        load_id,
        intake=MESSAGE_INTAKE,
        raw=TILL_SALES,
        quarantine=QUARANTINED_MESSAGES,
    )


def _with_parsed_payload(messages: DataFrame) -> DataFrame:
    """Parse the payload into a `line` struct; null unless it is one fully parseable JSON object.

    Spark's parser ignores content after the first value. To detect it, the payload is wrapped in an
    array followed by a sentinel (its own hash), which is second only if there is no trailing
    content. The parser can also return partial results, so records flagged as corrupt are not used.
    """
    # Read non-string fields as variants to distinguish between 3, "3" and null.
    fields_ddl = ", ".join(
        f"{name} {'string' if data_type == TEXT else 'variant'}"
        for name, data_type in _FIELDS.items()
    )
    sentinel = xxhash64("payload").cast("string")
    wrapped = concat(
        lit('{"objects":['), "payload", lit(',{"_seal":'), sentinel, lit("}]}")
    )
    schema = f"objects array<struct<{fields_ddl}, _seal string>>, corrupt string"
    parsed = from_json(
        wrapped, schema, _STRICT_JSON_OPTIONS | {"columnNameOfCorruptRecord": "corrupt"}
    )
    is_valid = isnull("parsed.corrupt") & (
        get("parsed.objects", 1)["_seal"] == sentinel
    )
    line = when(is_valid, get("parsed.objects", 0))
    return messages.withColumn("parsed", parsed).withColumn("line", line)


def _is_single_json_object(col_name: str) -> Column:
    """Check that a column holds exactly one well-formed JSON object, regardless of field values."""
    sentinel = xxhash64(col_name).cast("string")
    keys = json_object_keys(
        concat(lit('{"":'), col_name, lit(',"'), sentinel, lit('":0}'))
    )
    is_object = col(col_name).rlike(r"\A\s*\{") & (keys == array(lit(""), sentinel))
    return (is_object & col(col_name).rlike(_STRICT_STRINGS_PATTERN)).eqNullSafe(True)


def _json_type(name: str) -> Column:
    return schema_of_variant(f"line.{name}")


def _extract_number(name: str, json_types: str) -> Column:
    value = try_variant_get(f"line.{name}", "$", _FIELDS[name].simpleString())
    return when(_json_type(name).rlike(f"^({json_types})"), value)
