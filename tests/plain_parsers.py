"""Pure-Python reference parsers to verify Spark's parsing of POS messages and purchase lines."""

import csv
import json
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from tillhouse.sources.schemas import RAW_PURCHASES, RAW_SALES
from tillhouse.sources.tables import INT, TEXT, TIMESTAMP

PENNY = Decimal("0.01")


def parse_message(payload: str | None) -> dict:
    """Parse a JSON sales message into a verdict and columns, which are null unless accepted."""
    null_record = dict.fromkeys(RAW_SALES.columns_except("ingested_at"))
    try:
        raw_record = json.loads(payload or "", parse_float=Decimal)
    except ValueError:
        raw_record = None
    if not isinstance(raw_record, dict):
        return {"verdict": "malformed", **null_record}
    numbers = [
        raw_record.get(name) for name in ("quantity", "unit_price", "discount_pct")
    ]
    if any(isinstance(number, str | bool | list | dict) for number in numbers):
        return {"verdict": "bad_value", **null_record}

    sale = _validate_record(
        raw_record,
        RAW_SALES.columns_except("net_amount", "ingested_at"),
        "T",
        null_record,
    )
    if None not in (sale["quantity"], sale["unit_price"], sale["discount_pct"]):
        net_amount = (
            sale["quantity"] * sale["unit_price"] * (1 - sale["discount_pct"] / 100)
        )
        sale["net_amount"] = net_amount.quantize(PENNY, ROUND_HALF_UP)
    return sale


def parse_purchase(line: str) -> dict:
    """Parse a CSV purchase line into a verdict and columns, which are null unless accepted."""
    null_record = dict.fromkeys(RAW_PURCHASES.columns_except("ingested_at"))
    fields = RAW_PURCHASES.columns_except("total_cost", "ingested_at")
    try:
        values = next(csv.reader([line], strict=True))
        raw_record = {
            name: value or None for name, value in zip(fields, values, strict=True)
        }
    except (csv.Error, ValueError):
        return {"verdict": "malformed", **null_record}

    purchase = _validate_record(raw_record, fields, " ", null_record)
    if None not in (purchase["quantity"], purchase["unit_cost"]):
        purchase["total_cost"] = purchase["quantity"] * purchase["unit_cost"]
    return purchase


def _validate_record(
    raw_record: dict, fields: dict, separator: str, null_record: dict
) -> dict:
    try:
        parsed = {
            name: _cast_value(raw_record.get(name), data_type, separator)
            for name, data_type in fields.items()
        }
    except (ValueError, InvalidOperation):
        return {"verdict": "bad_value", **null_record}
    if parsed[next(iter(fields))] is None:
        return {"verdict": "missing_id", **null_record}
    return {"verdict": "accepted", **null_record, **parsed}


def _cast_value(value, data_type, separator: str):
    if value is None or data_type == TEXT:
        return value
    if data_type == TIMESTAMP:
        timestamp = datetime.strptime(str(value), f"%Y-%m-%d{separator}%H:%M:%S")
        if timestamp.isoformat(separator) != value:
            raise ValueError(f"{value} lacks a digit")
        return timestamp
    if data_type == INT:
        number = int(str(value))
        in_range = -(2**31) <= number < 2**31
    else:
        number = Decimal(value).quantize(PENNY, ROUND_HALF_UP)
        in_range = abs(number) < 10 ** (data_type.precision - data_type.scale)
    if not in_range:
        raise ValueError(f"{value} is out of range")
    return number
