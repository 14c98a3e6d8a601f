"""Deterministic pseudo-random values derived from a row id.

Each value is a hash of the seed, salt and row id, so it is stable across repartitioning and task
retries. Values generated with different salts are independent.
"""

from collections.abc import Sequence
from datetime import datetime
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    conv,
    get,
    length,
    lit,
    lpad,
    md5,
    pmod,
    substring,
    timestamp_add,
    when,
    xxhash64,
)

from tillhouse.functions.dates import timestamp_ntz_lit
from tillhouse.functions.money import MONEY

MINUTES_PER_YEAR = 365 * 24 * 60
_FRACTION_STEPS = 2**52


def random_int(row_id: Column, seed: int, salt: str, low: int, high: int) -> Column:
    """Sample an integer uniformly from `low` to `high`, inclusive."""
    return pmod(xxhash64(lit(f"{seed}/{salt}"), row_id), lit(high - low + 1)) + low


def random_fraction(row_id: Column, seed: int, salt: str) -> Column:
    """Sample a number uniformly from the open interval (0, 1)."""
    return random_int(row_id, seed, salt, 1, _FRACTION_STEPS - 1) / _FRACTION_STEPS


def random_choice(
    row_id: Column, seed: int, salt: str, values: Sequence[str]
) -> Column:
    """Sample one of `values` with equal probability."""
    return _get_value_at(values, random_int(row_id, seed, salt, 0, len(values) - 1))


def random_amount(row_id: Column, seed: int, salt: str, low: str, high: str) -> Column:
    """Sample an amount in whole pence uniformly between inclusive bounds such as "9.99"."""
    pence = random_int(
        row_id, seed, salt, int(Decimal(low) * 100), int(Decimal(high) * 100)
    )
    return (pence * Decimal("0.01")).cast(MONEY)


def random_timestamp(row_id: Column, seed: int, salt: str, as_of: datetime) -> Column:
    """Sample a timestamp uniformly from the 365 days ending at `as_of`, in one-minute steps."""
    minutes_ago = random_int(row_id, seed, salt, 0, MINUTES_PER_YEAR - 1)
    return timestamp_add("MINUTE", -minutes_ago, timestamp_ntz_lit(as_of))


def inject_defect(
    value: Column,
    invalid_value: Column,
    rate: float,
    row_id: Column,
    seed: int,
    salt: str,
) -> Column:
    """Replace `value` with `invalid_value` with probability `rate`."""
    return when(random_fraction(row_id, seed, salt) < rate, invalid_value).otherwise(
        value
    )


def hashed_attribute(key: Column | str, values: Sequence[str]) -> Column:
    """Select a placeholder label from `values` based only on `key`.

    Uses the first 32 bits of the key's MD5 hash, which any SQL engine can reproduce.
    """
    key_hash = conv(substring(md5(key), 1, 8), 16, 10).cast("long")
    return _get_value_at(values, key_hash % len(values))


def format_business_id(prefix: str, number: Column, width: int) -> Column:
    """Format an id such as ORD-000042. Numbers with more than `width` digits are not truncated."""
    digits = number.cast("string")
    padded = when(length(digits) < width, lpad(digits, width, "0")).otherwise(digits)
    return concat(lit(f"{prefix}-"), padded)


def _get_value_at(values: Sequence[str], index: Column) -> Column:
    return get(lit(list(values)), index.cast("int"))
