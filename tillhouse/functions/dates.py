"""Date arithmetic on TIMESTAMP_NTZ values. Results are independent of the session time zone."""

from datetime import date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    ceil,
    col,
    datediff,
    dayofmonth,
    dayofweek,
    dayofyear,
    hour,
    lit,
    month,
    substring_index,
    timestamp_add,
    to_date,
    trunc,
    year,
)

from tillhouse.settings import CALENDAR_DAYS

# Sentinel end date for the current version of a record.
END_OF_TIME = datetime(9999, 12, 31)


def timestamp_ntz_lit(value: date | datetime) -> Column:
    """Create a TIMESTAMP_NTZ literal. A date is interpreted as midnight."""
    if not isinstance(value, datetime):
        value = datetime.combine(value, time.min)
    return lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def calendar_bounds(as_of: datetime, days: int = CALENDAR_DAYS) -> tuple[date, date]:
    """Return the first and last day of the reporting calendar."""
    return as_of.date() - timedelta(days=days - 1), as_of.date()


def in_calendar(
    column: Column | str, as_of: datetime, days: int = CALENDAR_DAYS
) -> Column:
    """Check whether a date or timestamp falls within the reporting calendar."""
    return to_date(column).between(*calendar_bounds(as_of, days))


def date_key(column: Column | str) -> Column:
    """Return the date as a yyyymmdd integer, the join key between facts and the date dimension."""
    return year(column) * 10_000 + month(column) * 100 + dayofmonth(column)


def month_start(column: Column | str) -> Column:
    """Return the first day of the month."""
    return trunc(to_date(column), "month")


def hour_start(column: Column | str) -> Column:
    """Truncate to the hour. Avoids `date_trunc`, which converts through the session time zone."""
    return timestamp_add("HOUR", hour(column), to_date(column).cast("timestamp_ntz"))


def days_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of calendar days from `start` to `end`, negative if `end` is earlier."""
    return datediff(to_date(end), to_date(start))


def week_of_year(column: Column | str) -> Column:
    """Return the week number (1 to 54). Weeks start on Sunday and 1 January is always in week 1."""
    first_week_offset = dayofweek(trunc(column, "year")) - 1
    return ceil((dayofyear(column) + first_week_offset) / 7).cast("int")


def format_timestamp(column: str) -> Column:
    """Format as yyyy-MM-dd HH:mm:ss, for clients whose timestamps cannot represent year 9999."""
    return substring_index(col(column).cast("string"), ".", 1)
