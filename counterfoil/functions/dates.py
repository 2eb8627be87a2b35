"""Functions for parsing invoice dates and mapping dates and timestamps to days, months and fiscal years."""

from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    date_from_unix_date,
    datediff,
    lit,
    month,
    pmod,
    regexp_extract,
    replace,
    reverse,
    split,
    substring_index,
    timestamp_micros,
    trunc,
    unix_micros,
    year,
)

from counterfoil.functions.text import as_column

_DAY_MONTH_YEAR_PATTERN = r"\A([0-9]{1,2}[-/.][0-9]{1,2}[-/.][1-9][0-9]{3})\z"
_YEAR_MONTH_DAY_PATTERN = r"\A([1-9][0-9]{3}[-/.][0-9]{1,2}[-/.][0-9]{1,2})(?: |\z)"

MICROS_PER_DAY = 86_400_000_000
FISCAL_YEAR_FIRST_MONTH = 4


def _extract_dashed_date(text: Column | str, pattern: str) -> Column:
    """Extract a date and normalize its separators to dashes. Return an empty string if the pattern doesn't match."""
    date_str = regexp_extract(text, pattern, 1)
    return replace(replace(date_str, lit("/"), lit("-")), lit("."), lit("-"))


def parse_portal_date(text: Column | str) -> Column:
    """Parse a day-month-year date separated by ``-``, ``/`` or ``.``. Return null if it is invalid."""
    return array_join(
        reverse(split(_extract_dashed_date(text, _DAY_MONTH_YEAR_PATTERN), "-")), "-"
    ).try_cast("date")


def parse_ledger_date(text: Column | str) -> Column:
    """Parse a year-month-day date, ignoring the time part of spreadsheet date cells. Return null if it is invalid."""
    return _extract_dashed_date(text, _YEAR_MONTH_DAY_PATTERN).try_cast("date")


def utc_day(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    micros = unix_micros(instant)
    return date_from_unix_date(
        ((micros - pmod(micros, MICROS_PER_DAY)) / MICROS_PER_DAY).cast("int")
    )


def utc_midnight(day: date) -> Column:
    """Return midnight UTC on the given date as a constant timestamp that supports predicate pushdown."""
    return timestamp_micros(lit((day - date(1970, 1, 1)).days * MICROS_PER_DAY))


def as_utc(instant: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    return instant.astimezone(UTC) if instant.tzinfo else instant.replace(tzinfo=UTC)


def utc_timestamp_literal(value: date) -> Column:
    """Return a timestamp literal for a datetime, or for midnight UTC on a date."""
    return lit(as_utc(value)) if isinstance(value, datetime) else utc_midnight(value)


def add_days(instant: Column | str, days: int) -> Column:
    """Add fixed 24-hour days to a timestamp, ignoring daylight saving time."""
    return timestamp_micros(unix_micros(instant) + days * MICROS_PER_DAY)


def delay_days(
    received_at: Column | str = "received_at",
    invoice_date: Column | str = "invoice_date",
) -> Column:
    """Return the number of days from the invoice date to the UTC arrival date; negative for early arrivals."""
    return datediff(utc_day(received_at), invoice_date).cast("bigint")


def month_start(day: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(day, "month")


def month_label(day: Column | str) -> Column:
    """Format a date as ``yyyy-MM``."""
    return substring_index(as_column(day).cast("string"), "-", 2)


def month_index(day: Column | str) -> Column:
    """Return the number of months since year zero, so that consecutive months differ by one."""
    return year(day) * 12 + month(day) - 1


def fiscal_year(day: Column | str) -> Column:
    """Return the calendar year in which a date's April-to-March fiscal year starts."""
    return (year(day) - (month(day) < FISCAL_YEAR_FIRST_MONTH).cast("int")).cast(
        "bigint"
    )
