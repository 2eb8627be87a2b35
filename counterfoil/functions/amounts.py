"""Column functions for parsing, rounding and summing monetary amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, nullif, rint, when

from counterfoil.functions.text import as_column

_DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"

# Amounts this large are data entry errors and would cause precision loss in sums of whole units.
AMOUNT_LIMIT = 1e12


def parse_amount(text: Column | str) -> Column:
    """Parse a plain decimal string as a double. Return null for thousands separators, currency symbols, NaN, etc."""
    text = as_column(text)
    amount = text.try_cast("double")
    return when(text.rlike(_DECIMAL_PATTERN) & (F.abs(amount) < AMOUNT_LIMIT), amount)


def round_amount(text: Column | str) -> Column:
    """Parse an amount and round it half-even to whole units. Adding zero normalizes ``-0.0`` to ``0.0``."""
    return rint(parse_amount(text)) + 0.0


def percent_gap(ledger_sum: Column | str, portal_sum: Column | str) -> Column:
    """Return the absolute difference as a percentage of the ledger total, rounded to one decimal place.

    The result is 100 if the ledger total is zero or null, and may exceed 100. Both sums are in whole units, so
    the result is computed in tenths using exact division, rounding half away from zero.
    """
    ledger = as_column(ledger_sum).cast("decimal(27,0)")
    portal = coalesce(portal_sum, lit(0)).cast("decimal(27,0)")
    dividend = 2000 * F.abs(ledger - portal) + F.abs(ledger)
    divisor = nullif(2 * F.abs(ledger), lit(0))
    tenths = (dividend - dividend % divisor) / divisor
    return coalesce(tenths.cast("double") / 10, lit(100.0))


def sum_or_zero(amount: Column | str, where: Column | None = None) -> Column:
    """Sum an amount over the rows matching an optional condition, returning zero instead of null."""
    amount = as_column(amount)
    return coalesce(F.sum(amount if where is None else when(where, amount)), lit(0))
