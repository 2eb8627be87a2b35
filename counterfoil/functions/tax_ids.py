"""Parse and validate supplier tax ids (GSTINs): region (2 characters), holder (10), branch, ``Z``, check character."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, length, lit, substring, when

from counterfoil.functions.text import as_column, is_missing

TAX_ID_LENGTH = 15
_GSTIN_PATTERN = r"\A[0-9]{2}[A-Z]{5}[0-9]{4}[A-Z][0-9A-Z]Z[0-9A-Z]\z"
_ALPHABET = string.digits + string.ascii_uppercase


def holder(gstin: Column | str) -> Column:
    """Extract the holder id shared by all branches of a business, or null if the tax id has the wrong length."""
    return when(length(gstin) == TAX_ID_LENGTH, substring(gstin, 3, 10))


def region_code(gstin: Column | str) -> Column:
    """Extract the leading two-digit region code, or ``unknown`` if there is none."""
    return when(
        as_column(gstin).rlike(r"\A[0-9]{2}"), substring(gstin, 1, 2)
    ).otherwise("unknown")


def _has_valid_checksum(gstin: Column) -> Column:
    """Validate the Luhn mod 36 checksum, which doubles every second character's value and sums its base-36 digits."""
    base = len(_ALPHABET)
    checksum = lit(0)
    for position in range(1, TAX_ID_LENGTH + 1):
        value = F.position(substring(gstin, position, 1), lit(_ALPHABET)) - 1
        checksum += (
            value if position % 2 else floor(2 * value / base) + 2 * value % base
        )
    return checksum % base == 0


def tax_id_status(gstin: Column | str) -> Column:
    """Classify a tax id as ``missing``, ``bad_shape``, ``bad_check`` or ``valid``."""
    gstin = as_column(gstin)
    return (
        when(is_missing(gstin), "missing")
        .when(~gstin.rlike(_GSTIN_PATTERN), "bad_shape")
        .when(_has_valid_checksum(gstin), "valid")
        .otherwise("bad_check")
    )
