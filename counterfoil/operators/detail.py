"""The three detail reports (all, matched and unmatched), which show both feeds' invoices side by side.

In column names, ``gst`` refers to the portal and ``tally`` to the ledger.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, length, when

from counterfoil.functions.numbers import ALL_RULES, validate_rules, numbers_agree
from counterfoil.operators.dedup import LEDGER_KEYS, PORTAL_KEYS, dedup_invoices
from counterfoil.operators.matching import (
    has_ledger_side,
    has_portal_side,
    match_invoices,
    matched_pairs,
    find_unmatched_sides,
)
from counterfoil.operators.staging import is_portal_row

# The unmatched report excludes portal invoices whose number is longer than this.
MAX_REPORTED_NUMBER_LENGTH = 15

DETAIL_SCHEMA = (
    "supplier string, gstin string, gst_date date, tally_date date, "
    "gst_invoice_number string, tally_invoice_number string, "
    "tally_invoice_value double, tally_gross_total double, gst_invoice_value double"
)
DETAIL_COLUMNS = tuple(field.split()[0] for field in DETAIL_SCHEMA.split(","))
NUMBER_COLUMNS = ("gst_invoice_number", "tally_invoice_number")


@dataclass(frozen=True)
class MatchOptions:
    """Deduplication keys for each feed and the invoice number rules used for matching."""

    ledger_keys: Sequence[str] = LEDGER_KEYS
    portal_keys: Sequence[str] = PORTAL_KEYS
    rules: Sequence[str] = ALL_RULES

    def __post_init__(self):
        validate_rules(self.rules)


DEFAULT_OPTIONS = MatchOptions()


def project_detail(joined: DataFrame) -> DataFrame:
    """Project match results onto the nine report columns, preferring the ledger's supplier name."""
    column_exprs = {
        "supplier": coalesce("ledger_supplier", "portal_supplier"),
        "gstin": col("gstin"),
        "gst_date": when(has_portal_side(), col("invoice_date")),
        "tally_date": when(has_ledger_side(), col("invoice_date")),
        "gst_invoice_number": col("portal_number"),
        "tally_invoice_number": col("ledger_number"),
        "tally_invoice_value": col("ledger_net"),
        "tally_gross_total": when(has_ledger_side(), col("total")),
        "gst_invoice_value": when(has_portal_side(), col("total")),
    }
    return joined.select(*(column_exprs[name].alias(name) for name in DETAIL_COLUMNS))


def _dedup_with_supplier_names(
    ledger: DataFrame, portal: DataFrame, options: MatchOptions
) -> DataFrame:
    return dedup_invoices(
        ledger,
        portal,
        options.ledger_keys,
        options.portal_keys,
        name_portal_suppliers=True,
    )


def all_invoices(
    ledger: DataFrame, portal: DataFrame, options: MatchOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Reconcile the raw feeds and return all matched pairs, ledger-only invoices and portal-only invoices."""
    return project_detail(
        match_invoices(
            _dedup_with_supplier_names(ledger, portal, options), options.rules
        )
    )


def invoices_matched(
    ledger: DataFrame, portal: DataFrame, options: MatchOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Reconcile the raw feeds and return the matched pairs."""
    invoices = dedup_invoices(ledger, portal, options.ledger_keys, options.portal_keys)
    return project_detail(matched_pairs(invoices, options.rules))


def invoices_not_matched(
    ledger: DataFrame, portal: DataFrame, options: MatchOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Reconcile the raw feeds and return the unmatched invoices, excluding portal invoices with long numbers."""
    return drop_long_numbers(
        project_detail(
            find_unmatched_sides(
                _dedup_with_supplier_names(ledger, portal, options), options.rules
            )
        )
    )


def _is_matched() -> Column:
    return (
        col("gst_invoice_number").isNotNull() & col("tally_invoice_number").isNotNull()
    )


def filter_matched(detail: DataFrame) -> DataFrame:
    """Return the detail rows that are matched in both feeds."""
    return detail.filter(_is_matched())


def filter_unmatched(detail: DataFrame) -> DataFrame:
    """Return the detail rows that appear in only one feed."""
    return detail.filter(~_is_matched())


def drop_long_numbers(
    detail: DataFrame, max_len: int = MAX_REPORTED_NUMBER_LENGTH
) -> DataFrame:
    """Drop detail rows whose portal invoice number is longer than ``max_len`` characters."""
    return detail.filter(
        col("gst_invoice_number").isNull() | (length("gst_invoice_number") <= max_len)
    )


def is_excluded_from_report() -> Column:
    """Return whether a row of the unioned feeds would be excluded from the unmatched report if it had no match."""
    return is_portal_row() & (length("number") > MAX_REPORTED_NUMBER_LENGTH)


def flag_number_mismatch(detail: DataFrame) -> DataFrame:
    """Add ``invoice_number_mismatch``: true for unmatched rows and for pairs matched only by a loose rule."""
    return detail.withColumn(
        "invoice_number_mismatch",
        ~numbers_agree("tally_invoice_number", "gst_invoice_number"),
    )


def report_date() -> Column:
    """Return a detail row's reporting date: the portal date, falling back to the ledger date."""
    return coalesce("gst_date", "tally_date")


def date_order() -> list[Column]:
    """Return the sort keys: date, tax id, then invoice numbers, which break ties and spread a skewed supplier and date."""
    number_cols = (col("gst_invoice_number"), col("tally_invoice_number"))
    return [
        report_date(),
        col("gstin"),
        *(column.asc_nulls_last() for column in number_cols),
    ]


def order_by_date(detail: DataFrame) -> DataFrame:
    """Sort detail rows in report order."""
    return detail.orderBy(*date_order())
