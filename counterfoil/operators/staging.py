"""Convert raw rows to typed rows: trim text, parse dates and amounts, and filter out invalid rows.

Any DataFrame with a feed's staging fields is valid input. ``entry_id``, ``line_id`` and ``received_at``
are passed through if present, and are null otherwise.
"""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, least, lit, when

from counterfoil.functions.amounts import round_amount
from counterfoil.functions.dates import parse_ledger_date, parse_portal_date
from counterfoil.functions.numbers import clean_ledger_number
from counterfoil.functions.text import stage
from counterfoil.operators.frames import union_all, filter_without_pushdown
from counterfoil.schemas import (
    EMPTY_LEDGER_CELL,
    EMPTY_PORTAL_FIELD,
    LEDGER,
    LEDGER_FIELDS,
    PORTAL,
    PORTAL_FIELDS,
)

# Fields that must parse for a row to be valid, per feed: source field -> (typed column name, parser).
TYPED_FIELDS = {
    PORTAL: {
        "date": ("invoice_date", parse_portal_date),
        "value": ("total", round_amount),
    },
    LEDGER: {
        "date": ("invoice_date", parse_ledger_date),
        "value": ("net", round_amount),
        "gross_total": ("total", round_amount),
    },
}
ROW_IDS = {LEDGER: "entry_id", PORTAL: "line_id"}


@cache
def _normalize_field(field: str, empty: str) -> Column:
    return stage(field, empty)


@cache
def _typed_columns(feed: str) -> dict[str, Column]:
    return {name: parser(field) for field, (name, parser) in TYPED_FIELDS[feed].items()}


def normalize_fields(
    df: DataFrame, empty: str, fields: Sequence[str] | None = None
) -> DataFrame:
    """Convert the given fields (all columns by default) to trimmed, non-null strings.

    This ensures that a null invoice number in a report always means that side has no invoice.
    """
    return df.withColumns(
        {name: _normalize_field(name, empty) for name in fields or df.columns}
    )


def stage_portal(portal_df: DataFrame) -> DataFrame:
    """Normalize the four portal staging fields."""
    return normalize_fields(portal_df, EMPTY_PORTAL_FIELD, PORTAL_FIELDS)


def stage_ledger(ledger_df: DataFrame) -> DataFrame:
    """Normalize the seven ledger staging fields."""
    return normalize_fields(ledger_df, EMPTY_LEDGER_CELL, LEDGER_FIELDS)


def _with_types(staged_df: DataFrame, feed: str) -> DataFrame:
    metadata_types = {ROW_IDS[feed]: "bigint", "received_at": "timestamp"}
    missing_columns = {
        name: lit(None).cast(dtype)
        for name, dtype in metadata_types.items()
        if name not in staged_df.columns
    }
    is_valid = least(*(isnotnull(name) for name in _typed_columns(feed)))
    return staged_df.withColumns(
        {**missing_columns, **_typed_columns(feed)}
    ).withColumn("readable", is_valid)


def parse_portal(portal_df: DataFrame) -> DataFrame:
    """Stage all portal rows and add ``invoice_date``, ``total`` and a ``readable`` flag (true if both parsed)."""
    return _with_types(stage_portal(portal_df), PORTAL)


def parse_ledger(ledger_df: DataFrame) -> DataFrame:
    """Stage all ledger rows and add ``number``, ``invoice_date``, ``net``, ``total`` and a ``readable`` flag."""
    return _with_types(stage_ledger(ledger_df), LEDGER).withColumn(
        "number", clean_ledger_number("invoice_number")
    )


def clean_portal(portal_df: DataFrame) -> DataFrame:
    """Return the valid portal rows, staged and typed. Duplicates are retained."""
    return filter_without_pushdown(parse_portal(portal_df), col("readable")).drop(
        "readable"
    )


def clean_ledger(ledger_df: DataFrame) -> DataFrame:
    """Return the valid ledger rows, staged and typed. Duplicates are retained."""
    return filter_without_pushdown(parse_ledger(ledger_df), col("readable")).drop(
        "readable"
    )


def union_feeds(ledger_df: DataFrame, portal_df: DataFrame, *columns: str) -> DataFrame:
    """Union both feeds, selecting ``feed``, ``row_id`` and ``columns``. Columns missing from a feed are null."""
    tagged_dfs = [
        df.withColumns({"feed": lit(feed), "row_id": col(ROW_IDS[feed])})
        for feed, df in ((LEDGER, ledger_df), (PORTAL, portal_df))
    ]
    projected_dfs = (
        df.select("feed", "row_id", *(name for name in columns if name in df.columns))
        for df in tagged_dfs
    )
    return union_all(projected_dfs).select("feed", "row_id", *columns)


def clean_feeds(ledger_df: DataFrame, portal_df: DataFrame) -> DataFrame:
    """Union the valid rows of both feeds, keeping their common columns."""
    common_columns = ("gstin", "number", "invoice_date", "total", "received_at")
    return union_feeds(
        clean_ledger(ledger_df), clean_portal(portal_df), *common_columns
    )


def in_ledger() -> Column:
    """Return a predicate that is true for ledger rows in the unioned feeds."""
    return col("feed") == LEDGER


def is_portal_row() -> Column:
    """Return a predicate that is true for portal rows in the unioned feeds."""
    return col("feed") == PORTAL


def signed_total() -> Column:
    """Return ``total``, negated for portal rows so that it sums to ledger minus portal."""
    return when(in_ledger(), col("total")).otherwise(-col("total"))


def other_feed() -> Column:
    """Return the name of the opposite feed for each row in the unioned feeds."""
    return when(in_ledger(), PORTAL).otherwise(LEDGER)
