"""Classify open invoices by the reason they failed to match."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    explode,
    get,
    lit,
    struct,
    when,
)

from counterfoil.functions.text import is_missing
from counterfoil.operators.joins import join_lookup
from counterfoil.operators.staging import clean_feeds, other_feed
from counterfoil.plans.feeds import load_open_invoices
from counterfoil.schemas import INVOICE_VERSION_KEYS
from counterfoil.sources.tables import read_feeds

# Reasons in order of precedence, each with the join keys on which a row in the other feed must match.
REASON_KEYS = {
    "lost_in_dedup": INVOICE_VERSION_KEYS,
    "amount": ("gstin", "number", "invoice_date"),
    "date": ("gstin", "number", "total"),
    "date_and_amount": ("gstin", "number"),
    "number": ("gstin", "invoice_date", "total"),
    "tax_id": ("number", "invoice_date", "total"),
    "missing": ("gstin",),
}
DEFAULT_REASON = "supplier_absent"

# These reasons are checked against all valid rows; the others only against open invoices.
_ANY_ROW_REASONS = ("lost_in_dedup", "missing")


def _explode_reason_keys(reasons: Sequence[str]) -> Column:
    """Explode into one join key per reason, with the fields that the reason does not compare set to null."""

    def build_join_key(reason: str) -> Column:
        fields = [
            when(lit(name in REASON_KEYS[reason]), col(name)).alias(name)
            for name in INVOICE_VERSION_KEYS
        ]
        is_comparable = (
            ~is_missing("number") if "number" in REASON_KEYS[reason] else lit(True)
        )
        return when(
            is_comparable,
            struct(lit(list(REASON_KEYS).index(reason)).alias("precedence"), *fields),
        )

    return explode(array_compact(array(*map(build_join_key, reasons)))).alias("clue")


def explain_open_invoices(open_invoices: DataFrame, clean_rows: DataFrame) -> DataFrame:
    """Label each open invoice with the first reason whose keys match a row in the other feed.

    All reasons are checked in a single join against deduplicated keys, so an invoice
    joins to at most one row per reason.
    """
    near_miss_reasons = [
        reason for reason in REASON_KEYS if reason not in _ANY_ROW_REASONS
    ]
    other_feed_keys = (
        open_invoices.select(
            other_feed().alias("feed"), _explode_reason_keys(near_miss_reasons)
        )
        .union(
            clean_rows.select(
                other_feed().alias("feed"), _explode_reason_keys(_ANY_ROW_REASONS)
            )
        )
        .distinct()
        .withColumn("precedence", col("clue.precedence"))
    )
    invoice_keys = open_invoices.select(
        "feed", "row_id", "gstin", "total", _explode_reason_keys(list(REASON_KEYS))
    )
    reason = coalesce(
        get(lit(list(REASON_KEYS)), F.min("precedence")), lit(DEFAULT_REASON)
    )
    joined = join_lookup(invoice_keys, other_feed_keys.hint("merge"), ["feed", "clue"])
    return joined.groupBy("feed", "row_id", "gstin", "total").agg(
        reason.alias("reason")
    )


def unmatched_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report why each open invoice is unmatched: a different amount, date, number or tax id, or no counterpart."""
    return explain_open_invoices(
        load_open_invoices(spark, data_dir), clean_feeds(*read_feeds(spark, data_dir))
    )
