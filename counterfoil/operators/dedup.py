"""Deduplicate feed rows into invoices, keeping one complete row per invoice number regardless of input order."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, monotonically_increasing_id

from counterfoil.operators.frames import keep_greatest, keep_least
from counterfoil.operators.joins import join_lookup
from counterfoil.operators.staging import (
    clean_ledger,
    clean_portal,
    union_feeds,
    stage_ledger,
)
from counterfoil.schemas import INVOICE_VERSION_KEYS
from counterfoil.storage.scratch import materialize

LEDGER_KEYS = ("invoice_number",)
PORTAL_KEYS = ("number",)
LEDGER_KEYS_PER_SUPPLIER = ("gstin", *LEDGER_KEYS)
PORTAL_KEYS_PER_SUPPLIER = ("gstin", *PORTAL_KEYS)

# Among rows with the same key, the one that sorts first by these columns is kept.
LEDGER_PRECEDENCE = (
    "gstin",
    "date",
    "particulars",
    "supplier",
    "value",
    "gross_total",
    "entry_id",
)
PORTAL_PRECEDENCE = ("gstin", "date", "value", "line_id")

INVOICE_COLUMNS = (
    "supplier",
    "gstin",
    "invoice_number",
    "number",
    "invoice_date",
    "net",
    "total",
    "received_at",
)


def dedup_ledger(ledger: DataFrame, keys: Sequence[str] = LEDGER_KEYS) -> DataFrame:
    """Keep one staged or cleaned ledger row per key. Amounts are never summed.

    The default key is the invoice number alone, including its suffix. If two suppliers both issue
    invoice ``101``, one of the two is dropped; add ``gstin`` to the keys to keep both.
    """
    return keep_least(
        ledger, keys, [name for name in LEDGER_PRECEDENCE if name in ledger.columns]
    )


def dedup_portal(portal: DataFrame, keys: Sequence[str] = PORTAL_KEYS) -> DataFrame:
    """Keep one staged or cleaned portal row per key. As in ``dedup_ledger``, the default key ignores the supplier."""
    return keep_least(
        portal, keys, [name for name in PORTAL_PRECEDENCE if name in portal.columns]
    )


def latest_entries(clean_entries: DataFrame) -> DataFrame:
    """Return the most recently received ledger entry for each supplier and invoice number."""
    return keep_greatest(
        clean_entries, LEDGER_KEYS_PER_SUPPLIER, ["received_at", "entry_id"]
    )


def latest_lines(clean_lines: DataFrame) -> DataFrame:
    """Return the most recently received portal line for each supplier and invoice number."""
    return keep_greatest(
        clean_lines, PORTAL_KEYS_PER_SUPPLIER, ["received_at", "line_id"]
    )


def get_current_invoices(entries: DataFrame, lines: DataFrame) -> DataFrame:
    """Union and materialize the latest version of each invoice in both raw feeds, deduplicating per supplier."""
    ledger = latest_entries(
        clean_ledger(entries).select(
            "entry_id", "invoice_number", *INVOICE_VERSION_KEYS, "received_at"
        )
    )
    portal = latest_lines(
        clean_portal(lines).select("line_id", *INVOICE_VERSION_KEYS, "received_at")
    )
    return materialize(union_feeds(ledger, portal, *INVOICE_VERSION_KEYS))


def supplier_names(entries: DataFrame) -> DataFrame:
    """Return the minimum ``supplier`` name per ``gstin`` across all ledger rows, including unparseable ones."""
    return (
        stage_ledger(entries).groupBy("gstin").agg(F.min("supplier").alias("supplier"))
    )


def with_supplier_name(portal: DataFrame, entries: DataFrame) -> DataFrame:
    """Add the ledger's supplier name, if any, to portal rows, which only carry a tax id."""
    return join_lookup(portal, supplier_names(entries), ["gstin"])


def union_invoices(ledger: DataFrame, portal: DataFrame) -> DataFrame:
    """Union both feeds' invoices. For portal rows, ``net`` is null and ``invoice_number`` equals ``number``."""
    return union_feeds(
        ledger, portal.withColumn("invoice_number", col("number")), *INVOICE_COLUMNS
    )


def dedup_invoices(
    entries: DataFrame,
    lines: DataFrame,
    ledger_keys: Sequence[str] = LEDGER_KEYS,
    portal_keys: Sequence[str] = PORTAL_KEYS,
    columns: Sequence[str] = INVOICE_COLUMNS,
    name_portal_suppliers: bool = False,
) -> DataFrame:
    """Clean and deduplicate both raw feeds, and materialize their union for downstream steps.

    Surrogate ids are generated for feeds that have none, such as freshly read exports. Adding
    supplier names to portal rows requires an extra join, so it is opt-in.
    """
    ledger = dedup_ledger(clean_ledger(entries), ledger_keys)
    portal = dedup_portal(drop_tax_rate_columns(lines), portal_keys)
    if name_portal_suppliers:
        portal = with_supplier_name(portal, entries)
    row_id = coalesce("row_id", monotonically_increasing_id()).alias("row_id")
    return materialize(union_invoices(ledger, portal).select("feed", row_id, *columns))


def drop_tax_rate_columns(lines: DataFrame) -> DataFrame:
    """Clean the portal rows and drop their tax-rate columns to avoid carrying them through deduplication."""
    return clean_portal(lines).select(
        "number", *PORTAL_PRECEDENCE, "invoice_date", "total", "received_at"
    )
