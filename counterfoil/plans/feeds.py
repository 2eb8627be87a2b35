"""Jobs that clean and deduplicate the two feeds, and loaders shared by other jobs."""

from pyspark.sql import DataFrame, SparkSession

from counterfoil.operators import dedup
from counterfoil.operators.matching import open_invoices
from counterfoil.operators.staging import clean_ledger, clean_portal
from counterfoil.schemas import BLOCKING_KEYS
from counterfoil.sources.tables import read_entries, read_feeds, read_lines
from counterfoil.storage.scratch import materialize


def clean_portal_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return portal lines with a valid date and total, with text trimmed and totals rounded to whole units."""
    portal_df = clean_portal(read_lines(spark, data_dir))
    return portal_df.select(
        "line_id", "gstin", "number", "invoice_date", "total", "received_at"
    )


def clean_ledger_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ledger entries with a valid date and amounts, adding the invoice number without its suffix."""
    return clean_ledger(read_entries(spark, data_dir)).select(
        "entry_id", *dedup.INVOICE_COLUMNS
    )


def dedup_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate valid ledger entries by invoice number, across all suppliers."""
    invoices_df = dedup.dedup_ledger(clean_ledger(read_entries(spark, data_dir)))
    return invoices_df.select(
        "invoice_number",
        "entry_id",
        "supplier",
        "gstin",
        "number",
        "invoice_date",
        "net",
        "total",
        "received_at",
    )


def dedup_portal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate valid portal lines by invoice number and add the supplier name from the ledger."""
    ledger_df, portal_df = read_feeds(spark, data_dir)
    invoices_df = dedup.with_supplier_name(
        dedup.dedup_portal(dedup.drop_tax_rate_columns(portal_df)), ledger_df
    )
    return invoices_df.select(
        "number", "line_id", "supplier", "gstin", "invoice_date", "total", "received_at"
    )


def load_invoices(spark: SparkSession, folder: str, *extra_columns: str) -> DataFrame:
    """Deduplicate, union and materialize both feeds, keeping the columns used for matching and ``extra_columns``."""
    return dedup.dedup_invoices(
        *read_feeds(spark, folder), columns=(*BLOCKING_KEYS, "number", *extra_columns)
    )


def load_open_invoices(spark: SparkSession, folder: str) -> DataFrame:
    """Load a data folder's open (unmatched) invoices, materialized for jobs that scan them more than once."""
    return materialize(open_invoices(load_invoices(spark, folder)))
