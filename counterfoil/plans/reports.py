"""Jobs that each build one report from the tables in a data folder.

Jobs that accept ``out_dir`` write the report there as a sorted table and return the stored table.
To build all five reports in a single pass over the feeds, use ``counterfoil.plans.run``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from counterfoil.operators import detail, summaries
from counterfoil.operators.dedup import (
    LEDGER_KEYS_PER_SUPPLIER,
    PORTAL_KEYS_PER_SUPPLIER,
    dedup_invoices,
)
from counterfoil.schemas import BLOCKING_KEYS
from counterfoil.sources.tables import read_feeds
from counterfoil.storage.scratch import scratch_scope
from counterfoil.storage.tables import Warehouse


def invoices_matched(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report the invoices that match between the ledger and the portal, one row per pair."""
    with scratch_scope():
        report_df = detail.order_by_date(
            detail.invoices_matched(*read_feeds(spark, data_dir))
        )
        return Warehouse(spark, out_dir).store("invoices_matched", report_df)


def all_invoices(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the full reconciliation: one row per matched pair and one per unmatched invoice."""
    with scratch_scope():
        report_df = detail.order_by_date(
            detail.all_invoices(*read_feeds(spark, data_dir))
        )
        return Warehouse(spark, out_dir).store("all_invoices", report_df)


def invoices_not_matched(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report unmatched invoices for follow-up, excluding portal invoices with long invoice numbers."""
    with scratch_scope():
        report_df = detail.order_by_date(
            detail.invoices_not_matched(*read_feeds(spark, data_dir))
        )
        return Warehouse(spark, out_dir).store("invoices_not_matched", report_df)


def all_invoices_stats(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compare ledger and portal totals per supplier, largest total first."""
    with scratch_scope():
        columns = (*BLOCKING_KEYS, "number", "supplier")
        invoices_df = dedup_invoices(
            *read_feeds(spark, data_dir), columns=columns, name_portal_suppliers=True
        )
        report_df = summaries.all_invoices_stats(
            summaries.compute_report_amounts(invoices_df)
        )
        return Warehouse(spark, out_dir).store("all_invoices_stats", report_df)


def not_matched_invoices_stats(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compare unmatched ledger and portal totals per supplier, largest absolute difference first."""
    with scratch_scope():
        report_df = summaries.not_matched_invoices_stats(
            detail.invoices_not_matched(*read_feeds(spark, data_dir))
        )
        return Warehouse(spark, out_dir).store("not_matched_invoices_stats", report_df)


def flag_number_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full reconciliation and flag rows whose invoice numbers need review."""
    return detail.flag_number_mismatch(
        detail.all_invoices(*read_feeds(spark, data_dir))
    )


def reconcile_per_supplier(
    spark: SparkSession,
    data_dir: str,
    ledger_keys: Sequence[str] = LEDGER_KEYS_PER_SUPPLIER,
    portal_keys: Sequence[str] = PORTAL_KEYS_PER_SUPPLIER,
) -> DataFrame:
    """Reconcile with per-supplier deduplication, so no invoice is dropped because another supplier uses its number."""
    return detail.all_invoices(
        *read_feeds(spark, data_dir), detail.MatchOptions(ledger_keys, portal_keys)
    )


def reconcile_chosen_rules(
    spark: SparkSession, data_dir: str, rules: Sequence[str] = ("unpadded", "contains")
) -> DataFrame:
    """Reconcile using only the given invoice number rules. By default, a shared year suffix alone is not a match."""
    return detail.all_invoices(
        *read_feeds(spark, data_dir), detail.MatchOptions(rules=rules)
    )
