"""Build the two supplier summaries: ledger totals, portal totals and the difference between them.

Rows are grouped by exact supplier name and tax id, so two spellings of a name produce two rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, nullif, when

from counterfoil.functions.amounts import percent_gap, sum_or_zero
from counterfoil.functions.dates import month_start
from counterfoil.operators.pair_counts import count_report_rows
from counterfoil.operators.sequences import with_rank
from counterfoil.schemas import FEEDS, LEDGER, PORTAL
from counterfoil.storage.scratch import materialize

# Output column names for each summary: (ledger total, portal total).
ALL_TOTALS = ("all_tally_invoices_total", "all_gst_invoices_total")
NOT_MATCHED_TOTALS = (
    "tally_invoice_not_matched_total",
    "gst_invoice_not_matched_total",
)


def aggregate_supplier_totals(detail: DataFrame) -> DataFrame:
    """Sum the ledger and portal amounts per supplier. An invoice in several matched pairs counts once per pair."""
    totals_df = detail.groupBy("supplier", "gstin").agg(
        sum_or_zero("tally_gross_total").alias("ledger_total"),
        sum_or_zero("gst_invoice_value").alias("portal_total"),
        (count("tally_gross_total") > 0).alias("in_ledger"),
    )
    return materialize(
        totals_df.withColumn("gap", col("ledger_total") - col("portal_total"))
    )


def _side_total(feed: str) -> Column:
    """Return a ``count_report_rows`` row's contribution to a feed's total, or null if it has no invoice in that feed."""
    return col("total") * nullif(col("pair_count") + col(f"{feed}_only"), lit(0))


def compute_report_amounts(invoices_df: DataFrame) -> DataFrame:
    """Compute amounts with the same supplier totals as the full reconciliation, without generating a row per pair."""
    amount_columns = _side_total(LEDGER).alias("tally_gross_total"), _side_total(
        PORTAL
    ).alias("gst_invoice_value")
    return count_report_rows(invoices_df, "supplier").select(
        "supplier", "gstin", *amount_columns
    )


def aggregate_supplier_months(invoices_df: DataFrame) -> DataFrame:
    """Aggregate the full reconciliation's row counts and totals by tax id and month."""
    grouped_by_month = count_report_rows(invoices_df).groupBy(
        "gstin", month_start("invoice_date").alias("month_start")
    )
    return grouped_by_month.agg(
        *(
            F.sum(name).alias(name)
            for name in ("pair_count", "ledger_only", "portal_only")
        ),
        *(sum_or_zero(_side_total(feed)).alias(f"{feed}_total") for feed in FEEDS),
    )


def position_order() -> list[Column]:
    """Return the sort order for summary reports: position, with ties broken by tax id and supplier name."""
    return [col("position"), col("gstin"), col("supplier").asc_nulls_last()]


def order_by_volume(totals_df: DataFrame) -> DataFrame:
    """Sort by descending ledger total and add ``position``. Portal-only suppliers use their portal total."""
    volume = when(col("in_ledger"), col("ledger_total")).otherwise(col("portal_total"))
    return with_rank(totals_df, [], [-volume], "position").orderBy(*position_order())


def order_by_gap(totals_df: DataFrame) -> DataFrame:
    """Sort by absolute difference, then ledger total, both descending, and add ``position``."""
    return with_rank(
        totals_df, [], [-F.abs("gap"), -col("ledger_total")], "position"
    ).orderBy(*position_order())


def _project_report(
    sorted_df: DataFrame, ledger_alias: str, portal_alias: str
) -> DataFrame:
    return sorted_df.select(
        "supplier",
        "gstin",
        col("ledger_total").alias(ledger_alias),
        col("portal_total").alias(portal_alias),
        col("gap").alias("tally_diff_gst_value"),
        percent_gap("ledger_total", "portal_total").alias("ptg_diff"),
        "position",
    )


def all_invoices_stats(detail: DataFrame) -> DataFrame:
    """Summarise the full reconciliation per supplier, largest total first."""
    return _project_report(
        order_by_volume(aggregate_supplier_totals(detail)), *ALL_TOTALS
    )


def not_matched_invoices_stats(unmatched: DataFrame) -> DataFrame:
    """Summarise the unmatched report per supplier, largest absolute difference first."""
    return _project_report(
        order_by_gap(aggregate_supplier_totals(unmatched)), *NOT_MATCHED_TOTALS
    )
