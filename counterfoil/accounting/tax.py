"""Input tax reports. The buyer can only claim tax on invoices the supplier has reported, at the reported amount."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count, count_if, desc, when

from counterfoil.functions.amounts import round_amount, sum_or_zero
from counterfoil.functions.dates import fiscal_year, month_start
from counterfoil.functions.text import stage, strip
from counterfoil.operators.dedup import get_current_invoices
from counterfoil.operators.frames import keep_greatest
from counterfoil.operators.joins import join_lookup
from counterfoil.operators.matching import (
    union_all_and_open,
    matched_pairs,
    with_matched_flag,
)
from counterfoil.operators.sequences import with_running_totals
from counterfoil.operators.staging import clean_portal, in_ledger, is_portal_row
from counterfoil.plans.feeds import load_invoices
from counterfoil.schemas import EMPTY_PORTAL_FIELD, INVOICE_VERSION_KEYS
from counterfoil.sources.tables import read_feeds, read_lines
from counterfoil.storage.scratch import materialize


def summarize_unmatched_tax(invoices: DataFrame) -> DataFrame:
    """Sum matched and unmatched booked tax per fiscal year and tax id, with a running total by descending risk."""
    tax = col("total") - col("net")
    booked = sum_or_zero(tax, ~col("is_open"))
    at_risk = sum_or_zero(tax, col("is_open"))
    suppliers = materialize(
        union_all_and_open(invoices)
        .filter(in_ledger())
        .groupBy(fiscal_year("invoice_date").alias("fiscal_year"), "gstin")
        .agg(
            booked.alias("booked_tax"),
            (booked - at_risk).alias("supported_tax"),
            at_risk.alias("tax_at_risk"),
        )
    )
    order_by_risk = [desc("tax_at_risk"), "gstin"]
    return with_running_totals(
        suppliers, ["fiscal_year"], order_by_risk, running_risk=col("tax_at_risk")
    )


def tax_credit_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calculate the input tax booked on invoices that have no match in the portal feed."""
    return summarize_unmatched_tax(load_invoices(spark, data_dir, "net"))


def _latest_rate_lines(lines: DataFrame) -> DataFrame:
    rate_lines = clean_portal(lines).select(
        *INVOICE_VERSION_KEYS,
        stage("rate", EMPTY_PORTAL_FIELD).alias("rate"),
        "received_at",
        "line_id",
        round_amount(strip("taxable_value")).alias("taxable"),
        round_amount(strip("tax_amount")).alias("tax"),
    )
    return keep_greatest(
        rate_lines, [*INVOICE_VERSION_KEYS, "rate"], ["received_at", "line_id"]
    )


def aggregate_rate_lines(lines: DataFrame) -> DataFrame:
    """Sum the latest line of each tax rate into one row per portal invoice version, and validate the stated total.

    The rounding tolerance is one unit per line plus one unit for the total.
    """
    latest = _latest_rate_lines(lines)
    all_parsed = bool_and(col("taxable").isNotNull() & col("tax").isNotNull())
    sums = latest.groupBy(*INVOICE_VERSION_KEYS).agg(
        count("*").alias("rate_count"),
        when(all_parsed, F.sum("taxable")).alias("taxable_total"),
        when(all_parsed, F.sum("tax")).alias("tax_total"),
    )
    abs_diff = F.abs(col("taxable_total") + col("tax_total") - col("total"))
    is_balanced = abs_diff <= col("rate_count") + 1
    status = (
        when(abs_diff.isNull(), "unreadable")
        .when(is_balanced, "balanced")
        .otherwise("differs")
    )
    return sums.withColumn("status", status)


def rate_line_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the tax-rate lines of each portal invoice add up to its stated total."""
    return aggregate_rate_lines(read_lines(spark, data_dir))


def find_tax_mismatches(pairs: DataFrame, rate_sums: DataFrame) -> DataFrame:
    """Return the pairs whose booked and reported tax differ by more than the rounding tolerance."""
    joined = join_lookup(
        pairs.withColumnRenamed("portal_number", "number"),
        rate_sums,
        INVOICE_VERSION_KEYS,
        "inner",
    )
    return (
        joined.withColumns(
            {
                "ledger_tax": col("total") - col("ledger_net"),
                "portal_tax": col("tax_total"),
            }
        )
        .withColumn("tax_gap", col("ledger_tax") - col("portal_tax"))
        .filter(F.abs("tax_gap") > col("rate_count") + 1)
        .select("entry_id", "line_id", "gstin", "ledger_tax", "portal_tax", "tax_gap")
    )


def tax_amount_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find matched invoices that have the same total but different tax amounts."""
    pairs = matched_pairs(load_invoices(spark, data_dir, "net"))
    return find_tax_mismatches(pairs, aggregate_rate_lines(read_lines(spark, data_dir)))


def tax_by_rate(invoices: DataFrame, lines: DataFrame) -> DataFrame:
    """Sum portal amounts per month and tax rate, splitting the tax by whether the invoice has a ledger match.

    Unparseable amounts are excluded from the sums. Their lines are counted so that incomplete totals can be detected.
    """
    portal_invoices = (
        with_matched_flag(invoices)
        .filter(is_portal_row())
        .select(*INVOICE_VERSION_KEYS, "matched")
    )
    return (
        join_lookup(
            _latest_rate_lines(lines), portal_invoices, INVOICE_VERSION_KEYS, "inner"
        )
        .groupBy(month_start("invoice_date").alias("month_start"), "rate")
        .agg(
            count("*").alias("line_count"),
            count_if(col("taxable").isNull() | col("tax").isNull()).alias(
                "unreadable_lines"
            ),
            sum_or_zero("taxable").alias("taxable_total"),
            sum_or_zero("tax", col("matched")).alias("claimable_tax"),
            sum_or_zero("tax", ~col("matched")).alias("unbooked_tax"),
        )
    )


def claimable_tax_by_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calculate claimable input tax by rate for each monthly return, and the additional tax claimable once booked."""
    entries, lines = read_feeds(spark, data_dir)
    return tax_by_rate(get_current_invoices(entries, lines), lines)
