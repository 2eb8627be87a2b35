"""Select ledger invoices for audit: duplicate bookings, outliers and monetary unit samples."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, floor, greatest, lit

from counterfoil.functions.numbers import strip_leading_zeros
from counterfoil.functions.text import fold_or_null, is_missing
from counterfoil.operators.dedup import dedup_ledger
from counterfoil.operators.frames import filter_without_pushdown
from counterfoil.operators.joins import join_lookup
from counterfoil.operators.matching import with_matched_flag
from counterfoil.operators.sequences import exact_median, with_running_totals
from counterfoil.operators.staging import clean_ledger, in_ledger
from counterfoil.plans.feeds import load_invoices
from counterfoil.sources.tables import read_entries
from counterfoil.storage.scratch import materialize


def find_duplicate_bookings(entries: DataFrame) -> DataFrame:
    """Return invoices, keyed by tax id, normalized number and total, booked under more than one raw invoice number."""
    normalized = clean_ledger(entries).withColumn(
        "folded_number", strip_leading_zeros(fold_or_null("number"))
    )
    return (
        filter_without_pushdown(
            normalized, ~is_missing("gstin") & (col("folded_number") != "")
        )
        .groupBy("gstin", "folded_number", "total")
        .agg(
            count_distinct("invoice_number").alias("spellings"),
            F.min("invoice_date").alias("first_date"),
            F.max("invoice_date").alias("last_date"),
        )
        .filter(col("spellings") > 1)
        .withColumn("excess", col("total") * (col("spellings") - 1))
    )


def duplicate_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invoices booked more than once with differently formatted numbers, which may have been paid twice."""
    return find_duplicate_bookings(read_entries(spark, data_dir))


def find_outlier_totals(
    ledger_invoices: DataFrame, min_invoices: int, max_deviations: float
) -> DataFrame:
    """Return positive totals more than ``max_deviations`` median absolute deviations (MAD) from the supplier's median.

    Medians are used because the outliers themselves would inflate the mean and standard deviation.
    """
    purchases = ledger_invoices.filter((col("total") > 0) & ~is_missing("gstin"))
    purchases = materialize(purchases.select("entry_id", "gstin", "total"))
    medians = exact_median(purchases, ["gstin"], "total", "median_total").filter(
        col("row_count") >= min_invoices
    )
    with_median = materialize(
        join_lookup(purchases, medians.drop("row_count"), ["gstin"], "inner")
    )
    deviation = F.abs(col("total") - col("median_total"))
    supplier_mads = exact_median(
        with_median, ["gstin"], deviation, "median_deviation"
    ).drop("row_count")
    clamped_mad = greatest("median_deviation", lit(1.0))
    return join_lookup(with_median, supplier_mads, ["gstin"], "inner").filter(
        deviation > max_deviations * clamped_mad
    )


def amount_outliers(
    spark: SparkSession,
    data_dir: str,
    min_invoices: int = 10,
    max_deviations: float = 10,
) -> DataFrame:
    """Flag ledger totals that are outliers for their supplier, such as amounts entered with an extra zero."""
    return find_outlier_totals(
        dedup_ledger(clean_ledger(read_entries(spark, data_dir))),
        min_invoices,
        max_deviations,
    )


def monetary_unit_sample(ledger_invoices: DataFrame, interval: int) -> DataFrame:
    """Sample the invoices at which the cumulative absolute amount, in date order, reaches a multiple of ``interval``.

    Larger invoices are more likely to be selected, and the sample is deterministic for a given input.
    """
    if interval < 1:
        raise ValueError(f"the sampling interval must be positive, not {interval}")

    def count_intervals(amount: Column) -> Column:
        return floor((amount - amount % interval) / interval)

    units = F.abs("total").cast("bigint")
    running_total = col("running_amount")
    cumulative = with_running_totals(
        ledger_invoices, [], ["invoice_date", "entry_id"], running_amount=units
    )
    hits = count_intervals(running_total) - count_intervals(running_total - units)
    return cumulative.filter(hits > 0).select(
        "entry_id", "gstin", "total", running_total.cast("double"), hits.alias("hits")
    )


def audit_sample(
    spark: SparkSession, data_dir: str, interval: int = 1_000_000
) -> DataFrame:
    """Draw a deterministic sample of the matched ledger invoices, weighted by amount."""
    matched = with_matched_flag(load_invoices(spark, data_dir)).filter(
        in_ledger() & col("matched")
    )
    population = matched.select(
        col("row_id").alias("entry_id"), "gstin", "invoice_date", "total"
    )
    return monetary_unit_sample(population, interval)
