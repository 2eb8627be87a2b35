"""Completeness and timeliness of each supplier's invoice filings on the portal."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    row_number,
    try_divide,
    when,
)

from counterfoil.functions.amounts import sum_or_zero
from counterfoil.functions.dates import delay_days, month_index, month_start
from counterfoil.functions.text import is_missing
from counterfoil.operators.joins import join_lookup
from counterfoil.operators.matching import union_all_and_open
from counterfoil.operators.sequences import exact_median
from counterfoil.operators.staging import (
    clean_ledger,
    clean_portal,
    in_ledger,
    is_portal_row,
    union_feeds,
)
from counterfoil.plans.feeds import load_invoices
from counterfoil.sources.tables import read_feeds
from counterfoil.storage.scratch import materialize

MIN_STREAK_MONTHS = 2


def score_suppliers(invoices: DataFrame) -> DataFrame:
    """Compute the invoice counts, ledger match rate, open totals and median filing delay per tax id."""
    is_open = col("is_open")
    ledger_count = count_if(in_ledger() & ~is_open)
    scores = (
        union_all_and_open(invoices.drop("received_at"))
        .groupBy("gstin")
        .agg(
            ledger_count.alias("ledger_invoices"),
            count_if(is_portal_row() & ~is_open).alias("portal_invoices"),
            try_divide(
                ledger_count - count_if(in_ledger() & is_open), ledger_count
            ).alias("match_rate"),
            sum_or_zero("total", in_ledger() & is_open).alias("open_ledger_total"),
            sum_or_zero("total", is_portal_row() & is_open).alias("open_portal_total"),
        )
    )
    delays = exact_median(
        invoices.filter(is_portal_row()), ["gstin"], delay_days(), "median_delay"
    )
    return scores.join(delays.select("gstin", "median_delay"), "gstin", "left")


def supplier_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each supplier on the share of its invoices that the portal confirms, and on its filing delay."""
    return score_suppliers(load_invoices(spark, data_dir, "received_at"))


def find_non_filing_streaks(
    entries: DataFrame, lines: DataFrame, min_months: int = MIN_STREAK_MONTHS
) -> DataFrame:
    """Find runs of consecutive months in which a tax id has ledger rows and no portal rows."""
    feed_rows = union_feeds(
        clean_ledger(entries),
        clean_portal(lines),
        "gstin",
        "invoice_date",
        "invoice_number",
    )
    feed_rows = materialize(
        feed_rows.filter(~is_missing("gstin")).select(
            "feed",
            "gstin",
            month_start("invoice_date").alias("month"),
            "invoice_number",
        )
    )
    # One row per supplier and month, so window partition size is bounded by the number of months.
    supplier_months = feed_rows.groupBy("gstin", "month").agg(
        bool_or(is_portal_row()).alias("filed")
    )
    supplier_window = Window.partitionBy("gstin")
    streak_window = Window.partitionBy("gstin", "streak")
    non_filing_months = (
        supplier_months.withColumn(
            "last_filed", F.max(when(col("filed"), col("month"))).over(supplier_window)
        )
        .filter(~col("filed"))
        .withColumn(
            "streak",
            month_index("month") - row_number().over(supplier_window.orderBy("month")),
        )
        .select(
            "gstin",
            "month",
            F.min("month").over(streak_window).alias("first_month"),
            F.max("month").over(streak_window).alias("last_month"),
            count("*").over(streak_window).alias("month_count"),
            coalesce(col("last_filed") > col("month"), lit(False)).alias("resumed"),
        )
        .filter(col("month_count") >= min_months)
    )
    return (
        join_lookup(
            feed_rows.filter(in_ledger()),
            non_filing_months,
            ["gstin", "month"],
            "inner",
        )
        .groupBy("gstin", "first_month", "last_month", "month_count", "resumed")
        .agg(count_distinct("invoice_number").alias("invoice_count"))
        .select(
            "gstin",
            "first_month",
            "last_month",
            "month_count",
            "invoice_count",
            "resumed",
        )
    )


def non_filing_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find suppliers that kept billing for two months or more while reporting nothing, and whether they resumed."""
    return find_non_filing_streaks(*read_feeds(spark, data_dir))
