"""Reconciliation controls that find raw feed rows that the reports drop, hide or count more than once."""

from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, count_if, lit, struct, when

from counterfoil.functions.amounts import sum_or_zero
from counterfoil.operators.dedup import dedup_invoices, union_invoices
from counterfoil.operators.detail import is_excluded_from_report
from counterfoil.operators.frames import create_local_df, union_all
from counterfoil.operators.joins import join_lookup
from counterfoil.operators.matching import open_invoices, with_matched_flag
from counterfoil.operators.pair_counts import count_pairs_per_invoice
from counterfoil.operators.staging import (
    clean_ledger,
    clean_portal,
    signed_total,
    union_feeds,
    parse_ledger,
    parse_portal,
)
from counterfoil.plans.feeds import load_invoices
from counterfoil.schemas import FEEDS, BLOCKING_KEYS
from counterfoil.sources.tables import read_feeds
from counterfoil.storage.scratch import materialize

OUTCOMES = ("unreadable", "duplicate", "matched", "hidden", "unmatched")


class ControlTotalsMismatchError(RuntimeError):
    """Raised when a feed's row counts by outcome do not add up to its input row count."""


def find_dropped_duplicates(raw_ledger: DataFrame, raw_portal: DataFrame) -> DataFrame:
    """Return the valid rows dropped by deduplication, each with the surviving row's id and the ``cause``."""
    survivors = dedup_invoices(raw_ledger, raw_portal).select(
        "feed", "invoice_number", struct("row_id", *BLOCKING_KEYS).alias("kept")
    )
    joined = join_lookup(
        union_invoices(clean_ledger(raw_ledger), clean_portal(raw_portal)),
        survivors,
        ["feed", "invoice_number"],
    )
    differs = {
        name: col(name) != col("kept")[name] for name in ("row_id", *BLOCKING_KEYS)
    }
    cause = (
        when(differs["gstin"], "other_supplier")
        .when(differs["invoice_date"] | differs["total"], "conflict")
        .otherwise("repeat")
    )
    return joined.filter(differs["row_id"]).select(
        "feed",
        "row_id",
        "gstin",
        "total",
        col("kept.row_id").alias("survivor_id"),
        cause.alias("cause"),
    )


def dedup_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the rows dropped by deduplication: true duplicates, conflicting versions and other suppliers' invoices."""
    return find_dropped_duplicates(*read_feeds(spark, data_dir))


def hidden_long_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show each supplier's gap with and without the long-numbered portal invoices that the unmatched report omits."""
    return (
        open_invoices(load_invoices(spark, data_dir))
        .groupBy("gstin")
        .agg(
            count_if(is_excluded_from_report()).alias("hidden_invoices"),
            sum_or_zero("total", is_excluded_from_report()).alias("hidden_total"),
            sum_or_zero(signed_total(), ~is_excluded_from_report()).alias(
                "reported_gap"
            ),
        )
        .filter(col("hidden_invoices") > 0)
        .withColumn("full_gap", col("reported_gap") - col("hidden_total"))
    )


def double_counted_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """List invoices that appear in multiple pairs, and the amount by which each overstates its supplier's total."""
    return (
        count_pairs_per_invoice(load_invoices(spark, data_dir))
        .select("feed", "row_id", "gstin", "number", "total", "pair_count")
        .filter(col("pair_count") > 1)
        .withColumn("overstated", col("total") * (col("pair_count") - 1))
    )


def classify_row_outcomes(raw_ledger: DataFrame, raw_portal: DataFrame) -> DataFrame:
    """Label every raw row of both feeds with the first of ``OUTCOMES`` that applies."""
    invoices = with_matched_flag(
        dedup_invoices(raw_ledger, raw_portal).select(
            "feed", "row_id", "number", *BLOCKING_KEYS
        )
    )
    match_status = (
        when(col("matched"), "matched")
        .when(is_excluded_from_report(), "hidden")
        .otherwise("unmatched")
    )
    parsed_rows = union_feeds(
        parse_ledger(raw_ledger), parse_portal(raw_portal), "gstin", "total", "readable"
    )
    return parsed_rows.join(
        invoices.select("feed", "row_id", match_status.alias("fate")),
        ["feed", "row_id"],
        "left",
    ).select(
        "feed",
        "row_id",
        "gstin",
        when(col("readable"), col("total")).alias("total"),
        when(col("readable"), coalesce("fate", lit("duplicate")))
        .otherwise("unreadable")
        .alias("outcome"),
    )


def compute_control_totals(
    outcomes: DataFrame, input_counts: dict[str, int]
) -> DataFrame:
    """Aggregate row counts and amounts by feed and outcome. Raises if the counts do not add up to ``input_counts``."""
    all_outcomes = create_local_df(
        outcomes.sparkSession, product(FEEDS, OUTCOMES), "feed string, outcome string"
    )
    totals = materialize(
        union_all([outcomes.withColumn("is_row", lit(True)), all_outcomes])
        .groupBy("feed", "outcome")
        .agg(
            count("is_row").alias("row_count"),
            when(col("outcome") != "unreadable", sum_or_zero("total")).alias("total"),
        )
    )
    actual_counts = totals.agg(
        *(sum_or_zero("row_count", col("feed") == feed).alias(feed) for feed in FEEDS)
    ).first()
    if actual_counts.asDict() != input_counts:
        raise ControlTotalsMismatchError(
            f"the feeds have {input_counts} rows, but {actual_counts.asDict()} are accounted for"
        )
    return totals


def control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report input row counts and amounts by outcome, and fail if any row is unaccounted for."""
    feeds = read_feeds(spark, data_dir)
    return compute_control_totals(
        classify_row_outcomes(*feeds),
        {feed: df.count() for feed, df in zip(FEEDS, feeds)},
    )
