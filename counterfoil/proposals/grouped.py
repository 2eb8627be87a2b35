"""Propose many-to-one and one-to-many matches for open invoices booked as split or consolidated entries.

Every total is rounded to a whole unit, so a sum of n totals is compared with a tolerance of n.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, regexp_extract

from counterfoil.operators.frames import keep_least
from counterfoil.operators.joins import join_lookup
from counterfoil.operators.matching import split_sides
from counterfoil.plans.feeds import load_open_invoices

_SUPPLIER_DAY_KEYS = ("gstin", "invoice_date")


def propose_splits(open_invoices: DataFrame) -> DataFrame:
    """Find ledger invoices, such as ``7/A`` and ``7/B``, that sum to the portal invoice with their base number."""
    ledger_df, portal_df = split_sides(open_invoices, _SUPPLIER_DAY_KEYS)
    parts_df = ledger_df.withColumn(
        "stem", regexp_extract("ledger_number", r"(?s)\A(.*)/", 1)
    ).filter(col("stem") != "")
    group_keys = [*_SUPPLIER_DAY_KEYS, "stem"]
    matched_groups_df = (
        parts_df.groupBy(*group_keys)
        .agg(count("*").alias("part_count"), F.sum("ledger_total").alias("parts_total"))
        .filter(col("part_count") > 1)
        .join(portal_df.withColumnRenamed("portal_number", "stem"), group_keys)
        .filter(F.abs(col("parts_total") - col("portal_total")) <= col("part_count"))
    )
    matched_df = join_lookup(parts_df, matched_groups_df, group_keys, "inner")
    return matched_df.select(
        "entry_id", "line_id", "part_count", "parts_total", "portal_total"
    )


def split_booking_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match an open portal invoice to the ledger entries it was split across."""
    return propose_splits(load_open_invoices(spark, data_dir))


def propose_lumps(open_invoices: DataFrame) -> DataFrame:
    """Match a supplier's portal invoices for one day to the ledger invoice they sum to, or the closest if several."""
    ledger_df, portal_df = split_sides(open_invoices, _SUPPLIER_DAY_KEYS)
    daily_totals_df = (
        portal_df.groupBy(*_SUPPLIER_DAY_KEYS)
        .agg(
            count("*").alias("invoice_count"),
            F.sum("portal_total").alias("invoices_total"),
        )
        .filter(col("invoice_count") > 1)
    )
    candidates_df = (
        join_lookup(ledger_df, daily_totals_df, _SUPPLIER_DAY_KEYS, "inner")
        .withColumn("difference", F.abs(col("invoices_total") - col("ledger_total")))
        .filter(col("difference") <= col("invoice_count"))
    )
    matched_df = join_lookup(
        portal_df,
        keep_least(candidates_df, _SUPPLIER_DAY_KEYS, ["difference", "entry_id"]),
        _SUPPLIER_DAY_KEYS,
        "inner",
    )
    return matched_df.select(
        "line_id", "entry_id", "invoice_count", "invoices_total", "ledger_total"
    )


def lump_booking_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match a supplier's open portal invoices for one day to the ledger entry that consolidates them."""
    return propose_lumps(load_open_invoices(spark, data_dir))
