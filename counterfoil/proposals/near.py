"""Propose fuzzy matches for open invoices that differ in amount, date, invoice number or tax id.

Matches are only suggestions: one portal invoice may be proposed for several ledger invoices.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    datediff,
    last,
    least,
    levenshtein,
    struct,
    unix_date,
    when,
)

from counterfoil.functions.dates import month_start
from counterfoil.functions.numbers import strip_leading_zeros
from counterfoil.functions.tax_ids import holder
from counterfoil.functions.text import ascii_upper, fold_or_null, is_missing
from counterfoil.operators.joins import (
    BlockedJoin,
    grid_cell,
    explode_nearby_cells,
    join_lookup,
    tiled_join,
)
from counterfoil.operators.matching import (
    find_near_candidates,
    select_side,
    split_sides,
)
from counterfoil.operators.number_index import edit_index
from counterfoil.operators.pair_counts import count_near_pairs
from counterfoil.operators.staging import is_portal_row
from counterfoil.plans.feeds import load_open_invoices
from counterfoil.schemas import LEDGER, BLOCKING_KEYS

# Default tolerances: the first two apply to matching invoice numbers, the last two to mistyped ones.
MAX_DATE_DIFF_DAYS = 7
MAX_AMOUNT_DIFF = 5
MAX_MISTYPED_DATE_DIFF_DAYS = 31
MAX_EDIT_DISTANCE = 2


def propose_within_tolerance(
    open_invoices: DataFrame,
    max_days: int = MAX_DATE_DIFF_DAYS,
    max_amount: float = MAX_AMOUNT_DIFF,
) -> DataFrame:
    """For each ledger invoice, find the closest portal invoice with a matching number, by amount and then date."""
    abs_diffs = [
        F.abs("amount_gap").alias("amount_off"),
        F.abs("day_gap").alias("days_off"),
    ]
    best_match = F.min(
        struct(
            *abs_diffs, col("first_line_id").alias("line_id"), "amount_gap", "day_gap"
        )
    )
    return (
        count_near_pairs(*find_near_candidates(open_invoices, max_days, max_amount))
        .groupBy("entry_id")
        .agg(best_match.alias("best"), F.sum("pair_count").alias("candidate_count"))
        .select(
            "entry_id",
            "best.line_id",
            "best.amount_gap",
            "best.day_gap",
            "candidate_count",
        )
    )


def tolerance_matches(
    spark: SparkSession,
    data_dir: str,
    max_days: int = MAX_DATE_DIFF_DAYS,
    max_amount: float = MAX_AMOUNT_DIFF,
) -> DataFrame:
    """Propose matches for open ledger invoices within the date and amount tolerances."""
    return propose_within_tolerance(
        load_open_invoices(spark, data_dir), max_days, max_amount
    )


def propose_mistyped(
    open_invoices: DataFrame,
    max_days: int = MAX_MISTYPED_DATE_DIFF_DAYS,
    max_edits: int = MAX_EDIT_DISTANCE,
) -> DataFrame:
    """Match each ledger invoice on supplier and total, choosing the closest normalized number by edit distance."""
    normalized_df = open_invoices.withColumn("number", fold_or_null("number")).dropna(
        subset=["number"]
    )
    ledger_df, portal_df = split_sides(normalized_df, ["gstin", "total"])
    # Deduplicate portal invoices that differ only in punctuation; the lowest id would win the tie-break anyway.
    portal_df = portal_df.groupBy(
        "gstin", "total", "portal_invoice_date", "portal_number"
    ).agg(F.min("line_id").alias("line_id"))
    edit_distance = levenshtein("ledger_number", "portal_number", max_edits).cast(
        "bigint"
    )
    pairs_df = BlockedJoin(
        ["gstin", "total", "day_cell"],
        edit_distance >= 0,
        partial(edit_index, max_edits=max_edits),
    ).inner(
        ledger_df.withColumn(
            "day_cell", explode_nearby_cells(unix_date("ledger_invoice_date"), max_days)
        ),
        portal_df.withColumn(
            "day_cell", grid_cell(unix_date("portal_invoice_date"), max_days)
        ),
    )
    day_gap = datediff("ledger_invoice_date", "portal_invoice_date").cast("bigint")
    best_match = F.min(
        struct(
            edit_distance.alias("edits"),
            F.abs(day_gap).alias("days_off"),
            "line_id",
            day_gap.alias("day_gap"),
        )
    )
    return (
        pairs_df.filter(F.abs(day_gap) <= max_days)
        .groupBy("entry_id")
        .agg(best_match.alias("best"))
        .select("entry_id", "best.line_id", "best.edits", "best.day_gap")
    )


def mistyped_number_matches(
    spark: SparkSession,
    data_dir: str,
    max_days: int = MAX_MISTYPED_DATE_DIFF_DAYS,
    max_edits: int = MAX_EDIT_DISTANCE,
) -> DataFrame:
    """Propose matches for open ledger invoices whose number differs by punctuation, case or a typo."""
    return propose_mistyped(load_open_invoices(spark, data_dir), max_days, max_edits)


def propose_other_tax_id(open_invoices: DataFrame) -> DataFrame:
    """Find pairs that match on date, total and unpadded number but differ in tax id, with the likely ``cause``."""
    unpadded_df = open_invoices.withColumn(
        "number", strip_leading_zeros("number")
    ).filter(~is_missing("number"))
    join_keys = ["invoice_date", "total", "number"]
    ledger_gstin = col("ledger_gstin")
    portal_gstin = col("portal_gstin")
    cause = (
        when(is_missing(ledger_gstin) | is_missing(portal_gstin), "missing")
        .when(ascii_upper(ledger_gstin) == ascii_upper(portal_gstin), "case")
        .when(holder(ledger_gstin) == holder(portal_gstin), "same_holder")
        .otherwise("other")
    )
    pairs_df = tiled_join(*split_sides(unpadded_df, join_keys), join_keys).filter(
        ledger_gstin != portal_gstin
    )
    return pairs_df.select(
        "entry_id", "line_id", ledger_gstin, portal_gstin, cause.alias("cause")
    )


def wrong_tax_id_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find open invoices booked with no tax id, or with the tax id of another branch or supplier."""
    return propose_other_tax_id(load_open_invoices(spark, data_dir))


def propose_nearest_date(open_invoices: DataFrame) -> DataFrame:
    """For each ledger invoice, find the nearest portal invoice by date with the same supplier and total, if any.

    This is a bidirectional as-of join. Rows are first aggregated to one per day, so each window partition
    is bounded by the number of dates, however often a supplier bills the same amount.
    """
    daily_df = open_invoices.groupBy(*BLOCKING_KEYS).agg(
        F.min(when(is_portal_row(), col("row_id"))).alias("line_id")
    )
    invoice_date = col("invoice_date")
    candidate = when(
        col("line_id").isNotNull(), struct(invoice_date.alias("day"), "line_id")
    )

    def find_nearest(sort_order: Column) -> Column:
        window = (
            Window.partitionBy("gstin", "total")
            .orderBy(sort_order)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        nearest = last(candidate, ignorenulls=True).over(window)
        return when(
            nearest.isNotNull(),
            struct(
                F.abs(datediff(invoice_date, nearest["day"])), nearest.alias("offer")
            ),
        )

    nearest_df = daily_df.select(
        *BLOCKING_KEYS,
        least(find_nearest(invoice_date.asc()), find_nearest(invoice_date.desc()))[
            "offer"
        ].alias("offer")
    )
    return join_lookup(
        select_side(open_invoices, LEDGER), nearest_df, BLOCKING_KEYS
    ).select(
        "entry_id",
        "offer.line_id",
        datediff(invoice_date, "offer.day").cast("bigint").alias("day_gap"),
        (month_start(invoice_date) != month_start("offer.day")).alias("other_month"),
    )


def nearest_date_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each open ledger invoice to the nearest open portal invoice by date with the same supplier and amount."""
    return propose_nearest_date(load_open_invoices(spark, data_dir))
