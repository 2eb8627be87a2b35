"""Combine all proposal types into a worklist with one recommended action per open invoice."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, inline, lit, struct, when

from counterfoil.functions.text import is_missing
from counterfoil.operators.frames import keep_least, union_all
from counterfoil.operators.joins import join_lookup
from counterfoil.operators.staging import clean_feeds, in_ledger, other_feed
from counterfoil.plans.feeds import load_open_invoices
from counterfoil.proposals import grouped, near
from counterfoil.schemas import INVOICE_VERSION_KEYS, LEDGER, PORTAL
from counterfoil.session import run_concurrently
from counterfoil.sources.tables import read_feeds

# Maps each action to the function that generates its proposals, from highest to lowest confidence.
ACTIONS = {
    "correct_tax_id": near.propose_other_tax_id,
    "accept_split": grouped.propose_splits,
    "accept_lump": grouped.propose_lumps,
    "correct_date_or_amount": near.propose_within_tolerance,
    "correct_number": near.propose_mistyped,
    "compare_same_amount": near.propose_nearest_date,
}


def _get_action_proposals(open_invoices: DataFrame, action: str) -> DataFrame:
    """Return two rows for each pair proposed for ``action``, one per feed."""
    pair_sides = [
        struct(
            lit(feed).alias("feed"),
            col(id_col).alias("row_id"),
            col(counterpart_col).alias("counterpart_id"),
        )
        for feed, id_col, counterpart_col in (
            (LEDGER, "entry_id", "line_id"),
            (PORTAL, "line_id", "entry_id"),
        )
    ]
    pairs = ACTIONS[action](open_invoices).filter(col("line_id").isNotNull())
    precedence = lit(list(ACTIONS).index(action)).alias("precedence")
    return pairs.select(
        precedence, lit(action).alias("action"), inline(array(*pair_sides))
    )


def _find_dropped_counterparts(
    open_invoices: DataFrame, clean_rows: DataFrame
) -> DataFrame:
    """Find invoices that are open only because deduplication dropped their exact match in the other feed."""
    join_keys = ["feed", *INVOICE_VERSION_KEYS]
    grouped_rows = (
        clean_rows.filter(~is_missing("number"))
        .withColumn("feed", other_feed())
        .groupBy(*join_keys)
    )
    counterparts = grouped_rows.agg(
        F.min("row_id").alias("counterpart_id"), count("*").alias("counterparts")
    )
    matched = join_lookup(open_invoices, counterparts, join_keys, "inner").select(
        "feed", "row_id", "counterpart_id", "counterparts"
    )
    return matched.withColumns(
        {"precedence": lit(-1), "action": lit("accept_dropped_counterpart")}
    )


def recommend_actions(open_invoices: DataFrame, clean_rows: DataFrame) -> DataFrame:
    """Return each open invoice with its best ``action``, the number of ``counterparts`` and their lowest row id.

    An exact match in the other feed's ``clean_rows`` takes precedence over any proposal. If there is neither, ledger
    invoices default to ``chase_supplier`` (the supplier must report them) and portal invoices to ``find_bill``.
    """
    proposals = run_concurrently(
        open_invoices.sparkSession,
        [partial(_get_action_proposals, open_invoices, action) for action in ACTIONS],
    )
    candidate_actions = (
        union_all(proposals)
        .groupBy("feed", "row_id", "precedence", "action")
        .agg(
            F.min("counterpart_id").alias("counterpart_id"),
            count("*").alias("counterparts"),
        )
    )
    candidate_actions = candidate_actions.unionByName(
        _find_dropped_counterparts(open_invoices, clean_rows)
    )
    best_actions = keep_least(candidate_actions, ["feed", "row_id"], ["precedence"])
    return open_invoices.join(best_actions, ["feed", "row_id"], "left").select(
        "feed",
        "row_id",
        *INVOICE_VERSION_KEYS,
        coalesce(
            "action", when(in_ledger(), "chase_supplier").otherwise("find_bill")
        ).alias("action"),
        "counterpart_id",
        coalesce("counterparts", lit(0)).alias("counterparts"),
    )


def open_invoice_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the action most likely to resolve each open invoice."""
    return recommend_actions(
        load_open_invoices(spark, data_dir), clean_feeds(*read_feeds(spark, data_dir))
    )
