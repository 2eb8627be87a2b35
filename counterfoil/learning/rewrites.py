"""Learn per-supplier invoice number rewrite rules and use them to match invoices.

A portal number is split into tokens: runs of letters and runs of digits. A *rewrite* is a template that
expresses a ledger number in those tokens. ``ABCD-0417`` booked as ``abcd 417`` is ``{1:lower} {2:unpadded}``.
A rewrite that recurs for the same supplier and number layout becomes a *rule*. Applying the rules to an
open portal invoice predicts its ledger number, so matching is an equi-join on that prediction.
"""

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    flatten,
    length,
    lit,
    regexp_extract_all,
    replace,
    sequence,
    sort_array,
    struct,
    substr,
    transform,
    translate,
    when,
)

from counterfoil.functions.numbers import (
    number_layout,
    numbers_match,
    strip_leading_zeros,
)
from counterfoil.functions.text import ascii_lower, is_missing
from counterfoil.learning.pair_matcher import join_pair_attributes
from counterfoil.operators.assignment import greedy_assignment
from counterfoil.operators.frames import repartition_for_compute
from counterfoil.operators.joins import join_lookup, tiled_join
from counterfoil.operators.matching import open_invoices, split_sides
from counterfoil.operators.staging import clean_feeds, in_ledger, is_portal_row
from counterfoil.plans.feeds import load_invoices
from counterfoil.schemas import BLOCKING_KEYS
from counterfoil.sources.tables import read_feeds, read_table
from counterfoil.storage.scratch import materialize
from counterfoil.storage.tables import Warehouse

# A rewrite becomes a supplier's rule after MIN_OCCURRENCES occurrences, or after one if MIN_SUPPLIERS suppliers share it.
MIN_OCCURRENCES = 2
MIN_SUPPLIERS = 5

# During inference, placeholders are encoded as Unicode private-use characters so that no token can match them.
_PLAIN_CHARS = string.digits + string.ascii_lowercase
_PRIVATE_USE_CHARS = "".join(chr(0xE000 + i) for i in range(len(_PLAIN_CHARS)))

_NUMBER_PAIR_KEY = ["gstin", "ledger_number", "portal_number"]
_REWRITE_RULE_KEY = ["gstin", "layout", "rewrite"]


def _build_variants(
    place: Column, dropped: Column, texts_by_form: dict[str, Column]
) -> Column:
    """Build an array of variant structs for the token at index ``place``, one per form."""
    token_no = (place + 1).cast("string")
    dropped_suffix = when(dropped > 0, dropped.cast("string")).otherwise("")
    return array(
        *(
            struct(
                (-length(text)).alias("shortness"),
                dropped.alias("dropped"),
                lit(rank).alias("rank"),
                concat(lit("{"), token_no, lit(form), dropped_suffix, lit("}")).alias(
                    "name"
                ),
                text.alias("text"),
            )
            for rank, (form, text) in enumerate(texts_by_form.items())
        )
    )


def _token_variants(piece: Column, place: Column) -> Column:
    def build_suffix_variants(dropped: Column) -> Column:
        suffix = substr(piece, dropped + 1)
        return _build_variants(
            place,
            dropped,
            {":after": strip_leading_zeros(suffix), ":padded_after": suffix},
        )

    full_variants = _build_variants(
        place,
        lit(0),
        {
            "": piece,
            ":lower": ascii_lower(piece),
            ":unpadded": strip_leading_zeros(piece),
        },
    )
    suffix_variants = flatten(
        transform(sequence(lit(1), length(piece)), build_suffix_variants)
    )
    return when(piece.rlike("[0-9]"), concat(full_variants, suffix_variants)).otherwise(
        full_variants
    )


def _number_variants(portal_number: str) -> Column:
    """Return all variants of the number's tokens, longest first, each with its ``text`` and placeholder ``name``.

    A numeric token may lose a prefix of any length, such as a year or a date. ``dropped`` is that prefix's length.
    """
    tokens = regexp_extract_all(portal_number, lit("[A-Za-z]+|[0-9]+"), 0)
    return sort_array(
        F.filter(
            flatten(transform(tokens, _token_variants)),
            lambda variant: variant["text"] != "",
        )
    )


def infer_rewrite(portal_number: str, ledger_number: str) -> Column:
    """Infer a template by replacing the ledger number's substrings that come from the portal number with placeholders.

    A variant with dropped digits applies only if the remaining digits form a complete digit run in the ledger number.
    """
    digit_runs = regexp_extract_all(ledger_number, lit("[0-9]+"), 0)
    encoded_template = aggregate(
        F.filter(
            _number_variants(portal_number),
            lambda variant: (variant["dropped"] == 0)
            | array_contains(digit_runs, variant["text"]),
        ),
        col(ledger_number),
        lambda acc, variant: replace(
            acc,
            variant["text"],
            translate(variant["name"], _PLAIN_CHARS, _PRIVATE_USE_CHARS),
        ),
    )
    return translate(encoded_template, _PRIVATE_USE_CHARS, _PLAIN_CHARS)


def apply_rewrite(rewrite: str, portal_number: str) -> Column:
    """Apply a rewrite template to a portal number to predict the ledger number."""
    variants = _number_variants(portal_number)
    return aggregate(
        variants,
        col(rewrite),
        lambda acc, variant: replace(acc, variant["name"], variant["text"]),
    )


def build_training_pairs(invoices: DataFrame, reviewed_pairs: DataFrame) -> DataFrame:
    """Build (supplier, ledger number, portal number) training pairs labelled with ``same_invoice``.

    Reviews set the label by majority vote. Without a majority, two invoices are labelled as the same if they are
    the only ones with their supplier, date and total, regardless of their numbers.
    """
    heuristic_votes = (
        invoices.groupBy(*BLOCKING_KEYS)
        .agg(
            count("*").alias("invoices"),
            F.max(when(in_ledger(), col("number"))).alias("ledger_number"),
            F.max(when(is_portal_row(), col("number"))).alias("portal_number"),
        )
        .filter(col("invoices") == 2)
        .select(*_NUMBER_PAIR_KEY, lit(0.5).alias("vote"))
    )
    labelled_reviews = reviewed_pairs.withColumnRenamed("portal_gstin", "gstin").filter(
        col("same_invoice").isNotNull()
    )
    votes = heuristic_votes.union(
        labelled_reviews.select(
            *_NUMBER_PAIR_KEY, when(col("same_invoice"), 1.0).otherwise(-1.0)
        )
    )
    ledger_number = col("ledger_number")
    portal_number = col("portal_number")
    is_rewritten = (
        ~is_missing(ledger_number)
        & ~is_missing(portal_number)
        & (ledger_number != portal_number)
    )
    vote_totals = (
        votes.filter(is_rewritten)
        .groupBy(*_NUMBER_PAIR_KEY)
        .agg(F.sum("vote").alias("votes"))
    )
    return vote_totals.filter(col("votes") != 0).select(
        *_NUMBER_PAIR_KEY, (col("votes") > 0).alias("same_invoice")
    )


def learn_rewrite_rules(training_pairs: DataFrame) -> DataFrame:
    """Learn rewrite rules per supplier and layout, with their support (``sightings``) and ``confidence``.

    Each rewrite is scored only on its own positive and negative examples, regardless of the supplier's other pairs.
    Positives count once per ledger number, so a repeated typo in one particular number never becomes a rule.
    """
    rewrite = infer_rewrite("portal_number", "ledger_number").alias("rewrite")
    positive_count = count_distinct(when(col("same_invoice"), col("ledger_number")))
    candidate_rules = materialize(
        training_pairs.groupBy(
            "gstin", number_layout("portal_number").alias("layout"), rewrite
        )
        .agg(
            positive_count.alias("sightings"),
            count_if(~col("same_invoice")).alias("refusals"),
        )
        .filter(col("sightings") > col("refusals"))
    )
    supplier_counts = candidate_rules.groupBy("layout", "rewrite").agg(
        count("*").alias("suppliers")
    )
    support = col("sightings")
    return (
        join_lookup(candidate_rules, supplier_counts, ["layout", "rewrite"])
        .filter(col("rewrite").contains("{"))
        .filter((support >= MIN_OCCURRENCES) | (col("suppliers") >= MIN_SUPPLIERS))
        .select(
            *_REWRITE_RULE_KEY,
            support,
            ((support + 1) / (support + col("refusals") + 2)).alias("confidence"),
        )
    )


def _predict_pairs(unmatched: DataFrame, rules: DataFrame) -> DataFrame:
    """Find open invoice pairs with an equal date or total whose numbers match by a learned rule but no fixed rule."""

    def explode_date_and_total(df: DataFrame, feed: str) -> DataFrame:
        key_values = (
            col(f"{feed}_{name}").cast("string") for name in ("invoice_date", "total")
        )
        return df.withColumn("witness", explode(array(*key_values)))

    ledger, portal = split_sides(unmatched, ["gstin"])
    portal_with_layout = portal.withColumn("layout", number_layout("portal_number"))
    portal_with_rules = repartition_for_compute(
        join_lookup(portal_with_layout, rules, ["gstin", "layout"], "inner"), "line_id"
    )
    predicted = materialize(
        portal_with_rules.withColumn(
            "ledger_number", apply_rewrite("rewrite", "portal_number")
        )
    )
    join_keys = ["gstin", "ledger_number", "witness"]
    pairs = tiled_join(
        explode_date_and_total(ledger, "ledger"),
        explode_date_and_total(predicted, "portal"),
        join_keys,
    )
    return pairs.filter(
        ~coalesce(numbers_match("ledger_number", "portal_number"), lit(False))
    )


def match_by_rewrite_rules(
    unmatched: DataFrame, rules: DataFrame, training_pairs: DataFrame
) -> DataFrame:
    """Match open invoices one-to-one where a learned rule links their numbers and no fixed rule does.

    The date or the total must also match, and number pairs that reviewers rejected are excluded.
    Pairs that match on both are assigned first, then those with the higher rule confidence.
    """
    rejected_pairs = training_pairs.filter(~col("same_invoice"))
    gap_columns = {
        "day_gap": datediff("ledger_invoice_date", "portal_invoice_date").cast(
            "bigint"
        ),
        "amount_gap": col("ledger_total") - col("portal_total"),
    }
    candidates = materialize(
        join_lookup(
            _predict_pairs(unmatched, rules),
            rejected_pairs,
            _NUMBER_PAIR_KEY,
            "left_anti",
        )
        .withColumns(gap_columns)
        .groupBy("entry_id", "line_id", *_NUMBER_PAIR_KEY, *gap_columns)
        .agg(F.max(struct("confidence", "sightings", "rewrite")).alias("habit"))
        .withColumn("inexact", (col("day_gap") != 0) | (col("amount_gap") != 0))
        .withColumn("doubt", 1 - col("habit.confidence"))
    )
    return greedy_assignment(candidates, ["gstin"], ["inexact", "doubt"]).select(
        "entry_id",
        "line_id",
        *_NUMBER_PAIR_KEY,
        "habit.rewrite",
        "habit.sightings",
        "habit.confidence",
        *gap_columns,
    )


def learned_number_rewrites(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Learn each supplier's invoice number rewrite rules and use them to match open invoices."""
    invoices = load_invoices(spark, data_dir)
    reviewed_pairs = join_pair_attributes(
        read_table(spark, data_dir, "pair_reviews"),
        clean_feeds(*read_feeds(spark, data_dir)),
    )
    training_pairs = materialize(build_training_pairs(invoices, reviewed_pairs))
    rules = Warehouse(spark, out_dir).store(
        "number_habits", learn_rewrite_rules(training_pairs)
    )
    return match_by_rewrite_rules(
        materialize(open_invoices(invoices)), rules, training_pairs
    )
