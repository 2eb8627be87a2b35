"""Per-invoice pair counts, computed without enumerating all pairs in skewed blocks.

A shared suffix such as ``/23-24`` makes every invoice in a block match every other. However, three of the rules only
test key equality, so the matches for any combination of them can be counted with a group-by, and inclusion-exclusion
gives the matches for at least one. Only the pairs accepted by ``contains`` are enumerated, which is cheap because a
number contains few others.

Intermediate results are *partial counts*: rows of one side whose metrics, some negative, sum to the true values.
"""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    inline,
    lit,
    struct,
    transform,
    when,
)

from counterfoil.functions.numbers import RULES
from counterfoil.operators.frames import union_all
from counterfoil.operators.joins import join_lookup
from counterfoil.operators.matching import (
    has_ledger_side,
    has_portal_side,
    members,
    build_number_join,
    split_sides,
)
from counterfoil.operators.number_index import KEYED_RULES, exact_keys
from counterfoil.operators.staging import in_ledger, is_portal_row
from counterfoil.schemas import FEEDS, LEDGER, BLOCKING_KEYS, PORTAL

PAIR_METRICS = (
    "pair_count",
    *(f"{rule}_{kind}" for rule in RULES for kind in ("accepted", "sole")),
)

# Rule combinations whose pairs are counted. Numbers that match under ``unpadded`` also match both segment rules, so
# that rule adds no pairs and is only counted for its own metric.
_INCLUSION_EXCLUSION_TERMS = [
    *(term for size in (1, 2, 3) for term in combinations(KEYED_RULES, size)),
    ("unpadded",),
]


def _listed_pair_metrics(beyond: Sequence[str] = ()) -> dict[str, Column]:
    """Return an enumerated pair's contribution to each metric, minus what the ``beyond`` rules already counted."""
    conditions = {
        name: rule("ledger_number", "portal_number") for name, rule in RULES.items()
    }
    match_flags = {
        name: coalesce(condition.cast("int"), lit(0))
        for name, condition in conditions.items()
    }

    def build_metrics(rules: Sequence[str]) -> dict[str, Column]:
        num_matched_rules = sum((match_flags[rule] for rule in rules), lit(0))
        accepted = {f"{rule}_accepted": match_flags[rule] for rule in rules}
        sole = {
            f"{rule}_sole": match_flags[rule] * (num_matched_rules == 1).cast("int")
            for rule in rules
        }
        return {"pair_count": (num_matched_rules > 0).cast("int"), **accepted, **sole}

    totals = build_metrics(tuple(RULES)) | {"pair_count": lit(1)}
    already_counted = build_metrics(beyond)
    return {
        name: (totals[name] - already_counted.get(name, 0)).cast("bigint")
        for name in PAIR_METRICS
    }


def _term_coefficient(metric: str, term: tuple[str, ...]) -> int:
    """Return a metric's inclusion-exclusion coefficient for the pairs that satisfy every rule in ``term``."""
    rule, _, kind = metric.rpartition("_")
    if kind == "accepted":
        return int(term == (rule,))
    contributes = term[0] in KEYED_RULES and (metric == "pair_count" or rule in term)
    return (-1) ** (len(term) + 1) if contributes else 0


def _with_terms(df: DataFrame, feed: str) -> DataFrame:
    """Explode each row into one row per inclusion-exclusion ``term`` and value of that term's ``keys``."""

    def term_structs(index: int, term: tuple[str, ...]) -> Column:
        *single_key_arrays, multi_key_array = (exact_keys(rule, feed) for rule in term)
        fixed_keys = [keys[0] for keys in single_key_arrays]
        term_col = lit(index).alias("term")
        return transform(
            multi_key_array,
            lambda key: struct(term_col, array(*fixed_keys, key).alias("keys")),
        )

    return df.select(
        "*",
        inline(
            concat(
                *(
                    term_structs(index, term)
                    for index, term in enumerate(_INCLUSION_EXCLUSION_TERMS)
                )
            )
        ),
    )


def _count_listed_pairs(pairs: DataFrame) -> DataFrame:
    """Convert enumerated pairs to partial counts for both sides."""
    return pairs.withColumns(_listed_pair_metrics()).withColumn(
        "first_line_id", col("line_id")
    )


def _count_skewed_pairs(
    ledger: DataFrame, portal: DataFrame, feeds: Sequence[str] = FEEDS
) -> DataFrame:
    """Return partial counts for ``feeds``. A ledger row's minimum ``first_line_id`` is its lowest matching line id."""
    terms = {LEDGER: _with_terms(ledger, LEDGER), PORTAL: _with_terms(portal, PORTAL)}
    group_keys = [*BLOCKING_KEYS, "term", "keys"]
    coefficients = {
        metric: lit(
            [_term_coefficient(metric, term) for term in _INCLUSION_EXCLUSION_TERMS]
        )[col("term")]
        for metric in PAIR_METRICS
    }

    def count_matches(feed: str) -> DataFrame:
        other_feed, extra_aggs = (
            (PORTAL, [F.min("line_id").alias("first_line_id")])
            if feed == LEDGER
            else (LEDGER, [])
        )
        match_counts = (
            terms[other_feed]
            .groupBy(*group_keys)
            .agg(F.count("*").alias("partners"), *extra_aggs)
        )
        joined = join_lookup(
            terms[feed], match_counts.hint("merge"), group_keys, "inner"
        )
        return joined.withColumns(
            {
                name: coefficient * col("partners")
                for name, coefficient in coefficients.items()
            }
        )

    contains_pairs = build_number_join(rules=["contains"]).searched(ledger, portal)
    contains_counts = _count_listed_pairs(contains_pairs).withColumns(
        _listed_pair_metrics(beyond=[*KEYED_RULES, "unpadded"])
    )
    return union_all([contains_counts, *map(count_matches, feeds)]).drop(
        "term", "keys", "partners"
    )


def count_near_pairs(pairs: DataFrame, skewed: Sequence[DataFrame]) -> DataFrame:
    """Return the ledger's partial counts for the output of ``find_near_candidates``."""
    return union_all(
        [
            _count_listed_pairs(pairs),
            *([_count_skewed_pairs(*skewed, [LEDGER])] if skewed else []),
        ]
    )


def _aggregate_per_invoice(
    partial_counts: DataFrame, columns: Sequence[str]
) -> DataFrame:
    sums = (coalesce(F.sum(name), lit(0)).alias(name) for name in PAIR_METRICS)
    return members(partial_counts).groupBy(*columns).agg(*sums)


def count_pairs_per_invoice(
    invoices: DataFrame, feeds: Sequence[str] = FEEDS
) -> DataFrame:
    """Return the matched invoices of the given feeds, each with its ``pair_count``.

    ``<rule>_accepted`` counts the invoice's pairs that the rule accepts, and ``<rule>_sole`` those only it accepts.
    """
    unskewed, skewed = build_number_join().split(*split_sides(invoices))
    partial_counts = [
        _count_listed_pairs(build_number_join().direct(*unskewed, "inner"))
    ]
    if skewed:
        partial_counts.append(_count_skewed_pairs(*skewed, feeds))
    return _aggregate_per_invoice(union_all(partial_counts), invoices.columns).filter(
        col("feed").isin(*feeds)
    )


def count_report_rows(invoices: DataFrame, *extra_cols: str) -> DataFrame:
    """Return rows whose ``pair_count``, ``ledger_only`` and ``portal_only`` sum to the full reconciliation's totals.

    Each row has the blocking keys and ``extra_cols``. For a pair, these come from the ledger invoice.
    """

    def select_counts(
        df: DataFrame, pair_count: Column, ledger_only: Column, portal_only: Column
    ) -> DataFrame:
        counts = {
            "pair_count": pair_count,
            "ledger_only": ledger_only,
            "portal_only": portal_only,
        }
        return df.select(
            *BLOCKING_KEYS,
            *extra_cols,
            *(count.cast("bigint").alias(name) for name, count in counts.items()),
        )

    unskewed, skewed = build_number_join().split(*split_sides(invoices))
    joined = build_number_join().direct(*unskewed, "full")
    joined = joined.withColumns(
        {name: coalesce(f"{LEDGER}_{name}", f"{PORTAL}_{name}") for name in extra_cols}
    )
    parts = [
        select_counts(
            joined,
            has_ledger_side() & has_portal_side(),
            ~has_portal_side(),
            ~has_ledger_side(),
        )
    ]
    if skewed:
        per_invoice = _aggregate_per_invoice(
            union_all([_count_skewed_pairs(*skewed), *skewed]), invoices.columns
        )
        is_open = col("pair_count") == 0
        pair_count = when(in_ledger(), col("pair_count")).otherwise(0)
        parts.append(
            select_counts(
                per_invoice,
                pair_count,
                is_open & in_ledger(),
                is_open & is_portal_row(),
            )
        )
    return union_all(parts)
