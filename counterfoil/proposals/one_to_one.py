"""One-to-one invoice matching, and clustering of many-to-many matches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    greatest,
    inline,
    lit,
    struct,
    when,
)

from counterfoil.functions.amounts import sum_or_zero
from counterfoil.functions.dates import month_start
from counterfoil.functions.numbers import RULES
from counterfoil.functions.text import fold, is_valid_identifier
from counterfoil.operators.assignment import (
    PAIR_ID_COLUMNS,
    augment_matching,
    generate_greedy_candidates,
    greedy_assignment,
    maximum_assignment,
    with_clusters,
    with_degrees,
    pair_by_rank,
)
from counterfoil.operators.frames import union_all
from counterfoil.operators.joins import join_lookup
from counterfoil.operators.matching import (
    find_connecting_pairs,
    find_near_candidates,
    build_number_join,
    split_sides,
)
from counterfoil.operators.number_index import KEYED_RULES, with_exact_keys
from counterfoil.operators.pair_counts import count_near_pairs, count_pairs_per_invoice
from counterfoil.operators.sequences import with_running_totals
from counterfoil.operators.staging import in_ledger, is_portal_row
from counterfoil.plans.feeds import load_invoices
from counterfoil.proposals.near import MAX_AMOUNT_DIFF, MAX_DATE_DIFF_DAYS
from counterfoil.schemas import FEEDS, LEDGER, BLOCKING_KEYS, PORTAL
from counterfoil.storage.scratch import materialize
from counterfoil.storage.tables import Warehouse

# Match keys for each tier, in addition to the tax id, from strictest to loosest.
MATCH_TIERS = (
    ("number", "invoice_date", "total"),
    ("folded_number", "invoice_date", "total"),
    ("folded_number",),
    ("invoice_date", "total"),
    ("month", "total"),
)

# Invoice number rules, from strongest to weakest evidence. Identical numbers outrank all of them.
RULES_BY_STRENGTH = (
    "unpadded",
    "contains",
    "last_segment",
    "digit_prefix",
    "first_segment",
)


def _pair_by_rank(invoices: DataFrame, keys: list[str]) -> DataFrame:
    """Rank each feed's invoices by date within ``keys``, oldest first, and put invoices of equal rank in one row."""
    ranked = with_running_totals(
        invoices.withColumns(
            {"folded_number": fold("number"), "month": month_start("invoice_date")}
        ),
        keys,
        ["invoice_date", "row_id", "feed"],
        ledger_place=in_ledger().cast("int"),
        portal_place=is_portal_row().cast("int"),
    )
    rank = when(in_ledger(), col("ledger_place")).otherwise(col("portal_place"))
    feed_structs = [
        F.max(when(col("feed") == feed, struct(*invoices.columns))).alias(feed)
        for feed in FEEDS
    ]
    return ranked.groupBy(*keys, rank).agg(*feed_structs).select(*FEEDS)


def pair_in_tiers(invoices: DataFrame) -> DataFrame:
    """Apply ``MATCH_TIERS`` in order, each to the invoices that are still unmatched, and return the pairs.

    Each tier needs one shuffle, which produces both its pairs and its unmatched invoices.
    """
    remaining, tier_pairs = invoices, []
    is_pair = col(LEDGER).isNotNull() & col(PORTAL).isNotNull()
    for tier, keys in enumerate(MATCH_TIERS, 1):
        is_eligible = (
            is_valid_identifier("number")
            if {"number", "folded_number"} & set(keys)
            else lit(True)
        )
        tier_result = materialize(
            _pair_by_rank(remaining.filter(is_eligible), ["gstin", *keys]).select(
                col("ledger.row_id").alias("entry_id"),
                col("portal.row_id").alias("line_id"),
                when(~is_pair, coalesce(*FEEDS)).alias("surplus"),
            )
        )
        tier_pairs.append(
            tier_result.select(
                *PAIR_ID_COLUMNS, lit(tier).cast("bigint").alias("tier")
            ).dropna()
        )
        remaining = remaining.filter(~is_eligible).unionByName(
            tier_result.dropna(subset="surplus").select("surplus.*")
        )
    return union_all(tier_pairs)


def tiered_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match all invoices one-to-one in five passes, from an exact match down to the same month and total."""
    return pair_in_tiers(load_invoices(spark, data_dir))


def cluster_invoices(invoices: DataFrame) -> DataFrame:
    """Return one row per connected component of three or more invoices. Isolated pairs are filtered out first."""
    edges = materialize(
        find_connecting_pairs(invoices).select(*PAIR_ID_COLUMNS).distinct()
    )
    cluster_edges = (
        with_degrees(edges)
        .filter(greatest("entry_id_pairs", "line_id_pairs") > 1)
        .select(edges.columns)
    )
    vertices = [
        struct(lit(feed).alias("feed"), col(id_col).alias("row_id"))
        for feed, id_col in zip(FEEDS, PAIR_ID_COLUMNS)
    ]
    clusters = (
        with_clusters(materialize(cluster_edges))
        .select("cluster", inline(array(*vertices)))
        .distinct()
        .join(count_pairs_per_invoice(invoices).hint("merge"), ["feed", "row_id"])
        .groupBy("cluster", "gstin", "total")
        .agg(
            F.min(when(in_ledger(), col("row_id"))).alias("cluster_id"),
            count_if(in_ledger()).alias("ledger_count"),
            count_if(is_portal_row()).alias("portal_count"),
            sum_or_zero("pair_count", in_ledger()).alias("pair_count"),
        )
    )
    # All invoices in a cluster have the same total.
    imbalance = col("total") * col("ledger_count") - col("total") * col("portal_count")
    return clusters.select(
        "cluster_id",
        "gstin",
        "ledger_count",
        "portal_count",
        "pair_count",
        imbalance.alias("imbalance"),
    )


def match_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group many-to-many matches into clusters that can each be resolved as a unit, and report their imbalance."""
    return cluster_invoices(load_invoices(spark, data_dir))


def evidence_grade() -> Column:
    """Return 0 for a pair with identical numbers, otherwise the 1-based rank of the strongest matching rule."""
    grade = when(col("ledger_number") == col("portal_number"), 0)
    for rank, rule in enumerate(RULES_BY_STRENGTH, 1):
        grade = grade.when(RULES[rule]("ledger_number", "portal_number"), rank)
    return grade.cast("bigint")


def _build_hub_edges(dense_sides: Sequence[DataFrame], *rules: str) -> list[DataFrame]:
    keyed_sides = (
        with_exact_keys(side, feed, BLOCKING_KEYS, rules)
        for side, feed in zip(dense_sides, FEEDS)
    )
    return [
        side.select(id_col, "hub") for side, id_col in zip(keyed_sides, PAIR_ID_COLUMNS)
    ]


def _greedy_match_by_rule(rule: str, unmatched_sides: Sequence[DataFrame]) -> DataFrame:
    """Greedily select from the pairs that satisfy ``rule``, in ``entry_id`` and ``line_id`` order."""
    if rule == "contains":
        candidates = (
            build_number_join(rules=[rule])
            .searched(*unmatched_sides)
            .select(*BLOCKING_KEYS, *PAIR_ID_COLUMNS)
        )
    elif rule == "digit_prefix":
        candidates = generate_greedy_candidates(
            *_build_hub_edges(unmatched_sides, rule)
        ).select("hub.*", *PAIR_ID_COLUMNS)
    else:
        return pair_by_rank(*_build_hub_edges(unmatched_sides, rule))
    return greedy_assignment(materialize(candidates), BLOCKING_KEYS, [])


def match_by_strongest_evidence(invoices: DataFrame) -> DataFrame:
    """Greedily assign each invoice to the available pair with the strongest evidence.

    Dense blocks are processed one grade at a time. After each grade, no two unmatched invoices satisfy its rule, so
    every remaining pair that satisfies the next rule has exactly that next grade.
    """
    sparse_sides, unmatched_sides = build_number_join().split(*split_sides(invoices))
    graded = (
        build_number_join()
        .direct(*sparse_sides, "inner")
        .select(*BLOCKING_KEYS, *PAIR_ID_COLUMNS, evidence_grade().alias("grade"))
    )
    accepted = [
        greedy_assignment(materialize(graded), BLOCKING_KEYS, ["grade"]).select(
            *PAIR_ID_COLUMNS, "grade"
        )
    ]
    for grade, rule in enumerate(["identical", *RULES_BY_STRENGTH]):
        if not unmatched_sides or any(side.isEmpty() for side in unmatched_sides):
            break
        pairs = materialize(
            _greedy_match_by_rule(rule, unmatched_sides).select(
                *PAIR_ID_COLUMNS, lit(grade).cast("bigint").alias("grade")
            )
        )
        unmatched_sides = [
            materialize(side.join(pairs, id_col, "left_anti"))
            for side, id_col in zip(unmatched_sides, PAIR_ID_COLUMNS)
        ]
        accepted.append(pairs)
    return union_all(accepted)


def one_to_one_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reduce the matches so that each invoice appears at most once, preferring the strongest evidence."""
    return match_by_strongest_evidence(load_invoices(spark, data_dir))


def find_maximum_matching(
    candidates: DataFrame, dense_sides: Sequence[DataFrame]
) -> DataFrame:
    """Return a maximum bipartite matching, with ``gstin``, over ``candidates`` and the pairs in ``dense_sides``.

    The initial matching considers only a few dense-block pairs per invoice. For suppliers with dense blocks, it is
    then augmented using all remaining pairs.
    """
    candidates = candidates.select("gstin", *PAIR_ID_COLUMNS)
    if not dense_sides:
        return maximum_assignment(candidates, ["gstin"])
    seed_pairs = pair_by_rank(
        *_build_hub_edges(dense_sides, "first_segment", "last_segment")
    ).select("hub.gstin", *PAIR_ID_COLUMNS)
    initial_matching = materialize(
        maximum_assignment(
            materialize(candidates.union(seed_pairs.distinct())), ["gstin"]
        )
    )
    dense_suppliers = dense_sides[0].select("gstin").distinct()
    supplier_matches, supplier_candidates = (
        join_lookup(pairs, dense_suppliers, ["gstin"], "left_semi")
        for pairs in (initial_matching, candidates)
    )
    substring_pairs = (
        build_number_join(rules=["contains"])
        .searched(*dense_sides)
        .select(candidates.columns)
    )
    augmented = augment_matching(
        supplier_matches,
        supplier_candidates.union(substring_pairs),
        _build_hub_edges(dense_sides, *KEYED_RULES),
    )
    supplier_lookup = union_all(
        df.select("entry_id", "gstin") for df in (supplier_candidates, dense_sides[0])
    ).distinct()
    return join_lookup(
        initial_matching, dense_suppliers, ["gstin"], "left_anti"
    ).unionByName(augmented.join(supplier_lookup, "entry_id"))


def maximum_matching(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_days: int = MAX_DATE_DIFF_DAYS,
    max_amount: float = MAX_AMOUNT_DIFF,
) -> DataFrame:
    """Store a maximum one-to-one matching within the tolerances, and report matched and unmatched counts per supplier."""
    invoices = load_invoices(spark, data_dir)
    candidates, dense_sides = find_near_candidates(invoices, max_days, max_amount)
    candidates = materialize(candidates)
    assigned = Warehouse(spark, out_dir).store(
        "assigned_pairs", find_maximum_matching(candidates, dense_sides)
    )

    def sum_counts(kind: str) -> Column:
        return sum_or_zero("count", col("kind") == kind)

    count_sources = [
        (invoices, col("feed"), lit(1)),
        (
            count_near_pairs(candidates, dense_sides),
            lit("compatible"),
            col("pair_count"),
        ),
        (assigned, lit("assigned"), lit(1)),
    ]
    return (
        union_all(
            df.select("gstin", kind.alias("kind"), count.alias("count"))
            for df, kind, count in count_sources
        )
        .groupBy("gstin")
        .agg(
            sum_counts("compatible").alias("compatible_pairs"),
            sum_counts("assigned").alias("assigned_pairs"),
            (sum_counts("ledger") - sum_counts("assigned")).alias("ledger_left"),
            (sum_counts("portal") - sum_counts("assigned")).alias("portal_left"),
        )
        .filter(col("compatible_pairs") > 0)
    )
