"""Tests for counting and matching pairs in oversized blocks without materializing every pair."""

import random
from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from counterfoil import settings
from counterfoil.functions.numbers import ALL_RULES
from counterfoil.operators.assignment import (
    augment_matching,
    generate_greedy_candidates,
)
from counterfoil.operators.frames import create_local_df
from counterfoil.operators.pair_counts import (
    PAIR_METRICS,
    count_report_rows,
    count_pairs_per_invoice,
)
from counterfoil.proposals.one_to_one import (
    RULES_BY_STRENGTH,
    match_by_strongest_evidence,
)
from counterfoil.session import configured
from tests.support import brute_force
from tests.support.spark import to_multiset, collect_tuples

INVOICE_SCHEMA = "feed string, row_id bigint, gstin string, invoice_date date, total double, number string"


@pytest.fixture
def jumble(spark):
    """Yield invoices in one small and two oversized blocks, plus each matching pair with the rules it satisfies."""
    rng = random.Random(5)
    rows = [
        (
            feed,
            row_id,
            "GA",
            date(2024, 5, 1),
            total,
            "".join(rng.choices("001122/AB_", k=rng.randint(2, 6))),
        )
        for feed in ("ledger", "portal")
        for row_id, total in enumerate([1.0] * 4 + [2.0] * 40 + [3.0] * 130)
    ]
    ledger = rows[: len(rows) // 2]
    portal = rows[len(rows) // 2 :]
    pairs = [
        (entry, line, brute_force.get_matching_rules(entry[-1], line[-1]))
        for entry in ledger
        for line in portal
        if entry[4] == line[4]
    ]
    with configured(spark, {settings.BLOCK_ROWS.key: 20}):
        yield create_local_df(spark, rows, INVOICE_SCHEMA), [
            pair for pair in pairs if pair[2]
        ]


def test_pair_counts_by_rule_match_brute_force(jumble):
    invoices_df, pairs = jumble
    expected = {}
    for *paired_invoices, rules in pairs:
        metrics = [
            "pair_count",
            *(
                f"{rule}_{suffix}"
                for rule in rules
                for suffix in ("accepted", "sole")[: 1 + (len(rules) == 1)]
            ),
        ]
        for invoice in paired_invoices:
            expected.setdefault(invoice[:2], Counter()).update(metrics)
    assert all(
        sum(expected.values(), Counter())[f"{rule}_sole"] for rule in ALL_RULES[1:]
    )
    counts_df = count_pairs_per_invoice(invoices_df).select(
        "feed", "row_id", *PAIR_METRICS
    )
    assert to_multiset(counts_df) == Counter(
        (*key, *(metrics[name] for name in PAIR_METRICS))
        for key, metrics in expected.items()
    )


def test_strongest_evidence_matching_equals_sequential_greedy(jumble):
    invoices_df, pairs = jumble
    graded_pairs = (
        (
            [
                entry[-1] == line[-1],
                *(rule in rules for rule in RULES_BY_STRENGTH),
            ].index(True),
            entry[1],
            line[1],
        )
        for entry, line, rules in pairs
    )
    expected = brute_force.match_greedily(graded_pairs)
    assert {grade for grade, *_ in expected} == set(range(6))
    assert to_multiset(
        match_by_strongest_evidence(invoices_df).select("grade", "entry_id", "line_id")
    ) == Counter(expected)


def test_pair_counting_scales_to_900_million_pairs(spark):
    size = 30_000
    invoices_df = spark.range(size).selectExpr(
        *(
            "explode(array('ledger', 'portal')) AS feed",
            "id AS row_id",
            "'GA' AS gstin",
        ),
        *(
            "DATE '2024-05-01' AS invoice_date",
            "1D AS total",
            "concat(id, '/23-24') AS number",
        ),
    )
    assert collect_tuples(
        count_report_rows(invoices_df).agg(F.sum("pair_count"), F.sum("ledger_only"))
    ) == [(size**2, 0)]


def test_small_hub_overlapping_large_hub_adds_few_candidates(spark):
    entries_df = spark.range(5_000).selectExpr(
        "id AS entry_id", "explode(array('large', 'small')) AS hub"
    )
    lines_df = spark.range(5_000).selectExpr(
        "id AS line_id", "if(id = 2500, 'small', 'large') AS hub"
    )
    candidates = collect_tuples(
        generate_greedy_candidates(entries_df, lines_df).select(
            lit(0), "entry_id", "line_id"
        )
    )
    assert len(candidates) < 15_000 and brute_force.match_greedily(candidates) == {
        (0, i, i) for i in range(5_000)
    }


def test_augmenting_through_hubs_finds_maximum_matching(spark):
    rng = random.Random(1)
    entries, lines = (
        [
            (row_id, hub)
            for row_id in range(40)
            for hub in rng.sample(range(14), rng.choice([1, 1, 2]))
        ]
        for _ in range(2)
    )
    explicit_pairs = [(rng.randrange(45), rng.randrange(45)) for _ in range(5)]
    edges = {
        *explicit_pairs,
        *(
            (entry, line)
            for entry, entry_hub in entries
            for line, line_hub in lines
            if entry_hub == line_hub
        ),
    }
    hub_dfs = create_local_df(
        spark, entries, "entry_id bigint, hub int"
    ), create_local_df(spark, lines, "line_id bigint, hub int")
    pairs_df = create_local_df(spark, explicit_pairs, "entry_id bigint, line_id bigint")
    matching = collect_tuples(augment_matching(pairs_df.limit(1), pairs_df, hub_dfs))
    assert set(matching) <= edges
    assert (
        len(dict(matching))
        == len({line for _, line in matching})
        == len(matching)
        == brute_force.max_matching_size(edges)
    )
