"""Tests that check match proposals and clusters with no SQL definition against brute-force implementations."""

import math
import random
import re
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import combinations

import numpy as np
import pytest

from counterfoil.operators.frames import create_local_df
from counterfoil.proposals.subset_sums import propose_sums
from counterfoil.proposals.sum_bands import search_band
from tests.support import brute_force
from tests.support.runs import parametrize_job_runs
from tests.support.spark import (
    to_multiset,
    by_sql,
    measure_max_shuffle_rows,
    records,
    collect_tuples,
)

OPEN_INVOICE_SCHEMA = "feed string, row_id bigint, gstin string, invoice_date date, total double, number string"


@parametrize_job_runs("tiered_matching", on=["sample", "awkward", "hot"])
def test_tiered_matching_pairs_invoices_in_fifo_order(run):
    def get_tier_keys(invoice):
        normalized = (
            brute_force.normalize_text(invoice.number)
            if invoice.number != "None"
            else ""
        )
        day, total = invoice.invoice_date, invoice.total
        number_keys = (
            [(invoice.number, day, total), (normalized, day, total), (normalized,)]
            if normalized
            else [None] * 3
        )
        return [*number_keys, (day, total), (day.year, day.month, total)]

    unmatched = sorted(
        records(by_sql(run.data_dir, "invoices")),
        key=lambda invoice: (invoice.invoice_date, invoice.row_id),
    )
    expected = []
    for tier in range(5):
        queues, matched = defaultdict(lambda: defaultdict(list)), set()
        for invoice in unmatched:
            if key := get_tier_keys(invoice)[tier]:
                queues[invoice.gstin, key][invoice.feed].append(invoice.row_id)
        for queue in queues.values():
            for entry_id, line_id in zip(queue["ledger"], queue["portal"]):
                expected.append((entry_id, line_id, tier + 1))
                matched |= {("ledger", entry_id), ("portal", line_id)}
        unmatched = [
            invoice
            for invoice in unmatched
            if (invoice.feed, invoice.row_id) not in matched
        ]
    assert to_multiset(run.rows) == Counter(expected)


@parametrize_job_runs("match_clusters", on=["sample", "awkward", "crowded"])
def test_match_clusters_are_connected_components_of_size_three_or_more(run):
    edges_by_supplier_and_total = defaultdict(list)
    for pair in records(by_sql(run.data_dir, "matched_pairs")):
        edges_by_supplier_and_total[pair.gstin, pair.total].append(
            (("entry", pair.entry_id), ("line", pair.line_id))
        )
    expected = []
    for (gstin, total), edges in edges_by_supplier_and_total.items():
        for cluster in brute_force.find_connected_components(edges):
            entry_ids = [row_id for kind, row_id in cluster if kind == "entry"]
            line_count = len(cluster) - len(entry_ids)
            pair_count = sum(edge[0] in cluster for edge in edges)
            if len(cluster) >= 3:
                expected.append(
                    (
                        min(entry_ids),
                        gstin,
                        len(entry_ids),
                        line_count,
                        pair_count,
                        total * (len(entry_ids) - line_count),
                    )
                )
    assert expected and to_multiset(run.rows) == Counter(expected)


@parametrize_job_runs("one_to_one_matches", on=["sample", "awkward", "crowded"])
def test_one_to_one_matches_are_chosen_greedily_by_grade(run):
    def get_grade(pair):
        rules = (
            "unpadded",
            "contains",
            "last_segment",
            "digit_prefix",
            "first_segment",
        )
        return [
            pair.ledger_number == pair.portal_number,
            *(getattr(pair, f"by_{rule}") for rule in rules),
        ].index(True)

    pairs = records(by_sql(run.data_dir, "matched_pairs"))
    expected = brute_force.match_greedily(
        (get_grade(pair), pair.entry_id, pair.line_id) for pair in pairs
    )
    assert to_multiset(run.rows.select(["grade", "entry_id", "line_id"])) == Counter(
        expected
    )


@parametrize_job_runs("maximum_matching", on=["sample", "awkward", "crowded"])
def test_maximum_matching_is_optimal_and_stored(run):
    candidate_pairs = defaultdict(set)
    for pair in records(by_sql(run.data_dir, "near_pairs")):
        candidate_pairs[pair.gstin].add((pair.entry_id, pair.line_id))
    invoice_counts = to_multiset(
        by_sql(run.data_dir, "invoices").select(["gstin", "feed"])
    )
    matching_sizes = {
        gstin: brute_force.max_matching_size(pairs)
        for gstin, pairs in candidate_pairs.items()
    }
    expected = [
        (
            g,
            len(candidate_pairs[g]),
            n,
            invoice_counts[g, "ledger"] - n,
            invoice_counts[g, "portal"] - n,
        )
        for g, n in matching_sizes.items()
    ]
    assert to_multiset(run.rows) == Counter(expected)

    stored_pairs = records(run.warehouse.table("assigned_pairs").read())
    assert all(
        (pair.entry_id, pair.line_id) in candidate_pairs[pair.gstin]
        for pair in stored_pairs
    )
    assert (
        len({pair.entry_id for pair in stored_pairs})
        == len({pair.line_id for pair in stored_pairs})
        == sum(matching_sizes.values())
    )


@parametrize_job_runs("supplier_identity_clusters")
def test_gstins_are_clustered_by_shared_name_or_holder_id(run):
    gstins_by_key = defaultdict(set)
    for row in records(by_sql(run.data_dir, "typed_entries")):
        if row.gstin not in ("", "None"):
            name = row.supplier != "None" and brute_force.normalize_text(row.supplier)
            gstins_by_key["name", name or (row.gstin,)].add(row.gstin)
            gstins_by_key[
                "holder", row.gstin[2:12] if len(row.gstin) == 15 else (row.gstin,)
            ].add(row.gstin)
    clusters = brute_force.find_connected_components(gstins_by_key.values())
    assert to_multiset(run.rows) == Counter(
        (gstin, min(cluster), len(cluster)) for cluster in clusters for gstin in cluster
    )


def find_best_subset_sum(total, amounts, max_parts, tolerance):
    """Return the size and minimum absolute error of the smallest subset summing to within tolerance of total, or None."""
    amounts = sorted(amounts)
    last_index = {amount: idx for idx, amount in enumerate(amounts)}
    for size in range(1, max_parts + 1):
        for offset in sorted(range(-tolerance, tolerance + 1), key=abs):
            for prefix in combinations(range(len(amounts)), size - 1):
                if last_index.get(
                    total + offset - sum(amounts[idx] for idx in prefix), -1
                ) > max(prefix, default=-1):
                    return size, abs(offset)
    return None


def assert_sums_are_complete_and_best(result, invoices, max_parts=3, tolerance=1):
    def get_blocking_keys(invoice):
        return {
            ("day", invoice.invoice_date),
            *(
                ("number", digits)
                for digits in re.findall("[1-9][0-9]*", invoice.number)
            ),
        }

    def iter_candidates(target, pools):
        for evidence, amounts in pools:
            if best_subset := find_best_subset_sum(
                target.total, amounts, max_parts, tolerance
            ):
                expected_false_matches = (
                    math.comb(len(amounts), best_subset[0])
                    * (2 * tolerance + 1)
                    / abs(target.total)
                )
                yield expected_false_matches, best_subset[
                    0
                ], evidence != "number", best_subset[1], evidence

    proposed_parts = defaultdict(list)
    pools = defaultdict(dict)
    for part in records(result):
        proposed_parts[part.feed, part.row_id].append(part)
    invoices = [invoice for invoice in invoices if invoice.total]
    for invoice in invoices:
        for key in (*get_blocking_keys(invoice), None):
            pools[invoice.feed == "portal", invoice.gstin, key][
                invoice.row_id
            ] = invoice.total
    assert proposed_parts

    for target in invoices:
        candidate_pools = {
            key: pools[target.feed == "ledger", target.gstin, key]
            for key in (*get_blocking_keys(target), None)
        }
        evidence_pools = [
            (key[0], pool.values()) for key, pool in candidate_pools.items() if key
        ]
        candidates = list(iter_candidates(target, evidence_pools)) or list(
            iter_candidates(target, [("none", candidate_pools[None].values())])
        )
        parts = proposed_parts.pop((target.feed, target.row_id), [])
        assert bool(parts) == (bool(candidates) and min(candidates)[1] > 1), target
        if parts:
            expected_false_matches, size, _, abs_error, evidence = min(candidates)
            amounts = [
                candidate_pools[None][part_id]
                for part_id in {part.part_id for part in parts}
            ]
            assert (
                len(amounts) == len(parts) == size
                and abs(sum(amounts) - target.total) == abs_error
            )
            assert {
                (part.part_count, part.parts_total, part.evidence) for part in parts
            } == {(size, sum(amounts), evidence)}
            assert parts[0].chance == pytest.approx(
                1 - math.exp(-expected_false_matches)
            )
    assert not proposed_parts


@parametrize_job_runs("subset_sum_matches")
def test_subset_sum_matches_are_complete_and_optimal(run):
    assert_sums_are_complete_and_best(
        run.rows, records(by_sql(run.data_dir, "open_invoices"))
    )


def test_subset_sums_of_up_to_four_parts_are_correct_with_tiling(spark, tiny_limits):
    rng = random.Random(8)
    rows = [
        (
            feed,
            row_id,
            "GA",
            date(2024, 1, 30) + timedelta(rng.randrange(400)),
            float(rng.choice(totals)),
            str(row_id % 4),
        )
        for feed, totals in (
            ("ledger", range(-60, 420)),
            ("portal", [*range(-30, 120, 7), 100, 100, 0]),
        )
        for row_id in range(30)
    ]
    invoices_df = create_local_df(spark, rows, OPEN_INVOICE_SCHEMA)
    result = propose_sums(invoices_df, max_parts=4, tolerance=1).toArrow()
    assert set(collect_tuples(result.select(["part_count"]))) == {(2,), (3,), (4,)}
    assert_sums_are_complete_and_best(result, records(invoices_df), max_parts=4)


def test_late_credit_note_outranks_coincidental_sums_for_high_volume_supplier(spark):
    day, rng = date(2024, 1, 10), random.Random(1)
    rows = [
        ("ledger", 1, "GA", day, 8_000.0, "INV-417"),
        ("ledger", 2, "GA", day - timedelta(9), 9_001.0, "X"),
    ]
    rows += [
        ("portal", 1, "GA", day, 9_500.0, "0417"),
        ("portal", 2, "GA", day + timedelta(40), -1_500.0, "CN/417"),
    ]
    rows += [
        (
            "portal",
            i,
            "GA",
            day + timedelta(i),
            float(rng.randrange(100, 7_000)),
            str(i),
        )
        for i in range(3, 200)
    ]
    parts = records(
        propose_sums(create_local_df(spark, rows, OPEN_INVOICE_SCHEMA), 3, 1).filter(
            "feed = 'ledger'"
        )
    )
    assert {(part.part_id, part.day_gap) for part in parts if part.row_id == 1} == {
        (1, 0),
        (2, -40),
    }
    assert {(part.row_id, part.evidence, round(part.chance, 2)) for part in parts} == {
        (1, "number", 0),
        (2, "none", 1),
    }


def test_subset_sum_in_large_pool_outranks_unrelated_invoice_with_similar_total(spark):
    day, rows = date(2024, 1, 10), []
    pools = {"GA": ("day", 50), "GB": ("day", 51), "GC": ("number", 120)}
    for gstin, (evidence, size) in pools.items():
        pool_date, number = (
            (day, "P") if evidence == "day" else (day + timedelta(5), "P/417")
        )
        totals = [3_000.0, 5_000.0, *(20_000.0 + i for i in range(size - 2))]
        rows += [
            ("portal", 1_000 * size + i, gstin, pool_date, total, number)
            for i, total in enumerate(totals)
        ]
        rows += [("portal", size, gstin, day + timedelta(90), 8_001.0, "Q")]
        rows += [("ledger", size, gstin, day, 8_000.0, "INV-417")]
    parts_df = propose_sums(
        create_local_df(spark, rows, OPEN_INVOICE_SCHEMA), 3, 1
    ).select("gstin", "evidence", "part_total")
    expected = [
        (gstin, evidence, total)
        for gstin, (evidence, _) in pools.items()
        for total in (3_000.0, 5_000.0)
    ]
    assert to_multiset(parts_df) == Counter(expected)


def test_candidate_sums_are_not_shuffled_for_high_volume_supplier(spark):
    day = date(2024, 1, 10)
    rng = random.Random(2)
    results = []
    rows = [
        (
            feed,
            row_id,
            "GA",
            day + timedelta(day_offset),
            float(rng.randrange(1, 5_000_000)),
            "X",
        )
        for day_offset, feed in enumerate(["ledger", "portal"])
        for row_id in range(100)
    ]
    invoices_df = create_local_df(spark, rows, OPEN_INVOICE_SCHEMA)
    assert measure_max_shuffle_rows(
        spark, lambda: results.append(propose_sums(invoices_df, 3, 1).toArrow())
    ) <= 3 * len(rows)
    assert_sums_are_complete_and_best(results[0], records(invoices_df))


@pytest.mark.parametrize("size", [2, 3, 4])
def test_band_search_finds_closest_sums_regardless_of_partitioning(size):
    rng = random.Random(size)
    totals = np.arange(-130.0, 250)
    for _ in range(40):
        amounts = sorted(
            rng.choices(
                rng.sample(range(-30, rng.choice([0, 60])), 9), k=rng.randint(1, 12)
            )
        )
        tolerance, num_bands, limit = (
            rng.randrange(4),
            rng.randint(1, 5),
            rng.choice([1, 50, 10_000]),
        )
        subset_sums = set(map(sum, combinations(amounts, size)))
        min_errors = {
            target_idx: min(
                (abs(total - subset_sum) for subset_sum in subset_sums),
                default=math.inf,
            )
            for target_idx, total in enumerate(totals)
        }
        search_args = np.array(amounts, float), totals, size, tolerance
        matches = sorted(
            row
            for band in range(num_bands)
            for row in zip(*search_band(*search_args, band, num_bands, limit))
        )
        best_matches = sorted({row[0]: row for row in reversed(matches)}.values())
        assert best_matches == sorted(zip(*search_band(*search_args, 0, 1, 10_000)))
        assert [row[:2] for row in best_matches] == [
            (target_idx, error)
            for target_idx, error in min_errors.items()
            if error <= tolerance
        ]
        for target_idx, abs_error, *indices in best_matches:
            assert (
                len(set(indices)) == size
                and abs(totals[target_idx] - sum(amounts[i] for i in indices))
                == abs_error
            )
