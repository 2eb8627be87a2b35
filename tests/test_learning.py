"""Tests that evaluate the models on held-out data. The handwritten suppliers and review labels are synthetic."""

import math
import re
from collections import Counter, defaultdict
from datetime import UTC, datetime, timedelta

import numpy as np
import pytest

from counterfoil.learning import rewrites
from counterfoil.learning.filing_risk import learned_filing_risk
from counterfoil.learning.pair_matcher import learned_pair_matcher
from counterfoil.learning.segments import assign_segments
from counterfoil.operators.frames import create_local_df
from tests.support import brute_force
from tests.support.feeds import (
    BASE_TIMESTAMP,
    entry,
    line,
    read_table_rows,
    write_tables,
)
from tests.support.runs import parametrize_job_runs
from tests.support.spark import by_sql, records, collect_tuples

NEW_YEAR = datetime(2025, 1, 1, tzinfo=UTC)


def make_review(review_id, entry_id, line_id, same_invoice, reviewed_at=BASE_TIMESTAMP):
    ids = {"review_id": review_id, "entry_id": entry_id, "line_id": line_id}
    return {**ids, "same_invoice": same_invoice, "reviewed_at": reviewed_at}


@parametrize_job_runs("learned_pair_matcher", on=["sample"])
def test_pair_matcher_meets_auc_threshold_on_holdout_reviews(run):
    clean_row_keys = set(
        collect_tuples(by_sql(run.data_dir, "clean_rows").select(["feed", "row_id"]))
    )
    labels = {
        row["review_id"]: row["same_invoice"]
        for row in read_table_rows(run.data_dir, "pair_reviews")
        if row["reviewed_at"] >= datetime(2024, 10, 1, tzinfo=UTC)
        and {("ledger", row["entry_id"]), ("portal", row["line_id"])} <= clean_row_keys
    }
    predictions = records(run.rows)
    assert sorted(row.review_id for row in predictions) == sorted(labels)
    assert all(0 <= row.score <= 1 for row in predictions)
    auc = brute_force.area_under_roc(
        [(row.score, labels[row.review_id]) for row in predictions]
    )
    [metrics] = records(run.warehouse.table("pair_matcher_quality").read())
    assert auc >= 0.9 and metrics.area_under_roc == pytest.approx(auc)


@parametrize_job_runs("learned_pair_matcher", on=["awkward"])
def test_duplicate_pairs_get_same_score_despite_conflicting_labels(run):
    scores_by_pair = defaultdict(list)
    for row in records(run.rows):
        scores_by_pair[row.entry_id, row.line_id].append(row.score)
    assert any(len(scores) > 1 for scores in scores_by_pair.values())
    assert all(
        len(set(scores)) == 1 and 0 <= scores[0] <= 1
        for scores in scores_by_pair.values()
    )


@parametrize_job_runs("learned_filing_risk", on=["awkward"])
def test_filing_risk_scores_all_recent_entries_including_edge_cases(run):
    entries = records(by_sql(run.data_dir, "clean_ledger_entries"))
    recent_entries = [
        (row.entry_id, row.gstin) for row in entries if row.received_at >= NEW_YEAR
    ]
    assert sorted(
        row[:2] for row in collect_tuples(run.rows) if 0 <= row[2] <= 1
    ) == sorted(recent_entries)


def test_scores_default_to_one_half_without_usable_training_data(spark, tmp_path):
    tables = {
        "ledger_entries": [
            entry(1, "7", received_at=NEW_YEAR),
            entry(2, "8", received_at=NEW_YEAR - timedelta(60)),
        ],
        "portal_lines": [line(1, "7")],
        "pair_reviews": [
            make_review(1, 1, 1, True),
            make_review(2, 1, 99, False),
            make_review(3, 1, 1, None, NEW_YEAR),
        ],
    }
    data_dir = write_tables(tmp_path, tables)
    assert collect_tuples(learned_pair_matcher(spark, data_dir)) == [(3, 1, 1, 0.5)]
    assert collect_tuples(learned_filing_risk(spark, data_dir)) == [(1, "GA", 0.5)]


@parametrize_job_runs("learned_filing_risk", on=["sample"])
def test_filing_risk_meets_auc_threshold_without_data_leakage(spark, run, tmp_path):
    rows = records(by_sql(run.data_dir, "clean_rows"))
    max_received_at = max(row.received_at for row in rows)
    overdue_ids = {
        row.entry_id for row in records(by_sql(run.data_dir, "stream_overdue_entries"))
    }
    recent_entries = [
        row for row in rows if row.feed == "ledger" and row.received_at >= NEW_YEAR
    ]
    risks = {row.entry_id: row.risk for row in records(run.rows)}
    assert sorted(risks) == sorted(row.row_id for row in recent_entries)
    labeled_scores = [
        (risks[row.row_id], row.row_id in overdue_ids)
        for row in recent_entries
        if row.received_at + timedelta(60) < max_received_at
    ]
    [metrics] = records(run.warehouse.table("filing_risk_quality").read())
    assert metrics.area_under_roc == pytest.approx(
        brute_force.area_under_roc(labeled_scores)
    )
    assert metrics.area_under_roc >= 0.6

    sampled_ids = set(sorted(risks)[::7])
    truncated_feeds = {
        name: [
            row
            for row in read_table_rows(run.data_dir, name)
            if row["received_at"] < NEW_YEAR or row.get("entry_id") in sampled_ids
        ]
        for name in ("ledger_entries", "portal_lines")
    }
    recomputed_risks = {
        row.entry_id: row.risk
        for row in records(
            learned_filing_risk(spark, write_tables(tmp_path, truncated_feeds))
        )
    }
    assert recomputed_risks == pytest.approx(
        {entry_id: risks[entry_id] for entry_id in sampled_ids}
    )


@parametrize_job_runs("learned_match_weights")
def test_match_weights_equal_brute_force_em_fit(run):
    blocks = defaultdict(lambda: defaultdict(list))
    for row in records(by_sql(run.data_dir, "invoices")):
        blocks[row.gstin, row.invoice_date.replace(day=1)][row.feed].append(
            (row.number, row.invoice_date, row.total)
        )
    patterns = [
        tuple(a == b for a, b in zip(ledger_fields, portal_fields))
        for block in blocks.values()
        for ledger_fields in block["ledger"]
        for portal_fields in block["portal"]
    ]
    agreements = np.array(patterns)
    prior = 0.1
    m_probs = np.full(3, 0.9)
    u_probs = np.full(3, 0.1)
    for _ in range(21):
        fitted_params = [prior, *m_probs, *u_probs]
        joint_match_prob = prior * np.where(agreements, m_probs, 1 - m_probs).prod(
            axis=1
        )
        posterior = joint_match_prob / (
            joint_match_prob
            + (1 - prior) * np.where(agreements, u_probs, 1 - u_probs).prod(axis=1)
        )
        estimates = (
            posterior.mean(),
            posterior @ agreements / posterior.sum(),
            (1 - posterior) @ agreements / (1 - posterior).sum(),
        )
        prior, m_probs, u_probs = (
            np.clip(estimate, 1e-6, 1 - 1e-6) for estimate in estimates
        )

    assert {row[:3]: row[3] for row in collect_tuples(run.rows)} == Counter(patterns)
    assert {row[:3]: row[4] for row in collect_tuples(run.rows)} == pytest.approx(
        dict(zip(patterns, posterior))
    )
    stored_params = [
        value
        for _, value in collect_tuples(run.warehouse.table("match_weights").read())
    ]
    assert sorted(stored_params) == pytest.approx(sorted(fitted_params))


@parametrize_job_runs("supplier_segments")
def test_segments_have_low_variance_and_centroids_are_stored(run):
    expected = {
        row.gstin: (row.match_rate, min(max(row.median_delay, 0), 90) / 90)
        for row in records(by_sql(run.data_dir, "supplier_scorecard"))
        if row.ledger_invoices >= 5 and row.portal_invoices
    }
    assert {row[0]: row[1:3] for row in collect_tuples(run.rows)} == expected
    points = np.array([row[1:3] for row in collect_tuples(run.rows)])
    labels = run.rows["segment_no"].to_numpy()
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(4)])
    assert ((points - centroids[labels]) ** 2).sum() <= (
        (points - points.mean(axis=0)) ** 2
    ).sum() / 2
    assert (
        ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == labels
    ).mean() >= 0.95
    for label, *centroid, size in collect_tuples(
        run.warehouse.table("segments").read()
    ):
        assert (
            math.dist(centroid, centroids[label]) < 1e-9
            and size == (labels == label).sum()
        )


@pytest.mark.parametrize("distinct_points", [2, 5])
def test_duplicate_points_share_a_segment_and_no_segment_is_empty(
    spark, distinct_points
):
    rows = [(1.0, 0.0)] * 500 + [(1 - n / 1000, 0.0) for n in range(distinct_points)]
    assignments = set(
        collect_tuples(
            assign_segments(
                create_local_df(spark, rows, "match_rate double, lateness double"), 4
            )
        )
    )
    assert len(assignments) == distinct_points
    assert {row[2] for row in assignments} == set(range(min(distinct_points, 4)))


def test_inferred_rewrite_generalizes_to_unseen_number(spark):
    cases = [
        ("ABCD-0417", "abcd 417", "XY-0009", "{1:lower} {2:unpadded}", "xy 9"),
        ("AB/23-24/0417", "AB23240417", "AB/24-25/1000", "{1}{2}{3}{4}", "AB24251000"),
        (
            "AB/23-24/77",
            "AB/2023-24/77",
            "AB/24-25/8",
            "{1}/20{2}-{3}/{4}",
            "AB/2024-25/8",
        ),
        ("QK202300056207", "INV-56207", "QK202400000031", "INV-{2:after4}", "INV-31"),
        ("20240511417", "417", "2025013198", "{1:after8}", "98"),
        ("S202405110417", "S/0417", "S202501310098", "{1}/{2:padded_after8}", "S/0098"),
    ]
    df = create_local_df(spark, cases, "theirs string, ours string, later string")
    inferred_df = df.withColumn("rewrite", rewrites.infer_rewrite("theirs", "ours"))
    assert collect_tuples(
        inferred_df.select("rewrite", rewrites.apply_rewrite("rewrite", "later"))
    ) == [case[3:] for case in cases]


def test_rare_rewrite_rule_is_learned_from_imbalanced_examples(spark):
    examples_df = spark.range(1, 10_091).selectExpr(
        "'GA' AS gstin",
        "CASE WHEN id <= 50 THEN concat('No.', id) WHEN id <= 90 THEN 'AB-000' "
        "ELSE concat('ab', id) END AS ledger_number",
        "concat('AB-', id) AS portal_number",
        "true AS same_invoice",
    )
    assert dict(
        collect_tuples(
            rewrites.learn_rewrite_rules(examples_df).select("rewrite", "sightings")
        )
    ) == {"No.{2}": 50, "{1:lower}{2}": 10_000}


def test_rewrite_rules_disambiguate_invoices_outside_training_set(spark, tmp_path):
    entries, lines = [], []

    def add_pair(serial, gstin, ledger_format, total, ledger_total=None):
        entries.append(
            entry(serial, ledger_format.format(serial), ledger_total or total, gstin)
        )
        lines.append(line(serial, f"{gstin}-00{serial}", total, gstin))

    # Two training examples per supplier: pairs with a unique total (GA), or reviewed pairs whose totals differ (GB).
    for serial in (101, 102):
        add_pair(serial, "GA", "ga {}", total=serial)
        add_pair(serial + 100, "GB", "No.{}", total=serial, ledger_total=7)
    # These all share a date and total, so only the invoice number distinguishes them. GC has no training examples.
    for serial in range(301, 306):
        add_pair(serial, "GA", "ga {}", total=500)
        add_pair(serial + 100, "GB", "No.{}", total=500)
        add_pair(serial + 200, "GC", "No.{}", total=500)
    reviews = [
        make_review(1, 201, 201, True),
        make_review(2, 202, 202, True),
        make_review(3, 305, 305, False),
    ]
    data_dir = write_tables(
        tmp_path,
        {"ledger_entries": entries, "portal_lines": lines, "pair_reviews": reviews},
    )

    pairs = collect_tuples(
        rewrites.learned_number_rewrites(spark, data_dir).select("entry_id", "line_id")
    )
    assert sorted(pairs) == [
        (serial, serial)
        for serial in (101, 102, 201, 202, *range(301, 305), *range(401, 406))
    ]


def test_unsupervised_rewrite_rules_agree_with_review_labels(
    spark, large_sample_dir, tmp_path
):
    feeds = {
        name: read_table_rows(large_sample_dir, name)
        for name in ("ledger_entries", "portal_lines")
    }
    pairs = records(
        rewrites.learned_number_rewrites(spark, write_tables(tmp_path, feeds))
    )
    assert (
        len(pairs)
        == len({pair.entry_id for pair in pairs})
        == len({pair.line_id for pair in pairs})
        >= 50
    )
    assert not any(
        brute_force.get_matching_rules(pair.ledger_number, pair.portal_number)
        for pair in pairs
    )

    portal_numbers = {
        row.line_id: row.number
        for row in records(by_sql(large_sample_dir, "clean_portal_lines"))
    }
    proposed_numbers = {pair.entry_id: pair.portal_number for pair in pairs}
    agreements = [
        (proposed_numbers[row["entry_id"]] == portal_numbers[row["line_id"]])
        == row["same_invoice"]
        for row in read_table_rows(large_sample_dir, "pair_reviews")
        if row["entry_id"] in proposed_numbers
        and row["line_id"] in portal_numbers
        and row["same_invoice"] is not None
    ]
    assert len(agreements) >= 10 and sum(agreements) >= 0.9 * len(agreements)

    # Measure recall on confirmed pairs that are still open, match no fixed rule, and differ by formatting rather than a typo.
    unmatched = {
        (row.feed, row.row_id): row
        for row in records(by_sql(large_sample_dir, "open_invoices"))
    }
    portal_by_number = {
        row.number: row for row in unmatched.values() if row.feed == "portal"
    }
    recall_hits = []
    for row in read_table_rows(large_sample_dir, "pair_reviews"):
        ledger_row = unmatched.get(("ledger", row["entry_id"]))
        portal_row = portal_by_number.get(portal_numbers.get(row["line_id"]))
        if (
            row["same_invoice"]
            and ledger_row
            and portal_row
            and ledger_row.gstin == portal_row.gstin
        ):
            serial = re.sub("[^0-9]", "", ledger_row.number).lstrip("0")
            is_reformatted = serial and re.sub(
                "[^0-9]", "", portal_row.number
            ).endswith(serial)
            if is_reformatted and not brute_force.get_matching_rules(
                ledger_row.number, portal_row.number
            ):
                recall_hits.append(
                    proposed_numbers.get(ledger_row.row_id) == portal_row.number
                )
    assert len(recall_hits) >= 10 and sum(recall_hits) >= 0.5 * len(recall_hits)
