"""Tests for the five reports on a small dataset with hand-computed results. Suppliers are fictional."""

import random
from datetime import date

import pytest

from counterfoil.operators import detail
from counterfoil.operators.dedup import dedup_invoices, dedup_ledger, dedup_portal
from counterfoil.operators.frames import create_local_df
from counterfoil.operators.matching import with_matched_flag
from counterfoil.operators.staging import normalize_fields
from counterfoil.plans.run import reconcile
from tests.support.feeds import entry, make_df, line
from tests.support.spark import to_multiset, collect_tuples
from tests.support.worked_case import (
    EXPECTED_INVOICES,
    EXPECTED_FLAGS,
    LEDGER_ROWS,
    PORTAL_ROWS,
    make_feeds,
)


@pytest.fixture(scope="module")
def reports(spark):
    return reconcile(*make_feeds(spark))


def test_all_invoices_are_sorted_by_date_with_mismatch_flags(reports):
    flagged_df = detail.order_by_date(
        detail.flag_number_mismatch(reports["all_invoices"])
    )
    assert collect_tuples(flagged_df) == [
        (*row, flag) for row, flag in zip(EXPECTED_INVOICES, EXPECTED_FLAGS)
    ]


def test_matched_report_keeps_both_pairs_of_a_split_invoice(reports):
    assert collect_tuples(detail.order_by_date(reports["invoices_matched"])) == [
        EXPECTED_INVOICES[i] for i in (0, 6, 7, 8)
    ]


def test_unmatched_report_excludes_only_the_long_portal_number(reports):
    expected = [EXPECTED_INVOICES[i] for i in (1, 2, 3, 4, 5, 9, 11)]
    assert (
        collect_tuples(detail.order_by_date(reports["invoices_not_matched"]))
        == expected
    )


def test_all_invoices_summary_ranks_largest_supplier_first(reports):
    assert collect_tuples(reports["all_invoices_stats"]) == [
        ("Acme", "GA", 1870, 1871, -1, 0.1, 1),
        ("Birch", "GB", 826, 590, 236, 28.6, 2),
        ("Cedar", "GC", 472, 1472, -1000, 211.9, 3),
        ("Dune", "GD", 118, 0, 118, 100, 4),
        (None, "GE", 0, 50, -50, 100, 5),
    ]


def test_unmatched_summary_ranks_largest_gap_first(reports):
    assert collect_tuples(reports["not_matched_invoices_stats"]) == [
        ("Birch", "GB", 236, 0, 236, 100, 1),
        ("Dune", "GD", 118, 0, 118, 100, 2),
        (None, "GE", 0, 50, -50, 100, 3),
        ("Acme", "GA", 690, 691, -1, 0.1, 4),
    ]


def test_result_is_independent_of_input_order_duplicates_and_partitioning(
    spark, reports
):
    shuffled_rows = (
        random.Random(5).sample(rows * 3, len(rows) * 3)
        for rows in (LEDGER_ROWS, PORTAL_ROWS)
    )
    repartitioned_dfs = (df.repartition(5) for df in make_feeds(spark, *shuffled_rows))
    assert to_multiset(detail.all_invoices(*repartitioned_dfs)) == to_multiset(
        reports["all_invoices"]
    )


def test_per_supplier_deduplication_keeps_shared_invoice_number(spark):
    options = detail.MatchOptions(("gstin", "invoice_number"), ("gstin", "number"))
    invoice_date = date(2023, 4, 5)
    matched_df = detail.invoices_matched(*make_feeds(spark), options)
    assert (
        "Birch",
        "GB",
        invoice_date,
        invoice_date,
        "101",
        "101",
        200,
        236,
        236,
    ) in to_multiset(matched_df)


def test_malformed_entry_still_provides_supplier_name(spark):
    ledger_df = make_df(
        spark, "ledger_entries", [entry(1, "9", total="n/a", supplier="Zed")]
    )
    result_df = detail.all_invoices(
        ledger_df, make_df(spark, "portal_lines", [line(1, "9")])
    )
    assert collect_tuples(
        result_df.select("supplier", "gst_invoice_number", "tally_invoice_number")
    ) == [("Zed", "9", None)]


def test_matched_flag_distinguishes_invoices_without_ids(spark):
    flagged_df = with_matched_flag(dedup_invoices(*make_feeds(spark)))
    assert sorted(collect_tuples(flagged_df.filter("matched").select("number"))) == [
        (number,) for number in ("101", "101", "7", "7/A", "7/B", "AB/23/9", "XY/24/09")
    ]


def test_deduplication_accepts_raw_staging_rows(spark):
    ledger_df, portal_df = make_feeds(spark)
    assert sorted(collect_tuples(dedup_ledger(ledger_df))) == sorted(set(LEDGER_ROWS))
    assert set(collect_tuples(dedup_portal(portal_df))) == set(PORTAL_ROWS) - {
        ("GB", "101", "05-04-2023", "236")
    }


def test_normalized_fields_are_trimmed_non_null_strings(spark):
    df = create_local_df(
        spark, [("\t a b\xa0", 7), (None, None)], "text string, number int"
    )
    assert collect_tuples(normalize_fields(df, "None")) == [
        ("a b", "7"),
        ("None", "None"),
    ]
