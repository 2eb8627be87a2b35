"""Tests for data quality checks that have no SQL definition, and for how failed checks abort a run."""

import re
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import combinations

import pytest

from counterfoil.operators.frames import create_local_df
from counterfoil.operators.validation import UnreadableRowsError
from counterfoil.quality.controls import (
    ControlTotalsMismatchError,
    compute_control_totals,
)
from counterfoil.quality.inputs import quarantine_bad_rows
from tests.support.exports import read_archived_portal_rows, read_archived_sheets
from tests.support.feeds import entry, line, write_tables
from tests.support.runs import parametrize_job_runs
from tests.support.spark import to_multiset, records


def test_strict_validation_quarantines_full_row_before_raising(
    spark, tmp_path, warehouse
):
    feeds = {
        "ledger_entries": [entry(1, "7"), entry(2, " 8 ", day=None)],
        "portal_lines": [line(1, "7")],
    }
    with pytest.raises(UnreadableRowsError, match="ledger field date is missing"):
        quarantine_bad_rows(
            spark, write_tables(tmp_path / "in", feeds), warehouse.location, strict=True
        )
    [quarantined_row] = records(warehouse.table("quarantined_rows").read())
    assert vars(quarantined_row).items() >= feeds["ledger_entries"][1].items()


def test_control_totals_raise_on_row_count_mismatch(spark):
    outcomes_df = create_local_df(
        spark, [("ledger", "matched", 5.0)], "feed string, outcome string, total double"
    )
    with pytest.raises(ControlTotalsMismatchError):
        compute_control_totals(outcomes_df, {"ledger": 2, "portal": 0})


@parametrize_job_runs("overlapping_exports", on=["sample", "hot"])
def test_export_overlaps_match_set_intersections(run):
    records_by_file = defaultdict(set)
    for name, _, *record in read_archived_portal_rows(run.data_dir):
        if record[1]:
            records_by_file[name].add(tuple(record))
    expected = [
        (
            name_a,
            name_b,
            len(a),
            len(b),
            len(a & b),
            "same" if a == b else "contained" if a < b or b < a else "partial",
        )
        for (name_a, a), (name_b, b) in combinations(sorted(records_by_file.items()), 2)
        if a & b
    ]
    assert expected and to_multiset(run.rows) == Counter(expected)


@parametrize_job_runs("workbook_footer_check")
def test_footer_totals_are_validated_against_exact_sums(run):
    def parse_amount(text):
        is_number = re.fullmatch(
            r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text
        )
        return Decimal(text) if is_number and abs(float(text)) < 1e12 else None

    expected = []
    for name, rows in read_archived_sheets(run.data_dir).items():
        if rows:
            row_sum = sum(parse_amount(row[6]) or 0 for row in rows[:-1])
            footer_total = parse_amount(rows[-1][6])
            status = (
                "no_total"
                if footer_total is None
                else "balanced" if abs(row_sum - footer_total) <= 1 else "differs"
            )
            status = (
                "invoice_dropped"
                if re.match(r"\d{4}[-/.]\d\d?[-/.]\d", rows[-1][0])
                else status
            )
            expected.append(
                (
                    name,
                    len(rows) - 1,
                    float(row_sum),
                    None if footer_total is None else float(footer_total),
                    status,
                )
            )
    assert to_multiset(run.rows) == Counter(expected)
