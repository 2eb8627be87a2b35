"""Tests for jobs on small datasets with hand-computed results. Suppliers and tax IDs are fictional."""

from collections import Counter
from datetime import date, timedelta

from counterfoil.accounting.tax import claimable_tax_by_rate
from counterfoil.incremental.portal_versions import amendment_check
from counterfoil.proposals.worklist import open_invoice_worklist
from counterfoil.quality.tax_ids import mistyped_tax_ids
from tests.support.feeds import BASE_TIMESTAMP, entry, line, write_tables
from tests.support.spark import to_multiset, collect_tuples

LATER_TIMESTAMP = BASE_TIMESTAMP + timedelta(days=9)


def make_payment(payment_id, entry_id, amount, paid_at=BASE_TIMESTAMP):
    return {
        "payment_id": payment_id,
        "entry_id": entry_id,
        "amount": str(amount),
        "paid_at": paid_at,
    }


def write_shared_number_amendment_case(folder):
    """Write test feeds in which suppliers GA and GB both issue invoice 101.

    GB amends its invoice total from 100 to 900, and GC amends an invoice that was never booked.
    """

    def make_taxed_line(line_id, number, total, gstin, **extra_fields):
        return line(
            line_id,
            number,
            total,
            gstin,
            rate="18",
            taxable_value=str(total * 9 // 10),
            tax_amount=str(total // 10),
            **extra_fields,
        )

    lines = [
        make_taxed_line(1, "101", 200, "GA"),
        make_taxed_line(2, "101", 100, "GB"),
        make_taxed_line(3, "101", 900, "GB", received_at=LATER_TIMESTAMP),
    ]
    lines += [
        make_taxed_line(4, "5", 300, "GC"),
        make_taxed_line(5, "5", 400, "GC", received_at=LATER_TIMESTAMP),
    ]
    lines += [
        make_taxed_line(6, "6", 500, "GD"),
        make_taxed_line(7, "6", 700, "GD", received_at=LATER_TIMESTAMP),
    ]
    entries = [
        entry(1, "101", 200, "GA"),
        entry(2, "101", 900, "GB"),
        entry(3, "6", 500, "GD"),
    ]
    return write_tables(folder, {"ledger_entries": entries, "portal_lines": lines})


def test_claimable_tax_uses_latest_invoice_version_per_supplier(spark, tmp_path):
    claims_df = claimable_tax_by_rate(
        spark, write_shared_number_amendment_case(tmp_path)
    )
    assert collect_tuples(claims_df) == [
        (date(2024, 5, 1), "18", 4, 0, 180 + 810 + 360 + 630, 20 + 90, 40 + 70)
    ]


def test_amendment_check_includes_booked_and_unbooked_invoices(spark, tmp_path):
    amendments_df = amendment_check(spark, write_shared_number_amendment_case(tmp_path))
    assert sorted(
        collect_tuples(
            amendments_df.select(
                "gstin", "entry_id", "line_id", "total_change", "status"
            )
        )
    ) == [
        ("GB", 2, 3, 0, "current"),
        ("GC", None, 5, 0, "not_booked"),
        ("GD", 3, 6, 200, "outdated"),
    ]


def test_worklist_accepts_counterpart_dropped_by_deduplication(spark, tmp_path):
    entries = [
        entry(1, "101", 50, "GB"),
        entry(2, "202", 60, "GA"),
        entry(3, "202", 70, "GB"),
    ]
    lines = [
        line(1, "101", 40, "GA"),
        line(2, "101", 50, "GB"),
        line(3, "202", 70, "GB"),
        line(4, "X", 50, "GB"),
    ]
    worklist_df = open_invoice_worklist(
        spark,
        write_tables(tmp_path, {"ledger_entries": entries, "portal_lines": lines}),
    )
    assert sorted(
        collect_tuples(worklist_df.select("feed", "row_id", "action", "counterpart_id"))
    ) == [
        ("ledger", 1, "accept_dropped_counterpart", 2),
        ("ledger", 2, "chase_supplier", None),
        ("portal", 1, "find_bill", None),
        ("portal", 3, "accept_dropped_counterpart", 3),
        ("portal", 4, "compare_same_amount", 1),
    ]


def test_mistyped_tax_id_is_matched_to_similar_valid_id(spark, tmp_path):
    valid_id = "41ZVOQK4071M1ZJ"
    transposed_id = "41ZVOQK4017M1ZJ"
    dissimilar_id = "41ZVOQK9999M1ZJ"
    entries = [
        entry(i, str(i), gstin=gstin)
        for i, gstin in enumerate(
            [transposed_id, transposed_id, valid_id[1:], dissimilar_id]
        )
    ]
    folder = write_tables(
        tmp_path,
        {"ledger_entries": entries, "portal_lines": [line(1, "1", gstin=valid_id)]},
    )
    assert to_multiset(mistyped_tax_ids(spark, folder)) == Counter(
        [(transposed_id, 2, valid_id, 2, 1), (valid_id[1:], 1, valid_id, 1, 1)]
    )
