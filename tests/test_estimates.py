"""Tests that approximate results stay within their documented error bounds."""

from collections import defaultdict

from counterfoil.estimates.monthly import QUANTILES
from tests.support.runs import parametrize_job_runs
from tests.support.spark import by_sql, records, collect_tuples


@parametrize_job_runs("approx_distinct_invoices")
def test_distinct_counts_are_within_five_percent(run):
    rows_by_period = defaultdict(list)
    for row in records(by_sql(run.data_dir, "clean_rows")):
        for period in (f"{row.invoice_date:%Y-%m}", "all"):
            rows_by_period[row.feed, period].append((row.gstin, row.number))
    assert run.rows.num_rows == len(rows_by_period)
    for feed, period, row_count, *estimates in collect_tuples(run.rows):
        rows = rows_by_period[feed, period]
        assert row_count == len(rows)
        for estimate, exact in zip(estimates, (len(set(rows)), len(dict(rows)))):
            assert abs(estimate - exact) <= max(0.05 * exact, 2)
    assert all(
        len(sketch_row.invoices) <= 17_000
        for sketch_row in records(run.warehouse.table("monthly_sketches").read())
    )


@parametrize_job_runs("approx_delay_quantiles")
def test_quantile_rank_error_is_within_half_a_percent(run):
    delays_by_month = defaultdict(list)
    for row in records(by_sql(run.data_dir, "clean_rows")):
        delays_by_month[row.feed, row.invoice_date.replace(day=1)].append(
            (row.received_day - row.invoice_date).days
        )
    assert run.rows.num_rows == len(delays_by_month)
    for feed, month, count, *estimates in collect_tuples(run.rows):
        delays = delays_by_month[feed, month]
        assert count == len(delays) and estimates == sorted(estimates)
        for estimate, quantile in zip(estimates, QUANTILES.values()):
            assert estimate in delays
            assert (
                sum(delay <= estimate for delay in delays) >= (quantile - 0.005) * count
            )
            assert (
                sum(delay < estimate for delay in delays) <= (quantile + 0.005) * count
            )


@parametrize_job_runs("approx_absent_screen")
def test_absent_screen_reports_only_absent_entries_with_high_recall(run):
    block_columns = ["gstin", "invoice_date", "total"]
    portal_keys = set(
        collect_tuples(by_sql(run.data_dir, "clean_portal_lines").select(block_columns))
    )
    entries = collect_tuples(
        by_sql(run.data_dir, "clean_ledger_entries").select(
            ["entry_id", *block_columns]
        )
    )
    absent_keys = {row[1:] for row in entries} - portal_keys
    reported_keys = set(collect_tuples(run.rows.select(block_columns)))
    assert reported_keys <= absent_keys and len(absent_keys - reported_keys) <= max(
        0.02 * len(absent_keys), 3
    )
    assert sorted(collect_tuples(run.rows)) == sorted(
        row for row in entries if row[1:] in reported_keys
    )
    assert run.warehouse.table("portal_filter").read().count() < len(portal_keys) / 4
