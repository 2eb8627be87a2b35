"""Tests that every job with a SQL definition returns the same rows as that SQL."""

from pathlib import Path

from counterfoil.definitions import list_definitions
from counterfoil.jobs import all_jobs, get_job_description
from tests.support.runs import parametrize_job_runs
from tests.support.spark import assert_same_rows, by_sql

JOBS_WITH_SQL_DEFINITIONS = sorted(set(all_jobs()) & set(list_definitions()))


@parametrize_job_runs(*JOBS_WITH_SQL_DEFINITIONS)
def test_job_matches_sql_definition(run):
    expected = by_sql(run.data_dir, run.job)
    assert expected.num_rows
    assert_same_rows(run.rows, expected)


@parametrize_job_runs(
    *(
        "all_invoices",
        "supplier_statements",
        "match_rule_evidence",
        "amount_outliers",
        "open_invoice_worklist",
    ),
    *("month_end_backlog", "stream_overdue_entries"),
    on=["hot"],
)
def test_skewed_group_plans_match_sql_definition(run):
    assert_same_rows(run.rows, by_sql(run.data_dir, run.job))


@parametrize_job_runs(
    *(
        "all_invoices_stats",
        "period_rollup",
        "supplier_running_gap",
        "double_counted_invoices",
        "match_rule_impact",
    ),
    *("tolerance_matches", "mistyped_number_matches", "stream_matches"),
    on=["crowded"],
)
def test_oversized_block_plans_match_sql_definition(run):
    assert_same_rows(run.rows, by_sql(run.data_dir, run.job))


def test_every_job_is_documented():
    docs = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text()
    assert [
        name
        for name, job in all_jobs().items()
        if f"### {name}\n\n{get_job_description(job)}\n" not in docs
    ] == []
