"""Run the full pipeline: read two feeds, write seven tables and publish five reports.

The feeds are matched once. The other four derived tables are built from the stored result.
"""

import logging
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, lit

from counterfoil.functions.amounts import sum_or_zero
from counterfoil.operators import detail, summaries
from counterfoil.operators.detail import DEFAULT_OPTIONS, MatchOptions
from counterfoil.operators.frames import union_all
from counterfoil.operators.sequences import with_rank
from counterfoil.operators.staging import stage_ledger, stage_portal
from counterfoil.operators.validation import raise_if_unreadable, unreadable_rows
from counterfoil.plans import loading
from counterfoil.plans.loading import LEDGER_STAGING, PORTAL_STAGING, QUARANTINED_ROWS
from counterfoil.schemas import LEDGER, LEDGER_FIELDS, PORTAL, PORTAL_FIELDS
from counterfoil.session import run_concurrently
from counterfoil.sinks.reports import (
    ALL_INVOICES,
    REPORTS,
    SHEET_ROWS,
    Report,
    read_report,
    summarise_sheets,
    write_reports,
)
from counterfoil.sources.archive import restore_feed
from counterfoil.sources.tables import read_feeds
from counterfoil.storage import catalog
from counterfoil.storage.scratch import application_folder, materialize, scratch_scope
from counterfoil.storage.tables import Warehouse

log = logging.getLogger(__name__)

STAGING_TABLES = (PORTAL_STAGING, LEDGER_STAGING)
TABLES = (*STAGING_TABLES, *(report.table for report in REPORTS))


class StepFailedError(RuntimeError):
    """Raised when a pipeline step fails. Earlier commits are preserved, and the run can be resumed."""


def reconcile(
    ledger_df: DataFrame, portal_df: DataFrame, options: MatchOptions = DEFAULT_OPTIONS
) -> dict[str, DataFrame]:
    """Return the five derived tables for two raw feeds, keyed by name, without writing to a warehouse."""
    all_invoices_df = materialize(detail.all_invoices(ledger_df, portal_df, options))
    unmatched_df = detail.drop_long_numbers(detail.filter_unmatched(all_invoices_df))
    all_stats_df, unmatched_stats_df = run_concurrently(
        ledger_df.sparkSession,
        [
            partial(summaries.all_invoices_stats, all_invoices_df),
            partial(summaries.not_matched_invoices_stats, unmatched_df),
        ],
    )
    return {
        "all_invoices": all_invoices_df,
        "invoices_matched": detail.filter_matched(all_invoices_df),
        "invoices_not_matched": unmatched_df,
        "all_invoices_stats": all_stats_df,
        "not_matched_invoices_stats": unmatched_stats_df,
    }


@dataclass(frozen=True)
class ReconciliationRun:
    """A resumable reconciliation run in which each step commits a warehouse table labelled with ``run_id``.

    A new id overwrites every table. To resume an interrupted run, restart it with the same id,
    options and input: tables it has already committed are skipped, and the rest are built.
    With ``strict``, an unparseable date or amount fails the run after the row has been quarantined.
    """

    warehouse: Warehouse
    options: MatchOptions = DEFAULT_OPTIONS
    run_id: str = field(default_factory=lambda: uuid.uuid4().hex[:12])
    strict: bool = False

    def stage_rows(self, ledger_df: DataFrame, portal_df: DataFrame) -> None:
        """Populate the two staging tables from raw rows, including invalid rows and duplicates."""
        self._store(
            {
                PORTAL_STAGING: lambda: stage_portal(portal_df).select(*PORTAL_FIELDS),
                LEDGER_STAGING: lambda: stage_ledger(ledger_df).select(*LEDGER_FIELDS),
            }
        )

    def stage_folders(self, portal_dir: str, ledger_dir: str) -> None:
        """Populate the two staging tables from the export folders."""
        self._commit(
            {
                PORTAL_STAGING: partial(
                    loading.load_portal_folder, portal_dir, self.warehouse, self.run_id
                ),
                LEDGER_STAGING: partial(
                    loading.load_ledger_folder, ledger_dir, self.warehouse, self.run_id
                ),
            }
        )

    def match(self) -> None:
        """Quarantine invalid staged rows and build the three detail tables from the valid ones."""
        ledger_df = self._committed(LEDGER_STAGING)
        portal_df = self._committed(PORTAL_STAGING)
        self._store(
            {
                QUARANTINED_ROWS: lambda: union_all(
                    [
                        unreadable_rows(ledger_df, LEDGER),
                        unreadable_rows(portal_df, PORTAL),
                    ]
                )
            }
        )
        if self.strict:
            with self._step("validation"):
                raise_if_unreadable(self._committed(QUARANTINED_ROWS))
        self._store(
            {
                "all_invoices": lambda: detail.order_by_date(
                    detail.all_invoices(ledger_df, portal_df, self.options)
                )
            }
        )
        all_invoices_df = self._committed("all_invoices")
        self._store(
            {
                "invoices_matched": lambda: detail.order_by_date(
                    detail.filter_matched(all_invoices_df)
                ),
                "invoices_not_matched": lambda: detail.order_by_date(
                    detail.drop_long_numbers(detail.filter_unmatched(all_invoices_df))
                ),
            }
        )

    def summarise(self) -> None:
        """Build the two supplier summaries from the detail tables."""
        all_invoices_df = self._committed("all_invoices")
        unmatched_df = self._committed("invoices_not_matched")
        self._store(
            {
                "all_invoices_stats": partial(
                    summaries.all_invoices_stats, all_invoices_df
                ),
                "not_matched_invoices_stats": partial(
                    summaries.not_matched_invoices_stats, unmatched_df
                ),
            }
        )

    def tables(self) -> dict[str, DataFrame]:
        """Register all seven tables in the Spark catalog and return them by name. Raises if any is uncommitted."""
        tables = {name: self._committed(name) for name in TABLES}
        register_tasks = [
            partial(catalog.register, self.warehouse.table(name), name)
            for name in TABLES
        ]
        run_concurrently(self.warehouse.spark, register_tasks)
        return tables

    def publish(self, fmt: str = "csv") -> str:
        """Publish the five reports under the warehouse location, and return their folder."""
        with self._step("reports"):
            return write_reports(self.tables(), self.warehouse.location, fmt=fmt)

    def _is_done(self, name: str) -> bool:
        return self.run_id in self.warehouse.table(name).labels()

    def _committed(self, name: str) -> DataFrame:
        if not self._is_done(name):
            raise StepFailedError(f"run {self.run_id} has not committed {name}")
        return self.warehouse.table(name).read()

    def _store(self, builders: Mapping[str, Callable[[], DataFrame]]) -> None:
        def store_table(name: str) -> None:
            self.warehouse.store(name, builders[name](), self.run_id)

        self._commit({name: partial(store_table, name) for name in builders})

    def _commit(self, writers: Mapping[str, Callable[[], object]]) -> None:
        def commit_table(name: str) -> None:
            if self._is_done(name):
                log.info("run %s: keeping %s", self.run_id, name)
                return
            with self._step(name):
                writers[name]()

        run_concurrently(
            self.warehouse.spark, [partial(commit_table, name) for name in writers]
        )

    @contextmanager
    def _step(self, name: str) -> Iterator[None]:
        try:
            with scratch_scope():
                yield
        except Exception as error:
            log.error("run %s: %s failed", self.run_id, name)
            raise StepFailedError(
                f"run {self.run_id} failed at {name}: {error}"
            ) from error
        log.info("run %s: finished %s", self.run_id, name)


def refresh_tables(
    ledger_df: DataFrame, portal_df: DataFrame, run: ReconciliationRun
) -> dict[str, DataFrame]:
    """Rebuild the seven tables from two raw feeds and register them in the Spark catalog."""
    run.stage_rows(ledger_df, portal_df)
    run.match()
    run.summarise()
    return run.tables()


def summarise_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's row count, distinct tax id count and totals (null for the untyped staging tables)."""
    amount_columns = {report.table: report.amounts for report in REPORTS}

    def compute_stats(name: str) -> DataFrame:
        totals = (
            map(sum_or_zero, amount_columns[name])
            if name in amount_columns
            else [lit(None).cast("double")] * 2
        )
        return tables[name].agg(lit(name), count("*"), count_distinct("gstin"), *totals)

    columns = ("table_name", "row_count", "gstin_count", "ledger_total", "portal_total")
    return union_all(compute_stats(name).toDF(*columns) for name in tables)


def table_catalog(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the seven tables and describe their schemas from a new session that looks them up by name."""
    # Default to a fixed location per database, so reruns overwrite the tables and leave no stale copies.
    warehouse = Warehouse(
        spark,
        out_dir or f"{application_folder(spark)}/{spark.catalog.currentDatabase()}.db",
    )
    refresh_tables(*read_feeds(spark, data_dir), ReconciliationRun(warehouse))
    columns = {PORTAL_STAGING: PORTAL_FIELDS, LEDGER_STAGING: LEDGER_FIELDS} | {
        r.table: r.columns for r in REPORTS
    }
    new_session = spark.newSession()
    new_session.catalog.setCurrentDatabase(spark.catalog.currentDatabase())
    schema_dfs = (
        catalog.describe_columns(new_session, name, list(columns[name]))
        for name in TABLES
    )
    return materialize(union_all(schema_dfs), spark)


def reconcile_folders(
    portal_dir: str, ledger_dir: str, run: ReconciliationRun, fmt: str = "csv"
) -> str:
    """Load both export folders, rebuild the seven tables, publish the reports and return their folder."""
    run.stage_folders(portal_dir, ledger_dir)
    run.match()
    run.summarise()
    return run.publish(fmt)


def reconcile_exports(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the full pipeline on the two archived export folders, and return the published All Invoices report."""
    export_dirs = run_concurrently(
        spark,
        [partial(restore_feed, spark, data_dir, feed) for feed in (PORTAL, LEDGER)],
    )
    return read_report(
        spark,
        reconcile_folders(*export_dirs, ReconciliationRun(Warehouse(spark, out_dir))),
        ALL_INVOICES,
        "csv",
    )


def read_report_rows(spark: SparkSession, run_folder: str, fmt: str) -> DataFrame:
    """Union the rows of all five published reports, each with its position within its report."""

    def read_rows(report: Report) -> DataFrame:
        return read_report(spark, run_folder, report, fmt).select(
            lit(report.title).alias("report"),
            col("position") if report.is_summary else detail.report_date().alias("day"),
            "supplier",
            "gstin",
            col(report.amounts[0]).alias("ledger_amount"),
            col(report.amounts[1]).alias("portal_amount"),
        )

    details_df = materialize(
        union_all(read_rows(report) for report in REPORTS if not report.is_summary)
    )
    ranked_df = with_rank(details_df, ["report"], ["day", "gstin"], "position").drop(
        "day"
    )
    return union_all(
        [*(read_rows(report) for report in REPORTS if report.is_summary), ranked_df]
    )


def publish_reports(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the five reports as sorted CSV files in a new timestamped folder, and return the published rows."""
    return read_report_rows(spark, _publish(spark, data_dir, out_dir, "csv"), "csv")


def result_workbooks(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    sheet_rows: int = SHEET_ROWS,
) -> DataFrame:
    """Publish the five reports as workbooks of five sheets each, and return a summary of each sheet."""
    return summarise_sheets(
        spark, _publish(spark, data_dir, out_dir, "workbook", sheet_rows)
    )


@scratch_scope()
def _publish(
    spark: SparkSession,
    folder: str,
    out_dir: str | None,
    fmt: str,
    sheet_rows: int = SHEET_ROWS,
) -> str:
    tables = reconcile(*read_feeds(spark, folder))
    return write_reports(
        tables, Warehouse(spark, out_dir).location, fmt=fmt, sheet_rows=sheet_rows
    )
