"""Apply, audit and measure the impact of manual ledger corrections (inserts, updates and deletes) made after review."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count_if, lit, struct, when

from counterfoil.functions.amounts import sum_or_zero
from counterfoil.operators.dedup import dedup_invoices
from counterfoil.operators.detail import is_excluded_from_report
from counterfoil.operators.frames import keep_greatest, union_all
from counterfoil.operators.matching import open_invoices
from counterfoil.operators.sequences import with_row_number
from counterfoil.operators.staging import is_portal_row, signed_total
from counterfoil.schemas import INVOICE_VERSION_KEYS, LEDGER_FIELDS
from counterfoil.session import run_concurrently
from counterfoil.sources.tables import read_entries, read_feeds, read_table
from counterfoil.storage.keyed import KeyedTable
from counterfoil.storage.scratch import materialize, scratch_scope
from counterfoil.storage.tables import Warehouse

ORIGINAL = "original"
UPSERT = "upsert"
DELETE = "delete"

# Sort order for an entry's versions. Both columns are null for the original version, so it sorts first.
_CHANGE_ORDER = ["changed_at", "change_id"]


def _is_known_change_type() -> Column:
    return coalesce(col("change_type").isin(UPSERT, DELETE), lit(False))


def _select_version_columns(df: DataFrame) -> DataFrame:
    field_cols = [
        when(col("change_type") != DELETE, col(name)).alias(name)
        for name in LEDGER_FIELDS
    ]
    return df.select("entry_id", *_CHANGE_ORDER, "change_type", *field_cols)


def _correction_versions(corrections: DataFrame) -> DataFrame:
    return _select_version_columns(corrections.filter(_is_known_change_type()))


def _original_versions(entries: DataFrame) -> DataFrame:
    null_change_cols = {
        "changed_at": lit(None).cast("timestamp"),
        "change_id": lit(None).cast("bigint"),
    }
    return _select_version_columns(
        entries.withColumns({**null_change_cols, "change_type": lit(ORIGINAL)})
    )


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    return keep_greatest(versions, ["entry_id"], _CHANGE_ORDER)


def _drop_tombstones(latest_versions: DataFrame) -> DataFrame:
    return latest_versions.filter(col("change_type") != DELETE).select(
        "entry_id", *LEDGER_FIELDS, "change_id"
    )


def apply_corrections(entries: DataFrame, corrections: DataFrame) -> DataFrame:
    """Apply each entry's latest correction and add its ``change_id``, which is null for uncorrected entries."""
    latest_changes = materialize(
        _get_latest_versions(_correction_versions(corrections))
    )
    return _drop_tombstones(
        _original_versions(entries)
        .join(latest_changes, "entry_id", "left_anti")
        .unionByName(latest_changes)
    )


class CorrectedLedger:
    """A persisted copy of the ledger into which entries and corrections are merged incrementally.

    Deletes are stored as tombstones, so an older, late-arriving update cannot restore a deleted entry.
    """

    def __init__(self, warehouse: Warehouse):
        self._versions = KeyedTable(
            warehouse.table("corrected_ledger"), ["entry_id"], _get_latest_versions
        )
        self.quarantine = KeyedTable(
            warehouse.table("quarantined_corrections"),
            ["change_id"],
            DataFrame.distinct,
        )

    def add_entries(self, entries: DataFrame) -> None:
        """Merge raw ledger rows, which must be unique by ``entry_id``. Existing corrections take precedence."""
        self._versions.merge_combined(_original_versions(entries))

    def add_corrections(self, corrections: DataFrame) -> None:
        """Merge the upserts and deletes, and quarantine changes of any other type."""
        self.quarantine.merge(corrections.filter(~_is_known_change_type()))
        self._versions.merge(_correction_versions(corrections))

    def read(self) -> DataFrame:
        """Return the non-deleted entries, in the same form as ``apply_corrections``."""
        return _drop_tombstones(self._versions.read())


def merge_ledger_corrections(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge manual corrections into a persisted copy of the ledger and return the result."""
    ledger = CorrectedLedger(Warehouse(spark, out_dir))
    ledger.add_entries(read_entries(spark, data_dir))
    ledger.add_corrections(read_table(spark, data_dir, "ledger_corrections"))
    return ledger.read()


def build_entry_history(entries: DataFrame, corrections: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each corrected entry, with validity intervals and changed-field counts.

    The original is version 0. Adjacent versions are self-joined on version number instead of using a
    window, which avoids partition skew when a faulty import changes one entry millions of times.
    """
    changes = materialize(_correction_versions(corrections).distinct())
    originals = _original_versions(entries).join(
        changes.select("entry_id").distinct(), "entry_id", "left_semi"
    )
    numbered_changes = with_row_number(
        changes, ["entry_id"], _CHANGE_ORDER, "version_no"
    )
    versions = materialize(
        numbered_changes.unionByName(originals.withColumn("version_no", lit(0)))
    )

    join_keys = ["entry_id", "version_no"]
    version_no = col("version_no")
    prev_versions = versions.select(
        "entry_id",
        (version_no + 1).alias("version_no"),
        struct(*LEDGER_FIELDS).alias("previous"),
    )
    next_versions = versions.select(
        "entry_id",
        (version_no - 1).alias("version_no"),
        col("changed_at").alias("valid_to"),
    )
    changed_field_count = sum(
        (~col(name).eqNullSafe(col("previous")[name])).cast("bigint")
        for name in LEDGER_FIELDS
    )
    return (
        versions.join(prev_versions, join_keys, "left")
        .join(next_versions, join_keys, "left")
        .select(
            *join_keys,
            "change_type",
            col("changed_at").alias("valid_from"),
            "valid_to",
            "invoice_number",
            "gross_total",
            changed_field_count.alias("fields_changed"),
        )
    )


def ledger_entry_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write and return the audit trail of the corrected ledger entries."""
    with scratch_scope():
        history = build_entry_history(
            read_entries(spark, data_dir),
            read_table(spark, data_dir, "ledger_corrections"),
        )
        return Warehouse(spark, out_dir).store("ledger_entry_history", history)


def gap_changes(
    entries: DataFrame, lines: DataFrame, corrections: DataFrame
) -> DataFrame:
    """Return the tax ids whose unmatched row count or net unmatched amount changes after applying corrections."""
    deduplicate = partial(dedup_invoices, columns=INVOICE_VERSION_KEYS)
    corrected_entries = apply_corrections(entries, corrections)
    empty_lines = lines.filter(lit(False))
    invoices_before, ledger_after = run_concurrently(
        entries.sparkSession,
        [
            partial(deduplicate, entries, lines),
            partial(deduplicate, corrected_entries, empty_lines),
        ],
    )
    runs = {
        "before": invoices_before,
        "after": ledger_after.unionByName(invoices_before.filter(is_portal_row())),
    }
    unmatched = union_all(
        open_invoices(invoices).withColumn("run", lit(run))
        for run, invoices in runs.items()
    )
    return (
        unmatched.filter(~is_excluded_from_report())
        .groupBy("gstin")
        .agg(
            *(count_if(col("run") == run).alias(f"rows_{run}") for run in runs),
            *(
                sum_or_zero(signed_total(), col("run") == run).alias(f"gap_{run}")
                for run in runs
            ),
        )
        .filter(
            (col("rows_before") != col("rows_after"))
            | (col("gap_before") != col("gap_after"))
        )
    )


def correction_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how manual corrections changed each supplier's reconciliation gap."""
    return gap_changes(
        *read_feeds(spark, data_dir), read_table(spark, data_dir, "ledger_corrections")
    )
