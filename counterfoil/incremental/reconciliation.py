"""A persisted full reconciliation that is updated incrementally with late-arriving rows."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct

from counterfoil.operators.dedup import (
    LEDGER_PRECEDENCE,
    PORTAL_PRECEDENCE,
    supplier_names,
)
from counterfoil.operators.detail import project_detail
from counterfoil.operators.frames import keep_least, union_all
from counterfoil.operators.joins import join_lookup
from counterfoil.operators.matching import (
    has_ledger_side,
    has_portal_side,
    match_invoices,
    members,
)
from counterfoil.operators.staging import (
    clean_ledger,
    clean_portal,
    in_ledger,
    is_portal_row,
    union_feeds,
)
from counterfoil.schemas import BLOCKING_KEYS
from counterfoil.session import run_concurrently
from counterfoil.storage.keyed import KeyedTable
from counterfoil.storage.scratch import materialize, scratch_scope
from counterfoil.storage.tables import Warehouse

_KEY_COLUMNS = ["feed", "invoice_number"]

# Both feeds rank their string columns in the same order. Ledger-only columns are null in every portal row.
_PRECEDENCE_COLUMNS = [*LEDGER_PRECEDENCE[:-1], "row_id"]

# Only deduplication survivors need the wide precedence columns. Matching and the reconciliation table omit them.
_SURVIVOR_COLUMNS = list(dict.fromkeys([*_PRECEDENCE_COLUMNS, *BLOCKING_KEYS]))
_STORED_INVOICE_COLUMNS = [
    *_KEY_COLUMNS,
    "row_id",
    *BLOCKING_KEYS,
    "number",
    "supplier",
    "net",
]


def _deduplicate_batch(entries: DataFrame, lines: DataFrame) -> DataFrame:
    """Deduplicate a batch, keeping the precedence columns needed to compare its invoices with stored ones."""
    number_cols = col("number"), col("number").alias("invoice_number")
    portal = clean_portal(lines).select(
        *PORTAL_PRECEDENCE, "invoice_date", "total", *number_cols
    )
    columns = (
        name
        for name in dict.fromkeys([*_STORED_INVOICE_COLUMNS, *_SURVIVOR_COLUMNS])
        if name not in ("feed", "row_id")
    )
    return keep_least(
        union_feeds(clean_ledger(entries), portal, *columns),
        _KEY_COLUMNS,
        _PRECEDENCE_COLUMNS,
    )


def _get_latest_block_versions(rows: DataFrame) -> DataFrame:
    """Return the rows of each block's latest version (``edition``). Most blocks are still at the initial version, 0."""
    latest_versions = (
        rows.filter(col("edition") > 0)
        .groupBy(*BLOCKING_KEYS)
        .agg(F.max("edition").alias("latest"))
    )
    return (
        join_lookup(rows, latest_versions, BLOCKING_KEYS)
        .filter(col("edition") == coalesce("latest", lit(0)))
        .drop("latest")
    )


def _distinct_blocks(*dfs: DataFrame) -> DataFrame:
    return union_all(df.select(*BLOCKING_KEYS) for df in dfs).distinct()


def _find_stale_supplier_names(stored_rows: DataFrame, names: DataFrame) -> DataFrame:
    """Return the portal-only rows whose supplier name differs from the one in ``names``."""
    joined = join_lookup(
        stored_rows.filter(has_portal_side() & ~has_ledger_side()),
        names,
        ["gstin"],
        "inner",
    )
    return joined.filter(~col("portal_supplier").eqNullSafe(col("supplier")))


class IncrementalReconciliation:
    """Maintains a reconciliation so that after each batch ``detail()`` equals a full recompute over all rows so far.

    Invoices only match within a block (same tax id, date and total). A batch therefore rematches only
    the blocks in which an invoice is added, removed or given a new supplier name, and merges a new
    version (``edition``) of each. Every new version includes a placeholder row with no invoices, which
    acts as a tombstone when the block becomes empty.

    Two narrow state tables track the surviving invoice per number and the supplier name per tax id, so a batch only
    looks up the keys it affects. They are committed after the reconciliation table: a failed batch must be retried
    before the next one is applied, and the retry rematches the same blocks.
    """

    def __init__(self, warehouse: Warehouse):
        self.table = warehouse.table("reconciliation")
        self._blocks = KeyedTable(
            self.table,
            BLOCKING_KEYS,
            _get_latest_block_versions,
            found_by=BLOCKING_KEYS,
        )
        keep_survivor = partial(
            keep_least, keys=_KEY_COLUMNS, order=_PRECEDENCE_COLUMNS
        )
        keep_min_name = partial(keep_least, keys=["gstin"])
        self._holders = KeyedTable(
            warehouse.table("number_holders"),
            _KEY_COLUMNS,
            keep_survivor,
            found_by=_KEY_COLUMNS,
        )
        self._names = KeyedTable(
            warehouse.table("supplier_names"),
            ["gstin"],
            keep_min_name,
            found_by=["gstin"],
        )

    def detail(self) -> DataFrame:
        """Return the stored reconciliation with the nine report columns."""
        return project_detail(
            self._blocks.read().filter(has_ledger_side() | has_portal_side())
        )

    @scratch_scope()
    def apply_batch(self, entries: DataFrame, lines: DataFrame) -> None:
        """Apply a batch of raw rows from both feeds. Idempotent: previously ingested rows have no effect."""
        tasks = [
            partial(self._new_names, entries),
            partial(self._winners, entries, lines),
        ]
        name_updates, invoice_updates = run_concurrently(self.table.spark, tasks)
        if not self.table.version():
            changes = self._matched(
                invoice_updates.select(_STORED_INVOICE_COLUMNS), name_updates
            )
        elif invoice_updates.isEmpty() and name_updates.isEmpty():
            return
        else:
            changes = self._rematched(invoice_updates, name_updates)
        self._blocks.merge_combined(
            changes.withColumn("edition", lit(self.table.version()))
        )
        survivors = invoice_updates.select(*_KEY_COLUMNS, *_SURVIVOR_COLUMNS)
        merge_tasks = [
            partial(self._holders.merge_combined, survivors),
            partial(self._names.merge_combined, name_updates),
        ]
        run_concurrently(self.table.spark, merge_tasks)

    def _new_names(self, entries: DataFrame) -> DataFrame:
        """Return the batch's supplier name for each tax id that has no stored name or one that sorts later."""
        batch_names = materialize(supplier_names(entries))
        if not self._names.table.version():
            return batch_names
        stored_names = self._names.rows_for(
            batch_names.select("gstin")
        ).withColumnRenamed("supplier", "known_as")
        is_new = col("known_as").isNull() | (col("supplier") < col("known_as"))
        return materialize(
            batch_names.join(stored_names, "gstin", "left")
            .filter(is_new)
            .drop("known_as")
        )

    def _winners(self, entries: DataFrame, lines: DataFrame) -> DataFrame:
        """Return the batch's invoices that have a new number or take precedence over the stored survivor (``holder``)."""
        incoming = materialize(_deduplicate_batch(entries, lines))
        survivor_struct = struct(*_SURVIVOR_COLUMNS).alias("holder")
        if not self._holders.table.version():
            return incoming.withColumn(
                "holder",
                lit(None).cast(incoming.select(survivor_struct).schema[0].dataType),
            )
        stored_survivors = self._holders.rows_for(incoming.select(_KEY_COLUMNS)).select(
            *_KEY_COLUMNS, survivor_struct
        )
        has_precedence = struct(*_PRECEDENCE_COLUMNS) < struct(
            *(col("holder")[name].alias(name) for name in _PRECEDENCE_COLUMNS)
        )
        return materialize(
            incoming.join(stored_survivors, _KEY_COLUMNS, "left").filter(
                col("holder").isNull() | has_precedence
            )
        )

    def _rematched(
        self, invoice_updates: DataFrame, name_updates: DataFrame
    ) -> DataFrame:
        """Rematch every block affected by the batch and return its replacement rows."""
        stale_rows = _find_stale_supplier_names(
            self._blocks.rows_for(name_updates.select("gstin")), name_updates
        )
        affected_blocks = materialize(
            _distinct_blocks(
                invoice_updates,
                invoice_updates.dropna(subset="holder").select("holder.*"),
                stale_rows,
            )
        )
        stored_invoices = members(self._blocks.rows_for(affected_blocks)).select(
            *_STORED_INVOICE_COLUMNS, lit(True).alias("stored")
        )
        candidates = stored_invoices.unionByName(
            invoice_updates.select(*_STORED_INVOICE_COLUMNS, lit(False).alias("stored"))
        )
        invoices = materialize(
            keep_least(candidates, _KEY_COLUMNS, ["stored"]).drop("stored")
        )
        return union_all([self._matched(invoices, name_updates), affected_blocks])

    def _matched(self, invoices: DataFrame, names: DataFrame) -> DataFrame:
        portal = invoices.filter(is_portal_row()).drop("supplier")
        if self._names.table.version():
            names = self._names.combine(
                self._names.rows_for(portal.select("gstin")).unionByName(names)
            )
        portal_with_names = materialize(join_lookup(portal, names, ["gstin"]))
        return match_invoices(
            invoices.filter(in_ledger()).unionByName(portal_with_names)
        )
