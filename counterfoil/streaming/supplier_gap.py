"""Streaming totals per supplier, where an amendment replaces the invoice's previous amount."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from counterfoil.operators.dedup import union_invoices
from counterfoil.operators.frames import keep_greatest
from counterfoil.operators.staging import clean_ledger, clean_portal
from counterfoil.schemas import FEEDS
from counterfoil.storage.keyed import KeyedTable
from counterfoil.storage.scratch import materialize
from counterfoil.storage.tables import Warehouse
from counterfoil.streaming.base import StreamJob, read_feed_streams

_INVOICE_KEYS = ["feed", "gstin", "invoice_number"]
_RECENCY_ORDER = ["received_at", "row_id"]

_keep_latest = partial(keep_greatest, keys=_INVOICE_KEYS, order=_RECENCY_ORDER)


def _sum_by_supplier(figures: DataFrame) -> DataFrame:
    return figures.groupBy("gstin").agg(
        *(F.sum(name).alias(name) for name in figures.columns if name != "gstin")
    )


class SupplierGapJob(StreamJob):
    """Maintains each invoice's current total in ``current_totals``, and each supplier's sums in ``supplier_gap``.

    Each batch updates the sums incrementally with per-invoice deltas, so a large supplier's invoices are
    never loaded together or re-aggregated.
    """

    name = "supplier_gap"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self._invoices = KeyedTable(
            warehouse.table("current_totals"),
            _INVOICE_KEYS,
            _keep_latest,
            found_by=_INVOICE_KEYS,
        )
        self._suppliers = KeyedTable(
            warehouse.table(self.name), ["gstin"], _sum_by_supplier
        )

    def transform(self, entries: DataFrame, lines: DataFrame) -> DataFrame:
        return union_invoices(clean_ledger(entries), clean_portal(lines)).select(
            *_INVOICE_KEYS, *_RECENCY_ORDER, "total"
        )

    def store(self, batch: DataFrame, label: str) -> None:
        upserts = materialize(
            self._superseding(_keep_latest(batch), batch.select(_INVOICE_KEYS))
        )
        deltas = {
            "invoices": col("old").isNull().cast("bigint"),
            "total": col("total") - coalesce("old.total", lit(0.0)),
        }
        delta_columns = [
            when(col("feed") == feed, delta).otherwise(0).alias(f"{feed}_{name}")
            for name, delta in deltas.items()
            for feed in FEEDS
        ]
        # Commit the sums first: once the invoices are committed, a replay would compute no deltas.
        self._suppliers.merge(upserts.select("gstin", *delta_columns), label)
        self._invoices.merge_combined(upserts.drop("old"), label)

    def read(self) -> DataFrame:
        return self._suppliers.read().withColumn(
            "gap", col("ledger_total") - col("portal_total")
        )

    def _superseding(self, incoming: DataFrame, keys: DataFrame) -> DataFrame:
        """Return the incoming rows that are new or more recent than the stored version, with that version as ``old``."""
        stored = (
            self._invoices.rows_for(keys)
            if self._invoices.table.parts()
            else incoming.filter(lit(False))
        )
        version = struct(*_RECENCY_ORDER, "total")
        joined = incoming.join(
            stored.select(*_INVOICE_KEYS, version.alias("old")), _INVOICE_KEYS, "left"
        )
        return joined.filter(col("old").isNull() | (version > col("old")))


def stream_supplier_gap(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain each supplier's invoice counts, totals and gap, using the latest amount of each invoice."""
    return SupplierGapJob(Warehouse(spark, out_dir)).catch_up(
        *read_feed_streams(spark, data_dir)
    )
