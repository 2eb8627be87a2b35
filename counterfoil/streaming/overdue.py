"""Alerts for booked invoices that the supplier doesn't report in time."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, timestamp_micros, unix_micros, when

from counterfoil.functions.dates import MICROS_PER_DAY
from counterfoil.operators.confirmation import (
    GRACE_DAYS,
    first_sightings,
    with_confirmation,
)
from counterfoil.operators.frames import keep_greatest, union_all
from counterfoil.operators.staging import clean_feeds, in_ledger, is_portal_row
from counterfoil.schemas import INVOICE_VERSION_KEYS, BLOCKING_KEYS
from counterfoil.storage.keyed import KeyedTable
from counterfoil.storage.scratch import materialize
from counterfoil.storage.tables import Warehouse
from counterfoil.streaming.base import StreamJob, read_feed_streams

# Entry states. An entry's state only increases, so the result is independent of batch order.
PENDING, OVERDUE, CONFIRMED = range(3)

_MICROS_PER_WEEK = 7 * MICROS_PER_DAY


def _max_received_micros(df: DataFrame) -> int | None:
    return df.agg(unix_micros(F.max("received_at"))).first()[0]


class OverdueEntriesJob(StreamJob):
    """Maintains ``entry_alerts``, the ledger entries that no portal line confirmed within ``grace_days``.

    Deadlines use event time: the watermark is the latest ``received_at`` seen. A line that was received in time but
    delivered out of order retracts the alert; a line received after the deadline does not.

    A batch reads only the stored rows for its blocking keys, and the pending entries in the weekly partitions that
    the watermark advances through.
    """

    name = "entry_alerts"

    def __init__(self, warehouse: Warehouse, grace_days: int = GRACE_DAYS):
        super().__init__(warehouse)
        self.grace_days = grace_days
        keep_max_state = partial(keep_greatest, keys=["row_id"], order=["state"])
        self._entries = KeyedTable(
            warehouse.table(self.name), ["row_id"], keep_max_state, BLOCKING_KEYS
        )
        self._reported = KeyedTable(
            warehouse.table("reported_invoices"),
            INVOICE_VERSION_KEYS,
            first_sightings,
            BLOCKING_KEYS,
        )
        self._pending = warehouse.table(
            "pending_entries", floor(unix_micros("due_at") / _MICROS_PER_WEEK)
        )
        self._clock = warehouse.table("feed_clock")

    def transform(self, entries: DataFrame, lines: DataFrame) -> DataFrame:
        return clean_feeds(entries, lines)

    def store(self, batch: DataFrame, label: str) -> None:
        # The watermark is committed last, so a replayed batch scans the same weekly partitions.
        if label in self._clock.labels():
            return
        previous_micros = _max_received_micros(
            self._clock.read(if_unwritten="received_at timestamp")
        )
        current_micros = max(
            (
                micros
                for micros in (previous_micros, _max_received_micros(batch))
                if micros is not None
            ),
            default=None,
        )
        watermark = timestamp_micros(lit(current_micros).cast("bigint"))
        is_due = col("due_at") < watermark
        self._reported.merge(batch.filter(is_portal_row()), label)

        # Besides its own entries, a batch only affects those that share a blocking key with its lines or become due.
        to_check = batch.filter(in_ledger()).withColumn("state", lit(None).cast("int"))
        overdue_dfs = []
        if previous_micros is not None:
            same_block_entries = self._entries.rows_for(
                batch.filter(is_portal_row()).select(*BLOCKING_KEYS)
            )
            to_check = materialize(
                to_check.unionByName(
                    same_block_entries.filter(col("state") != CONFIRMED).drop("due_at")
                )
            )
            pending = self._pending.read(
                range(
                    previous_micros // _MICROS_PER_WEEK,
                    current_micros // _MICROS_PER_WEEK + 1,
                )
            )
            newly_due = pending.filter(
                is_due & (unix_micros("due_at") >= previous_micros)
            )
            overdue_dfs.append(newly_due.withColumn("state", lit(OVERDUE)))
        checked = materialize(self._checked(to_check, is_due))
        self._pending.append(checked.filter(col("state") == PENDING), label)
        self._entries.merge(union_all([checked, *overdue_dfs]), label)
        self._clock.replace(
            self.warehouse.spark.range(1, numPartitions=1).select(
                watermark.alias("received_at")
            ),
            label,
        )

    def read(self) -> DataFrame:
        overdue = self._entries.read().filter(col("state") == OVERDUE)
        return overdue.select(
            col("row_id").alias("entry_id"), "gstin", "total", "due_at"
        )

    def _checked(self, entries: DataFrame, is_due: Column) -> DataFrame:
        """Compute each entry's state from all portal lines so far, dropping new entries that are already confirmed."""
        lines = self._reported.rows_for(entries.select(*BLOCKING_KEYS))
        state = (
            when(col("confirmed"), CONFIRMED).when(is_due, OVERDUE).otherwise(PENDING)
        )
        return (
            with_confirmation(union_all([entries, lines]), self.grace_days)
            .filter(col("state").isNotNull() | ~col("confirmed"))
            .withColumn("state", state)
            .drop("confirmed")
        )


def stream_overdue_entries(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    grace_days: int = GRACE_DAYS,
) -> DataFrame:
    """Raise an alert for each ledger entry that is still not on the portal sixty days after it was booked."""
    return OverdueEntriesJob(Warehouse(spark, out_dir), grace_days).catch_up(
        *read_feed_streams(spark, data_dir)
    )
