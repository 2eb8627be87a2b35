"""Track the first and latest version of each portal invoice."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, struct, when

from counterfoil.operators.dedup import latest_entries
from counterfoil.operators.frames import keep_greatest, union_all
from counterfoil.operators.joins import join_lookup
from counterfoil.operators.matching import matched_pairs
from counterfoil.operators.staging import clean_ledger, clean_portal, union_feeds
from counterfoil.schemas import INVOICE_VERSION_KEYS
from counterfoil.sources.batches import by_year
from counterfoil.sources.tables import read_feeds, read_lines
from counterfoil.storage.keyed import KeyedTable
from counterfoil.storage.scratch import materialize
from counterfoil.storage.tables import Warehouse

_KEY_COLUMNS = ("gstin", "number")
_RECENCY_ORDER = ("received_at", "line_id")


def _version_struct() -> Column:
    return struct(*_RECENCY_ORDER, "invoice_date", "total")


def _get_first_and_latest_versions(versions: DataFrame) -> DataFrame:
    return versions.groupBy(*_KEY_COLUMNS).agg(
        F.min("first").alias("first"), F.max("latest").alias("latest")
    )


class PortalInvoices:
    """A table of portal invoices keyed by tax id and invoice number.

    Lines are ordered by ``received_at`` rather than by merge time, so merges are idempotent and
    batches can arrive out of order.
    """

    def __init__(self, warehouse: Warehouse):
        self._table = KeyedTable(
            warehouse.table("portal_invoices"),
            _KEY_COLUMNS,
            _get_first_and_latest_versions,
        )

    def merge(self, lines: DataFrame) -> None:
        """Upsert a batch of raw portal lines."""
        self._table.merge(
            clean_portal(lines).select(
                *_KEY_COLUMNS,
                _version_struct().alias("first"),
                _version_struct().alias("latest"),
            )
        )

    def read(self) -> DataFrame:
        """Return each invoice's latest line, its first date and total, and an ``amended`` flag set if either differs."""
        invoices = self._table.read().select(
            *_KEY_COLUMNS,
            "latest.line_id",
            "latest.invoice_date",
            "latest.total",
            col("first.invoice_date").alias("first_date"),
            col("first.total").alias("first_total"),
        )
        is_amended = (col("invoice_date") != col("first_date")) | (
            col("total") != col("first_total")
        )
        return invoices.withColumn("amended", is_amended)


def upsert_portal_invoices(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the portal feed in yearly batches and return the latest version of each invoice."""
    invoices = PortalInvoices(Warehouse(spark, out_dir))
    lines = read_lines(spark, data_dir)
    for batch in [batch for _, batch in by_year(lines)] or [lines]:
        invoices.merge(batch)
    return invoices.read()


def match_bookings_to_versions(entries: DataFrame, lines: DataFrame) -> DataFrame:
    """Match ledger entries to the versions of amended portal invoices, with date and total deltas to the latest version.

    An invoice with no matching entry gets one row, for its latest version, with status ``not_booked``.
    """
    lines_with_number = (
        clean_portal(lines)
        .filter(col("number") != "")
        .select(*INVOICE_VERSION_KEYS, *_RECENCY_ORDER)
    )
    versions = materialize(
        keep_greatest(lines_with_number, INVOICE_VERSION_KEYS, _RECENCY_ORDER)
    )
    version_stats = versions.groupBy(*_KEY_COLUMNS).agg(
        count("*").alias("version_count"), F.max(_version_struct()).alias("latest")
    )
    amended = materialize(
        join_lookup(
            versions,
            version_stats.filter(col("version_count") > 1),
            _KEY_COLUMNS,
            "inner",
        )
    )
    booked = latest_entries(
        clean_ledger(entries).select(
            "entry_id", "invoice_number", *INVOICE_VERSION_KEYS, "received_at"
        )
    )
    pairs = matched_pairs(
        materialize(union_feeds(booked, amended, *INVOICE_VERSION_KEYS))
    ).select("entry_id", "line_id")
    matched = materialize(join_lookup(pairs, amended, ["line_id"], "inner"))
    is_current = col("latest.line_id") == col("line_id")
    unbooked = join_lookup(
        amended.filter(is_current),
        matched.select(*_KEY_COLUMNS).distinct(),
        _KEY_COLUMNS,
        "left_anti",
    )
    status = (
        when(col("entry_id").isNull(), "not_booked")
        .when(is_current, "current")
        .otherwise("outdated")
    )
    return union_all([matched, unbooked]).select(
        "entry_id",
        "line_id",
        *_KEY_COLUMNS,
        "version_count",
        col("latest.line_id").alias("current_line_id"),
        datediff("latest.invoice_date", "invoice_date")
        .cast("bigint")
        .alias("day_change"),
        (col("latest.total") - col("total")).alias("total_change"),
        status.alias("status"),
    )


def amendment_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the ledger has the latest version of each amended invoice, since reports use only one version."""
    return match_bookings_to_versions(*read_feeds(spark, data_dir))
