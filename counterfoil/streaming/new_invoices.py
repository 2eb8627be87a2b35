"""Deduplicate the stream of portal lines into distinct invoice versions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, floor, lit, pmod

from counterfoil.operators.staging import clean_portal
from counterfoil.schemas import INVOICE_VERSION_KEYS
from counterfoil.storage.tables import Warehouse
from counterfoil.streaming.base import StreamJob, read_table_stream

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

_SALT_BUCKETS = 1_024

# An invoice's tax rate lines have adjacent IDs, so they usually share a salt bucket and a single state entry.
_IDS_PER_RUN = 1_024


class NewInvoicesJob(StreamJob):
    """Appends each portal invoice version to ``invoice_versions`` in the micro-batch where it first appears.

    A single ``dropDuplicates`` would shuffle every duplicate of a line to the same task. To avoid that skew,
    lines are salted by ID range and deduplicated within each salt bucket first, then across buckets.
    """

    name = "invoice_versions"

    def state_settings(self) -> dict[str, str]:
        """Use RocksDB unless the session sets a provider, since the state grows with the feed and belongs on disk."""
        return {
            _STATE_STORE_PROVIDER_KEY: self.warehouse.spark.conf.get(
                _STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER
            )
        }

    def transform(self, lines_df: DataFrame) -> DataFrame:
        salt = pmod(floor(col("line_id") / _IDS_PER_RUN), lit(_SALT_BUCKETS)).alias(
            "lane"
        )
        return (
            clean_portal(lines_df)
            .select(*INVOICE_VERSION_KEYS, salt)
            .dropDuplicates()
            .drop("lane")
            .dropDuplicates()
        )

    def store(self, batch_df: DataFrame, label: str) -> None:
        self.warehouse.table(self.name).append(batch_df, label)

    def read(self) -> DataFrame:
        return self.warehouse.table(self.name).read()


def stream_new_invoices(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Emit each portal invoice once, and again only if its date or total is amended, however late duplicates arrive."""
    return NewInvoicesJob(Warehouse(spark, out_dir)).catch_up(
        read_table_stream(spark, data_dir, "portal_lines")
    )
