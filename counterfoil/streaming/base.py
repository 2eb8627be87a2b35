"""Shared streaming sources and a base job class with exactly-once micro-batch writes."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from counterfoil.schemas import TABLE_SCHEMAS
from counterfoil.session import configured
from counterfoil.storage import files
from counterfoil.storage.scratch import materialize, scratch_scope
from counterfoil.storage.tables import Warehouse

# Maximum input size per micro-batch when processing a backlog.
MAX_BYTES_PER_BATCH = 256 * 1024**3

# By default, Spark's file source ignores files a week older than the newest one, but late exports must still be read.
FILE_SOURCE_OPTIONS = {
    "maxBytesPerTrigger": MAX_BYTES_PER_BATCH,
    "maxFileAge": "365000d",
}


def read_table_stream(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read an input table as a stream of its existing and newly arriving files."""
    path_glob = f"{files.escape_glob(str(folder))}/{{{table_name}.parquet}}"
    return (
        spark.readStream.schema(TABLE_SCHEMAS[table_name])
        .options(**FILE_SOURCE_OPTIONS)
        .parquet(path_glob)
    )


def read_feed_streams(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Read the raw ledger and the raw portal feed as streams."""
    return read_table_stream(spark, folder, "ledger_entries"), read_table_stream(
        spark, folder, "portal_lines"
    )


class StreamJob(ABC):
    """Base class for streaming jobs that write to warehouse tables.

    After a failure, Spark replays the last micro-batch. ``store`` receives the same label on both
    attempts, and tables skip writes whose label is already committed, so the replay is idempotent.
    """

    name: str
    output_mode = "append"

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse

    @abstractmethod
    def transform(self, *streams: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations to the input streams."""

    @abstractmethod
    def store(self, batch_df: DataFrame, label: str) -> None:
        """Write one micro-batch of ``transform`` output to the tables."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the current result from the tables."""

    def state_settings(self) -> dict[str, str]:
        """Return Spark config overrides for the job's state store. They apply only to this query."""
        return {}

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the query with trigger interval ``every``. If omitted, process available data and stop."""
        spark = self.warehouse.spark

        @scratch_scope()
        def store_batch(batch_df: DataFrame, batch_id: int) -> None:
            # Materialize into the caller's session so the batch is computed once and joins use adaptive execution.
            self.store(materialize(batch_df, spark), f"{self.name}-{batch_id}")

        writer = (
            self.transform(*streams)
            .writeStream.outputMode(self.output_mode)
            .option(
                "checkpointLocation", self.warehouse.path(f"checkpoints/{self.name}")
            )
            .trigger(**({"processingTime": every} if every else {"availableNow": True}))
            .foreachBatch(store_batch)
        )
        with configured(spark, self.state_settings()):
            return writer.start()

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last run, then stop and return the current result."""
        self.start(*streams).awaitTermination()
        return self.read()
