"""Monitor both feeds for volume drops, spikes in unparseable rows and stale invoices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, date_sub, explode, lit, sequence

from counterfoil.functions.dates import delay_days, utc_day
from counterfoil.operators.staging import union_feeds, parse_ledger, parse_portal
from counterfoil.storage.tables import Warehouse
from counterfoil.streaming.base import StreamJob, read_feed_streams

WINDOW_DAYS = 7
STALE_AFTER_DAYS = 90

_METRIC_COLUMNS = ("row_count", "unreadable_count", "stale_count")


class FeedHealthJob(StreamJob):
    """Maintains per-feed metrics in ``feed_health`` over sliding windows of seven UTC days.

    The stream aggregates by day, and the windows are rolled up from the daily counts. Each row is
    therefore counted once instead of seven times, and the state is two small rows per calendar day.
    """

    name = "feed_health"
    output_mode = "complete"

    def state_settings(self) -> dict[str, str]:
        """Use few shuffle partitions, since the state is too small to justify a state store in each of many."""
        return {"spark.sql.shuffle.partitions": "4"}

    def transform(self, entries_df: DataFrame, lines_df: DataFrame) -> DataFrame:
        feeds_df = union_feeds(
            parse_ledger(entries_df),
            parse_portal(lines_df),
            "invoice_date",
            "readable",
            "received_at",
        )
        return feeds_df.groupBy("feed", utc_day("received_at").alias("day")).agg(
            count("*").alias("row_count"),
            count_if(~col("readable")).alias("unreadable_count"),
            count_if(col("readable") & (delay_days() > STALE_AFTER_DAYS)).alias(
                "stale_count"
            ),
        )

    def store(self, batch_df: DataFrame, label: str) -> None:
        window_metrics_df = (
            batch_df.withColumn(
                "days_in", explode(sequence(lit(0), lit(WINDOW_DAYS - 1)))
            )
            .groupBy("feed", date_sub("day", "days_in").alias("window_start"))
            .agg(*(F.sum(name).alias(name) for name in _METRIC_COLUMNS))
        )
        self.warehouse.store(self.name, window_metrics_df, label)

    def read(self) -> DataFrame:
        return self.warehouse.table(self.name).read()


def stream_feed_health(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count each feed's rows, unparseable rows and invoices over 90 days old, in 7-day windows that slide daily."""
    return FeedHealthJob(Warehouse(spark, out_dir)).catch_up(
        *read_feed_streams(spark, data_dir)
    )
