"""Incrementally match ledger entries to portal lines as they arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, floor, greatest, least, sequence, unix_date

from counterfoil.functions.dates import add_days, month_index, utc_day
from counterfoil.operators.frames import union_all
from counterfoil.operators.joins import join_lookup
from counterfoil.operators.matching import build_number_join, split_sides
from counterfoil.operators.staging import (
    clean_feeds,
    in_ledger,
    is_portal_row,
    other_feed,
)
from counterfoil.schemas import FEEDS, BLOCKING_KEYS
from counterfoil.storage.scratch import materialize
from counterfoil.storage.tables import Warehouse
from counterfoil.streaming.base import StreamJob, read_feed_streams

MAX_DAYS_APART = 120
_SHORTEST_MONTH_DAYS = 28
_PERIODS_IN_JOIN_WINDOW = 4


class LiveMatchesJob(StreamJob):
    """Appends matching entry-line pairs received within ``max_days`` of each other to ``live_matches``.

    Spark's stream-stream join would compare all rows with the same blocking key in one task and,
    without a watermark, keep both feeds in state indefinitely. Instead, past rows are stored in a table
    partitioned by month received. Each micro-batch reads the months in its join window and uses the batch matcher.
    """

    name = "live_matches"

    def __init__(self, warehouse: Warehouse, max_days: int = MAX_DAYS_APART):
        super().__init__(warehouse)
        self.max_days = max_days
        self._pairs = warehouse.table(self.name)
        self._seen = warehouse.table(
            "received_rows", month_index(utc_day("received_at"))
        )

    def transform(self, entries_df: DataFrame, lines_df: DataFrame) -> DataFrame:
        return clean_feeds(entries_df, lines_df)

    def store(self, batch_df: DataFrame, label: str) -> None:
        # Commit the pairs first so that a replayed batch never finds its own rows in the history table.
        if label not in self._pairs.labels():
            self._pairs.append(self._new_pairs(batch_df), label)
        self._seen.append(batch_df, label)

    def read(self) -> DataFrame:
        return self._pairs.read()

    def _new_pairs(self, batch_df: DataFrame) -> DataFrame:
        candidate_dfs = [batch_df]
        if self._seen.parts():
            history_df = self._earlier_counterparts(batch_df)
            candidate_dfs = [
                batch_df.unionByName(history_df.filter(is_portal_row())),
                batch_df.filter(is_portal_row()).unionByName(
                    history_df.filter(in_ledger())
                ),
            ]
        timestamp_cols = ("ledger_received_at", "portal_received_at")
        return (
            union_all(map(self._pairs_in_reach, candidate_dfs))
            .filter(
                greatest(*timestamp_cols)
                <= add_days(least(*timestamp_cols), self.max_days)
            )
            .select(
                "entry_id",
                "line_id",
                "gstin",
                "total",
                greatest(*timestamp_cols).alias("matched_at"),
            )
        )

    def _pairs_in_reach(self, df: DataFrame) -> DataFrame:
        """Return matching pairs. Skewed blocks are bucketed by period received and joined only within the join window."""
        unskewed_dfs, skewed_dfs = build_number_join().split(*split_sides(df))
        pairs_df = build_number_join().direct(*unskewed_dfs, "inner")
        if not skewed_dfs:
            return pairs_df
        period_days = self.max_days // _PERIODS_IN_JOIN_WINDOW + 1
        ledger_period, portal_period = (
            floor(unix_date(utc_day(f"{feed}_received_at")) / period_days)
            for feed in FEEDS
        )
        window_periods = sequence(
            ledger_period - _PERIODS_IN_JOIN_WINDOW,
            ledger_period + _PERIODS_IN_JOIN_WINDOW,
        )
        ledger_df = skewed_dfs[0].withColumn("period", explode(window_periods))
        skewed_pairs_df = build_number_join([*BLOCKING_KEYS, "period"]).searched(
            ledger_df, skewed_dfs[1].withColumn("period", portal_period)
        )
        return pairs_df.unionByName(skewed_pairs_df.drop("period"))

    def _earlier_counterparts(self, batch_df: DataFrame) -> DataFrame:
        max_months = self.max_days // _SHORTEST_MONTH_DAYS + 1
        months = {
            month + offset
            for month in self._seen.partitions_of(batch_df)
            for offset in range(-max_months, max_months + 1)
        }
        lookup_df = batch_df.select(
            other_feed().alias("feed"), *BLOCKING_KEYS
        ).distinct()
        return materialize(
            join_lookup(
                self._seen.read(months), lookup_df, lookup_df.columns, "left_semi"
            )
        )


def stream_matches(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_days: int = MAX_DAYS_APART,
) -> DataFrame:
    """Pair each ledger entry with every matching portal line as soon as both have arrived."""
    return LiveMatchesJob(Warehouse(spark, out_dir), max_days).catch_up(
        *read_feed_streams(spark, data_dir)
    )
