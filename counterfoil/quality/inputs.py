"""Validation and profiling of the raw feeds, to review before relying on a run's results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    inline,
    length,
    lit,
    struct,
    when,
)

from counterfoil.functions.amounts import sum_or_zero
from counterfoil.functions.text import strip
from counterfoil.operators.frames import create_local_df, union_all
from counterfoil.operators.staging import ROW_IDS
from counterfoil.operators.validation import raise_if_unreadable, unreadable_rows
from counterfoil.plans.loading import QUARANTINED_ROWS
from counterfoil.schemas import FEEDS
from counterfoil.sources.tables import read_feeds
from counterfoil.storage.tables import Warehouse


def quarantine_bad_rows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Quarantine rows whose date or amount cannot be parsed, and list each invalid field with the reason.

    With ``strict``, any such row raises an error after the quarantine table has been written.
    """
    rejected = union_all(map(unreadable_rows, read_feeds(spark, data_dir), FEEDS))
    quarantined = Warehouse(spark, out_dir).store(QUARANTINED_ROWS, rejected)
    if strict:
        raise_if_unreadable(quarantined)
    return quarantined.select(
        "feed", coalesce(*ROW_IDS.values()).alias("row_id"), inline("problems")
    )


def profile_text_columns(df: DataFrame) -> DataFrame:
    """Return one row per string column with null, blank and padded counts and statistics on its stripped values.

    All columns are profiled in one pass, and partial aggregation collapses frequent values before the shuffle.
    """
    string_cols = [name for name, dtype in df.dtypes if dtype == "string"]
    unpivoted = df.unpivot([], string_cols, "field_name", "raw").withColumn(
        "value", strip("raw")
    )
    value_counts = unpivoted.groupBy("field_name", "value").agg(
        count("*").alias("rows"), count_if(col("raw") != col("value")).alias("padded")
    )
    # Add a placeholder row per column so that every column is reported even if the table is empty.
    placeholder_rows = create_local_df(
        df.sparkSession, zip(string_cols), "field_name string"
    )

    value = col("value")
    is_non_blank = value != ""
    most_frequent = F.min(
        when(is_non_blank, struct((-col("rows")).alias("negated"), value))
    )
    return (
        union_all([value_counts, placeholder_rows])
        .groupBy("field_name")
        .agg(
            sum_or_zero("rows", value.isNull()).alias("null_count"),
            sum_or_zero("rows", value == "").alias("blank_count"),
            sum_or_zero("padded", is_non_blank).alias("padded_count"),
            count_if(is_non_blank).alias("distinct_count"),
            coalesce(F.max(length(value)), lit(0)).cast("bigint").alias("max_length"),
            most_frequent["value"].alias("top_value"),
            coalesce(-most_frequent["negated"], lit(0)).alias("top_count"),
        )
    )


def feed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every text column of both raw feeds to detect changes in the exports before reconciliation."""
    feeds = zip(FEEDS, read_feeds(spark, data_dir))
    return union_all(
        profile_text_columns(df).select(lit(feed).alias("feed"), "*")
        for feed, df in feeds
    )
