"""Sketch-based monthly metrics. Each task shuffles one small sketch per month instead of its rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    xxhash64,
)

from counterfoil.functions.dates import delay_days, month_label, month_start
from counterfoil.operators.staging import clean_feeds
from counterfoil.sources.tables import read_feeds
from counterfoil.storage.tables import Warehouse

# 2**14 registers: at most 16 KiB per sketch, and a standard error below 1 percent.
SKETCH_BITS = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def build_monthly_sketches(df: DataFrame) -> DataFrame:
    """Compute row counts and HyperLogLog sketches of invoices and suppliers per feed and month of the cleaned feeds."""
    # Hash the values first because HLL sketches ignore empty strings.
    return df.groupBy("feed", month_label("invoice_date").alias("period")).agg(
        count("*").alias("row_count"),
        hll_sketch_agg(xxhash64("gstin", "number"), SKETCH_BITS).alias("invoices"),
        hll_sketch_agg(xxhash64("gstin"), SKETCH_BITS).alias("suppliers"),
    )


def merge_monthly_sketches(sketches: DataFrame, period: str) -> DataFrame:
    """Merge monthly sketches into one ``period`` per feed without rescanning the source rows."""
    return sketches.groupBy("feed", lit(period).alias("period")).agg(
        F.sum("row_count").alias("row_count"),
        hll_union_agg("invoices").alias("invoices"),
        hll_union_agg("suppliers").alias("suppliers"),
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct invoice and supplier counts from the sketches."""
    return sketches.select(
        "feed",
        "period",
        "row_count",
        hll_sketch_estimate("invoices").alias("invoice_estimate"),
        hll_sketch_estimate("suppliers").alias("supplier_estimate"),
    )


def approx_distinct_invoices(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate each feed's distinct invoices and suppliers per month and overall, from stored monthly sketches."""
    sketches = build_monthly_sketches(clean_feeds(*read_feeds(spark, data_dir)))
    stored_sketches = Warehouse(spark, out_dir).store("monthly_sketches", sketches)
    return estimate_distinct_counts(
        stored_sketches.unionByName(merge_monthly_sketches(stored_sketches, "all"))
    )


def delay_quantiles(df: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 arrival delay in days per feed and month of the cleaned feeds."""
    estimates = df.groupBy(
        "feed", month_start("invoice_date").alias("month_start")
    ).agg(
        count("*").alias("row_count"),
        percentile_approx(
            delay_days(), list(QUANTILES.values()), QUANTILE_ACCURACY
        ).alias("days"),
    )
    return estimates.withColumns(
        {name: col("days")[i] for i, name in enumerate(QUANTILES)}
    ).drop("days")


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how long a month's invoices take to arrive in each feed, to help decide when to close the month."""
    return delay_quantiles(clean_feeds(*read_feeds(spark, data_dir)))
