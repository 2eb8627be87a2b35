"""Detect changes between reconciliation runs, so that users don't have to review the full report again."""

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from counterfoil.operators.dedup import dedup_invoices
from counterfoil.operators.frames import union_all
from counterfoil.operators.matching import union_all_and_open
from counterfoil.schemas import INVOICE_VERSION_KEYS, BLOCKING_KEYS
from counterfoil.session import run_concurrently
from counterfoil.sources.batches import between
from counterfoil.sources.tables import read_feeds


def compare_runs(old_invoices: DataFrame, new_invoices: DataFrame) -> DataFrame:
    """Return the invoices, keyed by feed and number, whose status, tax id, date or total differs between two runs."""
    runs = {"old": old_invoices, "new": new_invoices}
    combined = union_all(
        union_all_and_open(invoices).withColumn("run", lit(run))
        for run, invoices in runs.items()
    )
    states = combined.groupBy("feed", col("invoice_number").alias("invoice_key")).agg(
        *(
            F.max(when(col("run") == run, struct("is_open", *BLOCKING_KEYS))).alias(run)
            for run in runs
        )
    )

    def get_status(run: str) -> Column:
        return (
            when(col(run).isNull(), "absent")
            .when(col(run)["is_open"], "open")
            .otherwise("matched")
        )

    return states.filter(~col("old").eqNullSafe(col("new"))).select(
        "feed",
        "invoice_key",
        coalesce("new.gstin", "old.gstin").alias("gstin"),
        *(get_status(run).alias(f"{run}_status") for run in runs),
        *(col(run)["total"].alias(f"{run}_total") for run in runs),
    )


def run_to_run_changes(
    spark: SparkSession, data_dir: str, previous_run: date = date(2025, 1, 1)
) -> DataFrame:
    """List the invoices that are new, resolved, reopened or modified since a run at midnight UTC on the given date."""

    def load_invoices_before(cutoff: date | None) -> DataFrame:
        feeds = (between(df, None, cutoff) for df in read_feeds(spark, data_dir))
        return dedup_invoices(*feeds, columns=(*INVOICE_VERSION_KEYS, "invoice_number"))

    return compare_runs(
        *run_concurrently(
            spark, [partial(load_invoices_before, end) for end in (previous_run, None)]
        )
    )
