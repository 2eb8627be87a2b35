"""Reconciliation reports by period: rollups, ageing and month-end backlog."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bit_count,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    get,
    greatest,
    grouping_id,
    lit,
    sequence,
)

from counterfoil.functions.amounts import sum_or_zero
from counterfoil.functions.dates import fiscal_year, month_index, month_start, utc_day
from counterfoil.functions.tax_ids import region_code
from counterfoil.operators.frames import union_all
from counterfoil.operators.matching import find_earliest_pairs, members, open_invoices
from counterfoil.operators.summaries import aggregate_supplier_months
from counterfoil.plans.feeds import load_invoices
from counterfoil.schemas import FEEDS
from counterfoil.storage.scratch import materialize


def rollup_invoices(invoices: DataFrame) -> DataFrame:
    """Roll up counts and totals by fiscal year, month and supplier region, labelling each level in ``grain``."""
    supplier_months = aggregate_supplier_months(invoices).withColumns(
        {"fiscal_year": fiscal_year("month_start"), "region_code": region_code("gstin")}
    )
    grain = get(lit(["month_region", "month", "year", "all"]), bit_count(grouping_id()))
    count_cols = ("pair_count", "ledger_only", "portal_only")
    total_cols = ("ledger_total", "portal_total")
    return (
        supplier_months.rollup("fiscal_year", "month_start", "region_code")
        .agg(
            grain.alias("grain"),
            count_distinct("gstin").alias("supplier_count"),
            *(F.sum(name).alias(name) for name in (*count_cols, *total_cols)),
        )
        .select(
            "grain",
            "fiscal_year",
            "month_start",
            "region_code",
            *count_cols,
            "supplier_count",
            *total_cols,
        )
    )


def period_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the full reconciliation by month and region, by month, by fiscal year and overall."""
    return rollup_invoices(load_invoices(spark, data_dir))


def age_invoices(invoices: DataFrame, as_of: date) -> DataFrame:
    """Sum invoice totals per feed and tax id into four ageing buckets as of the given date."""
    age = datediff(lit(as_of.isoformat()).cast("date"), "invoice_date")
    buckets = {
        "upto_30": age <= 30,
        "upto_90": age.between(31, 90),
        "upto_180": age.between(91, 180),
        "over_180": age > 180,
    }
    return invoices.groupBy("feed", "gstin").agg(
        count("*").alias("invoice_count"),
        F.min("invoice_date").alias("oldest_date"),
        *(
            sum_or_zero("total", in_bucket).alias(name)
            for name, in_bucket in buckets.items()
        ),
    )


def open_invoice_ageing(
    spark: SparkSession, data_dir: str, as_of: date = date(2025, 3, 31)
) -> DataFrame:
    """Report how long each supplier's open invoices have been outstanding."""
    return age_invoices(open_invoices(load_invoices(spark, data_dir)), as_of)


def backlog_by_month(invoices: DataFrame) -> DataFrame:
    """Count arrived, cleared and outstanding invoices per feed and month, including months with no activity.

    An invoice is cleared once both it and one of its matches have arrived. The backlog is a running sum
    of monthly net changes, which avoids exploding each invoice into one row per outstanding month.
    """
    completed_at = greatest("ledger_received_at", "portal_received_at")
    matches_by_invoice = members(find_earliest_pairs(invoices)).groupBy(
        "feed", "row_id", "total"
    )
    events = union_all(
        [
            invoices.select(
                "feed", "total", col("received_at").alias("at"), lit(1).alias("change")
            ),
            matches_by_invoice.agg(
                F.min(completed_at).alias("at"), lit(-1).alias("change")
            ),
        ]
    )
    monthly_changes = materialize(
        events.groupBy("feed", month_start(utc_day("at")).alias("month_start")).agg(
            count_if(col("change") > 0).alias("arrived"),
            count_if(col("change") < 0).alias("cleared"),
            F.sum(col("change") * col("total")).alias("net_total"),
        )
    )
    calendar = (
        monthly_changes.agg(
            F.min("month_start").alias("first"), F.max("month_start").alias("last")
        )
        .withColumn(
            "step",
            explode(sequence(lit(0), month_index("last") - month_index("first"))),
        )
        .select(
            explode(lit(list(FEEDS))).alias("feed"),
            add_months("first", col("step")).alias("month_start"),
        )
    )
    running_window = Window.partitionBy("feed").orderBy("month_start")
    return (
        calendar.join(monthly_changes, ["feed", "month_start"], "left")
        .fillna(0)
        .withColumn(
            "waiting", F.sum(col("arrived") - col("cleared")).over(running_window)
        )
        .withColumn("waiting_total", F.sum("net_total").over(running_window))
        .drop("net_total")
    )


def month_end_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the count and total amount of each feed's unmatched invoices at each month end."""
    return backlog_by_month(load_invoices(spark, data_dir, "received_at"))
