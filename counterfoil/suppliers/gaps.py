"""Monthly gaps between ledger and portal totals per supplier."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, row_number

from counterfoil.functions.dates import month_index, month_start
from counterfoil.operators.detail import is_excluded_from_report
from counterfoil.operators.matching import open_invoices
from counterfoil.operators.staging import signed_total
from counterfoil.operators.summaries import aggregate_supplier_months
from counterfoil.plans.feeds import load_invoices
from counterfoil.storage.scratch import materialize


def compute_running_gaps(invoices: DataFrame) -> DataFrame:
    """Compute the gap, cumulative gap and rolling gap over three calendar months, per tax id and month."""
    supplier_window = Window.partitionBy("gstin").orderBy(month_index("month_start"))
    return (
        aggregate_supplier_months(invoices)
        .select("gstin", "month_start", "ledger_total", "portal_total")
        .withColumn("gap", col("ledger_total") - col("portal_total"))
        .withColumns(
            {
                "running_gap": F.sum("gap").over(
                    supplier_window.rangeBetween(Window.unboundedPreceding, 0)
                ),
                "three_month_gap": F.sum("gap").over(
                    supplier_window.rangeBetween(-2, 0)
                ),
            }
        )
    )


def supplier_running_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each supplier's cumulative gap: timing differences net to zero, while real discrepancies persist."""
    return compute_running_gaps(load_invoices(spark, data_dir))


def get_top_gaps(unmatched: DataFrame, top: int) -> DataFrame:
    """Return each month's ``top`` tax ids by absolute gap, with their cumulative share of the month's absolute gaps.

    Spark keeps only each task's top rows per month before it shuffles for the ranking.
    """
    gaps = unmatched.groupBy(
        month_start("invoice_date").alias("month_start"), "gstin"
    ).agg(F.sum(signed_total()).alias("gap"))
    gaps = materialize(gaps.filter(col("gap") != 0).withColumn("size", F.abs("gap")))
    month_window = Window.partitionBy("month_start")
    rank = row_number().over(month_window.orderBy(desc("size"), "gstin"))
    top_gaps = gaps.withColumn("position", rank).filter(col("position") <= top)
    monthly_totals = gaps.groupBy("month_start").agg(F.sum("size").alias("month_size"))
    return top_gaps.join(monthly_totals, "month_start").select(
        "month_start",
        col("position").cast("bigint"),
        "gstin",
        "gap",
        (
            F.sum("size").over(month_window.orderBy("position")) / col("month_size")
        ).alias("cumulative_share"),
    )


def get_top_gap_suppliers(
    spark: SparkSession, data_dir: str, top: int = 10
) -> DataFrame:
    """List the suppliers with the largest gaps in each month of the unmatched report, to prioritize follow-up."""
    return get_top_gaps(
        open_invoices(load_invoices(spark, data_dir)).filter(
            ~is_excluded_from_report()
        ),
        top,
    )
