"""Measure each invoice number rule's contribution to matching, to help decide which rules are reliable."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, count_if, greatest, inline, lit, struct

from counterfoil.functions.amounts import sum_or_zero
from counterfoil.functions.numbers import RULES, numbers_agree
from counterfoil.operators.joins import tiled_join
from counterfoil.operators.matching import split_sides
from counterfoil.operators.pair_counts import count_pairs_per_invoice
from counterfoil.plans.feeds import load_invoices
from counterfoil.schemas import LEDGER, BLOCKING_KEYS


def _rule_result_columns() -> dict[str, Column]:
    return {
        f"by_{name}": rule("ledger_number", "portal_number")
        for name, rule in RULES.items()
    }


def evaluate_rules(invoices: DataFrame) -> DataFrame:
    """Evaluate every rule on each ledger-portal pair with the same tax id, date and total.

    Non-matching pairs are included, so the output grows quadratically with block size.
    The tiled join distributes large blocks across the cluster to mitigate skew.
    """
    rule_results = _rule_result_columns()
    return (
        tiled_join(*split_sides(invoices), BLOCKING_KEYS)
        .withColumns(rule_results)
        .select(
            "entry_id",
            "line_id",
            *rule_results,
            greatest(*rule_results).alias("is_match"),
            numbers_agree("ledger_number", "portal_number").alias("review_agrees"),
        )
    )


def measure_rule_impact(invoices: DataFrame) -> DataFrame:
    """For each rule, count the pairs it accepts, the pairs only it accepts, and the ledger invoices that depend on it."""
    pair_counts = count_pairs_per_invoice(invoices, [LEDGER])

    def build_rule_metrics(rule_name: str) -> Column:
        depends_on_rule = col(f"{rule_name}_sole") == col("pair_count")
        return struct(
            lit(rule_name).alias("rule_name"),
            sum_or_zero(f"{rule_name}_accepted").alias("pairs_accepted"),
            sum_or_zero(f"{rule_name}_sole").alias("pairs_sole"),
            count_if(depends_on_rule).alias("invoices_lost"),
            sum_or_zero("total", depends_on_rule).alias("total_lost"),
        )

    return pair_counts.agg(
        array(*map(build_rule_metrics, RULES)).alias("rules")
    ).select(inline("rules"))


def match_rule_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show which number rules accept each candidate pair, to explain why it did or did not match."""
    return evaluate_rules(load_invoices(spark, data_dir))


def match_rule_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the matches and matched amount that would be lost by disabling each number rule."""
    return measure_rule_impact(load_invoices(spark, data_dir))
