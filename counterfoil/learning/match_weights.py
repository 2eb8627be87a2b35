"""Unsupervised estimation of match weights for agreement on invoice number, date and total.

Fits a Fellegi-Sunter model by expectation-maximisation (EM) over all ledger-portal invoice pairs with
the same supplier and month. Pairs are counted rather than materialised with a cross join, since a
supplier with a million invoices a month would produce 10^12 of them.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import compress, product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, grouping

from counterfoil.functions.dates import month_index
from counterfoil.operators.frames import create_local_df
from counterfoil.operators.staging import in_ledger, is_portal_row
from counterfoil.plans.feeds import load_invoices
from counterfoil.storage.scratch import scratch_scope
from counterfoil.storage.tables import Warehouse

# Maps each agreement flag to the column it compares.
AGREEMENT_FLAGS = {
    "same_number": "number",
    "same_date": "invoice_date",
    "same_total": "total",
}
ITERATIONS = 20
_EPSILON = 0.000001

AgreementPattern = tuple[bool, ...]


def count_patterns(invoices: DataFrame) -> dict[AgreementPattern, int]:
    """Count the candidate pairs for each agreement pattern, omitting patterns that never occur.

    The number of pairs that agree on at least a given set of fields is the ledger count times the portal
    count, summed over the values of those fields. Grouping sets compute this for all eight field subsets
    at once, and inclusion-exclusion converts these "at least" counts into exact counts.
    """
    patterns = list(product((True, False), repeat=len(AGREEMENT_FLAGS)))
    grouping_sets = [
        ["gstin", "month", *compress(AGREEMENT_FLAGS.values(), pattern)]
        for pattern in patterns
    ]
    group_counts = (
        invoices.withColumn("month", month_index("invoice_date"))
        .groupingSets(grouping_sets, *grouping_sets[0])
        .agg(
            *(
                (grouping(field) == 0).alias(flag)
                for flag, field in AGREEMENT_FLAGS.items()
            ),
            (
                count_if(in_ledger()).cast("decimal(18,0)") * count_if(is_portal_row())
            ).alias("combinations"),
        )
    )
    at_least_counts = {
        row[:-1]: int(row[-1])
        for row in group_counts.groupBy(*AGREEMENT_FLAGS)
        .agg(F.sum("combinations"))
        .collect()
    }

    def count_exact(pattern: AgreementPattern) -> int:
        supersets = (
            other
            for other in at_least_counts
            if all(other_flag >= flag for other_flag, flag in zip(other, pattern))
        )
        return sum(
            (-1) ** (sum(other) - sum(pattern)) * at_least_counts[other]
            for other in supersets
        )

    return {pattern: count for pattern in patterns if (count := count_exact(pattern))}


@dataclass(frozen=True)
class Mixture:
    """Model parameters: the match prior, and each flag's m-probability (matches) and u-probability (non-matches)."""

    match_share: float = 0.1
    in_matches: tuple[float, ...] = (0.9,) * len(AGREEMENT_FLAGS)
    in_others: tuple[float, ...] = (0.1,) * len(AGREEMENT_FLAGS)

    def posterior(self, pattern: AgreementPattern) -> tuple[float, float]:
        """Return the posterior match and non-match probabilities for a pair with this agreement pattern."""
        joint_match, joint_non_match = (
            prior
            * math.prod(
                prob if flag else 1 - prob for flag, prob in zip(pattern, flag_probs)
            )
            for prior, flag_probs in (
                (self.match_share, self.in_matches),
                (1 - self.match_share, self.in_others),
            )
        )
        return joint_match / (joint_match + joint_non_match), joint_non_match / (
            joint_match + joint_non_match
        )

    def refitted(self, counts: Mapping[AgreementPattern, int]) -> "Mixture":
        """Return the updated mixture after one EM iteration."""

        def clipped_ratio(numerator: float, denominator: float) -> float:
            return min(max(numerator / denominator, _EPSILON), 1 - _EPSILON)

        def estimate_flag_probs(
            weights: Mapping[AgreementPattern, float],
        ) -> tuple[float, ...]:
            flag_weights = (
                sum(weights[pattern] for pattern in weights if pattern[i])
                for i in range(len(AGREEMENT_FLAGS))
            )
            return tuple(
                clipped_ratio(weight, sum(weights.values())) for weight in flag_weights
            )

        matches, non_matches = (
            {p: count * self.posterior(p)[component] for p, count in counts.items()}
            for component in (0, 1)
        )
        return Mixture(
            clipped_ratio(sum(matches.values()), sum(counts.values())),
            estimate_flag_probs(matches),
            estimate_flag_probs(non_matches),
        )


def fit_mixture(
    counts: Mapping[AgreementPattern, int], iterations: int = ITERATIONS
) -> Mixture:
    """Fit the seven model parameters by EM. The pattern counts are sufficient statistics for the fit."""
    mixture = Mixture()
    for _ in range(iterations if counts else 0):
        mixture = mixture.refitted(counts)
    return mixture


@scratch_scope()
def learned_match_weights(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate the match probability of each agreement pattern over invoice number, date and total."""
    counts = count_patterns(load_invoices(spark, data_dir))
    mixture = fit_mixture(counts)
    parameters = [
        ("match_share", mixture.match_share),
        *(
            (f"{flag}_in_matches", m_prob)
            for flag, m_prob in zip(AGREEMENT_FLAGS, mixture.in_matches)
        ),
        *(
            (f"{flag}_in_others", u_prob)
            for flag, u_prob in zip(AGREEMENT_FLAGS, mixture.in_others)
        ),
    ]
    Warehouse(spark, out_dir).store(
        "match_weights",
        create_local_df(spark, parameters, "parameter string, value double"),
    )
    rows = [
        (*pattern, count, mixture.posterior(pattern)[0])
        for pattern, count in counts.items()
    ]
    flags_ddl = ", ".join(f"{flag} boolean" for flag in AGREEMENT_FLAGS)
    return create_local_df(
        spark, rows, f"{flags_ddl}, pair_count bigint, match_probability double"
    )
