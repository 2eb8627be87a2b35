"""Predict, at booking time, the risk that the portal will not confirm an invoice by its due time.

The strongest predictor is the supplier's filing history. The model therefore consists of a table of past
outcome counts and a logistic regression that combines the target-encoded history with entry-level features.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    lit,
    log,
    log1p,
    month,
    unix_micros,
    when,
)

from counterfoil.functions.dates import delay_days, utc_midnight
from counterfoil.functions.numbers import number_layout
from counterfoil.functions.tax_ids import tax_id_status
from counterfoil.learning.classifier import (
    fit_and_save,
    count_labels,
    evaluate_scores,
    with_score,
)
from counterfoil.operators.confirmation import with_confirmation
from counterfoil.operators.joins import join_lookup
from counterfoil.operators.staging import clean_feeds
from counterfoil.sources.batches import between
from counterfoil.sources.tables import read_feeds
from counterfoil.storage.scratch import materialize, scratch_scope
from counterfoil.storage.tables import Warehouse

# Lookback window for a supplier's recent history: entries due within this many days before the cutoff.
RECENT_DAYS = 120

# Smoothing pseudo-count: with this many outcomes, a scope's observed rate has the same weight as its prior.
_PRIOR_WEIGHT = 4

_HISTORY_SCOPES = ("supplier", "recent", "layout")


def _build_features(base_rate: float) -> dict[str, Column]:
    def smoothed_rate(scope: str, prior: Column | float) -> Column:
        return (col(f"{scope}_overdue") + _PRIOR_WEIGHT * prior) / (
            col(f"{scope}_entries") + _PRIOR_WEIGHT
        )

    def log_odds(probability: Column) -> Column:
        return log((probability + 1e-6) / (1 - probability + 1e-6))

    supplier_rate = smoothed_rate("supplier", base_rate)
    features = {
        "supplier_risk": log_odds(supplier_rate),
        "recent_risk": log_odds(smoothed_rate("recent", supplier_rate)),
        "layout_risk": log_odds(smoothed_rate("layout", supplier_rate)),
        "new_supplier": col("supplier_entries") == 0,
        "new_layout": col("layout_entries") == 0,
        "bad_tax_id": tax_id_status("gstin") != "valid",
        "dated_ahead": delay_days() < 0,
        "log_booking_delay": log1p(F.abs(delay_days())),
        "month_of_quarter": (month("invoice_date") - 1) % 3,
    }
    return {name: value.cast("double") for name, value in features.items()}


class FilingRiskModel:
    """A model persisted in ``model_dir``: ``fit`` writes the artifacts, and ``predict`` uses no other state."""

    def __init__(self, spark: SparkSession, model_dir: str):
        model_store = Warehouse(spark, model_dir)
        self._outcomes = model_store.table("outcomes")
        self._weights = model_store.path("weights")

    def fit(self, history: DataFrame, cutoff: date) -> None:
        """Train on cleaned ledger rows due before ``cutoff``, where ``label`` is true for overdue entries."""
        is_recent = col("due_at") >= utc_midnight(cutoff - timedelta(days=RECENT_DAYS))
        scope_filters = {
            "supplier": lit(True),
            "recent": is_recent,
            "layout": lit(True),
        }
        indicators = {
            f"{scope}_entries": in_scope for scope, in_scope in scope_filters.items()
        }
        indicators |= {
            f"{scope}_overdue": in_scope & col("label")
            for scope, in_scope in scope_filters.items()
        }
        grouped = history.groupBy("gstin", number_layout("number").alias("layout"))
        self._outcomes.replace(
            grouped.agg(
                *(
                    count_if(indicator).alias(name)
                    for name, indicator in indicators.items()
                )
            )
        )
        if all(count_labels(history)):
            # Subtract each entry's own outcome from its history counts to avoid target leakage.
            leave_one_out_counts = {
                name: col(name) - indicator.cast("int")
                for name, indicator in indicators.items()
            }
            features = _build_features(self._base_rate()[0])
            train_df = (
                self._with_records(history)
                .withColumns(leave_one_out_counts)
                .withColumns(features)
            )
            fit_and_save(
                materialize(train_df.select("label", *features)),
                features,
                self._weights,
            )

    def predict(self, entries: DataFrame) -> DataFrame:
        """Add a ``score`` column to cleaned ledger rows with the probability of becoming overdue."""
        base_rate, has_weights = self._base_rate()
        if not has_weights:
            return entries.withColumn("score", lit(base_rate))
        features = _build_features(base_rate)
        scored_df = with_score(
            self._with_records(entries).withColumns(features), features, self._weights
        )
        return scored_df.select(*entries.columns, "score")

    def _base_rate(self) -> tuple[float, bool]:
        """Return the Laplace-smoothed overdue rate (0.5 with no entries) and whether both classes are present."""
        entry_count, overdue_count = (
            self._outcomes.read()
            .agg(F.sum("layout_entries"), F.sum("layout_overdue"))
            .first()
        )
        entry_count = entry_count or 0
        overdue_count = overdue_count or 0
        return (overdue_count + 1) / (entry_count + 2), 0 < overdue_count < entry_count

    def _with_records(self, entries: DataFrame) -> DataFrame:
        outcomes = self._outcomes.read()
        count_cols = [
            f"{scope}_{metric}"
            for scope in _HISTORY_SCOPES
            for metric in ("entries", "overdue")
        ]
        supplier_cols = [name for name in count_cols if not name.startswith("layout")]
        supplier_counts = outcomes.groupBy("gstin").agg(
            *(F.sum(name).alias(name) for name in supplier_cols)
        )
        enriched_df = join_lookup(
            entries.withColumn("layout", number_layout("number")),
            supplier_counts,
            ["gstin"],
        )
        return join_lookup(
            enriched_df, outcomes.drop(*supplier_cols), ["gstin", "layout"]
        ).fillna(0, count_cols)


@scratch_scope()
def score_new_entries(
    clean_rows: DataFrame, cutoff: date, warehouse: Warehouse
) -> DataFrame:
    """Train on outcomes known at ``cutoff``, score the entries received since, and write the scores and metrics."""
    clean_rows = materialize(clean_rows)
    entries = materialize(
        with_confirmation(clean_rows).withColumn("label", ~col("confirmed"))
    )
    model = FilingRiskModel(
        clean_rows.sparkSession, warehouse.new_folder("filing_risk_model")
    )
    # A label depends only on rows received by its due time, so no data after the cutoff leaks into training.
    model.fit(between(entries, None, cutoff, "due_at"), cutoff)

    max_received_micros = lit(
        clean_rows.agg(unix_micros(F.max("received_at"))).first()[0]
    ).cast("bigint")
    observed_label = when(unix_micros("due_at") < max_received_micros, col("label"))
    scored_df = model.predict(between(entries, cutoff, None))
    scored_df = scored_df.select(
        col("row_id").alias("entry_id"), "gstin", "score", observed_label.alias("label")
    )
    scored_df = warehouse.store("filing_risks", scored_df)
    warehouse.store("filing_risk_quality", evaluate_scores(scored_df))
    return scored_df.select("entry_id", "gstin", col("score").alias("risk"))


def learned_filing_risk(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: date = date(2025, 1, 1),
) -> DataFrame:
    """Score each recent entry's risk of not appearing on the portal within 60 days, so that payment can be held."""
    return score_new_entries(
        clean_feeds(*read_feeds(spark, data_dir)), cutoff, Warehouse(spark, out_dir)
    )
