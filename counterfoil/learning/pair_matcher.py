"""Train a classifier on past review labels to predict whether a ledger entry and a portal line are the same invoice."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    datediff,
    dayofmonth,
    levenshtein,
    lit,
    log1p,
    regexp_replace,
)

from counterfoil.functions.numbers import (
    match_contains,
    numbers_match,
    strip_leading_zeros,
)
from counterfoil.functions.tax_ids import holder
from counterfoil.functions.text import fold, is_missing
from counterfoil.learning.classifier import (
    NEUTRAL_SCORE,
    fit_and_save,
    count_labels,
    evaluate_scores,
    with_score,
)
from counterfoil.operators.joins import join_lookup
from counterfoil.operators.matching import split_sides
from counterfoil.operators.staging import clean_feeds
from counterfoil.sources.batches import between
from counterfoil.sources.tables import read_feeds, read_table
from counterfoil.storage.scratch import materialize, scratch_scope
from counterfoil.storage.tables import Warehouse


def pair_features() -> dict[str, Column]:
    """Return similarity features for a ledger-portal pair, based only on invoice attributes and never on row ids."""

    def get_pair_cols(name: str) -> tuple[Column, Column]:
        return col(f"ledger_{name}"), col(f"portal_{name}")

    def extract_digits(number: Column) -> Column:
        return strip_leading_zeros(regexp_replace(number, "[^0-9]+", ""))

    (ledger_gstin, portal_gstin), (ledger_number, portal_number) = get_pair_cols(
        "gstin"
    ), get_pair_cols("number")
    (ledger_date, portal_date), (ledger_total, portal_total) = get_pair_cols(
        "invoice_date"
    ), get_pair_cols("total")
    days_diff = F.abs(datediff(ledger_date, portal_date))
    amount_diff = F.abs(ledger_total - portal_total)
    edit_distance = levenshtein(fold(ledger_number), fold(portal_number), 2)
    features = {
        "same_tax_id": ledger_gstin == portal_gstin,
        "same_holder": holder(ledger_gstin) == holder(portal_gstin),
        "tax_id_missing": is_missing(ledger_gstin) | is_missing(portal_gstin),
        "same_folded_number": edit_distance == 0,
        "number_nearly_same": edit_distance > 0,
        "number_contained": match_contains(ledger_number, portal_number),
        "digits_end_alike": (extract_digits(ledger_number) != "")
        & extract_digits(portal_number).endswith(extract_digits(ledger_number)),
        "some_rule_holds": numbers_match(ledger_number, portal_number),
        "number_missing": is_missing(ledger_number) | is_missing(portal_number),
        "same_day": days_diff == 0,
        "same_day_of_month": dayofmonth(ledger_date) == dayofmonth(portal_date),
        "log_days_off": log1p(days_diff),
        "same_total": amount_diff <= 1,
        "log_amount_off": log1p(amount_diff),
        "share_of_amount_off": amount_diff
        / (F.abs(ledger_total) + F.abs(portal_total) + 1),
    }
    return {
        name: coalesce(value.cast("double"), lit(0.0))
        for name, value in features.items()
    }


def join_pair_attributes(pairs: DataFrame, clean_rows: DataFrame) -> DataFrame:
    """Join invoice attributes on ``entry_id`` and ``line_id``, dropping pairs with either side missing from ``clean_rows``."""
    ledger, portal = split_sides(clean_rows.drop("received_at"), shared=())
    return join_lookup(
        join_lookup(pairs, ledger, ["entry_id"], "inner"), portal, ["line_id"], "inner"
    )


@scratch_scope()
def score_later_reviews(
    reviews: DataFrame, clean_rows: DataFrame, cutoff: date, warehouse: Warehouse
) -> DataFrame:
    """Train on labelled reviews before ``cutoff``, score reviews on or after it, and write the scores and metrics."""
    features = pair_features()
    examples = (
        join_pair_attributes(reviews, clean_rows)
        .withColumns(features)
        .withColumnRenamed("same_invoice", "label")
    )
    examples = materialize(
        examples.select(
            "review_id", "entry_id", "line_id", "reviewed_at", "label", *features
        )
    )
    train_df = between(examples, None, cutoff, "reviewed_at").filter(
        col("label").isNotNull()
    )
    test_df = between(examples, cutoff, None, "reviewed_at")
    if all(count_labels(train_df)):
        model_dir = warehouse.new_folder("pair_matcher_model")
        fit_and_save(train_df, features, model_dir)
        scored_df = with_score(test_df, features, model_dir)
    else:
        scored_df = test_df.withColumn("score", lit(NEUTRAL_SCORE))
    scored_df = warehouse.store("pair_scores", scored_df.drop(*features))
    warehouse.store("pair_matcher_quality", evaluate_scores(scored_df))
    return scored_df.select("review_id", "entry_id", "line_id", "score")


def learned_pair_matcher(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: date = date(2024, 10, 1),
) -> DataFrame:
    """Predict the match probability of each recently reviewed pair, using a model trained on earlier reviews."""
    reviews = read_table(spark, data_dir, "pair_reviews")
    clean_rows = clean_feeds(*read_feeds(spark, data_dir))
    return score_later_reviews(reviews, clean_rows, cutoff, Warehouse(spark, out_dir))
