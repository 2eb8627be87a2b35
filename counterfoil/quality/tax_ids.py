"""Data quality checks for missing or invalid supplier tax ids, which prevent invoices from matching."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    length,
    levenshtein,
    struct,
)

from counterfoil.functions.tax_ids import TAX_ID_LENGTH, tax_id_status
from counterfoil.functions.text import fold
from counterfoil.operators.joins import SEARCH_KEY, tiled_join, filter_to_shared_keys
from counterfoil.operators.number_index import with_edit_keys
from counterfoil.operators.staging import (
    in_ledger,
    is_portal_row,
    union_feeds,
    stage_ledger,
    stage_portal,
)
from counterfoil.sources.tables import read_feeds
from counterfoil.storage.scratch import materialize


def validate_tax_ids(entries: DataFrame, lines: DataFrame) -> DataFrame:
    """Return each distinct tax id in the raw feeds with its row count per feed and its validation ``status``."""
    return (
        union_feeds(stage_ledger(entries), stage_portal(lines), "gstin")
        .groupBy("gstin")
        .agg(
            count_if(is_portal_row()).alias("portal_rows"),
            count_if(in_ledger()).alias("ledger_rows"),
        )
        .withColumn("status", tax_id_status("gstin"))
    )


def tax_id_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the format and check character of every tax id in either feed."""
    return validate_tax_ids(*read_feeds(spark, data_dir))


def propose_valid_ids(validated_ids: DataFrame, max_edits: int) -> DataFrame:
    """Match each invalid id to the nearest valid id within ``max_edits``, breaking ties by highest row count."""
    validated_ids = materialize(
        validated_ids.withColumn("row_count", col("portal_rows") + col("ledger_rows"))
    )
    valid_ids = (
        validated_ids.filter(col("status") == "valid")
        .select("gstin", "row_count")
        .toDF("proposed_gstin", "uses")
    )
    invalid_ids = (
        validated_ids.filter(col("status").isin("bad_shape", "bad_check"))
        .select("gstin", "row_count", fold("gstin").alias("folded"))
        .filter(F.abs(length("folded") - TAX_ID_LENGTH) <= max_edits)
    )
    keyed_dfs = with_edit_keys(invalid_ids, "folded", max_edits), with_edit_keys(
        valid_ids, "proposed_gstin", max_edits
    )
    candidates = tiled_join(*filter_to_shared_keys(*keyed_dfs), [SEARCH_KEY])
    best_match = F.min(struct("edits", -col("uses"), "proposed_gstin"))
    return (
        candidates.withColumn(
            "edits", levenshtein("folded", "proposed_gstin").cast("bigint")
        )
        .filter(col("edits") <= max_edits)
        .groupBy("gstin", "row_count")
        .agg(
            best_match.alias("best"),
            count_distinct("proposed_gstin").alias("candidate_count"),
        )
        .select(
            "gstin", "row_count", "best.proposed_gstin", "best.edits", "candidate_count"
        )
    )


def mistyped_tax_ids(
    spark: SparkSession, data_dir: str, max_edits: int = 2
) -> DataFrame:
    """Suggest the most likely correction for each invalid tax id, chosen from the valid ids in either feed."""
    return propose_valid_ids(validate_tax_ids(*read_feeds(spark, data_dir)), max_edits)
