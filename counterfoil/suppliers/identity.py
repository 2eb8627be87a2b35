"""Supplier master data from the ledger: canonical names, missing tax id recovery and entity resolution.

All entries are used, including unparseable and duplicate ones, since each is evidence that
a name and a tax id belong together.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    explode,
    length,
    lit,
    max_by,
    struct,
)

from counterfoil.functions.tax_ids import holder
from counterfoil.functions.text import fold, fold_or_null, is_missing, trigrams
from counterfoil.operators.components import connected_components
from counterfoil.operators.frames import filter_without_pushdown
from counterfoil.operators.joins import join_lookup
from counterfoil.operators.similarity import find_similar_sets
from counterfoil.operators.staging import stage_ledger
from counterfoil.sources.tables import read_entries
from counterfoil.storage.scratch import materialize

MIN_COMPARABLE_NAME_LENGTH = 5


def select_canonical_names(entries: DataFrame) -> DataFrame:
    """Return the most frequent name, the latest name and the number of distinct spellings per tax id."""
    named_entries = stage_ledger(entries).filter(
        ~is_missing("gstin") & ~is_missing("supplier")
    )
    name_variants = named_entries.groupBy("gstin", "supplier").agg(
        count("*").alias("uses"),
        F.max(struct("received_at", "entry_id")).alias("last_use"),
    )
    return name_variants.groupBy("gstin").agg(
        F.min(struct(-col("uses"), "supplier"))["supplier"].alias("main_name"),
        F.max("uses").alias("main_count"),
        max_by("supplier", "last_use").alias("latest_name"),
        count("*").alias("spellings"),
        F.sum("uses").alias("entry_count"),
    )


def build_supplier_name_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select one canonical name per tax id, so that a supplier's totals are not split by spelling."""
    return select_canonical_names(read_entries(spark, data_dir))


def _count_name_variants(entries: DataFrame) -> DataFrame:
    """Count entries per tax id and spelling, then normalize only those distinct spellings into ``name``."""
    with_tax_id = stage_ledger(entries).filter(~is_missing("gstin"))
    variant_counts = with_tax_id.groupBy("gstin", "supplier").agg(
        count("*").alias("uses")
    )
    return variant_counts.select(
        "gstin", fold_or_null("supplier").alias("name"), "uses"
    )


def propose_tax_ids(entries: DataFrame) -> DataFrame:
    """For each entry without a tax id, propose the most frequent one among entries with the same normalized name."""
    candidate_counts = (
        _count_name_variants(entries)
        .dropna()
        .groupBy("name", "gstin")
        .agg(F.sum("uses").alias("votes"))
    )
    top_candidates = candidate_counts.groupBy("name").agg(
        F.min(struct(-col("votes"), "gstin"))["gstin"].alias("proposed_gstin"),
        F.max("votes").alias("votes"),
        F.sum("votes").alias("witness_count"),
    )
    missing_tax_id = stage_ledger(entries).filter(is_missing("gstin"))
    proposals = join_lookup(
        missing_tax_id.select("entry_id", fold_or_null("supplier").alias("name")),
        top_candidates,
        ["name"],
    )
    return proposals.drop("name").fillna(0, ["votes", "witness_count"])


def recover_missing_tax_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose a tax id for each ledger entry that lacks one, with the number of supporting entries."""
    return propose_tax_ids(read_entries(spark, data_dir))


def cluster_tax_ids(entries: DataFrame) -> DataFrame:
    """Cluster the tax ids that share a normalized name or a holder, directly or transitively.

    Ids that share a match key are each linked to the smallest of them rather than pairwise, so
    the number of edges stays linear even when very many ids use the same name.
    """
    match_keys = array(
        concat(lit("name "), "name"), concat(lit("holder "), holder("gstin"))
    )
    keyed_ids = materialize(
        _count_name_variants(entries)
        .select("gstin", explode(match_keys).alias("trait"))
        .distinct()
    )
    min_ids = keyed_ids.dropna().groupBy("trait").agg(F.min("gstin").alias("b"))
    edges = join_lookup(
        keyed_ids.withColumnRenamed("gstin", "a").dropna(), min_ids, ["trait"]
    ).filter(col("a") != col("b"))

    components = connected_components(edges).withColumnRenamed("node", "gstin")
    clusters = components.groupBy("component").agg(
        F.min("gstin").alias("least"), count("*").alias("size")
    )
    return (
        keyed_ids.select("gstin")
        .distinct()
        .join(join_lookup(components, clusters, ["component"]), "gstin", "left")
        .select(
            "gstin",
            coalesce("least", "gstin").alias("cluster_gstin"),
            coalesce("size", lit(1)).alias("cluster_size"),
        )
    )


def supplier_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the tax ids, such as branches and mistyped ids, that the ledger treats as a single supplier."""
    return cluster_tax_ids(read_entries(spark, data_dir))


def find_similar_names(entries: DataFrame, min_similarity: float) -> DataFrame:
    """Find all pairs of normalized names whose trigram similarity is at least ``min_similarity``."""
    names = (
        entries.select("supplier")
        .dropna()
        .distinct()
        .select(fold("supplier").alias("id"))
        .distinct()
    )
    comparable = filter_without_pushdown(
        names, length("id") >= MIN_COMPARABLE_NAME_LENGTH
    )
    pairs = find_similar_sets(
        comparable.withColumn("tokens", trigrams("id")), min_similarity
    )
    return pairs.toDF("name_a", "name_b", "similarity")


def find_similar_supplier_names(
    spark: SparkSession, data_dir: str, min_similarity: float = 0.75
) -> DataFrame:
    """List pairs of supplier names similar enough that one is probably a misspelling of the other."""
    return find_similar_names(read_entries(spark, data_dir), min_similarity)
