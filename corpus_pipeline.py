"""Pipeline from raw documents to training tokens: filter, deduplicate, pseudonymize, mix and encode.

Each stage takes ``(spark, docs, data_dir)`` and processes the full output of the previous stage. Every stage except the
last preserves its input columns, including any extra ones. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from counterfoil.llm.corpus import read_corpus_table, store_result
from counterfoil.llm.mixing import mix_documents, cyclic_weights
from counterfoil.llm.near_duplicates import MinHash, drop_near_duplicates
from counterfoil.llm.pieces import encode_pieces, tokenizer_path, with_digests
from counterfoil.llm.pseudonyms import pseudonymize_documents
from counterfoil.llm.quality_rules import filter_documents
from counterfoil.llm.queries import PIECE_MODEL, SOURCE_WEIGHTS, get_pseudonym_secret


def apply_quality_rules(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop null, empty, short and repetitive texts, as well as outliers within each language and source."""
    return filter_documents(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep one row, with the smallest id, per cluster of near-duplicates (80% similarity on five-word shingles)."""
    return drop_near_duplicates(docs, MinHash(percent=80, shingle_words=5))


def pseudonymize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data with pseudonyms of the same length, preserving all rows and null texts."""
    return pseudonymize_documents(docs, get_pseudonym_secret(spark))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Resample each source, including the null source, to its target share of words. Repeated rows keep their id."""
    return mix_documents(docs, cyclic_weights(SOURCE_WEIGHTS))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Compute token ids, byte spans and round-trip digests for each row. A null text produces no tokens."""
    return with_digests(encode_pieces(docs, tokenizer_path(PIECE_MODEL), decode=True))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", remove_near_duplicates),
    ("pseudonyms", pseudonymize),
    ("source_mix", mix_sources),
    ("sentencepiece", encode),
]


def _run_stages(spark: SparkSession, data_dir: str, stages: list) -> DataFrame:
    if not stages:
        return read_corpus_table(spark, data_dir, "documents")
    *upstream_stages, (_, last_stage) = stages
    return store_result(
        lambda: last_stage(
            spark, _run_stages(spark, data_dir, upstream_stages), data_dir
        )
    )


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in a data directory.

    Each stage's output is written to Parquet, read back, and deleted once the next stage's output is written. The
    shared directory therefore holds at most two outputs at a time, and only the tokens when the run finishes.
    """
    return _run_stages(spark, sf_dir, STAGES)
