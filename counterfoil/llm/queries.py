"""One job per corpus operator, each run on a directory of ``documents``, ``labels``, ``embeddings`` and ``pages``."""

import warnings

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, sha2, size

from counterfoil.llm.corpus import read_corpus_table
from counterfoil.llm.mixing import plan_mix, cyclic_weights
from counterfoil.llm.near_duplicates import MinHash, cluster_near_duplicates
from counterfoil.llm.pieces import encode_pieces, tokenizer_path, with_digests
from counterfoil.llm.pseudonyms import find_and_pseudonymize
from counterfoil.llm.quality_classifier import fit_quality_classifier
from counterfoil.llm.quality_rules import evaluate_documents
from counterfoil.llm.repeated_spans import remove_repeated_spans
from counterfoil.llm.token_counts import count_tokens
from counterfoil.llm.top_k import quantize, top_k_search
from counterfoil.llm.warc import build_page_index, read_warc, write_warc
from counterfoil.storage.scratch import new_folder

PIECE_MODEL = "piece_bpe_32k.model"
SOURCE_WEIGHTS = (1, 2, 3)

# Spark redacts config keys containing "secret" from its logs.
SECRET_CONFIG_KEY = "spark.counterfoil.pseudonymSecret"


def get_pseudonym_secret(spark: SparkSession) -> str:
    """Return the session's pseudonymization secret, falling back to a public value that is only safe for testing."""
    secret = spark.conf.get(SECRET_CONFIG_KEY, None)
    if not secret:
        warnings.warn(
            f"{SECRET_CONFIG_KEY} is not set, so anyone can reverse these pseudonyms",
            stacklevel=2,
        )
    return secret or "public trial value"


def _read_documents(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    return read_corpus_table(spark, folder, "documents", "doc_id", "text", *columns)


def _is_holdout() -> Column:
    return crc32(col("doc_id").cast("string")) % 3 == 1


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a classifier trained on two thirds of the quality labels."""
    docs = _read_documents(spark, data_dir)
    labels = read_corpus_table(spark, data_dir, "labels", "doc_id", "quality").toDF(
        "doc_id", "label"
    )
    scored = fit_quality_classifier(docs, labels.filter(~_is_holdout())).score(docs)
    predicted = (col("score") >= 0.5).cast("int")
    return scored.select(
        "doc_id", _is_holdout().alias("held_out"), "score", predicted.alias("predicted")
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every 20th embedding, with components quantized to 1/64."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize(col("embedding"), 64).alias("vector")
    )
    return top_k_search(vectors.filter(col("vec_id") % 20 == 0), vectors, k=20)


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the tokens in each document and flag documents that exceed a 4,096-token context window."""
    counts = count_tokens(
        _read_documents(spark, data_dir), tokenizer_path(PIECE_MODEL, tokenizer_dir)
    )
    return counts.withColumn("over_limit", col("n_tokens") > 4096)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using an 85% similarity threshold on five-word shingles."""
    return cluster_near_duplicates(
        _read_documents(spark, data_dir), MinHash(percent=85)
    )


def pseudonymized_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the PII in each document with format-preserving pseudonyms."""
    return find_and_pseudonymize(
        _read_documents(spark, data_dir), get_pseudonym_secret(spark)
    )


def archived_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC files with payload deduplication, then read them back and return the page index."""
    archive_dir = out_dir or new_folder(spark, "archives")
    write_warc(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    return build_page_index(read_warc(spark, archive_dir))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document against the base quality rule and the thresholds for its language and source."""
    return evaluate_documents(_read_documents(spark, data_dir, "lang", "source"))


def piece_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, and return SHA-256 digests of its token ids and decoded text."""
    encoded = encode_pieces(
        _read_documents(spark, data_dir),
        tokenizer_path(PIECE_MODEL, tokenizer_dir),
        decode=True,
    )
    return with_digests(encoded).select(
        "doc_id", "n_tokens", "ids_sha256", "decoded_sha256"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a corpus-sized data mix with source weights cycling through 1, 2 and 3, and at most three repeats."""
    return plan_mix(
        _read_documents(spark, data_dir, "source"), cyclic_weights(SOURCE_WEIGHTS)
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every 200-byte substring that occurs more than once, and summarize the result per document."""
    return remove_repeated_spans(_read_documents(spark, data_dir), length=200).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )
