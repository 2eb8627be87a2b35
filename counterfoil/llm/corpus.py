"""Shared helpers for the corpus operators: table I/O, the word pattern, and row keys for joining results back.

Operators work on narrow rows that carry a ``row_key`` instead of the document. The key hashes the whole
row, so it remains valid when ``doc_id`` is null or duplicated, and only exact duplicate rows share a key.
The caller's columns are packed into one struct to avoid name collisions with an operator's own columns.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    struct,
    to_json,
    xxhash64,
)

from counterfoil.operators.joins import join_lookup
from counterfoil.session import configured
from counterfoil.sources.tables import repartition_small_scan
from counterfoil.storage.scratch import materialize, materialize_and_clean_up

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_KEY_TYPE = "struct<doc_id: bigint, content: bigint>"
ROW_KEY_SCHEMA = f"row_key {_KEY_TYPE}"

_MAX_BROADCAST_ROWS = 100_000


def read_corpus_table(
    spark: SparkSession, folder: str, name: str, *columns: str
) -> DataFrame:
    """Read the given columns (all by default) of ``<name>.parquet`` from any file system that Spark supports."""
    return repartition_small_scan(
        spark.read.parquet(f"{folder}/{name}.parquet")
    ).select(*columns or "*")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to bigint."""
    return col("doc_id").cast("bigint").alias("doc_id")


def row_key(docs: DataFrame) -> Column:
    """Build a non-null key from the document id and a hash of the whole row.

    The key is cast to the type of a materialised key, whose fields are nullable. Otherwise a join between the two
    would add an implicit cast and reshuffle rows that are already partitioned by the key.
    """
    non_text_columns = [
        "`" + name.replace("`", "``") + "`" for name in docs.columns if name != "text"
    ]
    return (
        struct(doc_id(), xxhash64("text", to_json(struct(*non_text_columns))))
        .cast(_KEY_TYPE)
        .alias("row_key")
    )


def pack_rows(docs: DataFrame) -> DataFrame:
    """Pack each document into its ``row_key`` and a ``row`` struct. Unpack with ``select("row.*")``."""
    return docs.select(row_key(docs), struct("*").alias("row"))


def store(rows: DataFrame) -> DataFrame:
    """Write rows to the shared folder and read them back, and let Spark free the shuffle files that led to them."""
    with configured(
        rows.sparkSession,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
    ):
        return materialize(rows)


def store_result(func: Callable[..., DataFrame], *args: object) -> DataFrame:
    """Materialise the result of ``func(*args)`` and delete the intermediate tables that it wrote."""
    return materialize_and_clean_up(lambda: func(*args), store)


def join_lookup_table(
    rows: DataFrame, lookup: DataFrame, on: list[str], how: str = "left"
) -> DataFrame:
    """Join a narrow, materialised lookup table with unique keys: broadcast if its row count is small, else shuffle."""
    return join_lookup(
        rows,
        broadcast(lookup) if lookup.count() <= _MAX_BROADCAST_ROWS else lookup,
        on,
        how,
    )
