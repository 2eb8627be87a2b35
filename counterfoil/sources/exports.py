"""Discover a feed's export files and distribute them across tasks.

Spark's built-in file sources skip empty files and names that start with ``_`` or ``.``, and treat a
subfolder such as ``year=2023`` as a partition. To avoid silently dropping exports, the folder is
listed directly and the listing is then processed as a DataFrame.
"""

import math
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    lit,
    replace,
    substring_index,
    url_decode,
)
from pyspark.sql.streaming import DataStreamReader

from counterfoil import settings
from counterfoil.operators.frames import flat_map_rows, union_all
from counterfoil.storage import files
from counterfoil.storage.scratch import materialize

PORTAL_EXTENSION = ".csv"
LEDGER_EXTENSION = ".xlsx"

# Spreadsheet applications create a lock file with this prefix next to each open document.
LOCK_FILE_PREFIX = "~"

# Estimated cost of opening a file, as the number of bytes that could be decoded in the same time.
_OPEN_COST_BYTES = 16 * 1024


def is_export(file_name: Column, extension: str) -> Column:
    """Check that a file name has the feed's extension (case-sensitive) and is not a lock file."""
    return file_name.endswith(extension) & ~file_name.startswith(LOCK_FILE_PREFIX)


def is_scannable(file_name: Column) -> Column:
    """Check whether Spark's file sources can read a file with this name. Hadoop can't open names with a colon."""
    return ~file_name.rlike("^[_.]|:")


def scan_exports(
    spark: SparkSession,
    reader: DataFrameReader | DataStreamReader,
    folder: str,
    extension: str,
) -> DataFrame:
    """Read a folder's top-level scannable exports, returning the ``list_exports`` columns plus ``content``."""
    folder = files.qualify_uri(spark, folder)
    binary_files = (
        reader.format("binaryFile")
        .schema(
            "path string, modificationTime timestamp, length bigint, content binary"
        )
        .options(recursiveFileLookup=True, pathGlobFilter=f"*{extension}")
        .load(files.escape_glob(folder))
    )
    # Filters on the URL-encoded metadata path are pushed down to the file listing, so other files aren't opened.
    path = url_decode(replace("_metadata.file_path", lit("+"), lit("%2B")))
    file_name = substring_index(path, "/", -1)
    is_top_level = path.endswith(
        concat(lit(f"{files.get_uri_path(folder)}/"), file_name)
    )
    exports = binary_files.filter(
        is_top_level & is_export(file_name, extension) & is_scannable(file_name)
    )
    return exports.select(
        file_name.alias("file_path"),
        col("path").alias("uri"),
        col("length").alias("size_bytes"),
        "content",
    )


def _list_folder_entries(folder: str) -> Iterator[tuple[str, str, int | None]]:
    return (
        (name, f"{folder}/{name}", size)
        for name, size in files.iter_file_entries(folder)
    )


def _resolve_file_size(
    file_path: str, uri: str, size_bytes: int | None
) -> Iterator[tuple[str, str, int]]:
    yield file_path, uri, files.file_size(uri) if size_bytes is None else size_bytes


def list_exports(spark: SparkSession, folder: str, extension: str) -> DataFrame:
    """List a folder's top-level exports as ``file_path`` (the file name), ``uri`` and ``size_bytes``.

    A single task lists the names; any sizes missing from that listing are fetched in parallel.
    The listing is materialized, so files that arrive during a run don't change the input of a retried task.
    """
    folder_df = spark.range(1, numPartitions=1).select(
        lit(files.qualify_uri(spark, folder)).alias("folder")
    )
    schema = "file_path string, uri string, size_bytes bigint"
    exports = flat_map_rows(folder_df, _list_folder_entries, schema).filter(
        is_export(col("file_path"), extension)
    )
    return materialize(
        flat_map_rows(
            exports.repartition(spark.sparkContext.defaultParallelism, "uri"),
            _resolve_file_size,
            schema,
        )
    )


def deal_out(listing: DataFrame) -> DataFrame:
    """Repartition a listing of files or file chunks to bound the total ``size_bytes`` that each task decodes."""
    spark = listing.sparkSession
    row_count, total_bytes = listing.agg(
        count("*"), F.sum(col("size_bytes") + _OPEN_COST_BYTES)
    ).first()
    num_partitions = max(
        math.ceil((total_bytes or 0) / settings.SPLIT_BYTES.of(spark)),
        spark.sparkContext.defaultParallelism,
    )
    return listing.repartition(max(min(num_partitions, row_count), 1))


def union_exports(*dfs: DataFrame) -> DataFrame:
    """Union the rows read from several folders of one feed. Duplicates are kept until deduplication."""
    return union_all(dfs)
