"""Export folders archived as a table, one row per file, to avoid storing millions of small files."""

from collections.abc import Iterator
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from counterfoil.operators.frames import flat_map_rows
from counterfoil.sources.tables import read_table
from counterfoil.storage import files
from counterfoil.storage.scratch import new_folder


def _restore_file(
    file_path: str, modified_at: datetime, content: bytes, folder: str
) -> Iterator[tuple[str]]:
    if {"", ".", ".."} & set(file_path.split("/")):
        raise ValueError(
            f"archived path {file_path!r} does not name a file inside its folder"
        )
    files.write_file(f"{folder}/{file_path}", content, modified_at)
    yield (file_path,)


def restore_files(archive: DataFrame, folder: str) -> int:
    """Write each row's ``content`` to its ``file_path`` under ``folder`` on the executors; return the file count."""
    folder = files.qualify_uri(archive.sparkSession, folder)
    files.make_folder(folder)
    restore = partial(_restore_file, folder=folder)
    return flat_map_rows(
        archive.select("file_path", "modified_at", "content"),
        restore,
        "file_path string",
    ).count()


def restore_feed(spark: SparkSession, folder: str, feed: str) -> str:
    """Restore a feed's archive from a data folder into a new export folder, and return its path."""
    export_folder = new_folder(spark, f"{feed}-exports")
    restore_files(read_table(spark, folder, f"{feed}_files"), export_folder)
    return export_folder
