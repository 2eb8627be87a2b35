"""Parquet tables with atomic commits.

Overwriting a Parquet folder deletes the old rows before the new ones exist. Instead, every write
goes to a new folder and is committed by replacing a small pointer file that lists the table's
current folders. A failed job therefore leaves the previous version readable, and a job can read
the table it is overwriting. Concurrent writers are not supported.

A superseded folder is deleted only if this process created it. Folders left by earlier processes
are never deleted, only reported by ``unused_folders``.
"""

import json
import uuid
from collections import Counter
from collections.abc import Collection, Sequence
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from counterfoil.storage import files
from counterfoil.storage.scratch import new_folder

# Once appends leave this many small parts in a partition, they are compacted into one.
MAX_SMALL_PARTS = 32
_SMALL_PART_BYTES = 128 * 1024**2

# Only the most recent writes are ever replayed, so a short label history is enough.
MAX_LABELS = 100

# Sort and lookup key. Tables with this column use small Parquet pages, since scans skip data page by page.
SLOT_COLUMN = "_slot"
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": 1_000}

_POINTER_FILE = "_current.json"

# Folders that this process has created and not yet deleted.
_own_folders: set[str] = set()


class Part(NamedTuple):
    """A folder of Parquet files, with its path relative to the table location."""

    folder: str
    partition: int | None
    size_bytes: int


class Table:
    """A stored table, optionally partitioned by a low-cardinality integer expression such as a month.

    A write can carry a ``label`` as an idempotency key. Writing with a label that is already
    committed is a no-op, which makes restarts and replayed batches safe.
    """

    def __init__(
        self, spark: SparkSession, location: str, partition: Column | None = None
    ):
        self.spark = spark
        self.location = files.qualify_uri(spark, location)
        self.partition = partition

    def version(self) -> int:
        """Return the number of committed writes."""
        return self._last_commit()["version"]

    def labels(self) -> list[str]:
        """Return the labels of the most recent writes in the current snapshot, oldest first."""
        return self._last_commit()["labels"]

    def parts(self) -> list[Part]:
        """Return the parts in the current snapshot, oldest first."""
        return [Part(*part) for part in self._last_commit()["parts"]]

    def unused_folders(self) -> list[str]:
        """List folders from superseded or uncommitted writes, for a retention job to delete while no writer is active."""
        entry_names = {
            entry.base_name
            for entry in files.list_folder(self.location, missing_ok=True)
        }
        return sorted(
            {f"{self.location}/{name}" for name in entry_names - {_POINTER_FILE}}
            - self._folders_of(self.parts())
        )

    def read(
        self,
        partitions: Collection[int] | None = None,
        if_unwritten: StructType | str | None = None,
    ) -> DataFrame:
        """Read all or some partitions. Given an ``if_unwritten`` schema, a table with no commits reads as empty."""
        if if_unwritten is not None and not self.version():
            return self._no_rows(if_unwritten)
        return self.read_parts(
            [
                part
                for part in self.parts()
                if partitions is None or part.partition in partitions
            ]
        )

    def read_parts(self, parts: Sequence[Part]) -> DataFrame:
        """Read the given parts of the table."""
        commit = self._last_commit()
        if not commit["version"]:
            raise FileNotFoundError(f"no table has been committed at {self.location}")
        schema = StructType.fromJson(commit["schema"])
        if not parts:
            return self._no_rows(schema)
        return self.spark.read.schema(schema).parquet(
            *(f"{self.location}/{part.folder}" for part in parts)
        )

    def partitions_of(self, df: DataFrame) -> set[int]:
        """Return the distinct partition values in ``df``."""
        return {row[0] for row in df.select(self.partition).distinct().collect()}

    def replace(self, df: DataFrame, label: str | None = None) -> DataFrame:
        """Overwrite the table with ``df`` and return the stored rows. Unpartitioned tables preserve row order."""
        commit = self._last_commit()
        if label not in commit["labels"]:
            self._write(df, {**commit, "parts": [], "labels": []}, label)
        return self.read()

    def append(self, df: DataFrame, label: str | None = None) -> None:
        """Append rows to the table."""
        commit = self._last_commit()
        if label not in commit["labels"]:
            self._write(df, commit, label)
        self._gather_small_parts()

    def rewrite(self, df: DataFrame) -> None:
        """Overwrite the table with logically equivalent rows, preserving its labels."""
        self._write(df, {**self._last_commit(), "parts": []}, None)

    def _gather_small_parts(self) -> None:
        """Compact small parts so that streaming appends don't accumulate small files. The oldest part is excluded."""
        parts = self.parts()
        small_parts = [
            part for part in parts[1:] if part.size_bytes < _SMALL_PART_BYTES
        ]
        counts_by_partition = Counter(part.partition for part in small_parts)
        if parts_to_compact := [
            part
            for part in small_parts
            if counts_by_partition[part.partition] >= MAX_SMALL_PARTS
        ]:
            retained_parts = [part for part in parts if part not in parts_to_compact]
            # Coalescing avoids a shuffle, so rows that were written sorted stay in sorted runs.
            num_tasks = (
                sum(part.size_bytes for part in parts_to_compact) // _SMALL_PART_BYTES
                + 1
            )
            self._write(
                self.read_parts(parts_to_compact).coalesce(num_tasks),
                {**self._last_commit(), "parts": retained_parts},
                None,
            )

    def _no_rows(self, schema: StructType | str) -> DataFrame:
        return self.spark.createDataFrame([], schema).filter(lit(False))

    def _folders_of(self, parts: Sequence[Part]) -> set[str]:
        return {f"{self.location}/{part.folder.partition('/')[0]}" for part in parts}

    def _last_commit(self) -> dict:
        try:
            return json.loads(files.read_file(f"{self.location}/{_POINTER_FILE}"))
        except FileNotFoundError:
            return {"version": 0, "labels": [], "parts": []}

    def _write(self, df: DataFrame, base_commit: dict, label: str | None) -> None:
        version = base_commit["version"] + 1
        previous_folders = self._folders_of(self.parts())
        parts = [
            *base_commit["parts"],
            *self._write_parts(df, f"v{version}-{uuid.uuid4().hex[:12]}"),
        ]
        if self.version() != base_commit["version"]:
            raise RuntimeError(f"another job changed {self.location} during this write")
        labels = (
            base_commit["labels"]
            if label is None
            else [*base_commit["labels"], label][-MAX_LABELS:]
        )
        commit = {
            "version": version,
            "labels": labels,
            "parts": parts,
            "schema": df.schema.jsonValue(),
        }
        files.write_file(
            f"{self.location}/{_POINTER_FILE}", json.dumps(commit).encode()
        )
        for folder in _own_folders & (
            previous_folders - self._folders_of(self.parts())
        ):
            _own_folders.discard(folder)
            file_system, path = files.resolve_file_system(folder)
            file_system.delete_dir(path)

    def _write_parts(self, df: DataFrame, folder: str) -> list[Part]:
        output_path = f"{self.location}/{folder}"
        _own_folders.add(output_path)
        if self.partition is None:
            df.write.options(
                **(_SMALL_PAGE_OPTIONS if SLOT_COLUMN in df.columns else {})
            ).parquet(output_path)
            return [self._measured(folder, None)]
        df.withColumn("part", self.partition).hint(
            "rebalance", "part"
        ).write.partitionBy("part").parquet(output_path)
        partition_folders = [
            entry.base_name
            for entry in files.list_folder(output_path)
            if entry.base_name.startswith("part=")
        ]
        return [
            self._measured(f"{folder}/{name}", int(name.removeprefix("part=")))
            for name in sorted(partition_folders)
        ]

    def _measured(self, folder: str, partition: int | None) -> Part:
        return Part(
            folder,
            partition,
            sum(
                entry.size or 0
                for entry in files.list_folder(f"{self.location}/{folder}")
            ),
        )


class Warehouse:
    """The folder in which a job keeps its tables and files; a new one in the shared folder if none is given."""

    def __init__(self, spark: SparkSession, location: str | None = None):
        self.spark = spark
        self.location = files.qualify_uri(
            spark, location or new_folder(spark, "warehouse")
        )

    def path(self, name: str) -> str:
        """Return the path of a table or folder in the warehouse."""
        return f"{self.location}/{name}"

    def new_folder(self, name: str) -> str:
        """Return a unique path under ``name`` for one run's files. Paths sort chronologically."""
        return self.path(
            f"{name}/{datetime.now(UTC):%Y%m%d_%H%M%S}-{uuid.uuid4().hex[:8]}"
        )

    def table(self, name: str, partition: Column | None = None) -> Table:
        """Return a handle to the named table, which need not exist yet."""
        return Table(self.spark, self.path(name), partition)

    def store(self, name: str, df: DataFrame, label: str | None = None) -> DataFrame:
        """Overwrite the named table and return the stored rows."""
        return self.table(name).replace(df, label)
