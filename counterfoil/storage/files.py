"""File I/O on shared storage that also works on executors, where there is no SparkSession."""

import io
import os
import posixpath
import re
import uuid
from collections.abc import Iterator
from datetime import datetime

from pyarrow import fs
from pyspark.sql import SparkSession

_URI = re.compile(
    r"(?P<scheme>[a-z][a-z0-9+.-]+):(?://(?P<authority>[^/]*))?(?P<path>/.*)?",
    re.DOTALL,
)

# Maps Hadoop URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}

# Plain dict caches, because ``functools.cache`` would prevent this module from being serialized to executors.
_default_file_systems: dict[str, str] = {}
_connections: dict[str, tuple[fs.FileSystem, str]] = {}


def _default_file_system(spark: SparkSession) -> str:
    app_id = spark.sparkContext.applicationId
    if app_id not in _default_file_systems:
        _default_file_systems[app_id] = spark.sql("SET fs.defaultFS").first()["value"]
    return _default_file_systems[app_id]


def qualify_uri(spark: SparkSession, location: str) -> str:
    """Qualify a bare path with the default file system so that Spark and Arrow resolve it to the same location."""
    location = str(location).rstrip("/")
    if _URI.fullmatch(location):
        return location
    default_fs = _default_file_system(spark)
    if default_fs.startswith("file:"):
        return f"file:{posixpath.abspath(location)}"
    if not location.startswith("/"):
        raise ValueError(
            f"give an absolute path or a URI on {default_fs}, not {location!r}"
        )
    return default_fs.rstrip("/") + location


def get_uri_path(uri: str) -> str:
    """Return the normalized path of a qualified URI, without its scheme and authority."""
    return posixpath.normpath(_URI.fullmatch(uri)["path"] or "/")


def resolve_file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a qualified URI to an Arrow file system and the path within it."""
    scheme, authority, path = _URI.fullmatch(uri).group("scheme", "authority", "path")
    if scheme == "file":
        return fs.LocalFileSystem(), path
    base_uri = f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority or ''}/"
    if base_uri not in _connections:
        _connections[base_uri] = fs.FileSystem.from_uri(base_uri)
    file_system, root = _connections[base_uri]
    return file_system, root.rstrip("/") + (path or "")


def list_folder(uri: str, missing_ok: bool = False) -> list[fs.FileInfo]:
    """List a folder's files and subfolders non-recursively, including hidden and empty ones."""
    file_system, path = resolve_file_system(uri)
    return file_system.get_file_info(fs.FileSelector(path, allow_not_found=missing_ok))


def iter_file_entries(uri: str) -> Iterator[tuple[str, int | None]]:
    """Yield the name of each file directly in a folder, with its size if the listing provides one.

    Mounted folders are scanned lazily and yield no sizes, since each size would need a separate request.
    """
    file_system, path = resolve_file_system(uri)
    if isinstance(file_system, fs.LocalFileSystem):
        with os.scandir(path) as entries:
            yield from ((entry.name, None) for entry in entries if entry.is_file())
    else:
        yield from (
            (entry.base_name, entry.size) for entry in list_folder(uri) if entry.is_file
        )


def file_size(uri: str) -> int:
    """Return a file's size in bytes, or raise ``FileNotFoundError`` if there is no such file."""
    file_system, path = resolve_file_system(uri)
    file_info = file_system.get_file_info(path)
    if not file_info.is_file:
        raise FileNotFoundError(uri)
    return file_info.size


def make_folder(uri: str) -> None:
    """Create a folder if it doesn't exist."""
    file_system, path = resolve_file_system(uri)
    file_system.create_dir(path)


def open_file(uri: str) -> io.BufferedReader:
    """Open a file for random-access reading."""
    file_system, path = resolve_file_system(uri)
    return io.BufferedReader(file_system.open_input_file(path))


def read_file(uri: str) -> bytes:
    """Read the entire contents of a file."""
    with open_file(uri) as file:
        return file.read()


def write_file(uri: str, content: bytes, modified_at: datetime | None = None) -> None:
    """Write to a hidden temporary file and rename it, so that a failed task never exposes a partial file.

    ``modified_at`` applies only to mounted file systems; other stores set their own timestamps.
    """
    file_system, path = resolve_file_system(uri)
    folder = posixpath.dirname(path)
    file_system.create_dir(folder)
    temp_path = f"{folder}/.{uuid.uuid4().hex}.draft"
    with file_system.open_output_stream(temp_path, compression=None) as file:
        file.write(content)
    if modified_at and isinstance(file_system, fs.LocalFileSystem):
        os.utime(temp_path, (modified_at.timestamp(),) * 2)
    file_system.move(temp_path, path)


def escape_glob(uri: str) -> str:
    """Escape Hadoop glob characters so that the path is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", uri)
