"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context

from pyspark.sql import DataFrame, SparkSession

from counterfoil.storage import files

# Folders created by ``materialize`` in the innermost ``scratch_scope``, each with the session that wrote it.
_scoped_folders: ContextVar[list[tuple[SparkSession, str]]] = ContextVar(
    "made_in_scope"
)


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. Only local mode falls back to a temporary folder."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="counterfoil-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def application_folder(spark: SparkSession) -> str:
    """This application's part of the shared folder."""
    return f"{files.qualify_uri(spark, shared_folder(spark))}/counterfoil-{spark.sparkContext.applicationId}"


def new_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the application's folder."""
    return f"{application_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Compute rows once and cut their lineage, by writing them to the shared folder.

    The result outlives any executor. Being Parquet, it also lets each later step read only its own
    columns, and gives Spark a measured size on which to decide about broadcasting. It is read back
    in ``spark`` if given, else in the rows' own session.
    """
    spark = spark or rows.sparkSession
    folder = new_folder(spark, "scratch")
    rows.write.parquet(folder)
    _scoped_folders.get([]).append((rows.sparkSession, folder))
    return spark.read.schema(rows.schema).parquet(folder)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the folders that ``materialize`` creates within this context if it exits successfully.

    Use it for steps that persist their results elsewhere. It keeps a stream from filling the shared folder.
    """
    created_folders = []
    token = _scoped_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
    for spark, folder in created_folders:
        # Delete through the session that wrote the folder, since only Spark may have a connector for this store.
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(
            path, True
        )


def materialize_and_clean_up(
    compute: Callable[[], DataFrame], write: Callable = materialize
) -> DataFrame:
    """Persist the result of ``compute`` with ``write``, then delete the intermediate ``materialize`` folders.

    The result itself belongs to the caller's scratch scope.
    """
    caller_context = copy_context()
    with scratch_scope():
        return caller_context.run(write, compute())
