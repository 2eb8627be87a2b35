"""Readers for the input tables in a data folder, each a Parquet file or folder named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from counterfoil.schemas import TABLE_SCHEMAS

# Typical Parquet row group size. A row group can't be split across tasks.
_ROW_GROUP_BYTES = 128 * 1024**2

# Cleaning this much Parquet takes about a second on one core, enough to justify a separate task.
_BYTES_PER_TASK = 2 * 1024**2


def repartition_small_scan(scan_df: DataFrame) -> DataFrame:
    """Repartition a Parquet scan by its first column if it has so few splits that most cores would be idle.

    The size comes from the query plan's statistics, which avoids listing the files again.
    """
    size_bytes = int(scan_df._jdf.queryExecution().analyzed().stats().sizeInBytes())
    num_partitions = min(
        size_bytes // _BYTES_PER_TASK,
        scan_df.sparkSession.sparkContext.defaultParallelism,
    )
    spare_tasks = num_partitions / 2 - size_bytes // _ROW_GROUP_BYTES
    return (
        scan_df.repartition(num_partitions, scan_df.columns[0])
        if spare_tasks > 1 and spare_tasks > len(scan_df.inputFiles())
        else scan_df
    )


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read an input table with its predefined schema."""
    return repartition_small_scan(
        spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
            f"{folder}/{table_name}.parquet"
        )
    )


def read_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Read the raw ledger, with one row per purchase register row received."""
    return read_table(spark, folder, "ledger_entries")


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the raw portal feed, with one row per invoice and tax rate for each time it was received."""
    return read_table(spark, folder, "portal_lines")


def read_feeds(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Read the raw ledger and the raw portal feed."""
    return read_entries(spark, folder), read_lines(spark, folder)
