"""Register stored tables in the Spark catalog so that any session can query them by name."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, posexplode, when

from counterfoil.operators.frames import create_local_df
from counterfoil.storage.tables import Table

_DESCRIPTION = "Kept by counterfoil"


def register(table: Table, name: str) -> None:
    """Create or replace the catalog entry ``name`` for a table that consists of a single part.

    The entry is an external table, so replacing it leaves the data files untouched. Raises ``ValueError``
    if the name belongs to a table that counterfoil didn't register.
    """
    spark, [part] = table.spark, table.parts()
    location = f"{table.location}/{part.folder}"
    schema = table.read().schema
    if spark.catalog.tableExists(name):
        existing_table = spark.catalog.getTable(name)
        if (existing_table.tableType, existing_table.description) != (
            "EXTERNAL",
            _DESCRIPTION,
        ):
            raise ValueError(
                f"the catalog has another table named {name}; switch to a database of its own with USE"
            )
        spark.sql("DROP TABLE IDENTIFIER(:name)", {"name": name})
    spark.catalog.createTable(name, location, "parquet", schema, _DESCRIPTION)


def describe_columns(spark: SparkSession, name: str, columns: list[str]) -> DataFrame:
    """Profile a catalog table, returning one row per given column with its type and row, null and distinct counts."""
    df = spark.table(name).select(columns)
    string_cols = [
        (col(column) + 0.0 if dtype == "double" else col(column)).cast("string")
        for column, dtype in df.dtypes
    ]
    value_counts_df = (
        df.select(posexplode(array(*string_cols)).alias("place", "value"))
        .groupBy("place", "value")
        .count()
    )
    stats_df = value_counts_df.groupBy(
        (col("place") + 1).cast("bigint").alias("column_no")
    ).agg(
        F.sum("count").alias("row_count"),
        F.sum(when(col("value").isNull(), col("count"))).alias("null_count"),
        count("value").alias("distinct_count"),
    )
    metadata_df = create_local_df(
        spark,
        [
            (name, column, column_no, dtype)
            for column_no, (column, dtype) in enumerate(df.dtypes, 1)
        ],
        "table_name string, column_name string, column_no bigint, data_type string",
    )
    return (
        metadata_df.join(stats_df, "column_no", "left")
        .select(*metadata_df.columns, *stats_df.columns[1:])
        .fillna(0)
    )
