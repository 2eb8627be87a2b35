"""DataFrame utilities shared across jobs."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce
from itertools import islice

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, lit, struct, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import counterfoil
from counterfoil import settings

_ROWS_PER_BATCH = 10_000

# Pickle this package by value so that executors don't need it installed.
cloudpickle.register_pickle_by_value(counterfoil)


def create_local_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame as a local relation, which is embedded in the query plan and needs no tasks."""
    spark_schema = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(spark_schema.names, row)) for row in rows],
        to_arrow_schema(spark_schema),
    )
    return spark.createDataFrame(table, spark_schema)


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), frames)


def repartition_for_compute(rows: DataFrame, *partition_cols: str) -> DataFrame:
    """Repartition to the configured number of shuffle partitions before a compute-intensive step.

    Adaptive query execution sizes tasks by input bytes, which would leave such a step with far too few tasks.
    """
    return rows.repartition(
        settings.SHUFFLE_PARTITIONS.of(rows.sparkSession), *partition_cols
    )


def filter_without_pushdown(rows: DataFrame, condition: Column) -> DataFrame:
    """Filter on expensive derived columns while preventing predicate pushdown.

    Spark would push a plain ``where`` below the projection and compute the columns twice.
    """
    return rows.withColumn("_kept", explode(when(condition, array(lit(True))))).drop(
        "_kept"
    )


def _keep_extreme_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], agg_func: Callable
) -> DataFrame:
    value_cols = [
        name for name in dict.fromkeys([*order, *rows.columns]) if name not in keys
    ]
    deduplicated = rows.groupBy(*keys).agg(agg_func(struct(*value_cols)).alias("_row"))
    return deduplicated.select(*keys, "_row.*").select(rows.columns)


def keep_least(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str] = ()
) -> DataFrame:
    """Keep the minimum row per key by ``order``, breaking ties on the remaining columns.

    Partial aggregation reduces a hot key to one row per task before the shuffle.
    """
    return _keep_extreme_per_key(rows, keys, order, F.min)


def keep_greatest(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str] = ()
) -> DataFrame:
    """Keep the maximum row per key by ``order``, breaking ties on the remaining columns."""
    return _keep_extreme_per_key(rows, keys, order, F.max)


def map_partition_rows(
    rows: DataFrame, func: Callable[[Iterator[dict]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Stream each partition's rows through ``func``, using size-bounded Arrow batches for input and output."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results = iter(func(row for batch in batches for row in batch.to_pylist()))
        while chunk := list(islice(results, _ROWS_PER_BATCH)):
            yield pa.record_batch(list(map(list, zip(*chunk))), schema=arrow_schema)

    return rows.mapInArrow(process_partition, spark_schema)


def flat_map_rows(
    rows: DataFrame, func: Callable[..., Iterable[tuple]], schema: str
) -> DataFrame:
    """Call ``func`` with each row's columns as keyword arguments and flatten the results."""
    return map_partition_rows(
        rows,
        lambda partition: (out for row in partition for out in func(**row)),
        schema,
    )
