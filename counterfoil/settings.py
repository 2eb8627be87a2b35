"""Size thresholds above which a job distributes a group across tasks instead of processing it in one.

These settings do not affect results. Override them like any Spark setting, for example
``--conf spark.counterfoil.groupRows=200000``.
"""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    """A positive integer setting read from the session configuration."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        value = int(spark.conf.get(self.key, str(self.default)))
        if value < 1:
            raise ValueError(f"{self.key} must be positive, not {value}")
        return value


# Maximum rows in a join block, counting both sides, before switching to an index lookup.
BLOCK_ROWS = Setting("spark.counterfoil.blockRows", 512)

# Rows per side in each tile of a many-to-many join.
TILE_ROWS = Setting("spark.counterfoil.tileRows", 1_000)

# Maximum rows per group that a single task may sort or hold in memory.
GROUP_ROWS = Setting("spark.counterfoil.groupRows", 50_000)

# Maximum graph edges, such as candidate pairs, that a single task may hold in memory.
TASK_LINKS = Setting("spark.counterfoil.taskLinks", 500_000)

# Bytes of export data decoded per task; larger CSV files are split into chunks.
SPLIT_BYTES = Setting("spark.counterfoil.splitBytes", 16 * 1024 * 1024)

# Spark's built-in setting for the number of shuffle partitions.
SHUFFLE_PARTITIONS = Setting("spark.sql.shuffle.partitions", 200)
