"""Tuning settings read from the Spark session. They affect how work is partitioned, never the results."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    """An integer session setting with a default value."""

    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        """Return the configured value, or the default if unset."""
        return int(spark.conf.get(self.key, str(self.default)))


# Lookup joins skip skew detection for inputs below this size, which a single task handles easily. Many-to-many
# joins always check for skewed keys, because their cost depends on output size rather than input size.
SMALL_INPUT_BYTES = Setting("spark.patloom.smallInputBytes", 8 * 1024 * 1024)

# Skew threshold for lookup joins: a key with more rows than this is split across multiple tasks.
ROWS_PER_SLICE = Setting("spark.patloom.rowsPerSlice", 100_000)

# Skew threshold for each side of a many-to-many join; one tile outputs roughly the square of this many rows.
ROWS_PER_TILE = Setting("spark.patloom.rowsPerTile", 2_000)

# Maximum on-disk size of a lookup table, per shuffle partition, for an in-memory hash join.
HASHED_PARTITION_BYTES = Setting("spark.patloom.hashedPartitionBytes", 8 * 1024 * 1024)

# Top-N selections of up to this many rows run in a single task. Larger limits use range partitioning.
SINGLE_TASK_ROWS = Setting("spark.patloom.singleTaskRows", 10_000)
