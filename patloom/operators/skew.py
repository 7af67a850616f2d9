"""Skew-aware joins that salt hot keys.

Adaptive query execution splits a skewed partition only when both inputs come directly from a shuffle. Here the other
input is nearly always an aggregate on the join key, so that optimization does not apply. Instead, a small sample
detects the hot keys, their rows are salted across several buckets (slices), and only the matching rows on the other
side are replicated. Sampling affects partitioning only, never the join result.
"""

from collections.abc import Callable
from functools import cached_property, partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patloom.operators.dedupe import Keys, key_list
from patloom.session import run_concurrently, shuffle_partitions
from patloom.settings import (
    HASHED_PARTITION_BYTES,
    ROWS_PER_SLICE,
    ROWS_PER_TILE,
    SMALL_INPUT_BYTES,
)

Cleaner = Callable[[DataFrame], DataFrame]

# Number of sampled rows that represent one full salt bucket.
_SAMPLES_PER_SLICE = 25


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, which is close for file scans and tends to be high for other plans."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_small(rows: DataFrame) -> bool:
    """Return whether the input is small enough to process in a single task."""
    return estimated_bytes(rows) < SMALL_INPUT_BYTES.get(rows.sparkSession)


class HotKeys:
    """Detect and salt keys that have too many rows for one task. Detection is lazy and runs once.

    Detection reads ``rows``, so pass a table scan. The result can be reused for any table derived from that scan. If
    the keys need cleaning first, pass that step as ``clean`` so that it runs on the sample only.
    """

    _slice_size = ROWS_PER_SLICE
    _multiplies_rows = False

    def __init__(self, rows: DataFrame, keys: Keys, clean: Cleaner | None = None):
        self.keys = key_list(keys)
        self._rows = rows
        self._clean = clean

    @cached_property
    def _small(self) -> bool:
        return is_small(self._rows)

    def _rows_to_spread(self, sample: DataFrame) -> Column:
        return F.count("*")

    @cached_property
    def _frequent(self) -> pa.Table | None:
        """The keys that exceed one salt bucket, with the required bucket count in ``_slices``.

        With P shuffle partitions, the result is capped at 2P keys. Any remaining key holds less than half of an
        average partition, so it is joined without salting.
        """
        spark = self._rows.sparkSession
        bucket_size = self._slice_size.get(spark)
        num_partitions = shuffle_partitions(spark)
        samples_per_bucket = min(_SAMPLES_PER_SLICE, bucket_size)
        sample = self._rows.sample(samples_per_bucket / bucket_size, seed=0)
        sample = self._clean(sample) if self._clean else sample
        num_buckets = F.least(
            F.ceil(self._rows_to_spread(sample) / samples_per_bucket),
            F.lit(8 * num_partitions),
        )
        frequent_keys = (
            sample.groupBy(*self.keys)
            .agg(
                num_buckets.cast("int").alias("_slices"), F.count("*").alias("_sampled")
            )
            .filter(F.col("_sampled") > samples_per_bucket)
            .orderBy(F.desc("_slices"))
            .limit(2 * num_partitions)
            .drop("_sampled")
            .toArrow()
        )
        return frequent_keys if frequent_keys.num_rows else None

    @cached_property
    def slices(self) -> DataFrame | None:
        """The keys that need salting, with their bucket count in ``_slices``, or None if there are none."""
        if not self._multiplies_rows and self._small:
            return None
        hot_keys = self._frequent and self._frequent.filter(pc.field("_slices") > 1)
        return self._rows.sparkSession.createDataFrame(hot_keys) if hot_keys else None

    def _with_slices(self, rows: DataFrame) -> DataFrame:
        """Add the bucket count ``_slices``, 1 for non-skewed keys. The join is null-safe, as null can be a hot key."""
        aliases = [f"_hot_{key}" for key in self.keys]
        join_condition = [
            F.col(key).eqNullSafe(F.col(alias))
            for key, alias in zip(self.keys, aliases)
        ]
        hot_keys = F.broadcast(self.slices.toDF(*aliases, "_slices"))
        return (
            rows.join(hot_keys, join_condition, "left")
            .drop(*aliases)
            .fillna(1, ["_slices"])
        )

    def spread(self, rows: DataFrame, salt_col: str) -> DataFrame:
        """Assign each row to a salt bucket. The salt is a hash of the row, so task retries are deterministic."""
        salt = F.pmod(F.xxhash64(*rows.columns), "_slices").cast("int")
        return self._with_slices(rows).withColumn(salt_col, salt).drop("_slices")

    def repeat(self, rows: DataFrame, salt_col: str) -> DataFrame:
        """Replicate each row to every salt bucket of its key."""
        all_salts = F.explode(F.sequence(F.lit(0), F.col("_slices") - 1))
        return self._with_slices(rows).withColumn(salt_col, all_salts).drop("_slices")

    def lookup(
        self, rows: DataFrame, lookup_table: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join ``rows`` to a lookup table with few rows per key: inner, left, left_semi or left_anti.

        The join strategy depends on the lookup table's size. Below the session's threshold Spark broadcasts it, so
        skew does not matter. If its partitions are small, a shuffle hash join avoids sorting the rows. Anything
        larger uses a sort-merge join.
        """
        spark = rows.sparkSession
        if (
            self._small
            or (size_bytes := estimated_bytes(lookup_table))
            <= spark._jconf.autoBroadcastJoinThreshold()
        ):
            return rows.join(lookup_table, self.keys, how)
        keys = self.keys
        if self.slices is not None:
            rows = self.spread(rows, "_slice")
            lookup_table = self.repeat(lookup_table, "_slice")
            keys = [*keys, "_slice"]
        if size_bytes <= HASHED_PARTITION_BYTES.get(spark) * shuffle_partitions(spark):
            lookup_table = lookup_table.hint("shuffle_hash")
        return rows.join(lookup_table, keys, how).drop("_slice")

    def cluster(self, rows: DataFrame) -> DataFrame:
        """Repartition by key if the input is small or not skewed, so later aggregations and joins share one shuffle."""
        return (
            rows.repartition(*self.keys)
            if self._small or self._frequent is None
            else rows
        )


class LargeGroups(HotKeys):
    """Detect hot keys with a stricter threshold for many-to-many joins, whose output is the product of both sides.

    A few kilobytes can fan out into millions of rows, so detection runs regardless of table size. Duplicate rows are
    not counted, since they are removed before the join. Counting them would create empty salt buckets and replicate
    the other side unnecessarily.
    """

    _slice_size = ROWS_PER_TILE
    _multiplies_rows = True

    def _rows_to_spread(self, sample: DataFrame) -> Column:
        return F.count_distinct(F.xxhash64(*sample.columns))


def lookup(
    rows: DataFrame, lookup_table: DataFrame, keys: Keys, how: str = "inner"
) -> DataFrame:
    """Join a table scan to a lookup table with few rows per key, salting the scan's hot keys."""
    return HotKeys(rows, keys).lookup(rows, lookup_table, how)


def tiled_join(
    left: DataFrame, right: DataFrame, left_hot_keys: HotKeys, right_hot_keys: HotKeys
) -> DataFrame:
    """Run a many-to-many inner join, salting both sides to split a hot key's output into tiles, one per task."""
    run_concurrently(
        left.sparkSession,
        {
            side: partial(getattr, side, "slices")
            for side in (left_hot_keys, right_hot_keys)
        },
    )
    salt_cols = []
    if left_hot_keys.slices is not None:
        left = left_hot_keys.spread(left, "_row")
        right = left_hot_keys.repeat(right, "_row")
        salt_cols.append("_row")
    if right_hot_keys.slices is not None:
        left = right_hot_keys.repeat(left, "_column")
        right = right_hot_keys.spread(right, "_column")
        salt_cols.append("_column")
    join_keys = [*left_hot_keys.keys, *salt_cols]
    if salt_cols:
        # Tiles have small inputs but large outputs, so they must not be broadcast or coalesced based on input size.
        num_partitions = shuffle_partitions(left.sparkSession)
        left = left.repartition(num_partitions, *join_keys)
        right = right.repartition(num_partitions, *join_keys)
    return left.join(right, join_keys).drop(*salt_cols)
