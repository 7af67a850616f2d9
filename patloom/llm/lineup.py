"""Prefix sums within groups of any size, in a seeded random order."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patloom.operators.skew import HotKeys
from patloom.session import shuffle_partitions

_BUCKETS_PER_PARTITION = 4


def _exclusive_cumsum(amount: Column, window) -> Column:
    return F.sum(amount).over(window.rowsBetween(Window.unboundedPreceding, 0)) - amount


def range_bucket_key(df: DataFrame) -> Column:
    """Return a key that splits a staged table into evenly sized range buckets, ordered by ``draw``, a 64-bit hash.

    Rows are bucketed by the leading bits of the hash. Duplicate rows share a hash, so hashes with too many rows for
    one task get their own buckets, salted by file name and row index, which are stable across scans.
    """
    prefix_bits = (
        _BUCKETS_PER_PARTITION * shuffle_partitions(df.sparkSession)
    ).bit_length()
    hash_prefix = F.shiftright("draw", 64 - prefix_bits)
    hot_keys_df = HotKeys(df, "draw").slices
    if hot_keys_df is None:
        return hash_prefix
    # Safe to collect: there are at most two hot keys per shuffle partition.
    hot_keys, salt_counts = (
        F.lit(list(column)) for column in zip(*sorted(hot_keys_df.collect()))
    )
    hot_key_idx = F.size(F.filter(hot_keys, lambda key: key < F.col("draw")))
    position_hash = F.xxhash64("_metadata.file_name", "_metadata.row_index")
    salt = F.when(
        F.get(hot_keys, hot_key_idx) == F.col("draw"),
        1 + F.pmod(position_hash, F.get(salt_counts, hot_key_idx)),
    ).otherwise(0)
    return F.struct(
        hash_prefix.alias("leading"), hot_key_idx.alias("passed"), salt.alias("part")
    )


def with_prefix_sum(
    df: DataFrame,
    group_col: str,
    amount: Column,
    group_attrs_df: DataFrame | None = None,
) -> DataFrame:
    """Add ``before``: the sum of ``amount`` over the preceding rows with the same ``group_col``.

    ``df`` must be a staged table, and its rows are summed in ``draw`` order. Each sort covers only one range bucket of
    a group, and the number of buckets does not affect the result. ``group_attrs_df`` has one row per group; it is
    joined through the buckets, which spreads a skewed group across all tasks. ``group_col`` must not contain nulls.
    """
    df = df.withColumn("stretch", range_bucket_key(df))
    bucket_totals_df = df.groupBy(group_col, "stretch").agg(
        F.sum(amount).alias("total")
    )
    bucket_offset = _exclusive_cumsum(
        F.col("total"), Window.partitionBy(group_col).orderBy("stretch")
    )
    offsets_df = bucket_totals_df.select(
        group_col, "stretch", bucket_offset.alias("before")
    )
    if group_attrs_df is not None:
        offsets_df = offsets_df.join(group_attrs_df, group_col)
    local_cumsum = _exclusive_cumsum(
        amount, Window.partitionBy(group_col, "stretch").orderBy("draw")
    )
    return (
        df.join(offsets_df, [group_col, "stretch"])
        .withColumn("before", F.col("before") + local_cumsum)
        .drop("stretch")
    )
