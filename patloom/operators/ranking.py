"""Top-k, ranking and ordered limit operators that never sort a large table in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patloom.session import shuffle_partitions
from patloom.settings import SINGLE_TASK_ROWS
from patloom.storage.scratch import materialize

Order = Sequence[Column | str]


def check_limit(limit: int, param_name: str = "top_n") -> int:
    """Reject a negative row limit before any work is done."""
    if limit < 0:
        raise ValueError(f"{param_name} must not be negative, got {limit}")
    return limit


def _add_row_numbers(single_partition: DataFrame, order: Order) -> DataFrame:
    position = (F.monotonically_increasing_id() + 1).cast("int")
    return single_partition.sortWithinPartitions(*order).select(
        position.alias("position"), "*"
    )


def with_position(rows: DataFrame, order: Order) -> DataFrame:
    """Sort a small result, such as one row per year, and prepend a 1-based ``position`` column."""
    return _add_row_numbers(rows.repartition(1), order)


def top_k(rows: DataFrame, order: Order, k: int) -> DataFrame:
    """Return the top ``k`` rows with their ``position``. Each task emits only its local top ``k``."""
    return _add_row_numbers(
        rows.orderBy(*order).limit(check_limit(k)).coalesce(1), order
    )


def held_locally(rows: DataFrame) -> DataFrame:
    """Collect a small result, such as a top-k list, to the driver and return it as a local relation."""
    return rows.sparkSession.createDataFrame(rows.toArrow(), rows.schema)


def top_k_per_group(
    rows: DataFrame, group_cols: Sequence[str], order: Order, k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group with their ``position``.

    Spark applies the limit on both sides of the shuffle, so a group's task reads only ``k`` rows per upstream task.
    """
    position = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    return rows.withColumn("position", position).filter(
        F.col("position") <= check_limit(k)
    )


def with_rank(rows: DataFrame, count_col: str, rank_col: str) -> DataFrame:
    """Rank rows by ``count_col`` descending; ties share a rank and leave a gap. Reads ``rows`` twice.

    Only the distinct counts are sorted and broadcast. Counts that sum to N take at most sqrt(2N) distinct values,
    which is under 1.5 million for a trillion rows.
    """
    window = Window.orderBy(F.desc(count_col)).rowsBetween(
        Window.unboundedPreceding, -1
    )
    frequencies = rows.groupBy(count_col).agg(F.count("*").alias("_rows"))
    ranks = frequencies.select(
        count_col,
        (F.coalesce(F.sum("_rows").over(window), F.lit(0)) + 1).alias(rank_col),
    )
    return rows.join(F.broadcast(ranks), count_col).select(*rows.columns, rank_col)


def first_rows(rows: DataFrame, order: Sequence[str], n: int) -> DataFrame:
    """Return the first ``n`` rows by the unique, ascending ``order`` columns. The output order is not guaranteed.

    A large limit reads ``rows`` several times: it counts the rows in each range partition, sorts only the range
    containing row ``n``, and filters the table by that row's sort key.
    """
    spark = rows.sparkSession
    if check_limit(n, "cap") <= SINGLE_TASK_ROWS.get(spark):
        return rows.orderBy(*order).limit(n)
    if rows.count() <= n:
        return rows

    sort_key = F.struct(*order)
    keys = rows.select(sort_key.alias("key"))
    ranges = (
        keys.repartitionByRange(shuffle_partitions(spark), "key")
        .groupBy(F.spark_partition_id())
        .agg(
            F.min("key").alias("low"),
            F.max("key").alias("high"),
            F.count("*").alias("size"),
        )
        .withColumn("before", F.sum("size").over(Window.orderBy("low")) - F.col("size"))
    )
    boundary = materialize(
        ranges.filter((F.col("before") < n) & (F.col("before") + F.col("size") >= n)),
        "boundary",
    )
    cutoff_key = (
        keys.filter(
            F.col("key").between(
                boundary.select("low").scalar(), boundary.select("high").scalar()
            )
        )
        .withColumn("place", F.row_number().over(Window.orderBy("key")))
        .filter(F.col("place") == n - boundary.select("before").scalar())
        .select("key")
    )
    return rows.filter(sort_key <= materialize(cutoff_key, "last-key").scalar())


def sample_fixed_size(
    rows: DataFrame, key: str, size: int, seed: int = 42
) -> DataFrame:
    """Sample up to ``size`` rows uniformly. ``key`` must be unique; the result depends only on the keys and seed."""
    sample_hash = F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")))
    return first_rows(rows.withColumn("_draw", sample_hash), ["_draw", key], size).drop(
        "_draw"
    )
