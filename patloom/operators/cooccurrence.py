"""Count how often two members occur in the same group."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patloom.operators.skew import HotKeys, tiled_join


def count_cooccurrences(
    members: DataFrame,
    groups: HotKeys,
    member_col: str,
    output_cols: tuple[str, str, str],
) -> DataFrame:
    """Return one row per co-occurring member pair: the smaller id, the larger id and the number of shared groups.

    ``members`` has one row per group and member, and ``output_cols`` names the three result columns. Use this only
    when the pairs themselves are the output. Large groups are split into tiles, so no task holds or expands a whole one.
    """
    left_col, right_col, count_col = output_cols
    left, right = (
        members.select(*groups.keys, F.col(member_col).alias(name))
        for name in (left_col, right_col)
    )
    pairs = tiled_join(left, right, groups, groups).filter(
        F.col(left_col) < F.col(right_col)
    )
    return pairs.groupBy(left_col, right_col).agg(F.count("*").alias(count_col))
