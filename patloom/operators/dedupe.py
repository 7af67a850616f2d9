"""Deduplicate by key, keeping one complete row per key.

These functions use aggregates rather than windows: partial aggregation runs before the shuffle, so a key with billions
of duplicates costs no more than any other, and unused columns are pruned all the way down to the scan.
``order_by`` must be non-null, and rows that tie on it within a key must be identical.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patloom.operators.conform import union_with_label
from patloom.schemas import ROW_ID

Keys = str | Sequence[str]


def key_list(keys: Keys) -> list[str]:
    """Normalize a column name or a sequence of names to a list."""
    return [keys] if isinstance(keys, str) else list(keys)


def _deduplicate_by_key(
    df: DataFrame, keys: Keys, order_by: Column | str, agg_func: Callable[..., Column]
) -> DataFrame:
    key_cols = key_list(keys)
    agg_exprs = [
        agg_func(name, order_by).alias(name)
        for name in df.columns
        if name not in key_cols
    ]
    return (
        df.groupBy(*key_cols).agg(*agg_exprs).select(*df.columns)
        if agg_exprs
        else df.distinct()
    )


def keep_first(df: DataFrame, keys: Keys, order_by: Column | str = ROW_ID) -> DataFrame:
    """Return the row with the lowest ``order_by`` value for each key."""
    return _deduplicate_by_key(df, keys, order_by, F.min_by)


def keep_last(df: DataFrame, keys: Keys, order_by: Column | str = ROW_ID) -> DataFrame:
    """Return the row with the highest ``order_by`` value for each key."""
    return _deduplicate_by_key(df, keys, order_by, F.max_by)


def union_batches(batches: Sequence[DataFrame], keys: Keys) -> DataFrame:
    """Union batches that each have unique keys, keeping each key's earliest row and its one-based ``batch`` number."""
    labeled_df = union_with_label("batch", dict(enumerate(batches, start=1)))
    return keep_first(labeled_df, keys, "batch").select(*batches[0].columns, "batch")
