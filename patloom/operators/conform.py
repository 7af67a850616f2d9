"""Conform tables with varying headers to a fixed schema."""

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from patloom.functions.text import fill_and_strip, has_text

Aliases = Mapping[str, Sequence[str]]


def resolve_aliases(headers: Sequence[str], aliases: Aliases) -> dict[str, int]:
    """Map each target column to the zero-based index of its source column.

    Headers are stripped and lowercased. The first matching alias is used; duplicate headers resolve to the last one.
    """
    header_indices = {
        header.strip().lower(): index for index, header in enumerate(headers)
    }
    matches = {
        target: [header_indices[name] for name in names if name in header_indices]
        for target, names in aliases.items()
    }
    return {target: indices[0] for target, indices in matches.items() if indices}


def standardize_columns(df: DataFrame, aliases: Aliases) -> DataFrame:
    """Rename each target's highest-priority alias to the target name. Values are never coalesced across aliases.

    Other columns pass through; any that would collide with a target are suffixed with their one-based position.
    """
    targets = {
        index: target for target, index in resolve_aliases(df.columns, aliases).items()
    }
    target_names = set(targets.values())
    fallback_names = [
        f"{name}_{index + 1}" if name.lower() in target_names else name
        for index, name in enumerate(df.columns)
    ]
    return df.toDF(
        *(targets.get(index, name) for index, name in enumerate(fallback_names))
    )


def with_text_columns(df: DataFrame, *columns: str) -> DataFrame:
    """Cast the given columns to string, adding missing ones as null."""
    dtypes = dict(df.dtypes)
    to_cast = {
        name: F.col(name) if name in dtypes else F.lit(None)
        for name in columns
        if dtypes.get(name) != "string"
    }
    return (
        df.withColumns({name: value.cast("string") for name, value in to_cast.items()})
        if to_cast
        else df
    )


def ensure_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast exactly the schema's columns, in schema order, adding missing ones as null."""
    existing_columns = set(df.columns)
    return df.select(
        *(
            (F.col(f.name) if f.name in existing_columns else F.lit(None))
            .cast(f.dataType)
            .alias(f.name)
            for f in schema
        )
    )


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from any plan."""
    return (
        spark.range(1)
        .select(*(F.lit(None).cast(f.dataType).alias(f.name) for f in schema))
        .limit(0)
    )


def require_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Strip the key columns and drop rows with a null or blank key. The result is empty if a key column is missing.

    The output keys are non-nullable, so later joins do not push a second evaluation of them down to the scan.
    """
    valid_df = with_text_columns(df, *keys).filter(
        reduce(operator.and_, map(has_text, keys))
    )
    return valid_df.withColumns({key: fill_and_strip(key) for key in keys})


def union_tables(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def union_with_label(
    label_col: str, dfs_by_label: Mapping[str | int, DataFrame]
) -> DataFrame:
    """Union DataFrames, prepending a label column that identifies each row's source."""
    return union_tables(
        df.select(F.lit(label).alias(label_col), "*")
        for label, df in dfs_by_label.items()
    )
