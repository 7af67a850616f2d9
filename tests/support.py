"""Helpers for building small test DataFrames and comparing results."""

import math
from collections.abc import Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from patloom.schemas import RAW_SCHEMAS
from patloom.settings import (
    ROWS_PER_SLICE,
    ROWS_PER_TILE,
    SINGLE_TASK_ROWS,
    SMALL_INPUT_BYTES,
)
from patloom.storage import scratch

# Force small test inputs through the large-scale code paths by disabling broadcasts and using tiny slices and tiles.
# Use a time zone with daylight saving time to check that results do not depend on the session time zone.
LARGE_INPUT_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.session.timeZone": "America/New_York",
    SMALL_INPUT_BYTES.key: 0,
    ROWS_PER_SLICE.key: 5,
    ROWS_PER_TILE.key: 5,
    SINGLE_TASK_ROWS.key: 3,
}


def _to_arrow_table(schema: StructType, rows: Sequence[Sequence]) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows],
        to_arrow_schema(schema),
    )


def make_df(
    spark: SparkSession, schema: str | StructType, rows: Sequence[Sequence]
) -> DataFrame:
    """Create a DataFrame from the given schema and rows."""
    return spark.createDataFrame(
        _to_arrow_table(
            StructType.fromDDL(schema) if isinstance(schema, str) else schema, rows
        )
    )


def make_raw_extract(
    spark: SparkSession, headers: str, rows: Sequence[Sequence]
) -> DataFrame:
    """Create a raw extract of string columns with ``row_id`` in input order. The rows are stored in reverse."""
    columns = headers.split(",")
    schema = ", ".join(
        ["row_id BIGINT", *(f"c{i} STRING" for i in range(len(columns)))]
    )
    return make_df(
        spark, schema, [(row_id, *row) for row_id, row in enumerate(rows)][::-1]
    ).toDF("row_id", *columns)


def write_raw_file(path: Path, table_name: str, rows: Sequence[Sequence]) -> None:
    """Write rows to a single Parquet file using the named raw table's schema."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(RAW_SCHEMAS[table_name], rows), path)


def write_raw_tables(data_dir: Path, tables: Mapping[str, Sequence[Sequence]]) -> str:
    """Write all raw tables to ``data_dir`` and return its path. Omitted tables are written empty."""
    for table_name in RAW_SCHEMAS:
        write_raw_file(
            data_dir / f"{table_name}.parquet", table_name, tables.get(table_name, [])
        )
    return str(data_dir)


def _normalize_value(value):
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, list | tuple):
        return tuple(map(_normalize_value, value))
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def collect_ordered_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as nested tuples, preserving row order and converting timestamps to UTC."""
    return [
        _normalize_value(row)
        for row in zip(*(column.to_pylist() for column in df.toArrow().columns))
    ]


def _sort_key(row: tuple):
    non_float_keys = [
        (value is not None, value) for value in row if not isinstance(value, float)
    ]
    return non_float_keys, [value for value in row if isinstance(value, float)]


def rows(df: DataFrame) -> list[tuple]:
    """Collect rows as sorted tuples, with nulls first."""
    return sorted(collect_ordered_rows(df), key=_sort_key)


def _values_match(actual, expected) -> bool:
    if isinstance(actual, tuple) and isinstance(expected, tuple):
        return len(actual) == len(expected) and all(
            map(_values_match, actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-18)
    return type(actual) is type(expected) and actual == expected


def _run_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.execute(
                f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        result = conn.sql(sql)
        return result.columns, sorted(
            map(_normalize_value, result.fetchall()), key=_sort_key
        )


def sql_rows(sql: str, data_dir: str) -> list[tuple]:
    """Run a DuckDB query over the Parquet tables in ``data_dir`` and return the sorted rows."""
    return _run_sql(sql, data_dir)[1]


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``df`` has the same columns and rows as the DuckDB query, ignoring row order."""
    columns, expected = _run_sql(sql, data_dir)
    actual = rows(df)
    assert df.columns == columns, f"{df.columns} != {columns}"
    for actual_row, expected_row in zip(actual, expected):
        assert _values_match(
            actual_row, expected_row
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, not {len(expected)}"


def executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan as text, after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def sum_shuffle_metric(df: DataFrame, metric: str) -> int:
    """Execute ``df`` and sum ``metric`` over all shuffle exchanges in its physical plan."""

    def sum_subtree(node) -> int:
        name = node.nodeName()
        if name == "AdaptiveSparkPlan":
            return sum_subtree(node.executedPlan())
        if name.endswith("QueryStage"):
            return sum_subtree(node.plan())
        node_value = node.metrics().apply(metric).value() if name == "Exchange" else 0
        return node_value + sum(
            sum_subtree(node.children().apply(i)) for i in range(node.children().size())
        )

    df.collect()
    return sum_subtree(df._jdf.queryExecution().executedPlan())


def track_scratch_row_counts(monkeypatch) -> list[int]:
    """Patch ``scratch.write_table`` and return a list that records the row count of each subsequent write."""
    row_counts, write_table = [], scratch.write_table

    def write_and_count(*args) -> DataFrame:
        written_df = write_table(*args)
        row_counts.append(written_df.count())
        return written_df

    monkeypatch.setattr(scratch, "write_table", write_and_count)
    return row_counts


@contextmanager
def settings(spark: SparkSession, overrides: Mapping[str, object]):
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
