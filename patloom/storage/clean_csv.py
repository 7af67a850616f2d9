"""Read and write clean tables as CSV at ``<clean_dir>/clean_<table>.csv``, for exchange with other tools.

Tables are written as directories of UTF-8 part files with headers. A single file of the same name can also be read.
"""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from patloom.functions.parsing import coerce_integer, parse_date
from patloom.operators.conform import empty_table, ensure_columns
from patloom.operators.dedupe import keep_first
from patloom.schemas import CLEAN_SCHEMAS, PRIMARY_KEYS, ROW_ID
from patloom.session import run_concurrently
from patloom.sources.delimited import CSV_DIALECT, MalformedFileError, read_delimited
from patloom.storage import files

_PARSERS = {"filing_date": parse_date, "year": coerce_integer}

# Preserve leading and trailing whitespace on write.
WRITE_OPTIONS = CSV_DIALECT | {
    "header": "true",
    "dateFormat": "yyyy-MM-dd",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def clean_path(clean_dir: str, name: str) -> str:
    """Return the path of a clean table."""
    return files.join(clean_dir, f"clean_{name}.csv")


def write_clean(
    table: DataFrame, clean_dir: str, name: str, append: bool = False
) -> int:
    """Overwrite or append to a clean table and return the number of rows written."""
    observation = Observation()
    df = ensure_columns(table, CLEAN_SCHEMAS[name]).observe(
        observation, F.count("*").alias("rows")
    )
    df.write.options(**WRITE_OPTIONS).csv(
        clean_path(clean_dir, name), mode="append" if append else "overwrite"
    )
    return observation.get["rows"]


def export_batches(batches: Iterable[DataFrame], clean_dir: str, name: str) -> int:
    """Export a table in batches: the first overwrites any existing export and the rest are appended."""
    return sum(
        write_clean(batch, clean_dir, name, append=index > 0)
        for index, batch in enumerate(batches)
    )


def read_clean(
    spark: SparkSession, clean_dir: str, name: str, deduplicate: bool = False
) -> DataFrame:
    """Read a clean table with its declared schema. Empty strings are preserved; a missing date or year is null.

    Row order only matters with ``deduplicate``, which keeps the first row for each primary key. Use it for files
    from tools that allow duplicate keys.
    """
    path = clean_path(clean_dir, name)
    schema = CLEAN_SCHEMAS[name]
    if files.exists(spark, files.join(path, "_temporary")):
        raise RuntimeError(
            f"{path} is half written; run the job that produces it again."
        )
    table = read_delimited(spark, path, ",")
    *headers, _ = table.columns
    if not headers:
        return empty_table(spark, schema)
    if [header.lower() for header in headers] != schema.names:
        raise MalformedFileError(
            f"{path} has the header {headers} instead of {schema.names}."
        )
    table = table.toDF(*schema.names, ROW_ID)
    if deduplicate:
        table = keep_first(table, PRIMARY_KEYS[name])
    return table.select(
        *(_PARSERS.get(column, F.col)(column).alias(column) for column in schema.names)
    ).fillna("")


def read_clean_tables(
    spark: SparkSession, clean_dir: str, names: Iterable[str], **options
) -> dict[str, DataFrame]:
    """Read several clean tables concurrently."""
    return run_concurrently(
        spark,
        {
            name: partial(read_clean, spark, clean_dir, name, **options)
            for name in names
        },
    )


def read_clean_if_present(
    spark: SparkSession, clean_dir: str, name: str
) -> DataFrame | None:
    """Read a clean table, or return ``None`` if it does not exist."""
    return (
        read_clean(spark, clean_dir, name)
        if files.exists(spark, clean_path(clean_dir, name))
        else None
    )
