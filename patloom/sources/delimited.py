"""Read CSV and TSV files with a header row. A path may also be a directory of part files with the same header.

The same reader handles raw and clean files of any size, following the grammar in ``functions/delimited.py``.
Each file is parsed once, in parallel, and materialized to scratch storage. This rejects a malformed file before a job
overwrites any output, and lets several tables be derived from one file without parsing it again.
"""

import logging
from collections.abc import Sequence
from typing import NoReturn

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F

from patloom.functions.base import built_once
from patloom.functions.delimited import (
    COMMA,
    SNIFF_SAMPLE_CHARS,
    TAB,
    field_value,
    runs_on,
    split_fields,
)
from patloom.functions.text import count_occurrences
from patloom.operators.conform import empty_table
from patloom.schemas import LONG, ROW_ID, schema_of
from patloom.sources import multiline
from patloom.sources.naming import REQUIRED_SOURCE, candidate_names
from patloom.storage import files
from patloom.storage.scratch import materialize

log = logging.getLogger(__name__)

# Quotes inside a quoted field are escaped by doubling. No other character, including backslash or NUL, is an escape.
CSV_DIALECT = {
    "quote": '"',
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "encoding": "UTF-8",
}

# A record whose fragments add up to more than this size is treated as having an unclosed quote.
MAX_RECORD_BYTES = 256 * 1024 * 1024

# Maximum number of leading fields stored as separate columns; the remaining fields are stored in an array.
_MAX_FIELD_COLUMNS = 64

_IS_RECORD_PREDICATE = "shape.width > 0"
_UNCLOSED_QUOTE_MESSAGE = "has a quote that is not closed"


class MalformedFileError(ValueError):
    """Raised when a file cannot be parsed without losing or corrupting data."""


def file_order_key() -> Column:
    """Return a sort key that restores the original row order of a file scan, regardless of partitioning."""
    return F.struct(
        F.col("_metadata.file_name"),
        F.col("_metadata.file_block_start"),
        F.monotonically_increasing_id().alias("row"),
    )


def find_source(spark: SparkSession, raw_dir: str, source: str) -> str | None:
    """Return the path of a source's highest-priority file, if any. Only the patents file is required."""
    names = candidate_names(source)
    source_path = next(
        (
            path
            for name in names
            if files.exists(spark, path := files.join(raw_dir, name))
        ),
        None,
    )
    if source_path is None:
        message = f"No {source} file in {raw_dir}; tried {', '.join(names)}"
        if source == REQUIRED_SOURCE:
            raise FileNotFoundError(message)
        log.warning("%s. Going on with an empty table.", message)
    return source_path


def detect_delimiter(spark: SparkSession, path: str) -> str:
    """Return tab for a ``.tsv`` path or if tabs outnumber commas at the start of the file, otherwise comma."""
    if str(path).lower().endswith(".tsv"):
        return TAB
    lines = spark.read.text(str(path), lineSep="\n").select(
        F.substring("value", 1, SNIFF_SAMPLE_CHARS)
    )
    sample = "\n".join(line for (line,) in lines.take(SNIFF_SAMPLE_CHARS))[
        :SNIFF_SAMPLE_CHARS
    ]
    return max((COMMA, TAB), key=sample.count)


@built_once
def _split_fields(delimiter: str) -> Column:
    """Strip any trailing CR from ``text`` and split it into fields, preserving their quotes."""
    text = F.col("text")
    record = F.when(text.endswith("\r"), F.left(text, F.length(text) - 1)).otherwise(
        text
    )
    return split_fields(record, F.lit(delimiter == TAB))


@built_once
def _field_value_at(index: int, has_column: bool) -> Column:
    return field_value(
        F.col(f"field_{index}") if has_column else F.get("fields", index)
    )


@built_once
def _record_shape() -> Column:
    """Return a struct of the field count (``width``, 0 for an empty line) and an unclosed-quote flag (``runs_on``)."""
    width = F.when(F.col("fields") != F.array(F.lit("")), F.size("fields")).otherwise(0)
    return F.struct(width.alias("width"), F.exists("fields", runs_on).alias("runs_on"))


@built_once
def _max_record_shape() -> Column:
    return F.struct(F.max("shape.width"), F.bool_or("shape.runs_on")).alias("shape")


@built_once
def _header_summary() -> Column:
    """Return an aggregate of the first part file's header and whether any other part's differs, ignoring case."""
    header = F.when(
        F.col("is_header"),
        F.transform("fields", lambda field: F.coalesce(field_value(field), F.lit(""))),
    )
    lowercase_header = F.transform(header, lambda name: F.lower(name))
    first_header = F.min_by(header, F.when(F.col("is_header"), F.col("file")))
    return F.struct(
        first_header, F.min(lowercase_header) != F.max(lowercase_header)
    ).alias("headers")


def _field_columns(spark: SparkSession, path: str, delimiter: str) -> list[str]:
    """Return column names for the leading fields. The count is estimated from one line and only affects performance."""
    widths = (
        spark.read.text(path, lineSep="\n")
        .select(count_occurrences("value", delimiter) + 1)
        .take(1)
    )
    return [
        f"field_{index}"
        for index in range(min(widths[0][0] if widths else 1, _MAX_FIELD_COLUMNS))
    ]


def _parse_records(df: DataFrame, delimiter: str, columns: Sequence[str]) -> DataFrame:
    leading_fields = {
        name: F.get("fields", index) for index, name in enumerate(columns)
    }
    return (
        df.withColumn("fields", _split_fields(delimiter))
        .withColumns({"shape": _record_shape(), **leading_fields})
        .drop("text")
    )


def _materialize_records(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Materialize records, storing each field once. Separate field columns compress well and allow column pruning."""
    overflow_fields = F.slice("fields", len(columns) + 1, F.size("fields"))
    materialized = materialize(records.withColumn("fields", overflow_fields), "records")
    return materialized.withColumn(
        "fields", F.concat(F.array_compact(F.array(*columns)), "fields")
    )


def _raise_malformed_record(
    records: DataFrame, malformed_ids: DataFrame, path: str, reason: str
) -> NoReturn:
    """Raise an error for the first malformed record, reporting its number within its file. The header is record 1."""
    file, block, line = malformed_ids.toDF(ROW_ID).agg(F.min(ROW_ID)).first()[0]
    first_malformed_id = F.struct(
        F.lit(file), F.lit(block).cast("long"), F.lit(line).cast("long")
    )
    preceding_count = records.filter(
        (F.col("file") == file) & (F.col(ROW_ID) < first_malformed_id)
    ).count()
    raise MalformedFileError(
        f"Record {preceding_count + 1} of {file} at {path} {reason}."
    )


def _reassemble_records(
    fragments: DataFrame, path: str, delimiter: str, columns: Sequence[str]
) -> DataFrame:
    """Return all records, reassembling those that span multiple fragments."""
    blocks = materialize(multiline.resolve_block_states(fragments), "blocks")
    assigned = multiline.assign_fragments_to_records(fragments, blocks)
    text = F.concat(F.array_join("fields", delimiter), "line_end").alias("text")
    partial_records = materialize(
        assigned.filter("NOT whole").select("record", "block", "line", text), "partial"
    )
    by_record = partial_records.groupBy(F.col("record").alias(ROW_ID))

    oversized = by_record.agg(F.sum(F.octet_length("text")).alias("size")).filter(
        F.col("size") > MAX_RECORD_BYTES
    )
    unclosed_ids = blocks.select("unclosed").dropna().union(oversized.select(ROW_ID))
    if not unclosed_ids.isEmpty():
        _raise_malformed_record(
            assigned.filter(f"record = {ROW_ID} AND {_IS_RECORD_PREDICATE}"),
            unclosed_ids,
            path,
            _UNCLOSED_QUOTE_MESSAGE,
        )

    sorted_texts = F.sort_array(F.collect_list(F.struct("block", "line", "text")))[
        "text"
    ]
    record_texts = by_record.agg(F.array_join(sorted_texts, "\n").alias("text"))
    merged = _parse_records(record_texts, delimiter, columns).select("*", f"{ROW_ID}.*")
    return (
        assigned.filter(f"whole AND {_IS_RECORD_PREDICATE}")
        .select(merged.columns)
        .union(materialize(merged, "rejoined"))
    )


def _read_records(
    spark: SparkSession, path: str, delimiter: str
) -> tuple[DataFrame, Row, Row]:
    """Return the records (``file, row_id, fields, shape, is_header``), header summary and maximum record shape."""
    fragments = multiline.read_pieces(spark, path, delimiter).selectExpr(
        "*",
        r"if(endswith(text, '\r'), '\r', '') AS line_end",
        "block = 0 AND line = 0 AS is_header",
    )
    # If no fragment ends inside quotes when its block starts outside them, then every block starts outside quotes.
    needs_reassembly = F.expr(
        f"bool_or(outside.open OR (is_header AND NOT {_IS_RECORD_PREDICATE})) AS unsettled"
    )
    observation = Observation()
    columns = _field_columns(spark, path, delimiter)
    observed = _parse_records(fragments, delimiter, columns).observe(
        observation, _header_summary(), _max_record_shape(), needs_reassembly
    )
    fragments = _materialize_records(observed, columns).withColumn(
        ROW_ID, F.struct("file", "block", "line")
    )
    metrics = observation.get
    if not metrics["unsettled"]:
        return (
            fragments.filter(_IS_RECORD_PREDICATE),
            metrics["headers"],
            metrics["shape"],
        )

    records = _reassemble_records(fragments, path, delimiter, columns)
    header_ids = materialize(
        records.groupBy("file").agg(F.min(ROW_ID).alias("first")), "headers"
    )
    records = records.join(header_ids, "file").withColumn(
        "is_header", F.col(ROW_ID) == F.col("first")
    )
    leading_records = records.filter(
        F.col("block") <= F.lit(header_ids.agg(F.max("first.block")).first()[0])
    )
    return (
        records,
        leading_records.agg(_header_summary()).first()[0],
        records.agg(_max_record_shape()).first()[0],
    )


def read_delimited(
    spark: SparkSession,
    path: str,
    delimiter: str | None = None,
    null_tokens: Sequence[str] = (),
) -> DataFrame:
    """Read a delimited file as string columns named after its header, plus a ``row_id`` that sorts in file order.

    LF and CRLF line endings may be mixed, and empty lines are skipped. Types are not inferred, so ``007`` keeps its
    leading zeros, and only empty fields and ``null_tokens`` become null. Short records are padded with nulls.
    Raises :class:`MalformedFileError` for extra fields, an unclosed quote, or part files with different headers.
    """
    path = str(path)
    delimiter = delimiter or detect_delimiter(spark, path)
    records, (headers, headers_differ), (max_width, has_unclosed_quote) = _read_records(
        spark, path, delimiter
    )
    if headers is None:
        return empty_table(spark, schema_of(row_id=LONG))
    if headers_differ:
        raise MalformedFileError(f"Not all parts of {path} have the header {headers}.")
    if has_unclosed_quote:
        _raise_malformed_record(
            records,
            records.filter("shape.runs_on").select(ROW_ID),
            path,
            _UNCLOSED_QUOTE_MESSAGE,
        )
    if max_width > len(headers):
        malformed_ids = records.filter(F.col("shape.width") > len(headers)).select(
            ROW_ID
        )
        _raise_malformed_record(
            records,
            malformed_ids,
            path,
            f"has more than the header's {len(headers)} fields",
        )

    positional_names = [f"_{index}" for index in range(len(headers))]
    values = (
        _field_value_at(index, f"field_{index}" in records.columns)
        for index in range(len(headers))
    )
    df = (
        records.filter("NOT is_header")
        .select(*values, ROW_ID)
        .toDF(*positional_names, ROW_ID)
    )
    if null_tokens:
        df = df.replace(list(null_tokens), None, positional_names)
    return df.toDF(
        *(f"source_{name}" if name.lower() == ROW_ID else name for name in headers),
        ROW_ID,
    )


def read_source(spark: SparkSession, raw_dir: str, source: str, **options) -> DataFrame:
    """Read a source from ``raw_dir``, returning an empty DataFrame if an optional source is missing."""
    path = find_source(spark, raw_dir, source)
    return (
        read_delimited(spark, path, **options)
        if path
        else empty_table(spark, schema_of(row_id=LONG))
    )
