"""Parse many small files from a landing table with one row per file: ``file_id, drop_id, file_name, content``.

A *drop* is one delivered directory. Delimiters and headers vary by file, so they are detected per row with column
expressions, which lets a single query plan read any number of drops.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patloom.functions import delimited
from patloom.functions.text import strip
from patloom.operators.dedupe import keep_first
from patloom.sources.naming import (
    FILE_STEMS,
    HEADER_ALIASES,
    REQUIRED_SOURCE,
    candidate_names,
)


def _is_tab_delimited() -> Column:
    return delimited.has_tab_suffix(F.col("file_name")) | delimited.looks_tab_separated(
        F.col("content")
    )


def _file_priority(source: str) -> Column:
    """Return a sort key that orders a source's candidate files by priority; null for any other file."""
    priority = F.array_position(F.lit(candidate_names(source)), F.col("file_name"))
    return F.when(
        priority > 0, F.struct(priority.alias("place"), "file_id", "file_name")
    )


def detect_delimiters(landing_df: DataFrame) -> DataFrame:
    """Detect each file's delimiter (tab or comma) and report whether it was inferred from the suffix or content."""
    return landing_df.select(
        "file_id",
        F.when(_is_tab_delimited(), "tab").otherwise("comma").alias("delimiter"),
        F.when(delimited.has_tab_suffix(F.col("file_name")), "suffix")
        .otherwise("content")
        .alias("decided_by"),
    )


def resolve_sources(landing_df: DataFrame) -> DataFrame:
    """Return the file to read and a ``status`` per drop and source; ``tried`` lists the candidates if none exists."""
    selected = landing_df.groupBy("drop_id").agg(
        *(F.min(_file_priority(source)).alias(source) for source in FILE_STEMS)
    )

    def build_source_status(source: str) -> Column:
        selected_file = F.col(source)
        missing_status = (
            "missing_required" if source == REQUIRED_SOURCE else "missing_optional"
        )
        return F.struct(
            F.lit(source).alias("source"),
            selected_file["file_id"].alias("file_id"),
            selected_file["file_name"].alias("file_name"),
            F.when(selected_file.isNull(), missing_status)
            .otherwise("found")
            .alias("status"),
            F.when(selected_file.isNull(), F.lit(candidate_names(source))).alias(
                "tried"
            ),
        )

    return selected.select(
        "drop_id", F.inline(F.array(*map(build_source_status, FILE_STEMS)))
    )


def select_source_files(landing_df: DataFrame, sources: Sequence[str]) -> DataFrame:
    """Select the highest-priority file per drop for each of ``sources``, and add a ``source`` column."""
    source = F.coalesce(
        *(
            F.when(F.col("file_name").isin(candidate_names(name)), name)
            for name in sources
        )
    )
    file_names = [
        name for source_name in sources for name in candidate_names(source_name)
    ]
    candidates = landing_df.filter(F.col("file_name").isin(file_names)).withColumn(
        "source", source
    )
    return keep_first(
        candidates, ["drop_id", "source"], F.coalesce(*map(_file_priority, sources))
    )


def _with_headers(landing_df: DataFrame) -> DataFrame:
    """Add ``is_tab`` and ``headers``, and strip the byte order mark from ``content``."""
    content = F.col("content")
    is_tab = F.col("is_tab")
    return (
        landing_df.withColumns(
            {
                "is_tab": _is_tab_delimited(),
                "content": delimited.strip_byte_order_mark(content),
            }
        )
        .withColumn("headers", delimited.first_record(content, is_tab))
        .withColumn(
            "headers",
            F.transform(
                delimited.split_fields(F.col("headers"), is_tab), delimited.field_value
            ),
        )
    )


def _explode_records(files_df: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Explode files into data records with quoted ``fields`` and a ``status``. Keep passthrough columns small."""
    is_tab = F.col("is_tab")
    width = F.col("width")
    field_count = F.size("fields")
    records = F.posexplode(delimited.split_records(F.col("content"), is_tab)).alias(
        "record_no", "record"
    )
    return (
        files_df.withColumn("width", F.size("headers"))
        .select(*passthrough_columns, "is_tab", "width", records)
        .filter(F.col("record_no") > 0)
        .withColumn("fields", delimited.split_fields(F.col("record"), is_tab))
        .withColumn(
            "status",
            F.when(field_count < width, "short")
            .when(field_count > width, "long")
            .otherwise("ok"),
        )
    )


def scan_records(landing_df: DataFrame) -> DataFrame:
    """Parse each data record into an array of values, flagged ``ok``, ``short`` or ``long`` relative to its header."""
    values = F.transform("fields", delimited.field_value).alias("fields")
    return _explode_records(_with_headers(landing_df), "file_id").select(
        "file_id", "record_no", values, "status"
    )


def _with_column_numbers(landing_df: DataFrame, sources: Sequence[str]) -> DataFrame:
    """Return the selected files with headers and ``column_numbers``, mapping each target to a 1-based index or null."""
    files_df = _with_headers(select_source_files(landing_df, sources))
    reversed_headers = F.col("_backwards")

    def find_column_number(aliases: Sequence[str]) -> Column:
        best_alias = F.get(F.array_intersect(F.lit(list(aliases)), reversed_headers), 0)
        return (
            F.size(reversed_headers)
            + 1
            - F.array_position(reversed_headers, best_alias)
        ).cast("int")

    def build_column_map(source: str) -> Column:
        aliases = HEADER_ALIASES[source]
        column_map = F.map_from_arrays(
            F.lit(list(aliases)), F.array(*map(find_column_number, aliases.values()))
        )
        return F.when(F.col("source") == source, column_map)

    # Search in reverse so that duplicate headers resolve to the last occurrence.
    normalized = files_df.withColumn(
        "_backwards",
        F.reverse(F.transform("headers", lambda name: F.lower(strip(name)))),
    )
    return normalized.withColumn(
        "column_numbers", F.coalesce(*map(build_column_map, sources))
    ).drop("_backwards")


def resolve_headers(landing_df: DataFrame) -> DataFrame:
    """Return the position and name of the matching header for each canonical column of each selected file."""
    sources = list(FILE_STEMS)
    files_df = _with_column_numbers(landing_df, sources)
    # The map is never empty. A plain explode would add a non-empty filter that reparses the header once per alias.
    exploded_targets = F.explode_outer("column_numbers").alias("target", "column_no")
    targets = files_df.select("file_id", "source", "headers", exploded_targets)
    header = F.try_element_at("headers", F.col("column_no"))
    return targets.select(
        "file_id", "target", "source", "column_no", header.alias("header")
    )


def conformed_records(
    landing_df: DataFrame, sources: Sequence[str], targets: Sequence[str]
) -> DataFrame:
    """Return the records of the files selected for ``sources``, with one string column per target.

    ``has_<target>`` indicates whether the file contains that column. If a record has more fields than its header,
    its values may be misaligned, and ``rejected`` holds its raw text.
    """
    files_df = _with_column_numbers(landing_df, sources)
    positions = {
        target: F.try_element_at("column_numbers", F.lit(target)) for target in targets
    }
    return _explode_records(
        files_df, "drop_id", "source", "file_id", "column_numbers"
    ).select(
        "drop_id",
        "source",
        "file_id",
        "record_no",
        F.when(F.col("status") == "long", F.col("record")).alias("rejected"),
        *(
            delimited.field_value(F.try_element_at("fields", pos)).alias(target)
            for target, pos in positions.items()
        ),
        *(pos.isNotNull().alias(f"has_{target}") for target, pos in positions.items()),
    )


def delivery_health(landing_df: DataFrame) -> DataFrame:
    """Report total, short and long record counts and missing canonical columns for each selected file.

    Records are counted within each file's row, which avoids shuffling individual records.
    """
    sources = list(FILE_STEMS)
    is_tab = F.col("is_tab")
    header_width = F.size("headers")
    records = F.filter(
        delimited.split_records(F.col("content"), is_tab), lambda _, index: index > 0
    )
    widths = F.transform(
        records, lambda record: F.size(delimited.split_fields(record, is_tab))
    )
    unmatched = F.map_filter(
        "column_numbers", lambda _, column_number: column_number.isNull()
    )
    return (
        _with_column_numbers(landing_df, sources)
        .withColumn("widths", widths)
        .select(
            "drop_id",
            "source",
            "file_id",
            F.size("widths").alias("records"),
            F.size(F.filter("widths", lambda width: width < header_width)).alias(
                "short_records"
            ),
            F.size(F.filter("widths", lambda width: width > header_width)).alias(
                "long_records"
            ),
            F.sort_array(F.map_keys(unmatched)).alias("missing_columns"),
        )
    )
