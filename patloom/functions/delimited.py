"""Column expressions for parsing CSV and TSV text.

A field that starts with a double quote may contain delimiters, line breaks and escaped (doubled) quotes. Elsewhere a
quote is a literal character, as are a backslash and a CR not followed by LF. All patterns use possessive quantifiers,
so they neither backtrack nor recurse on long fields.
"""

from collections.abc import Callable
from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F

from patloom.functions.base import as_column, built_once
from patloom.functions.text import count_occurrences

TAB, COMMA = "\t", ","

# Number of leading characters sampled to detect a file's delimiter.
SNIFF_SAMPLE_CHARS = 5000

_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
_QUOTED_TEXT = '(?:[^"]++|"")*+'


def _field_pattern(delimiter: str) -> str:
    return f'(?:"{_QUOTED_TEXT}")?+[^{delimiter}]*+'


def _record(delimiter: str) -> str:
    return rf'(?:[^"\r\n]++|(?<![^{delimiter}\n])"{_QUOTED_TEXT}"|"|\r(?!\n))++'


def _branch_on_delimiter(is_tab: Column, builder: Callable[[str], Column]) -> Column:
    """Branch on the delimiter, so that each pattern is a constant and is compiled once."""
    return F.when(is_tab, builder(TAB)).otherwise(builder(COMMA))


def has_tab_suffix(file_name: Column) -> Column:
    """Check whether a file name ends in ``.tsv``, ignoring case."""
    return file_name.rlike(r"(?i)\.tsv\z")


def looks_tab_separated(content: Column) -> Column:
    """Check whether tabs outnumber commas in the first ``SNIFF_SAMPLE_CHARS`` characters."""
    sample = F.substring(content, 1, SNIFF_SAMPLE_CHARS)
    return count_occurrences(sample, TAB) > count_occurrences(sample, COMMA)


def strip_byte_order_mark(content: Column) -> Column:
    """Remove the leading byte order mark (BOM), if present."""
    return F.when(
        content.startswith(_BYTE_ORDER_MARK), F.substr(content, F.lit(2))
    ).otherwise(content)


def split_records(content: Column, is_tab: Column) -> Column:
    """Split text into records, dropping line terminators and empty lines."""
    return _branch_on_delimiter(
        is_tab,
        lambda delimiter: F.regexp_extract_all(content, F.lit(_record(delimiter)), 0),
    )


def first_record(content: Column, is_tab: Column) -> Column:
    """Return the first record, or an empty string if there is none."""
    return _branch_on_delimiter(
        is_tab, lambda delimiter: F.regexp_extract(content, _record(delimiter), 0)
    )


def split_fields(record: Column, is_tab: Column) -> Column:
    """Split a record into fields, preserving their quotes."""

    def split_on(delimiter: str) -> Column:
        terminated = F.concat(record, F.lit(delimiter))
        quote_aware = F.regexp_extract_all(
            terminated, F.lit(f"({_field_pattern(delimiter)}){delimiter}"), 1
        )
        return F.when(record.contains('"'), quote_aware).otherwise(
            F.split(record, delimiter)
        )

    return _branch_on_delimiter(is_tab, split_on)


def field_value(field: Column) -> Column:
    """Unquote and unescape a field without stripping whitespace. Empty fields become null."""
    unquoted = F.regexp_replace(field, rf'\A"({_QUOTED_TEXT})"', "$1")
    value = F.when(
        field.startswith('"'), F.replace(unquoted, F.lit('""'), F.lit('"'))
    ).otherwise(field)
    return F.when(~field.isin("", '""'), value)


def runs_on(field: Column) -> Column:
    """Check whether a multiline field has text after its closing quote.

    This indicates that an unbalanced quote merged several records into one field.
    """
    return field.contains("\n") & field.rlike(rf'\A"{_QUOTED_TEXT}"[^"]')


@built_once
def ends_inside_quotes(
    line: Column | str, delimiter: str, start_state: Literal["outside", "inside"]
) -> Column:
    """Check whether a line ends inside a quoted field, given the quote state at the start of the line."""
    line = as_column(line)
    starts_inside = start_state == "inside"
    closed_fields = f'(?:(?:"{_QUOTED_TEXT}"|(?!"))[^{delimiter}]*+{delimiter})*+'
    text = F.concat(F.lit('"'), line) if starts_inside else line
    return F.when(
        line.contains('"'), text.rlike(rf'\A{closed_fields}"{_QUOTED_TEXT}\z')
    ).otherwise(starts_inside)
