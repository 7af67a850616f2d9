"""Column expressions for normalizing ids, names and free text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from patloom.functions.base import as_column, built_once
from patloom.schemas import UNKNOWN_COUNTRY

# The 29 Unicode whitespace characters; the last is U+3000. Spark's ``trim`` only removes ASCII spaces.
WHITESPACE = "".join(
    character for character in map(chr, range(0x3001)) if character.isspace()
)

# A word is a run of letters or decimal digits, in any script.
WORD = r"[\p{L}\p{Nd}]+"


def _starts_with_visible_ascii(text: Column) -> Column:
    return text.between("!", "~")


@built_once
def strip(value: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace.

    ``btrim`` decodes the whole string, which dominates the cost of scanning ids. Nearly all values begin and end
    with a visible ASCII byte, and those are returned unchanged.
    """
    text = as_column(value)
    has_visible_end = F.substring(text.cast("binary"), -1, 1).between(
        F.lit(b"!"), F.lit(b"~")
    )
    return F.when(_starts_with_visible_ascii(text) & has_visible_end, text).otherwise(
        F.btrim(text, F.lit(WHITESPACE))
    )


@built_once
def has_text(value: Column | str) -> Column:
    """Check that a value is neither null nor blank. Never returns null."""
    text = as_column(value)
    return text.isNotNull() & (
        _starts_with_visible_ascii(text) | (F.btrim(text, F.lit(WHITESPACE)) != "")
    )


@built_once
def normalize_key(value: Column | str) -> Column:
    """Cast an id to a string and strip it, preserving case. Blank ids become null."""
    text = as_column(value).cast("string")
    return F.when(has_text(text), strip(text))


@built_once
def fill_and_strip(value: Column | str, default: str = "") -> Column:
    """Strip whitespace and replace nulls with ``default``."""
    return F.coalesce(strip(value), F.lit(default))


@built_once
def default_if_empty(value: Column | str, default: str) -> Column:
    """Return the stripped value, or ``default`` if the input is null or empty.

    Whitespace-only input becomes an empty string rather than ``default``.
    """
    text = as_column(value)
    return F.when(text != "", strip(text)).otherwise(default)


@built_once
def normalize_country(value: Column | str) -> Column:
    """Uppercase a country code, defaulting to ``UNK``. Codes are not validated, so ``NA`` (Namibia) is preserved."""
    return F.upper(default_if_empty(value, UNKNOWN_COUNTRY))


def is_known_country(value: Column | str) -> Column:
    """Check that a normalized country code is neither ``UNK`` nor empty."""
    return ~as_column(value).isin(UNKNOWN_COUNTRY, "")


@built_once
def full_name(first: Column | str, last: Column | str) -> Column:
    """Join first and last name with a space and strip the result. Return an empty string if both are missing."""
    return strip(F.concat_ws(" ", first, last))


@built_once
def assignee_name(
    organization: Column | str, first: Column | str, last: Column | str
) -> Column:
    """Return the organization name, falling back to the individual's full name if it is null or empty."""
    org_name = as_column(organization)
    return F.when(org_name != "", org_name).otherwise(full_name(first, last))


@built_once
def word_key(value: Column | str) -> Column:
    """Normalize text to lowercase words separated by single spaces.

    Tokenization runs first because lowercasing can add combining marks that would split words.
    """
    return F.lower(F.array_join(F.regexp_extract_all(value, F.lit(WORD), 0), " "))


@built_once
def words(value: Column | str) -> Column:
    """Tokenize text into lowercase words, preserving order and duplicates. ASCII uses an equivalent fast path."""
    ascii_words = F.regexp_extract_all(F.lower(value), F.lit("[a-z0-9]+"), 0)
    unicode_words = F.array_remove(F.split(word_key(value), " "), "")
    return F.when(F.octet_length(value) == F.length(value), ascii_words).otherwise(
        unicode_words
    )


def text_length(value: Column | str) -> Column:
    """Return the length in code points, or 0 for null."""
    return F.coalesce(F.length(value), F.lit(0))


def count_occurrences(value: Column | str, character: str) -> Column:
    """Count the occurrences of an ASCII character in a string."""
    return F.octet_length(value) - F.octet_length(F.replace(value, F.lit(character)))
