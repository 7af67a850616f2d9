"""Lenient string parsing. Invalid values become null, with or without ANSI mode."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from patloom.functions.base import as_column, built_once
from patloom.functions.text import strip

_YEAR = "((?!0000)[0-9]{4})"

# Maps each date format's full-match regex to a replacement that reorders its groups as year-month-day.
# Supported formats: yyyy-MM-dd with an optional time, M/d/yyyy and yyyyMMdd.
DATE_FORMATS = {
    _YEAR + "-([0-9]{2})-([0-9]{2})(?:[ T].*)?": "$1-$2-$3",
    "([0-9]{1,2})/([0-9]{1,2})/" + _YEAR: "$3-$1-$2",
    _YEAR + "([0-9]{2})([0-9]{2})": "$1-$2-$3",
}


@built_once
def parse_date(
    value: Column | str, formats: Mapping[str, str] = DATE_FORMATS
) -> Column:
    """Parse a date in the years 1 to 9999, using plain yyyy-MM-dd or else the first matching format.

    Formats are validated by regex because a bare cast also accepts partial dates, reading ``202001`` as a year.
    """
    raw, text = as_column(value), strip(value)
    iso_date = F.when(raw.rlike(rf"\A{_YEAR}-[0-9][0-9]-[0-9][0-9]\z"), raw)
    anchored = {rf"(?s)\A{regex}\z": iso for regex, iso in formats.items()}
    candidates = [
        F.when(text.rlike(regex), F.regexp_replace(text, regex, iso))
        for regex, iso in anchored.items()
    ]
    return F.coalesce(iso_date, *candidates).try_cast("date")


def extract_year(value: Column | str) -> Column:
    """Extract the year from a date string."""
    return F.year(parse_date(value))


@built_once
def coerce_integer(value: Column | str) -> Column:
    """Parse a 32-bit integer, accepting forms such as ``2020.0``. Non-integral values become null."""
    return F.regexp_extract(strip(value), r"\A([+-]?[0-9]+)(?:\.0*)?\z", 1).try_cast(
        "int"
    )
