"""Column expressions for formatting numbers and lists in reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from patloom.functions.base import as_column


def rounded_ratio(
    count: Column | str, total: Column | str, decimal_places: int = 4
) -> Column:
    """Return ``count / total`` rounded half up, or null if the total is 0.

    Rounding uses integer arithmetic, so a tie such as 1/32 does not depend on its floating-point representation.
    """
    scale = 10**decimal_places
    dividend, divisor = (
        as_column(value).cast("decimal(20, 0)") for value in (count, total)
    )
    scaled_ratio = F.call_function(
        "div", dividend * (2 * scale) + divisor, F.nullif(divisor * 2, F.lit(0))
    )
    return scaled_ratio / float(scale)


def format_count(count: Column | str) -> Column:
    """Format an integer with commas as thousands separators, regardless of locale."""
    return F.format_number(count, 0)


def collect_ordered_records(
    position: Column | str, *fields: Column | str, where: Column | None = None
) -> Column:
    """Aggregate the rows of a short ranking into an array of structs, ordered by ``position``."""
    entry = F.struct(
        as_column(position).alias("position"), F.struct(*fields).alias("record")
    )
    entries = F.collect_list(entry if where is None else F.when(where, entry))
    return F.sort_array(entries).getField("record")


def to_json_text(value: Column | str) -> Column:
    """Serialize a value to a JSON string, including null fields."""
    return F.to_json(value, {"ignoreNullFields": "false"})
