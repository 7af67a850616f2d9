"""Clean conformed records from multiple data drops in one batch. Each drop is processed independently."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patloom.functions.text import normalize_country, normalize_key
from patloom.operators.conform import require_keys
from patloom.operators.dedupe import keep_first
from patloom.operators.skew import HotKeys
from patloom.plans import cleaning
from patloom.schemas import CLEAN_SCHEMAS


def _deduplicate_per_drop(records: DataFrame, key: str, *columns: str) -> DataFrame:
    valid_records = require_keys(records, key).select(
        "drop_id", key, *columns, "record_no"
    )
    return keep_first(valid_records, ["drop_id", key], "record_no").drop("record_no")


def patents_per_drop(records: DataFrame) -> DataFrame:
    """Clean and cast patent fields, keeping the first record per drop and patent."""
    cleaned = cleaning.clean_patent_fields(records, has_year=F.col("has_year"))
    return _deduplicate_per_drop(cleaned, *CLEAN_SCHEMAS["patents"].names)


def inventors_per_drop(records: DataFrame) -> DataFrame:
    """Return one name and country per drop and inventor, from inventor and location records.

    If any record in a drop's inventors file has a country, that column is used for the whole drop. Otherwise the
    country is looked up in the same drop's locations file.
    """
    source = F.col("source")
    inventor_records = records.filter(source == "inventors").withColumns(
        {
            "name": cleaning.inventor_name(F.col("has_name")),
            "location_id": normalize_key("location_id"),
        }
    )
    locations = _deduplicate_per_drop(
        records.filter(source == "locations"), "location_id", "country"
    )
    country_flags = inventor_records.groupBy("drop_id").agg(
        (F.count("country") > 0).alias("states_country")
    )

    inventors = _deduplicate_per_drop(
        inventor_records, "inventor_id", "name", "country", "location_id"
    )
    inventors = HotKeys(inventor_records, "drop_id").lookup(inventors, country_flags)
    with_location = HotKeys(inventor_records, ["drop_id", "location_id"]).lookup(
        inventors, locations.withColumnRenamed("country", "located_in"), "left"
    )
    country = F.when(F.col("states_country"), F.col("country")).otherwise(
        F.col("located_in")
    )
    return with_location.select(
        "drop_id", "inventor_id", "name", normalize_country(country).alias("country")
    )


def pairs_per_drop(records: DataFrame, entity: str) -> DataFrame:
    """Return distinct ``patent_id`` and ``entity`` id pairs per drop. Files missing either column yield no rows."""
    return (
        require_keys(records, "patent_id", entity)
        .select("drop_id", "patent_id", entity)
        .distinct()
    )
