"""Data quality reports. Loads never reject rows, so key and referential integrity violations are reported here."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patloom.functions.text import has_text, strip
from patloom.operators.conform import require_keys, union_tables, union_with_label
from patloom.plans import cleaning
from patloom.plans.model import ExtractModel, PatentModel
from patloom.schemas import PRIMARY_KEYS, ROW_ID

# Per raw table: the expected key columns, and the name columns of which at least one should be populated.
RAW_KEYS = {
    "raw_patents": (("patent_id",), ()),
    "raw_abstracts": (("patent_id",), ()),
    "raw_inventors": (
        ("patent_id", "inventor_id"),
        ("disambig_inventor_name_first", "disambig_inventor_name_last"),
    ),
    "raw_assignees": (
        ("patent_id", "assignee_id"),
        (
            "disambig_assignee_organization",
            "disambig_assignee_individual_name_first",
            "disambig_assignee_individual_name_last",
        ),
    ),
    "raw_locations": (("location_id",), ()),
}


def _total(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when there are no values."""
    return F.coalesce(F.sum(column), F.lit(0))


def _pad_with_null_rows(rows: DataFrame, column: str, values: list[str]) -> DataFrame:
    """Append a row of nulls for each value of ``column``, so that every group appears even if the input is empty."""
    placeholders = rows.sparkSession.range(0, 1, numPartitions=1).select(
        F.explode(F.lit(values)).alias(column)
    )
    return rows.unionByName(placeholders, allowMissingColumns=True)


def count_key_violations(
    table: DataFrame, keys: Sequence[str], name_cols: Sequence[str] = ()
) -> DataFrame:
    """Return one row counting missing keys, duplicate keys and rows with no value in any of ``name_cols``."""
    has_all_keys = F.least(F.lit(True), *map(has_text, keys))
    missing_name = ~F.greatest(
        F.lit(not name_cols), F.lit(False), *map(has_text, name_cols)
    )
    key = F.when(has_all_keys, F.array(*map(strip, keys)))
    per_key = table.groupBy(key.alias("key")).agg(
        F.count("*").alias("rows"), F.count_if(missing_name).alias("nameless")
    )
    missing_key = F.col("key").isNull()
    row_count = F.col("rows")
    return per_key.agg(
        _total(row_count).alias("row_count"),
        _total(F.when(missing_key, row_count)).alias("null_key_rows"),
        F.count_if(~missing_key & (row_count > 1)).alias("duplicate_keys"),
        _total(F.when(~missing_key, row_count - 1)).alias("surplus_rows"),
        _total("nameless").alias("nameless_rows"),
    )


def audit_raw_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count key violations in raw tables, returning one row per table."""
    audits = {
        name: count_key_violations(table, *RAW_KEYS[name])
        for name, table in tables.items()
    }
    return union_with_label("table_name", audits)


def audit_clean_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count key violations in clean or warehouse tables, returning one row per table."""
    audits = {
        name: count_key_violations(
            table,
            PRIMARY_KEYS[name],
            [column for column in table.columns if column == "name"],
        )
        for name, table in tables.items()
    }
    return union_with_label("table_name", audits)


def count_orphans(name: str, children: DataFrame, **parents: DataFrame) -> DataFrame:
    """Count checked rows, orphan rows and distinct orphan ids for each foreign key mapped to a table in ``parents``.

    Child and parent ids are unioned and aggregated together. ``children`` is read once for all its foreign keys, and
    partial aggregation reduces a hot key to one row per task before the shuffle.
    """
    child_ids = children.unpivot([], list(parents), "key", "id").withColumn(
        "rows", F.lit(1)
    )
    parent_ids = union_with_label(
        "key",
        {key: table.select(F.col(key).alias("id")) for key, table in parents.items()},
    )
    is_orphan = F.col("known").isNull() & (F.col("rows") > 0)
    return (
        _pad_with_null_rows(child_ids, "key", list(parents))
        .unionByName(
            parent_ids.withColumn("known", F.lit(True)), allowMissingColumns=True
        )
        .groupBy("key", "id")
        .agg(F.sum("rows").alias("rows"), F.max("known").alias("known"))
        .groupBy(F.concat(F.lit(f"{name}."), "key").alias("link"))
        .agg(
            _total("rows").alias("checked_rows"),
            _total(F.when(is_orphan, F.col("rows"))).alias("orphan_rows"),
            F.count_if(is_orphan).alias("orphan_ids"),
        )
    )


def audit_bridge_links(model: PatentModel) -> DataFrame:
    """Count bridge rows whose patent, inventor or company does not exist, returning one row per foreign key."""
    parents = {
        "patent_id": model.bibliography,
        "inventor_id": model.inventor_names,
        "company_id": model.companies,
    }
    return count_orphans("relationships", model.relationships, **parents)


def audit_extract_links(model: ExtractModel) -> DataFrame:
    """Count orphan bridge rows, abstracts without a patent and inventor rows with an unknown location."""
    inventors_with_location = require_keys(
        cleaning.conform(model.raw("inventors"), "inventors"), "location_id"
    )
    return union_tables(
        [
            audit_bridge_links(model),
            count_orphans("abstracts", model.abstracts, patent_id=model.bibliography),
            count_orphans(
                "raw_inventors", inventors_with_location, location_id=model.locations
            ),
        ]
    )


def find_conflicting_keys(model: ExtractModel) -> DataFrame:
    """Find ids with conflicting cleaned values, reporting the retained value and how many rows differ from it."""

    def unpivot_attributes(rows: DataFrame, key: str, **attributes: str) -> DataFrame:
        renamed = rows.select(
            F.col(key).alias("entity_id"),
            ROW_ID,
            *(F.col(c).alias(a) for a, c in attributes.items()),
        )
        return renamed.unpivot(
            ["entity_id", ROW_ID], list(attributes), "attribute", "value"
        )

    raw_inventors = model.raw("inventors")
    inventors = cleaning.with_location_country(
        cleaning.inventor_rows(raw_inventors), raw_inventors, model.locations
    )
    locations = cleaning.prepare_location_rows(model.raw("locations"))
    attribute_values = (
        unpivot_attributes(
            cleaning.prepare_patent_rows(model.raw("patents"), ROW_ID),
            "patent_id",
            patent_title="title",
        )
        .unionByName(
            unpivot_attributes(
                inventors,
                "inventor_id",
                inventor_name="name",
                inventor_country="country",
            )
        )
        .unionByName(
            unpivot_attributes(
                cleaning.company_rows(model.raw("companies")),
                "company_id",
                company_name="name",
            )
        )
        .unionByName(
            unpivot_attributes(locations, "location_id", location_country="country")
        )
    )
    return (
        attribute_values.groupBy("attribute", "entity_id", "value")
        .agg(F.count("*").alias("rows"), F.min(ROW_ID).alias("first_row"))
        .groupBy("attribute", "entity_id")
        .agg(
            F.count("*").alias("value_count"),
            F.min_by("value", "first_row").alias("kept_value"),
            (F.sum("rows") - F.min_by("rows", "first_row")).alias("dissenting_rows"),
        )
        .filter(F.col("value_count") > 1)
    )


def text_columns(table: DataFrame) -> list[str]:
    """Return the names of a table's string columns."""
    return [name for name, dtype in table.dtypes if dtype == "string"]


def all_null_columns(table: DataFrame) -> DataFrame:
    """Return ``column_name, all_null`` for each string column, in a single pass without shuffling the values."""
    string_cols = text_columns(table)
    all_null_flags = table.agg(
        *((F.count(name) == 0).alias(name) for name in string_cols)
    )
    return all_null_flags.unpivot([], string_cols, "column_name", "all_null")


def profile_columns(table: DataFrame) -> DataFrame:
    """Profile each string column in one scan: null, blank and padded counts, exact cardinality and maximum length."""
    string_cols = text_columns(table)
    value = F.col("value")
    stripped = F.col("stripped")
    value_stats = (
        table.unpivot([], string_cols, "column_name", "value")
        .withColumn("stripped", strip(value))
        .groupBy("column_name", "stripped")
        .agg(
            F.count("*").alias("rows"),
            F.count_if(value != stripped).alias("padded"),
            F.max(F.length(value)).alias("length"),
        )
    )
    return (
        _pad_with_null_rows(value_stats, "column_name", string_cols)
        .groupBy("column_name")
        .agg(
            _total(F.when(stripped.isNull(), F.col("rows"))).alias("null_count"),
            _total(F.when(stripped == "", F.col("rows"))).alias("blank_count"),
            _total(F.when(stripped != "", F.col("padded"))).alias("padded_count"),
            F.count_if(stripped != "").alias("distinct_count"),
            F.max("length").alias("max_length"),
            F.max("length").isNull().alias("all_null"),
        )
    )


def patent_link_coverage(model: ExtractModel) -> DataFrame:
    """Count patents per year (including null) with inventors, owners, both or neither, and with no abstract."""
    has_inventor = F.col("staffed").isNotNull()
    has_owner = F.col("owned").isNotNull()
    return (
        model.patents.select(
            "patent_id", "year", (F.col("abstract") == "").alias("no_abstract")
        )
        .join(
            model.staffed_patents.withColumn("staffed", F.lit(True)),
            "patent_id",
            "left",
        )
        .join(model.owned_patents.withColumn("owned", F.lit(True)), "patent_id", "left")
        .groupBy("year")
        .agg(
            F.count("*").alias("patent_count"),
            F.count_if(has_inventor & has_owner).alias("linked"),
            F.count_if(has_inventor & ~has_owner).alias("inventor_only"),
            F.count_if(~has_inventor & has_owner).alias("company_only"),
            F.count_if(~has_inventor & ~has_owner).alias("unlinked"),
            F.count_if("no_abstract").alias("without_abstract"),
        )
    )


def reconcile_patents(main: DataFrame, alt: DataFrame) -> DataFrame:
    """Return patents that are in only one of two clean extracts, or whose title or date differs between them."""

    def select_compared_fields(patents: DataFrame, alias: str) -> DataFrame:
        return patents.select(
            "patent_id", F.struct("title", "filing_date").alias(alias)
        )

    left, right = F.col("main"), F.col("alt")
    return (
        select_compared_fields(main, "main")
        .join(select_compared_fields(alt, "alt"), "patent_id", "full")
        .filter(~left.eqNullSafe(right))
        .select(
            "patent_id",
            F.when(right.isNull(), "main_only")
            .when(left.isNull(), "alt_only")
            .otherwise("changed")
            .alias("status"),
            left["title"].alias("main_title"),
            right["title"].alias("alt_title"),
            left["filing_date"].alias("main_date"),
            right["filing_date"].alias("alt_date"),
        )
    )
