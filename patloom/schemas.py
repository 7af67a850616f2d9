"""Schemas and primary keys for the raw extracts and clean tables."""

from pyspark.sql.types import (
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DATE = DateType()
TIME = TimestampType()

# Every raw extract has this column. Sorting by it restores the row order of the source file.
ROW_ID = "row_id"

# Placeholders for missing values in the clean tables.
UNKNOWN_TITLE = "Unknown Title"
UNKNOWN_INVENTOR = "Unknown Inventor"
UNKNOWN_COMPANY = "Unknown Company"
UNKNOWN_COUNTRY = "UNK"


def schema_of(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


RAW_SCHEMAS = {
    "raw_patents": schema_of(
        row_id=LONG,
        patent_id=TEXT,
        patent_type=TEXT,
        patent_title=TEXT,
        patent_date=TEXT,
        loaded_at=TIME,
    ),
    "raw_abstracts": schema_of(
        row_id=LONG, patent_id=TEXT, patent_abstract=TEXT, loaded_at=TIME
    ),
    "raw_inventors": schema_of(
        row_id=LONG,
        patent_id=TEXT,
        inventor_id=TEXT,
        disambig_inventor_name_first=TEXT,
        disambig_inventor_name_last=TEXT,
        location_id=TEXT,
        loaded_at=TIME,
    ),
    "raw_assignees": schema_of(
        row_id=LONG,
        patent_id=TEXT,
        assignee_id=TEXT,
        disambig_assignee_organization=TEXT,
        disambig_assignee_individual_name_first=TEXT,
        disambig_assignee_individual_name_last=TEXT,
        loaded_at=TIME,
    ),
    "raw_locations": schema_of(
        row_id=LONG, location_id=TEXT, disambig_city=TEXT, disambig_country=TEXT
    ),
    "alt_patents": schema_of(
        row_id=LONG,
        patent_number=TEXT,
        title=TEXT,
        abstract=TEXT,
        patent_date=TEXT,
        application_date=TEXT,
        year=TEXT,
    ),
    "alt_inventors": schema_of(
        row_id=LONG,
        patent_id=TEXT,
        inventor=TEXT,
        full_name=TEXT,
        first_name=TEXT,
        last_name=TEXT,
        country_code=TEXT,
        location_id=TEXT,
    ),
    "patent_updates": schema_of(
        change_id=LONG,
        patent_id=TEXT,
        change_type=TEXT,
        patent_title=TEXT,
        patent_date=TEXT,
        changed_at=TIME,
        received_at=TIME,
    ),
    "landing_files": schema_of(
        file_id=LONG, drop_id=LONG, file_name=TEXT, content=TEXT
    ),
}

CLEAN_SCHEMAS = {
    "patents": schema_of(
        patent_id=TEXT, title=TEXT, abstract=TEXT, filing_date=DATE, year=INT
    ),
    "inventors": schema_of(inventor_id=TEXT, name=TEXT, country=TEXT),
    "companies": schema_of(company_id=TEXT, name=TEXT),
    "relationships": schema_of(patent_id=TEXT, inventor_id=TEXT, company_id=TEXT),
    "locations": schema_of(location_id=TEXT, country=TEXT),
    "inventor_pairs": schema_of(patent_id=TEXT, inventor_id=TEXT),
    "company_pairs": schema_of(patent_id=TEXT, company_id=TEXT),
}

PRIMARY_KEYS = {
    "patents": ("patent_id",),
    "inventors": ("inventor_id",),
    "companies": ("company_id",),
    "relationships": ("patent_id", "inventor_id", "company_id"),
    "locations": ("location_id",),
    "inventor_pairs": ("patent_id", "inventor_id"),
    "company_pairs": ("patent_id", "company_id"),
}

WAREHOUSE_TABLES = ("patents", "inventors", "companies", "relationships")
