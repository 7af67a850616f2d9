"""Accepted file names and header aliases for each source."""

REQUIRED_SOURCE = "patents"

# File stems for each source, in priority order. Each stem is tried with both extensions before the next one.
FILE_STEMS = {
    "patents": ("patents", "g_patent"),
    "abstracts": ("abstracts", "g_patent_abstract"),
    "inventors": ("inventors", "g_inventor_disambiguated"),
    "companies": ("companies", "g_assignee_disambiguated"),
    "locations": ("locations", "g_location_disambiguated"),
}
FILE_EXTENSIONS = (".csv", ".tsv")

# Header aliases for each column, in priority order. The first one is the column's canonical name.
_HEADERS = {
    "patents": (
        ("patent_id", "id", "patent_number", "patent"),
        ("title", "patent_title"),
        ("abstract", "patent_abstract"),
        ("filing_date", "date", "application_date", "patent_date"),
        ("year",),
    ),
    "abstracts": (
        ("patent_id",),
        ("patent_abstract", "abstract"),
    ),
    "inventors": (
        ("patent_id",),
        ("inventor_id", "id", "inventor"),
        (
            "name_first",
            "inventor_name_first",
            "first_name",
            "disambig_inventor_name_first",
        ),
        ("name_last", "inventor_name_last", "last_name", "disambig_inventor_name_last"),
        ("name", "inventor_name", "full_name"),
        ("country", "country_code", "inventor_country"),
        ("location_id",),
    ),
    "companies": (
        ("patent_id",),
        ("company_id", "id", "assignee_id"),
        (
            "name",
            "company",
            "assignee_name",
            "organization",
            "disambig_assignee_organization",
        ),
    ),
    "locations": (
        ("location_id", "id"),
        ("country", "country_code", "disambig_country"),
    ),
}

HEADER_ALIASES = {
    source: {names[0]: names for names in columns}
    for source, columns in _HEADERS.items()
}

# Name headers in the companies source for assignees that are individuals.
OWNER_FIRST_NAME = "disambig_assignee_individual_name_first"
OWNER_LAST_NAME = "disambig_assignee_individual_name_last"
INDIVIDUAL_OWNER_ALIASES = {
    name: (name,) for name in (OWNER_FIRST_NAME, OWNER_LAST_NAME)
}


def candidate_names(source: str) -> list[str]:
    """Return the candidate file names for a source, in priority order."""
    return [
        stem + extension for stem in FILE_STEMS[source] for extension in FILE_EXTENSIONS
    ]
