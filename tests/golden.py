"""A synthetic golden dataset, small enough to verify by hand, and its expected outputs.

P1 is duplicated and has two inventors, two assignees and two abstracts. P3 has an invalid date, P5 has no assignee and
P6 has no inventor. I1 and I3 share a name, I1 has multiple locations, I4 has no name and is in Namibia (country code
"NA"), and C3 is an individual assignee.
"""

import csv
from datetime import date
from pathlib import Path

from pyspark.sql import SparkSession

from patloom.plans.model import ExtractModel, StoredModel
from patloom.schemas import CLEAN_SCHEMAS, WAREHOUSE_TABLES
from patloom.sources.naming import FILE_STEMS, OWNER_FIRST_NAME, OWNER_LAST_NAME
from tests.support import make_raw_extract, make_df

RAW = {
    "patents": (
        "patent_id,patent_title,patent_date",
        [
            ("P1", " Laser ", "2018-06-19"),
            ("P2", None, "2018-11-06"),
            ("P3", "Battery", "2019-02-30"),
            (" P4", "Antenna", "2020-01-07"),
            ("P5", "Valve", "2020-03-03"),
            ("P6", "Hinge", "2021-05-04"),
            ("P1", "Duplicate", "2022-01-04"),
            (None, "No id", "2022-02-01"),
        ],
    ),
    "abstracts": (
        "patent_id,patent_abstract",
        [
            ("P1", "Old text."),
            ("P1", " A beam. "),
            ("P2", None),
            ("P4", "Sends signals."),
            ("P9", "No such patent."),
        ],
    ),
    "locations": (
        "location_id,disambig_country",
        [
            ("L1", "us"),
            ("L2", " JP "),
            ("L3", None),
            ("L4", "NA"),
            ("L1", "FR"),
            ("L5", "DE"),
        ],
    ),
    "inventors": (
        "patent_id,inventor_id,disambig_inventor_name_first,disambig_inventor_name_last,location_id",
        [
            ("P1", "I1", "Ada", "Ng", "L1"),
            ("P1", "I2", "Ken", "Ito", "L2"),
            ("P2", "I1", "Ada", "Ng", "L5"),
            ("P2", "I3", "Ada", "Ng", "L1"),
            ("P3", "I2", "Ken", "Ito", "L2"),
            ("P3", "I4", None, None, "L4"),
            ("P4", "I5", None, "Roe", "L9"),
            ("P5", "I1", "Ada", "Ng", "L1"),
            ("P1", "I1", "Ada", "Ng", "L5"),
        ],
    ),
    "companies": (
        f"patent_id,assignee_id,disambig_assignee_organization,{OWNER_FIRST_NAME},{OWNER_LAST_NAME}",
        [
            ("P1", "C1", "Acme", None, None),
            ("P1", "C2", " Bolt ", None, None),
            ("P2", "C1", "Acme", None, None),
            ("P3", "C2", "Bolt Ltd", None, None),
            ("P4", "C3", None, "Jo", "Park"),
            ("P6", "C1", "Acme", None, None),
        ],
    ),
}

CLEAN = {
    "patents": [
        ("P1", "Laser", "A beam.", date(2018, 6, 19), 2018),
        ("P2", "Unknown Title", "", date(2018, 11, 6), 2018),
        ("P3", "Battery", "", None, None),
        ("P4", "Antenna", "Sends signals.", date(2020, 1, 7), 2020),
        ("P5", "Valve", "", date(2020, 3, 3), 2020),
        ("P6", "Hinge", "", date(2021, 5, 4), 2021),
    ],
    "inventors": [
        ("I1", "Ada Ng", "US"),
        ("I2", "Ken Ito", "JP"),
        ("I3", "Ada Ng", "US"),
        ("I4", "Unknown Inventor", "NA"),
        ("I5", "Roe", "UNK"),
    ],
    "companies": [("C1", "Acme"), ("C2", "Bolt"), ("C3", "Unknown Company")],
    "relationships": [
        ("P1", "I1", "C1"),
        ("P1", "I1", "C2"),
        ("P1", "I2", "C1"),
        ("P1", "I2", "C2"),
        ("P2", "I1", "C1"),
        ("P2", "I3", "C1"),
        ("P3", "I2", "C2"),
        ("P3", "I4", "C2"),
        ("P4", "I5", "C3"),
    ],
    "locations": [
        ("L1", "US"),
        ("L2", "JP"),
        ("L3", "UNK"),
        ("L4", "NA"),
        ("L5", "DE"),
    ],
}

_TOP_INVENTORS = [
    (1, "Ada Ng", 2),
    (2, "Ken Ito", 2),
    (3, "Ada Ng", 1),
    (4, "Roe", 1),
    (5, "Unknown Inventor", 1),
]

ANALYSES = {
    "top_inventors": _TOP_INVENTORS,
    "top_companies": [(1, "Acme", 2), (2, "Bolt", 2), (3, "Unknown Company", 1)],
    "patents_by_country": [("JP", 2, 1), ("US", 2, 2), ("NA", 1, 3), ("UNK", 1, 4)],
    "patents_by_year": [(1, 2018, 2), (2, 2020, 2), (3, 2021, 1)],
    "patent_details": [
        (1, "P4", "Antenna", 2020, "Roe", "Unknown Company"),
        (2, "P1", "Laser", 2018, "Ada Ng", "Acme"),
        (3, "P1", "Laser", 2018, "Ada Ng", "Bolt"),
        (4, "P1", "Laser", 2018, "Ken Ito", "Acme"),
        (5, "P1", "Laser", 2018, "Ken Ito", "Bolt"),
        (6, "P2", "Unknown Title", 2018, "Ada Ng", "Acme"),
        (7, "P2", "Unknown Title", 2018, "Ada Ng", "Acme"),
        (8, "P3", "Battery", None, "Ken Ito", "Bolt"),
        (9, "P3", "Battery", None, "Unknown Inventor", "Bolt"),
    ],
    "repeat_inventors": [(1, "Ada Ng", 2, 2), (2, "Ken Ito", 2, 2)],
    "inventor_ranking": [
        (*row, rank) for row, rank in zip(_TOP_INVENTORS, [1, 1, 3, 3, 3])
    ],
}

# Expected reports for top_n=2.
JSON_REPORT = {
    "total_patents": 6,
    "top_inventors": [
        {"name": "Ada Ng", "patents": 2},
        {"name": "Ken Ito", "patents": 2},
    ],
    "top_companies": [{"name": "Acme", "patents": 2}, {"name": "Bolt", "patents": 2}],
    "top_countries": [
        {"country": "JP", "share": 0.3333},
        {"country": "US", "share": 0.3333},
    ],
}
TEXT_REPORT = """\
================== PATENT REPORT ==================
Total Patents: 6
Top Inventors:
  1. Ada Ng - 2
  2. Ken Ito - 2
Top Companies:
  1. Acme - 2
  2. Bolt - 2
Top Countries:
  1. JP - 2
  2. US - 2
"""
CSV_REPORTS = {
    "top_inventors.csv": "inventor_name,patent_count\nAda Ng,2\nKen Ito,2\n",
    "top_companies.csv": "company_name,patent_count\nAcme,2\nBolt,2\n",
    "country_trends.csv": "country,patent_count\nJP,2\nUS,2\nNA,1\nUNK,1\n",
    "trends_over_time.csv": "year,patent_count\n2018,2\n2020,2\n2021,1\n",
}


def extract_model(spark: SparkSession, **options) -> ExtractModel:
    """Build an ExtractModel from the raw rows."""
    return ExtractModel(lambda source: make_raw_extract(spark, *RAW[source]), **options)


def stored_model(spark: SparkSession, **overrides: list[tuple]) -> StoredModel:
    """Build a StoredModel from the clean rows, replacing the rows of any table named in ``overrides``."""
    tables = CLEAN | overrides
    return StoredModel(
        *(
            make_df(spark, CLEAN_SCHEMAS[name], tables[name])
            for name in WAREHOUSE_TABLES
        )
    )


def deliver(
    output_dir: Path, suffix: str = ".tsv", without: tuple[str, ...] = ()
) -> Path:
    """Write the raw rows as delimited files."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for source in RAW.keys() - set(without):
        headers, rows = RAW[source]
        with open(
            output_dir / f"{FILE_STEMS[source][-1]}{suffix}",
            "w",
            newline="",
            encoding="utf-8",
        ) as file:
            csv.writer(file, delimiter="\t" if suffix == ".tsv" else ",").writerows(
                [headers.split(","), *rows]
            )
    return output_dir
