"""Small raw tables in which nearly every row is an edge case and one hot key of each type has a third of the rows.

All names, texts and deliberately corrupted values are synthetic test data.
"""

import csv
import io
import random
from datetime import UTC, datetime, timedelta

from patloom.sources.naming import FILE_STEMS, HEADER_ALIASES, candidate_names

PADDING = [
    "",
    "",
    "",
    " ",
    "\t",
    "\N{NO-BREAK SPACE}",
    "\N{IDEOGRAPHIC SPACE}",
    " \n",
    "\x1f",
    "\x85",
]
MISSING = [None, "", " ", "\N{THIN SPACE}\t"]
PATENT_IDS = [
    "7",
    "007",
    "D12",
    "d12",
    "NA",
    "null",
    "é1",
    "\N{FULLWIDTH LATIN SMALL LETTER Z}",
    "𝛼9",
]
PATENT_IDS += ["a,b", 'q"t', "#1"]
TEXTS = [
    "Porous battery separator",
    'A "quoted" battery, with commas',
    "back\\slash and tab\tinside\\",
    "two\nlines and a\r\nWindows break",
    "BATTERY battery Battery",
    "Überträger für 3D-Drucker",
    "电池 separator 𝛼",
    "NA",
    "null",
    '"',
    "?!",
]
DATES = [
    *(f"{year}-03-04" for year in range(2013, 2025)),
    *(
        "2020-01-07 10:00:00",
        "2021-01-07T10:00",
        "1/7/2016",
        "12/31/2022",
        "20190107",
        "0001-01-01",
        "1900-01-01",
    ),
    *(
        "2019-02-30",
        "2020-1-7",
        "202001",
        "0000-01-01",
        "13/1/2020",
        "2020-01-07x",
        "junk",
    ),
]
YEARS = [
    "2020",
    "2020.0",
    "2020.",
    "+1999",
    "-5",
    "2020.5",
    "2e3",
    "99999999999",
    "0002021",
    "x",
]
FIRST_NAMES = ["Ada", "ADA", "Ken", "Zoë", "J.", "NA"]
LAST_NAMES = ["Ng", "ng.", "Ito", "O'Hara, Jr.", "Weiß"]
COMPANY_NAMES = [
    "Acme",
    "ACME, Inc.",
    "acme co ltd",
    "Acme Corporation",
    "Co",
    "Co. Ltd",
    "Bolt",
    "Bölt AG",
]
COMPANY_NAMES += ['The "Best" GmbH', "--"]
COUNTRIES = ["us", "US", "JP", "NA", "de", "unk", "x,y"]


class _EdgeCaseGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.patents = PATENT_IDS + [str(i) for i in range(8, 70)]

    def dirty(self, values: list[str], missing: float = 0.12) -> str | None:
        choice = self.random.choice
        return (
            choice(MISSING)
            if self.random.random() < missing
            else choice(PADDING) + choice(values) + choice(PADDING)
        )

    def key(self, ids: list[str]) -> str | None:
        return self.dirty(
            ids[:1] if self.random.random() < 1 / 3 else ids, missing=0.05
        )

    def numbered(self, prefix: str, count: int) -> str | None:
        return self.key([f"{prefix}{i}" for i in range(count)])

    def time(
        self, start=datetime(2023, 11, 2, tzinfo=UTC), step=timedelta(days=15)
    ) -> datetime:
        return start + step * self.random.randrange(9)

    def table(self, num_rows: int, make_row) -> list[tuple]:
        rows = [(i * 3_000_000_007, *make_row()) for i in range(num_rows)]
        self.random.shuffle(rows)
        return rows

    def change(self) -> tuple:
        changed_at = self.time(datetime(2025, 3, 8, tzinfo=UTC), timedelta(hours=12))
        received_at = changed_at + timedelta(hours=self.random.choice([0, 24, 25, 200]))
        change_type = self.dirty(
            ["upsert", "upsert", "UPSERT", "withdraw", "Withdraw", "merge"],
            missing=0.05,
        )
        values = self.dirty(TEXTS[:2]), self.dirty(DATES[:1])
        patent_id = self.key([*self.patents[:12], "N1", "N2"])
        return (
            patent_id,
            change_type,
            *values,
            self.random.choice([changed_at] * 9 + [None]),
            received_at,
        )

    def file_content(self, source: str, delimiter: str) -> str:
        if self.random.random() < 0.05:
            return self.random.choice(["", "\n\r\n"])
        column_values = {
            "patent_id": self.patents[:8],
            "filing_date": DATES,
            "year": YEARS,
            "country": COUNTRIES,
        }
        column_values |= {
            name: ["a", "b", "c", "d"]
            for name in ("inventor_id", "company_id", "location_id")
        }
        columns = [
            column
            for column in HEADER_ALIASES[source]
            for _ in range(self.random.choice([0, 1, 1, 1, 2]))
        ]
        self.random.shuffle(columns)
        case_fn = self.random.choice([str.lower, str.upper, str.title])
        buffer = io.StringIO()
        buffer.write(self.random.choice(["", "\N{ZERO WIDTH NO-BREAK SPACE}", "\n"]))
        dialect = {
            "lineterminator": self.random.choice(["\n", "\r\n"]),
            "quoting": self.random.choice(
                [csv.QUOTE_MINIMAL, csv.QUOTE_MINIMAL, csv.QUOTE_ALL]
            ),
        }
        writer = csv.writer(buffer, delimiter=delimiter, **dialect)
        writer.writerow(
            [
                case_fn(self.dirty(list(HEADER_ALIASES[source][name]), missing=0))
                for name in columns
            ]
            + [""]
        )
        for _ in range(self.random.randrange(12)):
            record = [
                self.dirty(column_values.get(column, TEXTS)) for column in columns
            ] + ["", "extra"]
            writer.writerow(record[: self.random.choice([-1, -1, -1, -1, -3, 0, None])])
        return self.random.choice(
            [
                buffer.getvalue(),
                buffer.getvalue().removesuffix(dialect["lineterminator"]),
            ]
        )

    def landing_files(self) -> list[tuple]:
        files = []
        for drop_id in range(24):
            for source in FILE_STEMS:
                names = [*candidate_names(source), f"{source}.TSV", f"{source}.txt"]
                for name in self.random.sample(
                    names, self.random.choice([0, 1, 1, 2, 3])
                ):
                    delimiter = (
                        "\t"
                        if name.lower().endswith(".tsv")
                        else self.random.choice(",\t")
                    )
                    content = self.file_content(source, delimiter)
                    # Skip files whose delimiter would be misdetected, because their records are not well defined.
                    detected_as_tsv = name.lower().endswith(".tsv") or content.count(
                        "\t"
                    ) > content.count(",")
                    if detected_as_tsv == (delimiter == "\t"):
                        files.append((len(files), drop_id, name, content))
        return files


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate edge-case rows for all raw tables, keyed by table name."""
    gen = _EdgeCaseGenerator(seed)
    dirty = gen.dirty
    known_ids = gen.patents[:-6]
    all_ids = gen.patents

    def make_name() -> tuple:
        return dirty(FIRST_NAMES, 0.25), dirty(LAST_NAMES, 0.25)

    def make_inventor() -> tuple:
        return gen.key(all_ids), gen.numbered("I", 60)

    def make_assignee() -> tuple:
        return (
            gen.key(all_ids),
            gen.numbered("C", 25),
            dirty(COMPANY_NAMES, 0.3),
            *make_name(),
        )

    return {
        "raw_patents": gen.table(
            180,
            lambda: (gen.key(known_ids), None, dirty(TEXTS), dirty(DATES), gen.time()),
        ),
        "raw_abstracts": gen.table(
            120, lambda: (gen.key(all_ids), dirty(TEXTS), gen.time())
        ),
        "raw_inventors": gen.table(
            300,
            lambda: (*make_inventor(), *make_name(), gen.numbered("L", 14), gen.time()),
        ),
        "raw_assignees": gen.table(170, lambda: (*make_assignee(), gen.time())),
        "raw_locations": gen.table(
            40, lambda: (gen.numbered("L", 12), dirty(TEXTS), dirty(COUNTRIES, 0.25))
        ),
        "alt_patents": gen.table(
            70,
            lambda: (
                gen.key(all_ids),
                dirty(TEXTS),
                dirty(TEXTS),
                dirty(DATES),
                dirty(DATES),
                dirty(YEARS),
            ),
        ),
        "alt_inventors": gen.table(
            70,
            lambda: (
                *make_inventor(),
                dirty(LAST_NAMES),
                *make_name(),
                dirty(COUNTRIES, 0.4),
                gen.numbered("L", 14),
            ),
        ),
        "patent_updates": (changes := gen.table(200, gen.change))
        + changes[:30]
        + changes[:1] * 60,
        "landing_files": gen.landing_files(),
    }
