"""Tests for reading delimited files from disk and from the landing table. All malformed files are synthetic."""

import csv
import io
import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from patloom.jobs import ingest
from patloom.operators.ranking import first_rows
from patloom.plans import cleaning
from patloom.schemas import RAW_SCHEMAS
from patloom.sources import delimited, landing
from tests.support import make_df, rows, collect_ordered_rows, settings

# Split even a small file into many partitions, and each partition into several Arrow batches.
SMALL_PARTITION_CONF = {
    "spark.sql.files.maxPartitionBytes": 700,
    "spark.sql.files.openCostInBytes": 0,
    "spark.sql.execution.arrow.maxRecordsPerBatch": 25,
}
PARAMETRIZE_SPLITS = pytest.mark.parametrize(
    "split", [{}, SMALL_PARTITION_CONF], ids=["one task", "in blocks"]
)

VALUES = [
    "plain",
    "",
    " padded ",
    "a,b",
    "a\tb",
    'say "hi"',
    '"',
    '","',
    "back\\",
    "é𝛼",
    "NA",
    "007",
    "#",
]
MULTILINE_VALUES = [
    "two\nlines",
    "two\r\nlines",
    '\n"\n\n',
    "a long one\n" * 200,
    'x","y\nz',
]


def records(df):
    return collect_ordered_rows(df.orderBy("row_id").drop("row_id"))


def read(spark, path, conf, *options):
    with settings(spark, conf):
        return delimited.read_delimited(spark, path, *options)


def write(path, text):
    path.parent.mkdir(exist_ok=True)
    path.write_bytes(text.encode())
    return path


def to_delimited_text(table, delimiter=",", line_ending="\n"):
    buffer = io.StringIO()
    csv.writer(buffer, delimiter=delimiter, lineterminator=line_ending).writerows(table)
    return buffer.getvalue()


def test_file_stem_takes_precedence_over_extension(spark, tmp_path):
    for name in ("g_patent.csv", "patents.tsv"):
        write(tmp_path / name, "id\n1\n")
    assert delimited.find_source(spark, tmp_path, "patents").endswith("/patents.tsv")


def test_only_patents_file_is_required(spark, tmp_path, caplog):
    with pytest.raises(
        FileNotFoundError, match="patents.csv, patents.tsv, g_patent.csv, g_patent.tsv"
    ):
        delimited.read_source(spark, tmp_path, "patents")
    assert cleaning.clean_companies(
        delimited.read_source(spark, tmp_path, "companies")
    ).isEmpty()
    assert "No companies file" in caplog.text


@pytest.mark.parametrize(
    ("name", "text", "expected"),
    [
        ("a.TSV", "a,b,c\n", "\t"),
        ("a.csv", "a\tb\tc,d\n", "\t"),
        ("a.csv", "a\tb,c\n", ","),
        ("a.csv", "", ","),
        ("a.csv", "𝛼\r\n" * 1666 + "x\t,,", "\t"),
        ("a.csv", "𝛼\r\n" * 1666 + "xx\t\t", ","),
    ],
    ids=[
        "suffix",
        "more tabs",
        "tie",
        "empty",
        "last counted character",
        "first ignored character",
    ],
)
def test_detects_delimiter_on_disk_and_in_landing_table(
    spark, tmp_path, name, text, expected
):
    assert delimited.detect_delimiter(spark, write(tmp_path / name, text)) == expected
    landing_df = make_df(spark, RAW_SCHEMAS["landing_files"], [(1, 1, name, text)])
    assert (
        landing.detect_delimiters(landing_df).first().delimiter
        == {"\t": "tab", ",": "comma"}[expected]
    )


@PARAMETRIZE_SPLITS
@pytest.mark.parametrize(
    "values",
    [VALUES, VALUES * 3 + MULTILINE_VALUES],
    ids=["single lines", "line breaks"],
)
@pytest.mark.parametrize(("delimiter", "line_end"), [(",", "\n"), ("\t", "\r\n")])
def test_read_preserves_values_and_row_order(
    spark, tmp_path, split, values, delimiter, line_end
):
    rng = random.Random(3)
    table = [(str(i), *rng.choices(values, k=2)) for i in range(200)]
    lines = [("id", " A.b ", "c"), *table[:9], (), *table[9:]]
    text = "\N{ZERO WIDTH NO-BREAK SPACE}" + to_delimited_text(
        lines, delimiter, line_end
    )
    df = read(spark, write(tmp_path / "a.csv", text), split, delimiter)
    assert df.columns == ["id", " A.b ", "c", "row_id"]
    assert records(df) == [tuple(value or None for value in record) for record in table]


@pytest.mark.parametrize(
    "value", ["one line", "lone\rreturn", "three\r\nlines\nin all"]
)
@pytest.mark.parametrize(("first_end", "other_end"), [("\n", "\r\n"), ("\r\n", "\n")])
def test_reads_mixed_line_endings(spark, tmp_path, value, first_end, other_end):
    path = write(
        tmp_path / "a.csv",
        f'a,b{first_end}1,x{other_end}2,"{value}"{other_end}3,z{first_end}',
    )
    assert records(delimited.read_delimited(spark, path)) == [
        ("1", "x"),
        ("2", value),
        ("3", "z"),
    ]


def test_large_file_is_scanned_in_parallel(spark, tmp_path):
    lines = [("id", "title"), *((f"P{i % 999}", f"row {i}") for i in range(1000))]
    path = write(tmp_path / "a.csv", to_delimited_text(lines))
    df = read(spark, path, SMALL_PARTITION_CONF)
    assert len(df.inputFiles()) > 10
    assert (
        cleaning.clean_patents(df).filter("patent_id = 'P0'").first().title == "row 0"
    )


def test_large_limit_follows_file_order_across_partitions(spark, tmp_path, as_if_large):
    lines = [("patent_id", "abstract"), *((f"P{999 - i}", "text") for i in range(500))]
    df = read(
        spark, write(tmp_path / "a.csv", to_delimited_text(lines)), SMALL_PARTITION_CONF
    )
    assert records(first_rows(df, ["row_id"], 300)) == lines[1:301]


def test_quote_in_unquoted_field_does_not_affect_later_partitions(spark, tmp_path):
    plain_rows = [(str(i), "plain") for i in range(3, 400)]
    path = write(
        tmp_path / "a.csv",
        'id,title\n1,5" disk\n2,"two\nlines"\n' + to_delimited_text(plain_rows),
    )
    assert records(read(spark, path, SMALL_PARTITION_CONF)) == [
        ("1", '5" disk'),
        ("2", "two\nlines"),
        *plain_rows,
    ]


@PARAMETRIZE_SPLITS
@pytest.mark.parametrize("other", ["one line", "many\nlines\n" * 99])
def test_multiline_field_does_not_affect_other_records(spark, tmp_path, split, other):
    path = write(tmp_path / "a.tsv", f'a\tb\nx\ty\rz\n\t\n \n1\t"{other}"\na\tb')
    assert records(read(spark, path, split)) == [
        ("x", "y\rz"),
        (None, None),
        (" ", None),
        ("1", other),
        ("a", "b"),
    ]


@PARAMETRIZE_SPLITS
def test_skips_empty_lines_before_header(spark, tmp_path, split):
    df = read(spark, write(tmp_path / "a.csv", "\r\n" * 500 + "a,b\n1,2\n"), split)
    assert (df.columns, records(df)) == (["a", "b", "row_id"], [("1", "2")])


@PARAMETRIZE_SPLITS
@pytest.mark.parametrize(
    ("broken", "ending", "problem"),
    [
        ('P,"Open', "", "not closed"),
        ('P,"Open', 'Q,"Quoted"\n', "not closed"),
        ("P,too,long", "", "more than"),
    ],
)
def test_malformed_record_raises_with_record_number(
    spark, tmp_path, split, broken, ending, problem
):
    valid_lines = "P,fine\n" * 150
    path = write(
        tmp_path / "a.csv",
        f'id,title\n\nP,"two\nlines"\n{valid_lines}{broken}\n{valid_lines}{ending}',
    )
    with pytest.raises(
        delimited.MalformedFileError, match=f"Record 153 of a.csv .* {problem}"
    ):
        read(spark, path, split)


@PARAMETRIZE_SPLITS
def test_reads_part_files_in_name_order(spark, tmp_path, split):
    write(tmp_path / "a.csv" / "part-1.csv", 'id,v\n1,"x\ny"\n')
    write(tmp_path / "a.csv" / "part-2.csv", "id,v\n2,a much longer part\n3,z\n")
    assert [
        record[0] for record in records(read(spark, tmp_path / "a.csv", split))
    ] == ["1", "2", "3"]


@PARAMETRIZE_SPLITS
def test_rejects_part_files_with_mismatched_headers(spark, tmp_path, split):
    write(tmp_path / "a.csv" / "part-1.csv", 'id,v\n1,"two\nlines"\n')
    write(tmp_path / "a.csv" / "part-2.csv", "v,id\nx,2\n")
    with pytest.raises(delimited.MalformedFileError, match="header"):
        read(spark, tmp_path / "a.csv", split)


def test_handles_duplicate_column_names_and_source_row_id(spark, tmp_path):
    path = write(
        tmp_path / "a.csv",
        "row_id,id,title,TITLE,\n9,P1,early,first,\n1,P1,early,second,\n",
    )
    assert (
        cleaning.clean_patents(delimited.read_delimited(spark, path)).first().title
        == "first"
    )


def test_short_records_are_padded_and_null_tokens_are_optional(spark, tmp_path):
    path = write(tmp_path / "a.csv", "a,b\n1\n2,NA\n")
    assert records(delimited.read_delimited(spark, path)) == [("1", None), ("2", "NA")]
    assert records(delimited.read_delimited(spark, path, null_tokens=["NA"])) == [
        ("1", None),
        ("2", None),
    ]


@pytest.mark.parametrize("text", ["", "id,title\n"])
def test_empty_or_header_only_file_yields_no_patents(spark, tmp_path, text):
    assert cleaning.clean_patents(
        delimited.read_delimited(spark, write(tmp_path / "a.csv", text))
    ).isEmpty()


FIELDS = st.lists(
    st.sampled_from(["a", " ", ",", "\t", '"', "\\", "\n", "\r\n", "𝛼"]), max_size=4
).map("".join)
TABLES = st.lists(st.lists(FIELDS, max_size=4), max_size=6)


@given(st.lists(st.tuples(TABLES, st.sampled_from(["\n", "\r\n"])), min_size=10))
def test_landing_parser_matches_python_csv_reader(spark, tables):
    texts = [to_delimited_text(table, "\t", line_end) for table, line_end in tables]
    expected = []
    for file_id, text in enumerate(texts):
        parsed = [
            record
            for record in csv.reader(io.StringIO(text, newline=""), delimiter="\t")
            if record
        ]
        for record_number, record in enumerate(parsed[1:], start=1):
            status = (
                "ok"
                if len(record) == len(parsed[0])
                else "short" if len(record) < len(parsed[0]) else "long"
            )
            expected.append(
                (
                    file_id,
                    record_number,
                    tuple(value or None for value in record),
                    status,
                )
            )
    landing_df = make_df(
        spark,
        RAW_SCHEMAS["landing_files"],
        [(n, n, "a.tsv", text) for n, text in enumerate(texts)],
    )
    assert rows(landing.scan_records(landing_df)) == expected


def test_long_field_is_not_truncated(spark):
    value = 'a "quote", a\nbreak; ' * 50_000
    landing_df = make_df(
        spark,
        RAW_SCHEMAS["landing_files"],
        [(1, 1, "a.csv", to_delimited_text([("id", "text"), ("1", value)]))],
    )
    assert rows(landing.scan_records(landing_df)) == [(1, 1, ("1", value), "ok")]


def test_ingest_quarantines_malformed_records_and_reports_missing_files(
    spark, tmp_path, caplog
):
    files = [
        (10, 1, "patents.csv", "id,title\nP1,too,long\nP1,kept\nP2\n"),
        (20, 2, "inventors.csv", "id\nI1,x\nI2\n"),
    ]
    landing_df = make_df(spark, RAW_SCHEMAS["landing_files"], files)
    patents = rows(ingest.ingest_patents(landing_df, tmp_path))
    assert [row[:3] for row in patents] == [
        (1, "P1", "kept"),
        (1, "P2", "Unknown Title"),
    ]
    assert rows(ingest.ingest_inventors(landing_df, tmp_path)) == [
        (2, "I2", "Unknown Inventor", "UNK")
    ]
    assert [df.count() for df in ingest.ingest_pairs(landing_df, tmp_path)] == [0, 0]

    assert rows(spark.read.parquet(f"{tmp_path}/quarantine/patents")) == [
        (1, "patents", 10, 1, "P1,too,long")
    ]
    assert rows(spark.read.parquet(f"{tmp_path}/quarantine/inventors")) == [
        (2, "inventors", 20, 1, "I1,x")
    ]
    missing_df = spark.read.parquet(f"{tmp_path}/source_files").filter(
        "status = 'missing_required'"
    )
    candidate_names = ("patents.csv", "patents.tsv", "g_patent.csv", "g_patent.tsv")
    assert rows(missing_df.select("drop_id", "tried")) == [(2, candidate_names)]
    assert "tried patents.csv" in caplog.text
