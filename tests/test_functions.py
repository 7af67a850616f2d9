"""Tests for column expressions against known examples and plain Python equivalents."""

import sys
from datetime import date
from fractions import Fraction

import pytest
import regex
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from patloom.functions import formatting, parsing, text
from tests.support import make_df, collect_ordered_rows, settings


def evaluate(spark, build_expr, *columns, kind="STRING"):
    names = [f"c{i}" for i in range(len(columns))]
    df = make_df(
        spark, ", ".join(f"{name} {kind}" for name in names), list(zip(*columns))
    )
    return [value for (value,) in collect_ordered_rows(df.select(build_expr(*names)))]


def assert_examples(spark, build_expr, examples):
    assert dict(zip(examples, evaluate(spark, build_expr, examples))) == examples


def test_whitespace_constant_matches_unicode_whitespace():
    assert set(text.WHITESPACE) == {
        character
        for character in map(chr, range(sys.maxunicode))
        if character.isspace()
    }


@given(
    st.lists(
        st.text(text.WHITESPACE + "!a~\x7f\0é𝛼\N{ZERO WIDTH SPACE}", max_size=4),
        min_size=30,
    )
)
def test_stripping_matches_python(spark, values):
    results = evaluate(
        spark,
        lambda c: F.struct(text.strip(c), text.has_text(c), text.normalize_key(c)),
        values,
    )
    assert results == [
        (value.strip(), bool(value.strip()), value.strip() or None) for value in values
    ]


@given(
    st.lists(
        st.text("aZ9 _-.") | st.text("aZ9 _İΣßé٣²电\N{COMBINING ACUTE ACCENT}"),
        min_size=30,
    )
)
def test_tokenization_matches_python(spark, values):
    expected = [
        tuple(word.lower() for word in regex.findall(r"[\p{L}\p{Nd}]+", value))
        for value in values
    ]
    assert evaluate(spark, text.words, values) == expected


def test_defaults_apply_before_stripping(spark):
    assert_examples(
        spark,
        lambda c: text.default_if_empty(c, "?"),
        {None: "?", "": "?", "  ": "", " a ": "a"},
    )
    assert_examples(
        spark, lambda c: text.fill_and_strip(c, "?"), {None: "?", "": "", " a ": "a"}
    )
    assert_examples(
        spark,
        text.normalize_country,
        {None: "UNK", "": "UNK", " ": "", " us ": "US", "NA": "NA"},
    )


def test_names_are_stripped_but_keep_inner_whitespace(spark):
    first_names = [" Ada ", None, " ", None]
    last_names = [" Ng", "Roe", " ", None]
    assert evaluate(spark, text.full_name, first_names, last_names) == [
        "Ada   Ng",
        "Roe",
        "",
        "",
    ]
    assert evaluate(
        spark, text.assignee_name, ["Acme", "", " ", None], first_names, last_names
    ) == ["Acme", "Roe", " ", ""]


def test_length_counts_code_points(spark):
    assert_examples(spark, text.text_length, {None: 0, "": 0, "𝛼é": 2})


@pytest.mark.parametrize("ansi", [True, False])
def test_date_parsing(spark, ansi):
    valid = [
        "2020-01-07",
        "2020-01-07 10:00:00",
        "2020-01-07Tjunk\nmore",
        "\t1/7/2020 ",
        "01/07/2020",
        "20200107",
    ]
    invalid = [
        "2020-01-00",
        "2019-02-29",
        "0000-01-01",
        "202001",
        "2020",
        "2020-1-7",
        "2020-01-07x",
        "1/7/20",
    ]
    invalid.append(
        "20200107".translate({ord("0") + digit: 0x660 + digit for digit in range(10)})
    )
    examples = dict.fromkeys(valid, date(2020, 1, 7)) | dict.fromkeys(
        [*invalid, "junk", "", None]
    )
    examples |= {
        "0001-01-01": date.min,
        "12/31/9999": date.max,
        "1582-10-10": date(1582, 10, 10),
    }
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert_examples(spark, parsing.parse_date, examples)
        assert_examples(spark, parsing.extract_year, {"1/7/2020": 2020, "junk": None})


def test_date_formats_can_be_overridden(spark):
    day_first = {r"([0-9]{2})\.([0-9]{2})\.([0-9]{4})": "$3-$2-$1"}
    examples = {"07.01.2020": date(2020, 1, 7), "1/7/2020": None}
    assert_examples(spark, lambda c: parsing.parse_date(c, day_first), examples)


def test_integer_coercion(spark):
    examples = {
        " 2020 ": 2020,
        "2020.0": 2020,
        "+7": 7,
        "-7.00": -7,
        "2147483647": 2**31 - 1,
    }
    invalid = ["2020.5", "2147483648", "2e3", "NaN", "x", "", None]
    assert_examples(spark, parsing.coerce_integer, examples | dict.fromkeys(invalid))


def test_ratios_use_exact_half_up_rounding(spark):
    pairs = [(count, 20_000) for count in range(2_000)] + [
        (1, 32),
        (5 * 10**17, 10**18),
        (7, 3),
    ]
    expected = [
        int(Fraction(count * 10_000, total) + Fraction(1, 2)) / 10_000
        for count, total in pairs
    ]
    assert evaluate(
        spark, formatting.rounded_ratio, *zip(*pairs, (1, 0)), kind="BIGINT"
    ) == [*expected, None]


def test_format_count_adds_thousands_separators(spark):
    assert evaluate(
        spark, formatting.format_count, [0, 999, 1234567], kind="BIGINT"
    ) == ["0", "999", "1,234,567"]


def test_json_records_preserve_order_and_nulls(spark):
    df = make_df(
        spark, "position INT, name STRING", [(10, "a"), (2, None), (1, 'Zoë "Z"')]
    ).repartition(3)
    json_text = df.agg(
        formatting.to_json_text(formatting.collect_ordered_records("position", "name"))
    ).first()[0]
    assert json_text == r'[{"name":"Zoë \"Z\""},{"name":null},{"name":"a"}]'
