"""Tests for secret detection patterns and linking of multi-part credentials."""

import hashlib
import random
import re

from patloom.llm import queries
from patloom.llm.secrets import scan_secrets
from tests.llm.corpus import LONG, EDGE_CASE_ROWS, documents
from tests.support import rows

# All credentials, names and hosts in this file are fake test data.
ACCESS_KEY_ID = "AKIA" + "MADEUP0123456789"
SECRET_KEY = "MadeUp0Key1For2Tests3Only4ZZZZ5yyyy6XXXX"
HEX = "0123456789abcdef01234567"


def detect_secrets(spark, texts, **options):
    result = rows(scan_secrets(documents(spark, texts), **options))
    return [
        [(kind, texts[doc_id][start:end]) for kind, _, start, end, _ in spans]
        for doc_id, spans in result
    ]


def test_weak_matches_are_reported_only_with_complementary_match(spark):
    cases = {
        f"the value {SECRET_KEY} alone": [],
        "user=ada on https://db.example.com/home": [],
        f"pwd=abc and {SECRET_KEY}": [],
        f"id {ACCESS_KEY_ID}\nsecret is {SECRET_KEY}": [
            ("access", ACCESS_KEY_ID),
            ("key", SECRET_KEY),
        ],
        f"id {ACCESS_KEY_ID}\n \nanother scope {SECRET_KEY}": [
            ("access", ACCESS_KEY_ID)
        ],
        "login: ada\nPassword: abc": [("user", "ada"), ("password", "abc")],
        "host = db.example.com token=longenough": [
            ("endpoint", "db.example.com"),
            ("assign", "token=longenough"),
        ],
        "😀 postgres://ada:pw@db.example.com:5432/x": [
            ("user", "ada"),
            ("password", "pw"),
            ("endpoint", "db.example.com:5432"),
        ],
    }
    assert dict(zip(cases, detect_secrets(spark, list(cases)))) == cases


def test_matches_link_within_max_distance_at_any_offset(spark):
    layouts = [
        (offset, gap, direction)
        for offset in range(12)
        for gap in (1, 10, 11)
        for direction in (1, -1)
    ]
    texts = [
        " " * offset + (" " * gap).join([ACCESS_KEY_ID, SECRET_KEY][::direction])
        for offset, gap, direction in layouts
    ]
    assert [len(spans) for spans in detect_secrets(spark, texts, reach=10)] == [
        1 + (gap <= 10) for _, gap, _ in layouts
    ]


def test_long_text_with_many_matches(spark):
    [spans] = detect_secrets(spark, [f"{LONG} {f'user=ada {HEX} ' * 5000}"])
    assert spans == [("user", "ada"), ("hex", HEX)] * 5000


def test_strong_spans_match_reference_regexes(spark, tmp_path):
    fragments = [
        "token",
        "PassWd",
        "api_key",
        "toKen",
        "=",
        ": ",
        '"',
        " ",
        "\n",
        "é😀",
        "abc",
        "AKIA",
        ACCESS_KEY_ID,
        HEX,
    ]
    rng = random.Random(0)
    texts = [
        "".join(rng.choices([*fragments, HEX[1:], "secret="], k=25)) for _ in range(400)
    ] + [None]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = {
        "assign": (assignment_pattern, 2, 6),
        "access": ("AKIA[A-Z0-9]+", 0, 20),
        "hex": ("[0-9a-f]+", 0, 24),
    }

    result = rows(queries.secret_spans(spark, str(tmp_path)))
    for text, (_, *counts, digest, serialized_spans) in zip(texts, result, strict=True):
        spans = [
            (kind, *match.span())
            for kind, (pattern, group, min_length) in rules.items()
            for match in re.finditer(pattern, text or "")
            if len(match[group]) >= min_length
        ]
        labels = [
            ":".join(map(str, span)) for span in sorted(spans, key=lambda span: span[1])
        ]
        assert counts == [sum(span[0] == kind for span in spans) for kind in rules]
        assert digest == hashlib.sha256(",".join(labels).encode()).hexdigest()
        assert [
            label
            for label in serialized_spans.split(",")
            if label.startswith(tuple(rules))
        ] == labels


def test_assignment_span_covers_name_and_value(spark, tmp_path):
    texts = [f'😀 "Api_Key" : "{HEX}"', "password=short"]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    spans = "assign:3:39,hex:15:39"
    assert rows(queries.secret_spans(spark, str(tmp_path))) == [
        (0, 1, 0, 1, hashlib.sha256(spans.encode()).hexdigest(), spans),
        (1, 0, 0, 0, hashlib.sha256(b"").hexdigest(), ""),
    ]


def test_edge_case_rows_and_empty_input(odd_docs, no_docs):
    docs_with_secrets = odd_docs.withColumn("text", odd_docs.text.substr(1, 0)).replace(
        "", f"user=ada {HEX}", "text"
    )
    result = scan_secrets(docs_with_secrets).collect()
    assert sorted(str((row.doc_id, len(row.spans))) for row in result) == sorted(
        str((doc_id, 0 if text is None else 2)) for doc_id, text, *_ in EDGE_CASE_ROWS
    )
    assert not any(row.spans for row in scan_secrets(odd_docs).collect())
    assert scan_secrets(no_docs).count() == 0
