"""Tests for the licence classifier and its template check."""

from dataclasses import replace

import pytest

from patloom.llm import queries
from patloom.llm.documents import read_documents
from patloom.llm.licences import LicenceModel, scan_licences
from tests.llm.corpus import LONG, EDGE_CASE_ROWS, documents
from tests.support import executed_plan, make_df, rows

# These texts are worded differently from all of the model's training examples.
NOTICES = {
    "This project is made available under the terms of the MIT licence; see the file for details.": "mit",
    "Permission is hereby granted, free of charge, to any person\nobtaining a copy of this software and associated\n"
    'documentation files (the "Software"), to deal in the Software without restriction.': "mit",
    '# Licensed to you under the Apache License, Version 2.0 (the "License").': "apache",
    "(c) 2021 The Widget Team. All rights reserved. Licensed under the Apache License 2.0.": "apache",
    "// SPDX-License-Identifier: BSD-3-Clause": "bsd",
    "You may copy it under the terms of the GNU General Public License, version 2 or later.": "gpl",
    "This library is distributed under the GNU Lesser General Public License, version 2.1.": "lgpl",
    "Our server is released under the GNU Affero General Public License v3.": "agpl",
    "PHOTO BY A. VISITOR, LICENSED UNDER CC BY-SA 3.0.": "cc-by-sa",
    "Shared under a Creative Commons Attribution-NonCommercial 4.0 International License.": "cc-by-nc",
    "The data set is licensed under CC BY 4.0.": "cc-by",
    "Copyright 1999 Widget Corp. ALL RIGHTS RESERVED.": "proprietary",
    "This is free and unencumbered software released into the public domain.": "public-domain",
    "This code is licensed under the Frobnicator Community License.": "unknown",
    "Distributed under the terms of the Widget Public License.": "unknown",
    "He lost his pilot license after the storm.": None,
    "Seats in the public gallery are reserved, and all visitors have equal rights.": None,
    "Wir fahren mit dem Zug, und er studiert am MIT.": None,
    "The Apache helicopter was a version of an older design.": None,
    "In general, the public is free to use the software in the library.": None,
}


@pytest.fixture(scope="module")
def model(spark):
    return LicenceModel.fit(spark)


def detect_licences(spark, model, texts, **options):
    return [
        row[1] for row in rows(scan_licences(documents(spark, texts), model, **options))
    ]


def test_classifies_unseen_notices_by_family(spark, model):
    assert dict(zip(NOTICES, detect_licences(spark, model, list(NOTICES)))) == NOTICES


def test_family_requires_min_probability_and_template_match(spark, model):
    notice = ["Released under the MIT License."]
    assert detect_licences(spark, model, notice) == ["mit"]
    assert detect_licences(spark, replace(model, min_probability=1.1), notice) == [
        "unknown"
    ]
    mismatched_templates = model.templates | {"mit": model.templates["gpl"]}
    assert detect_licences(
        spark, replace(model, templates=mismatched_templates), notice
    ) == ["unknown"]


def test_classifies_each_paragraph_of_long_text(spark, model):
    text = f"Licensed under CC BY-NC 4.0.\n{LONG}\n\n{LONG}.\r\nReleased under the MIT License."
    result = scan_licences(documents(spark, [text]), model).first()
    assert (result.licence, result.families) == ("cc-by-nc", ["cc-by-nc", "mit"])
    assert [(notice.paragraph, notice.family) for notice in result.notices] == [
        (0, "cc-by-nc"),
        (3, "mit"),
    ]


def test_training_on_labelled_paragraphs_corrects_false_positive(spark, model):
    text = "Nobody would call this proprietary and confidential, it is free software"
    training_rows = [(f"{text} {i}x", "prose") for i in range(400)] + [
        (None, "mit"),
        ("text", None),
    ]
    retrained_model = LicenceModel.fit(
        spark, make_df(spark, "text STRING, family STRING", training_rows)
    )
    assert detect_licences(spark, model, [text]) == ["proprietary"]
    assert detect_licences(
        spark, retrained_model, [text, "Proprietary and confidential."]
    ) == [None, "proprietary"]


def test_handles_edge_case_rows_and_empty_input(model, odd_docs, no_docs):
    assert scan_licences(odd_docs, model).collect() == [
        (row[0], None, [], []) for row in EDGE_CASE_ROWS
    ]
    assert scan_licences(no_docs, model).count() == 0


def test_scans_sample_data_without_python_udfs_or_shuffles(spark, sample_dir):
    markers = {
        "Apache License": "apache",
        "CC BY-NC": "cc-by-nc",
        "GNU General Public License": "gpl",
    }
    markers |= {"MIT License": "mit", "All rights reserved": "proprietary"}
    texts = dict(read_documents(spark, sample_dir).select("doc_id", "text").collect())
    result = queries.licence_notices(spark, sample_dir)
    actual = {
        (row.doc_id, family) for row in result.collect() for family in row.families
    }
    expected = {
        (doc_id, family)
        for doc_id, text in texts.items()
        for marker, family in markers.items()
        if marker in text
    }
    assert len(expected) > 20 and actual == expected
    assert not any(
        node in executed_plan(result) for node in ("Python", "Arrow", "Exchange")
    )
