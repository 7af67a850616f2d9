"""Model tests: held-out performance against baselines, target leakage and determinism."""

import hashlib
import json
import math
import os
import random
import statistics
from collections import Counter, defaultdict

import pytest
import regex
from pyspark.sql import functions as F

from patloom.functions.text import normalize_key
from patloom.jobs import models
from patloom.learning import country, disambiguation, topics, year
from patloom.learning.disambiguation import resolve_people
from patloom.learning.owners import OwnerSuggester
from patloom.plans import cleaning
from patloom.plans.model import ExtractModel
from patloom.queries import cleaning_sql
from patloom.queries import models as model_queries
from tests import golden
from tests.support import (
    make_raw_extract,
    make_df,
    rows,
    track_scratch_row_counts,
    sql_rows,
)


@pytest.fixture(params=["sf0.001", "sf0.01"])
def data_dir(request, tables_dir):
    return os.path.join(tables_dir, request.param)


def assert_saved_metrics(output_dir, **expected):
    assert json.loads(
        (output_dir / models.EVALUATION_FILE).read_text()
    ) == pytest.approx(expected)


def with_modified_column(model, source, column, value, condition):
    """Return a copy of the model with a column updated on matching rows, repartitioned to change the row order."""

    def read(name):
        raw = model.raw(name).repartition(3)
        return (
            raw.withColumn(column, F.when(condition, value).otherwise(F.col(column)))
            if name == source
            else raw
        )

    return ExtractModel(read)


def test_country_imputation_beats_majority_class_baseline(spark, data_dir, tmp_path):
    result = rows(
        models.impute_countries(ExtractModel.from_parquet(spark, data_dir), tmp_path)
    )
    assert [row[:2] for row in result] == [
        row[::2] for row in sql_rows(cleaning_sql.CLEAN_INVENTORS, data_dir)
    ]
    labelled = [
        (actual, predicted)
        for _, actual, predicted in result
        if actual not in ("UNK", "")
    ]
    label_counts = Counter(actual for actual, _ in labelled)
    accuracy = statistics.mean(a == p for a, p in labelled)
    baseline = max(label_counts.values()) / len(labelled)
    assert {predicted for *_, predicted in result} <= label_counts.keys()
    assert accuracy > baseline + 0.4
    assert_saved_metrics(
        tmp_path, held_out=len(labelled), accuracy=accuracy, baseline_accuracy=baseline
    )


@pytest.mark.parametrize("location", ["L2", "L4", None])
def test_own_location_does_not_leak_into_country_prediction(spark, location):
    model = golden.extract_model(spark)
    modified = with_modified_column(
        model, "inventors", "location_id", location, F.col("inventor_id") == "I1"
    )
    before, after = (
        rows(country.predict_countries(variant))[0] for variant in (model, modified)
    )
    assert before[1] != after[1] and before[2] == after[2]


def test_year_imputation_beats_median_baseline(spark, data_dir, tmp_path):
    result = rows(
        models.impute_years(ExtractModel.from_parquet(spark, data_dir), tmp_path)
    )
    assert [row[:2] for row in result] == [
        row[::3] for row in sql_rows(cleaning_sql.PATENT_METADATA, data_dir)
    ]
    labelled = [(actual, predicted) for _, actual, predicted in result if actual]
    years = [actual for actual, _ in labelled]
    median = statistics.median(years)
    mae = statistics.mean(abs(a - p) for a, p in labelled)
    baseline = statistics.mean(abs(a - median) for a in years)
    assert min(years) <= min(row[2] for row in result) and max(
        row[2] for row in result
    ) <= max(years)
    assert mae < 0.4 * baseline
    assert_saved_metrics(
        tmp_path,
        held_out=len(labelled),
        mean_absolute_error=mae,
        baseline_error=baseline,
    )


@pytest.mark.parametrize("date", ["1900-01-01", None])
def test_own_date_does_not_leak_into_year_prediction(spark, date):
    model = golden.extract_model(spark)
    for index, patent in ((0, "P1"), (3, "P4")):
        modified = with_modified_column(
            model, "patents", "patent_date", date, normalize_key("patent_id") == patent
        )
        before, after = (
            rows(year.predict_years(variant))[index] for variant in (model, modified)
        )
        assert before[1] != after[1] and before[2] == after[2]


def test_sole_labelled_row_gets_null_prediction(spark):
    model = golden.extract_model(spark)
    one_country = with_modified_column(
        model, "inventors", "location_id", None, F.col("inventor_id") != "I1"
    )
    assert [row[2] for row in rows(country.predict_countries(one_country))] == [
        None
    ] + ["US"] * 4
    one_year = with_modified_column(
        model, "patents", "patent_date", None, F.col("patent_id") != "P1"
    )
    assert [row[2] for row in rows(year.predict_years(one_year))] == [None] + [2018] * 5


def test_owner_suggestions_beat_popularity_baseline(spark, data_dir, tmp_path):
    result = rows(
        models.suggest_owners(
            ExtractModel.from_parquet(spark, data_dir), tmp_path, test_from_year=2023
        )
    )
    years = {row[0]: row[3] for row in sql_rows(cleaning_sql.PATENT_METADATA, data_dir)}
    owners = defaultdict(set)
    suggested = defaultdict(set)
    for patent, company in sql_rows(cleaning_sql.COMPANY_PAIRS, data_dir):
        owners[patent].add(company)
    for patent, _, company in result:
        suggested[patent].add(company)
    train_counts = Counter(
        company
        for patent, yr in years.items()
        if yr and yr < 2023
        for company in owners[patent]
    )
    scored = [
        patent
        for patent, yr in years.items()
        if not owners[patent] or (yr or 0) >= 2023
    ]
    assert [row[:2] for row in result] == [
        (patent, rank) for patent in scored for rank in (1, 2, 3)
    ]
    assert all(
        len(companies) == 3 and companies <= train_counts.keys()
        for companies in suggested.values()
    )

    top_companies = set(
        sorted(train_counts, key=lambda company: (-train_counts[company], company))[:3]
    )
    held_out = [patent for patent in scored if owners[patent]]
    hit_rate = statistics.mean(
        bool(owners[patent] & suggested[patent]) for patent in held_out
    )
    baseline = statistics.mean(
        bool(owners[patent] & top_companies) for patent in held_out
    )
    assert hit_rate > baseline + 0.5
    assert_saved_metrics(
        tmp_path, held_out=len(held_out), hit_rate=hit_rate, baseline_hit_rate=baseline
    )


def test_held_out_owners_do_not_leak_into_suggestions(spark):
    model = golden.extract_model(spark)
    modified = with_modified_column(
        model, "companies", "assignee_id", "C9", F.col("patent_id").isin("P4", "P6")
    )
    before, after = (
        rows(OwnerSuggester(variant, test_from_year=2020).suggest())
        for variant in (model, modified)
    )
    assert (
        before
        == after
        == [
            (patent, *entry)
            for patent in ("P4", "P5", "P6")
            for entry in ((1, "C1"), (2, "C2"))
        ]
    )


def test_topic_tightness_beats_single_cluster_baseline(spark, data_dir, tmp_path):
    assignments = rows(
        models.assign_topics(
            ExtractModel.from_parquet(spark, data_dir).patents, tmp_path
        )
    )
    patents = sql_rows(cleaning_sql.CLEAN_PATENTS, data_dir)
    tokens = {row[0]: regex.findall(r"[\p{L}\p{Nd}]+", row[2]) for row in patents}
    term_freqs = {
        patent: Counter(map(str.lower, words))
        for patent, words in tokens.items()
        if words
    }
    assert [row[0] for row in assignments] == list(term_freqs) and {
        row[2] for row in assignments
    } <= set(range(20))

    doc_freqs = Counter(word for words in term_freqs.values() for word in words)
    topic_sums = defaultdict(Counter)
    for patent, _, topic in assignments:
        vector = {
            word: n * math.log(len(term_freqs) / doc_freqs[word])
            for word, n in term_freqs[patent].items()
        }
        norm = math.hypot(*vector.values())
        topic_sums[topic].update({word: value / norm for word, value in vector.items()})
    corpus_sum = sum(topic_sums.values(), Counter())
    tightness = sum(
        math.hypot(*vector.values()) for vector in topic_sums.values()
    ) / math.hypot(*corpus_sum.values())
    assert json.loads((tmp_path / models.EVALUATION_FILE).read_text())[
        "tightness"
    ] == pytest.approx(tightness, rel=0.01)
    assert tightness > 1.6

    yearly_counts = {
        row[:2]: row[2] for row in rows(spark.read.parquet(f"{tmp_path}/topic_years"))
    }
    assert yearly_counts == Counter((topic, yr) for _, yr, topic in assignments)
    assert Counter(
        row[0] for row in rows(spark.read.parquet(f"{tmp_path}/topic_words"))
    ) == dict.fromkeys(topic_sums, 10)


def test_duplicate_abstracts_share_a_topic_and_tokenless_ones_are_skipped(spark):
    abstracts = ["the laser beam"] * 30 + ["The wet valve", "the", "?!", ""]
    records = [(f"{i:02}", None, abstract) for i, abstract in enumerate(abstracts)]
    patents = make_df(spark, "patent_id STRING, year INT, abstract STRING", records)
    topic_ids = [
        row[-1] for row in rows(topics.learn_topics(patents, topics=3).assigned)
    ]
    assert (
        len(topic_ids) == 32
        and len(set(topic_ids[:30])) == 1
        and topic_ids[30] != topic_ids[0]
    )


def test_lower_tolerance_runs_more_iterations_and_improves_tightness(spark):
    # Each abstract overlaps its neighbours, so the cluster boundaries converge slowly.
    records = [
        (str(n), None, " ".join(f"w{word}" for word in range(n, n + 40)))
        for n in range(400)
    ]
    patents = make_df(spark, "patent_id STRING, year INT, abstract STRING", records)
    loose_fit, strict_fit = (
        topics.learn_topics(patents, topics=12, tolerance=tolerance)
        for tolerance in (0.1, 1e-5)
    )
    assert (
        loose_fit.passes < 6 < strict_fit.passes
        and strict_fit.tightness > loose_fit.tightness
    )


# Rows are (patent, year, owner, {inventor ID: location}). An ID is the first letter of a name plus a number.
CAREERS = [
    # Two IDs share a co-inventor who is neither first nor last on the patent; a third ID shares nothing.
    ("A1", 2001, "C1", {"a1": "Oslo", "01": None, "k1": None, "z1": None}),
    ("A2", 2002, "C1", {"a2": "Bern", "02": None, "k1": None, "z2": None}),
    ("A3", 2002, "C2", {"a3": "Lima"}),
    # Same-name inventors on one patent, who also share a co-inventor on other patents.
    ("W1", 2003, "C3", {"w1": "Wuxi", "w2": "Xian"}),
    ("W2", 2004, "C3", {"w1": "Wuxi", "k2": None}),
    ("W3", 2004, "C3", {"w2": "Xian", "k2": None}),
    # Same-name inventors who share only a very large owner, and two whose first name is only an initial.
    ("M1", 2005, "Big", {"m1": "Kiel"}),
    ("M2", 2005, "Big", {"m2": "Graz"}),
    *((f"X{number}", 2005, "Big", {f"x{number}": None}) for number in range(3)),
    ("B1", 2005, None, {"b1": "Kobe"}),
    ("B2", 2005, None, {"b2": "Kobe"}),
    # One ID shared by exactly two people active in the same period, plus one mention with no evidence.
    ("J1", 2006, "C4", {"j1": "Rome"}),
    ("J2", 2008, "C4", {"j1": "Pisa"}),
    ("J3", 2007, "C5", {"j1": "Lyon"}),
    ("J4", 2007, None, {"j1": None}),
    # One person who moves and changes employer.
    ("S1", 2010, "C6", {"s1": "Cork"}),
    ("S2", 2011, "C7", {"s1": "Bray"}),
]
NAMES = {
    "a": "Ada Ng",
    "w": "Wei Wang",
    "m": "Max Roe",
    "b": "B. Ito",
    "j": "Jo Park",
    "s": "Sam Kay",
}


def resolve_career_mentions(spark, map_id=str):
    """Disambiguate ``CAREERS`` and return the patents of each named person and the resolution of each mention."""
    mentions = [
        (patent, map_id(inventor), NAMES.get(inventor[0]), location)
        for patent, _, _, team in CAREERS
        for inventor, location in team.items()
    ]
    raw = {
        "patents": make_raw_extract(
            spark, "patent_id,year", [(patent, str(yr)) for patent, yr, *_ in CAREERS]
        ),
        "inventors": make_raw_extract(
            spark, "patent_id,inventor_id,name,location_id", mentions
        ),
        "companies": make_raw_extract(
            spark,
            "patent_id,assignee_id",
            [(row[0], row[2] and map_id(row[2])) for row in CAREERS],
        ),
    }
    resolutions = {
        row[:2]: row[2:] for row in rows(resolve_people(ExtractModel(raw.get)))
    }
    assert resolutions.keys() == {mention[:2] for mention in mentions}
    patents_by_person = defaultdict(list)
    for patent, inventor, name, _ in mentions:
        if name:
            patents_by_person[resolutions[patent, inventor][0]].append(patent)
    return (
        sorted(" ".join(patents) for patents in patents_by_person.values()),
        resolutions,
    )


def test_disambiguation_merges_and_splits_regardless_of_id_values(spark):
    clusters, resolutions = resolve_career_mentions(spark)
    assert clusters == [
        "A1 A2",
        "A3",
        "B1",
        "B2",
        "J1 J2 J4",
        "J3",
        "M1",
        "M2",
        "S1 S2",
        "W1 W2",
        "W1 W3",
    ]
    assert [
        resolutions["A1", "a1"],
        resolutions["A2", "a2"],
        resolutions["J3", "j1"],
    ] == [
        ("a1", "kept"),
        ("a1", "merged"),
        ("j1#J3", "split"),
    ]
    assert (
        resolve_career_mentions(
            spark, lambda raw_id: hashlib.md5(raw_id.encode()).hexdigest()
        )[0]
        == clusters
    )


def test_coinventors_are_materialized_per_patent_not_per_mention(spark, monkeypatch):
    mentions = [
        (f"P{patent}", f"i{i}", f"Ada Number{i}", "Oslo")
        for patent in range(5)
        for i in range(30)
    ]
    raw = {
        "patents": make_raw_extract(spark, "patent_id,year", [("P0", "2001")]),
        "inventors": make_raw_extract(
            spark, "patent_id,inventor_id,name,location_id", mentions
        ),
        "companies": make_raw_extract(spark, "patent_id,assignee_id", [("P0", "C1")]),
    }
    row_counts = track_scratch_row_counts(monkeypatch)
    assert rows(resolve_people(ExtractModel(raw.get))) == sorted(
        (*row[:2], row[1], "kept") for row in mentions
    )
    assert max(row_counts) <= len(mentions) + 1


def test_hash_collision_retries_with_next_seed(spark, awkward_dir, monkeypatch):
    hash_fn = disambiguation._code
    monkeypatch.setattr(
        disambiguation,
        "_code",
        lambda *args: hash_fn(*args) if args[-1] else hash_fn(*args) % 2,
    )
    assert (
        disambiguation._find_collision_free_seed(
            ExtractModel.from_parquet(spark, awkward_dir)
        )
        == 1
    )


def test_disambiguation_merges_artificially_split_ids(spark, sample_dir):
    model = ExtractModel.from_parquet(spark, sample_dir)
    alias_id = F.concat(normalize_key("inventor_id"), F.lit("+"))
    modified = with_modified_column(
        model,
        "inventors",
        "inventor_id",
        alias_id,
        F.xxhash64(normalize_key("patent_id")) > 0,
    )
    id_map = {
        raw_id: person
        for _, raw_id, person, resolution in rows(resolve_people(modified))
        if resolution != "split"
    }
    recall = statistics.mean(
        id_map[raw_id] == id_map[f"{raw_id}+"]
        for raw_id in id_map
        if f"{raw_id}+" in id_map
    )
    precision = statistics.mean(
        raw_id.rstrip("+") == person.rstrip("+")
        for raw_id, person in id_map.items()
        if raw_id != person
    )
    assert recall > 0.85 and precision > 0.95


def test_disambiguation_splits_artificially_merged_ids(spark, sample_dir):
    model = ExtractModel.from_parquet(spark, sample_dir)
    mentions = rows(
        cleaning.inventor_rows(model.raw("inventors")).dropna(subset="patent_id")
    )
    ids = sorted({row[2] for row in mentions})
    shared_id = {
        inventor: f"pair{index // 2}"
        for index, inventor in enumerate(random.Random(0).sample(ids, len(ids)))
    }
    relabelled = [
        (patent, shared_id[inventor], name, location)
        for _, patent, inventor, name, _, location in mentions
    ]
    merged = make_raw_extract(
        spark, "patent_id,inventor_id,name,location_id", relabelled
    )
    resolved = resolve_people(
        ExtractModel(
            lambda source: merged if source == "inventors" else model.raw(source)
        )
    )

    person_by_mention = {row[:2]: row[2] for row in rows(resolved)}
    votes = defaultdict(Counter)
    for _, patent, inventor, *_ in mentions:
        votes[inventor][person_by_mention[patent, shared_id[inventor]]] += 1
    inventors_per_person = Counter(
        max(counts, key=counts.get) for counts in votes.values()
    )
    assert sum(count == 1 for count in inventors_per_person.values()) > 0.85 * len(ids)
    assert sum(len(counts) == 1 for counts in votes.values()) > 0.95 * len(ids)


MODELS = [
    model_queries.impute_inventor_country,
    model_queries.impute_patent_year,
    model_queries.suggest_assignees,
    model_queries.abstract_topics,
    model_queries.disambiguate_inventors,
]


@pytest.mark.parametrize("query", MODELS)
def test_results_are_independent_of_physical_plan(spark, awkward_dir, request, query):
    expected = rows(query(spark, awkward_dir))
    request.getfixturevalue("as_if_large")
    assert expected and rows(query(spark, awkward_dir)) == expected


@pytest.mark.parametrize("query", MODELS)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert rows(query(spark, empty_dir)) == []
