"""End-to-end tests for the batch jobs, via the Python API and the CLI."""

import json
from datetime import UTC, date, datetime

import pytest

from patloom import cli
from patloom.jobs import refresh, reporting, trial
from patloom.jobs.dashboard import refresh_dashboard
from patloom.jobs.incremental import BridgeStore, PatentStore
from patloom.queries import cleaning_sql, maintenance_sql
from patloom.schemas import RAW_SCHEMAS
from patloom.storage.clean_csv import read_clean
from patloom.storage.versioned import VersionedTable
from patloom.storage.warehouse import Warehouse
from tests import golden
from tests.support import assert_matches_sql, make_raw_extract, make_df, rows, settings


@pytest.fixture
def places(tmp_path):
    return [str(tmp_path / name) for name in ("raw", "clean", "warehouse", "reports")]


def read_published_files(reports_dir):
    return {
        path.name: path.read_text()
        for path in reports_dir.iterdir()
        if not path.name.startswith(".")
    }


def assert_golden_reports(reports_dir):
    json_report = json.dumps(golden.JSON_REPORT, indent=2) + "\n"
    non_csv_reports = {
        "patent_report.json": json_report,
        "patent_report.txt": golden.TEXT_REPORT,
    }
    assert read_published_files(reports_dir) == golden.CSV_REPORTS | non_csv_reports


@pytest.mark.parametrize("suffix", [".tsv", ".csv"])
def test_full_refresh_builds_tables_and_reports_from_raw_files(
    spark, tmp_path, places, capsys, suffix
):
    golden.deliver(tmp_path / "raw", suffix)
    row_counts = refresh.full_refresh(spark, *places, top_n=2)
    assert row_counts == {name: len(table) for name, table in golden.CLEAN.items()}
    assert {
        name: rows(read_clean(spark, tmp_path / "clean", name)) for name in golden.CLEAN
    } == golden.CLEAN
    assert_golden_reports(tmp_path / "reports")
    assert capsys.readouterr().out == golden.TEXT_REPORT


def test_rerun_without_optional_files_overwrites_all_outputs(
    spark, tmp_path, places, as_if_large
):
    golden.deliver(tmp_path / "raw")
    refresh.full_refresh(spark, *places, top_n=2)
    assert_golden_reports(tmp_path / "reports")

    patents_only = golden.deliver(
        tmp_path / "later", without=("abstracts", "inventors", "companies", "locations")
    )
    row_counts = refresh.full_refresh(spark, patents_only, *places[1:])
    assert row_counts == dict.fromkeys(golden.CLEAN, 0) | {"patents": 6}
    reports = read_published_files(tmp_path / "reports")
    assert reports["top_inventors.csv"] == "inventor_name,patent_count\n"
    assert reports["trends_over_time.csv"] == golden.CSV_REPORTS["trends_over_time.csv"]
    assert json.loads(reports["patent_report.json"]) == dict.fromkeys(
        golden.JSON_REPORT, []
    ) | {"total_patents": 6}


def test_invalid_arguments_fail_before_writing(spark, tmp_path, places):
    with pytest.raises(ValueError, match="top_n"):
        refresh.full_refresh(spark, *places, top_n=-1)
    with pytest.raises(ValueError, match="top_n"):
        reporting.run_analysis(spark, *places[2:], top_n=-1)
    with pytest.raises(FileNotFoundError, match="g_patent.tsv"):
        refresh.full_refresh(spark, *places)
    assert not list(tmp_path.iterdir())


def test_interrupted_refresh_resumes_from_cli(spark, tmp_path, places, capsys):
    raw, clean, warehouse, reports = places
    golden.deliver(tmp_path / "raw")
    refresh.clean_extracts(spark, raw, clean)
    partial_output = tmp_path / "clean" / "clean_relationships.csv"
    (partial_output / "_temporary").mkdir(parents=True)
    (partial_output / "part-0.csv").write_text(
        "patent_id,inventor_id,company_id\nP0,I0"
    )

    with pytest.raises(RuntimeError, match="run rebuild_relationships before"):
        refresh.load_and_analyze(spark, clean, warehouse, reports)
    cli.main(["rebuild-relationships", "--clean", clean])
    cli.main(["load", "--clean", clean, "--warehouse", warehouse, "--reports", reports])
    cli.main(
        ["analyze", "--warehouse", warehouse, "--reports", reports, "--top-n", "2"]
    )
    assert (
        rows(read_clean(spark, clean, "relationships")) == golden.CLEAN["relationships"]
    )
    assert_golden_reports(tmp_path / "reports")

    cli.main(
        [
            "sql",
            "top_companies",
            "--warehouse",
            warehouse,
            "--param",
            "top_n=1",
            "--output",
            f"{tmp_path}/out",
        ]
    )
    assert rows(spark.read.parquet(f"{tmp_path}/out")) == [(1, "Acme", 2)]
    cli.main(["audit", "--warehouse", warehouse])
    assert "relationships.patent_id" in capsys.readouterr().out


def test_rebuild_relationships_handles_mixed_line_endings(spark, tmp_path):
    (tmp_path / "clean_inventor_pairs.csv").write_bytes(
        b"patent_id,inventor_id\r\nP1,I1\r\nP2,I2\nP3,I3\nP4,I4\r\n"
    )
    (tmp_path / "clean_company_pairs.csv").write_bytes(
        b"patent_id,company_id\nP1,C\r\nP2,C\nP3,C\nP4,C"
    )
    assert refresh.rebuild_relationships(spark, tmp_path) == 4
    assert rows(read_clean(spark, tmp_path, "relationships")) == [
        (f"P{n}", f"I{n}", "C") for n in (1, 2, 3, 4)
    ]


def test_malformed_input_fails_refresh_before_writing(spark, tmp_path, places):
    (tmp_path / "raw").mkdir()
    # The unclosed quote is synthetic test data.
    (tmp_path / "raw" / "patents.csv").write_text(
        'id,title\nP1,"Open\nP2,Second\nP3,Third\n'
    )
    with pytest.raises(ValueError, match="Record 2 of patents.csv"):
        refresh.full_refresh(spark, *places)
    assert [path.name for path in tmp_path.iterdir()] == ["raw"]


def test_learn_and_publish_write_to_output_dir(spark, awkward_dir, tmp_path):
    for command, target in (
        ("learn", "topics"),
        ("publish", "star"),
        ("publish", "documents"),
    ):
        cli.main([command, target, "--data", awkward_dir, "--output", str(tmp_path)])
    assert all(
        spark.read.parquet(str(tmp_path / name)).count()
        for name in ("topic_words", "topic_years")
    )
    assert json.loads((tmp_path / "evaluation.json").read_text())["tightness"] >= 1
    assert list(tmp_path.glob("patent_star/year=*/*.parquet")) and list(
        tmp_path.glob("patent_documents/*.json")
    )


def test_table_commands_match_reference_sql(spark, awkward_dir, tmp_path):
    cli.main(
        ["query", "clean_patents", "--data", awkward_dir, "--output", f"{tmp_path}/out"]
    )
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/out"), cleaning_sql.CLEAN_PATENTS, awkward_dir
    )
    cli.main(
        [
            "apply-changes",
            "--data",
            awkward_dir,
            "--store",
            f"{tmp_path}/patents",
            "--start-over",
        ]
    )
    patents = PatentStore(spark, f"{tmp_path}/patents").patents()
    assert_matches_sql(patents, maintenance_sql.UPDATED_PATENTS, awkward_dir)
    cli.main(["extend-bridge", "--data", awkward_dir, "--store", f"{tmp_path}/bridge"])
    bridge = BridgeStore(spark, f"{tmp_path}/bridge").relationships()
    assert_matches_sql(bridge, cleaning_sql.RELATIONSHIPS, awkward_dir)


def test_special_characters_round_trip_through_reports(spark, tmp_path):
    names = ['"Zoë", Inc.\\', "a\r\nb\rc", ""]
    reporting.publish_reports(
        golden.stored_model(spark, companies=list(zip(["C1", "C2", "C3"], names))),
        tmp_path,
    )
    report_df = reporting.read_csv_reports(spark, tmp_path).filter(
        "section = 'top_companies'"
    )
    assert [label for _, _, label, _ in rows(report_df)] == names
    assert [
        entry.name
        for entry in reporting.read_json_report(spark, tmp_path).first().top_companies
    ] == names


@pytest.mark.parametrize(("with_locations", "partitions"), [(True, 2), (False, 7)])
def test_refresh_dashboard_builds_all_datasets(
    spark, tmp_path, with_locations, partitions
):
    model = golden.extract_model(spark)
    tables = model.warehouse_tables() | (
        {"locations": model.locations} if with_locations else {}
    )
    refresh.save_clean_tables(
        {name: table.repartition(partitions) for name, table in tables.items()},
        tmp_path,
    )
    datasets = refresh_dashboard(spark, tmp_path, tmp_path / "out")
    assert [
        row[-1] for row in rows(datasets["panels"].filter("panel = 'summary'"))
    ] == [6, 5, 3, 9]
    previews = [
        (name, tuple(json.loads(record).values())[:3])
        for name, _, record in rows(datasets["previews"])
    ]
    assert previews == [
        (name, row[:3]) for name in sorted(tables) for row in golden.CLEAN[name][:5]
    ]
    assert sum(row[-1] for row in rows(datasets["length_histogram"])) == 6
    assert datasets["length_density"].count() == 200


@pytest.mark.parametrize("partitions", [2, 7])
def test_trial_loads_first_rows_in_file_order_regardless_of_partitioning(
    spark, tmp_path, places, partitions
):
    golden.deliver(tmp_path / "raw")
    with settings(spark, {"spark.sql.shuffle.partitions": partitions}):
        cli.main(["trial", "--raw", places[0], "--warehouse", places[2], "--cap", "2"])
    loaded = {
        name: rows(table)
        for name, table in Warehouse(spark, places[2]).tables().items()
    }
    assert loaded == {name: golden.CLEAN[name][:2] for name in loaded}


def test_trial_load_reports_rows_excluded_by_cap(spark, tmp_path):
    model = golden.extract_model(spark)
    warehouse = Warehouse(spark, tmp_path)
    assert rows(
        trial.load_trial(
            trial.get_tables_in_file_order(model), model.abstracts, warehouse, cap=2
        )
    ) == [
        ("companies", 2, 1, "C2", 0),
        ("inventors", 2, 3, "I2", 0),
        ("patents", 2, 4, "P2", 0),
        ("relationships", 2, 7, "P1|I1|C2", 0),
    ]
    assert rows(warehouse.tables()["patents"]) == golden.CLEAN["patents"][:2]


def make_change_feed(spark, *changes):
    def to_timestamp(day):
        return day and datetime(2025, 1, day, tzinfo=UTC)

    records = [
        (*change, "2025-02-03", to_timestamp(day), to_timestamp(28))
        for *change, day in changes
    ]
    return make_df(spark, RAW_SCHEMAS["patent_updates"], records)


def test_changes_apply_in_event_time_order_across_runs(spark, tmp_path):
    model = golden.extract_model(spark)
    store = PatentStore(spark, tmp_path)
    store.load(model.patents)
    newer = make_change_feed(
        spark,
        (5, "P1", "withdraw", None, 9),
        (6, "P9", " UPSERT ", "New", 9),
        (7, "P2", "merge", "?", 9),
    )
    older = make_change_feed(
        spark,
        (1, "P1", "upsert", "Revived", 2),
        (2, "P9", "withdraw", None, 9),
        (3, "P3", "withdraw", None, None),
    )
    for changes in (newer, older, newer):
        store.apply(changes, model.abstracts)

    unchanged = [(*patent, None) for patent in golden.CLEAN["patents"][1:]]
    assert rows(store.patents()) == [
        *unchanged,
        ("P9", "New", "No such patent.", date(2025, 2, 3), 2025, 6),
    ]
    quarantined = rows(store.quarantined().select("change_id", "problem"))
    assert quarantined == [(3, "missing changed_at"), (7, "unknown change_type")]


def test_incremental_load_joins_late_rows_to_existing_pairs_after_interruption(
    spark, tmp_path, monkeypatch
):
    def make_batch(inventors, companies):
        return make_raw_extract(
            spark, "patent_id,inventor_id", inventors
        ), make_raw_extract(spark, "patent_id,assignee_id", companies)

    store = BridgeStore(spark, tmp_path)
    store.add(*make_batch([("P", "a"), ("Q", "a")], [("P", "x")]))
    late_batch = make_batch([("P", "b"), ("P ", "a")], [("P", "y"), ("Q", "y")])

    original_write = VersionedTable.write

    def fail_on_bridge_write(table, version, changes):
        if table.location.endswith("relationships"):
            raise InterruptedError
        return original_write(table, version, changes)

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(VersionedTable, "write", fail_on_bridge_write)
        store.add(*late_batch)
    assert rows(store.relationships()) == [("P", "a", "x")]

    added = [
        ("P", "a", "y", "company"),
        ("P", "b", "x", "inventor"),
        ("P", "b", "y", "both"),
        ("Q", "a", "y", "company"),
    ]
    assert rows(store.add(*late_batch)) == added
    assert rows(store.add(*late_batch)) == []
    assert rows(store.relationships()) == [("P", "a", "x"), *(row[:3] for row in added)]
