"""Tests for clean CSV storage, the warehouse, versioned tables and scratch space."""

from datetime import date
from itertools import product
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from patloom.schemas import CLEAN_SCHEMAS, INT, TEXT, WAREHOUSE_TABLES, schema_of
from patloom.storage import clean_csv, files, scratch
from patloom.storage.versioned import VersionedTable
from patloom.storage.warehouse import Warehouse
from tests import golden
from tests.support import executed_plan, make_df, rows, settings

KEY_VALUE_SCHEMA = schema_of(key=TEXT, value=INT)


def test_batched_export_round_trips_special_characters(spark, tmp_path):
    tokens = [
        "",
        " ",
        ",",
        '"',
        "\\",
        "\t",
        "\n",
        "\r",
        "#",
        "𝛼",
        "null",
        "\0",
        "\N{ZERO WIDTH NO-BREAK SPACE}",
    ]
    texts = sorted({"".join(parts) for parts in product(tokens, repeat=3)})
    patents = [
        (f"{text}0{n}", text, text[::-1], None, None) for n, text in enumerate(texts)
    ]
    patents += [
        ("patent_id", "title", "abstract", date.min, 1),
        ("007", "NA", "", date.max, -5),
    ]
    batches = [
        make_df(spark, CLEAN_SCHEMAS["patents"], patents[start::2]) for start in (0, 1)
    ]

    clean_csv.write_clean(golden.stored_model(spark).patents, tmp_path, "patents")
    assert clean_csv.export_batches(batches, tmp_path, "patents") == len(patents)
    assert rows(clean_csv.read_clean(spark, tmp_path, "patents")) == sorted(patents)


def test_single_external_csv_can_be_deduplicated(spark, tmp_path):
    (tmp_path / "clean_companies.csv").write_bytes(
        b"company_id,name\r\nC2,first\r\nC2,second\r\nC1,\r\n"
    )
    assert clean_csv.read_clean(spark, tmp_path, "companies").count() == 3
    assert rows(
        clean_csv.read_clean(spark, tmp_path, "companies", deduplicate=True)
    ) == [("C1", ""), ("C2", "first")]


def test_large_clean_csv_is_parsed_in_parallel(spark, tmp_path):
    companies = [(f"C{i:05}", "Acme") for i in range(20_000)]
    (tmp_path / "clean_companies.csv").write_text(
        "\n".join(map(",".join, [("company_id", "name"), *companies]))
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 20_000}):
        df = clean_csv.read_clean(spark, tmp_path, "companies")
    assert len(df.inputFiles()) > 10 and rows(df) == companies


def test_read_clean_rejects_mismatched_header(spark, tmp_path):
    (tmp_path / "clean_companies.csv").write_text("name,company_id\nAcme,C1\n")
    with pytest.raises(ValueError, match="header"):
        clean_csv.read_clean(spark, tmp_path, "companies")


def test_read_clean_rejects_partially_written_table(spark, tmp_path):
    (tmp_path / "clean_companies.csv" / "_temporary").mkdir(parents=True)
    with pytest.raises(RuntimeError, match="half written"):
        clean_csv.read_clean(spark, tmp_path, "companies")


@pytest.fixture
def warehouse(spark, tmp_path):
    loaded_warehouse = Warehouse(spark, tmp_path / "it's a warehouse")
    loaded_warehouse.load(golden.stored_model(spark).warehouse_tables(), buckets=3)
    return loaded_warehouse


def contents(warehouse):
    return {name: rows(df) for name, df in warehouse.tables().items()}


def test_warehouse_opens_without_existing_catalog_entries(spark, warehouse):
    reopened = Warehouse(
        spark, warehouse.location, database=f"other_{warehouse.database}"
    )
    assert contents(reopened) == {name: golden.CLEAN[name] for name in WAREHOUSE_TABLES}
    assert rows(reopened.tables()["relationships"].filter("patent_id = 'P4'")) == [
        ("P4", "I5", "C3")
    ]


def test_reload_overwrites_all_data_without_rejecting_rows(spark, warehouse):
    overrides = {
        "patents": golden.CLEAN["patents"][:1],
        "inventors": [("I1", None, ""), ("I1", "again", None)],
    }
    with settings(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        row_counts = warehouse.load(
            golden.stored_model(spark, **overrides).warehouse_tables()
        )
    assert row_counts == {
        "patents": 1,
        "inventors": 2,
        "companies": 3,
        "relationships": 9,
    }
    for instance in (
        warehouse,
        Warehouse(spark, warehouse.location, database=f"other_{warehouse.database}"),
    ):
        assert contents(instance).items() >= overrides.items()


def test_reload_by_another_session_is_visible(spark, warehouse):
    contents(warehouse)
    patents = [("P9", "New", "", date(1999, 1, 1), 1999)]
    other_warehouse = Warehouse(
        spark, warehouse.location, database=f"other_{warehouse.database}"
    )
    other_warehouse.load(
        golden.stored_model(spark, patents=patents).warehouse_tables(), buckets=7
    )
    assert contents(warehouse)["patents"] == patents
    assert warehouse.tables()["relationships"].groupBy("patent_id").count().count() == 4


def test_create_resets_to_empty_tables_with_declared_schemas(warehouse):
    warehouse.create()
    assert {
        name: df.schema for name, df in warehouse.tables().items()
    }.items() <= CLEAN_SCHEMAS.items()
    assert not any(contents(warehouse).values())


def test_failed_load_is_unreadable_until_reloaded(spark, warehouse):
    tables = golden.stored_model(spark).warehouse_tables()
    with pytest.raises(Exception, match="stopped"):
        warehouse.load(
            tables
            | {
                "companies": spark.range(1).selectExpr(
                    "string(raise_error('stopped')) AS name"
                )
            }
        )
    with pytest.raises(FileNotFoundError):
        warehouse.tables()
    warehouse.load(tables)
    assert contents(warehouse)["companies"] == golden.CLEAN["companies"]


def test_layout_partitions_by_year_buckets_by_patent_and_sorts_by_country(
    warehouse, tmp_path
):
    tables = warehouse.tables()
    assert "PartitionFilters: [isnotnull(year" in executed_plan(
        tables["patents"].filter("year = 2020")
    )
    assert "Exchange" not in executed_plan(
        tables["relationships"].select("patent_id", "inventor_id").distinct()
    )
    for file in tmp_path.glob("*/inventors/*.parquet"):
        countries = pq.read_table(file)["country"].to_pylist()
        assert countries == sorted(countries)


def test_skewed_bridge_table_skips_bucketed_scan(spark, warehouse, as_if_large):
    bridge_rows = [("P1", f"I{i:02}", "C1") for i in range(50)]
    warehouse.load(
        golden.stored_model(spark, relationships=bridge_rows).warehouse_tables()
    )
    counts_df = warehouse.tables()["relationships"].groupBy("patent_id").count()
    assert "Exchange" in executed_plan(counts_df)
    assert contents(warehouse)["relationships"] == bridge_rows


def test_reads_latest_version_per_key_before_and_after_compaction(spark, tmp_path):
    table = VersionedTable(spark, tmp_path, KEY_VALUE_SCHEMA, "key")
    expected = {}
    for version in range(7):
        previous_rows = sorted(expected.items())
        changes = {"always": version, f"k{version % 3}": version}
        assert table.next_version() == version
        table.write(version, make_df(spark, KEY_VALUE_SCHEMA, list(changes.items())))
        table.compact(min_updates=2)
        expected |= changes
        assert rows(table.read()) == sorted(expected.items())
        assert rows(table.read(before=version)) == previous_rows
    assert rows(
        table.read(matching=make_df(spark, "key STRING", [("k1",), ("k1",)]))
    ) == [("k1", 4)]

    superseded = table.superseded()
    VersionedTable(spark, tmp_path, KEY_VALUE_SCHEMA, "key").prune()
    assert superseded and table.superseded() == superseded
    table.prune()
    assert not table.superseded()
    assert (rows(table.read()), rows(table.read(before=6))) == (
        sorted(expected.items()),
        previous_rows,
    )


def test_single_key_batch_avoids_full_scan_and_rewrite(spark, tmp_path):
    def count_stored_rows(paths):
        return sum(
            pq.read_metadata(str(path).removeprefix("file://")).num_rows
            for path in paths
        )

    table = VersionedTable(spark, tmp_path, KEY_VALUE_SCHEMA, "key", buckets=20)
    table.write(0, spark.range(10_000).selectExpr("string(id) AS key", "0 AS value"))
    application_folder = scratch.new_folder(spark, "any").rpartition("/")[0]
    initial_scratch_entries = files.list_names(spark, application_folder)
    for version in (1, 2, 3):
        table.merge(
            version, make_df(spark, KEY_VALUE_SCHEMA, [("7", version)]), by=["value"]
        )
    table.compact(min_updates=3)

    matched_df = table.read(matching=make_df(spark, "key STRING", [("7",)]))
    assert rows(matched_df) == [("7", 3)]
    assert (
        len(matched_df.inputFiles()) == 2
        and count_stored_rows(matched_df.inputFiles()) < 600
    )
    assert count_stored_rows(tmp_path.rglob("*.parquet")) == 10_000 + 3 + 1
    assert files.list_names(spark, application_folder) == initial_scratch_entries
    assert rows(
        VersionedTable(spark, tmp_path, KEY_VALUE_SCHEMA, "key")
        .read()
        .groupBy("value")
        .count()
    ) == [(0, 9999), (3, 1)]


def test_uncommitted_version_is_ignored_and_overwritten(spark, tmp_path):
    table = VersionedTable(spark, tmp_path, KEY_VALUE_SCHEMA, "key")
    make_df(spark, KEY_VALUE_SCHEMA, [("half", 1)]).write.parquet(
        str(tmp_path / "0000000000-000" / "bucket=0")
    )
    assert table.read().isEmpty()
    table.write(table.next_version(), make_df(spark, KEY_VALUE_SCHEMA, [("whole", 2)]))
    assert rows(table.read()) == [("whole", 2)]


def test_merge_upserts_only_new_keys_or_higher_values(spark, tmp_path):
    table = VersionedTable(spark, tmp_path, KEY_VALUE_SCHEMA, "key")
    table.merge(
        0,
        make_df(spark, KEY_VALUE_SCHEMA, [("up", 1), ("same", 1), ("down", 1)]),
        by=["value"],
    )
    changed_df = table.merge(
        1,
        make_df(
            spark, KEY_VALUE_SCHEMA, [("up", 2), ("same", 1), ("down", 0), ("new", 0)]
        ),
        by=["value"],
    )
    assert rows(changed_df) == [("new", 0, None), ("up", 2, (1,))]
    assert rows(table.read()) == [("down", 1), ("new", 0), ("same", 1), ("up", 2)]


def test_materialize_writes_to_session_checkpoint_dir(spark):
    paths = scratch.materialize(spark.range(3)).inputFiles()
    assert paths and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in paths
    )


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_iteration_checkpointer_keeps_only_latest_checkpoint(spark):
    checkpointer = scratch.IterationCheckpointer("loop")
    first_df = checkpointer.advance(spark.range(3))
    first_files = first_df.inputFiles()
    second_df = checkpointer.advance(first_df.selectExpr("id + 1 AS id"))
    assert rows(second_df) == [(1,), (2,), (3,)]
    assert not any(files.exists(spark, path) for path in first_files)
