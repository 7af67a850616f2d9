"""Run a full refresh, or resume an interrupted one from either of two restart points.

    raw files --clean_extracts--> entity and pair tables --rebuild_relationships--> bridge
              --load_and_analyze--> warehouse and reports

Each stage reads only saved upstream output and overwrites its own. A marker file in the clean directory records the
pending stage, so that resuming from a later stage cannot mix tables from two refreshes. The full refresh saves the
same tables, but never reads them back.
"""

import logging
import threading
from collections.abc import Callable, Mapping
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession

from patloom.jobs.reporting import publish_reports, run_analysis
from patloom.operators.ranking import check_limit
from patloom.plans.bridge import build_bridge
from patloom.plans.model import ExtractModel, StoredModel
from patloom.plans.rankings import TOP_N
from patloom.schemas import WAREHOUSE_TABLES
from patloom.session import run_concurrently
from patloom.sources.delimited import read_source
from patloom.sources.naming import FILE_STEMS
from patloom.storage import files
from patloom.storage.clean_csv import read_clean_tables, write_clean
from patloom.storage.scratch import materialize
from patloom.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

_PAIR_TABLES = ("inventor_pairs", "company_pairs")
_ENTITY_TABLES = ("patents", "inventors", "companies")

_PENDING_STAGE_FILE = "_stage_due"
_STAGES = ("clean_extracts", "rebuild_relationships", "load_and_analyze")


def _mark_pending_stage(spark: SparkSession, clean_dir: str, stage: str) -> None:
    files.write_text(spark, files.join(clean_dir, _PENDING_STAGE_FILE), stage)


def _check_ready(spark: SparkSession, clean_dir: str, stage: str) -> None:
    """Raise if an earlier stage is pending. An externally populated directory has no marker and is accepted as is."""
    marker = files.join(clean_dir, _PENDING_STAGE_FILE)
    if (
        files.exists(spark, marker)
        and (pending := files.read_text(spark, marker))
        in _STAGES[: _STAGES.index(stage)]
    ):
        raise RuntimeError(
            f"The refresh of {clean_dir} stopped early; run {pending} before {stage}."
        )


def read_extracts(
    spark: SparkSession, raw_dir: str, **cleaning_options
) -> ExtractModel:
    """Build an ``ExtractModel`` with the given options from a directory of raw files, parsing each file once."""
    extracts = run_concurrently(
        spark,
        {source: partial(read_source, spark, raw_dir, source) for source in FILE_STEMS},
    )
    return ExtractModel(extracts.__getitem__, **cleaning_options)


def save_clean_tables(
    tables: Mapping[str, DataFrame], clean_dir: str
) -> dict[str, int]:
    """Overwrite the given clean tables concurrently and return their row counts."""
    spark = next(iter(tables.values())).sparkSession
    row_counts = run_concurrently(
        spark,
        {
            name: partial(write_clean, df, clean_dir, name)
            for name, df in tables.items()
        },
    )
    for name, row_count in row_counts.items():
        log.info("Wrote %s rows to clean_%s", f"{row_count:,}", name)
    return row_counts


def clean_extracts(
    spark: SparkSession, raw_dir: str, clean_dir: str, **cleaning_options
) -> dict[str, int]:
    """Clean the raw files into the entity tables and the two pair tables. Options are passed to ``ExtractModel``."""
    model = read_extracts(spark, raw_dir, **cleaning_options)
    tables = {
        name: getattr(model, name)
        for name in (*_ENTITY_TABLES, "locations", *_PAIR_TABLES)
    }
    _mark_pending_stage(spark, clean_dir, "clean_extracts")
    row_counts = save_clean_tables(tables, clean_dir)
    _mark_pending_stage(spark, clean_dir, "rebuild_relationships")
    return row_counts


def rebuild_relationships(spark: SparkSession, clean_dir: str) -> int:
    """Rebuild the bridge table from the two saved pair tables, leaving them unchanged, and return its row count."""
    _check_ready(spark, clean_dir, "rebuild_relationships")
    bridge = build_bridge(*read_clean_tables(spark, clean_dir, _PAIR_TABLES).values())
    row_count = save_clean_tables({"relationships": bridge}, clean_dir)["relationships"]
    _mark_pending_stage(spark, clean_dir, "load_and_analyze")
    return row_count


def load_and_analyze(
    spark: SparkSession,
    clean_dir: str,
    warehouse_dir: str,
    reports_dir: str,
    top_n: int = TOP_N,
    *,
    deduplicate: bool = False,
) -> dict[str, int]:
    """Recreate the warehouse from the saved clean tables, publish the reports and return the row count per table.

    All rows are loaded by default. With ``deduplicate``, only the first row per key is loaded.
    """
    check_limit(top_n)
    _check_ready(spark, clean_dir, "load_and_analyze")
    tables = read_clean_tables(
        spark, clean_dir, WAREHOUSE_TABLES, deduplicate=deduplicate
    )
    row_counts = Warehouse(spark, warehouse_dir).load(tables)
    run_analysis(spark, warehouse_dir, reports_dir, top_n)
    return row_counts


def _make_table_getter(model: ExtractModel) -> Callable[[str], DataFrame]:
    """Return a getter for tables by name. Pair tables are materialized on first use for both export and the bridge."""
    locks = {name: threading.Lock() for name in _PAIR_TABLES}
    materialize_once = cache(lambda name: materialize(getattr(model, name), name))

    def get_table(name: str) -> DataFrame:
        if name == "relationships":
            return model.link(*map(get_table, _PAIR_TABLES))
        if name not in _PAIR_TABLES:
            return getattr(model, name)
        with locks[name]:
            return materialize_once(name)

    return get_table


def full_refresh(
    spark: SparkSession,
    raw_dir: str,
    clean_dir: str,
    warehouse_dir: str,
    reports_dir: str,
    top_n: int = TOP_N,
    **cleaning_options,
) -> dict[str, int]:
    """Build the clean tables, warehouse and reports from raw files; return the row counts of the five clean tables.

    Each table is computed once, loaded into the warehouse and exported from there while the reports are generated.
    """
    check_limit(top_n)
    model = read_extracts(spark, raw_dir, **cleaning_options)
    warehouse = Warehouse(spark, warehouse_dir)
    get_table = _make_table_getter(model)
    _mark_pending_stage(spark, clean_dir, "clean_extracts")
    steps = {
        "loaded": lambda: warehouse.load(get_table),
        "saved": lambda: save_clean_tables(
            {name: get_table(name) for name in ("locations", *_PAIR_TABLES)}, clean_dir
        ),
    }
    row_counts = run_concurrently(spark, steps)
    tables = warehouse.tables()

    def export_tables() -> None:
        save_clean_tables({name: tables[name] for name in _ENTITY_TABLES}, clean_dir)
        _mark_pending_stage(spark, clean_dir, "rebuild_relationships")
        save_clean_tables({"relationships": tables["relationships"]}, clean_dir)
        _mark_pending_stage(spark, clean_dir, "load_and_analyze")

    write_reports = partial(publish_reports, StoredModel(**tables), reports_dir, top_n)
    print(
        run_concurrently(spark, {"export": export_tables, "report": write_reports})[
            "report"
        ]
    )
    return row_counts["loaded"] | {"locations": row_counts["saved"]["locations"]}
