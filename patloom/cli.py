"""Clean, link and analyse patent extracts on Spark."""

import argparse
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from patloom import queries
from patloom.jobs import ingest, models, publish, refresh, trial
from patloom.jobs.dashboard import refresh_dashboard
from patloom.jobs.incremental import BridgeStore, PatentStore
from patloom.jobs.reporting import run_analysis
from patloom.plans import analyses, audits
from patloom.plans.model import ExtractModel, StoredModel
from patloom.plans.rankings import TOP_N
from patloom.session import build_session
from patloom.sources.tables import read_raw, stream_raw
from patloom.storage.warehouse import Warehouse
from patloom.streaming.feed import DailyChanges
from patloom.streaming.ownership import CompanyTotals, Relationships
from patloom.streaming.patents import LatestAbstracts, UnassignedPatents, YearCounts

STREAMS = {
    "year-counts": YearCounts,
    "abstracts": LatestAbstracts,
    "unassigned-patents": UnassignedPatents,
    "relationships": Relationships,
    "company-totals": CompanyTotals,
    "daily-changes": DailyChanges,
}

MODEL_JOBS = {
    "countries": lambda model, args: models.impute_countries(model, args.output),
    "years": lambda model, args: models.impute_years(model, args.output),
    "owners": lambda model, args: models.suggest_owners(
        model, args.output, args.test_from_year
    ),
    "topics": lambda model, args: models.assign_topics(
        model.patents, args.output, args.topics
    ),
    "communities": lambda model, args: models.find_communities(model, args.output),
}

PUBLISH_JOBS = {
    "star": publish.publish_star_table,
    "counts": publish.publish_count_cube,
    "summaries": publish.publish_distinct_summaries,
    "edges": publish.publish_coinventor_edges,
    "documents": publish.export_documents,
}

_PATH_ARG_HELP = {
    "raw": "folder of delivered CSV or TSV files",
    "data": "folder of raw Parquet tables",
    "clean": "folder of clean CSV tables",
    "warehouse": "folder of the warehouse",
    "reports": "folder for the reports",
    "store": "folder of the job's own tables",
    "output": "folder for the result",
}

_MAX_SHOW_ROWS = 100


def available_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Discover the built-in query functions and return them keyed by name."""
    modules = (
        import_module(f"{queries.__name__}.{info.name}")
        for info in pkgutil.iter_modules(queries.__path__)
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and not module.__name__.endswith("_sql")
    }


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(_MAX_SHOW_ROWS, truncate=60)


def _parameter(text: str) -> tuple[str, object]:
    """Parse ``name=value``, decoding the value as JSON and falling back to a plain string."""
    name, _, value = text.partition("=")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Go from raw files to clean tables, warehouse and reports."""
    refresh.full_refresh(
        spark,
        args.raw,
        args.clean,
        args.warehouse,
        args.reports,
        args.top_n,
        individual_fallback=args.name_individuals,
        keep_inline=args.keep_inline_abstracts,
    )


def _rebuild_relationships(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild the bridge from the saved pair tables."""
    refresh.rebuild_relationships(spark, args.clean)


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the warehouse from the saved clean tables and publish the reports."""
    refresh.load_and_analyze(
        spark,
        args.clean,
        args.warehouse,
        args.reports,
        args.top_n,
        deduplicate=args.deduplicate,
    )


def _trial(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load a small warehouse from the first delivered rows of each table, and tell what that leaves out."""
    model = refresh.read_extracts(spark, args.raw)
    trial.load_trial(
        trial.get_tables_in_file_order(model),
        model.abstracts,
        Warehouse(spark, args.warehouse),
        args.cap,
    ).show()


def _analyze(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the reports from the warehouse."""
    run_analysis(spark, args.warehouse, args.reports, args.top_n)


def _dashboard(spark: SparkSession, args: argparse.Namespace) -> None:
    """Refresh the dashboard's datasets from the saved clean tables."""
    refresh_dashboard(spark, args.clean, args.output)


def _audit(spark: SparkSession, args: argparse.Namespace) -> None:
    """Check the warehouse's keys and links."""
    tables = Warehouse(spark, args.warehouse).tables()
    audits.audit_clean_keys(tables).show(truncate=False)
    audits.audit_bridge_links(StoredModel(**tables)).show(truncate=False)


def _sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a stored analysis or SQL text over the warehouse."""
    analyses.register_temp_views(Warehouse(spark, args.warehouse).tables())
    _write_or_show(analyses.run_sql(spark, args.query, dict(args.param)), args.output)


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest the landed deliveries into conformed tables."""
    landing_files = read_raw(spark, args.data, "landing_files")
    for job in (ingest.ingest_patents, ingest.ingest_inventors, ingest.ingest_pairs):
        job(landing_files, args.output)


def _apply_changes(spark: SparkSession, args: argparse.Namespace) -> None:
    """Apply the change feed to the stored patents."""
    model = ExtractModel.from_parquet(spark, args.data)
    store = PatentStore(spark, args.store)
    if args.start_over:
        store.load(model.patents)
    store.apply(read_raw(spark, args.data, "patent_updates"), model.abstracts)


def _extend_bridge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add a delivery of inventor and assignee rows to the stored bridge."""
    inventors, assignees = (
        read_raw(spark, args.data, name) for name in ("raw_inventors", "raw_assignees")
    )
    BridgeStore(spark, args.store).add(inventors, assignees).groupBy(
        "cause"
    ).count().show()


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Start or resume a streaming job."""
    job = STREAMS[args.job](spark, args.store)
    job.start(
        *(stream_raw(spark, args.data, name) for name in job.inputs), every=args.every
    ).awaitTermination()
    _write_or_show(job.result(), None)


def _learn(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a model, and keep all its tables and its evaluation."""
    MODEL_JOBS[args.model](ExtractModel.from_parquet(spark, args.data), args)


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write a derived table in its own layout and format."""
    PUBLISH_JOBS[args.table](ExtractModel.from_parquet(spark, args.data), args.output)


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made query over raw Parquet tables. Only its rows are kept; see learn and publish for more."""
    _write_or_show(available_queries()[args.name](spark, args.data), args.output)


def build_parser() -> argparse.ArgumentParser:
    """Build the CLI parser. Each subcommand stores its handler in ``args.run``."""
    parser = argparse.ArgumentParser(prog="patloom", description=__doc__)
    parser.add_argument("--master", help="Spark master; leave out under spark-submit")
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *path_args: str
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(run=handler)
        for path_arg in path_args:
            command.add_argument(
                f"--{path_arg}", required=True, help=_PATH_ARG_HELP[path_arg]
            )
        if "reports" in path_args:
            command.add_argument(
                "--top-n", type=int, default=TOP_N, help="rows in each ranking"
            )
        return command

    command = add_command("refresh", _refresh, "raw", "clean", "warehouse", "reports")
    command.add_argument(
        "--name-individuals",
        action="store_true",
        help="let owners who are people keep their names",
    )
    command.add_argument(
        "--keep-inline-abstracts",
        action="store_true",
        help="fall back on the patents file's text",
    )
    add_command("rebuild-relationships", _rebuild_relationships, "clean")
    command = add_command("load", _load, "clean", "warehouse", "reports")
    command.add_argument(
        "--deduplicate", action="store_true", help="keep only the first row of each key"
    )
    add_command("analyze", _analyze, "warehouse", "reports")
    command = add_command("trial", _trial, "raw", "warehouse")
    command.add_argument(
        "--cap",
        type=int,
        default=trial.DEFAULT_ROW_LIMIT,
        help="rows to load of each table",
    )
    add_command("dashboard", _dashboard, "clean", "output")
    add_command("audit", _audit, "warehouse")
    command = add_command("sql", _sql, "warehouse")
    command.add_argument(
        "query", help=f"SQL text, or one of: {', '.join(analyses.STORED_ANALYSES)}"
    )
    command.add_argument(
        "--param", action="append", default=[], type=_parameter, metavar="NAME=VALUE"
    )
    command.add_argument(
        "--output",
        help="a new folder for the result as Parquet; else its first rows are shown",
    )
    add_command("ingest", _ingest, "data", "output")
    command = add_command("apply-changes", _apply_changes, "data", "store")
    command.add_argument(
        "--start-over",
        action="store_true",
        help="first fill the store from the patent extract",
    )
    add_command("extend-bridge", _extend_bridge, "data", "store")
    command = add_command("stream", _stream, "data", "store")
    command.add_argument("job", choices=STREAMS)
    command.add_argument(
        "--every", help='keep running at an interval such as "5 minutes"'
    )
    command = add_command("learn", _learn, "data", "output")
    command.add_argument("model", choices=MODEL_JOBS)
    command.add_argument(
        "--topics", type=int, default=20, help="how many topics to find"
    )
    command.add_argument(
        "--test-from-year",
        type=int,
        default=2023,
        help="owners are held out from this year on",
    )
    add_command("publish", _publish, "data", "output").add_argument(
        "table", choices=PUBLISH_JOBS
    )
    command = add_command("query", _query, "data")
    command.add_argument(
        "name",
        choices=sorted(available_queries()),
        metavar="NAME",
        help="one of: %(choices)s",
    )
    command.add_argument(
        "--output",
        help="a new folder for the result as Parquet; else its first rows are shown",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("patloom").setLevel(logging.INFO)
    args.run(
        build_session(
            args.master, dict(setting.split("=", 1) for setting in args.conf)
        ),
        args,
    )
