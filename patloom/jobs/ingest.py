"""Ingest landing-zone drops into conformed tables under an output directory.

A malformed record or an incomplete drop never fails the job. Records with too many fields go to ``quarantine/<job>``,
and drops without a patents file are flagged in ``source_files``.
"""

import logging
from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patloom.plans import deliveries
from patloom.session import run_concurrently
from patloom.sources import landing
from patloom.sources.naming import HEADER_ALIASES, REQUIRED_SOURCE, candidate_names
from patloom.storage import files
from patloom.storage.parquet import write_table
from patloom.storage.scratch import materialize

log = logging.getLogger(__name__)


def write_source_manifest(landing_df: DataFrame, output_dir: str) -> DataFrame:
    """Write and return ``source_files``, the resolved file per drop and source. Warn if a required file is missing."""
    path = files.join(output_dir, "source_files")
    manifest = write_table(landing.resolve_sources(landing_df), path)
    if not manifest.filter(F.col("status") == "missing_required").isEmpty():
        candidates = ", ".join(candidate_names(REQUIRED_SOURCE))
        log.warning(
            "Some drops have no %s file; tried %s. They are listed in %s",
            REQUIRED_SOURCE,
            candidates,
            path,
        )
    return manifest


def _ingest(
    job_name: str,
    records: DataFrame,
    cleaners: Mapping[str, Callable[[DataFrame], DataFrame]],
    output_dir: str,
) -> dict[str, DataFrame]:
    """Parse the records once, quarantine the rejected ones and write one table per cleaner from the rest."""
    parsed = materialize(records, "records")
    rejected = F.col("rejected")
    tables = {
        name: clean(parsed.filter(rejected.isNull()))
        for name, clean in cleaners.items()
    }
    tables[f"quarantine/{job_name}"] = parsed.filter(rejected.isNotNull()).select(
        "drop_id", "source", "file_id", "record_no", rejected.alias("record")
    )
    writes = {
        name: partial(write_table, table, files.join(output_dir, name))
        for name, table in tables.items()
    }
    return run_concurrently(records.sparkSession, writes)


def _read_conformed_records(landing_df: DataFrame, sources: Sequence[str]) -> DataFrame:
    target_columns = dict.fromkeys(
        column for source in sources for column in HEADER_ALIASES[source]
    )
    return landing.conformed_records(landing_df, sources, list(target_columns))


def ingest_patents(landing_df: DataFrame, output_dir: str) -> DataFrame:
    """Write and return ``patents``: one typed row per drop and patent."""
    cleaners = {"patents": deliveries.patents_per_drop}
    steps = {
        "inventory": lambda: write_source_manifest(landing_df, output_dir),
        "tables": lambda: _ingest(
            "patents",
            _read_conformed_records(landing_df, ["patents"]),
            cleaners,
            output_dir,
        ),
    }
    return run_concurrently(landing_df.sparkSession, steps)["tables"]["patents"]


def ingest_inventors(landing_df: DataFrame, output_dir: str) -> DataFrame:
    """Write and return ``inventors``: one name and country per drop and inventor."""
    records = _read_conformed_records(landing_df, ["inventors", "locations"])
    return _ingest(
        "inventors", records, {"inventors": deliveries.inventors_per_drop}, output_dir
    )["inventors"]


def ingest_pairs(landing_df: DataFrame, output_dir: str) -> tuple[DataFrame, DataFrame]:
    """Write and return ``inventor_pairs`` and ``company_pairs``, with the source drop of each pair."""
    records = landing.conformed_records(
        landing_df,
        ["inventors", "companies"],
        ["patent_id", "inventor_id", "company_id"],
    )
    cleaners = {
        "inventor_pairs": partial(deliveries.pairs_per_drop, entity="inventor_id"),
        "company_pairs": partial(deliveries.pairs_per_drop, entity="company_id"),
    }
    tables = _ingest("pairs", records, cleaners, output_dir)
    return tables["inventor_pairs"], tables["company_pairs"]
