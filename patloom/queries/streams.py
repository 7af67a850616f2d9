"""Queries that run each streaming job until all available raw data has been processed."""

from pyspark.sql import DataFrame, SparkSession

from patloom.sources.tables import stream_raw
from patloom.storage.scratch import new_folder
from patloom.streaming.base import StreamJob
from patloom.streaming.feed import DailyChanges
from patloom.streaming.ownership import CompanyTotals, Relationships
from patloom.streaming.patents import LatestAbstracts, UnassignedPatents, YearCounts


def _run_stream_job(
    job_class: type[StreamJob], spark: SparkSession, data_dir: str
) -> DataFrame:
    streams = (stream_raw(spark, data_dir, name) for name in job_class.inputs)
    return job_class(spark, new_folder(spark, "stream")).catch_up(*streams)


def stream_year_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count patents per year."""
    return _run_stream_job(YearCounts, spark, data_dir)


def stream_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the relationships bridge table, with the time at which both sides of each link had arrived."""
    return _run_stream_job(Relationships, spark, data_dir)


def stream_abstract_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest abstract for each patent, with its source row ID."""
    return _run_stream_job(LatestAbstracts, spark, data_dir)


def stream_company_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's distinct patent count and the first and last times it was assigned a new patent."""
    return _run_stream_job(CompanyTotals, spark, data_dir)


def stream_update_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the change feed's upserts, withdrawals and late arrivals per day."""
    return _run_stream_job(DailyChanges, spark, data_dir)


def stream_unassigned_patents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return patents that still had no assignee 30 days after they were first loaded."""
    return _run_stream_job(UnassignedPatents, spark, data_dir)
