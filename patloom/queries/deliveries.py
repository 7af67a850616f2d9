"""Queries that resolve, parse, validate and ingest files delivered to the landing zone."""

from pyspark.sql import DataFrame, SparkSession

from patloom.jobs import ingest
from patloom.operators.conform import union_with_label
from patloom.sources import landing
from patloom.sources.tables import read_raw
from patloom.storage.scratch import new_folder


def _read_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(spark, data_dir, "landing_files")


def resolve_source_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the input file for each source in each drop, flagging drops that have no patents file."""
    return ingest.write_source_manifest(
        _read_landing_files(spark, data_dir), new_folder(spark, "ingest")
    ).drop("tried")


def detect_delimiters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect whether each landing file is tab- or comma-separated."""
    return landing.detect_delimiters(_read_landing_files(spark, data_dir))


def scan_delimited_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all landing files, flagging records whose field count does not match the header."""
    return landing.scan_records(_read_landing_files(spark, data_dir))


def resolve_header_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each canonical column to its source header in each selected file."""
    return landing.resolve_headers(_read_landing_files(spark, data_dir))


def delivery_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report malformed records and missing columns per selected file, to raise with the supplier before ingestion."""
    return landing.delivery_health(_read_landing_files(spark, data_dir))


def ingest_patent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest patents from all drops into one typed table."""
    return ingest.ingest_patents(
        _read_landing_files(spark, data_dir), new_folder(spark, "ingest")
    )


def ingest_inventor_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest inventors from all drops, deriving names and countries from the columns available in each drop."""
    return ingest.ingest_inventors(
        _read_landing_files(spark, data_dir), new_folder(spark, "ingest")
    )


def ingest_pair_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest patent-inventor and patent-company pairs from all drops."""
    inventor_pairs_df, company_pairs_df = ingest.ingest_pairs(
        _read_landing_files(spark, data_dir), new_folder(spark, "ingest")
    )
    columns = ("drop_id", "patent_id", "entity_id")
    pairs_df = union_with_label(
        "source",
        {
            "inventors": inventor_pairs_df.toDF(*columns),
            "companies": company_pairs_df.toDF(*columns),
        },
    )
    return pairs_df.select("drop_id", "source", "patent_id", "entity_id")
