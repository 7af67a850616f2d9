"""Publish derived tables. Each job overwrites its own table in ``output_dir``, then reads it back and returns it."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from patloom.graph.network import coinventor_edges
from patloom.operators.dedupe import union_batches
from patloom.plans import changes, countries, rankings, sketches
from patloom.plans.documents import patent_documents
from patloom.plans.model import ExtractModel, PatentModel
from patloom.storage import files
from patloom.storage.parquet import write_table


def publish_star_table(model: PatentModel, output_dir: str) -> DataFrame:
    """Publish the denormalized table for analysts, partitioned by year."""
    return write_table(
        rankings.build_denormalized_table(model),
        files.join(output_dir, "patent_star"),
        partition_by="year",
    )


def publish_count_cube(model: PatentModel, output_dir: str) -> DataFrame:
    """Publish the cube of exact patent counts that backs the dashboard's filters."""
    return write_table(
        countries.patent_count_cube(model), files.join(output_dir, "patent_counts")
    )


def publish_distinct_summaries(model: PatentModel, output_dir: str) -> DataFrame:
    """Publish distinct-count sketches by year and country, from which ``sketches.roll_up_sketches`` estimates totals."""
    return write_table(
        sketches.distinct_summaries(model), files.join(output_dir, "distinct_summaries")
    )


def publish_merged_patents(batches: Sequence[DataFrame], output_dir: str) -> DataFrame:
    """Publish the deduplicated union of clean batches, taking each patent's whole row from its earliest batch."""
    return write_table(
        union_batches(batches, "patent_id"), files.join(output_dir, "merged_patents")
    )


def publish_history(patents: DataFrame, feed: DataFrame, output_dir: str) -> DataFrame:
    """Publish every version of each patent for as-of reporting."""
    return write_table(
        changes.patent_history(patents, feed), files.join(output_dir, "patent_history")
    )


def publish_coinventor_edges(model: ExtractModel, output_dir: str) -> DataFrame:
    """Publish the weighted edge list of the collaboration network."""
    return write_table(
        coinventor_edges(model), files.join(output_dir, "coinventor_edges")
    )


def export_documents(model: ExtractModel, output_dir: str) -> DataFrame:
    """Export one JSON Lines record per patent, with nested inventors and owners."""
    documents = patent_documents(model)
    path = files.join(output_dir, "patent_documents")
    documents.write.json(path, mode="overwrite", ignoreNullFields=False)
    return documents.sparkSession.read.json(path, documents.schema, mode="FAILFAST")
