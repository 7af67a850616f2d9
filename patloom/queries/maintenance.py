"""Queries that load and update stored tables. Each result reflects the persisted data."""

from collections.abc import Sequence
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patloom.jobs import publish, trial
from patloom.jobs.incremental import PatentStore
from patloom.operators.conform import union_with_label
from patloom.plans import audits, changes, cleaning
from patloom.plans.model import ExtractModel
from patloom.session import run_concurrently
from patloom.sources.tables import read_raw
from patloom.storage.clean_csv import export_batches, read_clean, write_clean
from patloom.storage.scratch import new_folder
from patloom.storage.warehouse import Warehouse


def _loaded_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    warehouse = Warehouse(spark, new_folder(spark, "warehouse"))
    warehouse.load(ExtractModel.from_parquet(spark, data_dir).warehouse_tables())
    return warehouse.tables()


def load_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the warehouse and return row counts: patents by year, inventors by country and totals for other tables."""
    tables = _loaded_tables(spark, data_dir)
    row_count = F.count("*").alias("row_count")
    year = F.coalesce(F.col("year").cast("string"), F.lit("undated"))
    counts_by_table = {
        "patents": tables["patents"].groupBy(year.alias("slice")).agg(row_count),
        "inventors": tables["inventors"]
        .groupBy(F.col("country").alias("slice"))
        .agg(row_count),
        "companies": tables["companies"].agg(F.lit("all").alias("slice"), row_count),
        "relationships": tables["relationships"].agg(
            F.lit("all").alias("slice"), row_count
        ),
    }
    return union_with_label("table_name", counts_by_table)


def load_and_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the warehouse and check the keys and required names of each loaded table."""
    return audits.audit_clean_keys(_loaded_tables(spark, data_dir))


def load_and_size_patents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the warehouse and count relationships and companies per patent.

    The bridge table is bucketed, so the aggregation avoids a shuffle.
    """
    pair_counts = (
        _loaded_tables(spark, data_dir)["relationships"]
        .groupBy("patent_id", "company_id")
        .count()
    )
    return pair_counts.groupBy("patent_id").agg(
        F.sum("count").alias("link_count"), F.count("*").alias("company_count")
    )


def load_capped_tables(
    spark: SparkSession,
    data_dir: str,
    row_limits: Sequence[int] = (1000, trial.DEFAULT_ROW_LIMIT),
) -> DataFrame:
    """Load a trial warehouse for each row limit and report loaded and excluded row counts."""
    model = ExtractModel.from_parquet(spark, data_dir)
    ordered_tables = trial.get_tables_in_file_order(model)
    abstracts = model.abstracts

    def load_with_limit(limit: int) -> DataFrame:
        return trial.load_trial(
            ordered_tables,
            abstracts,
            Warehouse(spark, new_folder(spark, "trial")),
            limit,
        )

    return union_with_label(
        "cap",
        run_concurrently(
            spark, {limit: partial(load_with_limit, limit) for limit in row_limits}
        ),
    )


def load_trial_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the first 500,000 rows of each table in source file order and report loaded and excluded row counts."""
    return load_capped_tables(spark, data_dir, [trial.DEFAULT_ROW_LIMIT]).drop("cap")


def export_inventors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the cleaned inventors as CSV."""
    output_dir = new_folder(spark, "clean")
    write_clean(
        ExtractModel.from_parquet(spark, data_dir).inventors, output_dir, "inventors"
    )
    return read_clean(spark, output_dir, "inventors")


def export_all_patents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the main extract's patents as CSV, then append those found only in the alternate extract."""
    model = ExtractModel.from_parquet(spark, data_dir)
    output_dir = new_folder(spark, "clean")
    alt_df = cleaning.clean_patents(read_raw(spark, data_dir, "alt_patents"))
    export_batches(
        [model.patents, alt_df.join(model.bibliography, "patent_id", "left_anti")],
        output_dir,
        "patents",
    )
    return read_clean(spark, output_dir, "patents")


def union_patent_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge both patent extracts into one table; the main extract takes precedence for duplicate IDs."""
    main_df = ExtractModel.from_parquet(spark, data_dir).patents
    alt_df = cleaning.clean_patents(read_raw(spark, data_dir, "alt_patents"))
    return publish.publish_merged_patents(
        [main_df, alt_df], new_folder(spark, "merged")
    )


def upsert_patents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the cleaned patents and apply the updates, inserts and withdrawals from the change feed."""
    model = ExtractModel.from_parquet(spark, data_dir)
    store = PatentStore(spark, new_folder(spark, "patent-store"))
    store.load(model.patents)
    store.apply(read_raw(spark, data_dir, "patent_updates"), model.abstracts)
    return store.patents()


def patent_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return every version of each patent with its validity interval (SCD Type 2)."""
    patents = ExtractModel.from_parquet(spark, data_dir).bibliography
    return publish.publish_history(
        patents,
        read_raw(spark, data_dir, "patent_updates"),
        new_folder(spark, "history"),
    )


def patents_as_of(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = datetime(2025, 3, 10, tzinfo=UTC),
) -> DataFrame:
    """Return a point-in-time snapshot of the patents table, for reproducing an earlier report."""
    return changes.get_patents_as_of(patent_history(spark, data_dir), as_of)
