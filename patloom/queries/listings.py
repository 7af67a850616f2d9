"""Basic listings and counts over the cleaned data model, as starting points for ad hoc analysis."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patloom.functions.formatting import (
    format_count,
    collect_ordered_records,
    rounded_ratio,
    to_json_text,
)
from patloom.operators.ranking import sample_fixed_size, top_k, with_position, with_rank
from patloom.plans import rankings
from patloom.plans.model import ExtractModel
from patloom.queries.dashboard import SAMPLE_SIZE


def dated_patents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the patents with a non-null year."""
    return ExtractModel.from_parquet(spark, data_dir).patent_years


def patents_newest_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all patents sorted by year descending (nulls last), then by ID."""
    return ExtractModel.from_parquet(spark, data_dir).bibliography.orderBy(
        F.desc_nulls_last("year"), "patent_id"
    )


def largest_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten patents with the most inventors."""
    pairs = ExtractModel.from_parquet(spark, data_dir).inventor_pairs
    inventor_counts = pairs.groupBy("patent_id").agg(
        F.count("*").alias("inventor_count")
    )
    return top_k(
        inventor_counts, [F.desc("inventor_count"), "patent_id"], rankings.TOP_N
    )


def inventor_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return inventor names and IDs with the column names used in reports."""
    names = ExtractModel.from_parquet(spark, data_dir).inventor_names
    return names.select(F.col("name").alias("inventor_name"), "inventor_id")


def inventor_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of 5,000 inventors for manual review."""
    return sample_fixed_size(
        ExtractModel.from_parquet(spark, data_dir).inventors, "inventor_id", SAMPLE_SIZE
    )


def patents_per_inventor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct patents per inventor in the bridge table."""
    return rankings.count_patents(
        ExtractModel.from_parquet(spark, data_dir).inventor_links, "inventor_id"
    )


def returning_inventors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all inventors with two or more patents."""
    return rankings.inventor_counts(ExtractModel.from_parquet(spark, data_dir)).filter(
        F.col("patent_count") >= 2
    )


def inventors_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count inventors per country."""
    inventors = ExtractModel.from_parquet(spark, data_dir).inventors
    return inventors.groupBy("country").agg(F.count("*").alias("inventor_count"))


def countries_by_inventors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each country a unique position by descending inventor count, breaking ties by country."""
    return with_position(
        inventors_per_country(spark, data_dir), [F.desc("inventor_count"), "country"]
    )


def patents_per_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct patents per company ID in the bridge table, adding the company name where available."""
    return rankings.company_counts(ExtractModel.from_parquet(spark, data_dir), "left")


def company_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank companies by patent count; ties share a rank."""
    return with_rank(
        patents_per_company(spark, data_dir), "patent_count", "patent_rank"
    )


def company_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's share of all patents, rounded to four decimal places."""
    total = rankings.total_patents(ExtractModel.from_parquet(spark, data_dir)).scalar()
    counts = patents_per_company(spark, data_dir).withColumn("total_patents", total)
    return counts.withColumn("share", rounded_ratio("patent_count", "total_patents"))


def company_captions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's patent count formatted with comma thousands separators."""
    return patents_per_company(spark, data_dir).withColumn(
        "caption", format_count("patent_count")
    )


def company_leaders_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten companies as a single JSON array for a front end to embed."""
    top_companies = rankings.top_companies(ExtractModel.from_parquet(spark, data_dir))
    return top_companies.agg(
        to_json_text(
            collect_ordered_records("position", "company_name", "patent_count")
        ).alias("leaders")
    )


def bridge_with_inventor_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join inventor names onto the bridge table."""
    model = ExtractModel.from_parquet(spark, data_dir)
    joined_df = model.hot_inventors.lookup(model.relationships, model.inventor_names)
    return joined_df.select(*model.relationships.columns, "name")


def bridge_with_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join inventor countries onto the bridge table, keeping rows without a country."""
    model = ExtractModel.from_parquet(spark, data_dir)
    return model.with_country(model.relationships, "left").select(
        *model.relationships.columns, "country"
    )
