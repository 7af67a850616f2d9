"""Queries for the individual dashboard datasets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patloom.functions.text import text_length
from patloom.operators.conform import union_with_label
from patloom.operators.distribution import Distribution
from patloom.operators.ranking import sample_fixed_size
from patloom.plans import dashboard, rankings
from patloom.plans.model import ExtractModel

SAMPLE_SIZE = 5000


def summary_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row counts of the patents, inventors, companies and relationships tables."""
    return dashboard.summary_stats(ExtractModel.from_parquet(spark, data_dir)).drop(
        "position"
    )


def year_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly patent counts for the trend line, in chronological order."""
    return rankings.patents_by_year(ExtractModel.from_parquet(spark, data_dir))


def recent_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return patent counts for the 15 most recent years, newest first."""
    return dashboard.recent_years(ExtractModel.from_parquet(spark, data_dir))


def company_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 company ids by patent count."""
    return dashboard.top_companies(ExtractModel.from_parquet(spark, data_dir))


def inventor_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 inventor ids by patent count."""
    return dashboard.top_inventors(ExtractModel.from_parquet(spark, data_dir))


def country_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 countries by patent count."""
    return dashboard.top_countries(ExtractModel.from_parquet(spark, data_dir))


def table_previews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five rows of each cleaned table, ordered by key, as JSON strings."""
    model = ExtractModel.from_parquet(spark, data_dir)
    return dashboard.previews(model.warehouse_tables() | {"locations": model.locations})


def abstract_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patent's abstract length in code points, or 0 if it has no abstract."""
    return dashboard.abstract_lengths(
        ExtractModel.from_parquet(spark, data_dir).patents
    ).drop("year")


def abstract_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 50-bin histogram of all abstract lengths."""
    return Distribution(
        abstract_lengths(spark, data_dir), "abstract_length"
    ).histogram()


def abstract_length_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a kernel density estimate of all abstract lengths, scaled to overlay the histogram."""
    return Distribution(abstract_lengths(spark, data_dir), "abstract_length").density()


def sample_abstract_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic uniform sample of 5,000 patents with their abstract lengths."""
    return sample_fixed_size(
        abstract_lengths(spark, data_dir), "patent_id", SAMPLE_SIZE
    )


def abstract_length_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``layer, x, y`` rows for the histogram (at bin midpoints) and density curve, computed in one pass."""
    distribution = Distribution(abstract_lengths(spark, data_dir), "abstract_length")
    histogram_df = distribution.histogram().select(
        (F.col("bin_start") + F.col("bin_end")) / 2, F.col("n").cast("double")
    )
    density_df = distribution.density().select("x", "scaled")
    return union_with_label(
        "layer",
        {"bars": histogram_df.toDF("x", "y"), "curve": density_df.toDF("x", "y")},
    )


def _title_length_distribution(spark: SparkSession, data_dir: str) -> Distribution:
    patents_df = ExtractModel.from_parquet(spark, data_dir).bibliography
    return Distribution(
        patents_df.select(text_length("title").alias("title_length")), "title_length"
    )


def title_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 50-bin histogram of all title lengths, to help detect titles that contain extraneous text."""
    return _title_length_distribution(spark, data_dir).histogram()


def title_length_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a kernel density estimate of all title lengths."""
    return _title_length_distribution(spark, data_dir).density()
