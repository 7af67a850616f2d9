"""Machine learning queries. Those with ground truth available log evaluation metrics on held-out data."""

from pyspark.sql import DataFrame, SparkSession

from patloom.jobs import models
from patloom.learning.disambiguation import resolve_people
from patloom.plans.model import ExtractModel
from patloom.storage.scratch import new_folder


def impute_inventor_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each inventor's country, imputing missing values so that country rankings cover more patents."""
    return models.impute_countries(
        ExtractModel.from_parquet(spark, data_dir), new_folder(spark, "countries")
    )


def impute_patent_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patent's year, imputing missing values so that the yearly trend can include undated patents."""
    return models.impute_years(
        ExtractModel.from_parquet(spark, data_dir), new_folder(spark, "years")
    )


def suggest_assignees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest three assignees per unassigned patent, training on pre-2023 patents and testing on 2023 onward."""
    model = ExtractModel.from_parquet(spark, data_dir)
    return models.suggest_owners(
        model, new_folder(spark, "owners"), test_from_year=2023
    )


def abstract_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign one of twenty topics to each patent that has an abstract."""
    return models.assign_topics(
        ExtractModel.from_parquet(spark, data_dir).patents, new_folder(spark, "topics")
    )


def disambiguate_inventors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run entity resolution on inventor mentions, merging IDs of the same person and splitting over-merged IDs."""
    return resolve_people(ExtractModel.from_parquet(spark, data_dir))
