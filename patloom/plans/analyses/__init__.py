"""Query the four tables with ad hoc SQL or one of the seven analyses stored in this package."""

from collections.abc import Mapping, Sequence
from importlib import resources
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from patloom.plans.rankings import TOP_N

STORED_ANALYSES = (
    "top_inventors",
    "top_companies",
    "patents_by_country",
    "patents_by_year",
    "patent_details",
    "repeat_inventors",
    "inventor_ranking",
)


def register_temp_views(tables: Mapping[str, DataFrame]) -> None:
    """Register each table as a temporary view under its name."""
    for name, table in tables.items():
        table.createOrReplaceTempView(name)


def run_sql(
    spark: SparkSession,
    query: str,
    parameters: Mapping[str, Any] | Sequence[Any] | None = None,
) -> DataFrame:
    """Run a stored analysis by name, or ad hoc SQL, against the registered views.

    A mapping binds ``:name`` markers, where ``top_n`` defaults to 10, and a sequence binds ``?`` markers. Spark binds
    parameters as values, which prevents SQL injection through them.
    """
    sql = (
        resources.files(__name__).joinpath(f"{query}.sql").read_text("utf-8")
        if query in STORED_ANALYSES
        else query
    )
    if isinstance(parameters, Sequence):
        return spark.sql(sql, args=list(parameters))
    return spark.sql(sql, args={"top_n": TOP_N, **(parameters or {})})
