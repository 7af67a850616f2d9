"""Patent output by inventor country: trends, forecasts, collaboration and the count cube for dashboard filters."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patloom.functions.text import is_known_country
from patloom.operators.cooccurrence import count_cooccurrences
from patloom.operators.skew import LargeGroups
from patloom.plans.model import ExtractModel, PatentModel
from patloom.plans.rankings import count_patents, year_counts
from patloom.storage.scratch import materialize


def country_year_trends(model: PatentModel) -> DataFrame:
    """Return patent counts per country and year, with the share of the yearly total and year-over-year growth.

    ``patent_count`` counts a patent once for each of its countries; ``fractional_count`` splits it among them in
    proportion to their number of inventors.
    """
    inventor_counts = (
        model.with_country(model.dated_inventor_links)
        .groupBy("patent_id", "year", "country")
        .count()
    )
    fraction = F.col("count") / F.sum("count").over(Window.partitionBy("patent_id"))
    yearly = (
        inventor_counts.withColumn("fraction", fraction)
        .groupBy("country", "year")
        .agg(
            F.count("*").alias("patent_count"),
            F.sum("fraction").alias("fractional_count"),
        )
    )
    count = F.col("patent_count")
    previous_count = F.max(count).over(
        Window.partitionBy("country").orderBy("year").rangeBetween(-1, -1)
    )
    return yearly.join(
        year_counts(model).withColumnRenamed("patent_count", "year_total"), "year"
    ).select(
        "country",
        "year",
        count,
        "fractional_count",
        (count / F.col("year_total")).alias("share"),
        ((count - previous_count) / previous_count).alias("growth"),
    )


def forecast_patents(
    model: PatentModel, first_year: int, last_year: int, years_ahead: int = 3
) -> DataFrame:
    """Forecast each country's patent counts from a least-squares linear fit over a year range, clamped at 0.

    A year without patents counts as 0 and contributes to neither sum, so missing years need not be filled in.
    """
    if last_year <= first_year:
        raise ValueError("A trend needs at least two years")
    years = range(first_year, last_year + 1)
    mean_year = (first_year + last_year) / 2
    centered_year = F.col("year") - mean_year
    patents_in_range = model.patent_years.filter(
        F.col("year").between(first_year, last_year)
    )
    trends = (
        model.large_teams.lookup(model.country_links, patents_in_range)
        .groupBy("country")
        .agg(
            (
                F.sum(centered_year) / sum((year - mean_year) ** 2 for year in years)
            ).alias("slope"),
            (F.count("*") / len(years)).alias("mean"),
        )
    )
    future = trends.withColumn(
        "year",
        F.explode(F.sequence(F.lit(last_year + 1), F.lit(last_year + years_ahead))),
    )
    forecast = F.greatest(F.col("mean") + F.col("slope") * centered_year, F.lit(0.0))
    return future.select(
        "country",
        "year",
        F.round("slope", 4).alias("slope"),
        F.round(forecast, 4).alias("forecast"),
    )


def country_collaboration(model: ExtractModel) -> DataFrame:
    """Return the number of co-invented patents and the Jaccard index for each pair of known countries."""
    patent_countries = materialize(
        model.country_pairs.filter(is_known_country("country")), "countries"
    )
    columns = ("country_a", "country_b", "shared_patents")
    totals = count_patents(patent_countries, "country")
    shared_count = F.col("shared_patents")
    return (
        count_cooccurrences(
            patent_countries,
            LargeGroups(patent_countries, "patent_id"),
            "country",
            columns,
        )
        .join(totals.toDF("country_a", "total_a"), "country_a")
        .join(totals.toDF("country_b", "total_b"), "country_b")
        .select(
            *columns,
            (shared_count / (F.col("total_a") + F.col("total_b") - shared_count)).alias(
                "jaccard"
            )
        )
    )


def _explode_with_null(dimension: str) -> Column:
    return F.explode(F.array(dimension, F.lit(None)))


def _add_rollup_level(links: DataFrame, dimension: str) -> DataFrame:
    return links.withColumn(dimension, _explode_with_null(dimension)).distinct()


def patent_count_cube(model: PatentModel) -> DataFrame:
    """Return exact distinct patent counts for every grouping set of year, country and company; null means "all".

    Distinct counts are not additive across countries or companies, but are across years, as a patent has one year.
    Adding a null rollup row to each patent's countries and owners before joining them yields exactly one row per
    patent and cube cell. A plain count is then exact, and the all-years totals are sums of the yearly counts.
    """
    countries = _add_rollup_level(model.country_links, "country")
    cube_rows = model.large_consortia.lookup(
        _add_rollup_level(model.dated_company_links, "company_id"), countries
    )
    return (
        count_patents(cube_rows, "year", "country", "company_id")
        .withColumn("year", _explode_with_null("year"))
        .groupBy("year", "country", "company_id")
        .agg(F.sum("patent_count").alias("patent_count"))
    )
