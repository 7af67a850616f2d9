"""Analyses of inventors' careers and teams.

To avoid skew, rows are aggregated to one per inventor and year before any window or array is built. Even an inventor
on a third of all patents then contributes only one row per year to a task.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patloom.operators.dedupe import keep_first
from patloom.operators.ranking import with_rank
from patloom.plans.model import ExtractModel, PatentModel
from patloom.plans.rankings import count_patents
from patloom.storage.scratch import materialize


def inventor_careers(model: PatentModel) -> DataFrame:
    """Return each inventor's patent and company counts, overall rank, active year range and longest yearly streak."""
    links_with_year = model.large_teams.lookup(
        model.inventor_links, model.patent_years, "left"
    )
    # Gaps and islands: year minus row number is constant within a streak. Undated patents form a group with no length.
    streak_id = F.col("year") - F.row_number().over(
        Window.partitionBy("inventor_id").orderBy("year")
    )
    careers = (
        count_patents(links_with_year, "inventor_id", "year")
        .withColumn("run", streak_id)
        .groupBy("inventor_id", "run")
        .agg(
            F.sum("patent_count").alias("patents"),
            F.min("year").alias("start"),
            F.max("year").alias("end"),
        )
        .groupBy("inventor_id")
        .agg(
            F.sum("patents").alias("patent_count"),
            F.min("start").alias("first_year"),
            F.max("end").alias("last_year"),
            F.coalesce(F.max(F.col("end") - F.col("start") + 1), F.lit(0)).alias(
                "longest_streak"
            ),
        )
    )
    company_counts = model.relationships.groupBy("inventor_id").agg(
        F.count_distinct("company_id").alias("company_count")
    )
    ranked = with_rank(
        materialize(careers.join(company_counts, "inventor_id"), "careers"),
        "patent_count",
        "patent_rank",
    )
    return ranked.select(
        "inventor_id",
        "patent_count",
        "company_count",
        "patent_rank",
        "first_year",
        "last_year",
        "longest_streak",
    )


def inventor_moves(model: PatentModel) -> DataFrame:
    """Return the years in which an inventor's primary company changed from their previous active year."""
    company_counts = count_patents(
        model.bridge_with(model.patent_years), "inventor_id", "year", "company_id"
    )
    primary_companies = keep_first(
        company_counts,
        ["inventor_id", "year"],
        F.struct(-F.col("patent_count"), "company_id"),
    )
    inventor_window = Window.partitionBy("inventor_id").orderBy("year")
    return primary_companies.select(
        "inventor_id",
        "year",
        F.lag("year").over(inventor_window).alias("previous_year"),
        F.lag("company_id").over(inventor_window).alias("from_company_id"),
        F.col("company_id").alias("to_company_id"),
    ).filter(F.col("from_company_id") != F.col("to_company_id"))


def talent_flows(model: PatentModel) -> DataFrame:
    """Return inventor arrivals, departures and net flow per company and year, based on primary company changes."""
    stacked_flows = F.stack(
        F.lit(2), "to_company_id", F.lit(1), "from_company_id", F.lit(-1)
    ).alias("company_id", "flow")
    flow = F.col("flow")
    return (
        inventor_moves(model)
        .select("year", stacked_flows)
        .groupBy("company_id", "year")
        .agg(
            F.count_if(flow > 0).alias("arrivals"),
            F.count_if(flow < 0).alias("departures"),
            F.sum(flow).alias("net"),
        )
    )


def cohort_retention(model: ExtractModel) -> DataFrame:
    """Return inventor retention by cohort (year of first patent) and years elapsed."""
    activity = (
        model.large_teams.lookup(model.inventor_pairs, model.patent_years)
        .select("inventor_id", "year")
        .distinct()
    )
    # Every inventor is active in their first year, so a cohort's maximum active count is its size.
    cohort_size = F.max("active_inventors").over(Window.partitionBy("cohort_year"))
    return (
        activity.withColumn(
            "cohort_year", F.min("year").over(Window.partitionBy("inventor_id"))
        )
        .groupBy(
            "cohort_year", (F.col("year") - F.col("cohort_year")).alias("years_since")
        )
        .agg(F.count("*").alias("active_inventors"))
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention", F.col("active_inventors") / F.col("cohort_size"))
    )


def team_size_by_year(model: ExtractModel) -> DataFrame:
    """Return yearly statistics on inventors per patent. The exact median is computed from team size frequencies."""
    team_sizes = model.inventor_pairs.groupBy("patent_id").agg(
        F.count("*").alias("size")
    )
    size = F.col("size")
    patent_count = F.col("patent_count")
    return (
        count_patents(team_sizes.join(model.patent_years, "patent_id"), "year", "size")
        .groupBy("year")
        .agg(
            F.sum(patent_count).alias("patent_count"),
            F.sum(F.when(size == 1, patent_count).otherwise(0)).alias("solo_count"),
            (F.sum(size * patent_count) / F.sum(patent_count)).alias("mean_size"),
            F.percentile(size, 0.5, patent_count).alias("median_size"),
            F.max(size).alias("max_size"),
        )
    )
