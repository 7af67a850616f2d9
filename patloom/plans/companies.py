"""Analyses of patent owners."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patloom.operators.cooccurrence import count_cooccurrences
from patloom.operators.ranking import top_k_per_group
from patloom.operators.skew import HotKeys
from patloom.plans.model import ExtractModel, PatentModel
from patloom.plans.rankings import TOP_N, count_patents
from patloom.storage.scratch import materialize


def yearly_company_patent_counts(model: PatentModel) -> DataFrame:
    """Return ``company_id, year, patent_count`` for each year in which a company has a patent in the bridge table."""
    return count_patents(model.dated_company_links, "company_id", "year")


def top_companies_per_year(model: PatentModel, top_n: int = TOP_N) -> DataFrame:
    """Return each year's top companies with their previous-year position, even if it was outside the top ``top_n``.

    To avoid sorting a full year, the previous position is computed as the number of companies ranked at or above the
    company that year, using a broadcast join with at most ``top_n`` rows per year.
    """
    sort_key = F.struct((-F.col("patent_count")).alias("fewer"), "name", "company_id")
    counts = materialize(
        yearly_company_patent_counts(model).join(model.companies, "company_id"),
        "holdings",
    )
    top_companies = top_k_per_group(
        counts, ["year"], [F.desc("patent_count"), "name", "company_id"], top_n
    )
    prev_year_keys = top_companies.select(
        "company_id", (F.col("year") - 1).alias("year")
    )
    thresholds = counts.join(
        F.broadcast(prev_year_keys), ["company_id", "year"]
    ).select("year", sort_key.alias("mark"))
    prev_positions = (
        counts.join(F.broadcast(thresholds), "year")
        .filter(sort_key <= F.col("mark"))
        .groupBy(
            (F.col("year") + 1).alias("year"),
            F.col("mark.company_id").alias("company_id"),
        )
        .agg(F.count("*").cast("int").alias("previous_position"))
    )
    return top_companies.join(prev_positions, ["year", "company_id"], "left").select(
        "year",
        "position",
        "company_id",
        F.col("name").alias("company_name"),
        "patent_count",
        "previous_position",
    )


def company_portfolios(model: PatentModel) -> DataFrame:
    """Summarize each company's patents, inventors, countries, co-owned patents, active years and top inventor."""
    owner_counts = (
        model.company_links.groupBy("patent_id")
        .agg(F.count("*").alias("owners"))
        .join(model.patent_years, "patent_id", "left")
    )
    patent_stats = (
        model.large_consortia.lookup(model.company_links, owner_counts)
        .groupBy("company_id")
        .agg(
            F.count("*").alias("patent_count"),
            F.count_if(F.col("owners") > 1).alias("co_owned_count"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
        )
    )
    inventor_sort_key = F.struct((-F.col("patent_count")).alias("fewer"), "inventor_id")
    inventor_stats = (
        model.with_country(
            count_patents(model.relationships, "company_id", "inventor_id"), "left"
        )
        .groupBy("company_id", "country")
        .agg(F.count("*").alias("inventors"), F.min(inventor_sort_key).alias("leader"))
        .groupBy("company_id")
        .agg(
            F.sum("inventors").alias("inventor_count"),
            F.count("country").alias("country_count"),
            F.min("leader")["inventor_id"].alias("top_inventor_id"),
        )
    )
    return (
        patent_stats.join(inventor_stats, "company_id")
        .join(model.companies, "company_id", "left")
        .select(
            "company_id",
            "name",
            "patent_count",
            "inventor_count",
            "country_count",
            "co_owned_count",
            "first_year",
            "last_year",
            "top_inventor_id",
        )
    )


def company_growth(model: PatentModel) -> DataFrame:
    """Count each company's patents for every year from first to last, with five-year rolling and cumulative totals."""
    year = F.col("year")
    window = Window.partitionBy("company_id").orderBy("year")
    # Fill gaps in the series by expanding each active year up to the next active year.
    spans = yearly_company_patent_counts(model).withColumn(
        "until", F.coalesce(F.lead(year).over(window) - 1, year)
    )
    series = spans.select(
        "company_id",
        "patent_count",
        F.posexplode(F.sequence(year, "until")).alias("idle", "year"),
    )
    patent_count = F.when(F.col("idle") == 0, F.col("patent_count")).otherwise(0)
    return series.select(
        "company_id",
        "year",
        patent_count.alias("patent_count"),
        F.sum(patent_count).over(window.rowsBetween(-4, 0)).alias("five_year_count"),
        F.sum(patent_count)
        .over(window.rowsBetween(Window.unboundedPreceding, 0))
        .alias("cumulative_count"),
    )


def ownership_concentration(model: PatentModel) -> DataFrame:
    """Compute the yearly Herfindahl-Hirschman index of company patent shares and the share of the top ten companies.

    Companies are first grouped by portfolio size, so the window sorts distinct sizes rather than companies.
    """
    portfolio_size = F.col("patent_count")
    num_companies = F.col("companies")
    histogram = (
        yearly_company_patent_counts(model)
        .groupBy("year", portfolio_size)
        .agg(F.count("*").alias("companies"))
    )
    num_larger = (
        F.sum(num_companies).over(
            Window.partitionBy("year").orderBy(portfolio_size.desc())
        )
        - num_companies
    )
    total_holdings = F.sum(portfolio_size * num_companies)
    return (
        histogram.withColumn(
            "in_top_ten", F.greatest(F.least(num_companies, 10 - num_larger), F.lit(0))
        )
        .groupBy("year")
        .agg(
            F.sum(num_companies).alias("company_count"),
            total_holdings.alias("holding_count"),
            (
                F.sum(F.pow(portfolio_size, 2) * num_companies)
                / F.pow(total_holdings, 2)
            ).alias("hhi"),
            (F.sum(portfolio_size * F.col("in_top_ten")) / total_holdings).alias(
                "top_ten_share"
            ),
        )
    )


def company_co_ownership(model: ExtractModel) -> DataFrame:
    """Return the number of patents co-owned by each pair of companies, and their share of each portfolio."""
    columns = ("company_a", "company_b", "shared_patents")
    pair_counts = materialize(
        count_cooccurrences(
            model.company_pairs, model.large_consortia, "company_id", columns
        ),
        "co-owners",
    )
    portfolio_sizes = count_patents(model.company_pairs, "company_id")
    shares = pair_counts
    for side in "ab":
        company_col = f"company_{side}"
        share_col = f"share_of_{side}"
        shares = HotKeys(pair_counts, company_col).lookup(
            shares, portfolio_sizes.toDF(company_col, share_col)
        )
        shares = shares.withColumn(
            share_col, F.col("shared_patents") / F.col(share_col)
        )
    return shares.select(*columns, "share_of_a", "share_of_b")
