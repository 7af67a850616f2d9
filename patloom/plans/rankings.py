"""Core analyses: patent counts and rankings by inventor, company, country and year.

Rankings count distinct patents in the bridge table, so they only include patents with both an inventor and an owner.
The total and the yearly trend count every patent. Every sort order ends with an id to break ties deterministically.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patloom.functions.formatting import rounded_ratio
from patloom.operators.ranking import held_locally, top_k, with_position
from patloom.plans.model import PatentModel
from patloom.schemas import PRIMARY_KEYS
from patloom.storage.scratch import materialize

TOP_N = 10
DETAIL_ROWS = 100


def count_patents(links: DataFrame, *keys: str) -> DataFrame:
    """Return ``patent_count`` per key. ``links`` must contain each patent at most once per key."""
    return links.groupBy(*keys).agg(F.count("*").alias("patent_count"))


def inventor_counts(model: PatentModel, how: str = "inner") -> DataFrame:
    """Return ``inventor_id, patent_count, name``. Aggregates first, so names are joined to one row per id."""
    return count_patents(model.inventor_links, "inventor_id").join(
        model.inventor_names, "inventor_id", how
    )


def company_counts(model: PatentModel, how: str = "inner") -> DataFrame:
    """Return ``company_id, patent_count, name``. A co-owned patent counts once for each owner."""
    return count_patents(model.company_links, "company_id").join(
        model.companies, "company_id", how
    )


def country_counts(model: PatentModel) -> DataFrame:
    """Return ``country, patent_count``. A patent counts once for each distinct inventor country."""
    return count_patents(model.country_links, "country")


def year_counts(model: PatentModel) -> DataFrame:
    """Return ``year, patent_count`` for years with at least one patent."""
    return count_patents(model.patent_years, "year")


def total_patents(model: PatentModel) -> DataFrame:
    """Return a single row with the total patent count, including undated and unlinked patents."""
    return model.bibliography.agg(F.count("*").alias("total_patents"))


def _select_top_n(counts: DataFrame, key: str, label: str, top_n: int) -> DataFrame:
    top_rows = top_k(counts, [F.desc("patent_count"), "name", key], top_n)
    return top_rows.select("position", F.col("name").alias(label), "patent_count")


def top_inventors(model: PatentModel, top_n: int = TOP_N) -> DataFrame:
    """Return the top inventors by patent count. Inventors with the same name are counted separately."""
    return _select_top_n(inventor_counts(model), "inventor_id", "inventor_name", top_n)


def top_companies(model: PatentModel, top_n: int = TOP_N) -> DataFrame:
    """Return the top companies by patent count."""
    return _select_top_n(company_counts(model), "company_id", "company_name", top_n)


def patents_by_country(model: PatentModel) -> DataFrame:
    """Rank all inventor countries by descending patent count."""
    ranked = with_position(country_counts(model), [F.desc("patent_count"), "country"])
    return ranked.select("country", "patent_count", "position")


def patents_by_year(model: PatentModel) -> DataFrame:
    """Return yearly patent counts, oldest year first, with each year's ``position``."""
    return with_position(year_counts(model), ["year"])


def repeat_inventors(
    model: PatentModel, top_n: int = TOP_N, min_patents: int = 2
) -> DataFrame:
    """Return the top inventors with at least ``min_patents`` patents, and the total number who qualify."""
    qualifying = materialize(
        inventor_counts(model).filter(F.col("patent_count") >= min_patents),
        "repeat-inventors",
    )
    return (
        _select_top_n(qualifying, "inventor_id", "inventor_name", top_n)
        .withColumnRenamed("patent_count", "patents")
        .withColumn("qualifying_inventors", qualifying.agg(F.count("*")).scalar())
    )


def inventor_ranking(model: PatentModel, top_n: int = TOP_N) -> DataFrame:
    """Return the top inventors with their rank. Ties share the same rank.

    Anyone who outranks a top-N inventor is also in the top N, so ranking only those rows gives the global ranks.
    """
    rank = F.rank().over(Window.orderBy(F.desc("patent_count"))).cast("long")
    return (
        top_inventors(model, top_n).withColumn("patent_rank", rank).orderBy("position")
    )


def country_share(model: PatentModel, top_n: int = TOP_N) -> DataFrame:
    """Return the top countries' shares of all patents. A patent may have several countries or none."""
    return (
        top_k(country_counts(model), [F.desc("patent_count"), "country"], top_n)
        .select(
            "country",
            "position",
            "patent_count",
            total_patents(model).scalar().alias("total_patents"),
        )
        .withColumn("share", rounded_ratio("patent_count", "total_patents"))
    )


def patent_details(model: PatentModel, limit: int = DETAIL_ROWS) -> DataFrame:
    """Return the most recent patent-inventor-company links with titles and names.

    Links are selected using only ids and years. Their ids, at most ``limit``, are then broadcast to filter the other
    tables with semi joins, so unrelated titles and names are never cleaned or shuffled.
    """
    years = model.bibliography.select("patent_id", "year")
    newest_first = [F.desc_nulls_last("year"), "patent_id"]
    details = top_links = held_locally(model.leading_links(years, newest_first, limit))
    lookup_tables = {
        "patent_id": model.bibliography.select("patent_id", "title"),
        "inventor_id": model.inventor_names.withColumnRenamed("name", "inventor_name"),
        "company_id": model.companies.withColumnRenamed("name", "company_name"),
    }
    for key, table in lookup_tables.items():
        details = details.join(
            F.broadcast(
                table.join(F.broadcast(top_links.select(key)), key, "left_semi")
            ),
            key,
        )
    columns = [
        "position",
        "patent_id",
        "title",
        "year",
        "inventor_name",
        "company_name",
    ]
    return details.select(*columns).orderBy("position").limit(limit)


def build_denormalized_table(model: PatentModel) -> DataFrame:
    """Join the full bridge table to patents, inventors and companies."""
    inventors = model.inventors.withColumnRenamed("name", "inventor_name")
    companies = model.companies.withColumnRenamed("name", "company_name")
    with_inventors = model.hot_inventors.lookup(
        model.bridge_with(model.bibliography), inventors
    )
    return model.hot_companies.lookup(with_inventors, companies).select(
        *PRIMARY_KEYS["relationships"],
        "title",
        "filing_date",
        "year",
        "inventor_name",
        "country",
        "company_name"
    )
