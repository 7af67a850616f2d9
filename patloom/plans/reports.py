"""Build the content of the published reports.

``build_report_entries`` runs all the expensive queries. The JSON and text formats are derived from its small result.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patloom.functions.formatting import (
    format_count,
    collect_ordered_records,
    rounded_ratio,
)
from patloom.operators.conform import union_with_label
from patloom.operators.ranking import held_locally, with_position
from patloom.plans import rankings
from patloom.plans.model import PatentModel
from patloom.session import run_concurrently

TOTAL = "total"

# CSV report headers, keyed by file stem.
CSV_REPORTS = {
    "top_inventors": ("inventor_name", "patent_count"),
    "top_companies": ("company_name", "patent_count"),
    "country_trends": ("country", "patent_count"),
    "trends_over_time": ("year", "patent_count"),
}

# Static text and line templates for the text report.
BANNER = "================== PATENT REPORT =================="
TOTAL_LINE = "Total Patents: %s"
HEADINGS = {
    "top_inventors": "Top Inventors:",
    "top_companies": "Top Companies:",
    "country_trends": "Top Countries:",
}
ENTRY_LINE = "  %d. %s - %s"


def to_report_entries(
    ranking: DataFrame, label: str, count_col: str = "patent_count"
) -> DataFrame:
    """Convert a ranking to the common ``position, label, n`` schema."""
    return ranking.select(
        "position",
        F.col(label).cast("string").alias("label"),
        F.col(count_col).cast("long").alias("n"),
    )


def build_report_entries(
    model: PatentModel, top_n: int = rankings.TOP_N, trend: bool = True
) -> DataFrame:
    """Return the patent total and the CSV report rows as ``section, position, label, n``.

    ``trend`` includes the yearly trend, which the JSON and text formats do not use.
    """
    shared_model = model.shared()
    total = rankings.total_patents(model).selectExpr(
        "1 AS position", "'patents' AS label", "total_patents AS n"
    )
    builders = {
        TOTAL: lambda: total,
        "top_inventors": lambda: to_report_entries(
            rankings.top_inventors(shared_model, top_n), "inventor_name"
        ),
        "top_companies": lambda: to_report_entries(
            rankings.top_companies(shared_model, top_n), "company_name"
        ),
        "country_trends": lambda: to_report_entries(
            rankings.patents_by_country(shared_model), "country"
        ),
    }
    if trend:
        builders["trends_over_time"] = lambda: to_report_entries(
            rankings.patents_by_year(model), "year"
        )

    def compute(section: str) -> DataFrame:
        return held_locally(builders[section]())

    results = run_concurrently(
        total.sparkSession, {section: partial(compute, section) for section in builders}
    )
    return union_with_label("section", results).coalesce(1)


def build_report_document(entries: DataFrame, top_n: int = rankings.TOP_N) -> DataFrame:
    """Build one nested row with the patent total, top inventors and companies, and top countries' shares."""
    section = F.col("section")
    label = F.col("label")
    n = F.col("n")

    def collect_top_n(name: str) -> Column:
        in_top_n = (section == name) & (F.col("position") <= top_n)
        return collect_ordered_records(
            "position", label.alias("name"), n.alias("patents"), where=in_top_n
        ).alias(name)

    def to_country_share(country: Column) -> Column:
        share = rounded_ratio(country["patents"], "total_patents")
        return F.struct(country["name"].alias("country"), share.alias("share"))

    document = entries.agg(
        F.max(F.when(section == TOTAL, n)).alias("total_patents"),
        *map(collect_top_n, HEADINGS),
    )
    return document.withColumn(
        "top_countries", F.transform("country_trends", to_country_share)
    ).drop("country_trends")


def build_report_lines(entries: DataFrame, top_n: int = rankings.TOP_N) -> DataFrame:
    """Render the banner, total and three rankings as ``line_no, line``. Empty rankings still get a heading."""
    section = F.col("section")
    position = F.col("position")

    def build_line(
        part: Column | int, index: Column | int, text: Column | str
    ) -> Column:
        return F.struct(
            F.lit(part).cast("int").alias("part"),
            F.lit(index).alias("place"),
            F.lit(text).alias("line"),
        )

    # Emit the banner and headings from the total row, which is always present.
    header_lines = F.array(
        build_line(0, 0, BANNER),
        build_line(0, 1, F.format_string(TOTAL_LINE, format_count("n"))),
        *(
            build_line(part, 0, heading)
            for part, heading in enumerate(HEADINGS.values(), start=1)
        ),
    )
    entry_text = F.format_string(
        ENTRY_LINE, position, F.coalesce("label", F.lit("")), format_count("n")
    )
    entry_line = F.array(
        build_line(
            F.array_position(F.lit(list(HEADINGS)), section), position, entry_text
        )
    )
    in_top_n = section.isin(*HEADINGS) & (position <= top_n)
    lines = entries.select(
        F.inline(F.when(section == TOTAL, header_lines).when(in_top_n, entry_line))
    )
    return with_position(lines, ["part", "place"]).select(
        F.col("position").alias("line_no"), "line"
    )
