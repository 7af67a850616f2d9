"""Datasets for the dashboard's cards and charts.

Unlike the reports, the rankings here keep ids that have no clean record, with a null name, and break ties by id.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patloom.functions.formatting import to_json_text
from patloom.functions.text import text_length
from patloom.operators.conform import union_tables, union_with_label
from patloom.operators.ranking import top_k
from patloom.plans import rankings
from patloom.plans.model import PatentModel
from patloom.schemas import PRIMARY_KEYS

PANEL_ROWS = 15
PREVIEW_ROWS = 5


def summary_stats(model: PatentModel) -> DataFrame:
    """Return the row count of each of the four warehouse tables as ``position, metric, value``."""
    return union_tables(
        df.agg(F.lit(position), F.lit(f"Total {name.title()}"), F.count("*")).toDF(
            "position", "metric", "value"
        )
        for position, (name, df) in enumerate(
            model.warehouse_tables(abstracts=False).items(), start=1
        )
    )


def recent_years(model: PatentModel, limit: int = PANEL_ROWS) -> DataFrame:
    """Return patent counts for the most recent years with patents, newest first."""
    return top_k(rankings.year_counts(model), [F.desc("year")], limit)


def top_companies(model: PatentModel, limit: int = PANEL_ROWS) -> DataFrame:
    """Return the top company ids by patent count."""
    return top_k(
        rankings.company_counts(model, "left"),
        [F.desc("patent_count"), "company_id"],
        limit,
    )


def top_inventors(model: PatentModel, limit: int = PANEL_ROWS) -> DataFrame:
    """Return the top inventor ids by patent count."""
    return top_k(
        rankings.inventor_counts(model, "left"),
        [F.desc("patent_count"), "inventor_id"],
        limit,
    )


def top_countries(model: PatentModel, limit: int = PANEL_ROWS) -> DataFrame:
    """Return the top countries by patent count. Null countries cannot be charted and are excluded."""
    return top_k(
        rankings.country_counts(model).dropna(),
        [F.desc("patent_count"), "country"],
        limit,
    )


def abstract_lengths(patents: DataFrame) -> DataFrame:
    """``patent_id, year, abstract_length``; the length is 0 where there is no abstract."""
    return patents.select(
        "patent_id", "year", text_length("abstract").alias("abstract_length")
    )


def panels(model: PatentModel, limit: int = PANEL_ROWS) -> DataFrame:
    """Union the summary cards, two yearly charts and three rankings as ``panel, position, item, name, n``."""

    def to_panel(
        df: DataFrame, item_col: str, count_col: str = "patent_count"
    ) -> DataFrame:
        name: Column = (
            F.col("name") if "name" in df.columns else F.lit(None).cast("string")
        )
        return df.select(
            "position", F.col(item_col).cast("string"), name, count_col
        ).toDF("position", "item", "name", "n")

    return union_with_label(
        "panel",
        {
            "summary": to_panel(summary_stats(model), "metric", "value"),
            "year_trend": to_panel(rankings.patents_by_year(model), "year"),
            "recent_years": to_panel(recent_years(model, limit), "year"),
            "top_companies": to_panel(top_companies(model, limit), "company_id"),
            "top_inventors": to_panel(top_inventors(model, limit), "inventor_id"),
            "top_countries": to_panel(top_countries(model, limit), "country"),
        },
    )


def previews(tables: Mapping[str, DataFrame], limit: int = PREVIEW_ROWS) -> DataFrame:
    """Return ``table_name, position, record`` with each clean table's first rows by primary key, as JSON."""

    def build_preview(name: str, df: DataFrame) -> DataFrame:
        record = to_json_text(F.struct(*df.columns))
        return top_k(df, PRIMARY_KEYS[name], limit).select(
            "position", record.alias("record")
        )

    return union_with_label(
        "table_name", {name: build_preview(name, df) for name, df in tables.items()}
    )
