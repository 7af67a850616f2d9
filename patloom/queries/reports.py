"""Core ranking queries and the reports built from them."""

from pyspark.sql import DataFrame, SparkSession

from patloom.jobs import publish, reporting
from patloom.operators.conform import union_with_label
from patloom.plans import analyses, rankings, reports
from patloom.plans.model import ExtractModel
from patloom.storage.scratch import materialize_all, new_folder

# Maps each stored analysis to its (label column, metric column).
_ANALYSIS_COLUMNS = {
    "top_inventors": ("inventor_name", "patent_count"),
    "top_companies": ("company_name", "patent_count"),
    "patents_by_country": ("country", "patent_count"),
    "patents_by_year": ("year", "patent_count"),
    "patent_details": ("patent_id", "year"),
    "repeat_inventors": ("inventor_name", "patents"),
    "inventor_ranking": ("inventor_name", "patent_rank"),
}


def total_patents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all patents, including undated and unlinked ones."""
    return rankings.total_patents(ExtractModel.from_parquet(spark, data_dir))


def top_inventors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten inventors by patent count."""
    return rankings.top_inventors(ExtractModel.from_parquet(spark, data_dir))


def top_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten companies by patent count."""
    return rankings.top_companies(ExtractModel.from_parquet(spark, data_dir))


def patents_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count patents per inventor country."""
    return rankings.patents_by_country(ExtractModel.from_parquet(spark, data_dir))


def patents_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count patents per year, sorted by year ascending."""
    return rankings.patents_by_year(ExtractModel.from_parquet(spark, data_dir)).drop(
        "position"
    )


def patent_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most recent patent-inventor-company relationships with titles and names."""
    return rankings.patent_details(ExtractModel.from_parquet(spark, data_dir))


def repeat_inventors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten inventors with two or more patents, and the total number of such inventors."""
    return rankings.repeat_inventors(ExtractModel.from_parquet(spark, data_dir))


def inventor_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten inventors ranked by patent count; ties share a rank."""
    return rankings.inventor_ranking(ExtractModel.from_parquet(spark, data_dir))


def country_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten countries with each one's share of all patents."""
    return rankings.country_share(ExtractModel.from_parquet(spark, data_dir))


def star_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the bridge table to patents, inventors and companies as a denormalized view for further filtering."""
    return rankings.build_denormalized_table(ExtractModel.from_parquet(spark, data_dir))


def patent_star_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the denormalized view as a table partitioned by year."""
    return publish.publish_star_table(
        ExtractModel.from_parquet(spark, data_dir), new_folder(spark, "star")
    )


def stored_analyses(spark: SparkSession, data_dir: str, top_n: int = 25) -> DataFrame:
    """Run the seven stored SQL analyses with ``top_n`` bound and return ``query_name, position, label, n`` rows."""
    analyses.register_temp_views(
        materialize_all(
            ExtractModel.from_parquet(spark, data_dir).warehouse_tables(abstracts=False)
        )
    )
    results = {
        name: reports.to_report_entries(
            analyses.run_sql(spark, name, {"top_n": top_n}), *columns
        )
        for name, columns in _ANALYSIS_COLUMNS.items()
    }
    return union_with_label("query_name", results)


def report_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the four CSV reports and read their lines back."""
    output_dir = new_folder(spark, "reports")
    reporting.write_csv_reports(
        reports.build_report_entries(ExtractModel.from_parquet(spark, data_dir)),
        output_dir,
    )
    return reporting.read_csv_reports(spark, output_dir)


def report_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the nested JSON report and read it back."""
    output_dir = new_folder(spark, "reports")
    entries = reports.build_report_entries(
        ExtractModel.from_parquet(spark, data_dir), trend=False
    )
    reporting.write_json_report(entries, output_dir)
    return reporting.read_json_report(spark, output_dir)


def report_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the text report and return its lines."""
    entries = reports.build_report_entries(
        ExtractModel.from_parquet(spark, data_dir), trend=False
    )
    reporting.write_text_report(entries, new_folder(spark, "reports"))
    return reports.build_report_lines(entries)
