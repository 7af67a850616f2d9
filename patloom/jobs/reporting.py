"""Publish the reports: four CSV files, a JSON document and a text summary.

Each report is a single file with one row per top-N entry, country or year, so it stays small at any data volume.
"""

import csv
import io
import json
from collections.abc import Iterable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from patloom.operators.conform import union_with_label
from patloom.operators.ranking import check_limit, with_position
from patloom.plans import reports
from patloom.plans.model import PatentModel, StoredModel
from patloom.plans.rankings import TOP_N
from patloom.schemas import ROW_ID
from patloom.session import run_concurrently
from patloom.sources.delimited import CSV_DIALECT, file_order_key
from patloom.storage import files
from patloom.storage.warehouse import Warehouse

JSON_REPORT = "patent_report.json"
TEXT_REPORT = "patent_report.txt"

_DOCUMENT_SCHEMA = """
    total_patents BIGINT,
    top_inventors ARRAY<STRUCT<name: STRING, patents: BIGINT>>,
    top_companies ARRAY<STRUCT<name: STRING, patents: BIGINT>>,
    top_countries ARRAY<STRUCT<country: STRING, share: DOUBLE>>"""


def _format_csv(records: Iterable[Sequence]) -> str:
    """Format records as CSV with LF line endings. Writing CRLF first ensures values containing CR or LF are quoted."""
    lines = []
    for record in records:
        buffer = io.StringIO()
        csv.writer(buffer).writerow(record)
        lines.append(buffer.getvalue().removesuffix("\r\n") + "\n")
    return "".join(lines)


def write_csv_reports(entries: DataFrame, reports_dir: str) -> None:
    """Write each CSV report as a single file with a header, ordered by ``position``."""
    rows = sorted(entries.collect(), key=lambda row: row.position)
    for section, header in reports.CSV_REPORTS.items():
        records = [
            header,
            *((row.label, row.n) for row in rows if row.section == section),
        ]
        files.write_text(
            entries.sparkSession,
            files.join(reports_dir, f"{section}.csv"),
            _format_csv(records),
        )


def read_csv_reports(spark: SparkSession, reports_dir: str) -> DataFrame:
    """Read the data rows of the four published CSV reports as ``section, position, label, n``."""

    def read_report(section: str) -> DataFrame:
        path = files.join(reports_dir, f"{section}.csv")
        df = spark.read.options(**CSV_DIALECT).csv(
            path, "label STRING, n BIGINT", header=True, multiLine=True
        )
        return (
            with_position(df.withColumn(ROW_ID, file_order_key()), [ROW_ID])
            .drop(ROW_ID)
            .fillna("")
        )

    return union_with_label(
        "section", {section: read_report(section) for section in reports.CSV_REPORTS}
    )


def write_json_report(entries: DataFrame, reports_dir: str, top_n: int = TOP_N) -> None:
    """Write the nested report as one indented UTF-8 document."""
    document = (
        reports.build_report_document(entries, top_n).first().asDict(recursive=True)
    )
    text = json.dumps(document, indent=2, ensure_ascii=False)
    files.write_text(
        entries.sparkSession, files.join(reports_dir, JSON_REPORT), text + "\n"
    )


def read_json_report(spark: SparkSession, reports_dir: str) -> DataFrame:
    """Read the published JSON report as a single-row DataFrame."""
    return spark.read.json(
        files.join(reports_dir, JSON_REPORT), _DOCUMENT_SCHEMA, multiLine=True
    )


def write_text_report(entries: DataFrame, reports_dir: str, top_n: int = TOP_N) -> str:
    """Write the text report and return it."""
    text = "\n".join(
        line for _, line in sorted(reports.build_report_lines(entries, top_n).collect())
    )
    files.write_text(
        entries.sparkSession, files.join(reports_dir, TEXT_REPORT), text + "\n"
    )
    return text


def publish_reports(model: PatentModel, reports_dir: str, top_n: int = TOP_N) -> str:
    """Run the analyses once, overwrite all report files and return the text report."""
    entries = reports.build_report_entries(model, top_n)
    writers = {
        "csv": partial(write_csv_reports, entries, reports_dir),
        "json": partial(write_json_report, entries, reports_dir, top_n),
        "text": partial(write_text_report, entries, reports_dir, top_n),
    }
    return run_concurrently(entries.sparkSession, writers)["text"]


def run_analysis(
    spark: SparkSession, warehouse_dir: str, reports_dir: str, top_n: int = TOP_N
) -> None:
    """Publish the reports from a loaded warehouse and print the text report."""
    check_limit(top_n)
    print(
        publish_reports(
            StoredModel(**Warehouse(spark, warehouse_dir).tables()), reports_dir, top_n
        )
    )
