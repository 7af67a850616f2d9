"""Refresh the small tables that back the dashboard front end."""

from pyspark.sql import DataFrame, SparkSession

from patloom.operators.distribution import Distribution
from patloom.plans import dashboard
from patloom.plans.model import StoredModel
from patloom.schemas import WAREHOUSE_TABLES
from patloom.session import run_concurrently
from patloom.storage import files
from patloom.storage.clean_csv import read_clean_if_present, read_clean_tables
from patloom.storage.parquet import write_table
from patloom.storage.scratch import materialize


def refresh_dashboard(
    spark: SparkSession, clean_dir: str, output_dir: str
) -> dict[str, DataFrame]:
    """Overwrite and return the ``panels``, ``previews``, ``length_histogram`` and ``length_density`` datasets.

    The saved clean tables are parsed once; the locations table is optional. Charts cover every row but read only the
    year and abstract length of each patent. A preview contains a table's first rows, ordered by key.
    """
    tables = read_clean_tables(spark, clean_dir, WAREHOUSE_TABLES)
    chart_tables = tables | {
        "patents": materialize(dashboard.abstract_lengths(tables["patents"]), "lengths")
    }
    if (locations := read_clean_if_present(spark, clean_dir, "locations")) is not None:
        tables["locations"] = locations

    def publish(**datasets: DataFrame) -> dict[str, DataFrame]:
        return {
            name: write_table(df, files.join(output_dir, name))
            for name, df in datasets.items()
        }

    def publish_length_charts() -> dict[str, DataFrame]:
        lengths = Distribution(chart_tables["patents"], "abstract_length")
        return publish(
            length_histogram=lengths.histogram(), length_density=lengths.density()
        )

    results = run_concurrently(
        spark,
        {
            "panels": lambda: publish(
                panels=dashboard.panels(StoredModel(**chart_tables))
            ),
            "previews": lambda: publish(previews=dashboard.previews(tables)),
            "lengths": publish_length_charts,
        },
    )
    return results["panels"] | results["previews"] | results["lengths"]
