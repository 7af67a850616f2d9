"""Load a small trial warehouse from the first rows of each clean table and report what was excluded."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patloom.operators.conform import union_with_label
from patloom.operators.ranking import first_rows
from patloom.plans import cleaning
from patloom.plans.model import ExtractModel, StoredModel
from patloom.schemas import PRIMARY_KEYS, ROW_ID
from patloom.session import run_concurrently
from patloom.storage.scratch import materialize_all
from patloom.storage.warehouse import Warehouse

DEFAULT_ROW_LIMIT = 500_000


def get_tables_in_file_order(model: ExtractModel) -> dict[str, DataFrame]:
    """Return the four clean tables, without abstracts, with a ``row_id`` that sorts by first occurrence in the files."""

    def get_first_occurrence(df: DataFrame, entity: str) -> DataFrame:
        return df.groupBy("patent_id", f"{entity}_id").agg(
            F.min(ROW_ID).alias(f"{entity}_row")
        )

    inventors = model.raw("inventors")
    companies = model.raw("companies")
    bridge = model.link(
        get_first_occurrence(
            model.large_teams.cluster(cleaning.inventor_pair_rows(inventors, ROW_ID)),
            "inventor",
        ),
        get_first_occurrence(
            model.large_consortia.cluster(
                cleaning.company_pair_rows(companies, ROW_ID)
            ),
            "company",
        ),
    )
    sort_key = F.struct("inventor_row", "company_row").alias(ROW_ID)
    return materialize_all(
        {
            "patents": cleaning.clean_patents(model.raw("patents"), ROW_ID),
            "inventors": cleaning.clean_inventors(inventors, model.locations, ROW_ID),
            "companies": cleaning.clean_companies(companies, ROW_ID),
            "relationships": bridge.select(*PRIMARY_KEYS["relationships"], sort_key),
        }
    )


def load_trial(
    tables: dict[str, DataFrame],
    abstracts: DataFrame,
    warehouse: Warehouse,
    cap: int = DEFAULT_ROW_LIMIT,
) -> DataFrame:
    """Overwrite the warehouse with the first ``cap`` rows of each table by ``row_id`` and return a per-table summary.

    Tables are limited independently, so a loaded bridge row may reference a missing patent, inventor or company. The
    summary counts these ``orphan_rows``, along with the rows loaded and excluded, and gives the ``last_key`` loaded.
    """
    limit_steps = {
        name: partial(first_rows, df, [ROW_ID], cap) for name, df in tables.items()
    }
    limited = run_concurrently(warehouse.spark, limit_steps)
    loaded_counts = warehouse.load(
        limited | {"patents": cleaning.attach_abstracts(limited["patents"], abstracts)}
    )

    model = StoredModel(**warehouse.tables())
    valid_bridge = model.without_orphans(
        model.bridge_with(model.patents.select("patent_id"))
    )
    counts = run_concurrently(
        warehouse.spark,
        {name: df.count for name, df in {**tables, "intact": valid_bridge}.items()},
    )
    orphan_counts = {"relationships": loaded_counts["relationships"] - counts["intact"]}

    def summarize_table(name: str) -> DataFrame:
        return limited[name].agg(
            F.lit(loaded_counts[name]).cast("long").alias("loaded_rows"),
            F.lit(counts[name] - loaded_counts[name]).cast("long").alias("cut_rows"),
            F.max_by(F.concat_ws("|", *PRIMARY_KEYS[name]), ROW_ID).alias("last_key"),
            F.lit(orphan_counts.get(name, 0)).cast("long").alias("orphan_rows"),
        )

    return union_with_label(
        "table_name", {name: summarize_table(name) for name in limited}
    )
