"""Build and extend the patent-inventor-company bridge table from stored pair tables."""

from pyspark.sql import DataFrame

from patloom.operators.conform import require_keys, union_with_label
from patloom.operators.skew import HotKeys, LargeGroups, tiled_join


def _distinct_pairs(rows: DataFrame, entity: str) -> tuple[DataFrame, HotKeys]:
    def clean_pairs(pairs: DataFrame) -> DataFrame:
        return require_keys(pairs, "patent_id", entity).select("patent_id", entity)

    hot_keys = LargeGroups(rows, "patent_id", clean_pairs)
    return hot_keys.cluster(clean_pairs(rows)).distinct(), hot_keys


def build_bridge(inventor_pairs: DataFrame, company_pairs: DataFrame) -> DataFrame:
    """Join every inventor of a patent to each of its owners. Inputs may have untrimmed or missing ids and duplicates.

    Both sides are deduplicated before the join, so its much larger output needs no deduplication.
    """
    inventors, inventor_hot_keys = _distinct_pairs(inventor_pairs, "inventor_id")
    companies, company_hot_keys = _distinct_pairs(company_pairs, "company_id")
    return tiled_join(inventors, companies, inventor_hot_keys, company_hot_keys)


def extend_bridge(
    new_inventors: DataFrame,
    old_inventors: DataFrame,
    new_companies: DataFrame,
    old_companies: DataFrame,
) -> DataFrame:
    """Return the bridge rows with at least one new pair; ``cause`` is ``inventor``, ``company`` or ``both``.

    Each input must hold distinct pairs, and old and new pairs must be disjoint. Old pairs are never joined to each
    other.
    """
    inputs = {
        "inventor": (new_inventors, old_companies),
        "company": (old_inventors, new_companies),
        "both": (new_inventors, new_companies),
    }
    tables = (new_inventors, old_inventors, new_companies, old_companies)
    hot_keys = {table: LargeGroups(table, "patent_id") for table in tables}
    joins = {
        cause: tiled_join(left, right, hot_keys[left], hot_keys[right])
        for cause, (left, right) in inputs.items()
    }
    return union_with_label("cause", joins)
