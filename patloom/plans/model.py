"""The clean data model that every analysis reads.

``relationships`` is the bridge table: a patent with m inventors and n owners has m * n rows in it, and none if either
side is missing. Most analyses need only one side, so the model also exposes the bridge's distinct
patent-inventor and patent-company *links*. From raw extracts, these are derived without the m * n fan-out.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable
from functools import cache, cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patloom.operators.dedupe import keep_first
from patloom.operators.ranking import Order, check_limit, held_locally, top_k
from patloom.operators.skew import HotKeys, LargeGroups, tiled_join
from patloom.plans import cleaning
from patloom.schemas import ROW_ID, WAREHOUSE_TABLES
from patloom.sources.tables import SOURCE_TABLES, read_raw
from patloom.storage.scratch import materialize_all


class PatentModel(ABC):
    """Base class exposing the clean tables, the views shared by analyses, and hot key metadata for skewed joins."""

    patents: DataFrame
    inventors: DataFrame
    companies: DataFrame
    relationships: DataFrame
    locations: DataFrame | None

    # ``patents`` without abstracts, and ``inventors`` without countries.
    bibliography: DataFrame
    inventor_names: DataFrame

    # The distinct (patent_id, inventor_id) and (patent_id, company_id) pairs in the bridge table.
    inventor_links: DataFrame
    company_links: DataFrame

    # Skewed join keys: patents with many inventors, patents with many owners, and ids linked to many patents.
    large_teams: HotKeys
    large_consortia: HotKeys
    hot_inventors: HotKeys
    hot_companies: HotKeys

    @abstractmethod
    def bridge_with(self, patents: DataFrame) -> DataFrame:
        """Join the bridge table to a DataFrame with one row per patent."""

    @abstractmethod
    def without_orphans(self, bridge_rows: DataFrame) -> DataFrame:
        """Return the bridge rows whose inventor and company both exist."""

    def leading_links(self, patents: DataFrame, order: Order, limit: int) -> DataFrame:
        """Return the first ``limit`` non-orphaned bridge rows, joined to ``patents``, with their ``position``.

        ``patents`` must have one row per patent, totally ordered by ``order``. Links within a patent are sorted by id.
        """
        return top_k(
            self.without_orphans(self.bridge_with(patents)),
            [*order, "inventor_id", "company_id"],
            limit,
        )

    def shared(self) -> "PatentModel":
        """Return an equivalent model that multiple rankings can reuse without recomputing the same tables."""
        return self

    @cached_property
    def patent_years(self) -> DataFrame:
        """``patent_id, year`` of the dated patents."""
        return self.bibliography.select("patent_id", "year").filter(
            F.col("year").isNotNull()
        )

    @cached_property
    def dated_inventor_links(self) -> DataFrame:
        """The inventor links of dated patents, with their ``year``."""
        return self.large_teams.lookup(self.inventor_links, self.patent_years)

    @cached_property
    def dated_company_links(self) -> DataFrame:
        """The company links of dated patents, with their ``year``."""
        return self.large_consortia.lookup(self.company_links, self.patent_years)

    @cached_property
    def country_links(self) -> DataFrame:
        """Distinct ``patent_id, country`` pairs in the bridge. Each patent has few, regardless of team size."""
        return (
            self.with_country(self.inventor_links)
            .select("patent_id", "country")
            .distinct()
        )

    def with_country(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Add the ``country`` of each row's inventor."""
        return self.hot_inventors.lookup(
            df, self.inventors.select("inventor_id", "country"), how
        )

    def warehouse_tables(self, abstracts: bool = True) -> dict[str, DataFrame]:
        """Return the four warehouse tables by name. Pass ``abstracts=False`` when abstracts are not needed."""
        patents = self.patents if abstracts else self.bibliography
        return dict(
            zip(
                WAREHOUSE_TABLES,
                (patents, self.inventors, self.companies, self.relationships),
            )
        )


class StoredModel(PatentModel):
    """Model backed by previously saved clean tables. Bridge rows may reference ids that do not exist."""

    def __init__(
        self,
        patents: DataFrame,
        inventors: DataFrame,
        companies: DataFrame,
        relationships: DataFrame,
        locations: DataFrame | None = None,
    ):
        self.patents = patents
        self.inventors = inventors
        self.companies = companies
        self.relationships = relationships
        self.locations = locations
        self.bibliography = patents.drop("abstract")
        self.inventor_names = inventors.select("inventor_id", "name")
        self.inventor_links = relationships.select(
            "patent_id", "inventor_id"
        ).distinct()
        self.company_links = relationships.select("patent_id", "company_id").distinct()
        self.large_teams = self.large_consortia = HotKeys(relationships, "patent_id")
        self.hot_inventors = HotKeys(relationships, "inventor_id")
        self.hot_companies = HotKeys(relationships, "company_id")

    def bridge_with(self, patents: DataFrame) -> DataFrame:
        return self.large_teams.lookup(self.relationships, patents)

    def without_orphans(self, bridge_rows: DataFrame) -> DataFrame:
        with_inventor = self.hot_inventors.lookup(
            bridge_rows, self.inventors.select("inventor_id"), "left_semi"
        )
        return self.hot_companies.lookup(
            with_inventor, self.companies.select("company_id"), "left_semi"
        )


class ExtractModel(PatentModel):
    """Model derived lazily from raw extracts. An extract is read only when an analysis needs it.

    ``reader`` returns the extract for a source: patents, abstracts, inventors, companies or locations. The keyword
    options are passed to the cleaning functions.
    """

    def __init__(
        self,
        reader: Callable[[str], DataFrame],
        *,
        individual_fallback: bool = False,
        keep_inline: bool = False
    ):
        self.raw = cache(reader)
        self._individual_fallback = individual_fallback
        self._keep_inline = keep_inline

    @classmethod
    def from_parquet(cls, spark: SparkSession, data_dir: str) -> "ExtractModel":
        """Create a model from a directory of raw Parquet tables."""
        return cls(lambda source: read_raw(spark, data_dir, SOURCE_TABLES[source]))

    @cached_property
    def locations(self) -> DataFrame:
        return cleaning.clean_locations(self.raw("locations"))

    @cached_property
    def abstracts(self) -> DataFrame:
        return cleaning.clean_abstracts(self.raw("abstracts"))

    @cached_property
    def _patents_as_delivered(self) -> DataFrame:
        return cleaning.clean_patents(self.raw("patents"))

    @cached_property
    def bibliography(self) -> DataFrame:
        return self._patents_as_delivered.drop("abstract")

    @cached_property
    def patents(self) -> DataFrame:
        return cleaning.attach_abstracts(
            self._patents_as_delivered, self.abstracts, self._keep_inline
        )

    @cached_property
    def inventor_names(self) -> DataFrame:
        return keep_first(
            cleaning.inventor_rows(self.raw("inventors")), "inventor_id"
        ).select("inventor_id", "name")

    @cached_property
    def inventors(self) -> DataFrame:
        return cleaning.clean_inventors(self.raw("inventors"), self.locations)

    @cached_property
    def companies(self) -> DataFrame:
        return cleaning.clean_companies(
            self.raw("companies"), individual_fallback=self._individual_fallback
        )

    @cached_property
    def _inventor_rows(self) -> DataFrame:
        return cleaning.inventor_pair_rows(self.raw("inventors"))

    @cached_property
    def _company_rows(self) -> DataFrame:
        return cleaning.company_pair_rows(self.raw("companies"))

    @cached_property
    def large_teams(self) -> HotKeys:
        return LargeGroups(
            self.raw("inventors"), "patent_id", cleaning.inventor_pair_rows
        )

    @cached_property
    def large_consortia(self) -> HotKeys:
        return LargeGroups(
            self.raw("companies"), "patent_id", cleaning.company_pair_rows
        )

    @cached_property
    def hot_inventors(self) -> HotKeys:
        return HotKeys(self.raw("inventors"), "inventor_id", cleaning.inventor_rows)

    @cached_property
    def hot_companies(self) -> HotKeys:
        return HotKeys(self.raw("companies"), "company_id", cleaning.company_rows)

    @cached_property
    def inventor_pairs(self) -> DataFrame:
        """Distinct ``patent_id, inventor_id``, whether or not the patent has an owner."""
        return self.large_teams.cluster(self._inventor_rows).distinct()

    @cached_property
    def company_pairs(self) -> DataFrame:
        """Distinct ``patent_id, company_id``, whether or not the patent has an inventor."""
        return self.large_consortia.cluster(self._company_rows).distinct()

    @cached_property
    def country_pairs(self) -> DataFrame:
        """Distinct ``patent_id, country`` pairs. Uses raw rows to avoid the shuffle of deduplicating inventor pairs."""
        inventor_countries = self.with_country(
            cleaning.inventor_pair_rows(self.raw("inventors"), ROW_ID)
        )
        return self.large_teams.cluster(
            inventor_countries.select("patent_id", "country")
        ).distinct()

    @cached_property
    def staffed_patents(self) -> DataFrame:
        """Ids of patents with at least one inventor."""
        return self._inventor_rows.select("patent_id").distinct()

    @cached_property
    def owned_patents(self) -> DataFrame:
        """Ids of patents with at least one owner."""
        return self._company_rows.select("patent_id").distinct()

    @cached_property
    def inventor_links(self) -> DataFrame:
        return self.large_teams.lookup(
            self.inventor_pairs, self.owned_patents, "left_semi"
        )

    @cached_property
    def company_links(self) -> DataFrame:
        return self.large_consortia.lookup(
            self.company_pairs, self.staffed_patents, "left_semi"
        )

    @cached_property
    def country_links(self) -> DataFrame:
        return self.large_teams.lookup(
            self.country_pairs, self.owned_patents, "left_semi"
        )

    @cached_property
    def relationships(self) -> DataFrame:
        return self.link(self.inventor_pairs, self.company_pairs)

    def link(self, inventor_side: DataFrame, company_side: DataFrame) -> DataFrame:
        """Join rows derived from the inventor pairs to rows derived from the company pairs on ``patent_id``."""
        return tiled_join(
            inventor_side, company_side, self.large_teams, self.large_consortia
        )

    def bridge_with(self, patents: DataFrame) -> DataFrame:
        return self.link(
            self.inventor_pairs,
            self.large_consortia.lookup(self.company_pairs, patents),
        )

    def without_orphans(self, bridge_rows: DataFrame) -> DataFrame:
        # Orphans cannot occur: every pair comes from a row that also defines its inventor or company.
        return bridge_rows

    def leading_links(self, patents: DataFrame, order: Order, limit: int) -> DataFrame:
        # Each linked patent and each of its pairs yields at least one row, so ``limit`` can be pushed down to each.
        linked_patents = patents.join(self.staffed_patents, "patent_id").join(
            self.owned_patents, "patent_id"
        )
        top_patents = F.broadcast(
            held_locally(linked_patents.orderBy(*order).limit(check_limit(limit)))
        )
        inventors, companies = (
            df.join(top_patents, "patent_id")
            .distinct()
            .orderBy(*order, key)
            .limit(limit)
            for df, key in (
                (self._inventor_rows, "inventor_id"),
                (self._company_rows, "company_id"),
            )
        )
        links = inventors.join(
            F.broadcast(companies.select("patent_id", "company_id")), "patent_id"
        )
        return top_k(links, [*order, "inventor_id", "company_id"], limit)

    def shared(self) -> "ExtractModel":
        table_names = ("inventor_pairs", "company_pairs", "inventors")
        model = ExtractModel(
            self.raw,
            individual_fallback=self._individual_fallback,
            keep_inline=self._keep_inline,
        )
        materialized = materialize_all(
            {name: getattr(self, name) for name in table_names}
        )
        # Override the cached properties so downstream views read the materialized tables instead of the extracts.
        model.inventors, model.inventor_names = materialized["inventors"], materialized[
            "inventors"
        ].drop("country")
        model.inventor_pairs = model._inventor_rows = materialized["inventor_pairs"]
        model.company_pairs = model._company_rows = materialized["company_pairs"]
        model.large_teams, model.large_consortia = (
            self.large_teams,
            self.large_consortia,
        )
        model.hot_inventors = HotKeys(model.inventor_pairs, "inventor_id")
        model.country_pairs = (
            model.with_country(model.inventor_pairs)
            .select("patent_id", "country")
            .distinct()
        )
        return model
