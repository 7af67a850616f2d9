"""Streaming jobs for inventors and assignees. Each pair is timestamped with the earliest load time of its rows."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patloom.plans import cleaning
from patloom.plans.bridge import extend_bridge
from patloom.schemas import LONG, PRIMARY_KEYS, TEXT, TIME, schema_of
from patloom.session import run_concurrently
from patloom.storage.versioned import VersionedTable
from patloom.streaming.base import StreamJob


def _upsert_pairs(
    table: VersionedTable, batch: DataFrame, version: int, time: str
) -> DataFrame:
    """Upsert and return the batch's pairs that are new or have an earlier timestamp than the stored row."""
    pairs_df = (
        batch.dropna(subset=table.keys)
        .groupBy(*table.keys)
        .agg(F.min("loaded_at").alias(time))
    )
    return table.merge(version, pairs_df, [time], lowest=True)


class Relationships(StreamJob):
    """Maintains the bridge table, regardless of the delay between a patent's inventor and assignee rows.

    ``linked_at`` is the later of the two pairs' timestamps.
    """

    inputs = ("raw_inventors", "raw_assignees")

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        schemas = {
            "inventor_pairs": schema_of(
                patent_id=TEXT, inventor_id=TEXT, named_at=TIME
            ),
            "company_pairs": schema_of(patent_id=TEXT, company_id=TEXT, owned_at=TIME),
            "relationships": schema_of(
                patent_id=TEXT, inventor_id=TEXT, company_id=TEXT, linked_at=TIME
            ),
        }
        self._inventors, self._companies, self._bridge = (
            self._table(name, schema, PRIMARY_KEYS[name])
            for name, schema in schemas.items()
        )

    def prepare(self, raw_inventors: DataFrame, raw_assignees: DataFrame) -> DataFrame:
        inventors = cleaning.inventor_pair_rows(raw_inventors, "loaded_at")
        return inventors.unionByName(
            cleaning.company_pair_rows(raw_assignees, "loaded_at"),
            allowMissingColumns=True,
        )

    def store(self, batch: DataFrame, version: int) -> None:
        upserts = {
            "inventors": partial(
                _upsert_pairs, self._inventors, batch, version, "named_at"
            ),
            "companies": partial(
                _upsert_pairs, self._companies, batch, version, "owned_at"
            ),
        }
        inventors, companies = (
            df.drop("previous") for df in run_concurrently(self.spark, upserts).values()
        )

        def read_unchanged_pairs(
            table: VersionedTable, changed_df: DataFrame, other_df: DataFrame
        ) -> DataFrame:
            return table.read(version, matching=other_df.select("patent_id")).join(
                changed_df, table.keys, "left_anti"
            )

        bridge_df = extend_bridge(
            inventors,
            read_unchanged_pairs(self._inventors, inventors, companies),
            companies,
            read_unchanged_pairs(self._companies, companies, inventors),
        )
        linked_at = F.greatest("named_at", "owned_at").alias("linked_at")
        self._bridge.write(version, bridge_df.select(*self._bridge.keys, linked_at))

    def result(self) -> DataFrame:
        return self._bridge.read()


class CompanyTotals(StreamJob):
    """Maintains each company's distinct patent count and its first and last assignment timestamps.

    A late row can backdate an assignment, so even the last timestamp can decrease. A ledger of count deltas per
    company and load time handles this with a retraction, without rescanning the company's patents.
    """

    inputs = ("raw_assignees",)

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        pairs_schema = schema_of(patent_id=TEXT, company_id=TEXT, gained_at=TIME)
        totals_schema = schema_of(
            company_id=TEXT, patent_count=LONG, first_gain_at=TIME, last_gain_at=TIME
        )
        self._pairs = self._table(
            "company_pairs", pairs_schema, PRIMARY_KEYS["company_pairs"]
        )
        self._ledger = self._table(
            "gains", schema_of(company_id=TEXT, gained_at=TIME, patents=LONG)
        )
        self._totals = self._table("company_totals", totals_schema, "company_id")

    def prepare(self, raw_assignees: DataFrame) -> DataFrame:
        return cleaning.company_pair_rows(raw_assignees, "loaded_at")

    def store(self, batch: DataFrame, version: int) -> None:
        def sum_deltas(df: DataFrame) -> DataFrame:
            sums_df = df.groupBy("company_id", "gained_at").agg(
                F.sum("patents").alias("patents")
            )
            return sums_df.filter("patents != 0")

        changed_df = _upsert_pairs(self._pairs, batch, version, "gained_at")
        deltas = F.stack(
            F.lit(2), "gained_at", F.lit(1), "previous.gained_at", F.lit(-1)
        ).alias("gained_at", "patents")
        deltas_df = self._ledger.write(
            version, sum_deltas(changed_df.select("company_id", deltas).dropna())
        )
        net_df = sum_deltas(
            self._ledger.read(
                version, matching=deltas_df.select("company_id")
            ).unionByName(deltas_df)
        )
        totals_df = net_df.groupBy("company_id").agg(
            F.sum("patents").alias("patent_count"),
            F.min("gained_at").alias("first_gain_at"),
            F.max("gained_at").alias("last_gain_at"),
        )
        self._totals.write(version, totals_df)

    def result(self) -> DataFrame:
        return self._totals.read()
