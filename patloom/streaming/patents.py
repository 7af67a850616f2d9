"""Streaming jobs for patents and abstracts."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from patloom.functions.text import normalize_key
from patloom.operators.dedupe import keep_first, keep_last
from patloom.plans import cleaning
from patloom.schemas import INT, LONG, ROW_ID, TEXT, TIME, schema_of
from patloom.storage.scratch import Scratch
from patloom.streaming.base import StreamJob

_DAY_MICROS = timedelta(days=1) // timedelta(microseconds=1)


class YearCounts(StreamJob):
    """Maintains the patent count per year.

    A patent's first row in file order determines its year. If that row arrives out of order, the patent is retracted
    from the year in which it was previously counted.
    """

    inputs = ("raw_patents",)

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        self._years = self._table(
            "patent_years",
            schema_of(patent_id=TEXT, row_id=LONG, year=INT),
            "patent_id",
        )
        self._counts = self._table(
            "year_counts", schema_of(year=INT, patent_count=LONG), "year", buckets=1
        )

    def prepare(self, raw_patents: DataFrame) -> DataFrame:
        return cleaning.prepare_patent_rows(raw_patents, ROW_ID).select(
            "patent_id", ROW_ID, "year"
        )

    def store(self, batch: DataFrame, version: int) -> None:
        upserts = self._years.merge(
            version,
            keep_first(batch, "patent_id"),
            [ROW_ID],
            lowest=True,
            remember=["year"],
        )
        deltas = F.stack(F.lit(2), "year", F.lit(1), "previous.year", F.lit(-1))
        deltas_df = upserts.select(deltas.alias("year", "patent_count"))
        counts = (
            self._counts.read(version).unionByName(deltas_df.dropna()).groupBy("year")
        )
        self._counts.replace(
            version,
            counts.agg(F.sum("patent_count").alias("patent_count")).filter(
                "patent_count > 0"
            ),
        )

    def result(self) -> DataFrame:
        return self._counts.read()


class LatestAbstracts(StreamJob):
    """Maintains each patent's last abstract in file order. An earlier row that arrives late never overwrites it."""

    inputs = ("raw_abstracts",)

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        schema = schema_of(
            patent_id=TEXT, abstract=TEXT, source_row_id=LONG, loaded_at=TIME
        )
        self._abstracts = self._table("abstracts", schema, "patent_id")

    def prepare(self, raw_abstracts: DataFrame) -> DataFrame:
        return cleaning.prepare_abstract_rows(
            raw_abstracts, "loaded_at"
        ).withColumnRenamed(ROW_ID, "source_row_id")

    def store(self, batch: DataFrame, version: int) -> None:
        self._abstracts.merge(
            version, keep_last(batch, "patent_id", "source_row_id"), ["source_row_id"]
        )

    def result(self) -> DataFrame:
        return self._abstracts.read()


class UnassignedPatents(StreamJob):
    """Flags patents that had no assignee within a grace period of their arrival, and so are missing from rankings.

    The job uses event time: "now" is the latest load time of any patent row. A flag is cleared if an assignee row
    arrives late with a load time within the grace period. A calendar table indexes patents by deadline day, so
    advancing event time reads only the patents that are due.
    """

    inputs = ("raw_patents", "raw_assignees")

    def __init__(
        self, spark: SparkSession, location: str, grace: timedelta = timedelta(days=30)
    ):
        super().__init__(spark, location)
        self._grace_micros = grace // timedelta(microseconds=1)
        arrival_fields = {"patent_id": TEXT, "first_seen_at": TIME, "assigned_at": TIME}
        self._arrivals = self._table(
            "arrivals", schema_of(**arrival_fields), "patent_id"
        )
        self._calendar = self._table(
            "calendar", schema_of(day=LONG, patent_id=TEXT, deadline=LONG)
        )
        self._clock = self._table("clock", schema_of(now=LONG), buckets=1)
        self._flags = self._table(
            "flags", schema_of(**arrival_fields, flagged=BooleanType()), "patent_id"
        )

    def prepare(self, raw_patents: DataFrame, raw_assignees: DataFrame) -> DataFrame:
        # Keep patent rows without an id, because they still advance event time.
        patents = cleaning.conform(raw_patents, "patents").select(
            normalize_key("patent_id").alias("patent_id"),
            F.col("loaded_at").alias("first_seen_at"),
        )
        pairs = cleaning.company_pair_rows(raw_assignees, "loaded_at")
        return patents.unionByName(
            pairs.selectExpr("patent_id", "loaded_at AS assigned_at"),
            allowMissingColumns=True,
        )

    def _fallen_due(
        self, version: int, prev_time: int | None, now: int | None, scratch: Scratch
    ) -> DataFrame:
        """Return the stored patents with a deadline in ``[prev_time, now)``."""
        days = (
            range(0)
            if prev_time in (None, now)
            else range(prev_time // _DAY_MICROS, now // _DAY_MICROS + 1)
        )
        deadlines_df = self._calendar.read(
            version, matching=self.spark.range(days.start, days.stop).toDF("day")
        )
        expired_df = deadlines_df.filter(
            (F.col("deadline") >= F.lit(prev_time)) & (F.col("deadline") < F.lit(now))
        )
        return self._arrivals.read(
            version, matching=scratch.materialize(expired_df.select("patent_id"), "due")
        )

    def store(self, batch: DataFrame, version: int) -> None:
        min_aggs = [
            F.min(column).alias(column) for column in ("first_seen_at", "assigned_at")
        ]
        deadline = F.unix_micros("first_seen_at") + self._grace_micros
        on_time = F.coalesce(F.unix_micros("assigned_at") <= deadline, F.lit(False))
        with Scratch(self.spark) as scratch:
            incoming = batch.groupBy("patent_id").agg(
                *min_aggs, F.unix_micros(F.max("first_seen_at")).alias("now")
            )
            incoming, old_clock = scratch.materialize(
                incoming, "news"
            ), self._clock.read(version)
            clock = self._clock.replace(
                version,
                old_clock.union(incoming.select("now")).agg(F.max("now").alias("now")),
            )
            prev_time, now = (
                df.agg(F.max("now")).first()[0] for df in (old_clock, clock)
            )

            incoming = incoming.drop("now").dropna(subset="patent_id")
            existing = self._arrivals.read(
                version, matching=incoming.select("patent_id")
            )
            upserts = self._arrivals.write(
                version,
                incoming.unionByName(existing).groupBy("patent_id").agg(*min_aggs),
            )
            is_overdue = (deadline < F.lit(now)) & ~on_time
            day = F.call_function(
                "div",
                deadline - F.pmod(deadline, F.lit(_DAY_MICROS)),
                F.lit(_DAY_MICROS),
            )
            pending = upserts.filter(~is_overdue & ~on_time)
            self._calendar.write(
                version,
                pending.select(
                    day.alias("day"), "patent_id", deadline.alias("deadline")
                ),
            )

            expired = self._fallen_due(version, prev_time, now, scratch).join(
                upserts, "patent_id", "left_anti"
            )
            to_flag = (
                upserts.unionByName(expired)
                .filter(is_overdue)
                .withColumn("flagged", F.lit(True))
            )
            # Deadlines only decrease and event time only increases, so only an assignee row can clear a flag.
            to_clear = self._flags.read(
                version, matching=upserts.filter(on_time).select("patent_id")
            ).filter("flagged")
            self._flags.write(
                version,
                to_flag.unionByName(to_clear.withColumn("flagged", F.lit(False))),
            )

    def result(self) -> DataFrame:
        return self._flags.read().filter("flagged").drop("flagged")
