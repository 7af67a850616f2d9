"""Change feed monitoring."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patloom.plans.changes import get_valid_changes
from patloom.schemas import LONG, TIME, schema_of
from patloom.streaming.base import StreamJob

_LATE_THRESHOLD_MICROS = 24 * 3600 * 1_000_000


class DailyChanges(StreamJob):
    """Counts upserts, withdrawals and late arrivals per UTC day, deduplicating redelivered changes.

    By default there is no watermark, so no late change is dropped and the state store retains every change id. If the
    source guarantees delivery within a ``horizon`` such as ``"14 days"``, pass it to evict state for older ids and
    days. Duplicates of a change are shuffled to one task, but that skew is bounded by the reader's micro-batch size.
    """

    inputs = ("patent_updates",)

    def __init__(self, spark: SparkSession, location: str, horizon: str | None = None):
        super().__init__(spark, location)
        self._horizon = horizon
        schema = schema_of(
            window_start=TIME, upserts=LONG, withdrawals=LONG, late_changes=LONG
        )
        self._days = self._table("daily_changes", schema, "window_start", buckets=1)

    def prepare(self, feed_df: DataFrame) -> DataFrame:
        is_late = (
            F.unix_micros("received_at") - F.unix_micros("changed_at")
            > _LATE_THRESHOLD_MICROS
        )
        changes_df = get_valid_changes(feed_df).select(
            "change_id", "changed_at", "withdrawn", is_late.alias("late")
        )
        if self._horizon:
            changes_df = changes_df.withWatermark("changed_at", self._horizon)
        return (
            changes_df.dropDuplicates(["change_id", "changed_at"])
            .groupBy(F.window("changed_at", "1 day"))
            .agg(
                F.count_if(~F.col("withdrawn")).alias("upserts"),
                F.count_if("withdrawn").alias("withdrawals"),
                F.count_if("late").alias("late_changes"),
            )
            .select(
                F.col("window.start").alias("window_start"),
                "upserts",
                "withdrawals",
                "late_changes",
            )
        )

    def store(self, batch: DataFrame, version: int) -> None:
        self._days.write(version, batch)

    def result(self) -> DataFrame:
        return self._days.read()
