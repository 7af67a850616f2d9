"""Base class for streaming jobs.

Data can arrive months late and no row may be dropped, so state cannot be bounded by a watermark. Most jobs therefore
keep their state in Parquet tables rather than in the state store. Each micro-batch is reduced to one row per key and
compared with the existing rows in the matching buckets, and only the changes are written.

A micro-batch uses its batch id as the table version and reads only earlier versions. Spark replays an unfinished
batch with the same id and input, which gives every job exactly-once semantics.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from patloom.operators.dedupe import Keys
from patloom.storage import files
from patloom.storage.versioned import VersionedTable


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint under ``location``."""

    # Names of the raw input tables, in the order that ``start`` expects their streams.
    inputs: tuple[str, ...]

    def __init__(self, spark: SparkSession, location: str):
        self.spark, self.location = spark, str(location)
        self._tables: list[VersionedTable] = []

    def _table(
        self, name: str, schema: StructType, keys: Keys = (), buckets: int | None = None
    ) -> VersionedTable:
        self._tables.append(
            VersionedTable(
                self.spark, files.join(self.location, name), schema, keys, buckets
            )
        )
        return self._tables[-1]

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Transform the raw streams into the streaming DataFrame whose micro-batches are passed to ``store``."""

    @abstractmethod
    def store(self, batch: DataFrame, version: int) -> None:
        """Apply one micro-batch to the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output table as of the last committed micro-batch."""

    def _process(self, batch: DataFrame, version: int) -> None:
        self.store(batch, version)
        for table in self._tables:
            table.compact()
            table.prune()

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the query.

        ``every`` is a trigger interval such as ``"5 minutes"``. If omitted, process all available data and stop.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.prepare(*streams)
            .writeStream.outputMode("update")
            .option("checkpointLocation", files.join(self.location, "checkpoint"))
            .foreachBatch(self._process)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last run and return the result."""
        self.start(*streams).awaitTermination()
        return self.result()
