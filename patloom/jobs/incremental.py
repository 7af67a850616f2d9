"""Update stored tables incrementally.

Each run writes only what changed and commits atomically at the end. Runs are idempotent: an interrupted run can be
retried, and rerunning a completed one changes nothing.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructType

from patloom.operators.conform import ensure_columns
from patloom.operators.dedupe import keep_last
from patloom.plans import changes, cleaning
from patloom.plans.bridge import extend_bridge
from patloom.schemas import CLEAN_SCHEMAS, LONG, RAW_SCHEMAS, TEXT, TIME, schema_of
from patloom.session import run_concurrently
from patloom.storage import files
from patloom.storage.scratch import Scratch
from patloom.storage.versioned import VersionedTable

_STORED_PATENTS_SCHEMA = StructType(
    [
        *CLEAN_SCHEMAS["patents"],
        *schema_of(last_change_id=LONG, changed_at=TIME, withdrawn=BooleanType()),
    ]
)
_QUARANTINE_SCHEMA = StructType(
    [*RAW_SCHEMAS["patent_updates"], *schema_of(problem=TEXT)]
)


class PatentStore:
    """The patents table, maintained from a change data capture (CDC) feed.

    A withdrawn patent leaves a tombstone, so that an older, late-arriving upsert cannot restore it.
    """

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._patents = VersionedTable(
            spark, files.join(location, "patents"), _STORED_PATENTS_SCHEMA, "patent_id"
        )
        self._quarantine = VersionedTable(
            spark, files.join(location, "quarantine"), _QUARANTINE_SCHEMA, "change_id"
        )

    def load(self, patents: DataFrame) -> None:
        """Overwrite the stored patents with a full load of a clean patents table."""
        snapshot = ensure_columns(
            patents.withColumn("withdrawn", F.lit(False)), _STORED_PATENTS_SCHEMA
        )
        self._patents.replace(self._patents.next_version(), snapshot)

    def apply(self, feed: DataFrame, abstracts: DataFrame) -> None:
        """Merge each patent's latest valid change, with its text from ``abstracts``, and quarantine invalid changes."""
        sequence_cols = ["changed_at", "last_change_id"]
        valid = changes.get_valid_changes(feed).withColumnRenamed(
            "change_id", "last_change_id"
        )
        latest = ensure_columns(
            keep_last(valid, "patent_id", F.struct(*sequence_cols)),
            _STORED_PATENTS_SCHEMA,
        )
        updates = cleaning.attach_abstracts(latest, abstracts)
        steps = {
            "merge": lambda: self._patents.merge(
                self._patents.next_version(), updates, by=sequence_cols
            ),
            "reject": lambda: self._quarantine.write(
                self._quarantine.next_version(), changes.get_invalid_changes(feed)
            ),
        }
        run_concurrently(self._spark, steps)
        self._patents.compact()
        self._quarantine.compact()

    def patents(self) -> DataFrame:
        """Return the current patents, with the ``last_change_id`` applied to each, if any."""
        return (
            self._patents.read()
            .filter(~F.col("withdrawn"))
            .drop("changed_at", "withdrawn")
        )

    def quarantined(self) -> DataFrame:
        """Return every invalid change seen so far, with the rejection reason in ``problem``."""
        return self._quarantine.read()


class BridgeStore:
    """The bridge table and its two source pair tables, maintained from batches of inventor and assignee rows."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._inventors, self._companies, self._bridge = (
            VersionedTable(spark, files.join(location, name), CLEAN_SCHEMAS[name])
            for name in ("inventor_pairs", "company_pairs", "relationships")
        )

    def add(self, raw_inventors: DataFrame, raw_assignees: DataFrame) -> DataFrame:
        """Store a batch and return the bridge rows it adds, with ``cause`` indicating which of their pairs is new.

        The bridge is written last and determines the version, so a retry rewrites pairs left by an interrupted run.
        """
        version = self._bridge.next_version()

        def insert_new_pairs(table: VersionedTable, df: DataFrame) -> DataFrame:
            with Scratch(self._spark) as scratch:
                pairs = (
                    scratch.materialize(df.distinct(), "pairs")
                    if version
                    else df.distinct()
                )
                return table.write(
                    version,
                    pairs.join(
                        table.read(version, matching=pairs), df.columns, "left_anti"
                    ),
                )

        steps = {
            "inventors": lambda: insert_new_pairs(
                self._inventors, cleaning.inventor_pair_rows(raw_inventors)
            ),
            "companies": lambda: insert_new_pairs(
                self._companies, cleaning.company_pair_rows(raw_assignees)
            ),
        }
        new_pairs = run_concurrently(self._spark, steps)
        triples = extend_bridge(
            new_pairs["inventors"],
            self._inventors.read(
                version, matching=new_pairs["companies"].select("patent_id")
            ),
            new_pairs["companies"],
            self._companies.read(
                version, matching=new_pairs["inventors"].select("patent_id")
            ),
        )
        inserted = self._bridge.write(
            version, triples.select(*CLEAN_SCHEMAS["relationships"].names, "cause")
        )
        for table in (self._inventors, self._companies, self._bridge):
            table.compact()
        return inserted

    def relationships(self) -> DataFrame:
        """Return the current bridge table."""
        return self._bridge.read()
