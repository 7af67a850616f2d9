"""The warehouse: four Parquet tables in one folder, registered in the session's catalog.

The physical layout substitutes for indexes:

* ``patents`` is partitioned by year.
* ``inventors`` is sorted by country within each file, so a country filter skips pages. Partitioning would turn an
  empty country string into null.
* ``relationships`` is bucketed and sorted by patent, so per-patent joins and distinct counts need no shuffle. Bloom
  filters speed up lookups by inventor or company. Each bucket is read by one task, so if any patent is a hot key the
  same files are exposed as an unbucketed, splittable scan instead.

Key constraints are not enforced and no row is rejected; the audits report violations.
"""

import hashlib
import json
import logging
import uuid
from collections.abc import Callable, Mapping
from dataclasses import asdict, dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from patloom.operators.conform import empty_table, ensure_columns
from patloom.operators.skew import HotKeys
from patloom.schemas import CLEAN_SCHEMAS, WAREHOUSE_TABLES
from patloom.session import run_concurrently, shuffle_partitions
from patloom.storage import files

log = logging.getLogger(__name__)

_LAYOUTS = {
    "patents": "OPTIONS (partitionOverwriteMode 'static') PARTITIONED BY (year)",
    "relationships": """
        OPTIONS (
            'parquet.bloom.filter.enabled#inventor_id' 'true',
            'parquet.bloom.filter.enabled#company_id' 'true',
            'parquet.bloom.filter.adaptive.enabled' 'true'
        )
        CLUSTERED BY (patent_id) SORTED BY (patent_id) INTO {buckets} BUCKETS""",
}


def _repartition_for_write(name: str, df: DataFrame, buckets: int) -> DataFrame:
    """Rebalance or sort ``df`` for the table's layout. Rebalancing splits a skewed year or patent across tasks."""
    if name == "patents":
        return df.hint("rebalance", "year")
    if name == "inventors":
        return df.sortWithinPartitions("country", "inventor_id")
    if name == "relationships":
        return df.hint("rebalance", buckets, "patent_id")
    return df


@dataclass(frozen=True)
class _LoadManifest:
    """Metadata for a warehouse load: its id, bucket count, completion status and skew flag."""

    id: str
    buckets: int
    complete: bool = False
    has_hot_patent: bool = False


class Warehouse:
    """The warehouse at ``location``. The catalog database name is derived from the location unless one is given."""

    def __init__(self, spark: SparkSession, location: str, database: str | None = None):
        self.spark = spark
        file_system, hadoop_path = files.resolve_path(spark, location)
        self.location = file_system.makeQualified(hadoop_path).toString()
        self.database = (
            database
            or "patloom_" + hashlib.sha256(self.location.encode()).hexdigest()[:12]
        )
        self._manifest = files.join(self.location, "_manifest.json")

    def _qualified(self, name: str) -> str:
        return f"{self.database}.{name}"

    def _record(self, load: _LoadManifest) -> None:
        files.write_text(self.spark, self._manifest, json.dumps(asdict(load)))

    def _bridge_files(self) -> DataFrame:
        name = "relationships"
        return self.spark.read.schema(CLEAN_SCHEMAS[name]).parquet(
            files.join(self.location, name)
        )

    def _create_database(self) -> None:
        self.spark.sql(
            "CREATE DATABASE IF NOT EXISTS IDENTIFIER(?) LOCATION ?",
            args=[self.database, self.location],
        )

    def _declare(self, name: str, load: _LoadManifest) -> None:
        """Drop and recreate a table's catalog entry, with the load id as its comment. Data files are unaffected."""
        table = self._qualified(name)
        folder = files.join(self.location, name)
        columns_ddl = CLEAN_SCHEMAS[name].toDDL()
        layout = _LAYOUTS.get(name, "").format(buckets=int(load.buckets))
        files.make_folder(self.spark, folder)
        self.spark.sql("DROP TABLE IF EXISTS IDENTIFIER(?)", args=[table])
        self.spark.sql(
            f"CREATE TABLE IDENTIFIER(?) ({columns_ddl}) USING parquet {layout} LOCATION ? COMMENT ?",
            args=[table, folder, load.id],
        )

    def _replace(
        self, name: str, get_table: Callable[[str], DataFrame], load: _LoadManifest
    ) -> int:
        self._declare(name, load)
        observation = Observation()
        df = ensure_columns(
            get_table(name), self.spark.table(self._qualified(name)).schema
        )
        observed_df = _repartition_for_write(name, df, load.buckets).observe(
            observation, F.count("*").alias("rows")
        )
        observed_df.write.insertInto(self._qualified(name), overwrite=True)
        row_count = observation.get["rows"]
        log.info("Loaded %s rows into %s", f"{row_count:,}", name)
        return row_count

    def load(
        self,
        tables: Mapping[str, DataFrame] | Callable[[str], DataFrame],
        buckets: int | None = None,
    ) -> dict[str, int]:
        """Recreate the four tables from ``tables`` and return their row counts.

        Passing a function from table name to DataFrame lets each write start before the others are planned. The
        warehouse is marked incomplete until all four are written, so an interrupted load is never treated as valid.
        """
        load = _LoadManifest(
            uuid.uuid4().hex, buckets or shuffle_partitions(self.spark)
        )
        get_table = (
            tables
            if callable(tables)
            else {name: tables[name] for name in WAREHOUSE_TABLES}.get
        )
        tasks = {
            name: partial(self._replace, name, get_table, load)
            for name in WAREHOUSE_TABLES
        }
        self._record(load)
        self._create_database()
        row_counts = run_concurrently(self.spark, tasks)
        hot_patents = HotKeys(self._bridge_files(), "patent_id").slices
        self._record(
            replace(load, complete=True, has_hot_patent=hot_patents is not None)
        )
        return row_counts

    def create(self) -> None:
        """Recreate the four tables with no rows."""
        self.load(
            {
                name: empty_table(self.spark, CLEAN_SCHEMAS[name])
                for name in WAREHOUSE_TABLES
            }
        )

    def _open(self, name: str, load: _LoadManifest) -> DataFrame:
        catalog = self.spark.catalog
        table = self._qualified(name)
        if (
            not catalog.tableExists(table)
            or catalog.getTable(table).description != load.id
        ):
            self._declare(name, load)
            if name == "patents":
                catalog.recoverPartitions(table)
        catalog.refreshTable(table)
        if name == "relationships" and load.has_hot_patent:
            return self._bridge_files()
        return self.spark.table(table).select(*CLEAN_SCHEMAS[name].names)

    def tables(self) -> dict[str, DataFrame]:
        """Return the four tables from the latest load, first recreating any missing or stale catalog entries."""
        if files.exists(self.spark, self._manifest):
            load = _LoadManifest(
                **json.loads(files.read_text(self.spark, self._manifest))
            )
            if load.complete:
                self._create_database()
                return run_concurrently(
                    self.spark,
                    {
                        name: partial(self._open, name, load)
                        for name in WAREHOUSE_TABLES
                    },
                )
        raise FileNotFoundError(
            f"There is no completely loaded warehouse at {self.location}"
        )
