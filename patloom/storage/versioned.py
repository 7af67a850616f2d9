"""Incrementally updated, merge-on-read tables on plain Parquet.

An update writes only the changed rows to a versioned folder, and reads return the latest version of each key. Folders
are hash-bucketed and sorted by the table's first column, so a key lookup scans only the matching buckets. A folder is
committed by writing its manifest, which lists the parts of each bucket as of that version. An interrupted update is
therefore invisible to readers, and retrying it with the same version overwrites it. When a bucket accumulates many
parts, its newer parts are compacted without rewriting any other bucket.
"""

import json
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from patloom.operators.conform import empty_table
from patloom.operators.dedupe import Keys, keep_last, key_list
from patloom.operators.skew import lookup
from patloom.schemas import INT, LONG, schema_of
from patloom.session import shuffle_partitions
from patloom.storage import files
from patloom.storage.scratch import Scratch

UPDATES_PER_BUCKET = 24

_MANIFEST = "_manifest.json"
_FOLDER = re.compile(r"([0-9]{10})-([0-9]{3})")

# Maps each non-empty bucket to its parts, oldest first, as (folder name, row count) pairs.
PartsByBucket = dict[int, list[tuple[str, int]]]


def _count_parts_to_compact(parts: list[tuple[str, int]]) -> int:
    """Return how many of a bucket's newest parts to compact.

    Start with the newest half, then add older parts while each is no larger than the total already selected. A large
    part is thus rewritten only after at least as many newer rows have accumulated.
    """
    count = max(len(parts) // 2, 2)
    while count < len(parts) and parts[-count - 1][1] <= sum(
        row_count for _, row_count in parts[-count:]
    ):
        count += 1
    return count


class VersionedTable:
    """A versioned, keyed table at ``location``. Without ``keys`` it is append-only.

    ``buckets`` is fixed on the first write and defaults to the session's number of shuffle partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType,
        keys: Keys = (),
        buckets: int | None = None,
    ):
        self.spark = spark
        self.location = str(location)
        self.schema = schema
        self.keys = key_list(keys)
        self._lead = schema.names[0]
        self._initial_buckets = buckets or shuffle_partitions(spark)
        self._written: set[str] = set()

    def _folders(self) -> list[str]:
        return [
            name
            for name in files.list_names(self.spark, self.location)
            if _FOLDER.fullmatch(name)
        ]

    def _latest(self, before: int | None = None) -> str | None:
        """Return the name of the latest committed folder, if any."""
        candidates = (
            name
            for name in reversed(self._folders())
            if before is None or name < f"{before:010d}"
        )
        return next(
            (
                name
                for name in candidates
                if files.exists(self.spark, self._path(name, _MANIFEST))
            ),
            None,
        )

    def _path(self, *names: str) -> str:
        return files.join(self.location, *names)

    def _manifest(self, before: int | None = None) -> tuple[int, PartsByBucket]:
        """Return the bucket count and each bucket's parts from the latest manifest."""
        if (name := self._latest(before)) is None:
            return self._initial_buckets, {}
        manifest = json.loads(files.read_text(self.spark, self._path(name, _MANIFEST)))
        return manifest["buckets"], {
            int(bucket): parts for bucket, parts in manifest["parts"].items()
        }

    def _bucket(self, buckets: int) -> Column:
        return F.pmod(F.xxhash64(self._lead), F.lit(buckets)).cast("int")

    def _scan(self, snapshot: PartsByBucket, span: slice) -> DataFrame:
        schema = StructType([*self.schema, *schema_of(_version=LONG)])
        paths = [
            self._path(name, f"bucket={bucket}")
            for bucket, parts in snapshot.items()
            for name, _ in parts[span]
        ]
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else empty_table(self.spark, schema)
        )

    def _combine(self, snapshot: PartsByBucket, filter_fn=lambda df: df) -> DataFrame:
        """Return the latest row per key in the given parts.

        Only the updates are shuffled. Superseded keys are removed from the base parts with an anti join.
        """
        if not self.keys or all(len(parts) == 1 for parts in snapshot.values()):
            return filter_fn(self._scan(snapshot, slice(None))).drop("_version")
        base_df = filter_fn(self._scan(snapshot, slice(1)))
        updates_df = filter_fn(self._scan(snapshot, slice(1, None)))
        unchanged_df = base_df.join(
            updates_df.select(*self.keys), self.keys, "left_anti"
        )
        return (
            keep_last(updates_df, self.keys, "_version")
            .unionByName(unchanged_df)
            .drop("_version")
        )

    def _write(
        self,
        version: int,
        step: int,
        df: DataFrame,
        buckets: int,
        retained_parts: PartsByBucket,
    ) -> DataFrame:
        """Write ``df`` as the newest part of each affected bucket and commit it on top of ``retained_parts``."""
        name = f"{version:010d}-{step:03d}"
        bucketed_df = df.withColumns(
            {"_version": F.lit(version).cast("long"), "bucket": self._bucket(buckets)}
        )
        writer = (
            bucketed_df.hint("rebalance", "bucket")
            .sortWithinPartitions("bucket", self._lead)
            .write
        )
        writer.option("partitionOverwriteMode", "static").parquet(
            self._path(name), "overwrite", "bucket"
        )
        self._written.add(name)

        written_df = self.spark.read.schema(
            StructType([*df.schema, *schema_of(bucket=INT)])
        ).parquet(self._path(name))
        counts = written_df.groupBy("bucket").count().collect()
        parts = retained_parts | {
            bucket: [*retained_parts.get(bucket, []), (name, count)]
            for bucket, count in counts
        }
        files.write_text(
            self.spark,
            self._path(name, _MANIFEST),
            json.dumps({"buckets": buckets, "parts": parts}),
        )
        return written_df.drop("bucket")

    def next_version(self) -> int:
        """Return the latest committed version plus one, or 0 for a new table."""
        latest = self._latest()
        return int(_FOLDER.fullmatch(latest)[1]) + 1 if latest else 0

    def read(
        self, before: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the current snapshot, or the snapshot preceding version ``before``.

        ``matching`` filters the result with a semi join. It must contain the table's first column, may contain others,
        and is evaluated several times. The scan is pruned to its buckets and to the row groups within its key range.
        """
        buckets, snapshot = self._manifest(before)
        if matching is None or not snapshot:
            return self._combine(snapshot)
        key = F.col(self._lead)
        bucket_ids, low, high = matching.agg(
            F.collect_set(self._bucket(buckets)), F.min(key), F.max(key)
        ).first()

        def filter_by_keys(df: DataFrame) -> DataFrame:
            matched_df = lookup(
                df.filter(key.between(low, high)),
                matching.distinct(),
                matching.columns,
                "left_semi",
            )
            return matched_df.select(*df.columns)

        return self._combine(
            {bucket: snapshot[bucket] for bucket in bucket_ids if bucket in snapshot},
            filter_by_keys,
        )

    def write(self, version: int, updates_df: DataFrame) -> DataFrame:
        """Commit ``updates_df``, which must be unique by key, as ``version`` and return the written rows."""
        return self._write(version, 0, updates_df, *self._manifest(version))

    def replace(self, version: int, df: DataFrame) -> DataFrame:
        """Commit ``df`` as the table's full contents at ``version`` and return the written rows."""
        return self._write(version, 0, df, self._initial_buckets, {})

    def merge(
        self,
        version: int,
        source_df: DataFrame,
        by: Sequence[str],
        lowest: bool = False,
        remember: Sequence[str] = (),
    ) -> DataFrame:
        """Upsert ``source_df``, which must be unique by key, and return the inserted and updated rows.

        An existing row is replaced only if the source row's ``by`` columns are greater, or smaller with ``lowest``.
        The result has a ``previous`` struct with the replaced row's ``by`` and ``remember`` columns, null for inserts.
        """
        with Scratch(self.spark) as scratch:
            if self._latest(version):
                source_df = scratch.materialize(source_df, "incoming")
            target_df = self.read(version, matching=source_df.select(*self.keys))
            previous_df = target_df.select(
                *self.keys, F.struct(*by, *remember).alias("previous")
            )
            new = F.struct(*by)
            old = F.struct(*(F.col("previous")[name].alias(name) for name in by))
            should_upsert = F.col("previous").isNull() | (
                new < old if lowest else new > old
            )
            return self.write(
                version,
                source_df.join(previous_df, self.keys, "left").filter(should_upsert),
            )

    def compact(self, min_updates: int = UPDATES_PER_BUCKET) -> None:
        """Compact the newer parts of each bucket that has at least ``min_updates`` parts on top of its base part."""
        buckets, snapshot = self._manifest()
        plan = {
            b: _count_parts_to_compact(parts)
            for b, parts in snapshot.items()
            if len(parts) > max(min_updates, 1)
        }
        if plan:
            version, step = map(int, _FOLDER.fullmatch(self._latest()).groups())
            compacted_df = self._combine(
                {b: snapshot[b][-count:] for b, count in plan.items()}
            )
            retained_parts = snapshot | {
                b: snapshot[b][:-count] for b, count in plan.items()
            }
            self._write(version, step + 1, compacted_df, buckets, retained_parts)

    def _unused(self, names: Iterable[str]) -> list[str]:
        latest_version = self.next_version() - 1
        cutoff = self._latest(latest_version) or ""
        referenced = {
            name
            for parts in self._manifest(latest_version)[1].values()
            for name, _ in parts
        }
        return sorted(
            name for name in names if name < cutoff and name not in referenced
        )

    def superseded(self) -> list[str]:
        """List folders that a retention job can delete: neither readers nor a retry of the last update need them."""
        return [self._path(name) for name in self._unused(self._folders())]

    def prune(self) -> None:
        """Delete superseded folders written by this instance, so they do not accumulate while streaming."""
        for name in self._unused(self._written):
            file_system, hadoop_path = files.resolve_path(self.spark, self._path(name))
            file_system.delete(hadoop_path, True)
            self._written.remove(name)
