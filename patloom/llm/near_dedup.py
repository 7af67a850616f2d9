"""Near-duplicate detection with MinHash LSH. Candidates are pruned by a Bayesian test and verified on exact sets.

Candidate pairs are never materialized. Each LSH bucket is assigned to its most central text, the *pivot*, and all
buckets of a pivot form a *candidate group*. A text is sent to each of its groups once, with a bitmask of its bands. A
task compares the members that share a band, skips those already connected, and emits at most one edge per member.

Large candidate groups are split into slices. Each slice is first compared internally and with the pivot, which
connects a duplicate cluster of any size in linear time. Texts that only share boilerplate are then filtered out,
because they have too many unique shingles. Only the members still outside the largest component are compared with
every slice. As a result, bucket sizes are not capped, and no candidate pair that could change a component is skipped.
"""

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patloom.graph.components import connected_components
from patloom.llm.arrays import Words, flatten_bytes, slices
from patloom.llm.documents import address, filter_by_address, text_or_empty
from patloom.llm.minhash import NUM_HASHES, SIGNATURE_SCHEMA, ShingleSets, Similarity
from patloom.llm.staging import stage
from patloom.llm.workers import prepare_workers
from patloom.operators.skew import HotKeys, lookup
from patloom.storage.scratch import Scratch

_SLICE_BYTES = 2 << 20

# Per-member overhead added to the text size when sizing slices. Also bounds the pair count in a tile of short texts.
_MEMBER_BYTES = 4096


def _select_address_and_text(docs: DataFrame) -> DataFrame:
    return docs.select(
        address().alias("address"), F.make_valid_utf8(text_or_empty()).alias("text")
    )


def _compute_signatures(docs: DataFrame, similarity: Similarity) -> DataFrame:
    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, _SLICE_BYTES):
            yield pa.record_batch(
                {"address": batch["address"], **similarity.sign(batch["text"])}
            )

    return _select_address_and_text(docs).mapInArrow(
        hash_batches, f"address struct<doc_id: long, variant: long>, {SIGNATURE_SCHEMA}"
    )


def _first_address() -> Column:
    """Return an aggregate that selects the ``address`` with the smallest id, ordering null ids last."""
    return F.min_by("address", F.struct(F.isnull("address.doc_id"), "address")).alias(
        "address"
    )


def _distinct_texts(signatures: DataFrame) -> DataFrame:
    """Deduplicate by word sequence and assign ``node`` ids, so that exact duplicates are compared only once."""
    signature_aggs = (
        F.first(name).alias(name) for name in ("n_bytes", "sketch", "bands")
    )
    texts = (
        signatures.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(_first_address(), *signature_aggs)
    )
    return texts.withColumn("node", F.monotonically_increasing_id())


def _find_candidate_groups(texts: DataFrame, scratch: Scratch) -> DataFrame:
    """Return ``pivot, node, bits, n_bytes`` for the texts that share a bucket with another text.

    A text's centrality is the total size of its shared buckets, which favours an original over its edited copies.
    """
    bands = texts.select(
        "node", "n_bytes", F.posexplode("bands").alias("band", "bucket")
    )
    bucket_sizes = stage(
        bands.groupBy("bucket").count().filter("count > 1"), "buckets", scratch
    )
    scored_bands = lookup(bands, bucket_sizes, "bucket").withColumn(
        "centrality", F.sum("count").over(Window.partitionBy("node"))
    )
    scored_bands = stage(scored_bands, "rated", scratch)
    pivots = scored_bands.groupBy("bucket").agg(
        F.max(F.struct("centrality", "node"))["node"].alias("pivot")
    )
    members = lookup(scored_bands, stage(pivots, "pivots", scratch), "bucket").groupBy(
        "pivot", "node", "n_bytes"
    )
    return members.agg(F.expr("bit_or(shiftleft(1L, band))").alias("bits"))


def loners(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Return the ``node`` of each ``text`` that has too many unique shingles to be a near duplicate of another.

    Shingles are compared by hash. A collision can only make a shingle appear shared, so no text is wrongly excluded.
    """

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, _SLICE_BYTES):
            shingle_sets = similarity.hashed_sets(
                Words.split(pc.ascii_lower(batch["text"]))
            )
            row_idx = np.repeat(
                np.arange(len(shingle_sets)), list(map(len, shingle_sets))
            )
            max_unique = np.array(
                [similarity.spare_shingles(len(shingles)) for shingles in shingle_sets]
            )
            columns = [
                batch["node"].take(row_idx),
                max_unique[row_idx],
                np.concatenate(shingle_sets).view(np.int64),
            ]
            yield pa.record_batch(columns, names=["node", "spare", "shingle"])

    shingles = texts.select("node", "text").mapInArrow(
        explode_shingles, "node long, spare long, shingle long"
    )
    shingle_counts = shingles.groupBy("shingle").agg(
        F.count("*").alias("n"), *(F.max(c).alias(c) for c in ("node", "spare"))
    )
    return (
        shingle_counts.filter("n = 1")
        .groupBy("node", "spare")
        .count()
        .filter("count > spare")
        .select("node")
    )


def _link_tile(tile: pa.Table, similarity: Similarity) -> pa.Table:
    """Compare a tile's query rows (``asks``) with its candidates (``answers``) and return edges between labels."""
    initial_labels = tile["label"].to_numpy()
    band_masks = tile["bits"].to_numpy()
    labels = initial_labels.copy()
    is_pending = tile["answers"].to_numpy().copy()
    sketches = flatten_bytes(tile["sketch"].combine_chunks())[0].reshape(-1, NUM_HASHES)
    get_shingle_sets = cache(
        lambda: ShingleSets(tile["text"].combine_chunks(), similarity.shingle_words)
    )
    for query_idx in np.flatnonzero(tile["asks"].to_numpy()):
        is_pending[query_idx] = False
        candidates = np.flatnonzero(
            is_pending
            & (band_masks & band_masks[query_idx] != 0)
            & (labels != labels[query_idx])
        )
        for candidate in similarity.survivors(sketches, query_idx, candidates):
            if labels[candidate] != labels[query_idx] and similarity.accepts(
                *get_shingle_sets().overlap(query_idx, candidate)
            ):
                min_label, max_label = sorted((labels[query_idx], labels[candidate]))
                labels[labels == max_label] = min_label
    is_relabelled = labels != initial_labels
    return pa.table(
        {"node": initial_labels[is_relabelled], "neighbour": labels[is_relabelled]}
    )


class _TileLinker:
    """Links the near duplicates in every candidate group, one tile at a time."""

    def __init__(
        self,
        docs: DataFrame,
        hot_addresses: HotKeys,
        texts: DataFrame,
        similarity: Similarity,
        slice_bytes: int,
        scratch: Scratch,
    ):
        self._similarity = similarity
        self._scratch = scratch
        self._n_slices = F.ceil(F.sum(F.col("n_bytes") + _MEMBER_BYTES) / slice_bytes)
        self._members = stage(
            _find_candidate_groups(texts, scratch), "members", scratch
        )
        self._pivots = HotKeys(self._members, "pivot")
        self._sizes = stage(
            self._members.groupBy("pivot").agg(self._n_slices.alias("slices")),
            "sizes",
            scratch,
        )
        candidates = texts.select("node", "address", "sketch").join(
            self._members.select("node").distinct(), "node"
        )
        # Duplicate rows differ only in their input partition id, so it is safe to keep any one of them.
        doc_texts = _select_address_and_text(docs).withColumn(
            "reader", F.spark_partition_id()
        )
        contents = (
            hot_addresses.lookup(doc_texts, candidates)
            .select("node", "sketch", "text")
            .dropDuplicates(["node"])
        )
        self._contents = stage(contents, "candidates", scratch)

    def _connect(self, tiles: DataFrame) -> DataFrame:
        """Return the connected components (``node, component``) of the labels linked within ``tiles``."""
        similarity = self._similarity
        grouped_tiles = lookup(tiles, self._contents, "node").groupBy(
            "pivot", "row", "column"
        )
        edges = grouped_tiles.applyInArrow(
            lambda tile: _link_tile(tile, similarity), "node long, neighbour long"
        )
        return stage(
            connected_components(stage(edges, "links", self._scratch)),
            "components",
            self._scratch,
        )

    def _within_slices(self) -> DataFrame:
        """Build one tile per slice. The pivot is replicated to every slice, so that components can span slices."""
        hashed_slice = F.expr("array(pmod(xxhash64(pivot, node), slices))")
        all_slices = F.expr("sequence(0L, slices - 1)")
        slice_idx = F.explode(
            F.when(F.col("node") == F.col("pivot"), all_slices).otherwise(hashed_slice)
        )
        tiles = self._pivots.lookup(self._members, self._sizes).withColumn(
            "column", slice_idx
        )
        return tiles.withColumns(
            {
                "row": F.lit(0),
                "label": F.col("node"),
                "asks": F.lit(True),
                "answers": F.lit(True),
            }
        )

    def _across_slices(self, members: DataFrame) -> DataFrame:
        """Build tiles pairing each slice of ``members`` outside a group's largest component with all its slices."""
        component_sizes = members.groupBy("pivot", "label").count()
        largest_components = component_sizes.groupBy("pivot").agg(
            F.max(F.struct("count", "label"))["label"].alias("main")
        )
        unmerged = stage(
            self._pivots.lookup(members, largest_components).filter("label != main"),
            "outsiders",
            self._scratch,
        )
        tile_row_counts = stage(
            unmerged.groupBy("pivot").agg(self._n_slices.alias("rows")),
            "rows",
            self._scratch,
        )

        def assign_tiles(df: DataFrame, *tile_exprs: str) -> DataFrame:
            return self._pivots.lookup(df, tile_row_counts).selectExpr(
                "pivot", "node", "bits", "label", *tile_exprs
            )

        queries = assign_tiles(
            unmerged,
            "pmod(xxhash64(node), rows) AS row",
            "explode(sequence(0L, slices - 1)) AS column",
        )
        candidates = assign_tiles(
            members,
            "explode(sequence(0L, rows - 1)) AS row",
            "pmod(xxhash64(node), slices) AS column",
        )
        tiles = queries.withColumn("asks", F.lit(True)).unionByName(
            candidates.withColumn("asks", F.lit(False))
        )
        return tiles.withColumn("answers", ~F.col("asks"))

    def label(self, nodes: DataFrame) -> DataFrame:
        """Add a ``label`` column that identifies the connected component of each ``node``."""

        def relabel(labelled: DataFrame, components: DataFrame) -> DataFrame:
            joined = lookup(
                labelled, components.withColumnRenamed("node", "label"), "label", "left"
            )
            relabelled = joined.withColumn(
                "label", F.coalesce("component", "label")
            ).drop("component")
            return stage(relabelled, "labels", self._scratch)

        components = self._connect(self._within_slices())
        nodes = relabel(nodes.withColumn("label", F.col("node")), components)
        multi_slice_groups = self._sizes.filter("slices > 1")
        if multi_slice_groups.isEmpty():
            return nodes
        members = self._pivots.lookup(self._members, multi_slice_groups)
        isolated_nodes = loners(
            self._contents.join(members.select("node").distinct(), "node"),
            self._similarity,
        )
        members = members.join(
            stage(isolated_nodes, "loners", self._scratch), "node", "left_anti"
        )
        members = relabel(members.withColumn("label", F.col("node")), components)
        return relabel(nodes, self._connect(self._across_slices(members)))


def near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    slice_bytes: int = _SLICE_BYTES,
) -> DataFrame:
    """Group documents into connected components of near duplicates.

    Returns per row: ``address``, ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in its component) and
    ``kept`` (whether it is the document with that id). Null ids sort last, and duplicate rows get the same result. A
    text shorter than one shingle uses its whole word sequence as its only shingle. A text that is null or has no
    words is never linked. ``slice_bytes`` limits how much a task compares at once and does not affect the result.
    """
    prepare_workers(docs.sparkSession)
    with Scratch(docs.sparkSession) as scratch:
        signatures = stage(_compute_signatures(docs, similarity), "signatures", scratch)
        texts = stage(_distinct_texts(signatures), "texts", scratch)
        linker = _TileLinker(
            docs,
            HotKeys(signatures, "address"),
            texts,
            similarity,
            slice_bytes,
            scratch,
        )
        labelled = linker.label(texts.select("node", "digest", "address"))
        canonical_docs = labelled.groupBy("label").agg(_first_address().alias("keeper"))
        canonical_by_digest = lookup(labelled, canonical_docs, "label").select(
            "digest", "keeper"
        )
        # Include the row index from the staged files so that even identical rows can be distributed across tasks.
        rows = signatures.select(
            "address", "n_shingles", "digest", "_metadata.row_index"
        )
        rows = lookup(rows, canonical_by_digest, "digest", "left")
        result = rows.withColumn("keeper", F.coalesce("keeper", "address")).selectExpr(
            "address",
            "address.doc_id",
            "n_shingles",
            "keeper.doc_id AS component_id",
            "address = keeper AS kept",
        )
        return stage(result, "near-duplicates")


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Deduplicate ``docs``, keeping the row with the smallest id in each near-duplicate group unchanged."""
    return filter_by_address(docs, near_duplicates(docs, similarity).filter("kept"))
