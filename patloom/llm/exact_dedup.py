"""Exact deduplication by deterministic naming (based on Karp, Miller and Rosenberg, 1972).

Texts are split into fixed-size blocks, which are sorted to give equal blocks the same integer ID (the ``name`` column).
Adjacent IDs are then paired and assigned IDs in the same way, level by level, until each document has a single ID. IDs
come from comparing the actual bytes, so two documents get the same level and ID if and only if their texts are equal.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patloom.llm.arrays import to_binary_array, flatten_bytes, concat_ranges, slices
from patloom.llm.documents import address, filter_by_address, text_or_empty
from patloom.llm.staging import stage
from patloom.llm.workers import prepare_workers
from patloom.operators.conform import union_with_label
from patloom.operators.skew import lookup
from patloom.storage.scratch import Scratch

_SLICE_BYTES = 4 << 20
_IDS_PER_PARTITION = 1 << 40
_POSITION_COLUMNS = ["doc_id", "variant", "place", "width", "copies"]
_POSITION_SCHEMA = ", ".join(f"{name} long" for name in _POSITION_COLUMNS)
_SYMBOL_ID_SCHEMA = f"{_POSITION_SCHEMA}, name long, border binary"


def count_repeats(batch: pa.RecordBatch) -> tuple[pa.RecordBatch, np.ndarray]:
    """Deduplicate a batch on ``doc_id, variant`` to reduce shuffle volume. Return the rows and their counts."""
    doc_ids = batch["doc_id"]
    keys = np.column_stack(
        [doc_ids.is_null().cast(pa.int64()), doc_ids.fill_null(0), batch["variant"]]
    )
    _, first_indices, counts = np.unique(
        keys, axis=0, return_index=True, return_counts=True
    )
    return (
        batch if len(first_indices) == len(batch) else batch.take(first_indices)
    ), counts


def _split_into_blocks(docs: DataFrame, block_bytes: int) -> DataFrame:
    """Return one row per block, with its bytes (``symbol``), index (``place``) and document's block count (``width``).

    An empty text produces one block.
    """

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, counts in map(count_repeats, slices(batches, _SLICE_BYTES)):
            data, offsets = flatten_bytes(batch["text"])
            n_blocks = np.maximum(-(-np.diff(offsets) // block_bytes), 1)
            row = np.repeat(np.arange(len(n_blocks)), n_blocks)
            block_idx = concat_ranges(np.zeros_like(n_blocks), n_blocks)
            symbols = to_binary_array(
                data, np.append(offsets[row] + block_idx * block_bytes, len(data))
            )
            columns = [
                batch["doc_id"].take(row),
                batch["variant"].take(row),
                block_idx,
                n_blocks[row],
                counts[row],
            ]
            yield pa.record_batch(
                [*columns, symbols], names=[*_POSITION_COLUMNS, "symbol"]
            )

    texts_df = docs.select(
        address().alias("address"), text_or_empty().cast("binary").alias("text")
    )
    return texts_df.select("address.*", "text").mapInArrow(
        split_batches, f"{_POSITION_SCHEMA}, symbol binary"
    )


def _pairs(symbol_ids_df: DataFrame) -> DataFrame:
    """Build the next level by merging each pair of adjacent IDs into one ``symbol``. An unpaired last ID is kept."""
    is_left = F.col("place") % 2 == 0
    left_id = F.max(F.when(is_left, F.col("name")))
    right_id = F.max(F.when(~is_left, F.col("name")))
    pairs_df = symbol_ids_df.groupBy(
        "doc_id", "variant", F.expr("place DIV 2").alias("pair")
    ).agg(
        F.expr("(max(width) + 1) DIV 2").alias("width"),
        F.sum(F.when(is_left, F.col("copies"))).alias("copies"),
        F.concat_ws(" ", left_id, right_id).cast("binary").alias("symbol"),
    )
    return pairs_df.withColumnRenamed("pair", "place")


def _assign_run_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Assign an ID to each run of equal symbols in a sorted partition.

    Runs with the partition's first or last hash (``route``) may continue in other partitions, so they are also
    emitted as boundary rows, with the symbol in ``border``.
    """
    last_id, last_symbol, first_hash = (
        TaskContext.get().partitionId() * _IDS_PER_PARTITION,
        None,
        None,
    )
    boundary_runs: dict[int, dict[int, bytes]] = {}
    for batch in filter(len, batches):
        symbols, hashes = batch["symbol"], batch["route"].to_numpy()
        is_changed = pc.not_equal(symbols[1:], symbols[:-1]).to_numpy(
            zero_copy_only=False
        )
        is_run_start = np.concatenate([[symbols[0].as_py() != last_symbol], is_changed])
        run_ids = last_id + np.cumsum(is_run_start)
        last_id = run_ids[-1]
        last_symbol = symbols[-1].as_py()
        first_hash = hashes[0] if first_hash is None else first_hash
        boundary_runs = {
            key: boundary_runs.get(key, {}) for key in (first_hash, hashes[-1])
        }
        for row in np.flatnonzero(is_run_start & np.isin(hashes, list(boundary_runs))):
            boundary_runs[hashes[row]][int(run_ids[row])] = symbols[row].as_py()
        output = batch.select(_POSITION_COLUMNS).append_column(
            "name", pa.array(run_ids)
        )
        output = output.append_column("border", pa.nulls(len(batch), pa.binary()))
        yield output
    for runs in boundary_runs.values():
        yield pa.RecordBatch.from_pylist(
            [{"name": run_id, "border": symbol} for run_id, symbol in runs.items()],
            output.schema,
        )


def _assign_symbol_ids(symbols_df: DataFrame, scratch: Scratch) -> DataFrame:
    """Replace each ``symbol`` with an ID (``name``) that two symbols share if and only if they are equal.

    The hash is used only for partitioning and sorting, which keeps the range partitioner's sample small. The range
    key also includes the document, so a very frequent symbol spans several partitions. Its IDs are reconciled by
    comparing the symbols at partition boundaries, which cover at most two hashes per partition for any input.
    """
    partitioned_df = symbols_df.withColumn(
        "route", F.xxhash64("symbol")
    ).repartitionByRange("route", "doc_id", "place")
    run_ids_df = stage(
        partitioned_df.sortWithinPartitions("route", "symbol").mapInArrow(
            _assign_run_ids, _SYMBOL_ID_SCHEMA
        ),
        "names",
        scratch,
    )
    boundary_df = (
        run_ids_df.filter("border IS NOT NULL")
        .groupBy("border")
        .agg(F.collect_list("name").alias("names"))
    )
    id_mapping_df = boundary_df.select(
        F.explode("names").alias("name"), F.array_min("names").alias("agreed")
    )
    joined_df = run_ids_df.filter("place IS NOT NULL").join(
        F.broadcast(id_mapping_df), "name", "left"
    )
    return joined_df.select(
        *_POSITION_COLUMNS, F.coalesce("agreed", "name").alias("name")
    )


def assign_content_ids(docs: DataFrame, block_bytes: int = 4096) -> DataFrame:
    """Return ``address, copies, level, name`` for each distinct document ID and text; ``copies`` is its row count.

    Two texts share ``level, name`` if and only if they are equal. A document leaves the recursion once it is reduced
    to a single ID, so the levels shrink geometrically and a very long text adds work only for its own blocks.
    """
    if block_bytes < 1:
        raise ValueError("block_bytes must be positive")
    prepare_workers(docs.sparkSession)
    with Scratch(docs.sparkSession) as scratch:
        levels = [_assign_symbol_ids(_split_into_blocks(docs, block_bytes), scratch)]
        max_blocks = levels[0].agg(F.max("width")).first()[0] or 1
        for _ in range((max_blocks - 1).bit_length()):
            levels.append(
                _assign_symbol_ids(_pairs(levels[-1].filter("width > 1")), scratch)
            )
        roots_df = union_with_label("level", dict(enumerate(levels))).filter(
            "width = 1"
        )
        grouped = roots_df.groupBy(
            F.struct("doc_id", "variant").alias("address"), "level", "name"
        )
        return stage(grouped.agg(F.sum("copies").alias("copies")), "identities")


def exact_duplicates(docs: DataFrame, block_bytes: int = 4096) -> DataFrame:
    """Group documents whose texts are identical, byte for byte; null text is treated as empty.

    Returns ``address, doc_id, copies, keep_id, group_size, kept``. Rows with the same ID and text are collapsed into
    one row and counted in ``copies`` and ``group_size``. The largest ID in each group is kept. A null ID sorts
    lowest, so it is kept only if the group has no other ID.
    """
    content_ids_df = assign_content_ids(docs, block_bytes).withColumn(
        "doc_id", F.col("address.doc_id")
    )
    groups_df = content_ids_df.groupBy("level", "name").agg(
        F.max("doc_id").alias("keep_id"), F.sum("copies").alias("group_size")
    )
    joined_df = lookup(content_ids_df, stage(groups_df, "groups"), ["level", "name"])
    return joined_df.selectExpr(
        "address",
        "doc_id",
        "copies",
        "keep_id",
        "group_size",
        "doc_id <=> keep_id AS kept",
    )


def drop_exact_duplicates(docs: DataFrame, block_bytes: int = 4096) -> DataFrame:
    """Deduplicate ``docs`` by text, keeping the row with the largest ID."""
    return filter_by_address(docs, exact_duplicates(docs, block_bytes).filter("kept"))
