"""Best-fit packing of documents into training sequences, planned from a histogram of their lengths.

Best-fit decreasing treats chunks of equal length interchangeably (Ding et al., "Fewer truncations improve language
modeling", 2024), so it can run on counts (Krell et al., "Efficient sequence packing without cross-contamination",
2021). The plan's size then depends only on the sequence length. Each chunk is assigned a slot by its rank among the
chunks of the same length.
"""

import os
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from functools import cache
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patloom.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    concat_ranges,
    slices,
)
from patloom.llm.documents import select_id_and_text
from patloom.llm.lineup import with_prefix_sum
from patloom.llm.staging import stage
from patloom.llm.tokens import Encoder, default_tokenizer_path
from patloom.llm.workers import prepare_workers

_SLICE_BYTES = 512 << 10


class Layout(NamedTuple):
    """Identically packed sequences: ``contents`` lists ``(length, n_chunks)``, and ``free`` tokens remain in each."""

    free: int
    sequences: int
    contents: tuple[tuple[int, int], ...]

    def adding(self, length: int, n_chunks: int, n_sequences: int) -> "Layout":
        """Return a layout for ``n_sequences`` of these sequences, each with ``n_chunks`` more chunks of ``length``."""
        return Layout(
            self.free - length * n_chunks,
            n_sequences,
            (*self.contents, (length, n_chunks)),
        )


def plan_layouts(histogram: Mapping[int, int], capacity: int) -> list[Layout]:
    """Run best-fit decreasing on a ``histogram`` that maps chunk lengths to counts.

    The best-fitting sequence remains the best fit until it has no room for another chunk of that length, so whole
    layouts are filled at once. Each length adds at most two layouts.
    """
    layouts: list[Layout] = []
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            layout_idx = bisect_left(layouts, (length,))
            fits_existing = layout_idx < len(layouts)
            best_fit = (
                layouts.pop(layout_idx)
                if fits_existing
                else Layout(capacity, remaining, ())
            )
            chunks_per_seq = min(best_fit.free // length, remaining)
            n_filled = min(best_fit.sequences, remaining // chunks_per_seq)
            insort(layouts, best_fit.adding(length, chunks_per_seq, n_filled))
            if fits_existing and n_filled < best_fit.sequences:
                insort(
                    layouts, best_fit._replace(sequences=best_fit.sequences - n_filled)
                )
            remaining -= chunks_per_seq * n_filled
    return layouts


def _build_slot_ranges(layouts: list[Layout]) -> pa.Table:
    """Return one row per layout and chunk length, with its rank range and the position of its first slot."""
    columns = [
        "length",
        "first_rank",
        "end_rank",
        "each",
        "first_sequence",
        "first_offset",
    ]
    slot_ranges = []
    next_rank = Counter()
    sequence_id = 0
    for layout in layouts:
        offset = 0
        for length, chunks_per_seq in layout.contents:
            end_rank = next_rank[length] + chunks_per_seq * layout.sequences
            slot_ranges.append(
                dict(
                    zip(
                        columns,
                        (
                            length,
                            next_rank[length],
                            end_rank,
                            chunks_per_seq,
                            sequence_id,
                            offset,
                        ),
                    )
                )
            )
            next_rank[length], offset = end_rank, offset + length * chunks_per_seq
        sequence_id += layout.sequences
    return pa.Table.from_pylist(
        slot_ranges, pa.schema(dict.fromkeys(columns, pa.int64()))
    )


def _chunk_batch(
    batch: pa.RecordBatch, encoder: Encoder, capacity: int, eos_id: int
) -> pa.RecordBatch:
    token_ids, offsets = encoder.encode(batch["text"])
    token_ids = np.insert(token_ids, offsets[1:], eos_id)
    doc_lengths = np.diff(offsets) + 1
    n_chunks = -(-doc_lengths // capacity)
    doc_idx = np.repeat(np.arange(len(doc_lengths)), n_chunks)
    chunk_idx = concat_ranges(np.zeros_like(n_chunks), n_chunks)
    end = doc_lengths[doc_idx] - (n_chunks[doc_idx] - 1 - chunk_idx) * capacity
    start = np.maximum(end - capacity, 0)
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(doc_idx),
            "piece": chunk_idx.astype(np.int32),
            "start": start,
            "length": end - start,
            "token_ids": to_binary_array(token_ids, lengths_to_offsets(end - start)),
        }
    )


def chunk_documents(
    docs: DataFrame, tokenizer_path: str, capacity: int, eos_id: int
) -> DataFrame:
    """Tokenize documents into chunks of at most ``capacity`` tokens. Only the driver needs the tokenizer file."""
    prepare_workers(docs.sparkSession)
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text("utf-8")
    )

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Spark already runs a task on every core, and extra tokenizer threads would increase memory usage.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        get_encoder = cache(lambda: Encoder(tokenizer_broadcast.value))
        return (
            _chunk_batch(batch, get_encoder(), capacity, eos_id)
            for batch in slices(batches, _SLICE_BYTES)
        )

    return select_id_and_text(docs).mapInArrow(
        chunk_batches,
        "doc_id long, piece int, start long, length long, token_ids binary",
    )


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = 2048,
    eos_id: int = 0,
) -> DataFrame:
    """Pack all tokens of ``docs`` into sequences of at most ``capacity`` tokens using best-fit decreasing.

    A document is its token ids followed by ``eos_id``, so an empty or null text yields just that token. Only
    documents longer than ``capacity`` are split, and every chunk but the first is full. Every row is packed,
    including duplicates; ``doc_id`` is only a label and may be null. Chunks of equal length are assigned to slots
    in hash order, which does not depend on partitioning.

    Returns per chunk: ``doc_id``, ``piece`` (zero-based index), ``start`` (token offset in the document), ``length``,
    ``token_ids`` (little-endian uint32), ``sequence_id`` and ``offset`` (contiguous from 0 within the sequence).
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    chunks = chunk_documents(
        docs, tokenizer_path or default_tokenizer_path(), capacity, eos_id
    )
    chunks = stage(
        chunks.withColumn("draw", F.xxhash64("doc_id", "piece", "token_ids")), "pieces"
    )

    # The histogram has at most ``capacity`` rows, and the plan has fewer than 2 * capacity * sqrt(2 * capacity).
    histogram = dict(chunks.groupBy("length").count().collect())
    slot_ranges = F.broadcast(
        docs.sparkSession.createDataFrame(
            _build_slot_ranges(plan_layouts(histogram, capacity))
        )
    )

    ranked_chunks = with_prefix_sum(chunks, "length", F.lit(1))
    assigned_chunks = ranked_chunks.join(slot_ranges, "length").filter(
        "first_rank <= before AND before < end_rank"
    )
    return assigned_chunks.select(
        "doc_id",
        "piece",
        "start",
        "length",
        "token_ids",
        F.expr("first_sequence + (before - first_rank) DIV each").alias("sequence_id"),
        F.expr("first_offset + (before - first_rank) % each * length").alias("offset"),
    )


def assemble_sequences(chunks: DataFrame) -> DataFrame:
    """Concatenate chunks into ``sequence_id, token_ids, doc_ids, offsets``. The offsets mark attention boundaries."""
    sorted_chunks = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "token_ids"))
    )
    token_ids = F.aggregate(
        "parts.token_ids", F.lit(b""), lambda acc, chunk: F.concat(acc, chunk)
    )
    return (
        chunks.groupBy("sequence_id")
        .agg(sorted_chunks.alias("parts"))
        .select("sequence_id", token_ids, "parts.doc_id", "parts.offset")
        .toDF("sequence_id", "token_ids", "doc_ids", "offsets")
    )
