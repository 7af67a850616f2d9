"""Exact substring deduplication using suffix automata built from reference shards.

Matching the whole corpus against itself would be quadratic, so hashes of word windows first select the candidate
passages for each block of documents: the first occurrences of any text the block may duplicate. The most requested
passages form one shard, whose automaton is broadcast. The remaining passages are shuffled only to the blocks that
request them and are sharded there. Each document is then streamed in full through these automata, and only exact
word-for-word matches are removed.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patloom.llm.arrays import lengths_to_offsets, grams, concat_ranges, run_starts
from patloom.llm.automaton import SuffixAutomaton
from patloom.llm.documents import select_id_and_text
from patloom.llm.staging import stage
from patloom.llm.word_blocks import (
    BLOCK_BYTES,
    Block,
    NgramJoin,
    total_words,
    unpack_messages,
    build_word_blocks,
)
from patloom.operators.skew import LargeGroups
from patloom.storage.scratch import Scratch

# Corpus order is defined by document rank, then block number, then word offset within the block.
_WINDOW_DTYPE = np.dtype(
    [("key", "<u8"), ("rank", "<i8"), ("offset", "<u4"), ("recurs", "?")]
)
_ORIGIN_DTYPE = np.dtype([("block", "<i8"), ("offset", "<u4")])

_PASSES = 2
_PASSAGE_WINDOWS = 2048
_BROADCAST_READER_ID = -1

_PASSAGE_REQUEST_SCHEMA = "reader long, source long, start long, words long"
_CLEANED_SCHEMA = "doc_id long, n_words long, n_removed long, spans array<struct<start: long, end: long>>, kept_text string"


def _get_document_ranks(block: Block, offsets: np.ndarray) -> np.ndarray:
    """Return the document id at each offset, mapping null to the maximum int64 so that it sorts last."""
    ids = block.doc_ids.fill_null(np.iinfo(np.int64).max).to_numpy()
    return ids[np.searchsorted(block.words.bounds, offsets, "right") - 1]


def _distinct_windows(window: int, block: Block, key_filter: Callable) -> np.ndarray:
    starts = block.words.gram_starts(window)
    keys = grams(block.words.hashes(), window)[starts]
    mask = key_filter(keys)
    unique_keys, first_idx, counts = np.unique(
        keys[mask], return_index=True, return_counts=True
    )
    offsets = starts[mask][first_idx]
    return np.rec.fromarrays(
        [unique_keys, _get_document_ranks(block, offsets), offsets, counts > 1],
        dtype=_WINDOW_DTYPE,
    )


def _find_first_occurrences(
    windows: np.ndarray, blocks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of records that duplicate an earlier window, and the location of each first occurrence."""
    _, window_ids, block_counts = np.unique(
        windows["key"], return_inverse=True, return_counts=True
    )
    repeated_idx = np.flatnonzero((block_counts[window_ids] > 1) | windows["recurs"])
    sorted_idx = repeated_idx[
        np.lexsort(
            (
                blocks[repeated_idx],
                windows["rank"][repeated_idx],
                window_ids[repeated_idx],
            )
        )
    ]
    first_per_window = sorted_idx[run_starts(window_ids[sorted_idx])]
    first_idx = first_per_window[
        np.searchsorted(window_ids[first_per_window], window_ids[repeated_idx])
    ]
    is_duplicate = (first_idx != repeated_idx) | windows["recurs"][repeated_idx]
    first_idx = first_idx[is_duplicate]
    return repeated_idx[is_duplicate], np.rec.fromarrays(
        [blocks[first_idx], windows["offset"][first_idx]], dtype=_ORIGIN_DTYPE
    )


def _build_passage_requests(
    blocks: DataFrame, window: int, scratch: Scratch
) -> DataFrame:
    """Return each ``reader`` block's candidate passages as ``source`` block, ``start`` and length in ``words``."""

    def merge_windows(messages: pa.Table) -> pa.Table:
        origins = unpack_messages(messages, _ORIGIN_DTYPE)[1]
        origins = origins[np.lexsort((origins["offset"], origins["block"]))]
        source = origins["block"]
        offset = origins["offset"].astype(np.int64)
        # Split long passages at fixed boundaries so that different readers request identical chunks.
        breaks = (
            (np.diff(source) != 0)
            | (np.diff(offset) >= window)
            | (np.diff(offset // _PASSAGE_WINDOWS) != 0)
        )
        is_first = np.append(True, breaks)
        is_last = np.append(breaks, True)
        reader = np.full(is_first.sum(), messages["receiver"][0].as_py())
        lengths = offset[is_last] + window - offset[is_first]
        return pa.table(
            {
                "reader": reader,
                "source": source[is_first],
                "start": offset[is_first],
                "words": lengths,
            }
        )

    join = NgramJoin(
        _WINDOW_DTYPE, partial(_distinct_windows, window), _find_first_occurrences
    )
    origins = join.run(blocks, total_words(blocks), _PASSES, scratch)
    return stage(
        origins.groupBy("receiver").applyInArrow(
            merge_windows, _PASSAGE_REQUEST_SCHEMA
        ),
        "wanted",
        scratch,
    )


def _broadcast_hot_passages(
    requests: DataFrame, window: int, shard_words: int
) -> DataFrame:
    """Reassign the most requested passages, up to ``shard_words`` words in total, to the broadcast reader id."""
    passage_keys = ["source", "start", "words"]
    sort_order = [F.desc("count"), *passage_keys]
    top_passages = (
        requests.groupBy(passage_keys)
        .count()
        .filter("count > 1")
        .orderBy(sort_order)
        .limit(shard_words // window)
    )
    running_total = F.sum("words").over(Window.orderBy(sort_order))
    hot_passages = (
        top_passages.withColumn("so_far", running_total)
        .filter(F.col("so_far") <= shard_words)
        .select(passage_keys)
    )
    remaining_requests = requests.join(
        F.broadcast(hot_passages), passage_keys, "left_anti"
    )
    return remaining_requests.unionByName(
        hot_passages.withColumn("reader", F.lit(_BROADCAST_READER_ID))
    )


def _fetch_passages(blocks: DataFrame, requests: DataFrame) -> DataFrame:
    """Add the passage ``text`` and document ``rank`` to each request. Skewed source blocks are split across tasks."""

    def extract_passages(block_row: pa.Table, passages: pa.Table) -> pa.Table:
        block = Block.read(block_row)
        starts = passages["start"].to_numpy()
        lengths = passages["words"].to_numpy()
        texts = block.words.joined(
            concat_ranges(starts, lengths), lengths_to_offsets(lengths)
        )
        ranks = pa.array(_get_document_ranks(block, starts))
        return (
            passages.select(columns)
            .append_column("rank", ranks)
            .append_column("text", texts)
        )

    columns = requests.columns
    skew = LargeGroups(requests, "source")
    sources = blocks.withColumn("source", F.col("block"))
    keys = ["source"]
    if skew.slices is not None:
        sources = skew.repeat(sources, "slice")
        requests = skew.spread(requests, "slice")
        keys = ["source", "slice"]
    grouped = sources.groupBy(keys).cogroup(requests.groupBy(keys))
    return grouped.applyInArrow(
        extract_passages, f"{_PASSAGE_REQUEST_SCHEMA}, rank long, text string"
    )


class ReferenceShard:
    """A suffix automaton over passages sorted in corpus order, so that its first match is the earliest occurrence."""

    def __init__(self, passages: pa.Table):
        self._rank, self._source, self._start = (
            passages[name].to_numpy() for name in ("rank", "source", "start")
        )
        self._bounds = lengths_to_offsets(passages["words"].to_numpy() + 1)
        # Joining with two spaces inserts an empty sentinel word between passages, which no document can match.
        self._automaton = SuffixAutomaton(
            "  ".join(passages["text"].to_pylist()).split(" ")
        )

    @classmethod
    def split(cls, passages: pa.Table, shard_words: int) -> Iterator["ReferenceShard"]:
        """Lazily build shards, each with at most ``shard_words`` words plus one passage."""
        passages = passages.sort_by(
            [(name, "ascending") for name in ("rank", "source", "start")]
        )
        bounds = [
            *run_starts(
                lengths_to_offsets(passages["words"].to_numpy())[:-1] // shard_words
            ),
            len(passages),
        ]
        return (cls(passages[start:end]) for start, end in zip(bounds, bounds[1:]))

    def repeated_windows(
        self, block: Block, decoded_words: list[str], window: int
    ) -> np.ndarray:
        """Return the offsets of the block's windows that occur in this shard at an earlier corpus position."""
        bounds = block.words.bounds
        matches = np.fromiter(
            chain.from_iterable(self._automaton.matches(decoded_words, window)),
            np.int64,
        )
        starts, ref_starts = matches.reshape(-1, 2).T - (window - 1)
        in_one_document = (
            starts + window <= bounds[np.searchsorted(bounds, starts, "right")]
        )
        passage_idx = np.searchsorted(self._bounds, ref_starts, "right") - 1
        is_earlier = (
            self._start[passage_idx] + ref_starts - self._bounds[passage_idx] < starts
        )
        for ref_key, key in (
            (self._source[passage_idx], block.number),
            (self._rank[passage_idx], _get_document_ranks(block, starts)),
        ):
            is_earlier = np.where(ref_key == key, is_earlier, ref_key < key)
        return starts[in_one_document & is_earlier]


def _clean(block: Block, shards: Iterator[ReferenceShard], window: int) -> pa.Table:
    words = block.words
    decoded_words = words.vocabulary.to_numpy(zero_copy_only=False)[
        words.codes
    ].tolist()
    coverage_deltas = np.zeros(len(decoded_words) + 1, np.int32)
    for starts in map(
        lambda shard: shard.repeated_windows(block, decoded_words, window), shards
    ):
        coverage_deltas[starts] += 1
        coverage_deltas[starts + window] -= 1
    is_removed = np.cumsum(coverage_deltas)[:-1] > 0

    run_bounds = np.union1d(run_starts(is_removed), words.bounds)
    starts = run_bounds[:-1][is_removed[run_bounds[:-1]]]
    ends = run_bounds[1:][is_removed[run_bounds[:-1]]]
    span_bounds = np.searchsorted(starts, words.bounds)
    document_start = np.repeat(words.bounds[:-1], np.diff(span_bounds))
    spans = pa.StructArray.from_arrays(
        [starts - document_start, ends - document_start], ["start", "end"]
    )
    retained_idx = np.flatnonzero(~is_removed)
    retained_bounds = np.searchsorted(retained_idx, words.bounds)
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "n_words": words.lengths,
            "n_removed": words.lengths - np.diff(retained_bounds),
            "spans": pa.ListArray.from_arrays(pa.array(span_bounds, pa.int32()), spans),
            "kept_text": words.joined(retained_idx, retained_bounds),
        }
    )


def remove_repeated_spans(
    docs: DataFrame,
    window: int = 20,
    shard_words: int = 150_000,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs at an earlier start position in the corpus.

    Earlier means a smaller document id, or a smaller offset in the same document. Duplicates are detected on the
    original input, so the first occurrence of a passage is kept. Null ids sort last. Rows that share an id are ordered
    as they are read, so one of two duplicate rows keeps its text. ``shard_words`` limits the broadcast size and each
    automaton's memory; neither it nor ``block_bytes`` affects the result.

    Returns per row: ``doc_id``, ``n_words``, ``n_removed``, ``spans`` (the maximal removed ranges of word indices,
    end exclusive) and ``kept_text`` (the remaining words, joined by single spaces). A null text has no words.
    """
    if window < 1 or shard_words < 1:
        raise ValueError("window and shard_words must be positive")
    spark = docs.sparkSession
    blocks = stage(build_word_blocks(select_id_and_text(docs), block_bytes), "blocks")
    with Scratch(spark) as scratch:
        requests = _broadcast_hot_passages(
            _build_passage_requests(blocks, window, scratch), window, shard_words
        )
        passages = stage(
            _fetch_passages(blocks, stage(requests, "requests", scratch)), "passages"
        )
    is_broadcast = F.col("reader") == _BROADCAST_READER_ID
    broadcast_shards = spark.sparkContext.broadcast(
        list(ReferenceShard.split(passages.filter(is_broadcast).toArrow(), shard_words))
    )

    def clean_block(block_row: pa.Table, block_passages: pa.Table) -> pa.Table:
        return _clean(
            Block.read(block_row),
            chain(
                broadcast_shards.value,
                ReferenceShard.split(block_passages, shard_words),
            ),
            window,
        )

    return (
        blocks.groupBy("block")
        .cogroup(passages.filter(~is_broadcast).groupBy("reader"))
        .applyInArrow(clean_block, _CLEANED_SCHEMA)
    )
