"""Dictionary-encoded word blocks and n-gram joins across blocks.

One Spark row per word is too expensive for corpus-wide n-gram aggregations. Instead, each block pre-aggregates its
n-grams to one record per distinct hash and sends one row of packed records to each hash partition. Even the most
frequent n-gram is therefore shuffled only once per block, and the partition count scales with the corpus.
"""

from collections.abc import Callable, Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patloom.llm.arrays import Words, to_binary_array, flatten_bytes, run_starts, slices
from patloom.llm.staging import stage
from patloom.llm.workers import prepare_workers
from patloom.session import shuffle_partitions
from patloom.storage.scratch import Scratch

BLOCK_BYTES = 3 << 20

_BLOCKS_PER_TASK = 1 << 24
_RECORDS_PER_PARTITION = 1_000_000
_PARTITIONS_PER_TASK = 4

_BLOCK_SCHEMA = "block long, n_words long, doc_ids array<long>, bounds array<long>, vocabulary string, codes binary"
_MESSAGE_SCHEMA = "sender long, receiver long, records binary"


class Block(NamedTuple):
    """A batch of complete documents, sorted by id with nulls last."""

    number: int
    doc_ids: pa.Array
    words: Words

    @classmethod
    def read(cls, batch: pa.Table | pa.RecordBatch, row: int = 0) -> "Block":
        """Decode a row produced by :func:`build_word_blocks`."""
        vocabulary = pc.split_pattern(batch["vocabulary"][row], " ").values
        codes = np.frombuffer(batch["codes"][row].as_buffer(), np.int32)
        words = Words(vocabulary, codes, batch["bounds"][row].values.to_numpy())
        return cls(batch["block"][row].as_py(), batch["doc_ids"][row].values, words)


def _as_list(values) -> pa.Array:
    return pa.ListArray.from_arrays([0, len(values)], values)


def build_word_blocks(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Encode ``doc_id, text`` rows into one row per roughly ``block_bytes``, with a non-negative ``block`` number.

    Blocks are built within the input partitions, without a shuffle. Materialize the result before reusing it.
    """

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_block_id = TaskContext.get().partitionId() * _BLOCKS_PER_TASK
        for block_id, batch in enumerate(slices(batches, block_bytes), first_block_id):
            batch = batch.sort_by("doc_id")
            words = Words.split(batch["text"])
            yield pa.record_batch(
                {
                    "block": [block_id],
                    "n_words": [len(words.codes)],
                    "doc_ids": _as_list(batch["doc_id"]),
                    "bounds": _as_list(words.bounds),
                    "vocabulary": pc.binary_join(
                        _as_list(words.vocabulary.cast(pa.string())), " "
                    ),
                    "codes": [words.codes.tobytes()],
                }
            )

    prepare_workers(docs.sparkSession)
    return docs.mapInArrow(encode_partition, _BLOCK_SCHEMA)


def total_words(blocks: DataFrame) -> int:
    """Return the total word count across all blocks."""
    return blocks.agg(F.sum("n_words")).first()[0] or 0


def _pack_messages(
    sender: int, receivers: np.ndarray, records: np.ndarray
) -> pa.RecordBatch:
    """Pack each run of consecutive records with the same receiver into one message row."""
    starts = run_starts(receivers)
    packed = to_binary_array(records, np.append(starts, len(records)))
    return pa.record_batch(
        {
            "sender": np.full(len(starts), sender),
            "receiver": receivers[starts],
            "records": packed,
        }
    )


def unpack_messages(
    messages: pa.Table, record_dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack message rows into parallel arrays of senders and records, sorted by sender."""
    messages = messages.sort_by("sender")
    data, bounds = flatten_bytes(messages["records"].combine_chunks())
    return np.repeat(
        messages["sender"].to_numpy(), np.diff(bounds) // record_dtype.itemsize
    ), data.view(record_dtype)


class NgramJoin(NamedTuple):
    """A hash-partitioned self-join of n-grams across all blocks.

    * ``record``: the dtype of a block's per-n-gram record. Its ``key`` field is the n-gram's hash.
    * ``explode(block, key_filter)``: returns the block's records, sorted by key, for keys that pass ``key_filter``.
    * ``combine(records, senders)``: takes all records of a hash partition and their source blocks, and returns the
      indices (or a slice) of the records to respond to, along with a response for each.
    """

    record: np.dtype
    explode: Callable[[Block, Callable[[np.ndarray], np.ndarray]], np.ndarray]
    combine: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray | slice, np.ndarray]]

    def run(
        self,
        blocks: DataFrame,
        ngram_count: int,
        passes: int,
        scratch: Scratch | None = None,
    ) -> DataFrame:
        """Return response messages whose ``receiver`` is a block. :func:`unpack_messages` returns them in key order.

        The hash space is processed in ``passes`` ranges, so only one range's shuffle data is on disk at a time.
        """
        min_partitions = _PARTITIONS_PER_TASK * shuffle_partitions(blocks.sparkSession)
        partitions_per_pass = max(
            min_partitions, ngram_count // (passes * _RECORDS_PER_PARTITION)
        )

        def get_partition_ids(keys: np.ndarray) -> np.ndarray:
            return (keys >> np.uint64(32)).astype(np.int64) * (
                partitions_per_pass * passes
            ) >> 32

        def emit_requests(
            pass_index: int, batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            for block in (
                Block.read(batch, row) for batch in batches for row in range(len(batch))
            ):
                records = self.explode(
                    block,
                    lambda keys: get_partition_ids(keys) // partitions_per_pass
                    == pass_index,
                )
                yield _pack_messages(
                    block.number, get_partition_ids(records["key"]), records
                )

        def build_responses(messages: pa.Table) -> pa.Table:
            senders, records = unpack_messages(messages, self.record)
            selected_idx, responses = self.combine(records, senders)
            return pa.table(
                _pack_messages(
                    messages["receiver"][0].as_py(), senders[selected_idx], responses
                )
            )

        requests = (
            blocks.mapInArrow(partial(emit_requests, i), _MESSAGE_SCHEMA).groupBy(
                "receiver"
            )
            for i in range(passes)
        )
        responses = [
            stage(
                grouped.applyInArrow(build_responses, _MESSAGE_SCHEMA),
                "answers",
                scratch,
            )
            for grouped in requests
        ]
        return reduce(DataFrame.unionByName, responses)
