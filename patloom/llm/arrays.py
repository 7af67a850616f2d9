"""Vectorised Arrow and NumPy helpers shared by executor-side code."""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Odd multipliers of the SplitMix64 generator.
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_MIXER = np.uint64(0xBF58476D1CE4E5B9)

# Per-row overhead in bytes, so that batches of empty texts are also bounded in size.
_ROW_BYTES = 64


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert lengths to offsets: the start of each segment, followed by the end of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(
        np.concatenate([[True], values[1:] != values[:-1]])[: len(values)]
    )


def slices(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into non-empty slices of at most ``max_bytes`` of ``text`` plus one row, to bound memory.

    Python workers are reused across tasks, so Arrow's unused pool memory is released at the end.
    """
    for batch in filter(len, batches):
        byte_offsets = lengths_to_offsets(
            pc.binary_length(batch["text"]).to_numpy().astype(np.int64) + _ROW_BYTES
        )
        n_slices = -(-byte_offsets[-1] // max_bytes)
        boundaries = [
            *run_starts(byte_offsets[:-1] * n_slices // byte_offsets[-1]),
            batch.num_rows,
        ]
        yield from (
            batch.slice(start, end - start)
            for start, end in zip(boundaries, boundaries[1:])
        )
    pa.default_memory_pool().release_unused()


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and value offsets of a string or binary array. The array must not contain nulls."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(items: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array by splitting ``items`` at ``offsets``, without copying the data."""
    offsets_buffer = pa.array(offsets * items.itemsize).cast(pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(items).view(np.uint8))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, data]
    )


class Words(NamedTuple):
    """Dictionary-encoded words: text ``i`` is ``codes[bounds[i]:bounds[i + 1]]``, looked up in ``vocabulary``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> "Words":
        """Split texts on ASCII whitespace."""
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten()
        offsets = lengths_to_offsets(word_lists.value_lengths().to_numpy())
        is_empty = pc.binary_length(words).to_numpy() == 0
        if is_empty.any():
            words = words.filter(~is_empty)
            offsets = offsets - np.searchsorted(np.flatnonzero(is_empty), offsets)
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    @property
    def lengths(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def text_numbers(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.lengths)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        vocab_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
        )[self.codes]

    def gram_starts(self, size: int) -> np.ndarray:
        """Return the start index of every n-gram of ``size`` words that lies within a single text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.lengths - size + 1, 0))

    def joined(self, indices: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Join the words at ``indices`` with single spaces, giving one text per pair of consecutive ``offsets``."""
        words = self.vocabulary.cast(pa.string()).take(self.codes[indices])
        return pc.binary_join(
            pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), words), " "
        )


def chain(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two arrays of 64-bit hashes element-wise. The result depends on argument order."""
    mixed = first * _GOLDEN
    mixed ^= mixed >> np.uint64(29)
    mixed += second
    mixed *= _MIXER
    return mixed


def grams(
    values: np.ndarray,
    size: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray] = chain,
) -> np.ndarray:
    """Reduce each sliding window of ``size`` values to one number by repeatedly combining two overlapping halves."""
    window_size = 1
    while window_size < size:
        step = min(window_size, size - window_size)
        values = combine(values[:-step], values[step:])
        window_size += step
    return values
