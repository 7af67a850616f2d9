"""MinHash signatures of word shingles, and a sequential Bayesian test for pruning candidate pairs.

The test is BayesLSH-Lite (Satuluri and Parthasarathy, "Bayesian locality sensitive hashing for fast similarity
search", 2012): signatures are compared a batch at a time, a pair is pruned as soon as it is almost certainly below
the threshold, and the remaining pairs are compared exactly.
"""

import hashlib
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from patloom.llm.arrays import (
    Words,
    to_binary_array,
    lengths_to_offsets,
    chain,
    grams,
    run_starts,
)

NUM_HASHES = 256
BATCH_SIZE = 32

# The bands in which a text collides with others are stored as a bitmask in a single long.
_MAX_BANDS = 63
_SHINGLES_PER_BATCH = 512
_MULTIPLIERS = (
    grams(np.arange(1, NUM_HASHES + 3, dtype=np.uint64), 3) >> np.uint64(32)
).astype(np.uint32) | 1

SIGNATURE_SCHEMA = (
    "n_shingles long, n_bytes long, digest binary, sketch binary, bands array<long>"
)


def _deduplicate_sorted(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[run_starts(values)]


def _sets(words: Words, shingles: np.ndarray, shingle_words: int) -> list[np.ndarray]:
    """Return the distinct ``shingles`` of each text, given one per window of ``shingle_words`` consecutive words."""
    counts = np.maximum(words.lengths - shingle_words + 1, 0)
    return [
        _deduplicate_sorted(shingles[start : start + count])
        for start, count in zip(words.bounds, counts)
    ]


def _encode_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return (
        pa.array(first.astype(np.int64) << 32 | second)
        .dictionary_encode()
        .indices.to_numpy()
    )


class ShingleSets:
    """Exact shingle sets for a batch of texts. Shingles are dictionary-encoded to rule out hash collisions."""

    def __init__(self, texts: pa.Array, shingle_words: int):
        words = Words.split(pc.ascii_lower(texts))
        shingle_ids = grams(words.codes, shingle_words, _encode_pairs)
        self._sets = _sets(words, shingle_ids.astype(np.intp), shingle_words)
        self._is_marked = np.zeros(len(shingle_ids), bool)
        self._marked = None

    def overlap(self, first: int, second: int) -> tuple[int, int]:
        """Return the intersection and union sizes. Consecutive calls with the same ``first`` reuse its mask."""
        if first != self._marked:
            if self._marked is not None:
                self._is_marked[self._sets[self._marked]] = False
            self._is_marked[self._sets[first]], self._marked = True, first
        intersection = np.count_nonzero(self._is_marked[self._sets[second]])
        return (
            intersection,
            len(self._sets[first]) + len(self._sets[second]) - intersection,
        )


@dataclass(frozen=True)
class Similarity:
    """Near-duplicate criterion: the Jaccard similarity of two texts' shingle sets is at least ``threshold``.

    A shingle is ``shingle_words`` consecutive words, with ASCII letters lower-cased. ``miss_probability`` is the
    false negative rate for a pair exactly at the threshold, split evenly between banding and pruning. The rate is
    far lower for more similar pairs.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_probability: float = 1e-5

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or not 0 < self.threshold <= 1
            or not 0 < self.miss_probability < 1
        ):
            raise ValueError(
                "shingle_words must be positive, and threshold and miss_probability between 0 and 1"
            )
        if self.banding is None:
            raise ValueError(
                f"{NUM_HASHES} hashes cannot reach this miss_probability at so low a threshold"
            )

    @cached_property
    def banding(self) -> tuple[int, int] | None:
        """The most selective LSH ``(bands, rows)`` within the false negative budget, or ``None`` if there is none."""
        splits = (
            (min(NUM_HASHES // rows, _MAX_BANDS), rows)
            for rows in range(BATCH_SIZE, 0, -1)
        )
        miss_budget = self.miss_probability / 2
        return next(
            (
                (bands, rows)
                for bands, rows in splits
                if (1 - self.threshold**rows) ** bands <= miss_budget
            ),
            None,
        )

    @cached_property
    def least_matches(self) -> list[int]:
        """The minimum number of matching hashes a pair needs after each batch to avoid being pruned.

        The cutoffs come from the posterior probability of meeting the threshold, under a uniform prior. A sketch
        stores one byte per hash, so different hashes collide with probability 1/256.
        """
        similarity = (np.arange(2000) + 0.5) / 2000
        match_prob = similarity + (1 - similarity) / 256
        meets_threshold = similarity >= min(self.threshold, similarity[-1])
        cutoffs = []
        miss_budget = self.miss_probability / 2 / (NUM_HASHES // BATCH_SIZE)
        for n_compared in range(BATCH_SIZE, NUM_HASHES + 1, BATCH_SIZE):
            matches = np.arange(n_compared + 1)[:, None]
            likelihood = np.exp(
                matches * np.log(match_prob)
                + (n_compared - matches) * np.log1p(-match_prob)
            )
            cutoffs.append(
                int(
                    np.argmax(
                        likelihood[:, meets_threshold].sum(axis=1)
                        >= miss_budget * likelihood.sum(axis=1)
                    )
                )
            )
        return cutoffs

    @cached_property
    def _ratio(self) -> tuple[int, int]:
        return Fraction(str(self.threshold)).as_integer_ratio()

    def accepts(self, intersection: int, union: int) -> bool:
        """Check whether the Jaccard similarity meets the threshold, using integers to avoid rounding errors."""
        return int(intersection) * self._ratio[1] >= int(union) * self._ratio[0]

    def spare_shingles(self, n_shingles: int) -> int:
        """Return how many of a set's shingles can be missing from another set that still meets the threshold."""
        return n_shingles * (self._ratio[1] - self._ratio[0]) // self._ratio[1]

    def hashed_sets(self, words: Words) -> list[np.ndarray]:
        """Return the distinct 64-bit shingle hashes of each text."""
        return _sets(
            words, grams(words.hashes(), self.shingle_words), self.shingle_words
        )

    def survivors(
        self, sketches: np.ndarray, query_idx: int, candidates: np.ndarray
    ) -> np.ndarray:
        """Return the ``candidates`` that pass the sequential test against ``query_idx``, most hash matches first."""
        matches = np.zeros(len(candidates), np.int64)
        for start, min_matches in zip(
            range(0, NUM_HASHES, BATCH_SIZE), self.least_matches
        ):
            if not len(candidates):
                break
            matches += (
                sketches[candidates, start : start + BATCH_SIZE]
                == sketches[query_idx, start : start + BATCH_SIZE]
            ).sum(axis=1)
            candidates = candidates[matches >= min_matches]
            matches = matches[matches >= min_matches]
        return candidates[np.argsort(-matches, kind="stable")]

    def sign(self, texts: pa.Array) -> dict[str, pa.Array | np.ndarray]:
        """Compute the ``SIGNATURE_SCHEMA`` columns. Identical word sequences have the same ``digest``.

        A text shorter than one shingle uses its whole word sequence as its only shingle. It can only match a text
        with the same digest, so it needs no bands.
        """
        words = Words.split(pc.ascii_lower(texts))
        shingle_sets = self.hashed_sets(words)
        is_banded = words.lengths >= self.shingle_words
        minhashes = np.full(
            (len(texts), NUM_HASHES), np.iinfo(np.uint32).max, np.uint32
        )
        for row, shingles in enumerate(shingle_sets):
            # Multiplying by an odd number permutes the odd 32-bit numbers.
            odd_hashes = (shingles >> np.uint64(32)).astype(np.uint32) | 1
            for start in range(0, len(odd_hashes), _SHINGLES_PER_BATCH):
                permuted = (
                    odd_hashes[start : start + _SHINGLES_PER_BATCH, None] * _MULTIPLIERS
                )
                np.minimum(minhashes[row], permuted.min(axis=0), out=minhashes[row])

        bands, rows = self.banding
        banded = (
            minhashes[is_banded, : bands * rows]
            .astype(np.uint64)
            .reshape(-1, bands, rows)
        )
        bucket_keys = reduce(
            chain,
            banded.transpose(2, 0, 1),
            np.tile(np.arange(bands, dtype=np.uint64), (len(banded), 1)),
        )
        sequences = words.joined(np.arange(len(words.codes)), words.bounds)
        return {
            "n_shingles": np.maximum(
                list(map(len, shingle_sets)), np.minimum(words.lengths, 1)
            ),
            "n_bytes": pc.binary_length(texts).cast(pa.int64()),
            "digest": pa.array(
                [
                    hashlib.sha256(sequence.as_buffer()).digest()
                    for sequence in sequences
                ]
            ),
            "sketch": to_binary_array(
                (minhashes >> 1).astype(np.uint8).ravel(),
                np.arange(len(texts) + 1) * NUM_HASHES,
            ),
            "bands": pa.ListArray.from_arrays(
                lengths_to_offsets(is_banded * bands),
                bucket_keys.ravel().view(np.int64),
            ),
        }
