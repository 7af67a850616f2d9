"""Document fingerprints from closed syncmers (Edgar, "Syncmers are more sensitive than minimizers", 2021).

A k-mer is a closed syncmer if its first or last s-mer has the smallest hash. This depends only on the k-mer, so a
passage has the same anchors regardless of its position. Any ``k - s`` consecutive k-mers include an anchor, so anchors
overlap, and those that match at the same relative offset identify a passage shared by two texts.
"""

import base64
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from patloom.llm.arrays import grams, slices
from patloom.llm.workers import prepare_workers

_SLICE_BYTES = 1 << 20
_STRETCH_CHARS = 1 << 18

# Each anchor is serialized as its delta-encoded position and its hash.
_ANCHOR_DTYPE = np.dtype([("gap", "u1"), ("hash", "<u4")])

_PASSAGES_TYPE = pa.list_(
    pa.struct(dict.fromkeys(["start", "other_start", "length"], pa.int64()))
)
_COMPARISON_SCHEMA_TEMPLATE = (
    "`{0}_fingerprint` string, `near_{0}` double, "
    "`{0}_passages` array<struct<start: long, other_start: long, length: long>>"
)


class Anchors(NamedTuple):
    """The selected k-mers of a text: their start positions, in code points, and their 32-bit hashes."""

    places: np.ndarray
    hashes: np.ndarray

    def fingerprint(self) -> str:
        """Serialize the anchors to a base64 string."""
        records = np.zeros(len(self.places), _ANCHOR_DTYPE)
        records["gap"][1:], records["hash"] = (
            self.places[1:] - self.places[:-1],
            self.hashes,
        )
        return base64.b64encode(records.tobytes()).decode()

    @classmethod
    def parse(cls, fingerprint: str) -> "Anchors":
        """Deserialize anchors from a base64 fingerprint."""
        records = np.frombuffer(base64.b64decode(fingerprint), _ANCHOR_DTYPE)
        return cls(np.cumsum(records["gap"], dtype=np.int64), records["hash"])

    def matches(self, other: "Anchors") -> tuple[np.ndarray, np.ndarray]:
        """Return the positions of matching anchors in both texts, pairing the n-th occurrences of each hash."""
        order = self.hashes.argsort(kind="stable")
        other_order = other.hashes.argsort(kind="stable")
        hashes = self.hashes[order]
        other_hashes = other.hashes[other_order]
        match_idx = (
            other_hashes.searchsorted(hashes)
            + np.arange(len(hashes))
            - hashes.searchsorted(hashes)
        )
        has_match = match_idx < other_hashes.searchsorted(hashes, "right")
        return (
            self.places[order[has_match]],
            other.places[other_order[match_idx[has_match]]],
        )


@dataclass(frozen=True)
class Syncmers:
    """Selects closed syncmers of ``k`` code points using s-mers of length ``s``; about 2 / (k - s + 1) of k-mers."""

    k: int = 32
    s: int = 5

    def __post_init__(self):
        if not 0 < self.s < self.k <= 255:
            raise ValueError("the lengths must satisfy 0 < s < k <= 255")

    @cached_property
    def _tiling(self) -> tuple[np.ndarray, np.ndarray]:
        """The offsets of s-mers that cover a k-mer, and an odd multiplier for each."""
        offsets = np.array([*range(0, self.k - self.s, self.s), self.k - self.s])
        return offsets, grams(
            np.arange(1, len(offsets) + 3, dtype=np.uint64), 3
        ) | np.uint64(1)

    def _in_stretch(self, text: str, start: int) -> Anchors:
        chunk = text[start : start + _STRETCH_CHARS + self.k - 1]
        # Pad with a value that is not a valid code point.
        code_points = np.frombuffer(
            chunk.encode("utf-32-le").ljust(4 * self.k, b"\xff"), "<u4"
        )
        smers = grams(code_points.astype(np.uint64), self.s)
        window_min = grams(smers, self.k - self.s + 1, np.minimum)
        is_anchor = (smers[: len(window_min)] == window_min) | (
            smers[self.k - self.s :] == window_min
        )
        is_anchor[0] |= start == 0
        is_anchor[-1] |= start + len(chunk) == len(text)
        positions, (offsets, multipliers) = is_anchor.nonzero()[0], self._tiling
        hashes = smers[positions[:, None] + offsets] @ multipliers >> np.uint64(32)
        return Anchors(start + positions, hashes.astype(np.uint32))

    def anchors(self, text: str) -> Anchors:
        """Return a text's closed syncmers, plus its first and last k-mers so that the anchors cover the whole text.

        A text of up to ``k`` code points has one anchor, and an empty text has none.
        """
        if not text:
            return Anchors(np.zeros(0, np.int64), np.zeros(0, np.uint32))
        chunk_starts = range(0, max(len(text) - self.k + 1, 1), _STRETCH_CHARS)
        return Anchors(
            *map(
                np.concatenate,
                zip(*(self._in_stretch(text, start) for start in chunk_starts)),
            )
        )

    def _covered(self, positions: np.ndarray) -> int:
        return self.k + np.minimum(np.diff(np.sort(positions)), self.k).sum()

    def compare(
        self, left: Anchors, right: Anchors
    ) -> tuple[float, list[tuple[int, int, int]]]:
        """Return the similarity of two texts and their shared passages as ``(start, other_start, length)``.

        A passage is a run of overlapping anchors that match at the same relative offset. Similarity is the fraction
        of both texts covered by shared passages, or 1 if both are empty.
        """
        left_pos, right_pos = left.matches(right)
        if not len(left_pos):
            return float(len(left.places) == len(right.places) == 0), []
        order = np.lexsort((left_pos, right_pos - left_pos))
        left_pos = left_pos[order]
        right_pos = right_pos[order]
        is_boundary = (np.diff(right_pos - left_pos) != 0) | (
            np.diff(left_pos) > self.k
        )
        is_start = np.append(True, is_boundary)
        is_end = np.append(is_boundary, True)
        passages = zip(
            left_pos[is_start].tolist(),
            right_pos[is_start].tolist(),
            (left_pos[is_end] + self.k - left_pos[is_start]).tolist(),
        )
        similarity = (self._covered(left_pos) + self._covered(right_pos)) / (
            left.places[-1] + right.places[-1] + 2 * self.k
        )
        return float(similarity), sorted(passages)


def fingerprint_documents(
    docs: DataFrame,
    compare_cols: Sequence[str] = (),
    carry: Sequence[str] = ("doc_id",),
    syncmers: Syncmers = Syncmers(),
) -> DataFrame:
    """Return the ``carry`` columns and the ``fingerprint`` of each row's full ``text``, without a shuffle.

    Equal texts have equal fingerprints, so duplicate rows get the same result. Empty or null text has an empty
    fingerprint. Each text column ``c`` in ``compare_cols`` adds ``c_fingerprint``, ``near_c`` (the similarity
    of the two fingerprints, from 0 to 1) and ``c_passages`` (their shared passages).
    """
    prepare_workers(docs.sparkSession)
    text_cols = ["text", *compare_cols]
    text_exprs = (
        F.make_valid_utf8(F.coalesce(F.col(name).cast("string"), F.lit(""))).alias(name)
        for name in text_cols
    )
    input_df = docs.select(F.struct(*carry).alias("carried"), *text_exprs)

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, _SLICE_BYTES):
            text_anchors = [
                syncmers.anchors(text) for text in batch["text"].to_pylist()
            ]
            columns = {
                "carried": batch["carried"],
                "fingerprint": [anchors.fingerprint() for anchors in text_anchors],
            }
            for name in compare_cols:
                other_anchors = [
                    syncmers.anchors(text) for text in batch[name].to_pylist()
                ]
                similarities, passages = zip(
                    *map(syncmers.compare, text_anchors, other_anchors)
                )
                columns[f"{name}_fingerprint"] = [
                    anchors.fingerprint() for anchors in other_anchors
                ]
                columns |= {
                    f"near_{name}": similarities,
                    f"{name}_passages": pa.array(passages, _PASSAGES_TYPE),
                }
            yield pa.record_batch(columns)

    added_schema = StructType.fromDDL(
        ", ".join(
            [
                "fingerprint string",
                *map(_COMPARISON_SCHEMA_TEMPLATE.format, compare_cols),
            ]
        )
    )
    result_df = input_df.mapInArrow(
        fingerprint_batches, StructType([input_df.schema["carried"], *added_schema])
    )
    return result_df.select("carried.*", *added_schema.names)
