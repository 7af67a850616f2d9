"""Language identification by cross-parsing (Ziv and Merhav, "A measure of relative entropy", 1993).

A text is split into the longest phrases that occur in a language's reference text, in one pass using the reference's
suffix automaton. The phrase count estimates the cross-entropy, and the language with the fewest phrases is predicted.
"""

import json
from collections.abc import Collection, Iterator
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patloom.llm.arrays import flatten_bytes, concat_ranges, slices
from patloom.llm.automaton import SuffixAutomaton
from patloom.llm.documents import text_or_empty
from patloom.llm.workers import prepare_workers

UNDETERMINED = "und"

# Per-model limits on the number of languages and the combined size of their reference texts.
MAX_LANGUAGES = 256
MAX_MODEL_BYTES = 1 << 20

_LETTER = r"\p{L}"
_EXCERPT_CHARS = 256
_OVERSAMPLING = 3
_SLICE_BYTES = 1 << 20

# Parsing is vectorized over thousands of lanes of this many bytes. A phrase cannot cross a lane boundary.
_LANE_BYTES = 256
_PADDING, _SPACE = 0, ord(" ")
_BYTE_NORMALIZATION_TABLE = np.array(
    [byte if byte > 0x7F or chr(byte).isalpha() else _SPACE for byte in range(256)],
    np.uint8,
)

# Encoding overhead per phrase, in addition to its offset in the reference.
_PHRASE_BITS = 8

_PREDICTION_SCHEMA = "lang_pred string, score double, phrase_bytes double"


def _normalize_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase texts and collapse runs of non-letter ASCII to one space. Return the UTF-8 bytes and text offsets."""
    data, offsets = flatten_bytes(pc.utf8_lower(texts))
    data = _BYTE_NORMALIZATION_TABLE.take(data)
    is_space = data == _SPACE
    follows_space = np.append(True, is_space)
    follows_space[offsets] = True
    is_dropped = is_space & follows_space[:-1]
    return data[~is_dropped], offsets - np.searchsorted(
        np.flatnonzero(is_dropped), offsets
    )


class Reference(NamedTuple):
    """A language's reference text, stored as suffix automaton transitions that are compact enough to broadcast."""

    n_bytes: int
    states: np.ndarray
    symbols: np.ndarray
    targets: np.ndarray

    @classmethod
    def of(cls, text: bytes) -> "Reference":
        """Build the automaton for a non-empty text."""
        transitions = SuffixAutomaton(text).moves
        edges = [
            (state, byte, target)
            for state, targets in enumerate(transitions)
            for byte, target in targets.items()
        ]
        states, symbols, targets = np.array(edges, np.int32).T
        return cls(len(text), states.copy(), symbols.astype(np.uint8), targets.copy())


class CrossParser:
    """A reference's automaton as a dense transition table. A byte that cannot extend a phrase starts the next one.

    Each entry is twice the offset of the next state's row, plus one if the byte starts a phrase.
    """

    def __init__(self, reference: Reference):
        n_bytes, states, symbols, targets = reference
        alphabet = symbols[states == 0]
        width = len(alphabet) + 2
        self._columns = np.ones(256, np.uint8)
        self._columns[[_PADDING, *alphabet]] = [0, *range(2, width)]
        root_entries = np.array([0, 1, *2 * width * targets[states == 0] + 1], np.int32)
        self._table = np.tile(root_entries, targets.max() + 1)
        self._table[states * width + self._columns[symbols]] = 2 * width * targets + (
            states == 0
        )
        self.bits_per_phrase = np.log2(n_bytes) + _PHRASE_BITS

    def count_phrases(self, lanes: np.ndarray) -> np.ndarray:
        """Count the phrases in each lane (one column of bytes)."""
        entries, counts = np.zeros((2, lanes.shape[1]), np.int32)
        for row in lanes:
            entries = self._table.take((entries >> 1) + self._columns.take(row))
            counts += entries & 1
        return counts


def _sample_excerpts(labelled_df: DataFrame, docs_per_lang: int) -> pa.Table:
    """Sample ``lang, text`` excerpts from up to ``docs_per_lang`` documents per language, in hash order."""
    docs = labelled_df.select(
        F.col("lang").cast("string").alias("lang"),
        F.make_valid_utf8(text_or_empty()).alias("text"),
        F.shiftrightunsigned(F.xxhash64("doc_id", text_or_empty()), 1).alias("draw"),
    ).dropna(subset="lang")
    doc_counts = dict(docs.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect())
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")

    # Downsample by each language's document count so the window input stays small, however many tasks read the corpus.
    doc_count = F.from_json(F.lit(json.dumps(doc_counts)), "map<string, long>")[
        F.col("lang")
    ]
    candidates_df = docs.filter(
        F.col("draw") / 2.0**63 * doc_count <= _OVERSAMPLING * docs_per_lang
    )
    # Use longer excerpts to compensate for languages with few documents.
    length = (_EXCERPT_CHARS * F.greatest(docs_per_lang / doc_count, F.lit(1))).cast(
        "int"
    )
    start = (
        F.pmod("draw", F.greatest(F.length("text") - length + 1, F.lit(1))).cast("int")
        + 1
    )
    excerpts_df = candidates_df.withColumn("text", F.substring("text", start, length))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    sample_df = (
        excerpts_df.filter(F.col("text").rlike(_LETTER))
        .withColumn("turn", rank)
        .filter(F.col("turn") <= docs_per_lang)
    )
    return sample_df.toArrow().sort_by("turn")


def phrase_counts(
    parsers: list[CrossParser], texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the phrase count for each parser and text, and the number of bytes parsed per text."""
    data, offsets = _normalize_texts(texts)
    n_lanes = -(-np.diff(offsets) // _LANE_BYTES)
    text_idx = np.repeat(np.arange(len(texts)), n_lanes)
    starts = (
        offsets[text_idx] + concat_ranges(np.zeros_like(n_lanes), n_lanes) * _LANE_BYTES
    )
    lanes = sliding_window_view(np.pad(data, (0, _LANE_BYTES)), _LANE_BYTES)[starts]
    lanes[np.arange(_LANE_BYTES) >= (offsets[text_idx + 1] - starts)[:, None]] = (
        _PADDING
    )
    lanes = np.ascontiguousarray(lanes.T)
    return np.array(
        [
            np.bincount(text_idx, parser.count_phrases(lanes), len(texts))
            for parser in parsers
        ]
    ), np.diff(offsets)


def _predict_languages(
    languages: tuple[str, ...], parsers: list[CrossParser], texts: pa.Array
) -> pa.StructArray:
    label_idx, (score, phrase_bytes) = np.zeros(len(texts), int), np.zeros(
        (2, len(texts))
    )
    if languages:
        counts, text_bytes = phrase_counts(parsers, texts)
        # A longer reference matches longer phrases by chance, but each phrase's offset takes more bits to encode.
        bits = np.array([[parser.bits_per_phrase] for parser in parsers])
        normalized_counts = counts * bits / bits.max()
        has_letter = pc.match_substring_regex(texts, _LETTER).to_numpy(
            zero_copy_only=False
        )
        best_idx = normalized_counts.argmin(axis=0)
        label_idx = (best_idx + 1) * has_letter
        score = has_letter / np.exp(
            normalized_counts.min(axis=0) - normalized_counts
        ).sum(axis=0)
        phrase_bytes = (
            has_letter
            * text_bytes
            / np.maximum(counts[best_idx, np.arange(len(texts))], 1)
        )
    labels = pa.array([UNDETERMINED, *languages]).take(label_idx)
    return pa.StructArray.from_arrays(
        [labels, score, phrase_bytes], ["lang_pred", "score", "phrase_bytes"]
    )


@dataclass(frozen=True)
class LanguageModel:
    """A language identification model with one reference per language, sorted by language name."""

    languages: tuple[str, ...]
    references: tuple[Reference, ...]

    @classmethod
    def fit(
        cls, labelled_df: DataFrame, reference_bytes: int = 64 << 10
    ) -> "LanguageModel":
        """Fit a model on ``text`` and ``lang``. Rows with a null language or no letters are ignored.

        The sample is bounded: each language gets at most ``reference_bytes`` of distinct excerpts, sampled by hash
        from all of its documents, or less if ``MAX_MODEL_BYTES`` would be exceeded.
        """
        sample = _sample_excerpts(
            labelled_df, 2 * reference_bytes // _EXCERPT_CHARS + 1
        )
        languages = sorted(sample["lang"].unique().to_pylist())

        def build_reference(language: str) -> Reference:
            text = " ".join(
                sample.filter(pc.field("lang") == language)["text"].unique().to_pylist()
            )
            normalized, _ = _normalize_texts(pa.array([text]))
            return Reference.of(
                normalized[
                    : min(reference_bytes, MAX_MODEL_BYTES // len(languages))
                ].tobytes()
            )

        return cls(tuple(languages), tuple(map(build_reference, languages)))

    def guess(self, spark: SparkSession) -> Column:
        """Return a struct column with the predicted language of each row's full ``text``. Reads no other column.

        * ``lang_pred``: the language with the lowest normalized phrase count; ties go to the first by name. It is
          ``und`` if the text is null or has no letters, or if the model has no languages.
        * ``score``: its softmax probability over the negated normalized phrase counts; 0 for ``und``.
        * ``phrase_bytes``: its mean phrase length, which is low for text that resembles no known language.
        """
        prepare_workers(spark)
        languages = self.languages
        references_bc = spark.sparkContext.broadcast(self.references)

        def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            get_parsers = cache(
                lambda: [CrossParser(reference) for reference in references_bc.value]
            )
            chunks = slices(
                (pa.record_batch({"text": texts}) for texts in batches), _SLICE_BYTES
            )
            return (
                _predict_languages(languages, get_parsers(), chunk["text"])
                for chunk in chunks
            )

        return F.arrow_udf(predict, _PREDICTION_SCHEMA)(
            F.make_valid_utf8(text_or_empty())
        )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id`` and the :meth:`LanguageModel.guess` fields per row, including duplicates, without a shuffle."""
    return docs.select("doc_id", model.guess(docs.sparkSession).alias("guess")).select(
        "doc_id", "guess.*"
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Collection[str] | None = None,
    min_score: float = 0.5,
    min_phrase_bytes: float = 2.0,
) -> DataFrame:
    """Keep rows confidently identified as one of ``languages`` (default: all the model's languages), unmodified.

    Rows whose text is null or has no letters are always dropped. A model with no languages keeps all other rows.
    """
    if not model.languages:
        return docs.filter(text_or_empty().rlike(_LETTER))
    prediction = model.guess(docs.sparkSession)
    is_confident = (prediction["score"] >= min_score) & (
        prediction["phrase_bytes"] >= min_phrase_bytes
    )
    return docs.filter(
        is_confident
        & prediction["lang_pred"].isin(
            list(model.languages if languages is None else languages)
        )
    )
