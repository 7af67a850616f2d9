"""Tests for tokenization and best-fit sequence packing."""

import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from patloom.llm import queries
from patloom.llm.documents import read_documents
from patloom.llm.packing import assemble_sequences, pack_documents, plan_layouts
from patloom.llm.tokens import TOKEN_DTYPE, Encoder, default_tokenizer_path
from tests.llm.corpus import EDGE_CASE_ROWS, documents, prose
from tests.support import rows

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    " ",
    " ",
    "　",
    "\x85",
    "\x1c",
    "'s",
    "'",
    "<|endoftext|>",
    "<",
    "é",
]
FRAGMENTS += ["word", "W", "12", ".", "😀", "—", "語"]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(default_tokenizer_path())


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request):
    tokenizer_json = (
        Path(default_tokenizer_path()).with_name(request.param).read_text("utf-8")
    )
    return Encoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def encode_with_eos(tokenizer, text):
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


def expected_free_space(lengths, capacity):
    """Return the free space in each sequence after sequential best-fit-decreasing packing."""
    free_space = []
    for length in sorted(lengths, reverse=True):
        candidates = [space for space in free_space if space >= length]
        if candidates:
            free_space.remove(min(candidates))
        free_space.append(min(candidates, default=capacity) - length)
    return sorted(free_space)


def assert_gapless_best_fit(pieces, capacity):
    used_tokens = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == used_tokens[piece.sequence_id]
        used_tokens[piece.sequence_id] += piece.length
    assert sorted(
        capacity - used for used in used_tokens.values()
    ) == expected_free_space([p.length for p in pieces], capacity)


@settings(max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoders, texts):
    encoder, tokenizer = encoders
    token_ids, offsets = encoder.encode(pa.array(texts))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [part.tolist() for part in np.split(token_ids, offsets[1:-1])] == expected


@settings(max_examples=300)
@given(st.dictionaries(st.integers(1, 24), st.integers(1, 12)))
def test_histogram_plan_matches_sequential_best_fit(histogram):
    layouts = plan_layouts(histogram, 24)
    planned = Counter()
    for layout in layouts:
        for length, count_per_sequence in layout.contents:
            planned[length] += count_per_sequence * layout.sequences
    assert planned == histogram
    assert sorted(
        layout.free for layout in layouts for _ in range(layout.sequences)
    ) == expected_free_space(planned.elements(), 24)


def test_plan_size_is_bounded_for_trillions_of_pieces():
    assert (
        len(plan_layouts({length: 10**12 // length for length in range(1, 2049)}, 2048))
        <= 2 * 2048
    )


def test_packs_edge_case_rows_without_losing_tokens(odd_docs, tokenizer):
    pieces = pack_documents(odd_docs).collect()
    expected = Counter()
    for doc_id, text, *_ in EDGE_CASE_ROWS:
        token_ids = encode_with_eos(tokenizer, text)
        ends = range(len(token_ids) % 2048 or 2048, len(token_ids) + 1, 2048)
        for piece_index, end in enumerate(ends):
            expected[
                doc_id,
                piece_index,
                max(end - 2048, 0),
                tuple(token_ids[max(end - 2048, 0) : end]),
            ] += 1
    assert (
        Counter(
            (p.doc_id, p.piece, p.start, tuple(np.frombuffer(p.token_ids, TOKEN_DTYPE)))
            for p in pieces
        )
        == expected
    )
    assert_gapless_best_fit(pieces, 2048)


def test_length_tie_breaking_is_independent_of_partitioning(spark):
    texts = ["same"] * 40 + [prose(seed, seed % 9) for seed in range(60)]
    packed_dfs = [
        pack_documents(documents(spark, texts, partitions), capacity=16)
        for partitions in (1, 5)
    ]
    assert rows(packed_dfs[0]) == rows(packed_dfs[1])
    pieces = sorted(packed_dfs[0].collect(), key=lambda piece: piece.offset)
    assert_gapless_best_fit(pieces, 16)
    for sequence in assemble_sequences(packed_dfs[0]).collect():
        parts = [piece for piece in pieces if piece.sequence_id == sequence.sequence_id]
        assert sequence.token_ids == b"".join(part.token_ids for part in parts)
        assert list(zip(sequence.doc_ids, sequence.offsets)) == [
            (part.doc_id, part.offset) for part in parts
        ]


def test_handles_empty_input(no_docs):
    assert pack_documents(no_docs).count() == 0


def test_sample_data_checksums_match_token_ids(spark, sample_dir, tokenizer):
    tokens_by_doc = {
        row.doc_id: encode_with_eos(tokenizer, row.text)
        for row in read_documents(spark, sample_dir).collect()
    }
    pieces = queries.packed_pieces(spark, sample_dir).collect()
    for piece in pieces:
        expected_ids = np.array(
            tokens_by_doc[piece.doc_id][piece.start : piece.start + piece.length],
            TOKEN_DTYPE,
        )
        assert piece.ids_crc32 == zlib.crc32(expected_ids.tobytes())
    assert sum(piece.length for piece in pieces) == sum(
        map(len, tokens_by_doc.values())
    )
    assert_gapless_best_fit(pieces, 2048)
