"""Encode batches of texts as token ids."""

import json
import os
import re
from itertools import chain

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer, pre_tokenizers

from patloom.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    flatten_bytes,
    concat_ranges,
)

TOKEN_DTYPE = np.dtype("<u4")

# UTF-8 lead bytes of whitespace characters, plus the other ASCII control codes.
_WHITESPACE_LEAD_BYTES = [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]

# Limits for the token id cache of short words. There is no eviction, since frequent words are seen early.
_MAX_CACHED_WORDS = 300_000
_MAX_CACHED_WORD_BYTES = 40

# The tokenizer is fastest on strings of about this many words.
_WORDS_PER_CALL = 128

# The byte-level pre-tokenizer's split pattern, and the bytes that map to themselves in its vocabulary.
_PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_PRINTABLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}


def default_tokenizer_path() -> str:
    """Return the path of the byte-level BPE tokenizer file under ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _is_plain_byte_level(tokenizer: Tokenizer) -> bool:
    """Check that tokens preserve the input bytes and split at each space not followed by whitespace or an added token."""
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and tokenizer.normalizer is None
        and not getattr(tokenizer.model, "continuing_subword_prefix", None)
        and not getattr(tokenizer.model, "end_of_word_suffix", None)
        and all(
            tokenizer.token_to_id(byte) is not None for byte in pre_tokenizer.alphabet()
        )
        and not any(
            token.lstrip or token.rstrip or " " in token.content
            for token in added_tokens
        )
    )


def _to_tiktoken_encoding(model: dict, n_added_tokens: int) -> tiktoken.Encoding | None:
    """Convert a byte-level model to the much faster ``tiktoken``. Return None unless its ids are its merge ranks."""
    vocabulary = model["vocab"]
    merges = model.get("merges", [])
    ids = [vocabulary["".join(pair).replace(" ", "")] for pair in merges]
    size = 256 + len(merges)
    if (
        not merges
        or model.get("dropout")
        or ids != list(range(256, size))
        or len(vocabulary) > size + n_added_tokens
    ):
        return None
    byte_decoder = dict(
        enumerate((byte for byte in range(256) if byte not in _PRINTABLE), 256)
    )
    ranks = {
        token.translate(byte_decoder).encode("latin-1"): rank
        for token, rank in vocabulary.items()
        if rank < size
    }
    return tiktoken.Encoding(
        "ranks", pat_str=_PRETOKENIZE_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


class Encoder:
    """Produces a tokenizer's exact ids, without special tokens. Byte-level tokenizers run only on uncached words."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._by_word = _is_plain_byte_level(tokenizer)
        self._known: dict[bytes, bytes] = {}

        added_tokens = {
            token_id: token.content.encode()
            for token_id, token in tokenizer.get_added_tokens_decoder().items()
        }
        id_to_token = {
            token_id: token for token, token_id in tokenizer.get_vocab().items()
        } | added_tokens
        self._token_bytes = np.array(
            [
                len(id_to_token.get(token_id, ""))
                for token_id in range(max(id_to_token) + 1)
            ]
        )
        self._opens_word = np.ones(256, bool)
        self._opens_word[
            [
                *_WHITESPACE_LEAD_BYTES,
                *(content[0] for content in added_tokens.values()),
            ]
        ] = False

        # The two libraries may use different Unicode versions, so tiktoken is used only for plain Latin text.
        self._fast = (
            _to_tiktoken_encoding(
                json.loads(tokenizer_json)["model"], len(added_tokens)
            )
            if self._by_word
            else None
        )
        lead_chars = re.escape(
            "".join(content.decode()[0] for content in added_tokens.values())
        )
        self._unusual = re.compile(f"[\u0250-\U0010ffff{lead_chars}]")

    def _ids(self, text: str) -> list[int]:
        if self._fast and not self._unusual.search(text):
            return self._fast.encode_ordinary(text)
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _tokenize(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = list(map(self._ids, texts.cast(pa.string()).to_pylist()))
        return np.fromiter(chain.from_iterable(ids), TOKEN_DTYPE), lengths_to_offsets(
            list(map(len, ids))
        )

    def _safe_cuts(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return a mask of the byte offsets where a text can be split without changing its token ids."""
        is_safe = np.zeros(len(data) + 1, bool)
        spaces = np.flatnonzero(data[:-1] == ord(" "))
        is_safe[spaces] = self._opens_word[data[spaces + 1]]
        is_safe[bounds - 1] = False
        return is_safe

    def _tokenize_words(self, words: pa.Array) -> list[bytes]:
        """Return each word's token ids. Words are concatenated where safe, and the ids are split by byte offset."""
        data, bounds = flatten_bytes(words)
        is_chunk_start = ~self._safe_cuts(data, bounds)[bounds]
        is_chunk_start[::_WORDS_PER_CALL] = True
        ids, _ = self._tokenize(to_binary_array(data, bounds[is_chunk_start]))
        ids_per_word = to_binary_array(
            ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), bounds)
        )
        return ids_per_word.to_numpy(zero_copy_only=False).tolist()

    def _recall(self, words: pa.Array) -> list[bytes]:
        cache_has_capacity = len(self._known) < _MAX_CACHED_WORDS
        cache_keys = words.to_numpy(zero_copy_only=False).tolist()
        encoded = list(map(self._known.get, cache_keys))
        cache_misses = [index for index, ids in enumerate(encoded) if ids is None]
        for index, ids in zip(
            cache_misses, self._tokenize_words(words.take(np.array(cache_misses, int)))
        ):
            encoded[index] = ids
            if cache_has_capacity and len(cache_keys[index]) <= _MAX_CACHED_WORD_BYTES:
                self._known[cache_keys[index]] = ids
        return encoded

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        if not self._by_word:
            return self._tokenize(texts)
        data, text_bounds = flatten_bytes(texts)
        is_boundary = self._safe_cuts(data, text_bounds)
        is_boundary[text_bounds] = True
        word_bounds = np.flatnonzero(is_boundary)

        words = to_binary_array(data, word_bounds).dictionary_encode()
        encoded = self._recall(words.dictionary)
        codes = words.indices.to_numpy()
        lengths = (
            np.fromiter(map(len, encoded), np.int64, len(encoded))
            // TOKEN_DTYPE.itemsize
        )
        ids = np.frombuffer(b"".join(encoded), TOKEN_DTYPE)[
            concat_ranges(lengths_to_offsets(lengths)[codes], lengths[codes])
        ]
        return (
            ids,
            lengths_to_offsets(lengths[codes])[
                np.searchsorted(word_bounds, text_bounds)
            ],
        )
