"""Stupid-backoff scores (Brants et al., "Large language models in machine translation", 2007), computed as a join.

Documents are exploded into n-grams. Each hash partition aggregates its part of the count table and joins the counts
back to the n-grams, and the scores are summed per document. No n-grams are pruned, and the model is never collected
on a single node. N-grams are compared by a 64-bit hash.
"""

from collections.abc import Callable
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patloom.llm.arrays import Words, lengths_to_offsets, chain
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

_NGRAM_COUNT_DTYPE = np.dtype([("key", "<u8"), ("count", "<u4")])
_TOTAL_DTYPE = np.dtype("<i8")

# Pseudocount for out-of-vocabulary words.
_UNSEEN_COUNT = 0.5

_SCORES_SCHEMA = (
    "doc_id long, n_words long, n_unseen long, n_backoffs long, log10_score double"
)


def _hash_ngrams(words: Words, order: int) -> list[np.ndarray]:
    """Return the hashes of all n-grams, for n from 1 to ``order``."""
    hashes = words.hashes()
    ngram_hashes = accumulate(
        range(1, order),
        lambda acc, offset: chain(acc[:-1], hashes[offset:]),
        initial=hashes,
    )
    return [keys[words.gram_starts(n)] for n, keys in enumerate(ngram_hashes, 1)]


def _emit_ngram_counts(
    order: int, self_trained: bool, block: Block, key_filter: Callable
) -> np.ndarray:
    keys = np.concatenate(_hash_ngrams(block.words, order))
    unique_keys, counts = np.unique(keys[key_filter(keys)], return_counts=True)
    is_training = self_trained or block.number < 0
    return np.rec.fromarrays(
        [unique_keys, counts * is_training], dtype=_NGRAM_COUNT_DTYPE
    )


def _join_counts(records: np.ndarray, _senders: np.ndarray) -> tuple[slice, np.ndarray]:
    ngram_idx = np.unique(records["key"], return_inverse=True)[1]
    count_table = np.bincount(ngram_idx, records["count"]).astype(_TOTAL_DTYPE)
    return slice(None), count_table[ngram_idx]


def _score_block(
    block: Block,
    totals: np.ndarray,
    order: int,
    backoff: float,
    corpus_size: int,
    leave_one_out: bool,
) -> pa.Table:
    """Score a block, given the corpus count of each distinct n-gram (``totals``) and ``corpus_size`` in words."""
    words = block.words
    doc_idx = block.words.text_numbers()
    starts = [words.gram_starts(n) for n in range(1, order + 1)]
    ngram_idx = np.unique(
        np.concatenate(_hash_ngrams(words, order)), return_inverse=True
    )[1]
    counts = totals[ngram_idx]
    if leave_one_out:
        doc_ngram_keys = doc_idx[np.concatenate(starts)] * len(totals) + ngram_idx
        _, inverse, in_doc_counts = np.unique(
            doc_ngram_keys, return_inverse=True, return_counts=True
        )
        counts -= in_doc_counts[inverse]
    unigrams, *higher_orders = np.split(
        counts, lengths_to_offsets(list(map(len, starts)))[1:-1]
    )

    ratio = (
        np.maximum(unigrams, _UNSEEN_COUNT)
        / np.maximum(corpus_size - leave_one_out * words.lengths, 1)[doc_idx]
    )
    backoffs = np.zeros(len(doc_idx), np.int64)
    context_counts = unigrams.copy()
    for context_len, (start, count) in enumerate(zip(starts[1:], higher_orders), 1):
        seen = count > 0
        ratio[start[seen] + context_len] = count[seen] / context_counts[start[seen]]
        backoffs[start[~seen] + context_len] += 1
        context_counts[start] = count

    sum_by_doc = partial(np.bincount, doc_idx, minlength=len(block.doc_ids))
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "n_words": words.lengths,
            "n_unseen": sum_by_doc(unigrams == 0).astype(np.int64),
            "n_backoffs": sum_by_doc(backoffs).astype(np.int64),
            "log10_score": sum_by_doc(
                np.log10(ratio) + backoffs * np.log10(backoff)
            ).astype(float),
        }
    )


def score_documents(
    docs: DataFrame,
    training_docs: DataFrame | None = None,
    order: int = 3,
    backoff: float = 0.4,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Score every word of ``docs`` given the ``order - 1`` lower-cased words before it in its document.

    A word scores count(n-gram) / count(context) for its longest observed n-gram, multiplied by ``backoff`` for each
    longer, unseen one. Counts come from all of ``training_docs``. If it is omitted, they come from all *other* rows
    of ``docs`` (leave-one-out), so that a document's own n-grams do not inflate its score. A duplicate row counts as
    another row.

    Returns per row: ``doc_id``, ``n_words``, ``n_unseen`` (out-of-vocabulary words), ``n_backoffs``, ``log10_score``
    (summed over the words) and ``perplexity``. An empty or null text has a score of 0 and a null perplexity.
    """
    if order < 1 or not 0 < backoff <= 1:
        raise ValueError("order must be positive, and backoff above 0 and at most 1")

    def stage_blocks(df: DataFrame) -> DataFrame:
        return stage(
            build_word_blocks(
                select_id_and_text(df).withColumn("text", F.lower("text")), block_bytes
            ),
            "blocks",
        )

    self_trained = training_docs is None
    doc_blocks = stage_blocks(docs)
    # Negative block ids identify a separate training corpus.
    training_blocks = (
        doc_blocks
        if self_trained
        else stage_blocks(training_docs).withColumn("block", -1 - F.col("block"))
    )
    blocks = doc_blocks if self_trained else doc_blocks.unionByName(training_blocks)
    corpus_size = total_words(training_blocks)
    n_ngrams = order * (
        corpus_size if self_trained else corpus_size + total_words(doc_blocks)
    )
    counts = NgramJoin(
        _NGRAM_COUNT_DTYPE,
        partial(_emit_ngram_counts, order, self_trained),
        _join_counts,
    ).run(blocks, n_ngrams, order)

    def score_group(block: pa.Table, messages: pa.Table) -> pa.Table:
        return _score_block(
            Block.read(block),
            unpack_messages(messages, _TOTAL_DTYPE)[1],
            order,
            backoff,
            corpus_size,
            self_trained,
        )

    cogrouped = doc_blocks.groupBy("block").cogroup(
        counts.filter("receiver >= 0").groupBy("receiver")
    )
    perplexity = F.pow(F.lit(10.0), -F.try_divide("log10_score", "n_words"))
    return cogrouped.applyInArrow(score_group, _SCORES_SCHEMA).withColumn(
        "perplexity", perplexity
    )
