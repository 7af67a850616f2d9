"""Executor-side TF-IDF and k-means operations on Arrow batches of hashed terms, used for topic clustering."""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle

# Number of hash buckets for words. This bounds the model size regardless of the vocabulary.
NUM_TERMS = 1 << 18

# Vectors are summed in fixed point, as multiples of 1 / _FIXED_POINT_SCALE, so sums do not depend on partitioning.
_FIXED_POINT_SCALE = 1 << 20

# A term-to-row index, and a weight matrix with those rows and one column per topic.
Centroids = tuple[np.ndarray, np.ndarray]

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _compute_tfidf_vectors(
    terms: pa.ListArray, idf: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return L2-normalised TF-IDF vectors in sparse COO format: row ids, term ids and values."""
    flat_indices = (
        terms.value_parent_indices().to_numpy() * NUM_TERMS + terms.flatten().to_numpy()
    )
    unique_indices, counts = np.unique(flat_indices, return_counts=True)
    row_ids, term_ids = np.divmod(unique_indices, NUM_TERMS)
    values = counts * idf[term_ids]
    norms = np.sqrt(np.bincount(row_ids, values * values))
    return row_ids, term_ids, values / np.where(norms > 0, norms, 1)[row_ids]


def _find_nearest_centroids(
    row_ids: np.ndarray, term_ids: np.ndarray, values: np.ndarray, centroids: Centroids
) -> np.ndarray:
    """Return the index of each row's nearest centroid by cosine similarity. Rows must be non-empty."""
    term_index, weights = centroids
    row_starts = np.flatnonzero(np.diff(row_ids, prepend=-1))
    return np.add.reduceat(
        weights[term_index[term_ids]] * values[:, None].astype(np.float32), row_starts
    ).argmax(axis=1)


def to_centroids(sums: pa.Table, topics: int) -> tuple[Centroids, float]:
    """Compute unit-length centroids and their tightness from the ``topic, term, weight`` vector sums."""
    used_terms, inverse = np.unique(sums["term"].to_numpy(), return_inverse=True)
    term_index = np.full(NUM_TERMS, len(used_terms), dtype=np.int32)
    term_index[used_terms] = np.arange(len(used_terms))
    weights = np.zeros((len(used_terms) + 1, topics))
    weights[inverse, sums["topic"].to_numpy()] = sums["weight"].to_numpy()
    norms = np.linalg.norm(weights, axis=0)
    tightness = norms.sum() / max(np.linalg.norm(weights.sum(axis=1)), 1)
    return (term_index, (weights / np.maximum(norms, 1)).astype(np.float32)), float(
        tightness
    )


def sum_by_topic(
    batches: Iterator[pa.RecordBatch],
    idf: Broadcast,
    centroids: Broadcast | None,
    topics: int,
) -> Iterator[pa.RecordBatch]:
    """Sum a partition's vectors as ``topic, term, weight``. Without centroids, use the input's ``topic`` column."""
    totals = np.zeros(topics * NUM_TERMS, dtype=np.int64)
    for batch in filter(len, batches):
        row_ids, term_ids, values = _compute_tfidf_vectors(batch["terms"], idf.value)
        topic_ids = (
            _find_nearest_centroids(row_ids, term_ids, values, centroids.value)
            if centroids
            else batch["topic"].to_numpy()
        )
        np.add.at(
            totals,
            topic_ids[row_ids].astype(np.int64) * NUM_TERMS + term_ids,
            np.rint(values * _FIXED_POINT_SCALE).astype(np.int64),
        )
    nonzero = np.flatnonzero(totals)
    yield pa.record_batch(
        [*np.divmod(nonzero, NUM_TERMS), totals[nonzero]],
        names=["topic", "term", "weight"],
    )


def assign_topics(
    batches: Iterator[pa.RecordBatch], idf: Broadcast, centroids: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Replace each row's ``terms`` with the ``topic`` of its nearest centroid."""
    for batch in filter(len, batches):
        topic_ids = _find_nearest_centroids(
            *_compute_tfidf_vectors(batch["terms"], idf.value), centroids.value
        )
        yield batch.drop_columns("terms").append_column(
            "topic", pa.array(topic_ids, pa.int32())
        )
