"""Cluster patents into topics using spherical k-means on the TF-IDF vectors of their full abstracts.

Each iteration is one scan: every task assigns its patents to topics and sums their vectors, and only the partial sums
are shuffled. The model has at most ``topics * NUM_TERMS`` weights, about 20 MB, regardless of data size. Initial
centroids are sampled by a hash of the text and sums are exact, so unlike with MLlib's k-means the topics do not
depend on how the input is partitioned.
"""

from functools import partial
from itertools import count
from typing import NamedTuple

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patloom.functions.text import words
from patloom.learning import topic_vectors
from patloom.operators.ranking import top_k, top_k_per_group
from patloom.plans.rankings import count_patents
from patloom.storage.scratch import materialize


class Topics(NamedTuple):
    """Clustering result: topic assignments (``assigned``), final ``tightness`` and iteration count (``passes``).

    Tightness measures cluster cohesion: the summed norms of the per-topic vector sums, divided by the norm of the sum
    of all vectors.
    """

    assigned: DataFrame
    tightness: float
    passes: int


def _inverse_document_frequencies(docs: DataFrame) -> np.ndarray:
    frequencies = (
        docs.select(F.explode(F.array_distinct("terms")).alias("term"))
        .groupBy("term")
        .count()
        .toArrow()
    )
    idf = np.zeros(topic_vectors.NUM_TERMS)
    idf[frequencies["term"].to_numpy()] = np.log(
        docs.count() / frequencies["count"].to_numpy()
    )
    return idf


def _update_centroids(
    docs: DataFrame, idf: Broadcast, centroids: Broadcast | None, topics: int
) -> tuple[Broadcast, float]:
    """Run one k-means iteration. Return the new centroids as a broadcast, and the tightness under the given ones."""
    sum_partition = partial(
        topic_vectors.sum_by_topic, idf=idf, centroids=centroids, topics=topics
    )
    partial_sums = docs.mapInArrow(
        sum_partition, "topic BIGINT, term BIGINT, weight BIGINT"
    )
    sums = (
        partial_sums.groupBy("topic", "term")
        .agg(F.sum("weight").alias("weight"))
        .toArrow()
    )
    new_centroids, tightness = topic_vectors.to_centroids(sums, topics)
    return docs.sparkSession.sparkContext.broadcast(new_centroids), tightness


def learn_topics(
    patents: DataFrame, topics: int = 20, tolerance: float = 0.001
) -> Topics:
    """Give ``patent_id, year, words, topic`` for every patent whose abstract has a word; ``words`` has no repeats.

    Passes go on until one raises the tightness by less than ``tolerance``.
    """
    if tolerance <= 0:
        raise ValueError("tolerance must be positive")
    terms = F.transform(
        "words", lambda word: F.pmod(F.hash(word), topic_vectors.NUM_TERMS)
    )
    docs = patents.select(
        "patent_id", "year", words("abstract").alias("words")
    ).withColumns({"terms": terms, "words": F.array_distinct("words")})
    docs = materialize(docs, "texts").filter(F.size("terms") > 0)
    idf = patents.sparkSession.sparkContext.broadcast(
        _inverse_document_frequencies(docs)
    )

    # Deduplicate by hash so that identical abstracts cannot seed multiple centroids.
    terms_hash = F.xxhash64("terms").alias("draw")
    seed_hashes = top_k(docs.select(terms_hash).distinct(), ["draw"], topics)
    seeds = (
        docs.select(terms_hash, "terms")
        .join(F.broadcast(seed_hashes), "draw")
        .distinct()
    )
    centroids, _ = _update_centroids(
        seeds.select("terms", (F.col("position") - 1).alias("topic")), idf, None, topics
    )
    prev_tightness = 0.0
    for iteration in count(1):
        new_centroids, tightness = _update_centroids(
            docs.select("terms"), idf, centroids, topics
        )
        if tightness - prev_tightness < tolerance:
            break
        centroids.unpersist()
        centroids = new_centroids
        prev_tightness = tightness

    assign = partial(topic_vectors.assign_topics, idf=idf, centroids=centroids)
    assignments = docs.mapInArrow(
        assign, "patent_id STRING, year INT, words ARRAY<STRING>, topic INT"
    )
    return Topics(assignments, tightness, iteration)


def get_top_topic_words(assignments: DataFrame, per_topic: int = 10) -> DataFrame:
    """Return each topic's most distinctive words: those frequent in the topic and much less frequent overall."""
    counts = count_patents(
        assignments.select("topic", F.explode("words").alias("word")), "topic", "word"
    )
    topic_sizes = assignments.groupBy("topic").agg(F.count("*").alias("size"))
    topic_freq = F.col("patent_count") / F.col("size")
    corpus_freq = F.col("everywhere") / assignments.agg(F.count("*")).scalar()
    scored = (
        counts.withColumn(
            "everywhere", F.sum("patent_count").over(Window.partitionBy("word"))
        )
        .join(F.broadcast(topic_sizes), "topic")
        .withColumn("score", topic_freq * F.log(topic_freq / corpus_freq))
    )
    top_words = top_k_per_group(scored, ["topic"], [F.desc("score"), "word"], per_topic)
    return top_words.select("topic", "position", "word", "patent_count", "score")
