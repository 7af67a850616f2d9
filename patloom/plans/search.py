"""Term trends and keyword search over titles and abstracts."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patloom.functions.text import words
from patloom.operators.ranking import top_k
from patloom.schemas import UNKNOWN_TITLE
from patloom.storage.scratch import materialize

# Standard BM25 parameters: k1 controls term frequency saturation and b controls document length normalization.
_BM25_K1 = 1.2
_BM25_B = 0.75


def rising_title_terms(
    patents: DataFrame,
    earlier: tuple[int, int],
    recent: tuple[int, int],
    limit: int = 100,
) -> DataFrame:
    """Return the title terms whose patent counts grew fastest between two inclusive year ranges."""
    in_earlier = F.col("year").between(*earlier)
    in_recent = F.col("year").between(*recent)
    term_counts = (
        patents.filter((in_earlier | in_recent) & (F.col("title") != UNKNOWN_TITLE))
        .select("year", F.explode(F.array_distinct(words("title"))).alias("word"))
        .groupBy("word")
        .agg(
            F.count_if(in_earlier).alias("earlier_count"),
            F.count_if(in_recent).alias("recent_count"),
        )
        .filter(F.col("recent_count") > 0)
        .withColumn(
            "growth", (F.col("recent_count") + 1) / (F.col("earlier_count") + 1)
        )
    )
    top_terms = top_k(
        term_counts, [F.desc("growth"), F.desc("recent_count"), "word"], limit
    )
    return top_terms.select(
        "word", "position", "earlier_count", "recent_count", "growth"
    )


def keyword_search(patents: DataFrame, query: str, limit: int = 100) -> DataFrame:
    """Return the patents whose title and abstract best match ``query``, ranked by BM25.

    Each document is tokenized once and immediately reduced to its length and query term frequencies, so tokens are
    never shuffled.
    """
    terms = patents.sparkSession.sql("VALUES (:search)", args={"search": query})
    terms = terms.select(F.array_distinct(words("col1"))).first()[0]
    if not terms:
        raise ValueError(f"No words to search for in {query!r}")
    tf_cols = [f"hits_{i}" for i in range(len(terms))]
    doc_length = F.size("words")
    term_counts = patents.withColumn(
        "words", words(F.concat_ws(" ", "title", "abstract"))
    ).select(
        F.when(
            F.arrays_overlap("words", F.lit(terms)), F.struct("patent_id", "title")
        ).alias("match"),
        doc_length.alias("length"),
        *(
            (doc_length - F.size(F.array_remove("words", term))).alias(name)
            for term, name in zip(terms, tf_cols)
        ),
    )
    term_counts = materialize(term_counts, "term-counts")
    num_docs, avg_doc_length, *doc_freqs = term_counts.agg(
        F.count("*"),
        F.avg("length"),
        *(F.count_if(F.col(name) > 0) for name in tf_cols),
    ).first()

    length_norm = _BM25_K1 * (
        1 - _BM25_B + _BM25_B * F.col("length") / (avg_doc_length or 1.0)
    )
    score = sum(
        math.log(1 + (num_docs - freq + 0.5) / (freq + 0.5))
        * (_BM25_K1 + 1)
        * F.col(name)
        / (F.col(name) + length_norm)
        for name, freq in zip(tf_cols, doc_freqs)
    )
    matches = term_counts.filter(F.col("match").isNotNull()).select(
        "match.*", score.alias("score")
    )
    top_matches = top_k(matches, [F.round("score", 6).desc(), "patent_id"], limit)
    return top_matches.select("patent_id", "position", "title", "score")
