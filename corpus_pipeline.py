"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and works on all rows that the stage before it kept. All but the last return
the columns of their input, extra ones included. An empty table stays empty throughout.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from patloom.llm.documents import read_documents
from patloom.llm.exact_dedup import drop_exact_duplicates
from patloom.llm.language_id import LanguageModel, filter_by_language
from patloom.llm.minhash import Similarity
from patloom.llm.mixing import Mix
from patloom.llm.near_dedup import drop_near_duplicates
from patloom.llm.packing import pack_documents
from patloom.llm.queries import STANDARD_MIX
from patloom.llm.staging import stage
from patloom.session import build_session
from patloom.storage.scratch import Scratch


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language classifier on the labelled rows and keep the rows it classifies confidently.

    Filtering uses the prediction, not the row's label, which may be null. Texts that are null or contain no letters
    are dropped.
    """
    return filter_by_language(docs, LanguageModel.fit(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest id. Null and empty texts are treated as equal."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates at 80% similarity of five-word shingles, keeping the smallest id in each cluster.

    Texts without words are kept.
    """
    return drop_near_duplicates(docs, Similarity(shingle_words=5, threshold=0.8))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample rows to match the target weight of each source, including the null source.

    Texts without words are dropped.
    """
    return Mix(docs, STANDARD_MIX).rows()


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, and pack the chunks into 2,048-token sequences.

    Null text is treated as empty.
    """
    return pack_documents(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_documents(spark, sf_dir)
    *preprocessing_stages, (final_name, final_transform) = STAGES
    with Scratch(spark) as scratch:
        for name, transform in preprocessing_stages:
            docs = stage(transform(spark, docs, sf_dir), name, scratch)
        return stage(final_transform(spark, docs, sf_dir), final_name)


def main() -> None:
    """Run the pipeline from the command line or under ``spark-submit``."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("data", help="folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the packed pieces")
    args = parser.parse_args()
    run(build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
