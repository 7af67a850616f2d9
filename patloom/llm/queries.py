"""Queries that run the corpus operators with production settings on the ``documents`` table of a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patloom.llm.documents import address, read_documents, text_or_empty
from patloom.llm.exact_dedup import exact_duplicates
from patloom.llm.language_id import LanguageModel, identify_languages
from patloom.llm.licences import LicenceModel, scan_licences
from patloom.llm.lm_scoring import score_documents
from patloom.llm.minhash import Similarity
from patloom.llm.mixing import Mix, MixConfig, cycling_weights
from patloom.llm.near_dedup import near_duplicates
from patloom.llm.packing import pack_documents
from patloom.llm.secrets import scan_secrets
from patloom.llm.staging import stage
from patloom.llm.substring_dedup import remove_repeated_spans
from patloom.operators.skew import lookup

STANDARD_MIX = MixConfig(cycling_weights([5, 2, 1]), budget=1.0, max_epochs=3)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the packed 2,048-token sequences, with a checksum of its token ids."""
    chunks = pack_documents(read_documents(spark, data_dir)).withColumn(
        "ids_crc32", F.crc32("token_ids")
    )
    return chunks.select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the largest id and size of each row's exact-duplicate group. One row per group is marked ``kept``."""
    docs = read_documents(spark, data_dir)
    digests = docs.select(
        address().alias("address"), F.sha2(text_or_empty(), 256).alias("text_sha256")
    )
    digests = stage(
        digests.withColumn("row", F.monotonically_increasing_id()), "digests"
    )
    first_rows = digests.groupBy("address").agg(F.min("row").alias("first_row"))
    rows = lookup(
        digests, exact_duplicates(docs).join(first_rows, "address"), "address"
    )
    return rows.selectExpr(
        "doc_id",
        "keep_id",
        "group_size",
        "kept AND row = first_row AS kept",
        "text_sha256",
    )


def backoff_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a word trigram model trained on all other documents."""
    return score_documents(read_documents(spark, data_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled per document, with source weights cycling through 5, 2, 1 and at most three epochs."""
    return Mix(
        read_documents(spark, data_dir), STANDARD_MIX, carry=["doc_id"]
    ).documents()


def licence_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licence families detected in each document and the matching paragraphs."""
    return scan_licences(read_documents(spark, data_dir), LicenceModel.fit(spark))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words removed from each document when only the first occurrence of each 20-word span is kept."""
    deduplicated = remove_repeated_spans(read_documents(spark, data_dir), window=20)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the ids are ``held_out`` of training to measure accuracy."""
    docs = read_documents(spark, data_dir)
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    predictions = identify_languages(docs, LanguageModel.fit(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents connected by a Jaccard similarity of at least 0.85 on three-word shingles."""
    groups = near_duplicates(
        read_documents(spark, data_dir), Similarity(shingle_words=3, threshold=0.85)
    )
    return groups.drop("address")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's credential spans, with counts by kind and a digest of the spans not flagged ``weak``."""
    strong_spans = F.filter("spans", lambda span: ~span["weak"])

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans,
                lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter("spans", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return scan_secrets(read_documents(spark, data_dir)).select(
        "doc_id",
        *map(count_spans, ("assign", "access", "hex")),
        F.sha2(format_spans(strong_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )
