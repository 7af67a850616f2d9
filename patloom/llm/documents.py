"""Helpers to read the documents table, build row keys and filter rows by key."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patloom.storage import files

# A word is a run of characters other than ASCII whitespace.
WORD = r"[^\x20\x09-\x0D]+"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan ``documents.parquet`` in a data folder."""
    return spark.read.parquet(files.join(data_dir, "documents.parquet"))


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and a non-null ``text``, replacing invalid UTF-8 bytes with U+FFFD."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.make_valid_utf8(text_or_empty()).alias("text"),
    )


def address() -> Column:
    """Return a row's composite key: its ``doc_id`` and a text hash that distinguishes texts with the same id.

    The key depends only on the row's contents, so it is deterministic across scans and task retries.
    """
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(text_or_empty()).alias("variant"),
    )


def filter_by_address(docs: DataFrame, addresses: DataFrame) -> DataFrame:
    """Return one unchanged row of ``docs`` for each distinct ``address`` in ``addresses``."""
    keyed_docs = docs.select(address().alias("address"), F.struct("*").alias("row"))
    window = Window.partitionBy("address").orderBy(
        F.to_json(F.col("row").dropFields("text"))
    )
    deduped = keyed_docs.withColumn("repeat", F.row_number().over(window)).filter(
        "repeat = 1"
    )
    return deduped.join(addresses.select("address"), "address", "left_semi").select(
        "row.*"
    )
