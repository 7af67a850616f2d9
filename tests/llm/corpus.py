"""Small synthetic corpora for tests."""

import random
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

COLUMNS = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "address row repeat size draw before length block name node label rank digest guess score spans kept keep_id "
    "segments origin notices carried fingerprint start turn"
).split()


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(seed: int, n_words: int, vocabulary: int = 5000) -> str:
    """Generate a text of random words, deterministic for a given seed."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def replace_words(text: str, seed: int, n_replacements: int) -> str:
    """Replace ``n_replacements`` randomly chosen words in the text with new ones."""
    words, rng = text.split(), random.Random(seed)
    for index in rng.sample(range(len(words)), n_replacements):
        words[index] = f"new{seed}x{index}"
    return " ".join(words)


def documents(
    spark: SparkSession, texts: Sequence[str | None], partitions: int = 3
) -> DataFrame:
    """Build a DataFrame of the texts with sequential doc_ids starting at 0."""
    return make_df(
        spark, "doc_id BIGINT, text STRING", list(enumerate(texts))
    ).repartition(partitions)


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMN_NAMES})


SHARED = prose(1, 60)
REPEATED = prose(2, 50)
LONG = prose(3, 120_000)

# Covers nulls in every column, empty and whitespace-only texts, a very long text, and duplicate texts and ids.
EDGE_CASE_ROWS = [
    (1, SHARED, "en", "a", 1),
    (2, SHARED, None, "b", None),
    (3, None, "en", "a", 0),
    (4, "", "en", None, 0),
    (5, " \t\r\n\x0b\x0c", "en", "b", 6),
    (6, LONG, "en", None, 1),
    (7, REPEATED, "en", "c", 1),
    (7, REPEATED, "en", "c", 1),
    (8, prose(4, 30), "en", "c", 1),
    (8, prose(5, 40), "en", "a", 1),
    (None, prose(6, 25), "en", "b", 1),
    (None, SHARED, "en", "b", 1),
    (-9, "Ünïcode stays whole 😀 <|endoftext|> \x00 it's  \n\n done", "en", "é", 1),
]
