"""Predict an inventor's country from their patents, companies and name prefixes and suffixes.

Each feature (the ``clue`` column) casts weighted votes for the countries of the other inventors who share it. The
model is a table of counts, so an inventor can be excluded from training by exact subtraction. This gives
leave-one-out predictions for all inventors in a single pass, without cross-validation folds.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patloom.functions.text import is_known_country, words
from patloom.operators.conform import union_tables
from patloom.operators.skew import lookup
from patloom.plans.model import ExtractModel
from patloom.schemas import UNKNOWN_INVENTOR
from patloom.storage.scratch import materialize

# Vote weight per feature. Integer weights make the sums independent of aggregation order.
_PATENT_WEIGHT = _COMPANY_VOTES = 1_000_000
_NAME_WEIGHT = 300_000

# A feature only votes for countries that account for at least 1 in N of its inventors.
_INFORMATIVE_ONE_IN = 10


def _build_features(model: ExtractModel, inventors: DataFrame) -> DataFrame:
    """Return each inventor's hashed features and their weights as distinct ``inventor_id, clue, votes`` rows."""

    def hash_feature(df: DataFrame, column: str, weight: int) -> DataFrame:
        return df.select(
            "inventor_id",
            F.xxhash64(F.lit(column), column).alias("clue"),
            F.lit(weight).alias("votes"),
        )

    word = F.col("word")
    affixes = F.array(
        F.concat(F.substring(word, 1, 3), F.lit("-")),
        F.concat(F.lit("-"), F.substring(word, -3, 3)),
    )
    name_affixes = (
        inventors.filter(F.col("name") != UNKNOWN_INVENTOR)
        .select("inventor_id", F.explode(words("name")).alias("word"))
        .filter(F.length(word) > 2)
        .select("inventor_id", F.explode(affixes).alias("affix"))
    )
    raw_features = union_tables(
        [
            hash_feature(model.relationships, "company_id", _COMPANY_VOTES),
            hash_feature(name_affixes, "affix", _NAME_WEIGHT),
        ]
    )
    return hash_feature(model.inventor_pairs, "patent_id", _PATENT_WEIGHT).unionByName(
        raw_features.distinct()
    )


def _leave_one_out_mode(inventors: DataFrame) -> Column:
    """Return the most frequent label excluding the current row. It is always one of the top two labels overall."""
    top_labels = (
        inventors.dropna(subset="label")
        .groupBy("label")
        .count()
        .orderBy(F.desc("count"), "label")
        .take(2)
    )
    null_candidate = F.struct(
        F.lit(0).cast("long").alias("fewer"),
        F.lit(None).cast("string").alias("country"),
    )
    candidates = [
        F.struct(
            (F.col("label").eqNullSafe(label).cast("long") - count).alias("fewer"),
            F.lit(label).alias("country"),
        )
        for label, count in top_labels
    ]
    return F.array_min(F.array(null_candidate, *candidates))["country"]


def predict_countries(model: ExtractModel) -> DataFrame:
    """Return ``inventor_id, country, predicted_country`` for every inventor."""
    label = F.when(is_known_country("country"), F.col("country"))
    inventors = materialize(model.inventors.withColumn("label", label), "inventors")
    features = model.hot_inventors.lookup(
        _build_features(model, inventors), inventors.select("inventor_id", "label")
    )
    features = materialize(features, "clues")

    label_counts = (
        features.dropna(subset="label")
        .groupBy("clue", F.col("label").alias("candidate"))
        .agg(F.count("*").alias("holders"))
        .groupBy("clue")
        .agg(
            F.sum("holders").alias("total"),
            F.collect_list(F.struct("candidate", "holders")).alias("tally"),
        )
        .withColumn(
            "tally",
            F.filter(
                "tally",
                lambda entry: entry["holders"] * _INFORMATIVE_ONE_IN
                >= F.col("total") - 1,
            ),
        )
    )
    loo_count = F.col("holders") - F.col("candidate").eqNullSafe(F.col("label")).cast(
        "int"
    )
    loo_total = F.col("total") - F.col("label").isNotNull().cast("int")
    top_candidates = (
        lookup(features, label_counts, "clue")
        .select("inventor_id", "label", "votes", "total", F.inline("tally"))
        .filter((loo_count > 0) & (loo_count * _INFORMATIVE_ONE_IN >= loo_total))
        .groupBy("inventor_id", "candidate")
        .agg(
            F.sum(F.floor(F.col("votes") * (loo_count / (loo_total + 1)))).alias(
                "votes"
            )
        )
        .groupBy("inventor_id")
        .agg(
            F.min_by("candidate", F.struct(-F.col("votes"), "candidate")).alias(
                "winner"
            )
        )
    )
    predicted = F.coalesce("winner", _leave_one_out_mode(inventors)).alias(
        "predicted_country"
    )
    return inventors.join(top_candidates, "inventor_id", "left").select(
        "inventor_id", "country", predicted
    )


def evaluate(predictions: DataFrame) -> DataFrame:
    """Return one row with the held-out ``accuracy`` and a majority-class baseline, ignoring unknown countries."""
    return (
        predictions.filter(is_known_country("country"))
        .groupBy("country")
        .agg(
            F.count("*").alias("known"),
            F.count_if(F.col("country") == F.col("predicted_country")).alias("right"),
        )
        .agg(
            F.sum("known").alias("held_out"),
            (F.sum("right") / F.sum("known")).alias("accuracy"),
            (F.max("known") / F.sum("known")).alias("baseline_accuracy"),
        )
    )
