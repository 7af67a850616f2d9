"""Predict a patent's year from its number, its inventors, its owners and the words of its title.

Each feature (the ``clue`` column) predicts the mean year of the other patents that share it, and features with lower
variance get more weight. The model is a table of sums, so leave-one-out prediction is an exact subtraction.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patloom.functions.text import words
from patloom.operators.conform import union_tables
from patloom.operators.skew import lookup
from patloom.plans.model import ExtractModel
from patloom.schemas import UNKNOWN_TITLE
from patloom.storage.scratch import materialize

# Patent numbers are issued sequentially, so patents are bucketed by prefixes of this many significant digits.
_BLOCK_DIGITS = (2, 3, 4, 5, 6, 7)

# Prior added to a feature's sum of squared deviations, to avoid overconfidence on small samples.
_PRIOR_SPREAD = 25.0

# The weight of a feature whose years have unit variance.
_WEIGHT_SCALE = 1e9

# Years are expressed as offsets from this year to keep the sums of squares small.
_BASE_YEAR = 2000


def _build_features(model: ExtractModel, patents: DataFrame) -> DataFrame:
    """Return distinct ``patent_id, clue, age`` rows, where ``age`` is the year minus ``_BASE_YEAR``, if known."""

    def hash_feature(df: DataFrame, column: str) -> DataFrame:
        year_offset = (F.col("year").cast("long") - _BASE_YEAR).alias("age")
        return df.select(
            "patent_id", F.xxhash64(F.lit(column), column).alias("clue"), year_offset
        )

    series, number = (
        F.regexp_extract("patent_id", "([^0-9]*)0*([0-9]*)", group) for group in (1, 2)
    )
    number_prefixes = (
        patents.select(
            "patent_id", "year", F.upper(series).alias("series"), number.alias("number")
        )
        .filter(F.col("number") != "")
        .withColumn("digits", F.explode(F.lit(list(_BLOCK_DIGITS))))
        .withColumn(
            "block",
            F.struct(
                "series", F.length("number"), "digits", F.left("number", "digits")
            ),
        )
    )
    with_title = patents.filter(F.col("title") != UNKNOWN_TITLE)
    title_words = with_title.withColumn(
        "word", F.explode(F.array_distinct(words("title")))
    )
    years = patents.select("patent_id", "year")
    return union_tables(
        [
            hash_feature(number_prefixes, "block"),
            hash_feature(title_words, "word"),
            hash_feature(
                model.large_teams.lookup(model.inventor_pairs, years), "inventor_id"
            ),
            hash_feature(
                model.large_consortia.lookup(model.company_pairs, years), "company_id"
            ),
        ]
    )


def predict_years(model: ExtractModel) -> DataFrame:
    """``patent_id, year, predicted_year`` for every patent. One without a usable clue gets the others' mean year."""
    patents = materialize(
        model.bibliography.select("patent_id", "title", "year"), "patents"
    )
    features = materialize(_build_features(model, patents), "clues")
    year_offset = F.col("age")
    feature_stats = features.groupBy("clue").agg(
        F.count(year_offset).alias("n"),
        F.sum(year_offset).alias("total"),
        F.sum(year_offset * year_offset).alias("squares"),
    )

    own_offset = F.coalesce(year_offset, F.lit(0))
    n = F.col("n") - year_offset.isNotNull().cast("int")
    total = F.col("total") - own_offset
    sum_squares = F.col("squares") - own_offset * own_offset
    variance = (sum_squares - total * (total / n) + _PRIOR_SPREAD) / n + 0.25
    # Integer weights make the sums independent of aggregation order.
    weight = F.floor(_WEIGHT_SCALE / (variance * variance))
    estimates = (
        lookup(features, feature_stats, "clue")
        .filter(n > 0)
        .select("patent_id", weight.alias("weight"), (total / n).alias("suggestion"))
        .withColumn("pull", F.rint(F.col("weight") * F.col("suggestion")).cast("long"))
        .groupBy("patent_id")
        .agg(
            (_BASE_YEAR + F.try_divide(F.sum("pull"), F.sum("weight"))).alias(
                "estimate"
            )
        )
    )

    year = F.col("year")
    year_count, year_sum = patents.agg(F.count(year), F.sum(year)).first()
    loo_mean = F.try_divide(
        F.lit(year_sum or 0) - F.coalesce(year, F.lit(0)),
        year_count - year.isNotNull().cast("int"),
    )
    predicted = (
        F.round(F.coalesce("estimate", loo_mean)).cast("int").alias("predicted_year")
    )
    return patents.join(estimates, "patent_id", "left").select(
        "patent_id", "year", predicted
    )


def evaluate(predictions: DataFrame) -> DataFrame:
    """Return one row with the held-out mean absolute error in years and a baseline that always predicts the median."""
    with_year = predictions.dropna(subset="year")
    median = with_year.agg(F.median("year")).scalar()
    errors = with_year.withColumns(
        {
            "miss": F.col("predicted_year") - F.col("year"),
            "naive": median - F.col("year"),
        }
    )
    return errors.agg(
        F.count("*").alias("held_out"),
        F.avg(F.abs("miss")).alias("mean_absolute_error"),
        F.avg(F.abs("naive")).alias("baseline_error"),
    )
