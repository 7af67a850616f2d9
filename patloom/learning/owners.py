"""Suggest owners for patents from the companies that their inventors have worked for.

An inventor's affinity to a company is the recency-weighted fraction of their earlier patents that it owns. A
company's score for a patent is the maximum affinity across the patent's inventors, so each of a patent's top k
companies is in the top k of at least one of its inventors. Pruning to k companies per inventor is therefore lossless,
even for an inventor with thousands of companies.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patloom.operators.ranking import top_k_per_group
from patloom.plans.model import ExtractModel
from patloom.storage.scratch import materialize, materialize_all

# A patent's weight decays by this factor per year. Weights are scaled to integers so that sums are deterministic.
_YEARLY_DECAY = 0.8
_WEIGHT_SCALE = 10_000


class OwnerSuggester:
    """Trains on patents before ``test_from_year``, and scores later patents and those without an owner."""

    def __init__(self, model: ExtractModel, test_from_year: int, k: int = 3):
        self._model = model
        self._test_from_year = test_from_year
        self._k = k
        owned = model.owned_patents.withColumn("owned", F.lit(True))
        patents = model.bibliography.join(owned, "patent_id", "left")
        should_score = F.col("owned").isNull() | (F.col("year") >= test_from_year)
        tables = materialize_all(
            {
                "holdings": model.large_consortia.lookup(
                    model.company_pairs, model.patent_years
                ),
                "scored": patents.filter(should_score).select("patent_id"),
            }
        )
        self._scored = tables["scored"]
        self._training = tables["holdings"].filter(F.col("year") < test_from_year)
        self._held_out = tables["holdings"].filter(F.col("year") >= test_from_year)
        patent_counts = self._training.groupBy("company_id").count()
        self._largest = [
            row.company_id
            for row in patent_counts.orderBy(F.desc("count"), "company_id").take(k)
        ]

    def _affinities(self) -> DataFrame:
        """Return ``inventor_id, company_id, score`` for each inventor's top k companies."""
        weight = F.ceil(
            _WEIGHT_SCALE
            * F.pow(_YEARLY_DECAY, self._test_from_year - 1 - F.col("year"))
        )
        history = self._model.link(self._model.inventor_pairs, self._training)
        pair_weights = materialize(
            history.groupBy("inventor_id", "company_id").agg(
                F.sum(weight).alias("weight")
            ),
            "ties",
        )
        totals = pair_weights.groupBy("inventor_id").agg(F.sum("weight").alias("total"))
        top_companies = top_k_per_group(
            pair_weights, ["inventor_id"], [F.desc("weight"), "company_id"], self._k
        )
        # Smooth the denominator by half a patent's weight so that one old patent cannot outrank a long history.
        score = F.col("weight") / (F.col("total") + _WEIGHT_SCALE / 2)
        return top_companies.join(totals, "inventor_id").select(
            "inventor_id", "company_id", score.alias("score")
        )

    def suggest(self) -> DataFrame:
        """Return ``patent_id, position, company_id`` ranked by score, padded to k with the largest companies."""
        model = self._model
        patent_inventors = model.large_teams.lookup(
            model.inventor_pairs, self._scored, "left_semi"
        )
        affinities = model.hot_inventors.lookup(
            patent_inventors, self._affinities()
        ).drop("inventor_id")
        largest = F.posexplode(F.lit(self._largest).cast("array<string>")).alias(
            "place", "company_id"
        )
        fallback_score = -1.0 - F.col("place")
        fallbacks = (
            self._scored.select("patent_id", largest)
            .withColumn("score", fallback_score)
            .drop("place")
        )
        candidates = (
            affinities.unionByName(fallbacks)
            .groupBy("patent_id", "company_id")
            .agg(F.max("score").alias("score"))
        )
        top_companies = top_k_per_group(
            candidates, ["patent_id"], [F.desc("score"), "company_id"], self._k
        )
        return top_companies.select("patent_id", "position", "company_id")

    def evaluate(self, suggestions: DataFrame) -> DataFrame:
        """Return one row with the held-out hit rate and a baseline that always suggests the largest companies."""
        return (
            self._held_out.join(suggestions, ["patent_id", "company_id"], "left")
            .groupBy("patent_id")
            .agg(
                F.bool_or(F.col("position").isNotNull()).alias("hit"),
                F.bool_or(F.col("company_id").isin(self._largest)).alias("naive"),
            )
            .agg(
                F.count("*").alias("held_out"),
                F.avg(F.col("hit").cast("int")).alias("hit_rate"),
                F.avg(F.col("naive").cast("int")).alias("baseline_hit_rate"),
            )
        )
