"""Licence scanning with a trained paragraph classifier, using only DataFrame functions.

A multinomial logistic regression over word unigrams and bigrams classifies each paragraph as a licence family,
``unknown`` (an unlisted licence) or plain prose. Held-out examples are used to calibrate its probabilities and set the
confidence threshold. A family is reported only if the paragraph also matches one of that family's templates.
The model is small and is embedded in the query plan, so scanning needs no shuffle.
"""

import json
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import cycle, product

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patloom.llm import licence_texts as texts
from patloom.llm.documents import select_id_and_text
from patloom.storage.scratch import Scratch

UNKNOWN, PROSE = "unknown", "prose"
CLASSES = (*texts.FAMILIES, UNKNOWN, PROSE)

# A paragraph ends at a blank line, or at a line that ends a sentence. Other line breaks are treated as line wrapping.
_PARAGRAPH_BREAK = r"\n(?:\s*\n|(?<=[.!?]\r?\n))"

_EXAMPLES_PER_CLASS = 300
_PROSE_FACTOR = 10
_TEMPERATURES = [0.25 * 1.25**step for step in range(13)]


def _nested_literal(value, schema: str) -> Column:
    """Build a nested literal column, passing the value to Spark as a single JSON string."""
    return F.from_json(F.lit(json.dumps(value)), schema)


def _tokenize(text: Column) -> Column:
    return F.split(
        F.replace(F.lower(text), F.lit("licence"), F.lit("license")), "[^a-z0-9]+"
    )


def _build_ngrams(tokens: Column) -> Column:
    return F.concat(
        tokens,
        F.transform(
            tokens, lambda token, i: F.concat(token, F.lit(" "), F.get(tokens, i + 1))
        ),
    )


def _extract_features(tokens: Column, vocabulary: list[str]) -> Column:
    return F.array_distinct(
        F.filter(_build_ngrams(tokens), lambda ngram: ngram.isin(vocabulary))
    )


def _informative_ngrams(text: Column) -> Column:
    """Return the distinct n-grams of a text, excluding those that contain only stop words."""
    stop_words = _nested_literal(texts.FUNCTION_WORDS, "array<string>")

    def is_informative(ngram: Column) -> Column:
        return ngram.rlike(r"^\w+( \w+)?$") & (
            F.size(F.array_except(F.split(ngram, " "), stop_words)) > 0
        )

    return F.array_distinct(F.filter(_build_ngrams(_tokenize(text)), is_informative))


def _generate_grants(templates: Sequence[str], names: Sequence[str]) -> Iterator[str]:
    """Format every template with every name, cycling through versions so that none becomes predictive of a family."""
    versions = cycle(texts.VERSIONS)
    return (
        template.format(name + next(versions))
        for template, name in product(templates, names)
    )


def _get_noise_ngrams(vocabulary: list[str]) -> tuple[list[str], int]:
    """Return the n-grams that may occur in ordinary prose, and the number of neutral ones.

    Neutral n-grams are not specific to a licence name, and are listed first.
    """
    licence_names = " ".join(
        name
        for family in texts.FAMILIES.values()
        for name in (*family.names, *family.ids)
    )
    name_words = set(re.findall("[a-z0-9]+", licence_names.lower())).difference(
        " ".join(texts.HARD_NEGATIVES).lower().split()
    )
    content_words = {
        ngram: set(ngram.split()).difference(texts.FUNCTION_WORDS)
        for ngram in vocabulary
    }
    candidates = sorted(
        (words <= name_words, ngram)
        for ngram, words in content_words.items()
        if len(words) == 1
    )
    return [ngram for _, ngram in candidates], sum(
        not is_name for is_name, _ in candidates
    )


def _generate_seed_texts() -> Iterator[tuple[str, str, bool]]:
    """Yield ``(class, paragraph, is_template)`` for every built-in seed text."""
    for label, family in texts.FAMILIES.items():
        templates = [
            *family.names,
            *map(texts.SPDX_TAG.format, family.ids),
            *family.sentences,
        ]
        yield from ((label, template, True) for template in templates)
        yield from (
            (label, grant, False)
            for grant in _generate_grants(texts.GRANT_TEMPLATES, family.names)
        )
        yield from (
            (PROSE, mention.format(name), False)
            for mention in texts.MENTION_TEMPLATES
            for name in family.names
        )
    yield from (
        (UNKNOWN, grant, False)
        for grant in _generate_grants(
            [*texts.GRANT_TEMPLATES, texts.SPDX_TAG], texts.UNLISTED_NAMES
        )
    )
    yield from ((PROSE, negative, False) for negative in texts.HARD_NEGATIVES)
    yield PROSE, "", True


def _generate_training_examples(seed_df: DataFrame, vocabulary: list[str]) -> DataFrame:
    """Augment the seed texts with deterministic word dropout and noise n-grams. Return ``family, words, draw``.

    Each class gets about as many examples from its templates as from its other seed texts. The prose template is
    empty, so its variants contain only noise n-grams, the only features the model sees in an ordinary paragraph.
    """
    counts_df = seed_df.groupBy("family", "is_template").count()
    target_count = (
        F.when(F.col("family") == PROSE, _PROSE_FACTOR).otherwise(1)
        * _EXAMPLES_PER_CLASS
        / 2
    )
    variants_df = seed_df.join(counts_df, ["family", "is_template"]).select(
        "family",
        "text",
        F.explode(F.sequence(F.lit(1), F.ceil(target_count / F.col("count")))).alias(
            "variant"
        ),
    )

    def seeded_randint(upper_bound: int, *salt: Column) -> Column:
        return F.pmod(
            F.xxhash64("text", "variant", F.lit(upper_bound), *salt), F.lit(upper_bound)
        ).cast("int")

    tokens = _tokenize(F.col("text"))
    retained_tokens = F.filter(
        tokens, lambda _, i: (F.size(tokens) < 10) | (seeded_randint(12, i) > 0)
    )
    noise_ngrams, n_neutral = _get_noise_ngrams(vocabulary)

    def sample_noise_ngram(_: Column, i: Column) -> Column:
        # Add only neutral n-grams to notices: part of another licence's name would invalidate the label.
        ngram_idx = F.when(
            F.col("family") == PROSE, seeded_randint(len(noise_ngrams), i)
        ).otherwise(seeded_randint(n_neutral, i))
        return _nested_literal(noise_ngrams, "array<string>")[ngram_idx]

    noise = F.transform(
        F.array_repeat(F.lit(0), seeded_randint(3) * seeded_randint(8)),
        sample_noise_ngram,
    )
    paragraph = F.concat_ws(
        f" {texts.PLACEHOLDER} ", F.array_join(retained_tokens, " "), noise
    )
    return variants_df.select(
        "family",
        _tokenize(paragraph).alias("words"),
        F.xxhash64("text", "variant").alias("draw"),
    )


@dataclass(frozen=True)
class LicenceModel:
    """A fitted licence classifier.

    ``weights`` and ``intercepts`` are in ``CLASSES`` order. ``templates`` holds the n-grams of each family's templates.
    """

    weights: dict[str, list[float]]
    intercepts: list[float]
    templates: dict[str, list[list[str]]]
    temperature: float = 1.0
    min_probability: float = 0.5

    @classmethod
    def fit(
        cls,
        spark: SparkSession,
        labelled_df: DataFrame | None = None,
        max_labelled: int = 20_000,
        false_positive_rate: float = 0.005,
    ) -> "LicenceModel":
        """Train on the built-in seed texts and up to ``max_labelled`` additional paragraphs, sampled by hash.

        Rows in ``labelled_df`` need a ``text`` and a ``family`` from ``CLASSES``; other rows are ignored. A fifth of
        all examples are held out for calibration. Of the held-out examples that belong to no family, at most
        ``false_positive_rate`` are assigned one.
        """
        seed_records = [
            dict(zip(("family", "text", "is_template"), seed))
            for seed in _generate_seed_texts()
        ]
        seed_array = _nested_literal(
            seed_records,
            "array<struct<family: string, text: string, is_template: boolean>>",
        )
        seed_df = spark.range(0, 1, 1, 1).select(F.inline(seed_array))
        seed_rows = seed_df.withColumn(
            "grams", _informative_ngrams(F.col("text"))
        ).collect()
        vocabulary = sorted(
            {
                ngram
                for row in seed_rows
                for ngram in row.grams
                if texts.PLACEHOLDER not in ngram.split()
            }
        )
        templates = {
            name: [r.grams for r in seed_rows if r.family == name and r.is_template]
            for name in texts.FAMILIES
        }

        examples_df = _generate_training_examples(seed_df, vocabulary)
        if labelled_df is not None:
            extra_df = labelled_df.filter(
                F.col("family").isin(*CLASSES) & F.col("text").isNotNull()
            )
            extra_df = extra_df.select(
                "family",
                _tokenize(F.col("text")).alias("words"),
                F.xxhash64("text").alias("draw"),
            )
            examples_df = examples_df.unionByName(
                extra_df.orderBy("draw").limit(max_labelled)
            )
        label = F.array_position(F.lit(list(CLASSES)), F.col("family")).cast("int") - 1
        examples_df = examples_df.select(
            label.alias("label"),
            _extract_features(F.col("words"), vocabulary).alias("grams"),
            "draw",
        )

        with Scratch(spark) as scratch:
            # The sample is bounded, and a single sorted partition makes training deterministic.
            examples_df = scratch.materialize(
                examples_df.repartition(1).sortWithinPartitions("draw"), "examples"
            )
            is_held_out = F.pmod("draw", F.lit(5)) == 0
            vectorizer = CountVectorizerModel.from_vocabulary(
                vocabulary, "grams", "features", binary=True
            )
            lr = LogisticRegression(
                family="multinomial", regParam=1e-4, maxIter=60, standardization=False
            )
            lr_model = lr.fit(vectorizer.transform(examples_df.filter(~is_held_out)))
            weights = dict(
                zip(
                    vocabulary, lr_model.coefficientMatrix.toArray().T.round(4).tolist()
                )
            )
            model = cls(
                weights, lr_model.interceptVector.toArray().round(4).tolist(), templates
            )
            return model._calibrated(
                examples_df.filter(is_held_out), false_positive_rate
            )

    def _logits(self, ngrams: Column) -> Column:
        weights = _nested_literal(self.weights, "map<string, array<double>>")
        intercepts = _nested_literal(self.intercepts, "array<double>")
        return F.aggregate(
            ngrams,
            intercepts,
            lambda acc, ngram: F.zip_with(acc, weights[ngram], lambda a, b: a + b),
        )

    @staticmethod
    def _probability(
        logits: Column, logit: Column, temperature: Column | float
    ) -> Column:
        return 1 / F.aggregate(
            logits, F.lit(0.0), lambda acc, x: acc + F.exp((x - logit) / temperature)
        )

    def _calibrated(
        self, held_out_df: DataFrame, false_positive_rate: float
    ) -> "LicenceModel":
        """Apply temperature scaling to minimize log loss (Guo et al., 2017), then set the confidence threshold."""
        scored_df = held_out_df.select(
            "label", self._logits(F.col("grams")).alias("logits")
        )
        logits = F.col("logits")
        by_temperature = scored_df.withColumn(
            "temperature", F.explode(F.lit(_TEMPERATURES))
        ).groupBy("temperature")
        true_class_prob = self._probability(
            logits, logits[F.col("label")], F.col("temperature")
        )
        losses_df = by_temperature.agg(
            F.avg(-F.log(F.greatest(true_class_prob, F.lit(1e-12)))).alias("loss")
        )
        temperature = losses_df.orderBy("loss", "temperature").first().temperature

        max_family_prob = self._probability(
            logits, F.array_max(F.slice(logits, 1, len(texts.FAMILIES))), temperature
        )
        negatives_df = scored_df.filter(F.col("label") >= len(texts.FAMILIES))
        threshold = negatives_df.agg(
            F.percentile(max_family_prob, 1 - false_positive_rate)
        ).first()[0]
        return replace(
            self, temperature=temperature, min_probability=max(threshold, 0.5)
        )

    def notices(self, text: Column, min_template_match: float = 0.8) -> Column:
        """Return an array with one struct for each paragraph of ``text`` that is not classified as prose.

        ``paragraph`` is a zero-based index. ``predicted`` is the most likely class (the first on ties), and
        ``probability`` is calibrated. ``template_match`` is the largest fraction of a template's n-grams found in the
        paragraph, over that class's templates. ``family`` is the prediction if both scores meet their thresholds, and
        ``unknown`` otherwise.
        """
        templates = _nested_literal(self.templates, "map<string, array<array<string>>>")

        def featurize(tokens: Column, index: Column) -> Column:
            return F.struct(
                index.alias("paragraph"),
                _extract_features(tokens, list(self.weights)).alias("grams"),
            )

        def classify(row: Column) -> Column:
            max_logit = F.array_max(row["logits"])
            predicted = F.element_at(
                F.lit(list(CLASSES)),
                F.array_position(row["logits"], max_logit).cast("int"),
            )
            return row.withField("predicted", predicted).withField("top", max_logit)

        def score_prediction(row: Column) -> Column:
            family_templates = templates[row["predicted"]]
            match_ratios = F.transform(
                family_templates,
                lambda ngrams: F.size(F.array_intersect(ngrams, row["grams"]))
                / F.size(ngrams),
            )
            return F.struct(
                row["paragraph"].alias("paragraph"),
                row["predicted"].alias("predicted"),
                self._probability(row["logits"], row["top"], self.temperature).alias(
                    "probability"
                ),
                F.coalesce(F.array_max(match_ratios), F.lit(0.0)).alias(
                    "template_match"
                ),
            )

        def apply_thresholds(row: Column) -> Column:
            is_confirmed = (row["probability"] >= self.min_probability) & (
                row["template_match"] >= min_template_match
            )
            return row.withField(
                "family", F.when(is_confirmed, row["predicted"]).otherwise(UNKNOWN)
            )

        paragraphs = F.transform(
            F.transform(F.split(text, _PARAGRAPH_BREAK), _tokenize), featurize
        )
        paragraphs = F.filter(paragraphs, lambda row: F.size(row["grams"]) > 0)
        paragraphs = F.transform(
            paragraphs, lambda row: row.withField("logits", self._logits(row["grams"]))
        )
        paragraphs = F.filter(
            F.transform(paragraphs, classify), lambda row: row["predicted"] != PROSE
        )
        return F.transform(F.transform(paragraphs, score_prediction), apply_thresholds)


def scan_licences(
    docs: DataFrame, model: LicenceModel, min_template_match: float = 0.8
) -> DataFrame:
    """Classify every paragraph of each row's full text.

    Returns per row: ``doc_id``, ``licence``, ``families`` (all confirmed families, sorted) and ``notices`` (see
    :meth:`LicenceModel.notices`). ``licence`` is the first confirmed family in the text, ``unknown`` if there are only
    unconfirmed notices, or null if there are no notices, as for empty or null text. Each row is scanned independently,
    even if its ID is null or duplicated.
    """
    notices_df = select_id_and_text(docs).select(
        "doc_id", model.notices(F.col("text"), min_template_match).alias("notices")
    )
    confirmed = F.array_remove("notices.family", UNKNOWN)
    licence = F.coalesce(F.get(confirmed, 0), F.get("notices.family", 0))
    return notices_df.select(
        "doc_id",
        licence.alias("licence"),
        F.array_sort(F.array_distinct(confirmed)).alias("families"),
        "notices",
    )
