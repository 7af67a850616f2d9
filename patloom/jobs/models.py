"""Run the models and publish their results with evaluation metrics."""

import json
import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from patloom.graph.communities import communities
from patloom.graph.network import Network
from patloom.learning import country, topics, year
from patloom.learning.owners import OwnerSuggester
from patloom.plans.model import ExtractModel
from patloom.plans.rankings import count_patents
from patloom.session import run_concurrently
from patloom.storage import files
from patloom.storage.parquet import write_table

log = logging.getLogger(__name__)

EVALUATION_FILE = "evaluation.json"


def _write_evaluation(spark: SparkSession, output_dir: str, **metrics) -> None:
    files.write_text(
        spark,
        files.join(output_dir, EVALUATION_FILE),
        json.dumps(metrics, indent=2) + "\n",
    )
    log.info("Evaluation of %s: %s", output_dir, metrics)


def _publish_predictions(
    predictions: DataFrame, evaluate: Callable[[DataFrame], DataFrame], output_dir: str
) -> DataFrame:
    """Write ``predictions`` and, from what was written, ``evaluation.json``."""
    saved_df = write_table(predictions, files.join(output_dir, "predictions"))
    _write_evaluation(
        saved_df.sparkSession, output_dir, **evaluate(saved_df).first().asDict()
    )
    return saved_df


def impute_countries(model: ExtractModel, output_dir: str) -> DataFrame:
    """Publish and return a predicted country for every inventor."""
    return _publish_predictions(
        country.predict_countries(model), country.evaluate, output_dir
    )


def impute_years(model: ExtractModel, output_dir: str) -> DataFrame:
    """Publish and return a predicted year for every patent."""
    return _publish_predictions(year.predict_years(model), year.evaluate, output_dir)


def suggest_owners(
    model: ExtractModel, output_dir: str, test_from_year: int
) -> DataFrame:
    """Publish and return three likely owners for each unassigned patent and each patent from ``test_from_year`` on."""
    suggester = OwnerSuggester(model, test_from_year)
    return _publish_predictions(suggester.suggest(), suggester.evaluate, output_dir)


def assign_topics(
    patents: DataFrame, output_dir: str, topic_count: int = 20
) -> DataFrame:
    """Publish ``patent_topics``, ``topic_words``, ``topic_years`` and cluster metrics; return each patent's topic."""
    topic_model = topics.learn_topics(patents, topic_count)
    assignments = write_table(
        topic_model.assigned, files.join(output_dir, "patent_topics")
    )
    summaries = {
        "topic_words": topics.get_top_topic_words(assignments),
        "topic_years": count_patents(assignments, "topic", "year"),
    }
    writes = {
        name: partial(write_table, table, files.join(output_dir, name))
        for name, table in summaries.items()
    }
    run_concurrently(patents.sparkSession, writes)
    _write_evaluation(
        patents.sparkSession,
        output_dir,
        tightness=topic_model.tightness,
        passes=topic_model.passes,
    )
    return assignments.drop("words")


def find_communities(model: ExtractModel, output_dir: str) -> DataFrame:
    """Publish and return inventor ``communities``. Modularity weights each edge by its number of shared patents."""
    result = communities(Network(model.inventor_pairs))
    saved_df = write_table(result.members, files.join(output_dir, "communities"))
    _write_evaluation(
        saved_df.sparkSession,
        output_dir,
        modularity=result.modularity,
        sweeps=result.sweeps,
    )
    return saved_df
