"""Fixtures for the corpus operators."""

import pytest

from tests.llm.corpus import COLUMNS, EDGE_CASE_ROWS, with_conflicting_columns
from tests.support import make_df, settings


@pytest.fixture(autouse=True)
def few_partitions(spark):
    """Keep multiple shuffle partitions and disable auto-broadcast so tiny tables are joined like large ones."""
    conf = {
        "spark.sql.shuffle.partitions": 3,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with settings(spark, conf):
        yield


@pytest.fixture(scope="session")
def odd_docs(spark):
    return with_conflicting_columns(make_df(spark, COLUMNS, EDGE_CASE_ROWS).coalesce(3))


@pytest.fixture(scope="session")
def no_docs(spark):
    return with_conflicting_columns(make_df(spark, COLUMNS, []))
