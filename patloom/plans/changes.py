"""Process the change data capture (CDC) feed of corrections, new patents and withdrawals.

Changes can arrive out of order and more than once. They are ordered by event time, ``changed_at``, with
``change_id`` as the tie-breaker.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patloom.functions.text import has_text, strip
from patloom.operators.history import version_history
from patloom.plans import cleaning
from patloom.storage.scratch import materialize

UPSERT, WITHDRAW = "upsert", "withdraw"


def _change_type() -> Column:
    return F.lower(strip("change_type"))


def _validation_error() -> Column:
    return (
        F.when(~has_text("patent_id"), "missing patent_id")
        .when(F.col("changed_at").isNull(), "missing changed_at")
        .when(_change_type().isin(UPSERT, WITHDRAW), None)
        .otherwise("unknown change_type")
    )


def get_invalid_changes(feed: DataFrame) -> DataFrame:
    """Return the distinct changes that fail validation, with the reason in ``problem``."""
    return (
        feed.withColumn("problem", _validation_error())
        .dropna(subset="problem")
        .distinct()
    )


def get_valid_changes(feed: DataFrame) -> DataFrame:
    """Return the valid changes, cleaned but not deduplicated. Withdrawals have a null title, date and year."""
    valid_changes = feed.filter(_validation_error().isNull())
    cleaned = cleaning.prepare_patent_rows(
        valid_changes, "change_id", "change_type", "changed_at", "received_at"
    )
    flagged = cleaned.withColumn("withdrawn", _change_type() == WITHDRAW)
    value_cols = (
        F.when(~F.col("withdrawn"), F.col(name)).alias(name)
        for name in ("title", "filing_date", "year")
    )
    return flagged.select(
        "change_id", "patent_id", "withdrawn", *value_cols, "changed_at", "received_at"
    )


def patent_history(patents: DataFrame, feed: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each patent. The stored row, if any, is version 1 with a null ``valid_from``.

    Most patents never change, so they skip the sort and are emitted as a single version.
    """
    state_cols = ["title", "filing_date", "withdrawn"]
    baseline = patents.withColumn("withdrawn", F.lit(False)).select(
        "patent_id", *state_cols
    )
    changes = get_valid_changes(feed).select(
        "patent_id", *state_cols, "changed_at", "change_id"
    )
    changed_ids = materialize(changes.select("patent_id").distinct(), "changed-patents")
    events = changes.distinct().unionByName(
        baseline.join(changed_ids, "patent_id", "left_semi"), allowMissingColumns=True
    )
    unchanged = baseline.join(changed_ids, "patent_id", "left_anti").withColumn(
        "version", F.lit(1)
    )
    versions = version_history(
        events, "patent_id", state_cols, time="changed_at", tie_breaker="change_id"
    )
    return versions.unionByName(unchanged, allowMissingColumns=True)


def get_patents_as_of(history: DataFrame, as_of: datetime) -> DataFrame:
    """Return a point-in-time snapshot of the patents. ``valid_from`` is inclusive and ``valid_to`` is exclusive."""
    started = F.col("valid_from").isNull() | (F.col("valid_from") <= as_of)
    ended = F.col("valid_to").isNotNull() & (F.col("valid_to") <= as_of)
    return history.filter(started & ~ended & ~F.col("withdrawn")).select(
        "patent_id", "version", "title", "filing_date"
    )
