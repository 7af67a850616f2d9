"""Build SCD Type 2 history, with version numbers and validity intervals, from state events per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patloom.session import shuffle_partitions
from patloom.storage.scratch import materialize


def _link_segments(
    flagged_events: DataFrame, key: str, time: str, order: Sequence[str]
) -> DataFrame:
    """Compute the metadata that continues a key's versions across its segments, of which each key has only a few."""
    segments = flagged_events.groupBy(key, "_stretch").agg(
        F.min_by("_state", F.struct(*order)).alias("first_state"),
        F.max_by("_state", F.struct(*order)).alias("last_state"),
        F.count_if("_changed").alias("changes"),
        F.min(time).alias("start"),
        F.min(F.when(F.col("_changed"), F.col(time))).alias("first_change"),
    )
    key_window = Window.partitionBy(key).orderBy("_stretch")
    starts_new_version = ~F.col("first_state").eqNullSafe(
        F.lag("last_state").over(key_window)
    )
    version_count = F.col("changes") + F.col("_opens_version").cast("int")
    first_version_at = F.when(F.col("_opens_version"), F.col("start")).otherwise(
        F.col("first_change")
    )
    later_window = (
        Window.partitionBy(key)
        .orderBy(F.desc("_stretch"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return segments.withColumn("_opens_version", starts_new_version).select(
        key,
        "_stretch",
        "_opens_version",
        (F.sum(version_count).over(key_window) - version_count).alias(
            "_earlier_versions"
        ),
        F.min(first_version_at).over(later_window).alias("_next_version_at"),
    )


def version_history(
    events: DataFrame, key: str, state_cols: Sequence[str], time: str, tie_breaker: str
) -> DataFrame:
    """Return one row per change in ``state_cols``, with ``version``, ``valid_from`` and ``valid_to``.

    Events are ordered by ``time``, nulls first, and then ``tie_breaker``. An event that repeats the previous state
    is skipped. A skewed key may have more events than one task can sort, so events are range-partitioned into evenly
    sized segments. Windows run within a segment, and one summary row per segment keeps version numbers consecutive.
    """
    order = [time, tie_breaker]
    ranged = events.repartitionByRange(
        shuffle_partitions(events.sparkSession), key, *order
    )
    segmented = materialize(
        ranged.select(
            key,
            *order,
            F.struct(*state_cols).alias("_state"),
            F.spark_partition_id().alias("_stretch")
        ),
        "events",
    )
    segment_window = Window.partitionBy(key, "_stretch").orderBy(*order)
    prev_state = F.lag("_state").over(segment_window)
    # _changed is null for the first row of a segment, whose previous state is in another segment.
    flagged = segmented.withColumn(
        "_changed",
        F.when(prev_state.isNotNull(), ~F.col("_state").eqNullSafe(prev_state)),
    )
    return (
        flagged.join(_link_segments(flagged, key, time, order), [key, "_stretch"])
        .filter(F.coalesce("_changed", "_opens_version"))
        .select(
            key,
            (F.col("_earlier_versions") + F.row_number().over(segment_window))
            .cast("int")
            .alias("version"),
            "_state.*",
            F.col(time).alias("valid_from"),
            F.coalesce(F.lead(time).over(segment_window), "_next_version_at").alias(
                "valid_to"
            ),
        )
    )
