"""Approximate aggregations using fixed-size sketches, for cases where exact results need too large a shuffle."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patloom.operators.conform import require_keys, union_with_label
from patloom.plans.model import PatentModel

PERCENTILES = (25, 50, 75, 90, 99)

# 2^14 HyperLogLog registers: at most 16 KB per sketch, for a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14

# The relative rank error of approximate percentiles is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 2_000

# Tracking this many ids keeps the count error below 0.04% of the total row count.
_MAX_TRACKED_IDS = 10_000
_COUNT_ERROR = 0.0005


def distinct_summaries(model: PatentModel) -> DataFrame:
    """Build mergeable HyperLogLog sketches of distinct ``patents`` and ``inventors`` per year and country."""
    return (
        model.with_country(model.dated_inventor_links)
        .groupBy("year", "country")
        .agg(
            F.hll_sketch_agg("patent_id", _HLL_LG_CONFIG_K).alias("patents"),
            F.hll_sketch_agg("inventor_id", _HLL_LG_CONFIG_K).alias("inventors"),
        )
    )


def roll_up_sketches(sketches_df: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct counts per year and country, per year, per country and overall."""
    return sketches_df.cube("year", "country").agg(
        F.hll_sketch_estimate(F.hll_union_agg("patents")).alias("patent_estimate"),
        F.hll_sketch_estimate(F.hll_union_agg("inventors")).alias("inventor_estimate"),
    )


def length_quantiles(
    lengths_df: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Compute approximate percentiles of ``abstract_length`` per year, for patents with a year and an abstract."""
    estimates = F.percentile_approx(
        "abstract_length",
        [percentile / 100 for percentile in percentiles],
        _RANK_ACCURACY,
    )
    percentile_map = F.map_from_arrays(F.lit(list(percentiles)), "estimates")
    return (
        lengths_df.filter(F.col("year").isNotNull() & (F.col("abstract_length") > 0))
        .groupBy("year")
        .agg(estimates.alias("estimates"), F.count("*").alias("patent_count"))
        .select(
            "year",
            F.explode(percentile_map).alias("percentile", "abstract_length"),
            "patent_count",
        )
    )


def find_heavy_hitters(
    tables_by_column: Mapping[str, DataFrame], min_share: float = 0.005
) -> DataFrame:
    """Find ids that account for at least ``min_share`` of each ``{column: table}`` entry, without shuffling the ids.

    The threshold is lowered by the sketch's error bound, so there are no false negatives, but ids just below
    ``min_share`` may be included.
    """
    if not 2 * _COUNT_ERROR <= min_share <= 1:
        raise ValueError(
            f"share must lie between {2 * _COUNT_ERROR} and 1, got {min_share}"
        )
    threshold = min_share - _COUNT_ERROR
    top_k = F.call_function(
        "approx_top_k",
        F.col("id"),
        F.lit(math.ceil(2 / threshold)),
        F.lit(_MAX_TRACKED_IDS),
    )
    ids_by_column = {
        column: require_keys(df, column).select(F.col(column).alias("id"))
        for column, df in tables_by_column.items()
    }
    return (
        union_with_label("key_column", ids_by_column)
        .groupBy("key_column")
        .agg(top_k.alias("frequent"), F.count("*").alias("total_rows"))
        .select(
            "key_column",
            F.inline("frequent").alias("key_value", "row_estimate"),
            "total_rows",
        )
        .filter(F.col("row_estimate") >= threshold * F.col("total_rows"))
    )
