"""Exact triangle counts and clustering coefficients.

Each edge is oriented from its lower-degree endpoint to its higher-degree one. With m edges this bounds the out-degree
by sqrt(2m) and gives every triangle one low, one middle and one high vertex. Nodes are hashed to one of c colours, and
each colour triple defines a cell that receives the edges which could form its triangles (after Suri and
Vassilvitskii, "Counting triangles and the curse of the last reducer", 2011). Each edge is therefore shuffled 3c times,
and adjacency lists and paths are never shuffled.
"""

import math
import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patloom.graph.network import Network
from patloom.operators.skew import HotKeys
from patloom.session import shuffle_partitions
from patloom.storage.scratch import materialize

# The sides of a triangle, named after the vertices they connect.
_LOW_MIDDLE, _MIDDLE_HIGH, _LOW_HIGH = range(3)

_EDGES_PER_SIDE = 1_000_000
_PATHS_PER_BATCH = 1_000_000

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _count_triangles_in_cell(cell: pa.Table) -> pa.Table:
    """Return ``node, triangles`` for one cell by counting the low-middle-high paths closed by a third edge."""
    nodes, endpoints = np.unique(
        [cell["node"].to_numpy(), cell["neighbour"].to_numpy()], return_inverse=True
    )
    n, side = len(nodes), cell["side"].to_numpy()
    src, dst = endpoints.reshape(2, -1)
    low_middle, middle_high, low_high = (
        np.sort((src * n + dst)[side == side_id]) for side_id in range(3)
    )
    offsets = np.searchsorted(middle_high, np.arange(n + 1) * n)
    counts = np.zeros(n, np.int64)

    cumulative_paths = np.cumsum(np.diff(offsets)[low_middle % n])
    for edges in np.split(
        low_middle, np.flatnonzero(np.diff(cumulative_paths // _PATHS_PER_BATCH)) + 1
    ):
        low, middle = np.divmod(edges, n)
        out_degree = offsets[middle + 1] - offsets[middle]
        edge_idx = np.repeat(np.arange(len(edges)), out_degree)
        high = (
            middle_high[
                (offsets[middle + 1] - np.cumsum(out_degree))[edge_idx]
                + np.arange(len(edge_idx))
            ]
            % n
        )
        closing_keys = low[edge_idx] * n + high
        closed = (
            np.append(low_high, -1)[np.searchsorted(low_high, closing_keys)]
            == closing_keys
        )
        counts += np.bincount(
            np.concatenate(
                [low[edge_idx[closed]], middle[edge_idx[closed]], high[closed]]
            ),
            minlength=n,
        )
    return pa.table({"node": nodes[counts > 0], "triangles": counts[counts > 0]})


def replicate_edges_to_cells(oriented_edges: DataFrame, num_colours: int) -> DataFrame:
    """Replicate each ``node, neighbour`` edge to every ``cell`` and ``side`` where it could be part of a triangle."""
    src_colour, dst_colour = (
        F.pmod(F.xxhash64(endpoint), F.lit(num_colours))
        for endpoint in ("node", "neighbour")
    )
    third_colour = F.col("third")
    colours_by_side = {
        _LOW_MIDDLE: (src_colour, dst_colour, third_colour),
        _MIDDLE_HIGH: (third_colour, src_colour, dst_colour),
        _LOW_HIGH: (src_colour, third_colour, dst_colour),
    }
    assignments = (
        F.struct(
            ((low * num_colours + middle) * num_colours + high).alias("cell"),
            F.lit(side).alias("side"),
        )
        for side, (low, middle, high) in colours_by_side.items()
    )
    replicated = oriented_edges.withColumn(
        "third", F.explode(F.sequence(F.lit(0), F.lit(num_colours - 1)))
    )
    return replicated.select("node", "neighbour", F.inline(F.array(*assignments)))


def triangles(network: Network) -> DataFrame:
    """Compute ``degree``, ``triangles`` and the local ``clustering`` coefficient for each non-isolated inventor."""
    edges = network.links
    num_partitions = shuffle_partitions(network.links.sparkSession)
    hot_nodes = HotKeys(edges, "node")
    degrees = materialize(
        edges.groupBy("node").agg(F.count("*").alias("degree")), "degrees"
    )

    reversed_edges = hot_nodes.lookup(edges, degrees).select(
        F.col("neighbour").alias("node"), F.struct("degree", "node").alias("other")
    )
    oriented_edges = hot_nodes.lookup(reversed_edges, degrees).filter(
        F.struct("degree", "node") < F.col("other")
    )
    # Use enough cells to keep every task busy and for each cell to fit in memory.
    num_colours = math.ceil(
        max(num_partitions ** (1 / 3), math.sqrt(edges.count() / 2 / _EDGES_PER_SIDE))
    )
    cells = replicate_edges_to_cells(
        oriented_edges.select("node", F.col("other.node").alias("neighbour")),
        num_colours,
    )
    by_cell = cells.repartition(num_partitions, "cell").groupBy("cell")
    partial_counts = by_cell.applyInArrow(
        _count_triangles_in_cell, "node long, triangles long"
    )
    counts = partial_counts.groupBy("node").agg(F.sum("triangles").alias("triangles"))

    degree = F.col("degree")
    clustering = F.when(
        degree > 1, 2.0 * F.col("triangles") / (degree * (degree - 1.0))
    ).otherwise(0.0)
    per_node = degrees.join(counts, "node", "left").fillna(0, ["triangles"])
    return network.with_ids(per_node.withColumn("clustering", clustering))
