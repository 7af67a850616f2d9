"""Collaboration distance by breadth-first search (BFS).

Memberships are stored twice, bucketed by inventor and by team, so each BFS layer shuffles only its frontier. Whenever
more than half of the indexed inventors have been visited, their memberships are pruned. This lets the search traverse
long paths on the periphery of the network without rescanning its core.
"""

from functools import partial
from itertools import count

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from patloom.graph.network import Network
from patloom.operators.skew import HotKeys
from patloom.session import run_concurrently
from patloom.storage import files
from patloom.storage.parquet import write_bucketed, write_table
from patloom.storage.scratch import Scratch, new_folder


class _SaltedIndex:
    """Memberships bucketed by one join key, with hot keys salted across several buckets."""

    def __init__(self, members: DataFrame, hot_keys: HotKeys, scratch: Scratch):
        self._hot = hot_keys
        self._keys = (
            hot_keys.keys if hot_keys.slices is None else [*hot_keys.keys, "slice"]
        )
        salted = (
            members if hot_keys.slices is None else hot_keys.spread(members, "slice")
        )
        self.rows = write_bucketed(
            salted, scratch.new_folder("memberships"), self._keys
        )

    def follow(self, frontier: DataFrame, target_col: str) -> DataFrame:
        """Join ``frontier`` to the memberships and return the minimum ``via`` for each value of ``target_col``."""
        frontier = (
            frontier
            if self._hot.slices is None
            else self._hot.repeat(frontier, "slice")
        )
        return (
            self.rows.join(frontier, self._keys)
            .groupBy(target_col)
            .agg(F.min("via").alias("via"))
        )


class Memberships:
    """The ``team, node`` rows not yet pruned from the search, indexed by node and by team."""

    def __init__(self, network: Network, members: DataFrame):
        self.scratch = Scratch(members.sparkSession)
        tasks = {
            hot: partial(_SaltedIndex, members, hot, self.scratch)
            for hot in (network.hot_nodes, network.hot_teams)
        }
        self._by_node, self._by_team = run_concurrently(
            members.sparkSession, tasks
        ).values()
        self.rows = self._by_node.rows.select("team", "node")

    def neighbours(self, frontier: DataFrame) -> DataFrame:
        """Return each ``node`` sharing a team with a frontier node, with the smallest such frontier node as ``via``."""
        return self._by_team.follow(
            self._by_node.follow(frontier.withColumn("via", F.col("node")), "team"),
            "node",
        )


def collaboration_distance(network: Network, source_id: str | None = None) -> DataFrame:
    """Compute the shortest-path ``distance`` in hops from a source inventor to every reachable inventor.

    The source defaults to the inventor with the most patents. ``via_id`` is the smallest predecessor on a shortest
    path. Each BFS layer is written once. In an undirected graph, edges never skip a layer, so the visited check only
    needs the current and previous layers.
    """
    spark = network.nodes.sparkSession
    candidates = (
        network.nodes
        if source_id is None
        else network.nodes.filter(F.col("inventor_id") == source_id)
    )
    source = candidates.orderBy(F.desc("patents"), "node").limit(1)
    layer = source.select("node", F.lit(None).cast("long").alias("via"))
    layers_dir = new_folder(spark, "layers")

    def read_layers() -> DataFrame:
        return spark.read.schema("node long, via long, distance int").parquet(
            layers_dir, recursiveFileLookup=True
        )

    members = Memberships(network, network.members.select("team", "node"))
    num_indexed = network.nodes.count()
    num_visited = 0
    prev_layer = layer.select("node").limit(0)
    for distance in count():
        metrics = Observation()
        observed = layer.withColumn("distance", F.lit(distance)).observe(
            metrics, F.count("*").alias("nodes")
        )
        frontier = write_table(observed, files.join(layers_dir, str(distance))).select(
            "node"
        )
        if not metrics.get["nodes"]:
            break
        if 2 * num_visited > num_indexed:
            visited = read_layers().filter(F.col("distance") < distance).select("node")
            remaining = network.hot_nodes.lookup(members.rows, visited, "left_anti")
            stale_members = members
            members = Memberships(network, remaining)
            stale_members.scratch.free()
            num_indexed = num_indexed - num_visited
            num_visited = 0
        num_visited += metrics.get["nodes"]
        layer = members.neighbours(frontier).join(
            frontier.union(prev_layer), "node", "left_anti"
        )
        prev_layer = frontier
    members.scratch.free()

    distances = read_layers()
    via_ids = network.nodes.select(
        F.col("node").alias("via"), F.col("inventor_id").alias("via_id")
    )
    return (
        HotKeys(distances, "via")
        .lookup(network.with_ids(distances), via_ids, "left")
        .drop("via")
    )
