"""Community detection using a parallel variant of the Louvain method (Blondel et al., 2008).

Each inventor's community is initialized to their largest team. In each sweep, nodes move to the neighbouring community
with the highest modularity gain. On convergence, each community is contracted into one node and the process repeats
until modularity stops improving. Labels only propagate within teams, so no community spans two connected components.

Edges for regular-sized teams are materialized once and contracted along with their nodes, so each level is cheaper
than the previous one. Large teams are not expanded into edges. Their node-to-community weights are derived from
membership counts (``seats``), so the cost per team is its size times the number of communities in it. Edges are
weighted by the number of shared patents.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patloom.graph.network import Network, label_groups
from patloom.operators.conform import union_tables
from patloom.operators.skew import HotKeys, LargeGroups, lookup, tiled_join
from patloom.session import shuffle_partitions
from patloom.settings import ROWS_PER_SLICE
from patloom.storage.parquet import write_bucketed
from patloom.storage.scratch import Scratch, materialize_all, new_folder

# One in this many nodes skips each sweep. Moving all nodes at once would make neighbours oscillate between communities.
_SKIP_MOVE_ONE_IN = 4

# Maximum size of a team that is expanded into pairwise edges. This bounds the number of edges per membership.
_LISTED_TEAM_SIZE = 100


class Communities(NamedTuple):
    """Community assignments (``inventor_id, community_id, community_size``) with their modularity and sweep count."""

    members: DataFrame
    modularity: float
    sweeps: int


class _Level:
    """The weighted graph at one level of the Louvain hierarchy.

    ``links`` has one ``node, neighbour, weight`` row per edge, and ``seats`` holds large-team membership counts as
    ``team, node, seats``. Edges are also stored as adjacency lists (one per node, or several for a hub), which are
    much cheaper to shuffle than one row per edge.
    """

    def __init__(self, links: DataFrame, seats: DataFrame | None):
        materialized = materialize_all(
            {"links": links} if seats is None else {"links": links, "seats": seats}
        )
        links = materialized["links"]
        self._seats = materialized.get("seats")
        sym_edges = union_tables([links, links.toDF("neighbour", "node", "weight")])
        self.hubs = HotKeys(
            union_tables(df.select("node") for df in (sym_edges, self._seats) if df),
            "node",
        )
        salted = (
            self.hubs.spread(sym_edges, "slice")
            if self.hubs.slices
            else sym_edges.withColumn("slice", F.lit(0))
        )
        adjacency = salted.repartition("node", "slice").groupBy("node", "slice")
        adjacency = adjacency.agg(
            F.collect_list(F.struct("neighbour", "weight")).alias("links")
        )
        adjacency = adjacency.select("node", "links.neighbour", "links.weight")
        self._lists = write_bucketed(
            adjacency, new_folder(links.sparkSession, "neighbours"), ["node"]
        )
        if self._seats:
            self._large_teams = LargeGroups(self._seats, "team")

    def ties(self, nodes: DataFrame) -> DataFrame:
        """Compute the edge weight (``tie``) from each node to its own and each neighbouring community.

        Returns ``node, candidate, volume, tie``. A node-community pair may have several rows of partial sums.
        """
        labels = nodes.select("node", F.col("community").alias("candidate"))
        volumes = nodes.groupBy(F.col("community").alias("candidate")).agg(
            F.sum("degree").alias("volume")
        )

        # Partition adjacency lists by community so one task sums their weights. Salt high-volume communities.
        num_salts = F.ceil(F.col("volume") / ROWS_PER_SLICE.get(nodes.sparkSession))
        num_partitions = shuffle_partitions(nodes.sparkSession)
        skewed = (
            volumes.filter(num_salts > 1)
            .orderBy(F.desc("volume"), "candidate")
            .limit(2 * num_partitions)
        )
        skewed = F.broadcast(
            skewed.select(
                "candidate", F.least(num_salts, F.lit(num_partitions)).alias("parts")
            )
        )
        adjacency, replicated = (
            df.join(skewed, "candidate", "left").fillna(1, ["parts"])
            for df in (labels.join(self._lists, "node", "left"), volumes)
        )
        adjacency = adjacency.withColumn(
            "part", F.pmod(F.xxhash64("node", "neighbour"), "parts")
        ).drop("parts")
        replicated = replicated.withColumn(
            "part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
        ).drop("parts")
        # A zero-weight self-loop keeps a node's current community as a candidate even if it has no neighbours there.
        self_loop = F.array(
            F.struct(F.col("node").alias("neighbour"), F.lit(0.0).alias("weight"))
        )
        edges = F.inline(
            F.coalesce(
                F.concat(self_loop, F.arrays_zip("neighbour", "weight")), self_loop
            )
        )
        weights = (
            adjacency.repartition("candidate", "part")
            .join(replicated, ["candidate", "part"])
            .select("candidate", "part", "volume", edges)
            .groupBy(F.col("neighbour").alias("node"), "candidate", "volume", "part")
            .agg(F.sum("weight").alias("tie"))
            .drop("part")
        )
        if self._seats:
            labelled = self.hubs.lookup(self._seats, labels)
            totals = (
                labelled.groupBy("team", "candidate")
                .agg(F.sum("seats").alias("bloc"))
                .join(volumes, "candidate")
            )
            memberships = labelled.withColumnRenamed("candidate", "community")
            weight = F.expr("seats * (bloc - if(candidate = community, seats, 0))")
            joined = tiled_join(
                memberships, totals, self._large_teams, self._large_teams
            )
            weights = weights.union(
                joined.select("node", "candidate", "volume", weight)
            )
        return weights

    def merged(self, groups: DataFrame) -> "_Level":
        """Build the next level by contracting each ``group`` of nodes into a single node."""
        edges = self._lists.join(groups, "node").select(
            "node", "group", F.inline(F.arrays_zip("neighbour", "weight"))
        )
        edges = edges.filter("node < neighbour").selectExpr(
            "neighbour AS node", "group AS other", "weight"
        )
        endpoints = F.least("group", "other").alias("node"), F.greatest(
            "group", "other"
        ).alias("neighbour")
        grouped_edges = (
            self.hubs.lookup(edges, groups).filter("group != other").groupBy(*endpoints)
        )
        member_counts = self._seats
        if member_counts:
            grouped_members = self.hubs.lookup(member_counts, groups).groupBy(
                "team", F.col("group").alias("node")
            )
            member_counts = grouped_members.agg(F.sum("seats").alias("seats"))
        return _Level(grouped_edges.agg(F.sum("weight").alias("weight")), member_counts)


def _propose_moves(
    level: _Level, nodes: DataFrame, total_degree: float, sweep_index: int
) -> DataFrame:
    """Propose a new community (``choice``) for each node, or null if it should not move.

    The result also has the input columns, plus ``outside`` and ``volume`` for computing modularity.
    """
    degree, candidate, weight, volume = map(
        F.col, ("degree", "candidate", "tie", "volume")
    )
    is_current = candidate == F.col("community")
    gain = (
        weight
        - degree * (volume - F.when(is_current, degree).otherwise(0)) / total_degree
    )
    skip_move = F.pmod(F.xxhash64("draw", F.lit(sweep_index)), _SKIP_MOVE_ONE_IN) == 0
    best_candidate = F.max_by(
        candidate,
        F.when(is_current | ~skip_move, F.struct(gain, is_current, candidate)),
    )

    def sum_weights(partial_weights: DataFrame) -> DataFrame:
        return partial_weights.groupBy("node", "candidate", "volume").agg(
            F.sum(weight).alias("tie")
        )

    def choose_community(candidates: DataFrame) -> DataFrame:
        return candidates.groupBy(*nodes.columns).agg(
            F.nullif(best_candidate, F.col("community")).alias("choice"),
            F.sum(F.when(is_current, 0.0).otherwise(weight)).alias("outside"),
            F.max(F.when(is_current, volume)).alias("volume"),
        )

    weights = level.ties(nodes)
    if level.hubs.slices is None:
        return choose_community(
            sum_weights(weights.repartition("node")).join(nodes, "node")
        )
    # Non-hub nodes need only one shuffle. A hub's candidates are pre-aggregated across many tasks to avoid skew.
    hubs = F.broadcast(level.hubs.slices.select("node"))
    non_hub_candidates = sum_weights(
        weights.join(hubs, "node", "left_anti").repartition("node")
    ).join(nodes, "node")
    hub_candidates = sum_weights(weights.join(hubs, "node")).join(
        F.broadcast(nodes.join(hubs, "node")), "node"
    )
    return choose_community(non_hub_candidates).union(choose_community(hub_candidates))


def _compute_modularity(proposals: DataFrame, total_degree: float) -> float:
    """Compute modularity before moves are applied: the intra-community edge fraction minus that expected by chance."""
    external, expected = proposals.agg(
        F.sum("outside"), F.sum(F.col("degree") * F.col("volume"))
    ).first()
    return (
        round((total_degree - external) / total_degree - expected / total_degree**2, 12)
        if expected
        else 0.0
    )


def _optimize_modularity(
    level: _Level, nodes: DataFrame, total_degree: float, tolerance: float, sweeps: int
) -> tuple[DataFrame, float, int]:
    """Run sweeps until modularity converges within ``tolerance``.

    Returns the best assignment, its modularity and the cumulative sweep count. Individually beneficial moves can
    reduce modularity when applied together, such as when many nodes join one hub. In that case, the sweep is retried
    with half as many moves.
    """
    best = None
    modularity = -1.0
    scratch = Scratch(nodes.sparkSession)
    move_one_in = 1
    nodes = scratch.materialize(
        nodes.select("node", "degree", "draw", "community"), "nodes"
    )
    while True:
        sweep_scratch = Scratch(nodes.sparkSession)
        proposals = sweep_scratch.materialize(
            _propose_moves(level, nodes, total_degree, sweeps), "sweep"
        )
        new_modularity = _compute_modularity(proposals, total_degree)
        gain = new_modularity - modularity
        if gain > 0:
            best, modularity, scratch, sweep_scratch = (
                proposals,
                new_modularity,
                sweep_scratch,
                scratch,
            )
        sweep_scratch.free()
        if gain < -tolerance:
            move_one_in *= 2
        elif gain < tolerance:
            return best.select(*nodes.columns), modularity, sweeps
        move = F.when(
            F.pmod(F.xxhash64(F.lit(sweeps), "draw"), move_one_in) == 0, F.col("choice")
        )
        nodes = best.withColumn("community", F.coalesce(move, "community")).select(
            *nodes.columns
        )
        sweeps = sweeps + 1


def communities(network: Network, tolerance: float = 0.002) -> Communities:
    """Assign a community to every inventor with at least one edge.

    Pseudo-random choices depend only on the ids, so the result is deterministic. The algorithm stops when merging
    communities improves modularity by less than ``tolerance``.
    """
    if tolerance <= 0:
        raise ValueError("tolerance must be positive")
    members = network.members
    small, large = (
        members.filter(f"size {op} {_LISTED_TEAM_SIZE}") for op in ("<=", ">")
    )
    endpoints = small.select("team", "node")
    pairs = endpoints.join(endpoints.toDF("team", "neighbour"), "team").filter(
        "node < neighbour"
    )
    edges = pairs.groupBy("node", "neighbour").agg(
        F.count("*").cast("double").alias("weight")
    )
    level = _Level(
        edges,
        (
            None
            if large.isEmpty()
            else large.select("team", "node", F.lit(1.0).alias("seats"))
        ),
    )

    degree = F.sum(F.col("size") - 1.0).alias("degree")
    total_degree = members.agg(degree).first()[0] or 1.0
    largest_team = F.max_by("team", F.struct("size", "team"))
    nodes = (
        members.groupBy("node")
        .agg(degree, largest_team.alias("community"))
        .join(
            network.nodes.select("node", F.xxhash64("inventor_id").alias("draw")),
            "node",
        )
    )

    sweeps, levels, prev_modularity = 0, [], -1.0
    while True:
        nodes, modularity, sweeps = _optimize_modularity(
            level, nodes, total_degree, tolerance, sweeps
        )
        levels.append(nodes.select("node", F.col("community").alias("group")))
        if modularity - prev_modularity < tolerance:
            break
        level = level.merged(levels[-1])
        supernodes = nodes.groupBy("community").agg(
            F.sum("degree").alias("degree"), F.min("draw").alias("draw")
        )
        nodes = supernodes.withColumn("node", F.col("community"))
        prev_modularity = modularity

    labels = levels.pop()
    for finer_labels in reversed(levels):
        labels = (
            lookup(finer_labels, labels.toDF("group", "coarser"), "group")
            .drop("group")
            .toDF("node", "group")
        )
    return Communities(
        label_groups(network.with_ids(labels), "community"), modularity, sweeps
    )
