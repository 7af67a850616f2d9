"""Connected components by iterative graph contraction.

Each node selects a leader from itself and its neighbours, and nodes with the same leader are contracted into one.
Leaders are chosen by hash, so a path shrinks by a constant factor per iteration regardless of id order, and the number
of iterations is logarithmic (Boegeholz, Brand and Todor, "In-database connected component analysis", 2020). Selection
favours high-degree nodes, so a hub and its neighbours can be contracted in a single iteration.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patloom.graph.network import Network, symmetrize_edges, label_groups
from patloom.operators.skew import HotKeys, lookup
from patloom.storage.scratch import IterationCheckpointer, materialize


def _choose_leaders(links: DataFrame, hubs: HotKeys, iteration: int) -> DataFrame:
    priority = F.shiftrightunsigned(F.xxhash64("node", F.lit(iteration)), 1) / F.pow(
        F.count("*"), 2
    )
    candidates = hubs.lookup(links, links.groupBy("node").agg(priority.alias("draw")))
    return (
        candidates.select(
            F.col("node").alias("leader"),
            "draw",
            F.explode(F.array("node", "neighbour")).alias("node"),
        )
        .groupBy("node")
        .agg(F.min_by("leader", "draw").alias("leader"))
    )


def _contract_edges(links: DataFrame, hubs: HotKeys, leaders: DataFrame) -> DataFrame:
    """Map edge endpoints to their leaders, dropping self-loops and duplicates.

    Each pass relabels one endpoint and reverses the edge.
    """
    for _ in range(2):
        links = hubs.lookup(links, leaders).select(
            F.col("neighbour").alias("node"), F.col("leader").alias("neighbour")
        )
    return links.filter("node != neighbour").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, component`` for each non-isolated node in a ``node, neighbour`` edge list.

    Each component is identified by one of its nodes.
    """
    checkpointer = IterationCheckpointer("contraction")
    links = checkpointer.advance(
        symmetrize_edges(edges.filter("node != neighbour")).distinct()
    )
    leader_mappings: list[DataFrame] = []
    while not links.isEmpty():
        hubs = HotKeys(links, "node")
        leader_mappings.append(
            materialize(_choose_leaders(links, hubs, len(leader_mappings)), "leaders")
        )
        links = checkpointer.advance(_contract_edges(links, hubs, leader_mappings[-1]))

    # Compose the mappings in reverse so each is joined only once, starting with the smallest.
    components = links.toDF("node", "component").limit(0)
    for leaders in reversed(leader_mappings):
        resolved = lookup(
            leaders, components.withColumnRenamed("node", "leader"), "leader", "left"
        )
        components = resolved.select(
            "node", F.coalesce("component", "leader").alias("component")
        )
    return components


def inventor_components(network: Network) -> DataFrame:
    """Find the connected components of the co-inventor network.

    Linking each team's members to one representative is enough to preserve connectivity.
    """
    representatives = network.members.groupBy("team").agg(
        F.min("node").alias("neighbour")
    )
    components = connected_components(
        network.hot_teams.lookup(network.members, representatives)
    )
    labels = network.nodes.join(components, "node", "left").withColumn(
        "group", F.coalesce("component", "node")
    )
    return label_groups(labels, "component")
