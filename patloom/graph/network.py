"""The collaboration network, stored as a bipartite inventor-team graph rather than as edges between inventors.

A patent with k inventors produces k * (k - 1) / 2 edges but only k memberships. Connected components, distances and
PageRank run on the memberships, as does community detection for large teams. Only the edge table and triangle
counting need the full edge list.
"""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patloom.operators.cooccurrence import count_cooccurrences
from patloom.operators.skew import HotKeys, LargeGroups, lookup
from patloom.plans.model import ExtractModel
from patloom.storage.scratch import materialize, materialize_all


def coinventor_edges(model: ExtractModel) -> DataFrame:
    """Return ``inventor_a, inventor_b, shared_patents`` for each pair of inventors who share a patent."""
    output_columns = ("inventor_a", "inventor_b", "shared_patents")
    return count_cooccurrences(
        model.inventor_pairs, model.large_teams, "inventor_id", output_columns
    )


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Emit each ``node, neighbour`` edge in both directions in a single pass."""
    reversed_edge = F.struct(
        F.col("neighbour").alias("node"), F.col("node").alias("neighbour")
    )
    return edges.select(F.inline(F.array(F.struct("node", "neighbour"), reversed_edge)))


class Network:
    """The network of distinct ``patent_id, inventor_id`` pairs, stored once with numbers in place of ids.

    Numbers are a fraction of the size to shuffle, and they sort as the ids do, so "smallest id" keeps its meaning.

    * ``nodes``: ``inventor_id, patents, node`` for every inventor.
    * ``members``: ``team, size, node`` for the patents that have several inventors.
    """

    def __init__(self, inventor_pairs: DataFrame):
        pairs = materialize(inventor_pairs, "pairs")
        surrogate_key = F.monotonically_increasing_id()
        inventors = pairs.groupBy("inventor_id").agg(F.count("*").alias("patents"))
        teams = (
            pairs.groupBy("patent_id")
            .agg(F.count("*").alias("size"))
            .filter("size > 1")
        )
        indexed = materialize_all(
            {
                "nodes": inventors.orderBy("inventor_id").withColumn(
                    "node", surrogate_key
                ),
                "teams": teams.orderBy("patent_id").withColumn("team", surrogate_key),
            }
        )
        self.nodes = indexed["nodes"]
        # Inventor ids are longer than patent ids, so replace them first to shuffle them only once.
        members = HotKeys(pairs, "patent_id").lookup(
            lookup(pairs, self.nodes, "inventor_id").select("patent_id", "node"),
            indexed["teams"],
        )
        self.members = materialize(members.select("team", "size", "node"), "members")
        self.hot_nodes = HotKeys(self.members, "node")
        self.hot_teams = HotKeys(self.members, "team")

    @cached_property
    def links(self) -> DataFrame:
        """The ``node, neighbour`` edge list, with every edge in both directions."""
        edges = count_cooccurrences(
            self.members,
            LargeGroups(self.members, "team"),
            "node",
            ("node", "neighbour", "shared"),
        )
        return materialize(symmetrize_edges(edges), "links")

    def with_ids(self, per_node: DataFrame) -> DataFrame:
        """Replace ``node`` with ``inventor_id`` in a table that has one row per node."""
        return (
            self.nodes.select("node", "inventor_id").join(per_node, "node").drop("node")
        )


def label_groups(assignments: DataFrame, prefix: str) -> DataFrame:
    """Replace each inventor's ``group`` with ``<prefix>_id`` (its smallest inventor id) and ``<prefix>_size``."""
    materialized = materialize(assignments.select("inventor_id", "group"), prefix)
    groups = materialized.groupBy("group").agg(
        F.min("inventor_id").alias(f"{prefix}_id"), F.count("*").alias(f"{prefix}_size")
    )
    return lookup(materialized, groups, "group").drop("group")
