"""Graph queries over the co-inventor network."""

from pyspark.sql import DataFrame, SparkSession

from patloom.graph import components, distance, pagerank, triangles
from patloom.graph.network import Network
from patloom.jobs import models, publish
from patloom.plans.model import ExtractModel
from patloom.queries.cleaning import inventor_pairs
from patloom.storage.scratch import new_folder


def coinventor_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the co-inventor edges, weighted by shared patent count."""
    return publish.publish_coinventor_edges(
        ExtractModel.from_parquet(spark, data_dir), new_folder(spark, "edges")
    )


def inventor_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the co-inventor network."""
    return components.inventor_components(Network(inventor_pairs(spark, data_dir)))


def inventor_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each inventor's centrality using twenty iterations of weighted PageRank."""
    return pagerank.pagerank(Network(inventor_pairs(spark, data_dir)))


def collaboration_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each inventor's shortest-path distance, in hops, from the inventor with the most patents."""
    return distance.collaboration_distance(Network(inventor_pairs(spark, data_dir)))


def inventor_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each inventor's triangle count and local clustering coefficient.

    These distinguish members of densely connected teams from inventors who connect separate groups.
    """
    return triangles.triangles(Network(inventor_pairs(spark, data_dir)))


def inventor_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of inventors who collaborate mostly with each other."""
    return models.find_communities(
        ExtractModel.from_parquet(spark, data_dir), new_folder(spark, "communities")
    )
