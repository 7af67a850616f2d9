"""Weighted PageRank, where an edge's weight is the number of patents its two inventors share.

Scores propagate over the bipartite inventor-team graph. Each inventor contributes score / total weight to each of
their teams and receives the team totals minus their own contributions. An iteration is therefore linear in the number
of memberships and equivalent to one over the full edge list.

Inventors and teams are partitioned into blocks of bounded size, whose routing tables are stored once and never
reshuffled. Two blocks communicate through *ports*: message slots, one for each inventor in the first who belongs to a
team in the second. Both use the same port order, so an iteration shuffles only values, packed into one row per block
pair.
"""

import math
import sys
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patloom.graph.network import Network
from patloom.operators.conform import union_tables
from patloom.session import run_concurrently, shuffle_partitions
from patloom.settings import ROWS_PER_SLICE
from patloom.storage.parquet import write_bucketed
from patloom.storage.scratch import IterationCheckpointer, materialize, new_folder

# Checkpoint interval. A longer query plan is slow to optimize and to recompute after a failure.
_ITERATIONS_PER_PLAN = 4

# Arrays stored per block. Each edge ("wire") connects a port to a member, which is an inventor or a team. Ports are
# sorted by peer block, and "cuts" holds the offsets that split them by peer. Only inventors have weights. Only team
# ports have "refunds": the multiple of a port's incoming contribution to subtract from its outgoing total.
_BLOCK_ARRAY_DTYPES = dict.fromkeys(
    ("peers", "cuts", "wire_port", "wire_member"), "<i4"
)
_BLOCK_ARRAY_DTYPES |= {"members": "<i8", "weight": "<f8", "refunds": "<f8"}
_MESSAGE_SCHEMA = "block int, sender int, amounts binary"

Block = dict[str, np.ndarray]

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _pack_block(wires: pa.Table) -> pa.Table:
    """Pack a block's ``block, peer, port, member`` rows into a single row of serialized arrays."""
    wires = wires.sort_by([(name, "ascending") for name in ("peer", "port", "member")])
    peer = wires["peer"].to_numpy()
    port = wires["port"].to_numpy()
    is_new_port = np.append(True, (peer[1:] != peer[:-1]) | (port[1:] != port[:-1]))
    peers, offsets = np.unique(peer[is_new_port], return_index=True)
    members, member_idx = np.unique(wires["member"].to_numpy(), return_inverse=True)
    arrays = {
        "peers": peers,
        "cuts": offsets[1:],
        "wire_port": np.cumsum(is_new_port) - 1,
        "wire_member": member_idx,
    }
    if "weight" in wires.column_names:
        arrays |= {
            "members": members,
            "weight": np.bincount(member_idx, wires["weight"].to_numpy()),
        }
    else:
        arrays["refunds"] = np.bincount(
            arrays["wire_port"], wires["refunds"].to_numpy()
        )
    packed = {
        name: [np.asarray(arrays.get(name, []), dtype).tobytes()]
        for name, dtype in _BLOCK_ARRAY_DTYPES.items()
    }
    return pa.table({"block": wires["block"][:1], **packed})


def _build_blocks(
    network: Network, num_memberships: int
) -> tuple[DataFrame, DataFrame]:
    """Partition the network and return the inventor blocks and the team blocks."""
    spark = network.members.sparkSession
    block_size = ROWS_PER_SLICE.get(spark)
    num_blocks = max(shuffle_partitions(spark), math.ceil(num_memberships / block_size))

    # Teams with the same first member tend to overlap, so co-locate them, salting groups that would skew a block.
    teams = network.members.groupBy("team").agg(
        F.min("node").alias("node"), F.count("*").alias("size")
    )
    teams = materialize(teams, "first-members")
    salt_counts = teams.groupBy("node").agg(
        F.ceil(10 * F.sum("size") / block_size).alias("shares")
    )
    salt = F.pmod(F.xxhash64("team"), "shares")
    team_block = (
        F.pmod(F.xxhash64("node", salt), num_blocks).cast("int").alias("team_block")
    )
    assignments = network.hot_nodes.lookup(teams, salt_counts).select(
        "team", team_block
    )
    edges = materialize(network.hot_teams.lookup(network.members, assignments), "wires")
    edges = edges.withColumns(
        {
            "node_block": F.pmod(F.xxhash64("node"), num_blocks).cast("int"),
            "port": F.col("node"),
        }
    )

    # Members of a team larger than a block share one port per inventor block. Individual contributions cannot be
    # separated there, so each member's own contribution is subtracted through a synthetic single-member team.
    regular = edges.filter(F.col("size") <= block_size)
    large = edges.filter(F.col("size") > block_size)
    shared = large.withColumn("port", -1 - F.col("team"))
    self_loops = large.withColumns(
        {
            "team": -1 - F.col("node"),
            "team_block": F.col("node_block"),
            "size": F.lit(1),
        }
    )
    node_keys = ["node_block", "team_block", "port", "node"]
    team_keys = ["team_block", "node_block", "port", "team"]
    node_edges = (
        union_tables([regular, shared, self_loops])
        .groupBy(node_keys)
        .agg(F.sum(F.col("size") - 1))
    )
    team_edges = (
        regular.select(*team_keys, F.lit(1))
        .union(shared.select(*team_keys, F.lit(0)).distinct())
        .union(self_loops.groupBy(team_keys).agg(F.count("*") + 1))
    )

    def write_blocks(df: DataFrame, value_col: str) -> DataFrame:
        schema = ", ".join(
            ["block int", *(f"{name} binary" for name in _BLOCK_ARRAY_DTYPES)]
        )
        packed = (
            df.toDF("block", "peer", "port", "member", value_col)
            .groupBy("block")
            .applyInArrow(_pack_block, schema)
        )
        return write_bucketed(packed, new_folder(spark, "wiring"), ["block"])

    writes = {
        "nodes": partial(write_blocks, node_edges, "weight"),
        "teams": partial(write_blocks, team_edges, "refunds"),
    }
    return tuple(run_concurrently(spark, writes).values())


def _gather(block: Block, port_values: np.ndarray) -> np.ndarray:
    """Sum the port values for each member."""
    return np.bincount(block["wire_member"], port_values[block["wire_port"]])


def _scatter(block: Block, member_values: np.ndarray) -> np.ndarray:
    """Sum the member values for each port."""
    return np.bincount(block["wire_port"], member_values[block["wire_member"]])


def _build_messages(
    block_id: int, block: Block, port_values: np.ndarray
) -> pa.RecordBatch:
    """Build one message per peer block, containing the values of the ports connected to it."""
    messages = [
        (peer, block_id, part.tobytes())
        for peer, part in zip(block["peers"], np.split(port_values, block["cuts"]))
    ]
    columns = map(pa.array, zip(*messages), (pa.int32(), pa.int32(), pa.binary()))
    return pa.record_batch(list(columns), ["block", "sender", "amounts"])


def _step(
    blocks: DataFrame,
    messages: DataFrame | None,
    compute: Callable[[int, Block], pa.RecordBatch],
    schema: str = _MESSAGE_SCHEMA,
) -> DataFrame:
    """Run one superstep: apply ``compute`` to each block, with incoming values in ``received``, ordered by sender."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                [row] = batch.slice(i, 1).to_pylist()
                block = {
                    name: np.frombuffer(row[name], dtype)
                    for name, dtype in _BLOCK_ARRAY_DTYPES.items()
                    if name in row
                }
                yield compute(
                    row["block"],
                    block
                    | {"received": np.frombuffer(b"".join(row.get("received", [])))},
                )

    if messages is not None:
        sorted_values = F.sort_array(F.collect_list(F.struct("sender", "amounts")))[
            "amounts"
        ]
        blocks = blocks.join(
            messages.groupBy("block").agg(sorted_values.alias("received")), "block"
        )
    return blocks.mapInArrow(process_batches, schema)


def pagerank(
    network: Network, damping: float = 0.85, iterations: int = 20
) -> DataFrame:
    """Compute the PageRank ``score`` of every inventor with at least one edge. Scores sum to 1."""
    num_nodes, num_memberships = network.members.agg(
        F.count_distinct("node"), F.count("*")
    ).first()
    uniform_score = 1 / max(num_nodes, 1)
    inventor_blocks, team_blocks = _build_blocks(network, num_memberships)

    def compute_scores(block: Block) -> np.ndarray:
        if not len(block["received"]):
            return np.full(len(block["weight"]), uniform_score)
        return (1 - damping) * uniform_score + damping * _gather(
            block, block["received"]
        )

    def send_contribs(block_id: int, block: Block) -> pa.RecordBatch:
        return _build_messages(
            block_id, block, _scatter(block, compute_scores(block) / block["weight"])
        )

    def sum_contribs(block_id: int, block: Block) -> pa.RecordBatch:
        contribs = block["received"]
        return _build_messages(
            block_id,
            block,
            _scatter(block, _gather(block, contribs)) - block["refunds"] * contribs,
        )

    def emit_scores(_: int, block: Block) -> pa.RecordBatch:
        return pa.record_batch(
            {"node": block["members"], "score": compute_scores(block)}
        )

    checkpointer = IterationCheckpointer("pools")
    messages = None
    for iteration in range(1, iterations + 1):
        messages = _step(
            team_blocks,
            _step(inventor_blocks.drop("members"), messages, send_contribs),
            sum_contribs,
        )
        if iteration % _ITERATIONS_PER_PLAN == 0:
            messages = checkpointer.advance(messages)
    return network.with_ids(
        _step(inventor_blocks, messages, emit_scores, "node long, score double")
    )
