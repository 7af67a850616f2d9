"""Tests for the graph algorithms against brute-force implementations over explicit edges."""

import random
from collections import Counter, defaultdict
from itertools import combinations, permutations

import pytest

from patloom.graph import components
from patloom.graph.communities import communities
from patloom.graph.distance import Memberships, collaboration_distance
from patloom.graph.network import Network
from patloom.graph.pagerank import pagerank
from patloom.graph.triangles import triangles
from patloom.queries import network as network_queries
from patloom.queries.cleaning_sql import INVENTOR_PAIRS
from tests.support import executed_plan, make_df, rows, sum_shuffle_metric, sql_rows


def make_patent_inventor_pairs():
    """Build the (patent, inventor) pairs for the test graph.

    The graph has a hub, a large team, recurring teams, a chain with shuffled ids, a small disconnected component
    and two isolated nodes.
    """
    rng = random.Random(11)
    chain = rng.sample([f"c{i}" for i in range(7)], 7)
    teams = [
        ["hub", *rng.sample([f"i{i}" for i in range(40)], rng.randint(0, 3))]
        for _ in range(25)
    ]
    teams += [
        [f"i{i}" for i in range(30, 44)],
        ["i43", chain[0]],
        *zip(chain, chain[1:]),
    ]
    teams += [["é", "𝛼", "\N{FULLWIDTH LATIN SMALL LETTER Z}"]] * 3 + [
        ["alone"],
        ["alone"],
        ["Z"],
    ]
    return [(f"P{i}", inventor) for i, team in enumerate(teams) for inventor in team]


def build_edges(pairs):
    teams = defaultdict(list)
    adjacency = {inventor: Counter() for _, inventor in pairs}
    for patent, inventor in pairs:
        teams[patent].append(inventor)
    for team in teams.values():
        for src, dst in permutations(team, 2):
            adjacency[src][dst] += 1
    return adjacency


def search(adjacency, source):
    visited, frontier, distance = {source: (0, None)}, {source}, 0
    while frontier:
        distance += 1
        next_frontier = {
            neighbour for node in frontier for neighbour in adjacency[node]
        } - visited.keys()
        visited |= {
            node: (distance, min(frontier & adjacency[node].keys()))
            for node in next_frontier
        }
        frontier = next_frontier
    return visited


def expected_components(pairs):
    adjacency, expected = build_edges(pairs), {}
    for inventor in sorted(adjacency):
        if inventor not in expected:
            members = search(adjacency, inventor)
            expected |= dict.fromkeys(members, (inventor, len(members)))
    return sorted((inventor, *component) for inventor, component in expected.items())


def expected_distances(pairs, source=None):
    counts = Counter(inventor for _, inventor in pairs)
    paths = search(
        build_edges(pairs),
        source or min(counts, key=lambda inventor: (-counts[inventor], inventor)),
    )
    return sorted((inventor, *path) for inventor, path in paths.items())


def expected_scores(pairs, iterations=20):
    adjacency = {
        node: neighbours
        for node, neighbours in build_edges(pairs).items()
        if neighbours
    }
    weights = {node: neighbours.total() for node, neighbours in adjacency.items()}
    scores = dict.fromkeys(adjacency, 1 / len(adjacency))
    for _ in range(iterations):
        scores = {
            node: 0.15 / len(adjacency)
            + 0.85
            * sum(scores[src] * n / weights[src] for src, n in neighbours.items())
            for node, neighbours in adjacency.items()
        }
    return pytest.approx(scores, rel=1e-10, abs=0)


def assert_valid_communities(pairs, assignments):
    """Assert that the community assignments are valid and return their modularity."""
    adjacency = {
        node: neighbours
        for node, neighbours in build_edges(pairs).items()
        if neighbours
    }
    component_ids = {
        inventor: component_id
        for inventor, component_id, _ in expected_components(pairs)
    }
    members = defaultdict(set)
    for inventor, community, _ in assignments:
        members[community].add(inventor)
    assert [inventor for inventor, *_ in assignments] == sorted(adjacency)
    for inventor, community, size in assignments:
        assert (community, size) == (min(members[community]), len(members[community]))
        assert component_ids[inventor] == component_ids[community]
    total_degree = sum(map(len, adjacency.values()))
    return sum(
        sum(len(group & adjacency[node].keys()) for node in group) / total_degree
        - (sum(len(adjacency[node]) for node in group) / total_degree) ** 2
        for group in members.values()
    )


PAIRS = make_patent_inventor_pairs()


def build_network(spark, pairs):
    return Network(make_df(spark, "patent_id STRING, inventor_id STRING", pairs))


@pytest.fixture
def network(spark, as_if_large):
    return build_network(spark, PAIRS)


def test_components(network):
    assert rows(components.inventor_components(network)) == expected_components(PAIRS)


def test_components_converge_quickly_on_long_ordered_chain(spark, monkeypatch):
    calls = []
    choose_leaders = components._choose_leaders
    monkeypatch.setattr(
        components,
        "_choose_leaders",
        lambda *args: calls.append(args) or choose_leaders(*args),
    )
    result = components.connected_components(
        spark.range(500).selectExpr("id AS node", "id + 1 AS neighbour")
    )
    assert [size for _, size in rows(result.groupBy("component").count())] == [501]
    assert len(calls) < 20


@pytest.mark.parametrize("source", [None, "𝛼", "alone"])
def test_distances(network, source):
    assert rows(collaboration_distance(network, source)) == expected_distances(
        PAIRS, source
    )


def test_team_based_pagerank_matches_edge_based_pagerank(network):
    assert dict(rows(pagerank(network, iterations=6))) == expected_scores(
        PAIRS, iterations=6
    )


def test_pagerank_iteration_shuffles_batches_not_membership_rows(spark):
    pairs = [
        (f"P{i}", f"i{(i + offset) % 1500}")
        for i in range(2000)
        for offset in (0, 7, 100)
    ]
    network = build_network(spark, pairs)
    one_iter_df, three_iter_df = (
        pagerank(network, iterations=iterations) for iterations in (1, 3)
    )
    assert (
        sum_shuffle_metric(three_iter_df, "shuffleRecordsWritten")
        - sum_shuffle_metric(one_iter_df, "shuffleRecordsWritten")
        < len(pairs) / 10
    )
    assert dict(rows(three_iter_df)) == expected_scores(pairs, iterations=3)


def test_triangles(network):
    adjacency = build_edges(PAIRS)
    counts = {
        node: sum(b in adjacency[a] for a, b in combinations(neighbours, 2))
        for node, neighbours in adjacency.items()
        if neighbours
    }
    expected = sorted(
        (node, len(adjacency[node]), count) for node, count in counts.items()
    )
    assert [row[:3] for row in rows(triangles(network))] == expected


def test_triangle_shuffle_size_is_at_most_quadratic_in_team_size(spark):
    shuffle_bytes = {}
    for size in (100, 200):
        result = triangles(build_network(spark, [("P", f"i{i}") for i in range(size)]))
        shuffle_bytes[size] = sum_shuffle_metric(result, "dataSize")
        assert {row[1:3] for row in result.collect()} == {
            (size - 1, (size - 1) * (size - 2) // 2)
        }
    assert shuffle_bytes[200] < 4.2 * shuffle_bytes[100]


def test_bfs_level_shuffles_frontier_not_membership_rows(spark, as_if_large):
    network = build_network(
        spark, [(f"P{i}", f"i{i + offset:04}") for i in range(500) for offset in (0, 1)]
    )
    memberships = Memberships(network, network.members.select("team", "node"))
    result = memberships.neighbours(
        network.nodes.filter("inventor_id = 'i0007'").select("node")
    )
    assert sum_shuffle_metric(
        result, "shuffleRecordsWritten"
    ) < 20 and "BroadcastExchange" not in executed_plan(result)
    assert [row[0] for row in rows(network.with_ids(result))] == [
        "i0006",
        "i0007",
        "i0008",
    ]


def test_communities_do_not_depend_on_row_order_or_plan(spark, request):
    baseline = rows(communities(build_network(spark, PAIRS[::-1])).members)
    assert_valid_communities(PAIRS, baseline)
    assert rows(communities(request.getfixturevalue("network")).members) == baseline


def test_communities_grow_while_modularity_improves(spark):
    ring = [
        (f"P{i:03}", f"i{(i + offset) % 144:03}")
        for i in range(144)
        for offset in (0, 1)
    ]
    result = communities(build_network(spark, ring))
    assert result.modularity == pytest.approx(
        assert_valid_communities(ring, rows(result.members))
    )
    # Splitting the ring into 12 communities of 12 consecutive nodes would give a modularity of 5/6.
    assert result.sweeps > 5 and result.modularity > 0.81


def test_graph_queries_on_sample_data(spark, sample_dir):
    pairs = sql_rows(INVENTOR_PAIRS, sample_dir)
    assert rows(
        network_queries.inventor_components(spark, sample_dir)
    ) == expected_components(pairs)
    assert rows(
        network_queries.collaboration_distance(spark, sample_dir)
    ) == expected_distances(pairs)
    assert dict(
        rows(network_queries.inventor_pagerank(spark, sample_dir))
    ) == expected_scores(pairs)
    assert (
        assert_valid_communities(
            pairs, rows(network_queries.inventor_communities(spark, sample_dir))
        )
        > 0.7
    )


@pytest.mark.parametrize("pairs", [[], [("P1", "alone")]], ids=["nobody", "no links"])
def test_networks_without_edges(spark, pairs):
    network = build_network(spark, pairs)
    assert rows(components.inventor_components(network)) == [
        (inventor, inventor, 1) for _, inventor in pairs
    ]
    assert rows(collaboration_distance(network)) == [
        (inventor, 0, None) for _, inventor in pairs
    ]
    assert (
        rows(pagerank(network))
        == rows(triangles(network))
        == rows(communities(network).members)
        == []
    )
