"""Tests for community detection: scratch table sizes and equivalence of the edge-list and team-membership paths."""

from patloom.graph import communities
from tests.support import rows, track_scratch_row_counts
from tests.test_graph import PAIRS, build_network


def test_recurring_teams_are_deduplicated_in_scratch_tables(spark, monkeypatch):
    pairs = [
        (f"P{team}-{patent}", f"i{team}{member}")
        for team in range(4)
        for patent in range(50)
        for member in range(3)
    ]
    network = build_network(spark, pairs)
    row_counts = track_scratch_row_counts(monkeypatch)
    result = communities.communities(network)
    assert rows(result.members) == [
        (f"i{team}{member}", f"i{team}0", 3) for team in range(4) for member in range(3)
    ]
    assert result.modularity == 0.75 and max(row_counts) <= 12


def test_large_team_memberships_give_same_result_as_explicit_edges(spark, monkeypatch):
    network = build_network(spark, PAIRS)
    from_edges = communities.communities(network)
    monkeypatch.setattr(communities, "_LISTED_TEAM_SIZE", 3)
    from_memberships = communities.communities(network)
    assert (
        rows(from_memberships.members) == rows(from_edges.members)
        and from_memberships[1:] == from_edges[1:]
    )
