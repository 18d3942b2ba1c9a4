"""Test the graph algorithms and the message network queries that use them."""

from itertools import combinations, pairwise
from random import Random
from unittest.mock import patch

import numpy as np
import pytest

from rosterlake.conduct.network import (
    informal_team_detection,
    detect_informal_teams,
    message_influence_rank,
)
from rosterlake.operators import graph
from rosterlake.operators.graph import connected_components, detect_communities
from tests.support import frame, utc_datetime, collect_sorted_rows, run_sql

NON_SELF_MESSAGES_SQL = (
    "SELECT sender, receiver, flag FROM message_history WHERE sender <> receiver"
)


def test_connected_components_handles_long_chains_and_hubs(spark):
    path = Random(2).sample(range(100, 400), 300)
    edges = [
        *pairwise(path),
        *[(900, spoke) for spoke in range(500, 700)],
        (1, 2),
        (2, 1),
        (3, 3),
    ]
    expected = (
        {1: 1, 2: 1}
        | dict.fromkeys(path, 100)
        | dict.fromkeys([*range(500, 700), 900], 500)
    )
    components = connected_components(frame(spark, "src bigint, dst bigint", edges))
    assert collect_sorted_rows(components) == sorted(expected.items())


@pytest.mark.parametrize("extract", ["odd_dir", "sample_dir"])
def test_influence_matches_power_iteration_pagerank(spark, request, extract):
    data_dir = request.getfixturevalue(extract)
    messages = run_sql(data_dir, NON_SELF_MESSAGES_SQL).to_pandas()
    vertices, edge_indices = np.unique(
        messages[["sender", "receiver"]], return_inverse=True
    )
    num_vertices = len(vertices)
    adjacency = np.zeros((num_vertices, num_vertices))
    np.add.at(adjacency, tuple(edge_indices.reshape(-1, 2).T), 1)
    adjacency[adjacency.sum(axis=1) == 0] = 1
    ranks = np.full(num_vertices, 1 / num_vertices)
    for _ in range(20):
        ranks = 0.15 / num_vertices + 0.85 * ranks @ (
            adjacency / adjacency.sum(axis=1, keepdims=True)
        )

    ids, influence, flagged = zip(
        *collect_sorted_rows(message_influence_rank(spark, data_dir)), strict=True
    )
    assert list(ids) == list(vertices)
    assert influence == pytest.approx(ranks, rel=1e-9)
    expected_flagged = (
        messages.groupby("sender").flag.sum().reindex(vertices, fill_value=0)
    )
    assert list(flagged) == list(expected_flagged)


def test_long_weighted_chain_converges_to_single_community(spark):
    edges = [(vertex, vertex + 1, vertex + 1.0) for vertex in range(40)]
    chain = frame(spark, "src bigint, dst bigint, weight double", edges)
    # Edge weights increase along the chain, so the only stable result is a single community.
    assert collect_sorted_rows(
        detect_communities(chain).groupBy("community").count().select("count")
    ) == [(41,)]


def test_converged_vertices_are_skipped_in_later_iterations(spark):
    chain = [(vertex, vertex + 1, vertex + 1.0) for vertex in range(6)]
    isolated_pairs = [(vertex, vertex + 1, 1.0) for vertex in range(100, 1100, 2)]
    edges = frame(
        spark, "src bigint, dst bigint, weight double", chain + isolated_pairs
    )
    with patch.object(graph, "_wishes", wraps=graph._wishes) as label_proposal_spy:
        communities = dict(collect_sorted_rows(detect_communities(edges)))
    assert len({communities.pop(vertex) for vertex in range(7)}) == 1
    assert communities == {vertex: vertex - vertex % 2 for vertex in range(100, 1100)}
    later_vote_counts = [
        call.args[0].count() for call in label_proposal_spy.call_args_list[2:]
    ]
    assert len(later_vote_counts) > 2 and max(later_vote_counts) <= 2 * len(chain) + 7


def test_teams_are_detected_despite_hub_connected_to_all_members(spark):
    teams = [range(first_id, first_id + 6) for first_id in range(10, 70, 10)]
    edges = [
        (src, dst, src == 10) for team in teams for src, dst in combinations(team, 2)
    ] * 4
    edges += [(1, emp_id, False) for team in teams for emp_id in team] * 5
    edges += [(prev[-1], curr[0], False) for prev, curr in pairwise(teams)] + [
        (99, 99, True)
    ]
    messages = [
        (src, dst, "", utc_datetime("2024-09-02"), flag) for src, dst, flag in edges
    ]

    result = (
        detect_informal_teams(frame(spark, "message_history", messages))
        .toPandas()
        .set_index("emp_id")
    )
    members = result.drop(1).groupby("team_id").groups.values()
    assert sorted(map(sorted, members)) == [list(team) for team in teams]
    assert result.team_flagged[[10, 15, 20]].tolist() == [20, 20, 0]
    assert (result.team_flag_rate == result.team_flagged / result.team_messages).all()
    assert result.drop_duplicates("team_id").team_size.sum() == len(result)


def test_most_sample_messages_stay_within_small_teams(spark, sample_dir):
    result = informal_team_detection(spark, sample_dir).toPandas().set_index("emp_id")
    messages = run_sql(sample_dir, NON_SELF_MESSAGES_SQL).to_pandas()
    is_intra_team = messages.sender.map(result.team_id) == messages.receiver.map(
        result.team_id
    )
    assert is_intra_team.mean() > 2 / 3
    assert result.team_size.between(2, len(result) / 10).all()
