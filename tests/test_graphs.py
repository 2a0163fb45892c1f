"""Tests for graph algorithms and the group effects model against reference implementations."""

import random
from itertools import pairwise, permutations
from unittest.mock import Mock

import numpy as np
import pytest

from kerbline.network import queries as network
from kerbline.network.sql import LINK_TRAVEL_TIMES
from kerbline.operators import graphs
from kerbline.operators.components import connected_components
from kerbline.operators.effects import fit_group_effects
from kerbline.operators.graphs import find_shortest_paths, page_rank
from kerbline.plans import sizing
from kerbline.session import scoped_settings
from kerbline.sources.literals import create_literal_df
from tests.support.comparing import run_reference_sql, collect_sorted_values

EDGES = {
    ("a", "b"): 1,
    ("b", "c"): 2,
    ("a", "c"): 9,
    ("c", "a"): 1,
    ("c", "end"): 4,
    ("x", "a"): 3,
}


def make_edges_df(spark, edges: dict = EDGES):
    records = [(*edge, weight) for edge, weight in edges.items()]
    return create_literal_df(
        spark, records, "source string, target string, weight bigint"
    )


def to_adjacency_matrix(edges: dict, fill_value: float) -> tuple[list, np.ndarray]:
    nodes = sorted({node for edge in edges for node in edge})
    return nodes, np.array(
        [[edges.get((a, b), fill_value) for b in nodes] for a in nodes], float
    )


def assert_shortest_paths(actual: list[tuple], edges: dict) -> None:
    nodes, costs = to_adjacency_matrix(edges, np.inf)
    for via in range(len(nodes)):
        costs = np.minimum(costs, costs[:, [via]] + costs[[via], :])
    reachable = ((a, b) for a, b in np.argwhere(np.isfinite(costs)) if a != b)
    assert [row[:3] for row in actual] == [
        (nodes[a], nodes[b], costs[a, b]) for a, b in reachable
    ]
    for source, target, cost, path in actual:
        assert (path[0], path[-1]) == (source, target)
        assert sum(edges[edge] for edge in pairwise(path)) == cost


def compute_expected_pagerank(edges: dict, damping: float) -> dict:
    nodes, weights = to_adjacency_matrix(edges, 0)
    weights[weights.sum(axis=1) == 0] = 1
    transitions = damping * weights / weights.sum(axis=1, keepdims=True)
    teleport = np.full(len(nodes), (1 - damping) / len(nodes))
    return dict(
        zip(nodes, np.linalg.solve(np.eye(len(nodes)) - transitions.T, teleport))
    )


def compute_ridge_adjusted_means(observations: list[tuple], penalty: float) -> dict:
    groups, members, values = zip(*observations)
    group_names = sorted(set(groups))
    design_matrix = np.column_stack(
        [[g == name for g in groups] for name in group_names]
        + [[m == name for m in members] for name in set(members)]
    ).astype(float)
    normal_matrix = design_matrix.T @ design_matrix + penalty * np.eye(
        design_matrix.shape[1]
    )
    effects = np.linalg.solve(
        normal_matrix, design_matrix.T @ (values - np.mean(values))
    )
    return dict(zip(group_names, np.mean(values) + effects))


def test_connected_components_with_chain_star_cycle_and_self_loop(spark):
    chain = random.Random(1).sample(range(100), 100)
    star = [(leaf, 100) for leaf in range(101, 150)]
    edges = [*pairwise(chain), *star, (200, 201), (201, 200), (300, 300)]
    components_df = connected_components(
        create_literal_df(spark, edges, "a bigint, b bigint")
    )
    groups = {}
    for node, component in collect_sorted_values(components_df, "node", "component"):
        groups.setdefault(component, []).append(node)
    assert list(groups.values()) == [
        list(range(100)),
        list(range(100, 150)),
        [200, 201],
    ]
    assert all(component in nodes for component, nodes in groups.items())


def test_shortest_paths_match_floyd_warshall(spark):
    paths_df = find_shortest_paths(make_edges_df(spark))
    assert_shortest_paths(
        collect_sorted_values(paths_df, "source", "target", "cost", "path"), EDGES
    )


def test_shortest_paths_run_in_parallel_without_sorting(spark, monkeypatch, capsys):
    dense_edges = {
        (f"n{a:02}", f"n{b:02}"): (a - b) ** 2 for a, b in permutations(range(18), 2)
    }
    materialise_spy = Mock(wraps=graphs.materialise)
    monkeypatch.setattr(graphs, "materialise", materialise_spy)
    paths_df = find_shortest_paths(make_edges_df(spark, dense_edges))
    assert_shortest_paths(
        collect_sorted_values(paths_df, "source", "target", "cost", "path"), dense_edges
    )
    iteration_dfs = [
        df for (df,), _ in materialise_spy.call_args_list if "improved" in df.columns
    ]
    expected_partitions = min(
        sizing.get_shuffle_partitions(paths_df), spark.sparkContext.defaultParallelism
    )
    assert {df.rdd.getNumPartitions() for df in iteration_dfs} == {expected_partitions}
    for df in iteration_dfs:
        df.explain()
    assert "Sort" not in capsys.readouterr().out


@pytest.mark.parametrize("broadcast_bytes", [64 << 20, -1])
def test_shortest_paths_break_ties_by_length_then_name(
    spark, monkeypatch, broadcast_bytes
):
    weights = dict(ab=2, ac=1, bz=1, cd=1, zt=1, dt=2, tu=1, uv=1, tv=2)
    edges = {tuple(edge): weight for edge, weight in weights.items()}
    monkeypatch.setattr(sizing, "_BROADCAST_BYTES", broadcast_bytes)
    with scoped_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": str(broadcast_bytes)}
    ):
        paths_df = find_shortest_paths(make_edges_df(spark, edges))
        actual = collect_sorted_values(paths_df, "source", "target", "cost", "path")
    assert_shortest_paths(actual, edges)
    assert {"abzt", "tv", "abztv"} <= {"".join(path) for *_, path in actual}


def test_empty_graph_returns_no_paths(spark):
    assert find_shortest_paths(make_edges_df(spark).limit(0)).isEmpty()


def test_page_rank_handles_dangling_node(spark):
    scores_df = page_rank(make_edges_df(spark))
    assert dict(scores_df.collect()) == pytest.approx(
        compute_expected_pagerank(EDGES, 0.85), abs=1e-10
    )


def test_group_effects_match_ridge_regression(spark):
    rng = random.Random(3)
    observations = [
        (rng.choice("ABCD"), f"v{rng.choice([0, rng.randrange(40)])}", rng.gauss(40, 9))
        for _ in range(200)
    ]
    df = create_literal_df(
        spark, observations, "group string, member string, value double"
    )
    adjusted_means = dict(
        collect_sorted_values(fit_group_effects(df, 2.0), "group", "adjusted")
    )
    assert adjusted_means == pytest.approx(
        compute_ridge_adjusted_means(observations, 2.0), abs=1e-8
    )


def test_fastest_routes_between_cameras(spark, any_data):
    edges = {
        (row["from_radar"], row["to_radar"]): row["median_us"]
        for row in run_reference_sql(LINK_TRAVEL_TIMES, any_data)
    }
    routes_df = network.fastest_routes(spark, any_data)
    actual = collect_sorted_values(
        routes_df, "from_radar", "to_radar", "travel_us", "route"
    )
    assert_shortest_paths([(*row[:3], row[3].split(">")) for row in actual], edges)


def test_radar_flow_rank_matches_page_rank(spark, any_data):
    edges = {
        (row["from_radar"], row["to_radar"]): row["moves"]
        for row in run_reference_sql(LINK_TRAVEL_TIMES, any_data)
    }
    scores = dict(
        collect_sorted_values(
            network.radar_flow_rank(spark, any_data), "radar_id", "score"
        )
    )
    assert scores == pytest.approx(compute_expected_pagerank(edges, 0.85), rel=1e-9)


def test_radar_speed_effects_match_ridge_regression(spark, any_data):
    observations_sql = """SELECT radar_id, vehicle_id, avg_speed FROM (SELECT DISTINCT * FROM verdict_history)
              WHERE vehicle_id IS NOT NULL AND isfinite(avg_speed)"""
    adjusted_means = compute_ridge_adjusted_means(
        [tuple(row.values()) for row in run_reference_sql(observations_sql, any_data)],
        5.0,
    )
    raw_stats = run_reference_sql(
        f"SELECT radar_id, count(*), avg(avg_speed) FROM ({observations_sql}) GROUP BY ALL",
        any_data,
    )
    result_df = network.radar_speed_effects(spark, any_data)
    assert collect_sorted_values(
        result_df, "radar_id", "passes", "raw_speed", "adjusted_speed"
    ) == [
        (
            radar_id,
            pass_count,
            pytest.approx(mean),
            pytest.approx(adjusted_means[radar_id], abs=1e-8),
        )
        for radar_id, pass_count, mean in sorted(
            tuple(row.values()) for row in raw_stats
        )
    ]
