"""Compare the graph jobs with in-memory reference implementations."""

import random
from collections import Counter, defaultdict
from unittest.mock import patch

import pytest

from tests.support import assert_same_rows, make_df, collect_sorted_rows, run_sql
from tripstar.operators import paths
from tripstar.plans import network
from tripstar.plans.network import trip_graph
from tripstar.schema import FACTS


def read_edges(folder):
    return collect_sorted_rows(
        run_sql(folder, "SELECT location_orig_id, location_dest_id FROM fact_trips")
    )


def make_facts_df(spark, edges):
    return make_df(
        spark, FACTS, [(id_, *edge, 1, None) for id_, edge in enumerate(edges)]
    )


def reference_components(edges):
    neighbours = defaultdict(set)
    out_degrees = Counter(source for source, _ in edges)
    for source, target in edges:
        neighbours[source].add(target)
        neighbours[target].add(source)
    component_by_node = {}
    for start in sorted(neighbours):
        if start in component_by_node:
            continue
        visited = frontier = {start}
        while frontier:
            frontier = {
                neighbour for node in frontier for neighbour in neighbours[node]
            } - visited
            visited = visited | frontier
        trip_count = sum(out_degrees[node] for node in visited)
        component_by_node.update(
            dict.fromkeys(visited, (start, len(visited), trip_count))
        )
    return sorted((node, *component) for node, component in component_by_node.items())


def reference_page_rank(edges, iterations):
    nodes = {node for edge in edges for node in edge}
    out_degrees = Counter(source for source, _ in edges)
    scores = {node: 1 / len(nodes) for node in nodes}
    for _ in range(iterations):
        dangling_mass = sum(scores[node] for node in nodes - out_degrees.keys())
        contributions = {node: dangling_mass / len(nodes) for node in nodes}
        for source, target in edges:
            contributions[target] += scores[source] / out_degrees[source]
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes
        }
    return sorted(scores.items())


def reference_shortest_paths(edges):
    out_degrees = Counter(source for source, _ in edges)
    frontier = {node: (0, None) for node, _ in out_degrees.most_common(1)}
    visited = {}
    while frontier:
        visited |= frontier
        frontier = {
            target: (frontier[source][0] + 1, source)
            for source, target in reversed(edges)
            if source in frontier and target not in visited
        }
    return sorted((node, *path_info) for node, path_info in visited.items())


def test_connected_components_match_reference(spark, folder):
    assert collect_sorted_rows(
        network.location_components(spark, folder)
    ) == reference_components(read_edges(folder))


def test_page_rank_matches_reference(spark, folder):
    assert_same_rows(
        collect_sorted_rows(network.location_rank(spark, folder)),
        reference_page_rank(read_edges(folder), 20),
    )


def test_page_rank_with_hub_that_requires_salting(spark, no_broadcasts):
    spokes = range(1, 15_000)
    edges = [*((0, n) for n in spokes), *((n, n // 3) for n in spokes), (7, -1)]
    ranked_df = trip_graph.rank_locations(make_facts_df(spark, edges), iterations=4)
    assert_same_rows(collect_sorted_rows(ranked_df), reference_page_rank(edges, 4))


def test_shortest_paths_match_reference(spark, folder):
    assert collect_sorted_rows(
        network.hops_from_busiest_location(spark, folder)
    ) == reference_shortest_paths(read_edges(folder))


def test_long_chain_is_one_connected_component(spark, no_broadcasts):
    nodes = random.Random(3).sample(range(-1000, 1000), 400)
    edges = [*zip(nodes, nodes[1:]), (5000, 5000), (6001, 6000)]
    assert collect_sorted_rows(
        trip_graph.find_connected_networks(make_facts_df(spark, edges))
    ) == reference_components(edges)


def test_shortest_paths_traverse_long_chain_with_alternate_routes(spark):
    rng = random.Random(8)
    nodes = rng.sample(range(10_000), 3000)
    random_pairs = [(n, n + rng.randint(-3, 3)) for n in range(5, 2990, 150)]
    index_pairs = [
        *[(0, 0)] * 3,
        *((n, n + 1) for n in range(2999)),
        *random_pairs,
        (2999, 7),
    ]
    tied_path_edges = [
        edge
        for n in range(9, 2990, 90)
        for edge in [(nodes[n], -n), (-n, nodes[n + 2])]
    ]
    edges = sorted(
        [
            *((nodes[a], nodes[b]) for a, b in index_pairs),
            *tied_path_edges,
            (-1, nodes[5]),
        ]
    )
    assert collect_sorted_rows(
        trip_graph.find_paths_from_busiest_origin(make_facts_df(spark, edges))
    ) == reference_shortest_paths(edges)


def test_shortest_paths_fall_back_to_bfs_when_deep_graph_is_too_dense_for_shortcuts(
    spark,
):
    layers = [[0], *([100 * depth + n for n in range(40)] for depth in range(1, 23))]
    edges = [
        (a, b)
        for layer, next_layer in zip(layers, layers[1:])
        for a in layer
        for b in next_layer
    ]
    assert collect_sorted_rows(
        trip_graph.find_paths_from_busiest_origin(make_facts_df(spark, edges))
    ) == reference_shortest_paths(edges)


def test_shortcuts_through_hub_use_tiled_join(spark, no_broadcasts):
    spokes_df = spark.range(1, 41)
    inbound_df = spokes_df.selectExpr("id AS source", "0L AS target", "id AS previous")
    shortcuts_df = inbound_df.union(spokes_df.selectExpr("0L", "-id", "0L"))
    with patch.object(paths, "_TILE_JUMPS", 7):
        doubled_df = paths._double_shortcuts(
            shortcuts_df, spark.range(0).toDF("node"), budget=1600
        )
    assert collect_sorted_rows(doubled_df) == [
        (a, b, 0) for a in range(1, 41) for b in range(-40, 0)
    ]


@pytest.mark.parametrize("iterations", [1, 3])
def test_page_rank_with_only_source_and_sink_nodes(spark, iterations):
    edges = [(1, 2), (1, 2), (1, 3), (4, 3)]
    ranked_df = trip_graph.rank_locations(make_facts_df(spark, edges), iterations)
    assert_same_rows(
        collect_sorted_rows(ranked_df), reference_page_rank(edges, iterations)
    )
