"""Validate the graph algorithms against dense-matrix reference implementations."""

import random

import numpy as np
import pytest

from tests import awkward
from tests.support import (
    assert_same_rows,
    read_csv_lines,
    frame,
    collect_sorted_rows,
    run_sql,
    make_trip,
    write_tables,
)
from tripflow.graph import trip_graph
from tripflow.graph.communities import zone_communities
from tripflow.graph.components import (
    connected_components,
    strongly_connected_components,
)
from tripflow.graph.pagerank import pagerank
from tripflow.graph.paths import cheapest_connections
from tripflow.plans import graph as queries
from tripflow.plans.graph_sql import ZONE_EDGES
from tripflow.plans.shared_sql import KNOWN_ROUTE_FILTER, ENRICHED_TRIPS, cents

EDGES_SCHEMA = "src string, dst string, weight bigint"


def random_edges(seed, num_zones, max_edges):
    rng = random.Random(seed)
    pairs = {
        (rng.randrange(num_zones), rng.randrange(num_zones)) for _ in range(max_edges)
    }
    return [
        (f"z{src:03}", f"z{dst:03}", rng.randint(1, 9)) for src, dst in sorted(pairs)
    ]


def chain(length):
    return [(f"z{n:03}", f"z{n + 1:03}", 1) for n in range(length)]


def load_known_edges(data_dir):
    return collect_sorted_rows(
        run_sql(f"SELECT * FROM ({ZONE_EDGES}) WHERE {KNOWN_ROUTE_FILTER}", data_dir)
    )


def to_adjacency_matrix(edges):
    vertices = sorted({vertex for src, dst, _ in edges for vertex in (src, dst)})
    vertex_index = {vertex: i for i, vertex in enumerate(vertices)}
    matrix = np.zeros((len(vertices), len(vertices)))
    for src, dst, weight in edges:
        matrix[vertex_index[src], vertex_index[dst]] = weight
    return vertices, matrix


def reference_pagerank(edges):
    vertices, weights = to_adjacency_matrix(edges)
    weights[weights.sum(axis=1) == 0] = 1
    transition = weights / weights.sum(axis=1, keepdims=True)
    teleport = np.full(len(vertices), 0.15 / len(vertices))
    return list(
        zip(
            vertices,
            np.linalg.solve(
                np.eye(len(vertices)) - 0.85 * transition.T, teleport
            ).tolist(),
        )
    )


def reference_strong_components(edges):
    vertices, weights = to_adjacency_matrix(edges)
    reachable = (weights > 0) | np.eye(len(vertices), dtype=bool)
    for via in range(len(vertices)):
        reachable |= np.outer(reachable[:, via], reachable[via])
    mutually_reachable = reachable & reachable.T
    return [
        (vertex, vertices[row.argmax()], int(row.sum()))
        for vertex, row in zip(vertices, mutually_reachable)
    ]


def reference_cheapest_paths(edges):
    vertices, prices = to_adjacency_matrix(edges)
    costs = np.where(prices > 0, prices * 1000 + 1, np.inf)
    for via in range(len(vertices)):
        costs = np.minimum(costs, costs[:, [via]] + costs[via])
    return [
        (
            vertices[src],
            vertices[dst],
            *divmod(int(costs[src, dst]), 1000),
            int(prices[src, dst]) or None,
        )
        for src, dst in np.argwhere(np.isfinite(costs))
        if src != dst
    ]


def assert_good_communities(result_df, edges):
    vertices, weights = to_adjacency_matrix(
        [edge for edge in edges if edge[0] != edge[1]]
    )
    normalized_weights = (weights + weights.T) / (2 * weights.sum())
    modularity_matrix = normalized_weights - np.outer(
        normalized_weights.sum(axis=1), normalized_weights.sum(axis=1)
    )

    rows = sorted(result_df.collect())
    assert [row.zone for row in rows] == vertices
    labels = np.array([vertices.index(row.community) for row in rows])
    same_community = labels[:, None] == labels
    assert list(same_community.argmax(axis=1)) == list(labels)
    assert [row.modularity for row in rows] == pytest.approx(
        [modularity_matrix[same_community].sum()] * len(rows)
    )

    while (gains := np.triu(modularity_matrix, 1)).max() > 0:
        a, b = np.unravel_index(gains.argmax(), gains.shape)
        modularity_matrix[a] += modularity_matrix[b]
        modularity_matrix[:, a] += modularity_matrix[:, b]
        modularity_matrix[b] = modularity_matrix[:, b] = 0
    greedy_modularity = modularity_matrix.trace()
    assert rows[0].modularity >= greedy_modularity - 0.02


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_zone_pagerank_matches_reference(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    assert_same_rows(
        queries.zone_pagerank(spark, data_dir),
        reference_pagerank(load_known_edges(data_dir)),
    )


@pytest.mark.parametrize(
    "edges",
    [
        pytest.param([("a", "a", 3)], id="one loop"),
        pytest.param([("hub", f"leaf{n}", n + 1) for n in range(4)], id="dead ends"),
        pytest.param(
            [("a", "b", 1), ("b", "a", 1), ("c", "a", 5)], id="slow to settle"
        ),
    ],
)
def test_pagerank_handles_corner_cases(spark, edges):
    assert_same_rows(
        pagerank(frame(spark, edges, EDGES_SCHEMA)), reference_pagerank(edges)
    )


@pytest.mark.parametrize(
    "edges",
    [
        pytest.param(random_edges(1, 30, 45), id="sparse"),
        pytest.param(
            [*chain(120), ("z120", "z000", 1), ("z050", "exit", 1)], id="long cycle"
        ),
    ],
)
def test_strongly_connected_components_match_reference(spark, edges):
    edges_df = frame(spark, edges, EDGES_SCHEMA)
    result_df = strongly_connected_components(
        trip_graph.get_endpoint_zones(edges_df), edges_df
    )
    assert_same_rows(result_df, reference_strong_components(edges))


def test_connected_components_ignore_direction_and_handle_long_chains(spark):
    edges = [*chain(150), ("x", "y", 1), ("w", "y", 1), ("alone", "alone", 1)]
    edges_df = frame(spark, edges, EDGES_SCHEMA)
    expected = reference_strong_components(
        edges + [(dst, src, 1) for src, dst, _ in edges]
    )
    assert_same_rows(
        connected_components(trip_graph.get_endpoint_zones(edges_df), edges_df),
        expected,
    )


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_cheapest_connections_match_reference(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    median_fares_sql = f"""
        SELECT src, dst, list_sort(list(price))[(count(*) + 1) // 2]
        FROM (SELECT pu_zone AS src, do_zone AS dst, {cents("total_amount")} AS price FROM {ENRICHED_TRIPS})
        WHERE {KNOWN_ROUTE_FILTER} AND src <> dst AND price >= 1 GROUP BY src, dst"""
    expected = reference_cheapest_paths(
        collect_sorted_rows(run_sql(median_fares_sql, data_dir))
    )
    assert_same_rows(queries.cheapest_connections(spark, data_dir), expected)


def test_cheapest_connections_follow_long_chains_and_prefer_fewer_hops(spark):
    edges = [
        *chain(40),
        ("z000", "z010", 10),
        ("z005", "z030", 26),
        ("z040", "z000", 1),
    ]
    result_df = cheapest_connections(
        frame(spark, edges, "src string, dst string, cents bigint")
    )
    assert_same_rows(result_df, reference_cheapest_paths(edges))


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_zone_communities_modularity_is_comparable_to_greedy_baseline(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    assert_good_communities(
        queries.zone_communities(spark, data_dir), load_known_edges(data_dir)
    )


@pytest.mark.parametrize(
    "edges",
    [
        pytest.param([("a", "b", 1), ("c", "c", 9)], id="one pair"),
        pytest.param(chain(30), id="chain"),
    ],
)
def test_zone_communities_handle_corner_cases(spark, edges):
    assert_good_communities(zone_communities(frame(spark, edges, EDGES_SCHEMA)), edges)


def test_community_level_terminates_when_modularity_stalls_regardless_of_tolerance(
    spark,
):
    edges = chain(8)
    assert_good_communities(
        zone_communities(frame(spark, edges, EDGES_SCHEMA), tolerance=-1), edges
    )


def test_trip_graph_has_one_vertex_per_endpoint_and_one_edge_per_trip(
    make_trips, zones
):
    trips_df = make_trips(
        [make_trip(src=1, dst=2), make_trip(src=1, dst=2), make_trip(src=None, dst=3)]
    )
    graph = trip_graph.build_trip_graph(trips_df, cache=True)
    assert graph.edges.is_cached
    assert_same_rows(graph.vertices, [(1,), (2,), (3,), (None,)])
    assert_same_rows(graph.edges, [(1, 2), (1, 2), (None, 3)])
    assert_same_rows(
        trip_graph.edge_multiplicity(graph), trip_graph.weighted_edges(trips_df)
    )
    assert_same_rows(
        trip_graph.distinct_endpoints(trips_df, "destination"), [(2,), (3,)]
    )
    assert_same_rows(
        trip_graph.distinct_endpoints(trips_df, "destination", zones), [("Beta",)]
    )
    graph.unpersist()
    assert not graph.edges.is_cached


def test_validated_edge_multiplicity_rejects_edge_count_mismatch(make_trips):
    graph = trip_graph.build_trip_graph(make_trips([make_trip()]))
    with pytest.raises(ValueError, match="1 edges for 2 trips"):
        trip_graph.validated_edge_multiplicity(
            graph, make_trips([make_trip(), make_trip()])
        )


def test_graph_queries_filter_by_month(spark, tmp_path):
    rows = [
        make_trip(1),
        make_trip(2, src=2, dst=2),
        make_trip(2, src=3, dst=2),
        make_trip(2, src=None, dst=2),
    ]
    data_dir = write_tables(tmp_path / "data", trips=rows, zones=awkward.ZONES)
    edges_df = queries.zone_edges(spark, data_dir, month=2)
    assert_same_rows(edges_df, [("Beta", "Beta", 2), (None, "Beta", 1)])
    vertices_df = queries.month_graph_job(spark, data_dir, str(tmp_path), month=2)
    assert_same_rows(
        vertices_df.filter("keyed_by = 'zone'"),
        [("zone", None, "Beta", 1, 2, 2, 3), ("zone", None, None, 1, 0, 1, 0)],
    )
    assert sorted(read_csv_lines(tmp_path / "id_edges")) == [
        ",2,1",
        "2,2,1",
        "3,2,1",
        "src,dst,weight",
    ]
