"""Tests for the graph queries against brute-force reference implementations."""

import random
from itertools import combinations, pairwise

import pytest

from tests import by_hand
from tests.comparing import assert_same_rows, database, records
from trackside.operators.graphs import connected_components, shortest_paths
from trackside.plans import network
from trackside.plans.common_sql import latest_per_call_sql
from trackside.plans.network_sql import STOP_EDGES


def links(data_dir):
    return (
        database(data_dir)
        .sql(f"SELECT DISTINCT from_stop, to_stop, seconds FROM ({STOP_EDGES})")
        .fetchall()
    )


def test_stop_network_components(spark, data_dir):
    stops = {
        row["stop_id"]
        for row in by_hand.load(data_dir, "stop_updates")
        if row["stop_id"]
    }
    components = by_hand.components(stops, (edge[:2] for edge in links(data_dir)))
    expected = [
        {
            "stop_id": stop,
            "component": min(component),
            "component_stops": len(component),
        }
        for stop, component in components.items()
    ]
    assert_same_rows(network.stop_network_components(spark, data_dir), expected)


def test_travel_times(spark, data_dir):
    edges = [edge for edge in links(data_dir) if edge[2]]
    distances = {"H06N": (0, 0), "H06S": (0, 0)}
    previous_distances = None
    while distances != previous_distances:
        previous_distances = dict(distances)
        for src, dst, seconds in edges:
            if src in distances:
                candidate = distances[src][0] + seconds, distances[src][1] + 1
                distances[dst] = min(candidate, distances.get(dst, candidate))
    expected = [
        {"stop_id": stop, "seconds": seconds, "hops": hops}
        for stop, (seconds, hops) in distances.items()
    ]
    assert_same_rows(network.hub_travel_times(spark, data_dir), expected)


def test_delay_cascades_match_all_pairs_reference(spark, data_dir):
    late_calls_sql = (
        f"FROM ({latest_per_call_sql()}) WHERE arrival_delay > 120 AND arrival_time > 0"
    )
    calls = records(database(data_dir).sql(late_calls_sql))
    calls = [{**call, "run": (call["trip_id"], call["start_date"])} for call in calls]
    first_late_times = {
        run: min(row["arrival_time"] for row in rows)
        for run, rows in by_hand.grouped(calls, "run").items()
    }
    edges = (
        (left["run"], right["run"])
        for left, right in combinations(calls, 2)
        if left["stop_id"] == right["stop_id"]
        and abs(left["arrival_time"] - right["arrival_time"]) <= 600
    )
    expected = [
        (
            *run,
            first_late_times[run],
            *min(component, key=lambda member: (first_late_times[member], member)),
            len(component),
        )
        for run, component in by_hand.components(first_late_times, edges).items()
    ]
    assert sorted(
        map(tuple, network.delay_cascades(spark, data_dir).collect())
    ) == sorted(expected)


@pytest.mark.usefixtures("as_if_huge")
def test_connected_components_of_chain_star_and_pairs_across_partitions(spark):
    chain = pairwise(f"chain {index * 7919 % 400}" for index in range(400))
    edges = [
        *chain,
        *(("hub", f"spoke {n}") for n in range(150)),
        *((f"left {n}", f"right {n}") for n in range(60)),
    ]
    labelled_nodes = records(
        connected_components(spark.createDataFrame(edges, "node string, other string"))
    )
    actual = sorted(
        sorted(row["node"] for row in rows)
        for rows in by_hand.grouped(labelled_nodes, "label").values()
    )
    components = by_hand.components({node for edge in edges for node in edge}, edges)
    assert actual == sorted(map(sorted, set(map(frozenset, components.values()))))


@pytest.mark.usefixtures("as_if_huge")
def test_shortest_paths_handle_unordered_node_ids_and_break_ties_by_fewest_hops(spark):
    nodes = [f"{number:03d}" for number in random.Random(0).sample(range(120), 120)]
    extra_edges = [
        (nodes[0], nodes[50], 100),
        (nodes[0], nodes[119], 999),
        ("apart", nodes[0], 1),
    ]
    edges = [(*pair, 2) for pair in pairwise(nodes)] + extra_edges
    sources_df = spark.createDataFrame([(nodes[0],), ("alone",)], "node string")
    result_df = shortest_paths(
        spark.createDataFrame(edges, "node string, other string, weight long"),
        sources_df,
    )
    expected = [
        (node, 2 * index, index if index < 50 else index - 49)
        for index, node in enumerate(nodes)
    ]
    assert sorted(map(tuple, result_df.collect())) == sorted(
        [*expected, ("alone", 0, 0)]
    )
