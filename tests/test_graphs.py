import random
from collections import defaultdict
from itertools import pairwise

from paged_events.operators.chains import walk_chains
from paged_events.operators.components import connected_components
from paged_events.queries.deliveries import overlapping_run_groups
from paged_events.schemas import PAGES
from tests.helpers import (
    make_df,
    session_settings,
    run_sql_definition,
    read_table_rows,
    collect_tuples,
)


def test_walk_chains_stops_at_terminal_node_or_on_cycle(spark, any_size):
    nodes = random.Random(6).sample(range(1000), 21)
    successors = {
        "line": dict(pairwise([*nodes, None])),
        "lasso": dict(pairwise([*nodes[:11], nodes[4]])) | {-1: nodes[2]},
        "self": {nodes[0]: nodes[0]},
        "no start": {1: 2, 2: None},
    }
    expected_paths = {"line": nodes, "lasso": nodes[:11], "self": nodes[:1]}
    edges = [
        (name, *edge) for name, graph in successors.items() for edge in graph.items()
    ]
    visited_df = walk_chains(
        make_df(
            spark,
            "name string, node bigint",
            [(name, nodes[0]) for name in expected_paths],
        ),
        make_df(spark, "name string, node bigint, next_node bigint", edges),
        ["name"],
    )
    assert collect_tuples(visited_df) == sorted(
        (name, node, hop)
        for name, path in expected_paths.items()
        for hop, node in enumerate(path)
    )


def test_plan_size_estimates_stay_bounded_across_traversal_iterations(
    spark, as_if_huge, capsys
):
    edges_df = make_df(
        spark,
        "key int, node bigint, next_node bigint",
        [(1, i, (i + 1) % 300) for i in range(300)],
    )
    visited_df = walk_chains(edges_df.where("node = 0"), edges_df, ["key"])
    assert visited_df.where("hop = node").count() == 300
    visited_df.explain("cost")
    assert "E+" not in capsys.readouterr().out


def test_connected_components_handles_chain_and_star_across_arrow_batches(spark):
    nodes = random.Random(7).sample(range(10_000), 160)
    chain, (hub, *spokes) = nodes[:100], nodes[100:]
    edges = [*pairwise(chain), *((hub, spoke) for spoke in spokes)]
    edges_df = make_df(
        spark,
        "node bigint, parent bigint",
        [(max(edge), min(edge)) for edge in edges * 2],
    )
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        actual = collect_tuples(connected_components(edges_df))
    assert actual == sorted(
        (node, min(component))
        for component in (chain, nodes[100:])
        for node in component
        if node != min(component)
    )


def test_overlapping_run_groups_match_python_reference(spark, folder):
    event_ids_by_run = defaultdict(set)
    for event in run_sql_definition(folder, "page_events"):
        event_ids_by_run[event["run_id"]].add(event["event_id"])
    groups = []
    for run_id in {row["run_id"] for row in read_table_rows(folder, PAGES)}:
        run_ids, event_ids = {run_id}, set(event_ids_by_run[run_id])
        for overlapping_group in [group for group in groups if group[1] & event_ids]:
            groups.remove(overlapping_group)
            run_ids, event_ids = (
                run_ids | overlapping_group[0],
                event_ids | overlapping_group[1],
            )
        groups.append((run_ids, event_ids))
    expected = [
        (run_id, min(run_ids), len(run_ids), len(event_ids))
        for run_ids, event_ids in groups
        for run_id in run_ids
    ]
    assert collect_tuples(overlapping_run_groups(spark, folder)) == sorted(expected)
