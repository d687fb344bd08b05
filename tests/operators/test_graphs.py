import datetime
import random
from collections import defaultdict

import pytest

from carequorum.operators.components import connected_components, link_members
from carequorum.operators.page_rank import page_rank
from tests import brute_force
from tests.support import create_df, to_sorted_rows


def collect_components(components_df):
    nodes_by_component = defaultdict(list)
    for node, component in to_sorted_rows(components_df):
        nodes_by_component[component].append(node)
    return sorted(nodes_by_component.values())


def test_connected_components_on_chain_star_and_random_graphs(spark, either_plan):
    rng = random.Random(0)
    edges = [(node, node + 1) for node in range(300)]
    edges += [(2**63 - 1, leaf) for leaf in range(1000, 1100)]
    edges += [(rng.randrange(-200, -1), rng.randrange(-200, -1)) for _ in range(130)]
    edges += [(5000, 5000), (1, 0)]
    actual_df = connected_components(
        create_df(spark, "src long, dst long", [*edges, (0, None)])
    )
    assert collect_components(actual_df) == sorted(
        map(sorted, brute_force.components([], edges))
    )


def test_connected_components_supports_string_node_ids(spark):
    edges_df = create_df(
        spark, "src string, dst string", [("", "é"), ("é", "b"), ("x", "y")]
    )
    assert collect_components(connected_components(edges_df)) == [
        ["", "b", "é"],
        ["x", "y"],
    ]


def test_links_members_within_max_gap_using_linear_edge_count(spark, either_plan):
    members_by_day = {
        1: range(0, 200),
        4: range(200, 203),
        8: range(300, 400),
        20: [500],
    }
    rows = [
        ("a", datetime.date(2024, 1, day), n)
        for day, members in members_by_day.items()
        for n in members
    ]
    rows += [("b", datetime.date(2024, 1, 1), 600)]
    df = create_df(spark, "name string, day date, member long", rows * 2)
    edges = to_sorted_rows(link_members(df, ["name"], "day", "member", max_gap_days=3))
    assert len(edges) < 2 * len(rows)
    assert brute_force.components([], edges) == {
        frozenset(range(203)),
        frozenset(range(300, 400)),
    }


def test_page_rank_handles_cycle_dangling_node_and_isolated_node(spark):
    weights = {(1, 2): 3, (2, 1): 1, (1, 3): 1, (4, 1): 5, (4, 3): 2}
    nodes_df = create_df(spark, "node long", [(node,) for node in range(1, 6)])
    edges_df = create_df(
        spark, "src long, dst long, weight long", [(*k, w) for k, w in weights.items()]
    )
    expected = brute_force.page_rank(range(1, 6), weights)
    assert dict(to_sorted_rows(page_rank(nodes_df, edges_df))) == pytest.approx(
        expected, abs=1e-8
    )
