"""Tests comparing skew-resistant DataFrame utilities with brute-force implementations."""

from __future__ import annotations

from collections import defaultdict
from random import Random
from statistics import median

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    desc_nulls_last,
    sort_array,
    zeroifnull,
)

from curbhouse.frames.basics import median_per_group, union_all
from curbhouse.frames.chains import Chains
from curbhouse.frames.components import connected_components
from curbhouse.frames.running import with_preceding_aggregates, with_rank
from curbhouse.operators.hierarchy import compute_team_rollup
from tests.support import assert_rows_equal, create_dataframe, create_warehouse


@pytest.fixture
def skewed_rows(spark):
    rng = Random(2)
    groups = ["hot", "hot", "hot", None, None, *"abcd"]
    rows = [
        (n, rng.choice(groups), rng.choice([None, *range(-3, 40)])) for n in range(900)
    ]
    return create_dataframe(spark, "id long, grp string, value int", rows)


def traverse_chain(node, successors):
    """Return the path from ``node``, stopping at a terminal node or before revisiting a node."""
    path = {}
    while node is not None and node not in path:
        path[node] = len(path)
        node = successors[node]
    return list(path)


def generate_pointer_graph(rng):
    """Build a graph with a deep chain, short and long cycles with tails, a hub and random edges."""
    successors = {n: n + 1 for n in range(700)}
    successors |= {299: None, 300: 300, 302: 301, 420: 303, 699: 640}
    successors |= {n: 5 for n in range(700, 800)}
    successors |= {n: rng.choice([None, *range(1000)]) for n in range(800, 1000)}
    random_ids = dict(
        zip(successors, rng.sample(range(-5000, 5000), 1000), strict=True)
    )
    return {
        random_ids[node]: random_ids.get(target) for node, target in successors.items()
    }


@pytest.mark.usefixtures("without_broadcast")
@pytest.mark.parametrize("group", [["grp"], []])
def test_preceding_aggregates_match_window_functions(skewed_rows, group):
    value = col("value")
    order_by = [desc("value"), "id"]
    actual_df = with_preceding_aggregates(
        skewed_rows, group, order_by, sums={"s": value}, maxima={"m": col("id")}
    )
    preceding_window = (
        Window.partitionBy(*group)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected_cols = [
        zeroifnull(F.sum(value).over(preceding_window)),
        F.max("id").over(preceding_window),
    ]
    assert_rows_equal(actual_df, skewed_rows.select("*", *expected_cols))


@pytest.mark.usefixtures("without_broadcast")
def test_with_rank_matches_window_rank(skewed_rows):
    rank = F.rank().over(Window.partitionBy("grp").orderBy(desc_nulls_last("value")))
    assert_rows_equal(
        with_rank(skewed_rows, ["grp"], "value", "rank"), skewed_rows.select("*", rank)
    )


def test_medians_are_exact(spark):
    rng, values = Random(3), [None, 1, 2, 2, 5, 9]
    groups = {n: [rng.choice(values) for _ in range(n % 9 + 1)] for n in range(99)}
    df = create_dataframe(
        spark, "grp int, value int", [(n, v) for n in groups for v in groups[n]]
    )
    non_null = {n: [value for value in groups[n] if value] for n in groups}
    assert_rows_equal(
        median_per_group(df, ["grp"], "value"),
        [
            (n, len(groups[n]), sum(v) or None, median(v) if v else None)
            for n, v in non_null.items()
        ],
    )


def test_chain_traversal_handles_deep_paths_and_cycles(spark):
    successors = generate_pointer_graph(Random(4))
    expected = []
    for node in successors:
        path = traverse_chain(node, successors)
        if successors[path[-1]] is None:
            expected.append((node, path[-1], len(path) - 1, None))
        else:
            expected.append(
                (node, None, None, min(path) if successors[path[-1]] == node else None)
            )
    edges_df = create_dataframe(spark, "node long, next long", list(successors.items()))
    chains = Chains.follow(edges_df.withColumn("label", col("node")))
    assert_rows_equal(union_all([chains.ends(), chains.endless()]), expected)


@pytest.mark.parametrize("length", [1, 2, 4, 5, 16, 17])
def test_chain_traversal_reaches_terminal_node_at_iteration_boundaries(spark, length):
    rows = [(n, n - 1 if n else None, n) for n in range(length)]
    chains = Chains.follow(
        create_dataframe(spark, "node long, next long, label long", rows)
    )
    assert_rows_equal(chains.ends(), [(n, 0, n) for n in range(length)])


def test_team_rollup_handles_deep_and_cyclic_hierarchies(spark):
    rng = Random(5)
    boss_by_employee = generate_pointer_graph(rng)
    salaries = {n: rng.choice([None, *range(1, 400)]) for n in boss_by_employee}
    teams = defaultdict(list)
    for member in boss_by_employee:
        for boss in traverse_chain(member, boss_by_employee)[1:]:
            teams[boss].append(member)
    expected = [
        (
            boss,
            sum(boss_by_employee[member] == boss for member in team),
            len(team),
            sum(salaries[member] or 0 for member in team),
            sum((salaries[member] or 0) > (salaries[boss] or 999) for member in team),
        )
        for boss, team in teams.items()
    ]
    employees = [
        (n, "A", "B", None, None, salaries[n], "Cook", 1, boss)
        for n, boss in boss_by_employee.items()
    ]
    assert_rows_equal(
        compute_team_rollup(create_warehouse(spark, employees=employees)), expected
    )


def test_connected_components_handles_long_paths_hubs_and_random_edges(spark):
    rng = Random(6)
    edges = [(n, n + 1) for n in range(400)] + [(500, n) for n in range(501, 700)]
    edges += [(rng.randrange(700, 1100), rng.randrange(700, 1100)) for _ in range(200)]
    component_by_node = {}
    for a, b in edges:
        if a != b:
            merged = component_by_node.get(a, frozenset([a])) | component_by_node.get(
                b, frozenset([b])
            )
            component_by_node |= dict.fromkeys(merged, merged)
    actual_df = connected_components(create_dataframe(spark, "a long, b long", edges))
    components = (
        actual_df.groupBy("component").agg(sort_array(collect_list("node"))).collect()
    )
    assert sorted(nodes for _, nodes in components) == sorted(
        map(sorted, set(component_by_node.values()))
    )
