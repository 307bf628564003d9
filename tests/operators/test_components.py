"""Tests for connected components on synthetic graphs with known components."""

import random
from collections import defaultdict
from itertools import pairwise

import pytest

from tallymill.operators.components import connected_components
from tests.support import make_df, rows


def compute_components(spark, edges: list[tuple]) -> set[frozenset]:
    df = make_df(spark, "a long, b long", edges).repartition(8)
    nodes_by_component = defaultdict(set)
    for node, component in rows(connected_components(df, "a", "b")):
        nodes_by_component[component].add(node)
    assert all(component in nodes for component, nodes in nodes_by_component.items())
    return set(map(frozenset, nodes_by_component.values()))


@pytest.mark.usefixtures("like_a_cluster")
def test_finds_chain_star_and_singleton_components(spark):
    chain = range(120)
    star = [2**62, *range(-300, -1)]
    edges = [
        *pairwise(chain),
        *((leaf, star[0]) for leaf in star),
        (777, 777),
        (1, 0),
        (0, 1),
    ]
    random.Random(3).shuffle(edges)
    assert compute_components(spark, edges) == {
        frozenset(chain),
        frozenset(star),
        frozenset([777]),
    }


def test_empty_graph_has_no_components(spark):
    assert compute_components(spark, []) == set()
