"""Tests for alias resolution and connected components against pure-Python references."""

import random

import pytest

from shelfcast import schemas
from shelfcast.operators.identity import connected_components, resolve_alias_chains
from tests.helpers import frame, to_tuples


@pytest.fixture(scope="module")
def aliases():
    """Build a graph with long chains, cycles with lower-id tails, a hub node and random edges."""
    rng = random.Random(5)
    edges = {item: item + 1 for item in range(10_000, 10_300)}
    for start, length in enumerate([1, 2, 3, 4, 8, 16, 31, 64], start=20):
        cycle = rng.sample(range(start * 1_000 + 500, start * 1_000 + 999), length)
        path = [*range(start * 1_000, start * 1_000 + 2 * length + 1), *cycle, cycle[0]]
        edges |= dict(zip(path, path[1:]))
    edges |= dict.fromkeys(range(50_000, 51_000), 10_100)
    return edges | {item: rng.randint(-520, 520) for item in range(-500, 500)}


def test_aliases_resolve_to_chain_end_or_min_id_in_cycle(spark, aliases):
    def resolve_alias(item):
        path = []
        while item in aliases and item not in path:
            path.append(item)
            item = aliases[item]
        return min(path[path.index(item) :]) if item in aliases else item

    resolved_df = resolve_alias_chains(
        frame(spark, aliases.items(), schemas.ITEM_ALIASES)
    )
    assert sorted(to_tuples(resolved_df)) == sorted(
        (item, resolve_alias(item)) for item in aliases
    )


def test_connected_components_match_union_find(spark, aliases):
    edges = [(a, b) for a, b in aliases.items() if a != b]
    component_by_node = {}
    for a, b in edges:
        smaller, larger = sorted(
            (component_by_node.get(a, {a}), component_by_node.get(b, {b})), key=len
        )
        larger |= smaller
        component_by_node |= dict.fromkeys({a, b} | smaller, larger)

    actual = {}
    for node, component in to_tuples(
        connected_components(frame(spark, edges, "a long, b long"))
    ):
        actual.setdefault(component, []).append(node)
    expected = {id(nodes): sorted(nodes) for nodes in component_by_node.values()}
    assert sorted(map(sorted, actual.values())) == sorted(expected.values())
    assert all(component in nodes for component, nodes in actual.items())
