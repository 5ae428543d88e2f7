"""Test hierarchy resolution against a reference implementation that walks from each node to its root."""

import random
from collections import Counter

from tests.support import collect_sorted_rows
from tradeloom.operators.hierarchy import resolve_hierarchy
from tradeloom.sources.literals import create_literal_df


def reference_hierarchy(parents):
    paths = {}
    for node in parents:
        path = [node]
        while parents[path[-1]] in parents and len(path) <= len(parents):
            path.append(parents[path[-1]])
        if len(path) <= len(parents):
            paths[node] = path
    descendant_counts = Counter(
        ancestor for path in paths.values() for ancestor in path[1:]
    )
    resolved = {
        node: (path[-1], len(path) - 1, descendant_counts[node])
        for node, path in paths.items()
    }
    return [(node, *resolved.get(node, (None, None, None))) for node in sorted(parents)]


def test_resolve_hierarchy_handles_deep_chains_branches_and_cycles(spark):
    rng = random.Random(3)
    parents = {node: node - 1 for node in range(300)}
    parents |= {node: rng.randrange(node) for node in range(300, 600)}
    parents |= {
        1000: None,
        1001: 1001,
        1002: 1001,
        1003: 1004,
        1004: 1005,
        1005: 1003,
        1006: 1005,
    }
    nodes_df = create_literal_df(spark, parents.items(), "id long, parent long")
    assert collect_sorted_rows(
        resolve_hierarchy(nodes_df, "id", "parent")
    ) == reference_hierarchy(parents)
