import random

import pytest

from tallyhouse.operators.hierarchy import find_roots, roll_up
from tests.support import assert_same_rows, create_df


def tangle():
    """Build a node-to-parent map with long chains and cycles over shuffled IDs, a star, and random edges."""
    rng = random.Random(0)
    ids = rng.sample(range(1000), 700)
    chain = ids[:130]
    cycle = ids[130:197]
    tail = ids[197:270]
    star = ids[270:500]
    random_nodes = ids[500:]
    return (
        dict(zip(chain, [None, *chain]))
        | dict(zip(cycle, [cycle[-1], *cycle]))
        | dict(zip(sorted(tail, reverse=True), [cycle[0], *sorted(tail, reverse=True)]))
        | dict.fromkeys(star, chain[5])
        | {node: rng.choice([*random_nodes, node, -1]) for node in random_nodes}
    )


FORESTS = {
    "no nodes": {},
    "only roots": {1: None, 2: 2, 3: 99},
    "only a loop of eight": {node: (node + 3) % 8 for node in range(8)},
    "no loops": {1: None, 2: 1, 3: 2, 4: 3, 5: 4, 6: 1},
    "tangle": tangle(),
}


def walk_ancestors(parents, node):
    """Return the path from ``node`` through its ancestors, and whether it ends at a root rather than in a cycle."""
    path = [node]
    while parents[path[-1]] in parents and parents[path[-1]] not in path:
        path.append(parents[path[-1]])
    return path, parents[path[-1]] not in path[:-1]


def create_hierarchy_df(spark, parents):
    return create_df(
        spark,
        "id bigint, parent bigint, own bigint",
        [(*edge, edge[0] - 300) for edge in parents.items()],
    )


@pytest.mark.parametrize("parents", FORESTS.values(), ids=FORESTS)
def test_find_roots_matches_reference_traversal(spark, parents):
    expected = []
    for node in parents:
        path, has_root = walk_ancestors(parents, node)
        expected.append(
            (node, path[-1], len(path) - 1, False)
            if has_root
            else (node, None, None, True)
        )
    assert_same_rows(
        find_roots(create_hierarchy_df(spark, parents), "id", "parent"), expected
    )


@pytest.mark.parametrize("parents", FORESTS.values(), ids=FORESTS)
def test_roll_up_counts_each_node_once(spark, parents):
    totals = dict.fromkeys(parents, 0)
    for node in parents:
        for ancestor in walk_ancestors(parents, node)[0]:
            totals[ancestor] += node - 300
    expected = [(node, node - 300, total) for node, total in totals.items()]
    assert_same_rows(
        roll_up(create_hierarchy_df(spark, parents), "id", "parent", ["own"]), expected
    )
