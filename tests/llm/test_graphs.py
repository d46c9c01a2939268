"""Tests for connected components and tile assignment against pure-Python reference implementations."""

import itertools
import random
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import min_component_ids
from wearwatch.llm import graphs


def test_connected_components_of_chain_star_and_random_graphs(spark):
    rng = random.Random(3)
    chain_nodes = rng.sample(range(40), 40)
    star_edges = [(99, leaf) for leaf in range(40, 99)]
    random_edges = [
        (rng.randrange(100, 200), rng.randrange(100, 200)) for _ in range(70)
    ]
    edges = [
        *itertools.pairwise(chain_nodes),
        *star_edges,
        *star_edges,
        *random_edges,
        (7, 7),
    ]
    roots = graphs.connected_components(spark.createDataFrame(edges, "a long, b long"))
    expected = [
        (node, root)
        for node, root in enumerate(min_component_ids(range(200), edges))
        if node != root
    ]
    assert sorted(map(tuple, roots.collect())) == expected


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(st.integers(0, 14), st.integers(0, 14)), max_size=20))
def test_local_roots(edges):
    nodes = np.arange(15)[::-1] * 3
    left, right = np.array(edges, int).reshape(-1, 2).T
    assert graphs.local_roots(nodes, left, right).tolist() == min_component_ids(
        nodes.tolist(), edges
    )


def test_each_candidate_pair_is_in_exactly_one_bounded_tile(spark):
    members = spark.range(121).selectExpr("id AS node", "id div 120 AS group")
    tiles = defaultdict(list)
    for row in graphs.assign_tiles(
        members, F.lit(1 / 10), F.col("node") < 80
    ).collect():
        tiles[row.group, row.low_block, row.high_block].append(row)
    pair_counts = Counter(
        (left.node, right.node)
        for (_, low, high), rows in tiles.items()
        for left, right in itertools.permutations(rows, 2)
        if left.node < right.node and {left.block, right.block} == {low, high}
    )
    assert pair_counts == Counter(
        pair for pair in itertools.combinations(range(120), 2) if pair[1] >= 80
    )
    assert max(map(len, tiles.values())) < 40
