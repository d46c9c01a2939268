"""Tests for embedding near-deduplication against brute-force pairwise cosine similarity."""

import math

import numpy as np
import pyarrow as pa

from tests.llm.corpus import min_component_ids, sort_rows
from wearwatch.llm.embeddings import PivotIndex


def make_embeddings_df(spark, rows):
    ids, vectors = zip(*rows)
    columns = {
        "vec_id": pa.array(ids, pa.int64()),
        "embedding": pa.array(vectors, pa.list_(pa.float64())),
    }
    conflicting_columns = dict.fromkeys(
        ["node", "key", "vector", "links", "kept"], ["mine"] * len(rows)
    )
    return spark.createDataFrame(pa.table(columns | conflicting_columns)).repartition(3)


def unit(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def rotate_vectors(vectors, cosine, rng):
    orthogonal = rng.standard_normal(vectors.shape)
    orthogonal = unit(
        orthogonal - (orthogonal * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def test_dense_cluster_split_across_tiles_counts_each_edge_once(spark):
    rng = np.random.default_rng(1)
    base = unit(rng.standard_normal((200, 32)))
    cluster = rotate_vectors(np.repeat(base[:1], 150, axis=0), 0.995, rng)
    vectors = np.vstack(
        [
            base,
            cluster,
            cluster[:5].repeat(4, axis=0),
            3 * rotate_vectors(base[1:30], 0.98, rng),
        ]
    )
    ids = rng.permutation(len(vectors)).tolist()
    adjacency = unit(vectors) @ unit(vectors).T >= 0.9
    roots = min_component_ids(ids, np.argwhere(adjacency))
    expected = [
        (vec_id, int(degree) - 1, root, vec_id == root)
        for vec_id, degree, root in zip(ids, adjacency.sum(axis=1), roots)
    ]
    actual = PivotIndex(block_vectors=40).components(
        make_embeddings_df(spark, list(zip(ids, vectors.tolist())))
    )
    assert sort_rows(actual.collect()) == sort_rows(expected)


def test_high_recall_and_no_false_positives_near_threshold(spark):
    rng = np.random.default_rng(2)
    base = unit(rng.standard_normal((1000, 64)))
    vectors = np.vstack(
        [
            base,
            rotate_vectors(base[:700], 0.900001, rng),
            rotate_vectors(base[700:], 0.899999, rng),
        ]
    )
    true_degrees = (vectors @ vectors.T >= 0.9).sum(axis=1) - 1
    actual = (
        PivotIndex()
        .components(make_embeddings_df(spark, list(enumerate(vectors.tolist()))))
        .orderBy("vec_id")
        .toPandas()
    )
    assert true_degrees.sum() == 1400
    assert (
        actual.n_links <= true_degrees
    ).all() and actual.n_links.sum() >= 0.97 * true_degrees.sum()


def test_recall_holds_at_max_pivot_count():
    rng = np.random.default_rng(3)
    index = PivotIndex()
    base = unit(rng.standard_normal((400, 64)))
    batches = [
        pa.array(vectors.tolist()) for vectors in (base, rotate_vectors(base, 0.9, rng))
    ]
    signatures = [
        index.signatures(index.pivot_count(10**12), batch).to_pylist()
        for batch in batches
    ]
    assert (
        np.mean(
            [
                len(set(left) & set(right)) >= index.min_shared
                for left, right in zip(*signatures)
            ]
        )
        >= 0.9
    )


def test_inverted_lists_fit_in_one_block_as_index_grows():
    index = PivotIndex()
    for vector_count in (10**3, 10**5, 10**6, 4 * 10**6):
        assert (
            index.nearest * vector_count / index.pivot_count(vector_count)
            < 0.8 * index.block_vectors
        )


def test_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        None,
        [],
        [0.0, -0.0],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    connected_rows = [
        (20, [1.0, 2.0]),
        (20, [1.0, 2.0]),
        (None, [1e300, 2e300]),
        (22, [1e-300, 2e-300]),
    ]
    rows = [
        *enumerate(invalid_vectors),
        *connected_rows,
        (23, [1.0, 2.0, 0.0]),
        (22, [-1.0, -2.0]),
    ]
    expected = [
        *[
            (vec_id, 0, vec_id, True)
            for vec_id in [*range(len(invalid_vectors)), 23, 22]
        ],
        *[(vec_id, 3, 20, vec_id == 20) for vec_id, _ in connected_rows],
    ]
    assert sort_rows(
        PivotIndex().components(make_embeddings_df(spark, rows)).collect()
    ) == sort_rows(expected)
