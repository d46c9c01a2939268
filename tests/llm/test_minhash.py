"""Tests for MinHash near-deduplication against brute-force pairwise Jaccard similarity."""

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    assert_preserves_columns,
    documents,
    lower,
    make_edge_case_rows,
    generate_text,
    min_component_ids,
    sort_rows,
    words,
)
from wearwatch.llm import minhash, queries
from wearwatch.llm.minhash import NearDuplicateDetector


def shingles(text):
    tokens = words(lower(text))
    return {
        tuple(tokens[start : start + 5])
        for start in range(max(len(tokens) - 4, bool(tokens)))
    }


def brute_force_clusters(rows):
    ids = [row[0] for row in rows]
    shingle_sets = [shingles(row[1]) for row in rows]
    pairs = itertools.combinations(enumerate(shingle_sets), 2)
    edges = [
        (i, j)
        for (i, a), (j, b) in pairs
        if a and 100 * len(a & b) >= 75 * (len(a) + len(b) - len(a & b))
    ]
    roots = min_component_ids(ids, edges)
    return [
        (doc_id, len(shingle_set), root, doc_id == root)
        for doc_id, shingle_set, root in zip(ids, shingle_sets, roots)
    ]


def mutate_text(text, seed, edit_count):
    rng, tokens = random.Random(seed), text.split()
    for position in rng.sample(range(0, len(tokens), 12), edit_count):
        tokens[position] = f"edit{rng.randrange(2)}"
    return " ".join(tokens)


def make_word_sequence(start, stop):
    return " ".join(f"w{i}" for i in range(start, stop))


@pytest.fixture(scope="module")
def rows():
    """Build variants above and below the similarity threshold, a chain, a pair at exactly 0.75, and short duplicates."""
    variants = [
        mutate_text(generate_text("crowd", 120), seed, 1 + seed % 8)
        for seed in range(150)
    ]
    chain = [
        make_word_sequence(1000 + 10 * step, 1104 + 10 * step) for step in range(12)
    ]
    boundary_cases = [
        make_word_sequence(0, 34),
        make_word_sequence(0, 44),
        make_word_sequence(100, 133),
        make_word_sequence(100, 144),
    ]
    texts = [
        *variants,
        *chain,
        *boundary_cases,
        *["Hello  there"] * 40,
        "hello THERE\n",
        "hello",
        "É",
        "é",
        "",
        " ",
    ]
    ids = random.Random(2).sample(range(-50, 500), len(texts))
    return [*zip(ids, texts), *make_edge_case_rows()]


def test_components_match_brute_force(spark, rows, monkeypatch):
    monkeypatch.setattr(minhash, "BLOCK_DOCUMENTS", 8)
    assert sort_rows(
        NearDuplicateDetector().components(documents(spark, rows)).collect()
    ) == sort_rows(brute_force_clusters(rows))


def test_keeps_exactly_one_row_per_cluster(spark, rows):
    docs = documents(spark, rows)
    deduplicated = assert_preserves_columns(
        NearDuplicateDetector().keep_one(docs), docs
    )
    expected = {
        row
        for row, assignment in zip(rows, brute_force_clusters(rows))
        if assignment[3]
    }
    assert sort_rows(row[:2] for row in deduplicated) == sort_rows(expected)


def test_signature_agreement_approximates_jaccard_similarity():
    detector = NearDuplicateDetector(bands=400)
    shingle_sets = detector.shingle_sets(
        pa.array([make_word_sequence(0, 3004), make_word_sequence(1000, 4004)])
    )
    assert np.mean(np.equal(*map(detector.signature, shingle_sets))) == pytest.approx(
        0.5, abs=0.04
    )


def test_sample_data_clusters_match_brute_force(spark, sample_dir):
    expected = brute_force_clusters(queries.load_documents(spark, sample_dir).collect())
    assert sort_rows(
        queries.group_near_duplicates(spark, sample_dir).collect()
    ) == sort_rows(expected)
    assert not all(row[3] for row in expected)
