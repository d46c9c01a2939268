"""Tests for the deleted-interpolation language model against a dictionary-based reference implementation."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import documents, lower, make_edge_case_rows, generate_text, words
from wearwatch.llm import ngrams, queries
from wearwatch.llm.language_model import InterpolatedModel, fit_mixture_weights


def events(text):
    """Return each token with its unigram, bigram and trigram contexts. None pads the start; a space marks the end."""
    tokens = [None, None, *words(lower(text)), " "]
    return [
        (tokens[i], [tuple(tokens[i - size : i]) for size in range(3)])
        for i in range(2, len(tokens))
    ]


def brute_force_scores(rows, is_held_out, weights):
    training_events = [
        event
        for doc_id, text in rows
        if not is_held_out(doc_id)
        for event in events(text)
    ]
    ngram_counts = Counter(
        (context, token) for token, contexts in training_events for context in contexts
    )
    context_counts = Counter(
        context for _, contexts in training_events for context in contexts
    )
    vocab_size = len({token for token, _ in training_events})

    def probability(token, contexts):
        seen = [context for context in contexts if context_counts[context]]
        bucket = 64 * len(seen) + (
            context_counts[seen[-1]].bit_length() if len(seen) > 1 else 0
        )
        estimates = [
            1 / (vocab_size + 1),
            *(
                ngram_counts[context, token] / context_counts[context]
                for context in seen
            ),
        ]
        assert math.isclose(weights[: len(estimates), bucket].sum(), 1)
        return weights[: len(estimates), bucket] @ estimates

    for doc_id, text in rows:
        unigram_counts = [ngram_counts[(), token] for token, _ in events(text)]
        base_score = sum(
            math.log10((count + 1) / (len(training_events) + vocab_size + 1))
            for count in unigram_counts
        )
        score = sum(math.log10(probability(*event)) for event in events(text))
        yield doc_id, is_held_out(doc_id), len(unigram_counts), sum(
            map(bool, unigram_counts)
        ), len(training_events), base_score, score


def test_scores_match_brute_force_interpolation(spark, monkeypatch):
    weight_tables = []
    original_weight_table = InterpolatedModel._weight_table

    def capture_weight_table(model, learned):
        weight_tables.append(original_weight_table(model, learned))
        return weight_tables[0]

    monkeypatch.setattr(InterpolatedModel, "_weight_table", capture_weight_table)
    monkeypatch.setattr(ngrams, "BLOCK_BYTES", 3000)
    monkeypatch.setattr(ngrams, "SHARD_TOKENS", 5000)
    rows = [
        *((i, generate_text(i % 90, 40).title()) for i in range(120)),
        *make_edge_case_rows(),
    ]
    scored = (
        InterpolatedModel()
        .score(documents(spark, rows), F.col("doc_id") % 5 == 0)
        .drop("perplexity")
        .collect()
    )
    expected = list(
        brute_force_scores(
            rows,
            lambda doc_id: doc_id is not None and doc_id % 5 == 0,
            weight_tables[0],
        )
    )
    assert len(scored) == len(expected)
    for actual_row, expected_row in zip(
        *(
            sorted(results, key=lambda row: repr(tuple(row[:5])))
            for results in (scored, expected)
        )
    ):
        assert actual_row[:5] == expected_row[:5] and actual_row[5:] == pytest.approx(
            expected_row[5:], rel=1e-9
        )


def test_expectation_maximization_recovers_known_weights():
    components = np.array(
        [[0.7, 0.1, 0.1, 0.1], [0.0, 0.5, 0.5, 0.0], [0.25, 0.25, 0.25, 0.25]]
    )
    true_weights = np.array([0.5, 0.3, 0.2])
    assert fit_mixture_weights(
        components, 1e7 * true_weights @ components
    ) == pytest.approx(true_weights, abs=1e-3)


def test_empty_training_set_gives_every_token_probability_one(spark):
    scored = InterpolatedModel(order=2).score(
        documents(spark, [(1, "a b"), (2, None)]), F.lit(True)
    )
    assert sorted(map(tuple, scored.collect())) == [
        (1, True, 3, 0, 0, 0, 0, 1),
        (2, True, 1, 0, 0, 0, 0, 1),
    ]


def test_model_outperforms_unigram_baseline_on_held_out_documents(
    spark, larger_sample_dir
):
    held_out = (
        queries.score_with_language_model(spark, larger_sample_dir)
        .where("held_out")
        .toPandas()
    )
    assert 0.1 < len(held_out) / 1000 < 0.2
    assert held_out.base_score.sum() < held_out.score.sum() < 0
