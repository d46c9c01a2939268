"""Text scoring with an n-gram model smoothed by deleted interpolation (Jelinek and Mercer, 1980).

A token's probability is a mixture of the uniform distribution and the maximum-likelihood estimate of each order
whose context occurs in training. Mixture weights are bucketed by the length of the longest such context and the
log2 of its frequency. They are fitted by expectation-maximization on documents excluded from the counts.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from wearwatch.llm import batches, ngrams
from wearwatch.llm.documents import DOC_ID, text_or_empty

# Tuning quantizes estimates in log2 steps of 0.5 down to 2 ** -63, so a bucket has at most 128 ** order event keys.
_STEPS_PER_OCTAVE, _LEVEL_BITS = 2, 7
_UNSEEN_LEVEL = (1 << _LEVEL_BITS) - 1
_OCTAVES = 64
_SCORE_SCHEMA = "held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"


class CorpusTotals(NamedTuple):
    """Size statistics of the corpus that the n-gram counts are computed from."""

    documents: int
    tokens: int
    vocabulary: int


class Estimates(NamedTuple):
    """Per-token unigram counts, weight buckets and maximum-likelihood estimates (one row per order)."""

    counts: np.ndarray
    buckets: np.ndarray
    by_order: np.ndarray


def fit_mixture_weights(
    estimates: np.ndarray, event_counts: np.ndarray, max_iterations: int = 200
) -> np.ndarray:
    """Fit a mixture weight for each row of ``estimates`` by EM, given each column's frequency in ``event_counts``.

    Every component gets a pseudocount of 1, so no weight is ever 0.
    """
    weights = np.full(len(estimates), 1 / len(estimates))
    for _ in range(max_iterations):
        expected_counts = (
            weights * (estimates @ (event_counts / (weights @ estimates))) + 1
        )
        weights, previous_weights = expected_counts / expected_counts.sum(), weights
        if np.abs(weights - previous_weights).max() < 1e-6:
            break
    return weights


@dataclass(frozen=True)
class InterpolatedModel:
    """A model of n-grams up to ``order``, tuned on one in ``tuning_folds`` of its training documents.

    Tokens are ASCII-lowercased words, plus one end token per text.
    """

    order: int = 3
    tuning_folds: int = 10

    def __post_init__(self) -> None:
        if not 1 <= self.order <= 7:
            raise ValueError("The order of the model must be from 1 to 7.")

    def score(self, docs: DataFrame, held_out: Column) -> DataFrame:
        """Train on every row that is not ``held_out``, then score all rows. Duplicate rows are counted separately.

        Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (seen in training), ``train_tokens``, the log10
        probability under add-one unigrams as ``base_score``, and the model's ``score`` and ``perplexity``. A null
        or empty text has only an end token. Without training rows every token has probability 1.
        """
        is_tuning = (
            F.pmod(F.xxhash64(DOC_ID, text_or_empty()), F.lit(self.tuning_folds)) == 0
        )
        role = (
            F.when(held_out, ngrams.UNSEEN)
            .when(is_tuning, ngrams.TUNING)
            .otherwise(ngrams.FITTING)
        )
        blocks = ngrams.pack_blocks(
            docs.select(DOC_ID, role.alias("role"), text_or_empty().alias("text"))
        )
        split_sizes = np.zeros((3, 2), np.int64)
        for role, *size in (
            blocks.groupBy("role")
            .agg(F.sum(F.size("lengths")), F.sum("size"))
            .collect()
        ):
            split_sizes[role] = size
        fitting_size, training_size, (_, n_tokens) = split_sizes.cumsum(axis=0).tolist()
        counts_by_order = [
            ngrams.count_ngrams(blocks, order, n_tokens)
            for order in range(1, self.order + 1)
        ]
        vocab_size = counts_by_order[0].agg(F.sum("distinct")).first()[0] or 0
        counts_df = reduce(DataFrame.union, counts_by_order)

        weights = self._tune(blocks, counts_df, CorpusTotals(*fitting_size, vocab_size))
        totals = CorpusTotals(*training_size, vocab_size)
        schema = StructType(
            [
                StructField(DOC_ID, docs.schema[DOC_ID].dataType),
                *StructType.fromDDL(_SCORE_SCHEMA),
            ]
        )
        grouped = blocks.groupBy("block").cogroup(
            counts_df.drop("fitting_counts").groupBy("block")
        )
        scores = grouped.applyInArrow(
            lambda block, counts: self._score_block(totals, weights, block, counts),
            schema,
        )
        return scores.withColumn(
            "perplexity", F.pow(10.0, -F.col("score") / F.col("n_tokens"))
        )

    def _estimates(
        self,
        block: ngrams.Block,
        ngram_counts: pa.Table,
        column: str,
        totals: CorpusTotals,
    ) -> Estimates:
        """Compute per-token estimates. A context's count is that of the (n-1)-gram ending at the previous token."""
        counts = [
            block.counts(ngram_counts, order, column)
            for order in range(1, self.order + 1)
        ]
        prefix_counts = [
            block.preceding(count, totals.documents) for count in counts[:-1]
        ]
        context_counts = np.array(
            [np.full_like(counts[0], totals.tokens), *prefix_counts]
        )
        max_order = np.count_nonzero(context_counts, axis=0)
        frequency = np.take_along_axis(context_counts, max_order[None] - 1, axis=0)[0]
        buckets = max_order * _OCTAVES + np.where(
            max_order > 1, np.frexp(frequency)[1], 0
        )
        return Estimates(counts[0], buckets, counts / np.maximum(context_counts, 1))

    def _tune(
        self, blocks: DataFrame, counts: DataFrame, totals: CorpusTotals
    ) -> np.ndarray:
        """Fit mixture weights for every bucket. Return a row for the uniform distribution, then one per order."""
        blocks, counts = (
            df.filter(F.col("role") == ngrams.TUNING).groupBy("block")
            for df in (blocks, counts)
        )
        events_df = blocks.cogroup(counts).applyInArrow(
            lambda block, responses: self._events(totals, block, responses),
            "bucket long, levels long, events long",
        )
        weights_df = (
            events_df.groupBy("bucket", "levels")
            .agg(F.sum("events").alias("events"))
            .groupBy("bucket")
            .applyInArrow(
                lambda events: self._fit_bucket(totals, events),
                "bucket long, weights array<double>",
            )
        )
        return self._weight_table(dict(weights_df.collect()))

    def _events(
        self, totals: CorpusTotals, block: pa.Table, ngram_counts: pa.Table
    ) -> pa.Table:
        """Count the tokens in a tuning block by bucket and combination of quantized estimates."""
        estimates = self._estimates(
            ngrams.Block.of(block), ngram_counts, "fitting_counts", totals
        )
        event_keys = estimates.buckets
        for estimate in estimates.by_order[::-1]:
            level = np.rint(
                -_STEPS_PER_OCTAVE
                * np.log2(
                    np.maximum(estimate, 2.0 ** (-_UNSEEN_LEVEL / _STEPS_PER_OCTAVE))
                )
            )
            event_keys = event_keys << _LEVEL_BITS | level.astype(np.int64)
        event_keys, event_counts = np.unique(event_keys, return_counts=True)
        buckets, levels = np.divmod(event_keys, 1 << _LEVEL_BITS * self.order)
        return pa.table({"bucket": buckets, "levels": levels, "events": event_counts})

    @staticmethod
    def _fit_bucket(totals: CorpusTotals, events: pa.Table) -> pa.Table:
        events = events.sort_by("levels")
        orders = np.arange(events["bucket"][0].as_py() // _OCTAVES)
        levels = (
            events["levels"].to_numpy() >> _LEVEL_BITS * orders[:, None] & _UNSEEN_LEVEL
        )
        estimates = np.where(
            levels == _UNSEEN_LEVEL, 0.0, 2.0 ** (-levels / _STEPS_PER_OCTAVE)
        )
        uniform = np.full(events.num_rows, 1 / (totals.vocabulary + 1))
        weights = fit_mixture_weights(
            np.vstack([uniform, estimates]), events["events"].to_numpy()
        )
        return pa.table({"bucket": events["bucket"][:1], "weights": [weights.tolist()]})

    def _weight_table(self, weights: Mapping[int, list[float]]) -> np.ndarray:
        """Build the weight lookup table for all buckets.

        A bucket without events falls back to the nearest one with the same context length, then to uniform weights.
        """
        table = np.zeros((self.order + 1, (self.order + 1) * _OCTAVES))
        for bucket in range(table.shape[1]):
            max_order = bucket // _OCTAVES
            candidates = sorted(
                (abs(other - bucket), other)
                for other in weights
                if other // _OCTAVES == max_order
            )
            table[: max_order + 1, bucket] = (
                weights[candidates[0][1]] if candidates else 1 / (max_order + 1)
            )
        return table

    def _score_block(
        self,
        totals: CorpusTotals,
        weights: np.ndarray,
        packed: pa.Table,
        counts: pa.Table,
    ) -> pa.Table:
        block = ngrams.Block.of(packed)
        unigram_counts, buckets, by_order = self._estimates(
            block, counts, "counts", totals
        )
        mixture_probs = weights[0, buckets] / (totals.vocabulary + 1) + (
            weights[1:, buckets] * by_order
        ).sum(axis=0)
        add_one_probs = (unigram_counts + 1) / (totals.tokens + totals.vocabulary + 1)
        lengths = np.diff(block.bounds)
        return pa.table(
            {
                DOC_ID: packed["ids"][0].values,
                "held_out": np.full(
                    len(lengths), packed["role"][0].as_py() == ngrams.UNSEEN
                ),
                "n_tokens": lengths,
                "n_known": batches.segment_sums(unigram_counts > 0, block.bounds),
                "train_tokens": np.full_like(lengths, totals.tokens),
                "base_score": batches.segment_sums(
                    np.log10(add_one_probs), block.bounds
                ),
                "score": batches.segment_sums(np.log10(mixture_probs), block.bounds),
            }
        )
