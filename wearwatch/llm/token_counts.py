"""Count tokens per document without materializing token sequences.

A tokenizer splits each pre-token into subword pieces independently. Piece counts are therefore computed once per
distinct pre-token in the corpus, joined to each document's pre-token frequencies, and summed.
"""

import re
from collections.abc import Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models

from wearwatch.llm import batches
from wearwatch.llm.documents import DOC_ID, text_or_empty
from wearwatch.runtime import stored

# Size limit of a task's pre-tokenization cache. The cache is cleared once it exceeds this.
_CACHE_BYTES = 24 * batches.MEBIBYTE
# Overhead per broadcast table entry, in addition to its text.
_ENTRY_BYTES = 12
_SPLITS_TYPE = pa.list_(pa.string())


class PreTokenizer:
    """Runs the tokenizer stages that precede the model: special token extraction, normalization and splitting."""

    def __init__(self, tokenizer_json: str):
        self._steps = Tokenizer.from_str(tokenizer_json)
        added_tokens = self._steps.get_added_tokens_decoder().values()
        if any(
            token.lstrip or token.rstrip or token.single_word for token in added_tokens
        ) or (
            self._steps.normalizer is not None
            and any(token.normalized for token in added_tokens)
        ):
            raise ValueError("Only added tokens that match literally are supported.")
        self._steps.model = models.BPE()
        self.specials = frozenset(token.content for token in added_tokens)
        longest_first = sorted(self.specials, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        probe = " ".join(["One two  three\n4\t5\x0b?\x0c!\r", *longest_first])
        self.ends_at_spaces = self.split(probe) == [
            part for word in probe.split() for part in self.split(word)
        ]

    def split(self, text: str) -> list[str]:
        """Split a text into pre-tokens. Each special token is a single pre-token."""
        normalizer = self._steps.normalizer
        splitter = self._steps.pre_tokenizer
        pre_tokens = []
        for part in self._special.split(text):
            if part in self.specials:
                pre_tokens.append(part)
            elif part:
                part = part if normalizer is None else normalizer.normalize_str(part)
                pre_tokens += (
                    [part]
                    if splitter is None
                    else [token for token, _ in splitter.pre_tokenize_str(part)]
                )
        return pre_tokens

    def units(self, texts: pa.Array) -> batches.TokenizedTexts:
        """Return independently splittable units: words if whitespace only delimits pre-tokens, else whole texts."""
        if self.ends_at_spaces:
            return batches.split_words(texts)
        return batches.TokenizedTexts(
            *batches.dictionary_encode(texts), np.arange(len(texts) + 1)
        )

    def unit_counts(
        self, record_batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield occurrence counts per unit, pre-aggregated within each slice of texts."""
        for batch in record_batches:
            for chunk in batches.slice_by_bytes(batch["text"], 8 * batches.MEBIBYTE):
                units = self.units(batch["text"][chunk])
                yield pa.record_batch(
                    {
                        "unit": units.vocabulary,
                        "occurrences": np.bincount(units.numbers),
                    }
                )

    def split_each(self, units: pa.Array) -> pa.ListArray:
        """Return the pre-tokens of each unit."""
        return pa.array(
            map(self.split, units.to_numpy(zero_copy_only=False)), _SPLITS_TYPE
        )


class FrequencyCounter:
    """Counts each text's pre-tokens and resolves the frequent ones to piece counts with a map-side join."""

    LAYOUT = "n_bytes long, pieces long, rare array<struct<pre_token string, occurrences long>>"

    def __init__(
        self, pre_tokenizer: PreTokenizer, frequent_broadcast: Broadcast[pa.Table]
    ):
        self._splitter = pre_tokenizer
        self._frequent = frequent_broadcast
        self._forget()

    def count(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's byte size, total ``pieces`` of frequent pre-tokens, and ``rare`` pre-token counts."""
        tokenized = self._pre_tokens(self._splitter.units(texts))
        keys, counts = np.unique(
            batches.segment_ids(tokenized.bounds) << 32 | tokenized.numbers,
            return_counts=True,
        )
        text_ids = keys >> 32
        token_ids = keys & 0xFFFFFFFF
        boundaries = np.arange(len(texts) + 1)
        frequent_table = self._frequent.value
        matches = pc.index_in(
            tokenized.vocabulary, frequent_table["pre_token"].combine_chunks()
        )
        pieces = (
            frequent_table["pieces"].take(matches).fill_null(-1).to_numpy()[token_ids]
        )
        is_rare = pieces < 0
        unmatched = batches.make_struct_array(
            pre_token=tokenized.vocabulary.take(token_ids[is_rare]),
            occurrences=counts[is_rare],
        )
        return batches.make_struct_array(
            n_bytes=pc.binary_length(texts).cast(pa.int64()),
            pieces=batches.segment_sums(
                np.where(is_rare, 0, pieces * counts),
                np.searchsorted(text_ids, boundaries),
            ),
            rare=batches.to_list_array(
                unmatched, np.searchsorted(text_ids[is_rare], boundaries)
            ),
        )

    def _forget(self) -> None:
        self._units, self._splits = pa.array([], pa.string()), pa.array(
            [], _SPLITS_TYPE
        )

    def _pre_tokens(self, units: batches.TokenizedTexts) -> batches.TokenizedTexts:
        """Split units into pre-tokens, calling the tokenizer only for units missing from this task's cache."""
        if self._units.nbytes + self._splits.nbytes > _CACHE_BYTES:
            self._forget()
        cache_indices = (
            pc.index_in(units.vocabulary, self._units).fill_null(-1).to_numpy().copy()
        )
        misses = units.vocabulary.filter(cache_indices < 0).cast(pa.string())
        cache_indices[cache_indices < 0] = len(self._units) + np.arange(len(misses))
        new_splits = [
            self._splitter.split_each(misses[chunk])
            for chunk in batches.slice_by_bytes(misses, batches.MEBIBYTE)
        ]
        self._units = pa.concat_arrays([self._units, misses])
        self._splits = pa.concat_arrays([self._splits, *new_splits])

        splits = self._splits.take(cache_indices)
        token_ids, vocabulary = batches.dictionary_encode(splits.values)
        id_lists = batches.to_list_array(token_ids, splits.offsets.to_numpy()).take(
            units.numbers
        )
        return batches.TokenizedTexts(
            id_lists.values.to_numpy(),
            vocabulary,
            id_lists.offsets.to_numpy()[units.bounds],
        )


class PieceCounter:
    """Counts subword pieces with the tokenizer's model, which is loaded lazily by the first task that needs it."""

    def __init__(self, tokenizer_json: str, special_tokens: frozenset[str]):
        self._definition = tokenizer_json
        self._specials = special_tokens

    @cached_property
    def _model(self) -> models.Model:
        return Tokenizer.from_str(self._definition).model

    def count(self, pre_tokens: pa.Array) -> pa.Array:
        """Return the number of pieces in each pre-token."""
        tokens = pre_tokens.to_numpy(zero_copy_only=False)
        piece_counts = [
            1 if token in self._specials else len(self._model.tokenize(token))
            for token in tokens
        ]
        return pa.array(piece_counts, pa.int64())


def _build_vocabulary(
    texts_df: DataFrame, pre_tokenizer: PreTokenizer, piece_counter: PieceCounter
) -> DataFrame:
    """Return each distinct ``pre_token`` with its ``occurrences`` in the corpus and its number of ``pieces``."""
    total_occurrences = F.sum("occurrences").alias("occurrences")
    pre_tokens = batches.make_batched_udf(pre_tokenizer.split_each, "array<string>")(
        "unit"
    )
    return (
        texts_df.mapInArrow(pre_tokenizer.unit_counts, "unit string, occurrences long")
        .groupBy("unit")
        .agg(total_occurrences)
        .withColumn("pre_tokens", pre_tokens)
        .select(F.explode("pre_tokens").alias("pre_token"), "occurrences")
        .groupBy("pre_token")
        .agg(total_occurrences)
        .withColumn(
            "pieces", batches.make_batched_udf(piece_counter.count, "long")("pre_token")
        )
    )


def _frequency_threshold(
    vocab_df: DataFrame, min_share: float, max_bytes: int
) -> float:
    """Return the minimum count for frequent pre-tokens, so each has ``min_share`` and all fit in ``max_bytes``."""
    log2_buckets = (
        vocab_df.groupBy(F.length(F.bin("occurrences")).alias("bits"))
        .agg(F.sum("occurrences"), F.sum(F.octet_length("pre_token") + _ENTRY_BYTES))
        .collect()
    )
    min_count = min_share * sum(occurrences for _, occurrences, _ in log2_buckets)
    total_bytes = 0
    for bits, _, bucket_bytes in sorted(log2_buckets, reverse=True):
        total_bytes += bucket_bytes
        if total_bytes > max_bytes:
            return max(min_count, 2.0**bits)
    return min_count


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    frequent_share: float = 2e-7,
    broadcast_bytes: int = 32 * batches.MEBIBYTE,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for each row, using a ``tokenizers`` JSON file.

    No special tokens are added, and there is no truncation or padding. A special token inside a text counts as one
    token. Null or empty texts have 0 bytes and 0 tokens. Pre-tokens that each make up at least ``frequent_share`` of
    the corpus use a broadcast join, up to ``broadcast_bytes``, which keeps hot keys out of the shuffle join for the
    rest. Neither parameter affects the result.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    pre_tokenizer = PreTokenizer(tokenizer_json)
    piece_counter = PieceCounter(tokenizer_json, pre_tokenizer.specials)
    vocab_df = stored(
        _build_vocabulary(
            docs.select(text_or_empty().alias("text")), pre_tokenizer, piece_counter
        ),
        "pre-tokens",
    )
    is_frequent = F.col("occurrences") >= _frequency_threshold(
        vocab_df, frequent_share, broadcast_bytes
    )
    frequent_df, rare_df = (
        vocab_df.filter(condition).drop("occurrences")
        for condition in (is_frequent, ~is_frequent)
    )

    freq_counter = FrequencyCounter(
        pre_tokenizer, docs.sparkSession.sparkContext.broadcast(frequent_df.toArrow())
    )
    counts = batches.make_batched_udf(
        freq_counter.count, FrequencyCounter.LAYOUT, 4 * batches.MEBIBYTE
    )(text_or_empty())
    counts_df = docs.select(DOC_ID, counts.alias("counts"))
    freq_df = stored(
        counts_df.select(
            F.monotonically_increasing_id().alias("row"), DOC_ID, "counts.*"
        ),
        "frequencies",
    )
    rare_pieces_df = (
        freq_df.select("row", F.inline("rare"))
        .join(rare_df.hint("merge"), "pre_token")
        .groupBy("row")
        .agg(F.sum(F.col("occurrences") * F.col("pieces")).alias("rare_pieces"))
    )
    n_tokens = F.col("pieces") + F.coalesce("rare_pieces", F.lit(0))
    return freq_df.join(rare_pieces_df, "row", "left").select(
        DOC_ID, "n_bytes", n_tokens.alias("n_tokens")
    )
