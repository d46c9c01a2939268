"""Byte-level byte-pair encoding (BPE) and decoding, using a bucket queue of merge ranks with a hierarchical bitmap.

All distinct pre-tokens in a batch share one linked list of bytes and one queue. Each rank is popped roughly once
and its merges are vectorized, so a million-byte pre-token costs no more than many short ones.
"""

import base64
from collections import defaultdict
from collections.abc import Mapping
from itertools import count, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from wearwatch.llm import batches
from wearwatch.llm.documents import text_or_empty

# Splits text into pre-tokens: contractions, words, numbers, other symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
TOKEN_IDS = "token_ids"

# Letters and digits added after Unicode 16. The regex module recognizes them, but tiktoken treats them as symbols.
_NEW_UNICODE_CHARACTERS = (
    "[\u0558\u058b-\u058c\u088f\u0c5c\u0cdc\u208f\u209d-\u209f\ua7ce-\ua7cf\ua7d2\ua7d4\ua7dd\ua7e2\ua7f1"
    "\uab6c-\uab6d\U000107bb-\U000107bf\U00010940-\U00010959\U00010ec5-\U00010ec7\U00010ed9-\U00010eee\U00011b0a"
    "\U00011db0-\U00011ddb\U00011de0-\U00011de9\U00011df1\U0001246f\U00012475-\U0001247f\U00012550-\U00012686"
    "\U00016ea0-\U00016eb8\U00016ebb-\U00016ed3\U00016ff2-\U00016ff3\U00016ff4-\U00016ff6\U000187f8-\U000187ff"
    "\U00018cd6-\U00018cda\U00018d09-\U00018d20\U00018d80-\U00018df2\U00018e00-\U00019191\U000191a0-\U000191d2"
    "\U0001b123-\U0001b128\U0001b168\U0001d6a6\U0001df1f-\U0001df24\U0001df2b-\U0001df81\U0001df90-\U0001df96"
    "\U0001dfcd-\U0001dfff\U0001e6c0-\U0001e6de\U0001e6e0-\U0001e6e2\U0001e6e4-\U0001e6e5\U0001e6e7-\U0001e6ed"
    "\U0001e6f0-\U0001e6f4\U0001e6fe-\U0001e6ff\U0002b73a-\U0002b73f\U0002b81e\U0002cea2-\U0002cead"
    "\U000323b0-\U00033479\U0003d000-\U0003fc3f]"
)
_PLACEHOLDER_SYMBOL = "\N{REPLACEMENT CHARACTER}"

# Marks pre-token boundaries and positions emptied by a merge. Also the rank of a pair that cannot be merged.
_SENTINEL = np.iinfo(np.int32).max
_WORD_BITS = 64


class RankQueue:
    """Bucket priority queue of positions keyed by rank. Each bitmap level has one bit per word of the level below."""

    def __init__(self, size: int):
        self._buckets: dict[int, list[np.ndarray]] = {}
        self._levels: list[list[int]] = []
        while not self._levels or size > 1:
            size = -(-size // _WORD_BITS)
            self._levels.append([0] * size)

    def __bool__(self) -> bool:
        return self._levels[-1][0] != 0

    def push(self, rank: int, positions: np.ndarray) -> None:
        """Add positions to the bucket for ``rank``."""
        if rank in self._buckets:
            self._buckets[rank].append(positions)
            return
        self._buckets[rank] = [positions]
        for level in self._levels:
            rank, bit = divmod(rank, _WORD_BITS)
            level[rank] |= 1 << bit

    def push_each(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        """Add each position to the bucket for its rank, skipping sentinel ranks."""
        order = np.flatnonzero(ranks != _SENTINEL)
        if order.size:
            order = order[ranks[order].argsort()]
            ranks, positions = ranks[order], positions[order]
            starts = [0, *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist()]
            for rank, (start, end) in zip(
                ranks[starts].tolist(), pairwise([*starts, len(ranks)])
            ):
                self.push(rank, positions[start:end])

    def pop(self) -> tuple[int, np.ndarray]:
        """Remove and return the lowest rank and its positions, following the first set bit from the top level down."""
        rank = 0
        for level in reversed(self._levels):
            rank = rank * _WORD_BITS + (level[rank] & -level[rank]).bit_length() - 1
        word_index = rank
        for level in self._levels:
            word_index, bit = divmod(word_index, _WORD_BITS)
            level[word_index] ^= 1 << bit
            if level[word_index]:
                break
        return rank, np.concatenate(self._buckets.pop(rank))


def _select_non_overlapping(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Greedily select non-overlapping pairs from the left and return their left positions. Pairs must be sorted."""
    overlaps = left[1:] == right[:-1]
    if not overlaps.any():
        return left
    index = np.arange(len(left))
    run_start = np.maximum.accumulate(np.where(np.append(False, overlaps), 0, index))
    return left[(index - run_start) % 2 == 0]


def _mask_with_nulls(values: pa.Array, null_mask: np.ndarray) -> pa.Array:
    return values.take(pa.array(np.arange(len(values)), mask=null_mask))


class BytePairCodec:
    """Byte-level BPE tokenizer in which a token's id is also its merge rank."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes."
            )
        self._pattern = pattern
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        token_by_rank = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            [token_by_rank.get(rank) for rank in range(max(token_by_rank) + 1)],
            pa.binary(),
        )
        merges = sorted(
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        )
        pair_keys, merge_ranks = zip(*merges, (_SENTINEL << 32 | _SENTINEL, _SENTINEL))
        self._pairs = np.array(pair_keys)
        self._merged = np.array(merge_ranks, np.int32)

    @classmethod
    def from_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> "BytePairCodec":
        """Load a rank file with one Base64 token and its rank per line. Executors do not need the file."""
        entries = [
            line.split() for line in Path(path).read_bytes().splitlines() if line
        ]
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )

    def encode(self, docs_df: DataFrame, packed: bool = False) -> DataFrame:
        """Tokenize each full text into ``token_ids``, replacing any column of that name. No special tokens are used.

        The ids are an array, or a binary of little-endian 32-bit integers if ``packed`` is set. Null or empty text
        produces no ids. Letters and digits are classified according to Unicode 16.
        """
        kernel, return_type = (
            (self._encode_packed, "binary")
            if packed
            else (self.encode_batch, "array<int>")
        )
        return docs_df.withColumn(
            TOKEN_IDS,
            batches.make_batched_udf(kernel, return_type, 4 * batches.MEBIBYTE)(
                text_or_empty()
            ),
        )

    def encode_verified(self, docs_df: DataFrame) -> DataFrame:
        """Like :meth:`encode`, but also add ``round_trips``: whether the ids decode back to the text (empty if null).

        Encoding and decoding run in the same UDF, so the ids pass between Python and the JVM once instead of twice.
        """
        return_type = "ids array<int>, round_trips boolean"
        result = F.col(TOKEN_IDS)
        verified = batches.make_batched_udf(
            self._encode_verified, return_type, 4 * batches.MEBIBYTE
        )(text_or_empty())
        return docs_df.withColumn(TOKEN_IDS, verified).withColumns(
            {"round_trips": result.round_trips, TOKEN_IDS: result.ids}
        )

    def decode(self, encoded_df: DataFrame) -> DataFrame:
        """Decode array or packed ``token_ids`` to bytes in ``decoded``; null if the ids are null or any is unknown."""
        ids = F.col(TOKEN_IDS)
        if encoded_df.schema[TOKEN_IDS].dataType != BinaryType():
            ids = ids.try_cast("array<int>")
        decode_udf = batches.make_batched_udf(
            self.decode_batch, "binary", batches.MEBIBYTE
        )
        return encoded_df.withColumn("decoded", decode_udf(ids))

    def encode_batch(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text, encoding each distinct pre-token only once."""
        pre_tokenized = self._pre_tokens(texts)
        ids_per_pre_token = self._encode_pre_tokens(pre_tokenized.vocabulary).take(
            pre_tokenized.numbers
        )
        return batches.to_list_array(
            ids_per_pre_token.values,
            ids_per_pre_token.offsets.to_numpy()[pre_tokenized.bounds],
        )

    def decode_batch(self, encoded: pa.Array) -> pa.BinaryArray:
        """Decode each list or packed binary of token ids to bytes."""
        if pa.types.is_list(encoded.type):
            ids = encoded.flatten().fill_null(-1).to_numpy()
            offsets = batches.lengths_to_offsets(
                pc.list_value_length(encoded).fill_null(0).to_numpy()
            )
        else:
            encoded = _mask_with_nulls(
                encoded, pc.binary_length(encoded).fill_null(0).to_numpy() % 4 > 0
            )
            data, byte_offsets = batches.flatten_bytes(encoded)
            ids, offsets = data.view("<u4"), byte_offsets // 4
        tokens = self._tokens.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self._tokens)))
        )
        data, token_offsets = batches.flatten_bytes(tokens)
        has_unknown_id = (
            batches.segment_sums(
                tokens.is_null().to_numpy(zero_copy_only=False), offsets
            )
            > 0
        )
        is_null = encoded.is_null().to_numpy(zero_copy_only=False)
        return _mask_with_nulls(
            batches.to_binary_array(data, token_offsets[offsets]),
            has_unknown_id | is_null,
        )

    def _encode_packed(self, texts: pa.Array) -> pa.BinaryArray:
        ids = self.encode_batch(texts)
        return batches.to_binary_array(
            ids.values.to_numpy().astype("<u4"), ids.offsets.to_numpy().astype(np.int64)
        )

    def _encode_verified(self, texts: pa.Array) -> pa.StructArray:
        ids = self.encode_batch(texts)
        return batches.make_struct_array(
            ids=ids,
            round_trips=pc.equal(self.decode_batch(ids), texts.cast(pa.binary())),
        )

    def _pre_tokens(self, texts: pa.Array) -> batches.TokenizedTexts:
        pattern = regex.compile(self._pattern)

        def pre_tokenize(text: pa.Scalar, has_new_unicode: bool) -> list[str]:
            text = text.as_py()
            if not has_new_unicode:
                return pattern.findall(text, concurrent=False)
            matches = pattern.finditer(
                regex.sub(_NEW_UNICODE_CHARACTERS, _PLACEHOLDER_SYMBOL, text)
            )
            return [text[match.start() : match.end()] for match in matches]

        vocabulary = defaultdict(count().__next__)
        splits = map(
            pre_tokenize,
            texts,
            pc.match_substring_regex(texts, _NEW_UNICODE_CHARACTERS).to_pylist(),
        )
        indices_per_text = [
            np.fromiter(map(vocabulary.__getitem__, parts), np.int32)
            for parts in splits
        ]
        offsets = batches.lengths_to_offsets(list(map(len, indices_per_text)))
        return batches.TokenizedTexts(
            np.concatenate(indices_per_text),
            pa.array(list(vocabulary), pa.binary()),
            offsets,
        )

    def _encode_pre_tokens(self, pre_tokens: pa.Array) -> pa.ListArray:
        """Encode each pre-token. An exact vocabulary match maps to a single id, even if no merges produce it."""
        data, offsets = batches.flatten_bytes(pre_tokens)
        exact_match_ids = (
            pc.index_in(pre_tokens, self._tokens).fill_null(_SENTINEL).to_numpy()
        )
        in_vocabulary = exact_match_ids != _SENTINEL
        tokens = np.where(
            np.repeat(in_vocabulary, np.diff(offsets)), _SENTINEL, self._byte_ids[data]
        )
        tokens[offsets[:-1][in_vocabulary]] = exact_match_ids[in_vocabulary]
        tokens = np.insert(tokens, offsets, _SENTINEL)
        self._merge(tokens)
        positions = np.flatnonzero(tokens != _SENTINEL)
        return batches.to_list_array(
            tokens[positions],
            np.searchsorted(positions, offsets + np.arange(len(offsets))),
        )

    def _rank_of(self, left: np.ndarray | int, right: np.ndarray | int) -> np.ndarray:
        pair_keys = np.left_shift(left, 32, dtype=np.int64) | right
        indices = self._pairs.searchsorted(pair_keys)
        return np.where(
            self._pairs[indices] == pair_keys, self._merged[indices], _SENTINEL
        )

    def _merge(self, tokens: np.ndarray) -> None:
        """Merge adjacent tokens in place, lowest rank first and left to right within a rank."""
        positions = np.arange(len(tokens), dtype=np.int32)
        prev_pos, next_pos = positions - 1, positions + 1
        pair_ranks = self._rank_of(tokens, np.roll(tokens, -1))
        queue = RankQueue(len(self._tokens))
        queue.push_each(pair_ranks, positions)
        while queue:
            rank, entries = queue.pop()
            candidates = entries[pair_ranks[entries] == rank]
            if not candidates.size:
                continue
            candidates.sort()
            left = _select_non_overlapping(candidates, next_pos[candidates])
            successors = next_pos[next_pos[left]]
            follows_merge = np.append(False, successors[:-1] == left[1:])
            prev_ranks = self._rank_of(
                np.where(follows_merge, rank, tokens[prev_pos[left]]), rank
            )
            next_ranks = self._rank_of(rank, tokens[successors])
            # A merge can create a lower-rank pair, which must be processed before the rest of this bucket.
            creates_lower_rank = np.minimum(prev_ranks, next_ranks) < rank
            if creates_lower_rank.any():
                prefix = slice(creates_lower_rank.argmax() + 1)
                left, successors, follows_merge, prev_ranks, next_ranks = (
                    array[prefix]
                    for array in (
                        left,
                        successors,
                        follows_merge,
                        prev_ranks,
                        next_ranks,
                    )
                )
                queue.push(rank, candidates[candidates > left[-1]])
            right = next_pos[left]
            tokens[left], tokens[right] = rank, _SENTINEL
            pair_ranks[left], pair_ranks[right] = next_ranks, _SENTINEL
            next_pos[left], prev_pos[successors] = successors, left
            pair_ranks[prev_pos[left]] = prev_ranks
            changed = np.concatenate([left, prev_pos[left[~follows_merge]]])
            queue.push_each(pair_ranks[changed], changed)
