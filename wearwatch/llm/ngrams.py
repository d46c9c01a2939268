"""Compute corpus-wide n-gram counts and return them to the document blocks that contain each n-gram.

Documents are packed into blocks of a few megabytes. A block sends each of its distinct n-grams once, as a 64-bit
hash with a count, to the shard that owns that hash range. The shard sums the counts and responds to each block in
request order. Nothing is broadcast or pruned, and a frequent n-gram costs no more per block than a rare one.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from wearwatch.llm import batches
from wearwatch.llm.documents import DOC_ID
from wearwatch.runtime import stored

# Dataset splits. Training counts cover FITTING and TUNING. Weights are tuned on TUNING using only FITTING counts.
FITTING, TUNING, UNSEEN = 0, 1, 2

BLOCK_BYTES = 4 * batches.MEBIBYTE
SHARD_TOKENS = 1_000_000

# Sentinel hashes for the start and end of a text.
_START = np.uint64(0x5851F42D4C957F2D)
_END = np.uint64(0x14057B7EF767814F)
_BLOCK_LAYOUT = (
    "role int, size long, lengths array<long>, vocabulary binary, tokens binary"
)
_QUESTION_LAYOUT = "block long, role int, shard long, keys binary, counts array<int>"
_ANSWER_LAYOUT = "block long, role int, shard long, distinct long, counts binary, fitting_counts binary"


class Block(NamedTuple):
    """Token hashes for a block of texts, with an end token after each text and the text offsets in ``bounds``."""

    tokens: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, table: pa.Table | pa.RecordBatch, row: int = 0) -> "Block":
        """Unpack one row of a table of blocks."""
        vocabulary = np.frombuffer(table["vocabulary"][row].as_buffer(), np.uint64)
        token_ids = np.frombuffer(table["tokens"][row].as_buffer(), np.int32)
        return cls(
            vocabulary[token_ids],
            batches.lengths_to_offsets(table["lengths"][row].values.to_numpy()),
        )

    def preceding(self, values: np.ndarray, fill_value: int) -> np.ndarray:
        """Lag ``values`` by one token, using ``fill_value`` at the start of each text."""
        shifted = np.roll(values, 1)
        shifted[self.bounds[:-1]] = fill_value
        return shifted

    def ngrams(self, order: int) -> np.ndarray:
        """Hash the n-gram ending at each token, truncating n-grams at the start of their text."""
        keys = self.tokens
        for _ in range(order - 1):
            keys = batches.combine_hashes(self.preceding(keys, _START), self.tokens)
        return keys

    def counts(self, responses: pa.Table, order: int, column: str) -> np.ndarray:
        """Look up the corpus-wide count of the n-gram ending at each token in this block's shard responses."""
        responses = responses.filter(pc.field("order") == order).sort_by("shard")
        totals = _decode_varints(
            batches.flatten_bytes(responses[column].combine_chunks())[0]
        )
        return totals[np.unique(self.ngrams(order), return_inverse=True)[1]]


def _encode_varints(counts: np.ndarray, bounds: np.ndarray) -> pa.BinaryArray:
    """Encode each segment of ``counts`` as base-128 varints, since most counts fit in one byte."""
    widths = np.ones(len(counts), np.int64)
    for byte_index in range(1, -(-int(counts.max(initial=0)).bit_length() // 7)):
        widths += counts >> 7 * byte_index > 0
    offsets = batches.lengths_to_offsets(widths)
    byte_indices = np.arange(offsets[-1]) - np.repeat(offsets[:-1], widths)
    data = (np.repeat(counts, widths) >> 7 * byte_indices).astype(np.uint8) | 128
    data[offsets[1:] - 1] &= 127
    return batches.to_binary_array(data, offsets[bounds])


def _decode_varints(data: np.ndarray) -> np.ndarray:
    offsets = np.append(0, np.flatnonzero(data < 128) + 1)
    byte_indices = np.arange(len(data)) - np.repeat(offsets[:-1], np.diff(offsets))
    return batches.segment_sums(
        (data & 127).astype(np.int64) << 7 * byte_indices, offsets
    )


def _pack_blocks(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rows:
        for role in batch["role"].unique():
            role_batch = batch.filter(pc.equal(batch["role"], role))
            for chunk in batches.slice_by_bytes(role_batch["text"], BLOCK_BYTES):
                words = batches.split_words(pc.ascii_lower(role_batch["text"][chunk]))
                token_ids = np.insert(
                    words.numbers, words.bounds[1:], len(words.vocabulary)
                )
                list_offsets = np.array([0, chunk.stop - chunk.start])
                yield pa.record_batch(
                    {
                        "role": pa.array([role]),
                        "size": [len(token_ids)],
                        "lengths": batches.to_list_array(
                            np.diff(words.bounds) + 1, list_offsets
                        ),
                        "vocabulary": [
                            np.append(
                                batches.hash_values(words.vocabulary), _END
                            ).tobytes()
                        ],
                        "tokens": [token_ids.tobytes()],
                        "ids": batches.to_list_array(
                            role_batch[DOC_ID][chunk], list_offsets
                        ),
                    }
                )


def pack_blocks(texts: DataFrame) -> DataFrame:
    """Materialize ``doc_id``, ``role`` and ``text`` rows as numbered single-role blocks of ASCII-lowercased tokens."""
    schema = StructType.fromDDL(_BLOCK_LAYOUT).add(
        "ids", ArrayType(texts.schema[DOC_ID].dataType)
    )
    return stored(
        texts.mapInArrow(_pack_blocks, schema).withColumn(
            "block", F.monotonically_increasing_id()
        ),
        "blocks",
    )


def _emit_count_requests(
    order: int, shards: int, blocks: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in blocks:
        for row in range(batch.num_rows):
            keys, counts = np.unique(
                Block.of(batch, row).ngrams(order), return_counts=True
            )
            shard_ids, sizes = np.unique(
                (keys >> 32) * np.uint64(shards) >> 32, return_counts=True
            )
            offsets = batches.lengths_to_offsets(sizes)
            yield pa.record_batch(
                {
                    "block": pa.repeat(batch["block"][row], len(shard_ids)),
                    "role": pa.repeat(batch["role"][row], len(shard_ids)),
                    "shard": shard_ids.astype(np.int64),
                    "keys": batches.to_binary_array(keys, offsets),
                    "counts": batches.to_list_array(counts.astype(np.int32), offsets),
                }
            )


def _resolve_count_requests(questions: pa.Table) -> pa.Table:
    data, byte_offsets = batches.flatten_bytes(questions["keys"].combine_chunks())
    sizes = np.diff(byte_offsets) // 8
    roles = questions["role"].to_numpy()
    key_ids = np.unique(data.view(np.uint64), return_inverse=True)[1]
    role = np.repeat(roles, sizes)
    counts = questions["counts"].combine_chunks().flatten().to_numpy()
    fitting, training = (
        np.bincount(key_ids, counts * (role <= last)).astype(np.int64)
        for last in (FITTING, TUNING)
    )
    return pa.table(
        {
            **{name: questions[name] for name in ("block", "role", "shard")},
            "distinct": np.count_nonzero(training) * (np.arange(len(sizes)) == 0),
            "counts": _encode_varints(
                training[key_ids], batches.lengths_to_offsets(sizes)
            ),
            "fitting_counts": _encode_varints(
                fitting[key_ids[role == TUNING]],
                batches.lengths_to_offsets(sizes * (roles == TUNING)),
            ),
        }
    )


def count_ngrams(blocks: DataFrame, order: int, tokens: int) -> DataFrame:
    """Compute and materialize the n-gram counts of one ``order`` for ``blocks``, whose token total is ``tokens``.

    Every block gets ``counts`` over all training documents, and tuning blocks also get ``fitting_counts``. The
    ``distinct`` column sums to the number of distinct n-grams in the training set.
    """
    emit_requests = partial(_emit_count_requests, order, tokens // SHARD_TOKENS + 1)
    requests_df = blocks.drop("ids").mapInArrow(emit_requests, _QUESTION_LAYOUT)
    responses_df = requests_df.groupBy("shard").applyInArrow(
        _resolve_count_requests, _ANSWER_LAYOUT
    )
    return stored(responses_df, "counts").withColumn("order", F.lit(order))
