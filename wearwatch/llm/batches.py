"""Helpers for running NumPy code over Arrow batches of text in bounded memory."""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

MEBIBYTE = 1 << 20
# Fixed overhead added to each row's size, so that slices of very small rows are also bounded.
_ROW_BYTES = 64
_ELEMENT_BYTES = 8


def _row_bytes(values: pa.Array) -> np.ndarray:
    if pa.types.is_struct(values.type):
        return sum(_row_bytes(field) for field in values.flatten())
    if pa.types.is_list(values.type):
        return pc.list_value_length(values).fill_null(0).to_numpy() * np.int64(
            _ELEMENT_BYTES
        )
    return pc.binary_length(values).fill_null(0).to_numpy().astype(np.int64)


def slice_by_bytes(values: pa.Array, target_bytes: int) -> Iterator[slice]:
    """Split a batch at row boundaries into evenly sized slices of at most ``target_bytes`` plus one row."""
    offsets = lengths_to_offsets(_row_bytes(values) + _ROW_BYTES)
    split_points = np.linspace(0, offsets[-1], offsets[-1] // target_bytes + 2)
    return (
        slice(*bounds)
        for bounds in pairwise(
            np.unique(np.searchsorted(offsets, split_points)).tolist()
        )
    )


def make_batched_udf(
    kernel: Callable[[pa.Array], pa.Array],
    return_type: str,
    target_bytes: int = 2 * MEBIBYTE,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``kernel`` to slices of roughly ``target_bytes`` each."""

    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in slice_by_bytes(batch, target_bytes):
                yield kernel(batch[row_slice])
                pa.default_memory_pool().release_unused()

    # Mark as nondeterministic so the optimizer does not duplicate the UDF call into a filter on its result.
    return F.arrow_udf(apply_kernel, return_type).asNondeterministic()


def make_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build a struct array from named columns."""
    return pa.record_batch(fields).to_struct_array()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of ``values``. Empty segments sum to 0."""
    sums = np.zeros(len(offsets) - 1, np.result_type(values, np.int64))
    is_nonempty = np.diff(offsets) > 0
    sums[is_nonempty] = np.add.reduceat(
        values, offsets[:-1][is_nonempty], dtype=sums.dtype
    )
    return sums


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array and the offsets of its values."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a binary array with one value per segment of ``values``."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(values)]
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array with one list per segment of ``values``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def hash_values(values: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each string or binary value."""
    items = values.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, items), np.uint64, len(items))


def combine_hashes(prefix_hashes: np.ndarray, element_hashes: np.ndarray) -> np.ndarray:
    """Compute each sequence's hash from the hashes of its prefix and its last element."""
    combined = prefix_hashes * np.uint64(0x9E3779B97F4A7C15)
    combined ^= combined >> np.uint64(29)
    combined += element_hashes
    return combined


def dictionary_encode(values: np.ndarray | pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Dictionary-encode ``values``, returning the indices and the dictionary of distinct values."""
    encoded = pc.dictionary_encode(values)
    return encoded.indices.to_numpy(), encoded.dictionary


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words in order: ``numbers`` indexes ``vocabulary``, and ``bounds`` holds per-text offsets."""

    numbers: np.ndarray
    vocabulary: pa.Array
    bounds: np.ndarray


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split non-null texts on ASCII whitespace."""
    parts = pc.ascii_split_whitespace(texts)
    is_word = pc.binary_length(parts.values).to_numpy() > 0
    offsets = parts.offsets.to_numpy().astype(np.int64)
    return TokenizedTexts(
        *dictionary_encode(parts.values.filter(is_word)),
        offsets - np.searchsorted(np.flatnonzero(~is_word), offsets)
    )
