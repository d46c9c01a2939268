"""Tests for byte-level BPE: parity with tiktoken and lossless round trips."""

import base64
import hashlib
import heapq
import itertools
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    collect_columns,
    documents,
    make_edge_case_rows,
    generate_text,
    sort_rows,
)
from wearwatch.llm import queries
from wearwatch.llm.byte_pairs import SPLIT_PATTERN, BytePairCodec, RankQueue

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def make_tiktoken_encoder(ranks):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.fixture(scope="module")
def codec():
    return BytePairCodec.from_file(queries.tokenizer_file(queries.RANK_FILE))


@pytest.fixture(scope="module")
def expected_ids():
    lines = Path(queries.tokenizer_file(queries.RANK_FILE)).read_bytes().splitlines()
    return make_tiktoken_encoder(
        {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    )


def test_rank_queue_matches_heapq_order():
    rng = random.Random(1)
    queue = RankQueue(300_000)
    heap = []
    for _ in range(3000):
        if heap and rng.random() < 0.45:
            assert queue.pop()[0] == heapq.heappop(heap)
        elif (rank := rng.randrange(rng.choice([70, 5000, 300_000]))) not in heap:
            queue.push(rank, np.array([rank]))
            heapq.heappush(heap, rank)
        assert bool(queue) == bool(heap)


@settings(max_examples=150, deadline=None, database=None)
@given(st.integers(), st.lists(st.text("ab", max_size=40), min_size=1, max_size=5))
def test_merges_match_tiktoken_for_any_rank_order(seed, texts):
    tokens = [
        bytes(letters)
        for size in (2, 3, 4)
        for letters in itertools.product(b"ab", repeat=size)
    ]
    ranks = BYTE_RANKS | {
        token: rank
        for rank, token in enumerate(random.Random(seed).sample(tokens, 16), start=256)
    }
    assert BytePairCodec(ranks).encode_batch(pa.array(texts)).to_pylist() == list(
        map(make_tiktoken_encoder(ranks), texts)
    )


def test_very_long_pre_tokens(codec, expected_ids):
    texts = [
        "a" * 20_001,
        " " * 9999 + "x",
        "=-" * 5000,
        generate_text(1, 4000).replace(" ", ""),
    ]
    assert codec.encode_batch(pa.array(texts)).to_pylist() == list(
        map(expected_ids, texts)
    )
    large_input = pa.array(["ab" * 1_000_000])
    assert codec.decode_batch(codec.encode_batch(large_input)).equals(
        large_input.cast(pa.binary())
    )


def test_pre_tokenization_matches_tiktoken_across_unicode():
    # These ranks merge a letter, digit or punctuation mark with any following byte, except across a pre-token boundary.
    pairs = [bytes([first, second]) for first in b"a1!" for second in range(256)]
    ranks = BYTE_RANKS | {pair: rank for rank, pair in enumerate(pairs, start=256)}
    code_points = [*range(0xD800), *range(0xE000, 0x40000), *range(0xE0000, 0xE1000)]
    probes = ["a{0} 1{0} !{0}".format(chr(code_point)) for code_point in code_points]
    texts = [" ".join(batch) for batch in itertools.batched(probes, 64)]
    assert BytePairCodec(ranks).encode_batch(pa.array(texts)).to_pylist() == list(
        map(make_tiktoken_encoder(ranks), texts)
    )


def test_edge_case_rows_match_tiktoken_and_round_trip(spark, codec, expected_ids):
    rows = make_edge_case_rows()
    docs = documents(spark, rows).withColumnRenamed("row", "token_ids")
    expected = [
        (doc_id, expected_ids(text or ""), (text or "").encode())
        for doc_id, text in rows
    ]
    assert collect_columns(
        codec.decode(codec.encode(docs)), "doc_id", "token_ids", "decoded"
    ) == sort_rows(expected)


def test_encode_verified_handles_edge_cases_and_preserves_other_columns(
    spark, codec, expected_ids
):
    rows = make_edge_case_rows()
    docs = documents(spark, rows).withColumnsRenamed(
        {"row": "token_ids", "key": "round_trips", "slot": "decoded"}
    )
    actual = collect_columns(
        codec.encode_verified(docs), "doc_id", "token_ids", "round_trips", "decoded"
    )
    assert actual == sort_rows(
        (doc_id, expected_ids(text or ""), True, "mine") for doc_id, text in rows
    )


def test_encode_verified_detects_lossy_split_pattern(spark):
    docs = documents(spark, [(1, "whole"), (2, "two words")])
    encoded = BytePairCodec(BYTE_RANKS, pattern="[a-z]+").encode_verified(docs)
    assert collect_columns(encoded, "doc_id", "round_trips") == [(1, True), (2, False)]


def test_invalid_token_ids_decode_to_null(spark):
    codec = BytePairCodec(BYTE_RANKS)
    array_df = spark.createDataFrame(
        [([65],), ([],), (None,), ([65, None],), ([256],), ([-1],)],
        "token_ids array<long>",
    )
    assert [row.decoded for row in codec.decode(array_df.coalesce(1)).collect()] == [
        b"A",
        b"",
        None,
        None,
        None,
        None,
    ]
    binary_df = spark.createDataFrame(
        [(b"A",), (b"A\0\0\0",), (None,)], "token_ids binary"
    )
    assert [row.decoded for row in codec.decode(binary_df.coalesce(1)).collect()] == [
        None,
        b"A",
        None,
    ]


def test_vocabulary_must_cover_all_bytes():
    with pytest.raises(ValueError, match="256 bytes"):
        BytePairCodec({b"a": 0})


def test_sample_data_digests_match_reference(spark, sample_dir, expected_ids):
    def compute_digests(text):
        ids = np.array(expected_ids(text), "<u4")
        return (
            len(ids),
            hashlib.sha256(ids.tobytes()).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )

    expected = [
        (row.doc_id, *compute_digests(row.text))
        for row in queries.load_documents(spark, sample_dir).collect()
    ]
    assert sort_rows(
        queries.encode_and_decode(spark, sample_dir).collect()
    ) == sort_rows(expected)
