"""Tests for content-defined chunking and deduplication of repeated passages."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    assert_preserves_columns,
    collect_columns,
    documents,
    make_edge_case_rows,
    generate_text,
    sort_rows,
)
from wearwatch.llm.substrings import GEAR_TABLE, RepeatedPassageDetector, gear_hashes


def chunk_texts(*texts):
    return RepeatedPassageDetector().chunk(pa.array(texts)).to_pylist()


def test_gear_hashes_match_rolling_hash_reference():
    data = np.frombuffer(generate_text(1, 40).encode(), np.uint8)
    rolling_hash = 0
    expected = []
    for byte in data:
        rolling_hash = ((rolling_hash << 1) + int(GEAR_TABLE[byte])) & 0xFFFF
        expected.append(rolling_hash)
    assert gear_hashes(data).tolist() == expected


@settings(deadline=None, database=None)
@given(st.lists(st.text("abcé日😀 \n", max_size=200), min_size=1, max_size=4))
def test_chunks_cover_text_on_character_boundaries_regardless_of_batch(texts):
    for text, chunks in zip(texts, chunk_texts(*texts)):
        parts = [
            text.encode()[chunk["start"] : chunk["start"] + chunk["size"]].decode()
            for chunk in chunks
        ]
        assert "".join(parts) == text and all(parts)
        assert [chunks] == chunk_texts(text)


def test_insertion_changes_only_nearby_chunks():
    text = generate_text(2, 2000)
    before, after = (
        {chunk["digest"] for chunk in chunks}
        for chunks in chunk_texts(text, f"{text[:500]}!{text[500:]}")
    )
    assert len(before) > 200 and 1 <= len(before - after) <= 3


@pytest.mark.parametrize(
    "phrase", ["a", " ", "😀", "Der ", "buy it now ", "Ciónmenteueó. "]
)
def test_repeated_phrase_splits_into_short_identical_chunks(phrase):
    (chunks,) = chunk_texts(phrase * 2000)
    assert max(chunk["size"] for chunk in chunks) <= 80
    assert len({chunk["digest"] for chunk in chunks}) <= 4
    assert len(chunks) <= len(phrase.encode()) * 2000 / 20


def test_repeated_phrase_is_detected_regardless_of_surrounding_text(spark):
    rows = [
        (
            n,
            f"{generate_text(n, 30)} {'buy it now ' * (40 + n)}{generate_text(f'after {n}', 30)}",
        )
        for n in range(5)
    ]
    for row in RepeatedPassageDetector().find(documents(spark, rows)).collect():
        assert row.text.startswith(generate_text(row.doc_id, 30)) and row.text.endswith(
            generate_text(f"after {row.doc_id}", 30)
        )
        assert row.text.count("buy") <= 12


def test_keeps_only_first_occurrence_of_duplicate_passages(spark):
    passages = [generate_text(f"passage {i}", 51) for i in range(150)]
    rows = [
        (
            n,
            f"{generate_text(n, n % 37)} {passages[n % 150]} {generate_text(f'after {n}', 30)}",
        )
        for n in range(450)
    ]
    for row in RepeatedPassageDetector().find(documents(spark, rows)).collect():
        text = rows[row.doc_id][1]
        passage = passages[row.doc_id % 150]
        assert row.repeated_bytes > 0
        if row.doc_id < 150:
            assert (row.text, row.removed) == (text, [])
        else:
            ((start, end),) = row.removed
            assert (
                text.index(passage) - 16
                <= start
                < end
                <= text.index(passage) + len(passage) + 16
            )
            assert (row.text, row.removed_bytes) == (
                text[:start] + text[end:],
                end - start,
            )


def test_empties_duplicate_documents_and_removes_repeats_within_a_document(spark):
    text = generate_text("copied", 100)
    passage = generate_text("refrain", 80)
    docs = documents(
        spark,
        [
            (None, text),
            *[(doc_id, text) for doc_id in range(5, 60)],
            (1, f"{passage} " * 10),
        ],
    )
    deduped = {
        row.doc_id: row.text
        for row in assert_preserves_columns(
            RepeatedPassageDetector().remove(docs), docs
        )
    }
    assert deduped.pop(5) == text
    assert len(passage) <= len(deduped.pop(1)) < 1.5 * len(passage)
    assert set(deduped.values()) == {""}


def test_edge_case_rows_and_short_shared_lines_are_unchanged(spark):
    rows = [
        *make_edge_case_rows(),
        *[
            (doc_id, f"{generate_text('footer', 12)}\n{generate_text(doc_id, 40)}")
            for doc_id in range(20)
        ],
    ]
    result_df = RepeatedPassageDetector().find(documents(spark, rows))
    assert collect_columns(result_df, "doc_id", "text", "repeated_bytes") == sort_rows(
        (*row, 0) for row in rows
    )
