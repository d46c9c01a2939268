"""Tests for the end-to-end corpus pipeline and for every query on empty tables. All PII is synthetic."""

import inspect
from collections import Counter

import pyarrow as pa
import pytest

import corpus_pipeline
from tests.llm.corpus import (
    assert_preserves_columns,
    documents,
    make_edge_case_rows,
    generate_text,
    words,
)
from wearwatch.llm import queries
from wearwatch.llm.byte_pairs import BytePairCodec
from wearwatch.runtime import map_concurrently, stored


def test_each_stage_transforms_previous_stage_output(spark):
    original = generate_text("original", 200)
    rows = [
        *[
            (doc_id, generate_text(doc_id, 100), "aa", f"source{doc_id % 3}")
            for doc_id in range(30)
        ],
        (40, original, "aa", "source0"),
        (41, original, "aa", "source1"),
        (42, f"{original} kalo", "aa", None),
        (43, f"{generate_text('private', 60)} ann@mail.example.org", "aa", "source0"),
        (44, "1234 5678", "aa", "source0"),
        *make_edge_case_rows(),
    ]
    docs = input_df = documents(spark, rows).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )
    results = []
    for name, stage in corpus_pipeline.STAGES:
        results.append(docs := stored(stage(spark, docs, ""), name))
    filtered, deduped, redacted, mixed = (
        assert_preserves_columns(result, input_df) for result in results[:-1]
    )

    assert {*range(30), 40, 41, 42, 43} <= {
        row.doc_id for row in filtered
    } and 44 not in {row.doc_id for row in filtered}
    assert Counter(row.doc_id for row in filtered) - Counter(
        row.doc_id for row in deduped
    ) == {41: 1, 42: 1, 8998: 1}
    assert [row.doc_id for row in set(redacted) - set(deduped)] == [43] and len(
        redacted
    ) == len(deduped)
    words_before, words_after = (
        sum(len(words(row.text)) for row in stage_rows)
        for stage_rows in (redacted, mixed)
    )
    assert words_after == pytest.approx(1.5 * words_before, abs=2)
    assert all(row.n_chars == len(row.text) and "ann@" not in row.text for row in mixed)

    tokenized = results[-1].collect()
    codec = BytePairCodec.from_file(queries.tokenizer_file(queries.RANK_FILE))
    decoded = codec.decode_batch(
        pa.array([row.token_ids for row in tokenized])
    ).to_pylist()
    assert sorted(decoded) == sorted(row.text.encode() for row in mixed)
    assert all(
        row.round_trips and row.n_tokens == len(row.token_ids) for row in tokenized
    )


def test_empty_tables_give_empty_results(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "vec_id long, embedding array<float>").write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    functions = [
        function for _, function in inspect.getmembers(queries, inspect.isfunction)
    ]
    query_fns = [
        query
        for query in functions
        if list(inspect.signature(query).parameters) == ["spark", "data_dir"]
    ]
    results = map_concurrently(
        lambda query: query(spark, str(tmp_path)).toArrow(),
        [corpus_pipeline.run, *query_fns],
        4,
    )
    assert len(results) == 12
    assert all(
        table.num_rows == 0 and table.column_names[0] in ("doc_id", "vec_id")
        for table in results
    )
