"""Compare token counts with full-text encoding by the tokenizers library."""

import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import documents, make_edge_case_rows, sort_rows
from wearwatch.llm import queries
from wearwatch.llm.token_counts import count_tokens


def expected_counts(rows, path):
    encode = Tokenizer.from_file(path).encode
    texts = [(doc_id, text or "") for doc_id, text, *_ in rows]
    return [
        (doc_id, len(text.encode()), len(encode(text, add_special_tokens=False)))
        for doc_id, text in texts
    ]


@pytest.mark.parametrize(
    ("name", "limits"),
    [
        ("word_bpe_49k.json", {}),
        ("word_bpe_49k.json", {"frequent_share": 1e-4}),
        ("word_bpe_49k.json", {"broadcast_bytes": 0}),
        ("byte_bpe_50k.json", {"broadcast_bytes": 3000}),
    ],
)
def test_edge_case_counts_match_reference_regardless_of_broadcast_limits(
    spark, name, limits
):
    rows = [*make_edge_case_rows(), (1, "x" * 5000)]
    path = queries.tokenizer_file(name)
    counts_df = count_tokens(documents(spark, rows), path, **limits)
    assert sort_rows(counts_df.collect()) == sort_rows(expected_counts(rows, path))


def test_counts_sample_tokens_and_flags_documents_over_limit(spark, sample_dir):
    rows = queries.load_documents(spark, sample_dir).collect()
    counts = expected_counts(rows, queries.tokenizer_file(queries.COUNTING_TOKENIZER))
    expected = [(*row, row[2] > 2048) for row in counts]
    assert sort_rows(
        queries.count_document_tokens(spark, sample_dir).collect()
    ) == sort_rows(expected)
    assert {row[3] for row in expected} == {True, False}
