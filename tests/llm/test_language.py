"""Tests for language identification: phrase parsing against brute-force substring search, and held-out accuracy."""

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
)
from wearwatch.errors import WearwatchError
from wearwatch.llm import batches, language, queries
from wearwatch.llm.language import Automaton, LanguageIdentifier

GREEK_SYLLABLES = ("κα", "λο", "μη", "τρυ", "σεν", "βα")
OTHER_SYLLABLES = ("zw", "yx", "qu", "ich", "ös", "ja")
TRAINING_ROWS = [
    *[(i, generate_text(i, 80), "aa") for i in range(30)],
    *[(100 + i, generate_text(i, 80, GREEK_SYLLABLES), "el") for i in range(10)],
    *[(200 + i, generate_text(i, 80, OTHER_SYLLABLES), "zz") for i in range(3)],
    (300, None, "empty"),
    (301, "12 34", "digits"),
    (302, generate_text("unlabelled", 80), None),
]


@pytest.fixture(scope="module")
def identifier(spark):
    return LanguageIdentifier.fit(documents(spark, TRAINING_ROWS))


def count_phrases_brute_force(text, sample):
    count = start = 0
    while start < len(text):
        end = start + 1
        while end < len(text) and text[start : end + 1] in sample:
            end += 1
        count, start = count + 1, end
    return count


def count_phrases_with_automaton(texts, sample):
    return (
        Automaton.of(sample.encode())
        .phrases(*language.to_padded_segments(*batches.flatten_bytes(pa.array(texts))))
        .tolist()
    )


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.text("abc", min_size=1, max_size=60),
    st.lists(st.text("abcd", max_size=40), min_size=1, max_size=4),
)
def test_phrase_counts_equal_greedy_longest_match(sample, texts):
    texts = [*texts, texts[0] * 100, "".join(texts) * 30]
    assert count_phrases_with_automaton(texts, sample) == [
        count_phrases_brute_force(text, sample) for text in texts
    ]


def test_phrases_span_segments_but_not_documents():
    sample = generate_text("sample", 1000)
    segment_aligned_texts = [
        sample[: language.SEGMENT_BYTES],
        "",
        sample[language.SEGMENT_BYTES : 3 * language.SEGMENT_BYTES],
    ]
    assert count_phrases_with_automaton(
        [sample, *segment_aligned_texts, f"{sample}?{sample}"], sample
    ) == [1, 1, 0, 1, 3]


def test_fit_uses_only_labelled_texts_with_letters_and_ignores_order_and_partitioning(
    spark, identifier
):
    assert list(identifier.automata) == ["aa", "el", "zz"]
    refitted = LanguageIdentifier.fit(
        documents(spark, TRAINING_ROWS[::-1], partitions=1)
    )
    assert (refitted.automata["aa"].targets == identifier.automata["aa"].targets).all()


def test_fit_enforces_model_size_limits(spark):
    docs = documents(spark, TRAINING_ROWS)
    assert (
        LanguageIdentifier.fit(docs, sample_rows=4, passage_chars=50)
        .automata["aa"]
        .sample_bytes
        <= 4 * 51
    )
    with pytest.raises(WearwatchError, match="more than 2 languages"):
        LanguageIdentifier.fit(docs, max_languages=2)


def test_prediction_uses_full_text_and_ignores_label(spark, identifier):
    rows = [
        (
            1,
            generate_text("a", 2000) + generate_text("b", 20_000, OTHER_SYLLABLES),
            "aa",
        ),
        (2, generate_text("c", 30, GREEK_SYLLABLES).upper(), "aa"),
    ]
    assert collect_columns(
        identifier.identify(documents(spark, rows)), "doc_id", "lang_pred"
    ) == [(1, "zz"), (2, "el")]


def test_edge_case_rows_are_undetermined_iff_text_has_no_letters(spark, identifier):
    rows = make_edge_case_rows()
    actual = identifier.identify(documents(spark, rows)).collect()
    expected = [
        (doc_id, not any(map(str.isalpha, text or ""))) for doc_id, text in rows
    ]
    assert sorted(
        [(row.doc_id, row.lang_pred == "und") for row in actual], key=repr
    ) == sorted(expected, key=repr)
    assert all(0 <= row.score <= (row.lang_pred != "und") for row in actual)


def test_ties_are_broken_alphabetically(spark):
    docs = documents(
        spark, [(1, generate_text(1, 50), "second"), (2, generate_text(1, 50), "first")]
    )
    actual = LanguageIdentifier.fit(docs).identify(docs).first()
    assert (actual.lang_pred, actual.score) == ("first", pytest.approx(0.5))


def test_filter_drops_unknown_scripts_and_texts_without_letters(spark, identifier):
    docs = documents(
        spark,
        [
            (1, generate_text("new", 5)),
            (2, "日本語のテキスト" * 9),
            (3, "1234"),
            (4, None),
        ],
    )
    assert [
        row.doc_id
        for row in assert_preserves_columns(identifier.keep_identified(docs), docs)
    ] == [1]
    empty_model = LanguageIdentifier.fit(docs)
    assert collect_columns(empty_model.keep_identified(docs), "doc_id") == [(1,), (2,)]
    assert set(collect_columns(empty_model.identify(docs), "lang_pred", "score")) == {
        ("und", 0)
    }


def test_accuracy_on_held_out_documents(spark, larger_sample_dir):
    predictions = queries.identify_languages(spark, larger_sample_dir).filter(
        "held_out"
    )
    joined = predictions.join(
        queries.load_documents(spark, larger_sample_dir), "doc_id"
    )
    assert joined.selectExpr("avg(int(lang = lang_pred))").first()[0] >= 0.98
