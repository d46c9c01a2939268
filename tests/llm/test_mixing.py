"""Tests for source mixing: targets against an iterative reallocation reference, and exact word budgets."""

from collections import Counter

import pytest

from tests.llm.corpus import (
    assert_preserves_columns,
    documents,
    make_edge_case_rows,
    generate_text,
    sort_rows,
    words,
)
from wearwatch.llm.mixing import Mixture, weights_by_name
from wearwatch.llm.queries import TRAINING_MIXTURE
from wearwatch.operators import ordering

SOURCE_SIZES = {
    "B": 900,
    "a": 30,
    "b": 400,
    "é": 700,
    "\uffff": 1,
    "😀": 1500,
    None: 600,
}


@pytest.fixture(scope="module")
def rows():
    sources = [
        source for source, count in SOURCE_SIZES.items() for _ in range(count // 10 + 1)
    ]
    regular_rows = [
        (i, generate_text(i, 300 + i % 40), "en", source)
        for i, source in enumerate(sources)
    ]
    return [
        *regular_rows,
        *[(*row, "en", "odd") for row in make_edge_case_rows()],
        *[regular_rows[0]] * 30,
        (-1, "", "en", "wordless"),
    ]


def expected_source_targets(rows):
    sizes = Counter()
    for _, text, _, source in rows:
        sizes[source] += len(words(text))
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights, capped = {name: (3, 1, 2)[i % 3] for i, name in enumerate(names)}, {}
    while True:
        words_per_weight = (1.5 * sizes.total() - sum(capped.values())) / sum(
            weights[name] for name in names if name not in capped
        )
        newly_capped = {
            name: 2 * sizes[name]
            for name in names
            if name not in capped and weights[name] * words_per_weight > 2 * sizes[name]
        }
        if not newly_capped:
            return (
                sizes,
                {name: weights[name] * words_per_weight for name in names} | capped,
            )
        capped |= newly_capped


def test_each_source_meets_rounded_target_regardless_of_partitioning(
    spark, rows, monkeypatch
):
    sizes, targets = expected_source_targets(rows)
    plan = TRAINING_MIXTURE.plan(documents(spark, rows)).collect()
    assert sort_rows((row.doc_id, row.size) for row in plan) == sort_rows(
        (row[0], len(words(row[1]))) for row in rows
    )
    assert {target < sizes[name] for name, target in targets.items()} == {True, False}
    for name, target in targets.items():
        source_rows = [row for row in plan if row.source == name]
        assert {row.source_size for row in source_rows} == {
            sizes[name]
        } and source_rows[0].target == pytest.approx(target)
        assert abs(sum(row.taken for row in source_rows) - target) <= 0.5
        assert all(0 <= row.taken <= 2 * row.size for row in source_rows)
        assert sum(row.taken % row.size > 0 for row in source_rows if row.size) <= 1
    monkeypatch.setattr(ordering, "BLOCK_BITS", 3)
    assert sort_rows(
        TRAINING_MIXTURE.plan(documents(spark, rows[::-1], partitions=7)).collect()
    ) == sort_rows(plan)


def test_mixture_word_counts_match_targets(spark, rows):
    docs = documents(spark, rows)
    word_counts = Counter()
    for row in assert_preserves_columns(TRAINING_MIXTURE.apply(docs), docs):
        word_counts[row.source] += len(words(row.text))
        assert any(
            doc_id == row.doc_id and (text or "").startswith(row.text)
            for doc_id, text, *_ in rows
        )
    assert all(
        abs(word_counts[name] - target) <= 0.5
        for name, target in expected_source_targets(rows)[1].items()
    )


def test_weights_by_name_matches_hand_computed_result(spark):
    rows = [
        (1, "a b c d", "en", "small"),
        (2, generate_text(2, 90), "en", "large"),
        (3, generate_text(3, 6), "en", "unwanted"),
    ]
    mixture = Mixture(
        weights_by_name({"small": 1, "large": 1}), volume=0.5, max_epochs=2.5
    )
    mixed = mixture.apply(documents(spark, rows)).collect()
    assert sorted(row.text for row in mixed if row.doc_id == 1) == [
        "a b",
        "a b c d",
        "a b c d",
    ]
    assert [len(words(row.text)) for row in mixed if row.doc_id != 1] == [40]


def test_heavily_duplicated_row_does_not_skew_partitions(spark):
    hot_text = generate_text("repeated", 10)
    cold_text = generate_text("other", 10)
    docs = documents(
        spark, [*[(None, hot_text, "aa", "hot")] * 601, (1, cold_text, "aa", "cold")]
    )
    mixed = Mixture(
        weights_by_name({"hot": 601, "cold": 1}), 1.5, 2, lot_words=100
    ).apply(docs)
    text_counts = Counter(row.text for row in assert_preserves_columns(mixed, docs))
    assert text_counts == {
        hot_text: 901,
        " ".join(words(hot_text)[:5]): 1,
        cold_text: 1,
        " ".join(words(cold_text)[:5]): 1,
    }
    partition_sizes = Counter(
        row.task for row in mixed.selectExpr("spark_partition_id() AS task").collect()
    )
    assert max(partition_sizes.values()) < 300
