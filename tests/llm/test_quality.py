"""Quality metrics against a pure-Python reference, and boilerplate removal against hand-computed results."""

from collections import Counter

from tests.llm.corpus import (
    assert_preserves_columns,
    collect_columns,
    documents,
    make_edge_case_rows,
    generate_text,
    sort_rows,
    words,
)
from wearwatch.llm import queries
from wearwatch.llm.quality import QualityRules

METRIC_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def measures(doc_id, text, *_):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    n_repeated = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(tokens) < 50 or 100 * n_repeated > 50 * len(tokens)
    return (
        doc_id,
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def make_distinct_words(count):
    return " ".join(f"w{i}" for i in range(count))


def test_metrics_match_reference_for_edge_cases_and_thresholds(spark):
    half_repeated = [make_distinct_words(50) + " x" * count for count in (50, 51)]
    rows = [
        *make_edge_case_rows(),
        *enumerate(
            [
                make_distinct_words(49),
                make_distinct_words(50),
                *half_repeated,
                "#a* <b> c|d $%&",
            ]
        ),
    ]
    quality_df = QualityRules().judge(documents(spark, rows))
    assert collect_columns(quality_df, *METRIC_COLUMNS) == sort_rows(
        measures(*row) for row in rows
    )


def test_removes_boilerplate_per_host_and_drops_mostly_boilerplate_documents(spark):
    legal_notice = generate_text("legal", 70)
    footers = [
        f"Page {page} of 12{'!' * page}  {'HOME' if page % 2 else 'home'}"
        for page in range(10)
    ]
    rows = [
        *[
            (doc_id, f"{footers[doc_id]}\n{generate_text(doc_id, 60)}\n\n", "en", None)
            for doc_id in range(5)
        ],
        *[
            (
                doc_id,
                f"{footers[doc_id]}\n{generate_text(doc_id, 60)}",
                "en",
                "tolerant",
            )
            for doc_id in range(5, 9)
        ],
        *[
            (10 + size, f"{generate_text(size, size)}\n{legal_notice}", "en", "shop")
            for size in range(67, 72)
        ],
        *[
            (doc_id, generate_text("copied", 60), "en", "shop")
            for doc_id in range(100, 110)
        ],
    ]
    docs = documents(spark, rows)
    expected = {
        **{doc_id: f"{generate_text(doc_id, 60)}\n\n" for doc_id in range(5)},
        **{row[0]: row[1] for row in rows[5:9] + rows[-10:]},
        **{10 + size: generate_text(size, size) for size in (70, 71)},
    }
    assert {
        row.doc_id: row.text
        for row in assert_preserves_columns(QualityRules().clean(docs), docs)
    } == expected
    dropped_df = QualityRules().judge(docs).filter("NOT kept")
    assert collect_columns(dropped_df, "doc_id", "n_removed_lines", "n_words_left") == [
        (77, 1, 67),
        (78, 1, 68),
        (79, 1, 69),
    ]


def test_large_host_uses_lower_of_share_and_count_thresholds(spark):
    rows = [
        (
            n,
            "\n".join(
                [generate_text(n, 9), *["rarer"] * (n < 6), *["commoner"] * (n < 9)]
            ),
        )
        for n in range(40)
    ]
    for limits, expected_removed in [
        ({"max_line_share": 0.2}, 9),
        ({"max_line_share": 0.5, "max_line_documents": 5}, 15),
    ]:
        quality_df = QualityRules(**limits).judge(documents(spark, rows))
        assert (
            quality_df.selectExpr("sum(n_removed_lines)").first()[0] == expected_removed
        )


def test_keeps_nearly_all_sample_documents_passing_base_rules(spark, sample_dir):
    results = queries.judge_quality(spark, sample_dir).collect()
    expected = [
        measures(*row) for row in queries.load_documents(spark, sample_dir).collect()
    ]
    assert sort_rows(row[: len(METRIC_COLUMNS)] for row in results) == sort_rows(
        expected
    )
    assert not any(row.kept and row.base_failed for row in results)
    assert sum(row.kept for row in results) >= 0.97 * sum(
        not row.base_failed for row in results
    )
