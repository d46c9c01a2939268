"""PII detection: validated spans against reference regexes, and model predictions on unseen texts.

All addresses, numbers and credentials in this file are synthetic.
"""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    assert_preserves_columns,
    documents,
    make_edge_case_rows,
    sort_rows,
)
from wearwatch.errors import WearwatchError
from wearwatch.llm import queries
from wearwatch.llm.pii import PersonalDataDetector, calibrate_thresholds
from wearwatch.llm.pii_examples import generate_synthetic_examples


def digits(value):
    return [int(char) for char in value if char in "0123456789"]


def passes_luhn(value):
    total = sum(
        sum(divmod(digit * (1 + index % 2), 10))
        for index, digit in enumerate(digits(value)[::-1])
    )
    return 13 <= len(digits(value)) <= 19 and total % 10 == 0


RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", passes_luhn),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(digits(value)) <= 15,
    ),
}


def find_validated_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def detector(spark):
    return PersonalDataDetector.fit(
        generate_synthetic_examples(documents(spark, make_edge_case_rows()))
    )


def test_validated_spans_match_reference_regexes(spark, detector):
    rng = random.Random(4)
    parts = [
        "a@b.c",
        "_",
        "@",
        ".",
        "-",
        " ",
        "+",
        "(",
        "é😀",
        "1",
        "256",
        "007",
        "1.2.3.4",
        "+4930",
    ]
    parts += ["4111111111111111"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(14))) for _ in range(600)]
    rows = [
        *enumerate([*texts, "0000000000001.2.3.4", "99999999999.1.1.1", "a@b.c_d@e.f"]),
        *make_edge_case_rows(),
    ]
    results = detector.find(documents(spark, rows)).collect()
    validated = [
        (row.doc_id, sorted(tuple(span[:3]) for span in row.spans if span.proven))
        for row in results
    ]
    assert sort_rows(validated) == sort_rows(
        (doc_id, sorted(find_validated_spans(text))) for doc_id, text in rows
    )
    assert {kind for _, spans in validated for kind, *_ in spans} == set(RULES)


def test_redaction_handles_long_runs_and_many_spans(spark, detector):
    texts = [
        "a" * 300_000 + "@",
        "1" * 300_000,
        "1 " * 100_000,
        "x@" + "a." * 100_000 + "b",
        "é a@b.c " * 20_000,
    ]
    redacted = (
        detector.redact(documents(spark, list(enumerate(texts))))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in redacted] == [
        *texts[:3],
        "<EMAIL>",
        "é <EMAIL> " * 20_000,
    ]


def test_redacts_pii_based_on_format_and_context(spark, detector):
    digest = "0a1b2c3d4e5f60718293a4b5c6d7e8f901234567"
    cases = {
        "é😀 write ann.lee@mail.example.org or 10.0.0.1.": "é😀 write <EMAIL> or <IP>.",
        "ring +1 (202) 555-0143 now": "ring <PHONE> now",
        "Please call (202) 555-0143.": "Please call <PHONE>.",
        "paid with 4111111111111112 today": "paid with <CARD> today",
        "ann [at] example [dot] org": "<EMAIL>",
        "SSN 000-12-3456": "SSN <SSN>",
        f'token = "{digest}"': 'token = "<SECRET>"',
        "u@10.0.0.1.example": "<EMAIL>",
    }
    unchanged = [
        f"commit {digest}",
        "order 4111111111111112",
        "on 2024-05-17 at 12:30:45",
        "version 10.0.19041.1",
    ]
    cases |= {text: text for text in [*unchanged, "", None]}
    docs = documents(spark, list(enumerate(cases)))
    redacted = assert_preserves_columns(detector.redact(docs).orderBy("doc_id"), docs)
    assert [row.text for row in redacted] == list(cases.values())


def test_detector_accuracy_on_holdout_examples(spark, detector, sample_dir):
    holdout_df = generate_synthetic_examples(
        queries.load_documents(spark, sample_dir), count=1500, seed=1
    )
    detected_df = detector.find(holdout_df.withColumn("doc_id", F.size("spans")))
    detection_rates = dict(
        detected_df.groupBy("doc_id")
        .agg(F.avg((F.size("spans") > 0).cast("int")))
        .collect()
    )
    assert detection_rates[1] >= 0.97 and detection_rates[0] <= 0.1


def test_thresholds_are_calibrated_on_holdout_errors(spark):
    rows = [
        ("card", 0.82, 1.0),
        ("card", 0.72, 0.0),
        ("phone", 0.22, 1.0),
        ("phone", 0.3, 0.0),
        ("ip", 0.99, 1.0),
    ]
    thresholds = calibrate_thresholds(
        spark.createDataFrame(rows, "kind string, score double, label double"), 2
    )
    assert [thresholds[kind] for kind in ("card", "phone", "ip", "email")] == [
        0.75,
        0.2,
        0.5,
        0.5,
    ]


def test_fit_rejects_single_class_training_data(spark):
    with pytest.raises(WearwatchError, match="both personal data and look-alikes"):
        PersonalDataDetector.fit(
            generate_synthetic_examples(documents(spark, []), count=50).where(
                "size(spans) = 0"
            )
        )


def test_redaction_plan_has_no_python_udf_or_shuffle(
    spark, detector, sample_dir, capsys
):
    detector.redact(queries.load_documents(spark, sample_dir)).explain()
    assert not re.search("Python|Arrow|Pandas|Exchange", capsys.readouterr().out)


def test_sample_span_counts_and_digests_match_reference(
    spark, sample_dir, detector, monkeypatch
):
    monkeypatch.setattr(PersonalDataDetector, "fit", lambda labelled_df: detector)
    texts = dict(
        queries.load_documents(spark, sample_dir).select("doc_id", "text").collect()
    )
    for row in queries.find_personal_data(spark, sample_dir).collect():
        spans = find_validated_spans(texts.pop(row.doc_id))
        labels = [":".join(map(str, span)) for span in spans]
        assert row.base_sha256 == hashlib.sha256(",".join(labels).encode()).hexdigest()
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in spans) for kind in RULES
        ]
        assert set(labels) <= set(row.spans.split(","))
    assert not texts
