"""High-recall generation of candidate PII spans, and feature extraction for each candidate.

The regexes never backtrack into a character run or start matching inside one, so they take linear time on any input.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from wearwatch.llm.spans import locate_matches, bind_once

# PII kinds, in reporting order.
KINDS = ("email", "ip", "card", "phone", "ssn", "iban", "secret")
CONTEXT_CHARS = 32

# Context keywords: positive and negative PII cues that precede a span, and units that follow it.
PERSONAL_CUES = (
    "call|tel|phone|mobile|cell|fax|whatsapp|contact|mail|write to|card|visa|amex|ssn|social security|iban|"
    "account|ip|login|client|password|passwd|secret|token|key|bearer"
)
IMPERSONAL_CUES = (
    "order|invoice|tracking|serial|isbn|sku|item|ref|ticket|version|release|build|commit|sha|md5|checksum|digest|"
    "total|price|timestamp|date|section|page|uuid"
)
UNITS = "usd|eur|dollars|euros|bytes|km|kg|ms|units|people"


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def is_card_number(value: Column) -> Column:
    """Check whether a value has 13 to 19 digits that pass the Luhn check."""

    def passes_luhn(digits: Column) -> Column:
        def luhn_term(digit: Column, index: Column) -> Column:
            return (
                F.when(index % 2 == 1, F.translate(digit, "0123456789", "0246813579"))
                .otherwise(digit)
                .cast("int")
            )

        checksum = F.aggregate(
            F.transform(F.split(F.reverse(digits), ""), luhn_term),
            F.lit(0),
            lambda acc, x: acc + x,
        )
        return F.when(F.length(digits).between(13, 19), checksum % 10 == 0).otherwise(
            False
        )

    return bind_once(_extract_digits(value), passes_luhn)


def _is_ip_address(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )


class CandidateGenerator(NamedTuple):
    """A rule that generates candidates from the leftmost non-overlapping matches of ``pattern``.

    ``needs`` is a prefilter: the regex only runs on texts containing at least one of these substrings.
    ``proof`` is a validator: any match it accepts is treated as PII regardless of the model score.
    """

    kind: str
    pattern: str
    needs: tuple[str, ...]
    proof: Callable[[Column], Column] = lambda value: F.lit(False)


_ANY_DIGIT = tuple("0123456789")
_OBFUSCATED_AT = r"(?: ?[\[({](?:at|AT)[\])}] ?| AT )"
_OBFUSCATED_DOT = r"(?:\.| ?[\[({](?:dot|DOT)[\])}] ?| (?:dot|DOT) )"

GENERATORS = (
    CandidateGenerator(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        ("@",),
        lambda value: F.lit(True),
    ),
    CandidateGenerator(
        "ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _ANY_DIGIT, _is_ip_address
    ),
    CandidateGenerator(
        "card", r"[0-9](?:[\x20-]?[0-9]){12,}+", _ANY_DIGIT, is_card_number
    ),
    CandidateGenerator(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        ("+",),
        lambda value: F.length(_extract_digits(value)).between(9, 15),
    ),
    CandidateGenerator(
        "email",
        rf"(?<![\w.%+-])[\w.%+-]++{_OBFUSCATED_AT}[A-Za-z0-9-]++(?:{_OBFUSCATED_DOT}[A-Za-z0-9-]++)++",
        ("at]", "at)", "at}", "AT"),
    ),
    CandidateGenerator(
        "ip", r"(?<![\w:])[0-9A-Fa-f]{1,4}(?:::?[0-9A-Fa-f]{1,4}){2,7}(?![\w:])", (":",)
    ),
    CandidateGenerator(
        "card",
        r"(?<![0-9A-Za-z])(?:[0-9]{13,19}+|[0-9]{4}(?:[ .-][0-9]{4}){3})(?![0-9A-Za-z])",
        _ANY_DIGIT,
    ),
    CandidateGenerator(
        "phone",
        r"(?<![\w+.-])(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{2,4}\) ?|[0-9]{2,4}[ ./-]?)[0-9]{3,4}[ .-]?[0-9]{4}(?!\w)",
        _ANY_DIGIT,
    ),
    CandidateGenerator(
        "ssn", r"(?<![\w-])[0-9]{2,4}-[0-9]{2}-[0-9]{2,4}(?![\w-])", ("-",)
    ),
    CandidateGenerator(
        "iban",
        r"(?<!\w)[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?(?!\w)",
        _ANY_DIGIT,
    ),
    CandidateGenerator(
        "secret",
        r"(?<![\w+/-])(?=[A-Za-z_+/-]*+[0-9])(?=[0-9_+/-]*+[A-Za-z])[\w+/-]{16,}+={0,2}",
        _ANY_DIGIT,
    ),
)


def candidates(text: Column) -> Column:
    """Return all generators' candidate spans, with ``kind``, ``generator`` and ``proven``. Spans may overlap."""

    def run_generator(generator_id: int, generator: CandidateGenerator) -> Column:
        def annotate_span(span: Column) -> Column:
            tagged_span = span.withField("kind", F.lit(generator.kind)).withField(
                "generator", F.lit(generator_id)
            )
            return tagged_span.withField("proven", generator.proof(span.value))

        def build_spans(matches: Column) -> Column:
            spans = F.transform(
                locate_matches(text, generator.pattern, matches, CONTEXT_CHARS),
                annotate_span,
            )
            return F.when(F.size(matches) > 0, spans)

        passes_prefilter = F.exists(
            F.lit(list(generator.needs)), lambda substring: F.contains(text, substring)
        )
        return F.when(
            passes_prefilter,
            bind_once(
                F.regexp_extract_all(text, F.lit(generator.pattern), 0), build_spans
            ),
        )

    return F.flatten(
        F.array_compact(
            F.array(*[run_generator(*entry) for entry in enumerate(GENERATORS)])
        )
    )


def features(span: Column) -> Column:
    """Return a candidate's format and context features as an array of doubles."""

    def count_matches(pattern: str) -> Column:
        return F.regexp_count(span.value, F.lit(pattern))

    def is_preceded_by(cues: str) -> Column:
        return span.before.rlike(
            rf"(?i)(?<!\p{{L}})(?:{cues})(?:\P{{L}}+\p{{L}}+)?\P{{L}}*$"
        )

    format_features = [
        *[span.generator == generator_id for generator_id in range(len(GENERATORS))],
        F.length(span.value),
        *map(
            count_matches,
            (
                "[0-9]",
                "[A-Z]",
                "[g-zG-Z]",
                "[0-9]+",
                r"\x20",
                "-",
                r"\.",
                ":",
                "/",
                "[(+]",
            ),
        ),
        F.ascii(span.value),
        span.value.rlike("^(?:19|20)[0-9]{2}[^0-9]"),
        is_card_number(span.value),
    ]
    context_features = [
        is_preceded_by(PERSONAL_CUES),
        is_preceded_by(IMPERSONAL_CUES),
        span.before.rlike(r"""[=:]\s*["']?$"""),
        span.after.rlike(rf"(?i)^\s?(?:{UNITS})(?!\p{{L}})"),
    ]
    return F.array(
        *[feature.cast("double") for feature in format_features + context_features]
    )
