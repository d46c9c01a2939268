"""Synthetic training data for the PII classifier, for use when no annotated data is available.

Generated PII values and hard negatives are inserted between phrases sampled from the corpus. In a template, ``9``
stands for a digit, ``?`` for a lowercase letter, ``^`` for an uppercase letter or digit, ``~`` for a hexadecimal digit
and ``*`` for any alphanumeric character.
"""

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wearwatch.llm.documents import text_or_empty

_DIGITS = "0123456789"
_LETTERS = "abcdefghijklmnopqrstuvwxyz"
_ALPHABETS = {
    "9": _DIGITS,
    "?": _LETTERS,
    "^": _LETTERS.upper() + _DIGITS,
    "~": _DIGITS + "abcdef",
    "*": _DIGITS + _LETTERS + _LETTERS.upper(),
}

_CARD_TEMPLATES = [
    "9" * 16,
    "9" * 15,
    "9999 9999 9999 9999",
    "9999-9999-9999-9999",
    "9999.9999.9999.9999",
]
_PHONE_TEMPLATES = [
    "(999) 999-9999",
    "999-999-9999",
    "999.999.9999",
    "099 9999 9999",
    "+9 (999) 999-9999",
    "+99 99 9999 9999",
]
_OBFUSCATED_EMAIL_TEMPLATES = [
    "???? [at] ????? [dot] com",
    "???.????(at)?????.org",
    "????99 AT ???? DOT net",
    "?? {AT} ??.de",
]
_DIGEST_TEMPLATES = ["~" * 32, "~" * 40, "~" * 64]
_REFERENCE_PREFIXES = [
    "order ",
    "Invoice no. ",
    "tracking number: ",
    "serial ",
    "Ref: ",
    "ticket #",
    "SKU ",
    "item ",
]

# Each family is (whether it is PII, value templates, prefixes that may precede the value).
TEMPLATE_FAMILIES = (
    (True, _CARD_TEMPLATES, ["", "", "card ", "Visa: ", "card number "]),
    (True, _PHONE_TEMPLATES, ["", "", "call ", "Tel. ", "phone: ", "fax "]),
    (True, ["9" * 10, "09999999999"], ["call ", "mobile: ", "phone number "]),
    (True, _OBFUSCATED_EMAIL_TEMPLATES, ["", "write to ", "mail: "]),
    (
        True,
        ["2001:db8::~~~~:~~~", ":".join(["~~~~"] * 8), "fe80::~~~:~~~~:~~~~:~~~~"],
        ["", "client ", "IP: "],
    ),
    (True, ["999-99-9999"], ["", "SSN ", "social security number "]),
    (
        True,
        [
            "DE99 9999 9999 9999 9999 99",
            "GB99^^^^" + "9" * 14,
            "FR99" + " 9999" * 5 + " 999",
        ],
        ["", "IBAN: "],
    ),
    (
        True,
        _DIGEST_TEMPLATES,
        ['token = "', "secret: ", "api_key=", "Bearer ", "password '", 'key": "'],
    ),
    (
        True,
        ["*" * 24, "sk_" + "*" * 32, "^" * 20, "*" * 43 + "="],
        ["", 'token = "', "secret: ", "key="],
    ),
    (
        False,
        [*_CARD_TEMPLATES, "999-999-9999", "9" * 10, "999-99-9999", "^" * 20],
        _REFERENCE_PREFIXES,
    ),
    (
        False,
        ["1" + "9" * 12, "1" + "9" * 9, "9" * 9, "9" * 12],
        ["", "", "timestamp: "],
    ),
    (
        False,
        [
            "9" * 24,
            " ".join(["99"] * 8),
            " ".join(["9"] * 14),
            " ".join(["999"] * 9),
            "2019 2029 " * 3,
        ],
        [""],
    ),
    (False, ["9" * 15, "999 999 999 999 999", "9" * 10], ["total ", "price: ", "$"]),
    (
        False,
        [
            "2029-09-19",
            "19-09-2019",
            "09-19-29",
            "19:39:49",
            "2019-09-29 19",
            "2029-09-19T19",
        ],
        ["", "", "date: "],
    ),
    (False, ["978-9-99-999999-9", "978" + "9" * 10], ["", "ISBN "]),
    (False, ["9.9.9999.999", "19.0.19999.9", "399.9.9.9"], ["", "version ", "build "]),
    (False, ["+9.99", "+99 999", "+9.9 (9"], [""]),
    (False, _DIGEST_TEMPLATES, ["", "commit ", "sha256: ", "checksum = ", 'digest: "']),
    (False, ["~~~~~~~~-~~~~-~~~~-~~~~-~~~~~~~~~~~~"], ["", "uuid: "]),
    (
        False,
        [
            "???/?????/2029/09/????-???",
            "??????_???????_v9",
            "????????-?????-9999",
            "?" * 15 + "99",
        ],
        [""],
    ),
)
EXAMPLE_CHARS = 40


def _sample_corpus_phrases(docs: DataFrame, count: int) -> list[str]:
    """Sample ``count`` documents by hash and return a snippet of each, with only letters, commas and spaces."""
    text, text_hash = F.col("text"), F.col("draw")
    texts_df = docs.select(text_or_empty().alias("text")).withColumn(
        "draw", F.xxhash64(text)
    )
    snippet = F.substring(
        text, F.pmod(text_hash, F.length(text) + 1).cast("int"), EXAMPLE_CHARS
    )
    sample_df = (
        texts_df.select(text_hash, F.regexp_replace(snippet, r"[^\p{L},]+", " "))
        .orderBy(text_hash)
        .limit(count)
    )
    return ["", *(phrase for _, phrase in sample_df.collect())]


def generate_synthetic_examples(
    docs: DataFrame, count: int = 8000, num_phrases: int = 200, seed: int = 0
) -> DataFrame:
    """Generate ``count`` rows of ``text`` and PII ``spans``, using ``num_phrases`` snippets of ``docs`` as context."""

    def sample_index(salt: Column | int, num_choices: Column) -> Column:
        return F.pmod(F.xxhash64(F.lit(seed), "id", F.lit(salt)), num_choices).cast(
            "int"
        )

    def choose(salt: int, choices: Column) -> Column:
        return choices[sample_index(salt, F.size(choices))]

    def fill_wildcard(char: Column, position: Column) -> Column:
        alphabet = F.try_element_at(
            F.create_map(
                *[F.lit(item) for pair in _ALPHABETS.items() for item in pair]
            ),
            char,
        )
        return F.coalesce(
            F.substring(alphabet, sample_index(position, F.length(alphabet)) + 1, 1),
            char,
        )

    def make_literal(values: object, schema: str) -> Column:
        return F.from_json(F.lit(json.dumps(values)), schema)

    families = [
        dict(zip(("personal", "shapes", "leads"), family))
        for family in TEMPLATE_FAMILIES
    ]
    schema = (
        "array<struct<personal boolean, shapes array<string>, leads array<string>>>"
    )
    context_phrases = make_literal(
        _sample_corpus_phrases(docs, num_phrases), "array<string>"
    )
    parts_df = (
        docs.sparkSession.range(count)
        .select("id", choose(-1, make_literal(families, schema)).alias("family"))
        .select(
            "family.personal",
            F.concat_ws(
                " ", choose(-2, context_phrases), choose(-3, F.col("family.leads"))
            ).alias("before"),
            F.array_join(
                F.transform(
                    F.split(choose(-4, F.col("family.shapes")), ""), fill_wildcard
                ),
                "",
            ).alias("value"),
            choose(-5, context_phrases).alias("after"),
        )
    )
    span = F.struct(
        F.length("before").alias("start"),
        (F.length("before") + F.length("value")).alias("end"),
    )
    return parts_df.select(
        F.concat("before", "value", F.lit(" "), "after").alias("text"),
        F.when(F.col("personal"), F.array(span)).otherwise(F.array()).alias("spans"),
    )
