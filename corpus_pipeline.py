"""Five-stage pipeline that turns raw documents into a tokenized training mixture.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last
preserve the input columns. Every stage processes the full text regardless of length, passes extra columns through
regardless of their names, and returns an empty result for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearwatch.llm.byte_pairs import TOKEN_IDS, BytePairCodec
from wearwatch.llm.documents import TEXT
from wearwatch.llm.language import LanguageIdentifier
from wearwatch.llm.minhash import NearDuplicateDetector
from wearwatch.llm.pii import PersonalDataDetector
from wearwatch.llm.pii_examples import generate_synthetic_examples
from wearwatch.llm.queries import (
    RANK_FILE,
    TRAINING_MIXTURE,
    load_documents,
    tokenizer_file,
)
from wearwatch.runtime import stored


def _update_char_count(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars``, if present, after the text has been modified."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", F.length(TEXT).cast(docs.schema["n_chars"].dataType)
    )


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or do not confidently match a language labelled in ``docs``.

    Null and empty texts are dropped. Null labels and ids get no special handling; duplicate rows get the same result.
    """
    return LanguageIdentifier.fit(docs).keep_identified(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per cluster of exact and near duplicates.

    Keeps the smallest id (nulls last) and deduplicates identical rows. Texts without words are not clustered.
    """
    return NearDuplicateDetector().keep_one(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII and secrets with placeholders. Preserves all rows, including duplicates; null texts stay null."""
    return _update_char_count(
        PersonalDataDetector.fit(generate_synthetic_examples(docs)).redact(docs)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source to its target size. A document sampled twice appears twice with its original id.

    Null and empty texts are dropped. Rows with a null source form one source, and duplicate rows count separately.
    """
    return _update_char_count(TRAINING_MIXTURE.apply(docs))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace the text with ``token_ids``, ``n_tokens`` and ``round_trips`` (whether the ids decode to the text).

    Preserves all rows; null and empty texts yield no token ids. Existing columns with these names are overwritten.
    """
    encoded = BytePairCodec.from_file(tokenizer_file(RANK_FILE)).encode_verified(docs)
    return encoded.withColumn("n_tokens", F.size(TOKEN_IDS).cast("long")).drop(TEXT)


STAGES = [
    ("language_id", keep_known_languages),
    ("minhash_near_dedup", drop_near_duplicates),
    ("pii", redact_personal_data),
    ("source_mixing", mix_sources),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each stage's output to the shared directory as Parquet."""
    docs = load_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
