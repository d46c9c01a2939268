"""Queries that run the corpus operators with production parameters on the ``documents`` and ``embeddings`` tables."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wearwatch.llm.byte_pairs import TOKEN_IDS, BytePairCodec
from wearwatch.llm.documents import DOC_ID, TEXT, in_fold
from wearwatch.llm.embeddings import PivotIndex
from wearwatch.llm.language import LanguageIdentifier
from wearwatch.llm.language_model import InterpolatedModel
from wearwatch.llm.minhash import NearDuplicateDetector
from wearwatch.llm.mixing import Mixture, round_robin_weights
from wearwatch.llm.pii import PersonalDataDetector
from wearwatch.llm.pii_candidates import KINDS
from wearwatch.llm.pii_examples import generate_synthetic_examples
from wearwatch.llm.quality import QualityRules
from wearwatch.llm.substrings import RepeatedPassageDetector
from wearwatch.llm.token_counts import count_tokens
from wearwatch.sources.tables import table_path

TRAINING_MIXTURE = Mixture(round_robin_weights((3, 1, 2)), volume=1.5, max_epochs=2)
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
COUNTING_TOKENIZER = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048


def load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table, with columns ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return spark.read.parquet(table_path(spark, data_dir, "documents"))


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, training on three quarters and holding out the rest to measure accuracy."""
    docs = load_documents(spark, data_dir)
    held_out = in_fold(4, 2)
    predictions_df = LanguageIdentifier.fit(docs.filter(~held_out)).identify(docs)
    return predictions_df.select(
        DOC_ID, held_out.alias("held_out"), "lang_pred", "score", "bits_per_byte"
    )


def group_similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings with a cosine similarity of at least 0.9, and mark one per cluster to keep."""
    return PivotIndex().components(
        spark.read.parquet(table_path(spark, data_dir, "embeddings"))
    )


def plan_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to the training mixture."""
    return TRAINING_MIXTURE.plan(load_documents(spark, data_dir))


def encode_and_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip every text through the BPE codec, returning digests of the token IDs and the decoded bytes."""
    codec = BytePairCodec.from_file(tokenizer_file(RANK_FILE))
    encoded_df = codec.encode(
        load_documents(spark, data_dir).select(DOC_ID, TEXT), packed=True
    )
    return codec.decode(encoded_df.drop(TEXT)).select(
        DOC_ID,
        (F.length(TOKEN_IDS) / 4).cast("long").alias("n_tokens"),
        F.sha2(TOKEN_IDS, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and hash each document's rule-validated PII spans, and list all detected spans as ``kind:start:end``."""

    def serialize_spans(spans: Column) -> Column:
        def to_sortable_entry(span: Column) -> Column:
            label = F.concat_ws(":", span.kind, span.start, span.end)
            return F.struct(
                F.array_position(F.lit(list(KINDS)), span.kind),
                span.start,
                label.alias("label"),
            )

        return F.array_join(
            F.sort_array(F.transform(spans, to_sortable_entry))["label"], ","
        )

    def count_validated(kind: str) -> Column:
        return (
            F.size(F.filter(validated_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    docs = load_documents(spark, data_dir)
    validated_spans = F.filter("spans", lambda span: span.proven)
    detections_df = PersonalDataDetector.fit(generate_synthetic_examples(docs)).find(
        docs
    )
    return detections_df.select(
        DOC_ID,
        *map(count_validated, ("email", "ip", "card", "phone")),
        F.sha2(serialize_spans(validated_spans), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def score_with_language_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every text with a trigram model trained on six of seven folds."""
    return InterpolatedModel().score(
        load_documents(spark, data_dir), held_out=in_fold(7, 2)
    )


def count_document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's tokens, and flag documents that exceed the context window."""
    token_counts_df = count_tokens(
        load_documents(spark, data_dir), tokenizer_file(COUNTING_TOKENIZER)
    )
    return token_counts_df.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents that share at least 75% of their five-word shingles, and mark one per cluster to keep."""
    return NearDuplicateDetector().components(load_documents(spark, data_dir))


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spans of each document that occur earlier in the corpus, along with its deduplicated text."""
    return RepeatedPassageDetector().find(load_documents(spark, data_dir))


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics, and flag documents that are short, repetitive or mostly their source's boilerplate."""
    return QualityRules().judge(load_documents(spark, data_dir))
