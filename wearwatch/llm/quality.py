"""Quality filtering based on per-document metrics and boilerplate lines repeated across a host's documents."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wearwatch.llm import batches
from wearwatch.llm.documents import (
    DOC_ID,
    TEXT,
    wrap_rows,
    document_key,
    unwrap_rows,
    text_or_empty,
)
from wearwatch.runtime import broadcast_if_small, checkpoint_frame, stored

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 3

_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
_METRICS_SCHEMA = ", ".join(
    [
        *(f"{name} long" for name in _METRIC_COLUMNS),
        "lines array<struct<line long, words long>>",
    ]
)
_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))


def count_repeated_words(words: batches.TokenizedTexts) -> np.ndarray:
    """Count the words in each text that are covered by a ``REPEAT_WINDOW``-word n-gram repeated within that text."""
    text_ids = batches.segment_ids(words.bounds)
    n_ngrams = max(len(text_ids) - REPEAT_WINDOW + 1, 0)
    ngram_keys = text_ids[:n_ngrams]
    for shift in range(REPEAT_WINDOW):
        if int(ngram_keys.max(initial=0) + 1) * len(words.vocabulary) >= 1 << 63:
            ngram_keys = np.unique(ngram_keys, return_inverse=True)[1]
        ngram_keys = (
            ngram_keys * len(words.vocabulary) + words.numbers[shift : shift + n_ngrams]
        )
    starts = np.flatnonzero(text_ids[:n_ngrams] == text_ids[REPEAT_WINDOW - 1 :])
    starts = starts[ngram_keys[starts].argsort()]
    is_duplicate = np.diff(ngram_keys[starts]) == 0
    covered = np.zeros(len(text_ids), bool)
    covered[
        np.concatenate([starts[1:][is_duplicate], starts[:-1][is_duplicate]])[:, None]
        + np.arange(REPEAT_WINDOW)
    ] = True
    return batches.segment_sums(covered, words.bounds)


def line_hashes(lines: batches.TokenizedTexts) -> np.ndarray:
    """Hash each line, ignoring case, punctuation, spacing and the values of numbers."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(lines.vocabulary), r"[^\p{L}\p{M}\p{N}]+", ""
    )
    normalized = pc.replace_substring_regex(normalized, r"\p{N}+", "0")
    nonempty_indices = np.flatnonzero(
        (pc.binary_length(normalized).to_numpy() > 0)[lines.numbers]
    )
    offsets = np.searchsorted(nonempty_indices, lines.bounds)
    positions = np.arange(len(nonempty_indices)) - np.repeat(
        offsets[:-1], np.diff(offsets)
    )
    hashes = batches.hash_values(normalized)[lines.numbers[nonempty_indices]]
    return batches.segment_sums(
        batches.combine_hashes(hashes ^ positions.view(np.uint64), hashes).view(
            np.int64
        ),
        offsets,
    )


def measure(texts: pa.Array) -> pa.StructArray:
    """Compute quality metrics for each text, plus the hash and word count of each of its lines."""
    split_texts = pc.split_pattern(texts, "\n")
    text_offsets = split_texts.offsets.to_numpy().astype(np.int64)
    lines = batches.split_words(split_texts.values)
    words = lines._replace(bounds=lines.bounds[text_offsets])
    words_per_line = np.diff(lines.bounds)
    is_duplicate = words_per_line > 0
    line_keys = (
        batches.segment_ids(text_offsets) << 32
        | batches.dictionary_encode(split_texts.values)[0]
    )
    is_duplicate[np.unique(line_keys, return_index=True)[1]] = False
    data, offsets = batches.flatten_bytes(words.vocabulary)
    return batches.make_struct_array(
        n_words=np.diff(words.bounds),
        word_chars=batches.segment_sums(
            pc.utf8_length(words.vocabulary).to_numpy()[words.numbers], words.bounds
        ),
        n_symbols=batches.segment_sums(
            batches.segment_sums(_IS_SYMBOL[data], offsets)[words.numbers], words.bounds
        ),
        n_dup_lines=batches.segment_sums(is_duplicate, text_offsets),
        n_repeat_words=count_repeated_words(words),
        lines=batches.to_list_array(
            batches.make_struct_array(line=line_hashes(lines), words=words_per_line),
            text_offsets,
        ),
    )


@dataclass(frozen=True)
class QualityRules:
    """Removes boilerplate lines and filters out short, repetitive or boilerplate-heavy documents.

    A document fails the base checks if it has fewer than ``min_words`` words or more than ``max_repeat_share`` of them
    are repeated. A line is boilerplate if its document frequency within a ``host`` exceeds ``max_line_documents``, or
    exceeds both ``max_line_share`` of the host's documents and ``tolerated_line_documents``. Exact duplicates count as
    one document, so they do not turn each other's lines into boilerplate. A document is also rejected if less than
    ``min_share_left`` of its words remain after boilerplate removal.
    """

    host: str = "source"
    min_words: int = 50
    max_repeat_share: float = 0.5
    max_line_documents: int = 100
    max_line_share: float = 0.01
    tolerated_line_documents: int = 4
    min_share_left: float = 0.5

    def judge(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, metrics, ``base_failed``, ``kept``, ``n_removed_lines`` and ``n_words_left``.

        The metrics are ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_dup_lines`` (duplicates
        of an earlier line) and ``n_repeat_words``. Null or empty text has all-zero metrics and fails. Rows with a null
        host are grouped as one host. Lines without words are never counted or removed.
        """
        n_removed_lines = F.size("removed").cast("long").alias("n_removed_lines")
        columns = [
            *_METRIC_COLUMNS,
            "base_failed",
            "kept",
            n_removed_lines,
            "n_words_left",
        ]
        return self._judged(docs).select(F.col("slot.key.id").alias(DOC_ID), *columns)

    def clean(self, docs: DataFrame) -> DataFrame:
        """Return the rows that pass the quality filters, with boilerplate lines removed."""
        passed_df = (
            self._judged(docs).filter("kept").select("slot", "removed").distinct()
        )
        joined_df = wrap_rows(docs, slot=self._slot()).join(
            checkpoint_frame(passed_df), "slot"
        )
        indexed_lines = F.transform(
            F.split(f"row.{TEXT}", "\n"), lambda line, index: F.struct(index, line)
        )
        masked_lines = F.map_zip_with(
            F.map_from_entries(indexed_lines),
            F.map_from_arrays("removed", "removed"),
            lambda _, line, removed_index: F.when(removed_index.isNull(), line),
        )
        return unwrap_rows(joined_df, F.concat_ws("\n", F.map_values(masked_lines)))

    def _slot(self) -> Column:
        return F.struct(
            document_key().alias("key"),
            F.xxhash64(self.host, F.isnull(self.host)).alias("host"),
        )

    def _boilerplate(self, metrics_df: DataFrame, lines_df: DataFrame) -> DataFrame:
        """Return the (``host``, ``line``) pairs whose document frequency exceeds the boilerplate thresholds."""
        doc_count = F.count_distinct("slot.key.content")
        line_counts_df = lines_df.groupBy("host", "line").agg(
            doc_count.alias("documents")
        )
        host_counts_df = checkpoint_frame(
            metrics_df.groupBy("slot.host").agg(doc_count.alias("host_documents"))
        )
        threshold = F.least(
            F.col("host_documents") * self.max_line_share,
            F.lit(self.max_line_documents),
        )
        return (
            line_counts_df.filter(
                F.col("documents")
                > min(self.tolerated_line_documents, self.max_line_documents)
            )
            .join(broadcast_if_small(host_counts_df), "host")
            .filter(F.col("documents") > threshold)
            .select("host", "line")
        )

    def _judged(self, docs: DataFrame) -> DataFrame:
        metrics = batches.make_batched_udf(
            measure, _METRICS_SCHEMA, 4 * batches.MEBIBYTE
        )(text_or_empty())
        metrics_df = docs.select(self._slot().alias("slot"), metrics.alias("measures"))
        metrics_df = stored(
            metrics_df.select(
                F.monotonically_increasing_id().alias("row"), "slot", "measures.*"
            ),
            "lines",
        )
        lines_df = metrics_df.select(
            "row", "slot", F.posexplode("lines").alias("place", "entry")
        )
        lines_df = lines_df.select(
            "row", "slot", "slot.host", "place", "entry.*"
        ).filter(F.col("words") > 0)
        removals_df = (
            lines_df.join(
                checkpoint_frame(self._boilerplate(metrics_df, lines_df)),
                ["host", "line"],
            )
            .groupBy("row")
            .agg(
                F.sort_array(F.collect_list("place")).alias("removed"),
                F.sum("words").alias("removed_words"),
            )
        )
        n_words = F.col("n_words")
        base_failed = (n_words < self.min_words) | (
            F.col("n_repeat_words") > n_words * self.max_repeat_share
        )
        n_words_left = n_words - F.coalesce("removed_words", F.lit(0))
        return metrics_df.join(removals_df, "row", "left").withColumns(
            {
                "removed": F.coalesce("removed", F.array()),
                "base_failed": base_failed,
                "kept": ~base_failed & (n_words_left >= n_words * self.min_share_left),
                "n_words_left": n_words_left,
            }
        )
