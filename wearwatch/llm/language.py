"""Language identification by cross-parsing entropy (Ziv and Merhav, 1993).

A suffix automaton indexes every substring of one language's training sample. A text is greedily parsed into the
longest phrases the automaton matches, and the language that encodes it in the fewest bits is predicted.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wearwatch.errors import WearwatchError
from wearwatch.llm import batches
from wearwatch.llm.documents import DOC_ID, wrap_rows, unwrap_rows, text_or_empty

UNDETERMINED = "und"
# Segment size for vectorized parsing, which handles thousands of segments at once. Does not affect the result.
SEGMENT_BYTES = 512
# Bits to encode a phrase's length, in addition to the bits for its offset in the sample.
LENGTH_BITS = 8
# Baseline cost per byte for an unknown language. A language must beat it to get a high score.
FOREIGN_BITS = 16
# The margin in bits, about one phrase, that makes a language e times as likely as another.
BITS_PER_LOG_ODDS = 24

_LETTER = r"\p{L}"
_PADDING, _SPACE = 0, 32
_NORMALIZED_BYTES = np.array(
    [byte if byte > 127 or chr(byte).isalpha() else _SPACE for byte in range(256)],
    np.uint8,
)


def normalize_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return lowercased bytes and per-text offsets, collapsing each run of non-letter ASCII into one space."""
    data, offsets = batches.flatten_bytes(pc.utf8_lower(texts))
    data = _NORMALIZED_BYTES[data]
    follows_space = np.concatenate([[True], data == _SPACE])
    follows_space[offsets] = True
    is_redundant = (data == _SPACE) & follows_space[:-1]
    return data[~is_redundant], offsets - np.searchsorted(
        np.flatnonzero(is_redundant), offsets
    )


class Automaton(NamedTuple):
    """The transitions of a suffix automaton over the bytes of a sample. State 0 is the empty string."""

    sample_bytes: int
    sources: np.ndarray
    symbols: np.ndarray
    targets: np.ndarray

    @classmethod
    def of(cls, sample: bytes) -> "Automaton":
        """Build the automaton one byte at a time (Blumer et al., 1985)."""
        transitions = [{}]
        suffix_links = [-1]
        max_lengths = [0]
        last = 0
        for symbol in sample:
            state, last = last, len(transitions)
            transitions.append({})
            suffix_links.append(0)
            max_lengths.append(max_lengths[state] + 1)
            while state >= 0 and symbol not in transitions[state]:
                transitions[state][symbol] = last
                state = suffix_links[state]
            if state < 0:
                continue
            suffix_links[last] = target = transitions[state][symbol]
            if max_lengths[target] > max_lengths[state] + 1:
                transitions.append(dict(transitions[target]))
                suffix_links.append(suffix_links[target])
                max_lengths.append(max_lengths[state] + 1)
                suffix_links[target] = suffix_links[last] = clone = len(transitions) - 1
                while state >= 0 and transitions[state].get(symbol) == target:
                    transitions[state][symbol] = clone
                    state = suffix_links[state]
        edges = [
            (source, *edge)
            for source, outgoing in enumerate(transitions)
            for edge in outgoing.items()
        ]
        return cls(len(sample), *np.array(edges, np.int32).reshape(-1, 3).T)

    def phrases(self, segments: np.ndarray, segment_offsets: np.ndarray) -> np.ndarray:
        """Count the longest-match phrases in each text from :func:`to_padded_segments`.

        An unknown byte counts as one phrase. Parses that start at different positions converge quickly, so each
        segment's entry state is predicted by parsing only the tail of the previous segment. The few segments
        with a mispredicted entry state are reparsed.
        """
        byte_to_column, table = self._parsing_table()

        def parse(
            byte_rows: np.ndarray, state: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray]:
            count = np.zeros_like(state)
            for byte_row in byte_rows:
                state = table.take((state >> 1) + byte_to_column.take(byte_row))
                count += state & 1
            return count, state

        is_continuation = np.ones(segment_offsets[-1] + 1, bool)
        is_continuation[segment_offsets] = False
        _, predicted_states = parse(
            segments[-SEGMENT_BYTES // 4 :], np.zeros(segment_offsets[-1], np.int32)
        )
        entry_states = np.roll(predicted_states, 1) * is_continuation[:-1]
        counts, exit_states = parse(segments, entry_states)

        transitions = memoryview(table)
        for i in np.flatnonzero(
            is_continuation[:-1] & (entry_states != np.roll(exit_states, 1))
        ).tolist():
            while is_continuation[i] and entry_states[i] != exit_states[i - 1]:
                entry_states[i] = state = int(exit_states[i - 1])
                count = 0
                for column in byte_to_column[segments[:, i]].tolist():
                    state = transitions[(state >> 1) + column]
                    count += state & 1
                counts[i], exit_states[i] = count, state
                i += 1
        return batches.segment_sums(counts, segment_offsets)

    def _parsing_table(self) -> tuple[np.ndarray, np.ndarray]:
        """Build the byte-to-column lookup and the flattened (state, column) transition table.

        Each entry is twice the next state's row offset, plus 1 if the transition starts a new phrase.
        """
        from_root = self.sources == 0
        width = 2 + np.count_nonzero(from_root)
        byte_to_column = np.ones(256, np.int32)
        byte_to_column[_PADDING] = 0
        byte_to_column[self.symbols[from_root]] = np.arange(2, width)
        restart_row = np.concatenate(
            [[0, 1], 2 * width * self.targets[from_root] + 1]
        ).astype(np.int32)
        table = np.tile(restart_row, self.targets.max() + 1)
        table[self.sources * width + byte_to_column[self.symbols]] = (
            2 * width * self.targets + from_root
        )
        return byte_to_column, table


def to_padded_segments(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Split texts into padded columns of ``SEGMENT_BYTES`` bytes. Return the matrix and per-text column offsets."""
    lengths = np.diff(offsets)
    segment_offsets = batches.lengths_to_offsets(-(-lengths // SEGMENT_BYTES))
    text_ids = batches.segment_ids(segment_offsets)
    remaining = (
        lengths[text_ids]
        - (np.arange(len(text_ids)) - segment_offsets[text_ids]) * SEGMENT_BYTES
    )
    segments = np.full((len(text_ids), SEGMENT_BYTES), _PADDING, np.uint8)
    segments[np.arange(SEGMENT_BYTES) < remaining[:, None]] = data
    return np.ascontiguousarray(segments.T), segment_offsets


def _sampling_cutoff(
    valid_df: DataFrame, sample_rows: int, max_languages: int
) -> Column:
    """Return a per-language ``draw`` cutoff that passes a few times ``sample_rows`` rows, so only those are ranked."""
    stats_df = valid_df.groupBy("language").agg(
        F.min("draw"), F.approx_count_distinct("draw")
    )
    language_stats = stats_df.limit(max_languages + 1).collect()
    if len(language_stats) > max_languages:
        raise WearwatchError(f"The labels name more than {max_languages} languages.")
    map_entries = []
    for language, min_hash, n_docs in language_stats:
        cutoff = min(min_hash + (2 * sample_rows + 50) * 2**64 // n_docs, 2**63 - 1)
        map_entries += [F.lit(language), F.lit(cutoff)]
    return F.try_element_at(
        F.create_map(*map_entries).cast("map<string,long>"), "language"
    )


def _fit_language(sample: pa.Table) -> pa.Table:
    passages = " ".join(sorted(set(sample["passage"].to_pylist())))
    size, *edges = Automaton.of(normalize_texts(pa.array([passages]))[0].tobytes())
    return pa.table(
        {
            "language": sample["language"][:1],
            "size": [size],
            "edges": [np.stack(edges).tobytes()],
        }
    )


@dataclass(frozen=True)
class LanguageIdentifier:
    """A language classifier with one suffix automaton per language, sorted by language name."""

    automata: dict[str, Automaton]

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        label: str = "lang",
        sample_rows: int = 256,
        passage_chars: int = 512,
        max_languages: int = 200,
    ) -> "LanguageIdentifier":
        """Train on at most ``sample_rows`` documents per language, using one passage of ``passage_chars`` from each.

        Documents and passages are sampled by hash, so partitioning and row order do not affect the result. Rows
        with no label or no letters are ignored. To bound model size, more than ``max_languages`` labels is an error.
        """
        text, sample_hash = F.col("text"), F.col("draw")
        valid_df = labelled_df.select(
            F.col(label).cast("string").alias("language"),
            text_or_empty().alias("text"),
            F.xxhash64(DOC_ID, text_or_empty()).alias("draw"),
        ).filter(F.isnotnull("language") & text.rlike(_LETTER))
        n_starts = F.greatest(F.length(text) - passage_chars + 1, F.lit(1))
        random_passage = F.substring(
            text, F.pmod(sample_hash, n_starts).cast("int") + 1, passage_chars
        )
        fallback_passage = F.substring(
            text, F.regexp_instr(text, F.lit(_LETTER)), passage_chars
        )
        passage = F.when(random_passage.rlike(_LETTER), random_passage).otherwise(
            fallback_passage
        )
        sample_df = (
            valid_df.filter(
                sample_hash <= _sampling_cutoff(valid_df, sample_rows, max_languages)
            )
            .select("language", "draw", passage.alias("passage"))
            .distinct()
            .withColumn(
                "place",
                F.row_number().over(Window.partitionBy("language").orderBy("draw")),
            )
            .filter(F.col("place") <= sample_rows)
        )
        models = sample_df.groupBy("language").applyInArrow(
            _fit_language, "language string, size long, edges binary"
        )
        return cls(
            {
                language: Automaton(
                    size, *np.frombuffer(edges, np.int32).reshape(3, -1)
                )
                for language, size, edges in sorted(models.collect())
            }
        )

    def identify(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``lang_pred``, a ``score`` from 0 to 1 and the cost in ``bits_per_byte`` for each row.

        Predictions use the full text and no other column. Null texts and texts without letters get ``und`` with
        score 0, as do all texts if the model is empty. Ties are broken by language name. A text in an unknown
        script is assigned a trained language with a score near 0.
        """
        return docs.select(DOC_ID, self._verdict().alias("verdict")).select(
            DOC_ID, "verdict.*"
        )

    def keep_identified(self, docs: DataFrame, min_score: float = 0.5) -> DataFrame:
        """Keep rows whose language scores at least ``min_score``. An empty model keeps all rows with a letter."""
        if not self.automata:
            return docs.filter(text_or_empty().rlike(_LETTER))
        prediction = F.col("verdict")
        scored_df = wrap_rows(docs, verdict=self._verdict())
        return unwrap_rows(
            scored_df.filter(
                (prediction.lang_pred != UNDETERMINED) & (prediction.score >= min_score)
            )
        )

    def _verdict(self) -> Column:
        schema = "lang_pred string, score double, bits_per_byte double"
        return batches.make_batched_udf(self._judge, schema, 4 * batches.MEBIBYTE)(
            text_or_empty()
        )

    def _judge(self, texts: pa.Array) -> pa.StructArray:
        data, offsets = normalize_texts(texts)
        segments, segment_offsets = to_padded_segments(data, offsets)
        lengths = np.maximum(np.diff(offsets), 1)
        bits = np.zeros((max(len(self.automata), 1), len(texts)))
        for row, automaton in enumerate(self.automata.values()):
            bits[row] = automaton.phrases(segments, segment_offsets) * (
                np.log2(automaton.sample_bytes) + LENGTH_BITS
            )
        min_bits = bits.min(axis=0)
        log_odds = (
            min_bits - np.vstack([bits, FOREIGN_BITS * lengths])
        ) / BITS_PER_LOG_ODDS
        is_scorable = pc.match_substring_regex(texts, _LETTER).to_numpy(
            zero_copy_only=False
        ) & bool(self.automata)
        return batches.make_struct_array(
            lang_pred=pa.array([UNDETERMINED, *self.automata]).take(
                np.where(is_scorable, bits.argmin(axis=0) + 1, 0)
            ),
            score=np.where(is_scorable, np.exp(-np.logaddexp.reduce(log_odds)), 0.0),
            bits_per_byte=pa.array(min_bits / lengths, mask=~is_scorable),
        )
