"""Column expressions for locating, ordering and replacing text spans within a single row."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if it is referenced repeatedly or inside a loop."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array with ``combine``, in O(log n) passes."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), step)
        return F.transform(
            acc,
            lambda item, i: F.when(
                i >= stride, combine(acc[i - stride], item)
            ).otherwise(item),
        )

    def scan(items: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.length(F.bin(F.size(items))) - 1), items, scan_step
        )

    return bind_once(values, scan)


def locate_matches(
    text: Column, pattern: str, matches: Column, context_chars: int
) -> Column:
    """Return ``matches`` of ``pattern`` with offsets and up to ``context_chars`` characters ``before`` and ``after``.

    ``start`` and ``end`` are code point offsets; ``first_byte`` and ``end_byte`` are byte offsets. Ends are exclusive.
    """

    def end_offsets(gaps: Column, length_fn: Callable[[Column], Column]) -> Column:
        return prefix_scan(
            F.transform(
                matches, lambda value, i: length_fn(gaps[i]) + length_fn(value)
            ),
            lambda a, b: a + b,
        )

    def build_spans(gaps: Column) -> Column:
        end_pairs = F.zip_with(
            end_offsets(gaps, F.length),
            end_offsets(gaps, F.octet_length),
            lambda a, b: F.array(a, b),
        )
        return F.transform(
            end_pairs,
            lambda end, i: F.struct(
                (end[0] - F.length(matches[i])).alias("start"),
                end[0].alias("end"),
                (end[1] - F.octet_length(matches[i])).alias("first_byte"),
                end[1].alias("end_byte"),
                matches[i].alias("value"),
                F.right(gaps[i], F.lit(context_chars)).alias("before"),
                F.left(gaps[i + 1], F.lit(context_chars)).alias("after"),
            ),
        )

    return bind_once(F.split(text, pattern), build_spans)


def with_covered_offset(spans: Column) -> Column:
    """Add ``covered``, the maximum ``end_byte`` of all preceding spans, to each span. Spans must be sorted by start."""
    running_max_ends = prefix_scan(
        F.transform(spans, lambda span: span.end_byte), F.greatest
    )
    previous_max_ends = F.slice(F.array_prepend(running_max_ends, 0), 1, F.size(spans))
    return F.zip_with(
        spans,
        previous_max_ends,
        lambda span, covered: span.withField("covered", covered),
    )


def replace_spans(
    text: Column, spans: Column, replacement_fn: Callable[[Column], Column]
) -> Column:
    """Replace each span in ``text`` with ``replacement_fn(span)``.

    Spans must be sorted by start. Overlapping spans are merged and use the first span's replacement.
    """

    def rewrite(text_bytes: Column) -> Column:
        def build_segment(span: Column) -> Column:
            gap_text = F.substring(
                text_bytes, span.covered + 1, span.first_byte - span.covered
            ).cast("string")
            return F.when(
                span.first_byte >= span.covered,
                F.concat(gap_text, replacement_fn(span)),
            )

        max_end = F.coalesce(
            F.array_max(F.transform(spans, lambda span: span.end_byte)), F.lit(0)
        )
        suffix = F.substring(text_bytes, max_end + 1, F.length(text_bytes)).cast(
            "string"
        )
        return F.concat_ws(
            "", F.transform(with_covered_offset(spans), build_segment), suffix
        )

    return bind_once(text.cast("binary"), rewrite)
