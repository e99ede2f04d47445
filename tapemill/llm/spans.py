"""Column expressions for text spans, with ``start`` and exclusive ``end`` offsets in code points.

Each text's spans are stored in an array on its row, so no operation shuffles. No step is quadratic
in the number of spans.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F

from tapemill.functions.columns import ascii_upper, let

CONTEXT_CHARS = 32

_CHUNK_CHARS = 512
_MATCHES_SCHEMA = (
    "array<struct<start:int,end:int,value:string,before:string,after:string>>"
)


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute a running sum or maximum of non-negative integers, doubling the stride each pass."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.pow(2, step).cast("int")
        return F.transform(acc, lambda x, i: combine(x, _at(acc, i - stride)))

    def scan(array: Column) -> Column:
        steps = F.sequence(F.lit(0), F.log2(F.size(array) + 1).cast("int"))
        return F.aggregate(steps, array, scan_step)

    return let(values, scan)


def matches(text: Column, pattern: str, gate: Column | None = None) -> Column:
    """Return the leftmost non-overlapping matches as ``start, end, value, before, after``.

    ``before`` and ``after`` hold up to ``CONTEXT_CHARS`` characters of context, stopping at the
    adjacent match. The pattern must not match the empty string. ``gate`` is a cheap prefilter that
    must be true for every text containing a match.
    """

    def build_matches(values: Column, gaps: Column) -> Column:
        lengths = F.transform(
            values, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return F.transform(
            prefix_scan(lengths, lambda a, b: a + b),
            lambda end, i: F.struct(
                (end - F.length(values[i])).alias("start"),
                end.alias("end"),
                values[i].alias("value"),
                F.right(gaps[i], F.lit(CONTEXT_CHARS)).alias("before"),
                F.left(gaps[i + 1], F.lit(CONTEXT_CHARS)).alias("after"),
            ),
        )

    def build_if_nonempty(values: Column) -> Column:
        return F.when(
            F.size(values) > 0,
            let(F.split(text, pattern), lambda g: build_matches(values, g)),
        )

    result = let(F.regexp_extract_all(text, F.lit(pattern), 0), build_if_nonempty)
    return F.coalesce(
        result if gate is None else F.when(gate, result),
        F.array().cast(_MATCHES_SCHEMA),
    )


def span(match: Column, kind: Column, base: Column, score: Column) -> Column:
    """Build a span struct. ``base`` marks spans selected by a fixed rule rather than by score."""
    return F.struct(
        match["start"].alias("start"),
        match["end"].alias("end"),
        kind.alias("kind"),
        base.alias("base"),
        score.cast("double").alias("score"),
    )


def sort_spans(spans: Column, key_fn: Callable[[Column], list[Column]]) -> Column:
    """Sort spans in ascending order of the keys returned by ``key_fn``."""

    def with_sort_keys(s: Column) -> Column:
        key_fields = [key.alias(f"key{i}") for i, key in enumerate(key_fn(s))]
        return F.struct(*key_fields, s.alias("span"))

    return F.sort_array(F.transform(spans, with_sort_keys))["span"]


def drop_nested_spans(spans: Column) -> Column:
    """Sort spans by start and drop scored spans nested in another. Base spans are always kept."""

    def filter_nested(sorted_spans: Column, max_ends: Column) -> Column:
        return F.filter(
            sorted_spans, lambda s, i: s["base"] | (s["end"] > _at(max_ends, i - 1))
        )

    by_start = sort_spans(
        spans, lambda s: [s["start"], -s["end"], ~s["base"], -s["score"]]
    )
    return let(
        by_start,
        lambda s: let(prefix_scan(s["end"], F.greatest), partial(filter_nested, s)),
    )


def replace_spans(
    text: Column, spans: Column, marker: Callable[[Column], Column]
) -> Column:
    """Replace each span with a marker, merging overlaps. Spans must be sorted by start."""

    def rebuild_text(chunks: Column, max_ends: Column) -> Column:
        # substring scans from the start of the string, so apply it only to the nearby chunks.
        def slice_text(start: Column, end: Column) -> Column:
            length = F.greatest(end - start, F.lit(0))
            offset = start % _CHUNK_CHARS
            first_chunk = (start / _CHUNK_CHARS).cast("int")
            n_chunks = (length / _CHUNK_CHARS).cast("int")
            chunk_text = F.array_join(
                F.slice(chunks, first_chunk + 1, n_chunks + 2), ""
            )
            return F.substring(chunk_text, offset + 1, length)

        def build_segment(s: Column, i: Column) -> Column:
            segment = F.concat(slice_text(_at(max_ends, i - 1), s["start"]), marker(s))
            return F.when(s["start"] >= _at(max_ends, i - 1), segment)

        suffix = slice_text(F.array_max(max_ends), F.length(text))
        return F.concat(F.array_join(F.transform(spans, build_segment), ""), suffix)

    chunks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_CHUNK_CHARS}}}+"), 0)
    max_ends = prefix_scan(spans["end"], F.greatest)
    rebuilt = let(chunks, lambda c: let(max_ends, lambda ends: rebuild_text(c, ends)))
    return F.when(F.size(spans) > 0, rebuilt).otherwise(text)


def redacted(text: Column, spans: Column) -> Column:
    """Return the text with each span replaced by ``[KIND]``."""
    return replace_spans(
        text, spans, lambda s: F.format_string("[%s]", ascii_upper(s["kind"]))
    )


def _at(values: Column, index: Column) -> Column:
    return F.coalesce(F.get(values, index), F.lit(0))
