"""Text spans as arrays of structs, using built-in Spark functions in time roughly linear in the text length.

A span has a ``kind``, a ``start`` and an exclusive ``end``, with offsets in code points. A finalized span also
records whether a fixed rule detected it (``by_rule``) and the ``score`` assigned by a model.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tremorsight.llm.expressions import let, part, prefix_scan

_CONTEXT_CHARS = 40


def find_matches(text: Column, pattern: str, kind: str) -> Column:
    """Return the leftmost non-overlapping matches, each with its ``value`` and ``before`` and ``after`` context.

    The pattern must not match an empty string. Offsets are derived from the lengths of the matches and gaps.
    """

    def build_spans(matches: Column, gaps: Column) -> Column:
        def build_span(end: Column, i: Column) -> Column:
            return F.struct(
                F.lit(kind).alias("kind"),
                (end - F.length(matches[i])).alias("start"),
                end.alias("end"),
                matches[i].alias("value"),
                F.right(gaps[i], F.lit(_CONTEXT_CHARS)).alias("before"),
                F.left(gaps[i + 1], F.lit(_CONTEXT_CHARS)).alias("after"),
            )

        segment_lengths = F.transform(
            matches, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return F.transform(prefix_scan(segment_lengths, lambda a, b: a + b), build_span)

    def locate_matches(matches: Column) -> Column:
        spans = let(F.split(text, pattern), lambda gaps: build_spans(matches, gaps))
        return F.when(F.size(matches) > 0, spans).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches)


def finalize_span(match: Column, by_rule: Column, score: Column) -> Column:
    """Convert a match to a finalized span, dropping the matched text."""
    span_fields = [match[name].alias(name) for name in ("kind", "start", "end")]
    return F.struct(
        *span_fields, by_rule.alias("by_rule"), score.cast("double").alias("score")
    )


def resolve_spans(spans: Column, kinds: Sequence[str]) -> Column:
    """Sort finalized spans by start, then by ``kinds`` order, dropping model spans contained in a rule span."""

    def drop_covered_spans(sorted_spans: Column) -> Column:
        max_rule_ends = prefix_scan(
            F.transform(
                sorted_spans,
                lambda span: F.when(span.by_rule, span["end"]).otherwise(0),
            ),
            F.greatest,
        )
        return let(
            max_rule_ends,
            lambda ends: F.filter(
                sorted_spans, lambda span, i: span.by_rule | (span["end"] > ends[i])
            ),
        )

    rules_first = _sorted_by_start(spans, lambda span: ~span.by_rule)
    return _sorted_by_start(
        let(rules_first, drop_covered_spans),
        lambda span: F.array_position(F.lit(list(kinds)), span.kind),
    )


def listed(spans: Column) -> Column:
    """Format spans as comma-separated ``kind:start:end`` entries."""
    return F.array_join(
        F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span["end"])
        ),
        ",",
    )


def redacted(text: Column, spans: Column) -> Column:
    """Replace each span in the text with ``[KIND]``. Spans must be sorted; overlapping spans share one placeholder."""

    def replace_spans(characters: Column, max_ends: Column) -> Column:
        def render_segment(span: Column, i: Column) -> Column:
            previous_end = F.coalesce(F.get(max_ends, i - 1), F.lit(0))
            gap_text = F.array_join(part(characters, previous_end, span.start), "")
            return F.when(
                span.start >= previous_end,
                F.concat(gap_text, F.lit("["), F.upper(span.kind), F.lit("]")),
            )

        suffix = F.substring(text, F.element_at(max_ends, -1) + 1, F.length(text))
        return F.concat(F.array_join(F.transform(spans, render_segment), ""), suffix)

    running_max_ends = prefix_scan(
        F.transform(spans, lambda span: span["end"]), F.greatest
    )
    redacted_text = let(
        F.split(text, ""),
        lambda characters: let(
            running_max_ends, lambda max_ends: replace_spans(characters, max_ends)
        ),
    )
    return F.when(F.size(spans) > 0, redacted_text).otherwise(text)


def _sorted_by_start(spans: Column, tie_break: Callable[[Column], Column]) -> Column:
    keyed_spans = F.transform(
        spans,
        lambda span: F.struct(
            span.start, tie_break(span).alias("tie"), span.alias("span")
        ),
    )
    return F.transform(F.sort_array(keyed_spans), lambda entry: entry.span)
