"""Remove runs of lines that occur earlier in the corpus, using winnowing over line hashes.

A run is *long* if it has at least ``min_lines`` lines or ``min_words`` words. A *window* is a long run that
falls below that threshold without its first line, or without its last. Every line of a long run lies in
a window within that run, so two copies of a run select the same window minima as fingerprints, and no
duplicate is missed (Schleimer, Wilkerson and Aiken, "Winnowing", 2003).

Occurrences of a fingerprint are not compared pairwise, since a line may appear in a third of all
documents. Each is expanded in both directions to its windows, then matched only against the earliest
occurrence with the same window content. Overlapping windows together cover the whole repeated run.
"""

import functools
import operator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremorsight.llm.corpus import with_document_key, document_sort_key
from tremorsight.llm.expressions import let
from tremorsight.llm.storage import materialize_join_side, stored

_BLANKS = " \t\r\f\v"


def remove_repeated_lines(
    docs: DataFrame, min_lines: int = 3, min_words: int = 50
) -> DataFrame:
    """Remove every line in a long run that also starts at an earlier position in the corpus.

    Positions are ordered by document id, then line number, so repeats within a document are removed too. Lines
    are trimmed before comparison. Blank lines are preserved, and neither count towards nor interrupt a run.

    Output columns: ``doc_id``, the remaining ``text``, the original ``n_lines``, ``n_removed`` and
    ``removed_lines`` (zero-based line numbers). Null or empty text has no lines and is returned as an empty string.
    Duplicate rows are treated as one document, not as repeats of each other. Different texts with the same id are
    ordered by hash, and null ids sort last. Text is never truncated, other columns are ignored, and empty input
    returns no rows.
    """
    if min_lines < 1 or min_words < 1:
        raise ValueError("min_lines and min_words must be at least 1")
    keyed_docs = with_document_key(docs)
    fingerprints = stored(
        _winnow(
            _explode_lines_with_context(keyed_docs, min_lines, min_words),
            min_lines,
            min_words,
        )
    )
    repeated_lines = _find_repeated_windows(fingerprints).select(
        "doc_key", F.explode("lines").alias("line")
    )
    removed_by_doc = repeated_lines.groupBy("doc_key").agg(
        F.sort_array(F.collect_set("line")).alias("removed")
    )

    def rebuild_text(lines: Column) -> Column:
        kept_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), "removed"
        )
        return F.array_join(F.transform(kept_indices, lambda i: lines[i]), "\n")

    lines = F.split("text", "\n")
    removed_indices = F.coalesce("removed", F.array().cast("array<int>"))
    return keyed_docs.join(
        materialize_join_side(removed_by_doc), "doc_key", "left"
    ).select(
        "doc_id",
        F.when(F.col("removed").isNull(), F.col("text"))
        .otherwise(let(lines, rebuild_text))
        .alias("text"),
        F.when(F.col("text") == "", 0)
        .otherwise(F.size(lines))
        .cast("long")
        .alias("n_lines"),
        F.size(removed_indices).cast("long").alias("n_removed"),
        removed_indices.alias("removed_lines"),
    )


def _explode_lines_with_context(
    docs: DataFrame, min_lines: int, min_words: int
) -> DataFrame:
    """Return one row per non-blank line, with all the lines its windows could span in ``around``."""

    def to_line_struct(line: Column, line_number: Column) -> Column:
        n_words = F.size(F.split(line, r"\s+", min_words))
        line_struct = F.struct(
            line_number.alias("number"),
            F.xxhash64(line).alias("hash"),
            n_words.alias("n_words"),
        )
        return F.when(line != "", line_struct)

    def add_context(lines: Column) -> Column:
        offsets = range(1 - min_lines, min_lines)
        return F.transform(
            lines,
            lambda _, i: F.array(*[F.get(lines, i + offset) for offset in offsets]),
        )

    trimmed = F.transform(
        F.split("text", "\n"), lambda line: F.btrim(line, F.lit(_BLANKS))
    )
    lines = F.array_compact(F.transform(trimmed, to_line_struct))
    return docs.select(
        "doc_id", "doc_key", F.explode(let(lines, add_context)).alias("around")
    )


def _winnow(lines: DataFrame, min_lines: int, min_words: int) -> DataFrame:
    """Return the lines whose hash is the rightmost minimum of a window, each with the ``windows`` that selected it."""

    def get_line(offset: int) -> Column:
        return F.col("around")[min_lines - 1 + offset]

    def is_long(offsets: range) -> Column:
        if len(offsets) in (0, min_lines):
            return F.lit(len(offsets) > 0)
        return sum(get_line(offset)["n_words"] for offset in offsets) >= min_words

    def build_window(offsets: range) -> Column:
        line_hash = get_line(0)["hash"]
        conditions = [is_long(offsets), ~is_long(offsets[1:]) | ~is_long(offsets[:-1])]
        conditions += [
            (
                line_hash <= get_line(offset)["hash"]
                if offset < 0
                else line_hash < get_line(offset)["hash"]
            )
            for offset in offsets
            if offset
        ]
        content_hash = F.xxhash64(
            *[get_line(offset)["hash"] for offset in offsets]
        ).alias("content")
        line_numbers = F.array(
            *[get_line(offset)["number"] for offset in offsets]
        ).alias("lines")
        return F.when(
            functools.reduce(operator.and_, conditions),
            F.struct(content_hash, line_numbers),
        )

    spans = [
        range(-n_before, size - n_before)
        for size in range(1, min_lines + 1)
        for n_before in range(size)
    ]
    windows = F.array_compact(F.array(*map(build_window, spans))).alias("windows")
    candidates = lines.select(
        "doc_id", "doc_key", get_line(0)["hash"].alias("fingerprint"), windows
    )
    return candidates.filter(F.size("windows") > 0)


def _find_repeated_windows(fingerprints: DataFrame) -> DataFrame:
    """Return the windows whose content also starts at an earlier position."""
    repeated_fingerprints = (
        fingerprints.groupBy("fingerprint")
        .count()
        .filter(F.col("count") > 1)
        .select("fingerprint")
    )
    candidates = fingerprints.join(
        materialize_join_side(repeated_fingerprints), "fingerprint", "left_semi"
    )
    windows = candidates.select("doc_id", "doc_key", "fingerprint", F.inline("windows"))
    occurrences = windows.withColumn(
        "place",
        F.struct(
            document_sort_key().alias("document"), F.col("lines")[0].alias("line")
        ),
    )
    window_stats = occurrences.groupBy("fingerprint", "content").agg(
        F.min("place").alias("earliest"), F.count("*").alias("n")
    )
    first_occurrences = materialize_join_side(
        window_stats.filter(F.col("n") > 1).drop("n")
    )
    return occurrences.join(first_occurrences, ["fingerprint", "content"]).filter(
        F.col("place") > F.col("earliest")
    )
