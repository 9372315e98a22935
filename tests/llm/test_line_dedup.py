"""Tests for line-level deduplication against a brute-force comparison of all pairs of line positions."""

import random

import pytest

from tests.llm.texts import documents, generate_text
from tests.support import collect_by_key, collect_records
from tremorsight.llm.line_dedup import remove_repeated_lines


def brute_force_line_dedup(texts, min_lines, min_words):
    """Return each text's line numbers to remove: runs that repeat an earlier run and reach min_lines or min_words."""
    lines = [
        [(n, line.strip()) for n, line in enumerate(text.split("\n")) if line.strip()]
        for text in texts
    ]
    positions = [
        (doc, start)
        for doc, doc_lines in enumerate(lines)
        for start in range(len(doc_lines))
    ]
    removed = [set() for _ in texts]
    for index, (doc, start) in enumerate(positions):
        for earlier_doc, earlier_start in positions[:index]:
            run = []
            for current_line, earlier_line in zip(
                lines[doc][start:], lines[earlier_doc][earlier_start:], strict=False
            ):
                if current_line[1] != earlier_line[1]:
                    break
                run.append(current_line)
            if (
                len(run) >= min_lines
                or sum(len(line.split()) for _, line in run) >= min_words
            ):
                removed[doc].update(line_number for line_number, _ in run)
    return removed


@pytest.mark.parametrize(("min_lines", "min_words"), [(3, 50), (4, 12), (1, 50)])
def test_removed_lines_match_brute_force(shuffling, min_lines, min_words):
    rng = random.Random(min_lines)
    line_pool = [generate_text(rng, n) for n in (1, 1, 2, 3, 5, 6, 11, 25, 49, 50)] + [
        "",
        " \t",
    ]
    line_pool += [*line_pool, *(f"{line} \r" for line in line_pool)]
    texts = ["\n".join(rng.choices(line_pool, k=rng.randrange(12))) for _ in range(70)]
    actual = collect_by_key(
        remove_repeated_lines(
            documents(shuffling, enumerate(texts)), min_lines, min_words
        ),
        "doc_id",
    )
    for doc_id, removed in enumerate(
        brute_force_line_dedup(texts, min_lines, min_words)
    ):
        expected_text = "\n".join(
            line for n, line in enumerate(texts[doc_id].split("\n")) if n not in removed
        )
        assert (actual[doc_id]["removed_lines"], actual[doc_id]["text"]) == (
            sorted(removed),
            expected_text,
        )


def test_detects_duplicate_run_whose_lines_first_occur_non_contiguously(spark):
    rows = [
        (1, "a\nx\nb\ny\nc"),
        (2, "a\nb\nc"),
        (2, "a\nb\nc"),
        (3, "own\na\nb\nc\nend"),
    ]
    rows += [(None, "a\nb\nc"), (4, None)]
    actual = [
        tuple(row.values())
        for row in collect_records(
            remove_repeated_lines(documents(spark, rows)).orderBy("doc_id")
        )
    ]
    assert actual == [
        (None, "", 3, 3, [0, 1, 2]),
        (1, "a\nx\nb\ny\nc", 5, 0, []),
        *[(2, "a\nb\nc", 3, 0, [])] * 2,
        (3, "own\nend", 5, 3, [1, 2, 3]),
        (4, "", 0, 0, []),
    ]
