"""Tests for phrase search and contamination detection against a brute-force scan."""

import random
import re

import pytest

from tests.llm.texts import ascii_lower, documents, generate_text, words
from tests.support import collect_by_key
from tremorsight.frames import create_local_dataframe
from tremorsight.llm.corpus import with_document_key
from tremorsight.llm.decontamination import detect_contamination, drop_contaminated
from tremorsight.llm.positional_index import PositionalIndex, extract_terms

BENCHMARK_SCHEMA = "item_id BIGINT, text STRING"


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def test_extract_terms_splits_only_on_ascii_separators_and_handles_long_terms(spark):
    code_points = [
        *range(0x180),
        0x2028,
        0x3000,
        0xD7FF,
        0xE000,
        0xFFFF,
        0x10000,
        0x10FFFF,
    ]
    text = " ".join(
        [*(f"a{chr(code_point)}b" for code_point in code_points), "aé😀" * 100_000]
    )
    docs_df = documents(spark, [(1, text)])
    assert docs_df.select(extract_terms(docs_df.text)).first()[0] == terms(text)


@pytest.mark.parametrize("session", ["spark", "shuffling"])
def test_contamination_hits_match_brute_force_scan(request, session):
    spark = request.getfixturevalue(session)
    rng = random.Random(1)
    long_items = [words(rng, n) for n in (12, 13, 14, 40)]
    items = [
        *map(" ".join, long_items),
        " ".join(long_items[3][5:25]),
        "la " * 15,
        "Solo",
        "É_2",
        None,
        "",
        "?!",
    ]
    texts = [
        None,
        "",
        "...",
        "solo",
        "LA, " * 12,
        "la " * 40,
        "é 2",
        "É-2 😀",
        " ".join(reversed(long_items[1])),
    ]
    for _ in range(80):
        item = rng.choice(long_items)
        start = rng.choice([0, 0, 1, 9])
        passage = rng.choice([" ", ", ", "\n"]).join(
            item[start : start + rng.choice([12, 13, 20, 40])]
        )
        texts.append(
            f"{generate_text(rng, rng.choice([0, 5, 300]))} {rng.choice([str, str.title])(passage)}!"
        )

    benchmark_df = create_local_dataframe(spark, enumerate(items), BENCHMARK_SCHEMA)
    actual = collect_by_key(
        detect_contamination(documents(spark, enumerate(texts)), benchmark_df), "doc_id"
    )
    for doc_id, tokens in enumerate(map(terms, texts)):
        occurrences = [
            (item_id, range(start, start + len(ngram)))
            for item_id, item in enumerate(map(terms, items))
            for ngram in (
                item[offset : offset + 13]
                for offset in range(max(len(item) - 12, bool(item)))
            )
            for start in range(len(tokens))
            if tokens[start : start + len(ngram)] == ngram
        ]
        hits = sorted(
            {position for _, positions in occurrences for position in positions}
        )
        expected = (
            len(tokens),
            hits,
            sorted(dict(occurrences)),
            bool(hits) and 20 * len(hits) >= len(tokens),
        )
        assert (
            tuple(
                actual[doc_id][name]
                for name in ("n_words", "hit_positions", "items", "contaminated")
            )
            == expected
        )


def test_saved_index_finds_exact_and_approximate_phrase_matches(spark, tmp_path):
    texts = [
        "the red fox ran",
        "so the red old fox ran",
        "the red very old fox ran",
        "the red red ran ran",
        "ran",
    ]
    docs_df = documents(spark, enumerate(texts))
    PositionalIndex.build(docs_df, path=str(tmp_path / "index"))
    phrases = [
        (1, ["the", "red", "fox", "ran"]),
        (2, ["very"]),
        (3, ["the", "wolf"]),
        (4, []),
    ]
    phrases = create_local_dataframe(
        spark, phrases, "phrase_id BIGINT, words ARRAY<STRING>"
    )
    matches_df = (
        PositionalIndex.load(spark, str(tmp_path / "index"))
        .search(phrases, slop=1)
        .join(with_document_key(docs_df), "doc_key")
    )
    assert sorted(
        map(
            tuple,
            matches_df.select("phrase_id", "doc_id", "start", "distance").collect(),
        )
    ) == [
        (1, 0, 0, 0),
        (1, 1, 2, 1),
        (2, 2, 2, 0),
    ]


def test_drops_documents_with_at_least_five_percent_contaminated_words(spark):
    rows = [
        (1, "leak " + "x " * 19),
        (2, "leak " + "x " * 20),
        (1, "clean"),
        (None, "leak"),
        (None, "leak"),
        (3, None),
    ]
    clean_df = drop_contaminated(
        documents(spark, rows),
        create_local_dataframe(
            spark, [(None, "Leak"), (None, "leak.")], BENCHMARK_SCHEMA
        ),
    )
    assert sorted(map(tuple, clean_df.collect())) == [rows[2], rows[1], rows[5]]
