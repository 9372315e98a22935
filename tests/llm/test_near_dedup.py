"""Tests for MinHash signatures and near-duplicate detection against all-pairs Jaccard similarity."""

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.texts import documents, generate_text, words, tokenize_on_whitespace
from tests.support import collect_by_key
from tremorsight.llm import near_dedup
from tremorsight.llm.minhash import build_shingle_sets, compute_signatures
from tremorsight.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)


def shingles(text, size):
    tokens = tokenize_on_whitespace(text)
    return {
        tuple(tokens[start : start + size])
        for start in range(max(len(tokens) - size + 1, bool(tokens)))
    }


def brute_force_groups(sets):
    group_ids = list(range(len(sets)))
    for a, b in itertools.combinations(range(len(sets)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted([group_ids[a], group_ids[b]])
            group_ids = [
                low if group_id == high else group_id for group_id in group_ids
            ]
    return group_ids


@pytest.mark.parametrize("n_common", [3, 30, 3000])
def test_signature_agreement_estimates_jaccard_similarity(n_common):
    pairs = [
        [f"{pair}-{word}" for word in range(n_common * 5 // 3)] for pair in range(60)
    ]
    texts = [
        " ".join(tokens)
        for pair in pairs
        for tokens in (pair[: -n_common // 3], pair[n_common // 3 :])
    ]
    signatures = compute_signatures(build_shingle_sets(pa.array(texts), 1), 160)
    assert (signatures[::2] == signatures[1::2]).mean() == pytest.approx(0.6, abs=0.02)
    assert not (signatures[:-2] == signatures[2:]).any()
    assert np.array_equal(
        compute_signatures(build_shingle_sets(pa.array(texts[7:8]), 1), 160)[0],
        signatures[7],
    )


@pytest.mark.parametrize(("session", "size"), [("spark", 5), ("shuffling", 1)])
def test_near_duplicate_groups_match_brute_force(request, session, size):
    rng = random.Random(size)
    texts = [
        None,
        "",
        " \n",
        "one",
        "ONE",
        "one two",
        "one\ttwo ",
        "É",
        "é",
        "a b c d",
        "a b c d e",
        "a b c d e f g",
    ]
    for length in (20, 60, 150, 150):
        variants = [words(rng, length)]
        for _ in range(50):
            variant = list(rng.choice(variants))
            for _ in range(rng.randrange(4 if size > 1 else length // 5)):
                start = rng.randrange(len(variant))
                variant[start : start + rng.randrange(3)] = words(rng, rng.randrange(3))
            variants.append(variant)
        texts += map(" ".join, rng.sample(variants, 40))
    shared_prefix = generate_text(rng, 80)
    texts += [
        f"{shared_prefix} {generate_text(rng, rng.randrange(1, 40))}" for _ in range(60)
    ]
    rng.shuffle(texts)

    shingle_sets = [shingles(text, size) for text in texts]
    docs_df = documents(request.getfixturevalue(session), enumerate(texts))
    actual = collect_by_key(
        find_near_duplicates(docs_df, SimilarityConfig(shingle_words=size)), "doc_id"
    )
    assert [actual[doc_id]["n_shingles"] for doc_id in range(len(texts))] == list(
        map(len, shingle_sets)
    )
    assert [
        actual[doc_id]["keep_id"] for doc_id in range(len(texts))
    ] == brute_force_groups(shingle_sets)


def test_finds_pair_missed_by_star_edges_without_comparing_all_bucket_pairs(
    spark, monkeypatch
):
    def confirmed_spy(edges, *args):
        n_compared.append(edges.count())
        return original_confirmed(edges, *args)

    n_compared = []
    original_confirmed = near_dedup._confirmed
    original_stars = near_dedup._stars
    monkeypatch.setattr(near_dedup, "_confirmed", confirmed_spy)
    monkeypatch.setattr(
        near_dedup, "_stars", lambda members: original_stars(members).limit(0)
    )
    rng = random.Random(3)
    shared_prefix = generate_text(rng, 100)
    texts = [f"{shared_prefix} {generate_text(rng, 20)}" for _ in range(400)]
    result_df = find_near_duplicates(
        documents(spark, enumerate([*texts, texts[7] + " more"]))
    )
    assert [
        (row.doc_id, row.keep_id)
        for row in result_df.filter("doc_id <> keep_id").collect()
    ] == [(400, 7)]
    assert n_compared == [0, 1]


def test_keeps_one_row_per_group_and_does_not_group_blank_texts(spark):
    text = generate_text(random.Random(4), 60)
    rows = [
        (5, text),
        (5, text),
        (None, f"{text} a"),
        (9, f"{text} b"),
        (5, "other"),
        (1, None),
        (2, ""),
        (3, " "),
    ]
    assert sorted(
        map(tuple, drop_near_duplicates(documents(spark, rows)).collect())
    ) == sorted([(1, None), (2, ""), (3, " "), (5, "other"), (5, text)])
