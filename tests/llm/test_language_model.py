"""Tests for the Katz backoff model against a recursive in-memory reference implementation."""

import functools
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.texts import documents, generate_text, tokenize_on_whitespace
from tests.support import collect_records, submit_test_cases
from tremorsight.llm.batches import hash_tokens
from tremorsight.llm.katz import KatzModel, good_turing_discounts
from tremorsight.llm.lm_scoring import score_documents

START, END = "<s> ", "</s> "


def ngrams(text, order):
    tokens = [START] * (order - 1) + tokenize_on_whitespace(text) + [END]
    return [
        tuple(tokens[start : start + order]) for start in range(len(tokens) - order + 1)
    ]


def fit_reference_model(texts, order):
    """Fit a Katz backoff model and return a function mapping an n-gram to P(last word | history)."""
    counts = {
        n: Counter(gram for text in texts for gram in ngrams(text, n))
        for n in range(1, order + 1)
    }
    discounts = {n: good_turing_discounts(Counter(counts[n].values())) for n in counts}
    successors = defaultdict(dict)
    for n, grams in counts.items():
        for gram, count in grams.items():
            successors[gram[:-1]][gram[-1]] = count, count * discounts[n][min(count, 6)]

    @functools.cache
    def get_total_and_backoff(history):
        total, discounted = map(
            math.fsum, zip(*successors[history].values(), strict=True)
        )
        total += total == discounted
        if not history:
            return total, (1 - discounted / total) / (len(counts[1]) + 1)
        return total, (1 - discounted / total) / (
            1 - sum(probability((*history[1:], word)) for word in successors[history])
        )

    def probability(gram):
        history, word = gram[:-1], gram[-1]
        if history not in successors:
            return probability(gram[1:])
        total, backoff = get_total_and_backoff(history)
        if word in successors[history]:
            return successors[history][word][1] / total
        return backoff * (probability(gram[1:]) if history else 1)

    return probability


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(1)
    train_texts = (
        [generate_text(rng, rng.randrange(120)) for _ in range(300)]
        + ["Always the SAME"] * 8
        + [None, ""]
    )
    unseen_texts = [generate_text(rng, 60) for _ in range(30)] + [
        "always the other",
        "never seen É",
        " \n",
        "always " * 50,
    ]
    return train_texts, train_texts[::7] + unseen_texts


def test_token_hashes_are_equal_iff_tokens_are_equal():
    rng = random.Random(2)
    fragments = [
        "a",
        "b",
        "\0",
        "é",
        "abcdefgh",
        "hgfedcba",
        "\x1f",
        "\xa0",
        *" \t\n\v\f\r",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(5000)]
    hashes, lengths = hash_tokens(pa.array(["cut off", *texts])[1:])
    tokens = [word for text in texts for word in tokenize_on_whitespace(text)]
    assert lengths.tolist() == [len(tokenize_on_whitespace(text)) for text in texts]
    assert (
        len(set(tokens))
        == len(set(hashes))
        == len(set(zip(tokens, hashes, strict=True)))
    )


def test_mass_removed_by_discounting_equals_singleton_count():
    histogram = {1: 1000, 2: 300, 3: 140, 4: 80, 5: 50, 6: 35, 90: 2}
    discounts = good_turing_discounts(histogram)
    assert sum(
        (1 - discounts[count]) * count * histogram[count] for count in range(1, 7)
    ) == pytest.approx(1000)
    assert (
        discounts[1] == pytest.approx((0.6 - 0.21) / (1 - 0.21)) and discounts[6] == 1
    )


@pytest.mark.parametrize("histogram", [{}, {1: 9}, {2: 5, 4: 1}, {1: 2, 2: 50, 3: 40}])
def test_degenerate_histograms_are_not_discounted(histogram):
    assert np.all(good_turing_discounts(histogram) == 1)


@pytest.fixture(scope="module")
def scores(request, spark, tmp_path_factory, corpus):
    (train_texts, eval_texts), model_dir = corpus, tmp_path_factory.mktemp("models")

    def fit_and_score(order, head_rows):
        KatzModel.fit(
            documents(spark, enumerate(train_texts)),
            order,
            f"{model_dir}/{order}",
            head_rows,
        )
        model = KatzModel.load(spark, f"{model_dir}/{order}")
        return collect_records(
            score_documents(
                documents(spark, [*enumerate(eval_texts), (1, eval_texts[1])]), model
            )
        )

    return submit_test_cases(request, fit_and_score)


@pytest.mark.parametrize(("order", "head_rows"), [(1, 1 << 18), (2, 1 << 18), (3, 20)])
def test_scores_match_reference_model(scores, corpus, order, head_rows):
    (train_texts, eval_texts), actual = corpus, scores(order=order, head_rows=head_rows)
    assert len(actual) == len(eval_texts) + 1

    probability = fit_reference_model(train_texts, order)
    unigrams = Counter(g for text in train_texts for g in ngrams(text, 1))
    base_total = unigrams.total() + 0.5 * (len(unigrams) + 1)
    for row in actual:
        text = eval_texts[row["doc_id"]]
        counts = [unigrams[gram] for gram in ngrams(text, 1)]
        assert (row["n_tokens"], row["n_known"]) == (
            len(counts),
            np.count_nonzero(counts),
        )
        assert row["base_score"] == pytest.approx(
            sum(math.log10((c + 0.5) / base_total) for c in counts), abs=1e-6
        )
        assert row["score"] == pytest.approx(
            sum(math.log10(probability(g)) for g in ngrams(text, order)), abs=1e-6
        )


def test_stored_probabilities_sum_to_one_for_each_history(spark, corpus):
    model = KatzModel.fit(documents(spark, enumerate(corpus[0])), order=2, head_rows=50)
    unigram_probs = {
        row.w1: row.discounted / model.word_total for row in model.counts(1).collect()
    }
    assert sum(unigram_probs.values()) + (
        model.n_words + 1
    ) * model.unknown_probability == pytest.approx(1, abs=1e-12)
    assert (model.discounts(2)[1:3] < 1).all()

    bigrams = (
        model.counts(2)
        .toArrow()
        .to_pandas()
        .assign(alone=lambda pdf: pdf.w2.map(unigram_probs))
    )
    sums = (
        bigrams.groupby("w1")[["discounted", "alone"]]
        .sum()
        .join(model.histories(2).toPandas().set_index("w1"))
    )
    assert np.allclose(
        sums.discounted / sums.total + sums.backoff * (1 - sums.alone),
        1,
        rtol=0,
        atol=1e-12,
    )
    assert (sums.backoff > 0).all()
