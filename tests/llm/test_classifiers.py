"""Tests for the quality and toxicity classifiers on held-out labels. The junk text and insults are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.texts import documents, generate_text, words, write_corpus
from tests.support import assert_same_rows, collect_by_key, get_sample_dir
from tremorsight.frames import create_local_dataframe
from tremorsight.llm import random_indexing
from tremorsight.llm.batches import iter_block_slices, hash_words
from tremorsight.llm.fitting import sigmoid
from tremorsight.llm.ordinal import (
    SparseMatrix,
    fit_cumulative_link,
    level_probabilities,
)
from tremorsight.llm.quality import fit_temperature
from tremorsight.llm.queries import quality_report, toxicity_report
from tremorsight.llm.toxicity import ToxicityModel, score_toxicity


def held_out_with_labels(report_df, data_dir):
    labels = pq.read_table(f"{data_dir}/labels.parquet").to_pandas()
    return (
        report_df.where("held_out")
        .toArrow()
        .to_pandas()
        .merge(labels, on="doc_id", suffixes=("", "_label"))
    )


def test_blocks_respect_size_limit_and_isolate_oversized_texts():
    assert [
        (block.start, block.stop)
        for block in iter_block_slices(np.array([4, 0, 6, 1, 99, 0, 3]), 10)
    ] == [
        (0, 3),
        (3, 4),
        (4, 5),
        (5, 7),
    ]


def test_words_with_same_context_get_same_vector(spark):
    vectors = random_indexing.fit_vectors(
        documents(spark, enumerate(["a cat sleeps", "a dog sleeps", "buy gold now"]))
    )
    cat, dog, gold, unseen = vectors[
        hash_words(pa.array(["cat", "dog", "gold", "x"])) % random_indexing.WORD_SLOTS
    ]
    assert cat @ dog == pytest.approx(1) and abs(cat @ gold) < 0.6 and not unseen.any()


def test_pooling_averages_each_full_text_independently():
    vectors = np.random.default_rng(0).normal(
        size=(random_indexing.SLOTS, random_indexing.DIMENSIONS)
    )
    first, last, combined, empty = random_indexing.pool(
        pa.array(["a", "B!", "a " * 70_000 + "B! " * 70_000, " "]), vectors
    )
    assert (
        combined[:-4] == pytest.approx((first[:-4] + last[:-4]) / 2) and not empty.any()
    )


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    assert fit_temperature(
        3 * logits, 1.0 * (rng.random(20_000) < sigmoid(logits))
    ) == pytest.approx(3, rel=0.05)


def test_quality_model_predicts_held_out_labels(spark):
    predictions = held_out_with_labels(
        quality_report(spark, get_sample_dir("sf0.1")), get_sample_dir("sf0.1")
    )
    assert (predictions.predicted == predictions.quality).groupby(
        predictions.quality
    ).mean().min() > 0.97
    assert ((predictions.score - predictions.quality) ** 2).mean() < 0.01


def test_held_out_labels_do_not_leak_into_scores(spark, tmp_path_factory):
    rng = random.Random(1)
    docs = [
        (n, generate_text(rng, 40) if n % 3 else "$$$ ".join(words(rng, 40)).upper())
        for n in range(150)
    ]

    def run_report(flipped_ids):
        labels = [(n, int((n % 3 > 0) != (n in flipped_ids)), 0) for n in range(150)]
        return quality_report(
            spark, write_corpus(tmp_path_factory.mktemp("corpus"), docs, labels)
        ).toArrow()

    baseline = run_report(flipped_ids=())
    assert all(
        row["predicted"] == (row["doc_id"] % 3 > 0) for row in baseline.to_pylist()
    )
    assert_same_rows(
        run_report(
            flipped_ids=baseline.filter(baseline["held_out"])["doc_id"].to_pylist()
        ),
        baseline,
    )


def test_ordinal_regression_recovers_shared_weights_and_ordered_thresholds():
    rng = np.random.default_rng(0)
    weights = np.array([2.0, -1.0, 0.0, 0.5])
    thresholds = np.array([-1.0, 0.5, 3.0])
    features = rng.normal(size=(40_000, 4)) * (rng.random((40_000, 4)) < 0.5)
    levels = np.searchsorted(thresholds, features @ weights + rng.logistic(size=40_000))
    fitted = fit_cumulative_link(
        SparseMatrix(*features.nonzero(), features[features != 0]),
        4,
        levels,
        penalty=0.01,
    )
    assert np.concatenate(fitted) == pytest.approx(
        np.concatenate([weights, thresholds]), abs=0.06
    )
    assert level_probabilities(np.array([-1e9, 0.0, 1e9]), fitted[1]).sum(
        axis=1
    ) == pytest.approx(1)


def test_expected_severity_matches_four_grades_on_unseen_texts(spark):
    rng = random.Random(2)
    insults = [[], ["Twerp,"], ["GRUBLING!"], ["grubling", "vilespawn."]]
    grades = rng.choices(range(4), [5, 2, 2, 1], k=900)
    texts = [
        " ".join((words(rng, 40) + insults[grade] * 2) * rng.randint(1, 3))
        for grade in grades
    ]
    docs_df = documents(spark, enumerate(texts))
    labels_df = create_local_dataframe(
        spark, enumerate(grades[:700]), "doc_id INT, level INT"
    )
    model = ToxicityModel.fit(docs_df, labels_df, "level", max_entries=22_000)
    assert (
        model.grades.tolist() == [0, 1, 2, 3] and (np.diff(model.thresholds) > 0).all()
    )
    predictions = collect_by_key(
        score_toxicity(docs_df, model).where("doc_id >= 700"), "doc_id"
    )
    assert (
        np.mean(
            [
                abs(row["severity"] - grades[doc_id])
                for doc_id, row in predictions.items()
            ]
        )
        < 0.1
    )
    assert (
        np.mean([row["grade"] == grades[doc_id] for doc_id, row in predictions.items()])
        > 0.97
    )


def test_toxicity_model_predicts_held_out_labels(spark):
    predictions = held_out_with_labels(
        toxicity_report(spark, get_sample_dir("sf0.1")), get_sample_dir("sf0.1")
    )
    positive_rates = predictions.toxic.groupby(predictions.toxic_label).mean()
    assert positive_rates[0] < 0.01 and positive_rates[1] > 0.85
