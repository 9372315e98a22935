"""Toxicity scoring by ordinal regression on bag-of-words features."""

import string
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremorsight.llm.batches import (
    lengths_to_offsets,
    from_byte_buffer,
    hash_words,
    to_list_array,
    lengths_to_segment_ids,
    prepare_workers,
    to_byte_buffer,
    matrix_to_list_array,
    split_words,
    iter_text_blocks,
)
from tremorsight.llm.corpus import sample_labelled_documents, sanitize_text
from tremorsight.llm.ordinal import (
    SparseMatrix,
    fit_cumulative_link,
    level_probabilities,
)
from tremorsight.llm.storage import stored

_FEATURE_BITS = 31
_PUNCTUATION_TO_SPACE = np.array(
    [32 if chr(byte) in string.punctuation else byte for byte in range(256)], np.uint8
)

_MIN_Z_SCORE = 2.0
_PENALTY = 0.01


@dataclass(frozen=True)
class ToxicityModel:
    """Ordinal model: sorted hashes of the selected ``words``, their ``weights`` and ``thresholds`` between ``grades``."""

    words: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray
    grades: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        grade_col: str = "toxic",
        max_labelled: int = 20_000,
        max_entries: int = 4_000_000,
    ) -> Self:
        """Train on ``labels``, which has a ``doc_id`` and an integer ``grade_col`` (0 is harmless, higher is worse).

        Any number of grades is supported. The training sample has at most ``max_labelled`` whole documents, or
        fewer if their distinct word counts sum to more than ``max_entries``. Null grades are ignored, and the
        highest grade is used for duplicate ids. With only one grade in the sample, the model always predicts
        that grade; with none, it predicts 0.
        """
        prepare_workers(docs.sparkSession)

        @F.arrow_udf("array<struct<word: int, value: float>>")
        def extract_word_features(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [
                    _to_arrow_array(_extract_features(block), len(block))
                    for block in iter_text_blocks(texts)
                ]
            )

        labelled_docs = sample_labelled_documents(docs, labels, grade_col, max_labelled)
        deduplicated_docs = labelled_docs.groupBy("text").agg(
            F.min("draw").alias("draw"), F.max("label").cast("int").alias("grade")
        )
        sample = stored(
            deduplicated_docs.select(
                "draw", "grade", extract_word_features("text").alias("features")
            )
        )
        feature_counts = (
            sample.select("draw", F.size("features").alias("n"))
            .toArrow()
            .sort_by("draw")
        )
        draws_over_limit = feature_counts["draw"].to_numpy()[
            np.cumsum(feature_counts["n"].to_numpy()) > max_entries
        ]
        training_table = (
            (
                sample.filter(F.col("draw") < int(draws_over_limit[0]))
                if len(draws_over_limit)
                else sample
            )
            .toArrow()
            .sort_by("draw")
        )
        features = training_table["features"].combine_chunks()
        columns, values = (field.to_numpy() for field in features.flatten().flatten())
        rows = lengths_to_segment_ids(features.value_lengths().to_numpy())
        return cls.from_features(
            SparseMatrix(rows, columns, values), training_table["grade"].to_numpy()
        )

    @classmethod
    def from_features(cls, features: SparseMatrix, row_grades: np.ndarray) -> Self:
        """Fit the regression, regularizing a word less the higher its maximum z-score across thresholds.

        Few words are abusive, and a uniform penalty would spread their weight over the many other words.
        """
        grades, levels = np.unique(row_grades, return_inverse=True)
        if len(grades) < 2:
            return cls(
                np.zeros(0, np.int32),
                np.zeros(0),
                np.zeros(0),
                grades if len(grades) else np.zeros(1, int),
            )
        words, columns = np.unique(features.columns, return_inverse=True)
        norms = np.bincount(columns, features.values**2) ** 0.5

        def compute_z_scores(is_above: np.ndarray) -> np.ndarray:
            standardized_labels = (is_above - is_above.mean()) / is_above.std()
            return (
                np.abs(
                    np.bincount(
                        columns, features.values * standardized_labels[features.rows]
                    )
                )
                / norms
            )

        max_z_scores = np.max(
            [compute_z_scores(levels > level) for level in range(len(grades) - 1)],
            axis=0,
        )
        scales = (max_z_scores - _MIN_Z_SCORE).clip(min=0) * (np.bincount(columns) > 1)
        is_selected = scales[columns] > 0
        new_indices = np.cumsum(scales > 0) - 1
        scaled_features = SparseMatrix(
            features.rows[is_selected],
            new_indices[columns[is_selected]],
            (features.values * scales[columns])[is_selected],
        )
        weights, thresholds = fit_cumulative_link(
            scaled_features, np.count_nonzero(scales), levels, _PENALTY
        )
        return cls(words[scales > 0], weights * scales[scales > 0], thresholds, grades)

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of every grade for each text in a block."""
        rows, columns, values = _extract_features(texts, only=self.words)
        scores = np.bincount(
            rows,
            values * self.weights[np.searchsorted(self.words, columns)],
            len(texts),
        )
        return level_probabilities(scores, self.thresholds)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score the toxicity of each document without truncation or a shuffle.

    Returns ``doc_id``, the expected ``severity``, the median ``grade``, whether that is above 0 (``toxic``),
    and the ``probabilities`` in the order of the model's grades. Null or empty text has no words and scores
    the same as text with only harmless words. Null ids and duplicate rows are preserved, other columns
    are ignored, and empty input returns no rows.
    """
    prepare_workers(docs.sparkSession)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<severity: double, grade: int, probabilities: array<double>>")
    def predict_toxicity(texts: pa.Array) -> pa.Array:
        grades = broadcast_model.value.grades.astype(np.int32)
        probabilities = np.concatenate(
            [
                broadcast_model.value.probabilities(block)
                for block in iter_text_blocks(texts)
            ]
        )
        medians = grades[(probabilities.cumsum(axis=1) < 0.5).sum(axis=1)]
        fields = {
            "severity": probabilities @ grades,
            "grade": medians,
            "probabilities": matrix_to_list_array(probabilities),
        }
        return pa.record_batch(fields).to_struct_array()

    scores = docs.select(
        "doc_id", predict_toxicity(sanitize_text()).alias("graded")
    ).select("doc_id", "graded.*")
    return scores.select(
        "doc_id",
        "severity",
        "grade",
        (F.col("grade") > 0).alias("toxic"),
        "probabilities",
    )


def _extract_features(texts: pa.Array, only: np.ndarray | None = None) -> SparseMatrix:
    """Return the square root of each hashed lowercase word's term frequency, normalized by text length."""
    data, offsets = to_byte_buffer(texts)
    words = split_words(
        from_byte_buffer(_PUNCTUATION_TO_SPACE[data], offsets, pa.large_string())
    )
    hashes = (
        hash_words(pc.utf8_lower(words.distinct)) >> np.uint64(64 - _FEATURE_BITS)
    ).view(np.int64)
    selection = slice(None) if only is None else np.isin(hashes, only)[words.index]
    packed_keys = (
        lengths_to_segment_ids(words.lengths)[selection] << _FEATURE_BITS
        | hashes[words.index[selection]]
    )
    packed_keys, counts = np.unique(packed_keys, return_counts=True)
    rows, columns = np.divmod(packed_keys, 1 << _FEATURE_BITS)
    return SparseMatrix(
        rows,
        columns.astype(np.int32),
        np.sqrt(counts / words.lengths[rows]).astype(np.float32),
    )


def _to_arrow_array(features: SparseMatrix, n_rows: int) -> pa.Array:
    entries = pa.record_batch(
        {"word": features.columns, "value": features.values}
    ).to_struct_array()
    return to_list_array(
        entries, lengths_to_offsets(np.bincount(features.rows, minlength=n_rows))
    )
