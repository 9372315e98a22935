"""Document quality classifier: a two-layer network over pooled random-indexing vectors, with temperature scaling."""

from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorsight.llm.batches import (
    lengths_to_offsets,
    prepare_workers,
    matrix_to_list_array,
    iter_text_blocks,
)
from tremorsight.llm.corpus import sample_labelled_documents, sanitize_text
from tremorsight.llm.fitting import log_loss, minimise, sigmoid
from tremorsight.llm.random_indexing import POOLED_GROUPS, fit_vectors, pool

# Set below 0.5 because dropping a high-quality document costs more than keeping a low-quality one.
MIN_SCORE = 0.3

_HIDDEN_UNITS = 16
_WEIGHT_DECAY = 1.0
_CALIBRATION_STRIDE = 5


@dataclass(frozen=True)
class Network:
    """A binary classifier with standardised inputs, one hidden tanh layer and a temperature-scaled logit."""

    centre: np.ndarray
    scale: np.ndarray
    hidden: np.ndarray
    output: np.ndarray
    temperature: float = 1.0

    @classmethod
    def fit(cls, features: np.ndarray, targets: np.ndarray) -> Self:
        """Fit the weights on 80% of the rows and calibrate the temperature on the held-out 20%."""
        held_out = (
            np.arange(len(targets)) % _CALIBRATION_STRIDE == _CALIBRATION_STRIDE - 1
        )
        network = cls._fit_weights(features[~held_out], targets[~held_out])
        return replace(
            network,
            temperature=fit_temperature(
                network.logits(features[held_out]), targets[held_out]
            ),
        )

    def logits(self, features: np.ndarray) -> np.ndarray:
        """Return the uncalibrated log odds for each row."""
        return (
            _with_bias(
                np.tanh(_with_bias((features - self.centre) / self.scale) @ self.hidden)
            )
            @ self.output
        )

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of label 1 for each row."""
        return sigmoid(self.logits(features) / self.temperature)

    @classmethod
    def _fit_weights(cls, features: np.ndarray, targets: np.ndarray) -> Self:
        n_rows = max(len(targets), 1)
        hidden_shape = (features.shape[1] + 1, _HIDDEN_UNITS)
        centre = features.sum(axis=0) / n_rows
        # Use one scale per feature group; scaling each dimension separately would amplify the noise-only ones.
        variances = np.add.reduceat(
            ((features - centre) ** 2).sum(axis=0) / n_rows,
            lengths_to_offsets(POOLED_GROUPS)[:-1],
        )
        scale = np.repeat(
            np.sqrt(variances / np.sqrt(POOLED_GROUPS)), POOLED_GROUPS
        ).clip(min=0.01)
        inputs = _with_bias((features - centre) / scale)

        def unpack_weights(weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            return (
                weights[: -_HIDDEN_UNITS - 1].reshape(hidden_shape),
                weights[-_HIDDEN_UNITS - 1 :],
            )

        def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
            hidden_weights, output_weights = unpack_weights(weights)
            activations = np.tanh(inputs @ hidden_weights)
            logits = _with_bias(activations) @ output_weights
            errors = sigmoid(logits) - targets
            hidden_errors = np.outer(errors, output_weights[:-1]) * (1 - activations**2)
            gradient = np.append(
                inputs.T @ hidden_errors, errors @ _with_bias(activations)
            )
            l2_gradient = _WEIGHT_DECAY * weights
            return (
                log_loss(logits, targets).sum() + l2_gradient @ weights / 2,
                gradient + l2_gradient,
            )

        initial_weights = np.append(
            np.random.default_rng(0).normal(0, 0.1, hidden_shape),
            np.zeros(_HIDDEN_UNITS + 1),
        )
        return cls(
            centre,
            scale,
            *unpack_weights(minimise(objective, initial_weights, tolerance=1e-5)),
        )


@dataclass(frozen=True)
class QualityModel:
    """Corpus word vectors and the network that scores the document features pooled from them."""

    vectors: np.ndarray
    network: Network

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label_col: str = "quality",
        max_labelled: int = 10_000,
    ) -> Self:
        """Fit the vectors on all texts and the network on at most ``max_labelled`` labelled documents.

        ``labels`` contains ``doc_id`` and ``label_col``: 1 for high quality and 0 for low quality. Null labels
        are ignored, and the highest label is used when an id has several. With no labels, every score is 0.5.
        """
        vectors = fit_vectors(docs)
        broadcast_vectors = docs.sparkSession.sparkContext.broadcast(vectors)

        @F.arrow_udf("array<double>")
        def pool_features(texts: pa.Array) -> pa.Array:
            return matrix_to_list_array(
                np.concatenate(
                    [
                        pool(block, broadcast_vectors.value)
                        for block in iter_text_blocks(texts)
                    ]
                )
            )

        sample = sample_labelled_documents(docs, labels, label_col, max_labelled)
        table = sample.select(
            "draw", F.col("label").cast("int"), pool_features("text").alias("features")
        ).toArrow()
        table = table.sort_by("draw")
        features = (
            table["features"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, sum(POOLED_GROUPS))
        )
        return cls(
            vectors,
            Network.fit(features, (table["label"].to_numpy() > 0).astype(float)),
        )

    def score(self, spark: SparkSession, text: Column | str = "text") -> Column:
        """Return the probability that the full text is high quality. Null or empty text uses all-zero features."""
        prepare_workers(spark)
        broadcast_model = spark.sparkContext.broadcast(self)

        @F.arrow_udf("double")
        def quality_score(texts: pa.Array) -> pa.Array:
            features = np.concatenate(
                [
                    pool(block, broadcast_model.value.vectors)
                    for block in iter_text_blocks(texts)
                ]
            )
            return pa.array(broadcast_model.value.network.probabilities(features))

        return quality_score(sanitize_text(text))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id`` and the quality ``score`` for each row, computed from its text alone without a shuffle.

    Texts are never truncated, and null text is treated as empty. Null ids and duplicate rows are preserved,
    other columns are ignored, and empty input returns no rows.
    """
    return docs.select("doc_id", model.score(docs.sparkSession).alias("score"))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows that score at least ``min_score``, preserving all columns."""
    return docs.filter(model.score(docs.sparkSession) >= min_score)


def fit_temperature(logits: np.ndarray, targets: np.ndarray) -> float:
    """Return the temperature (logit divisor) that minimises log loss, or 1 for empty input.

    Targets are smoothed with one pseudo-count per class (Platt, 1999). Otherwise a network with no
    classification errors would get a temperature of 0.
    """
    n_positive = targets.sum()
    n_negative = (1 - targets).sum()
    smoothed_targets = np.where(
        targets > 0, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )

    def objective(log_temperature: np.ndarray) -> tuple[float, np.ndarray]:
        scaled_logits = logits * np.exp(-log_temperature)
        loss = (
            log_loss(scaled_logits, smoothed_targets).sum()
            + log_temperature[0] ** 2 / 2
        )
        return (
            loss,
            log_temperature
            - (sigmoid(scaled_logits) - smoothed_targets) @ scaled_logits,
        )

    return float(np.exp(minimise(objective, np.zeros(1))[0]))


def _with_bias(matrix: np.ndarray) -> np.ndarray:
    return np.column_stack([matrix, np.ones(len(matrix))])
