"""Random-indexing word vectors and per-document pooling.

Every term has a fixed, sparse, random *index vector*. A term's vector is the sum of the index vectors of
its neighbours over the whole corpus, so terms that occur in similar contexts get similar vectors
(Kanerva, Kristoferson and Holst, 2000). Fitting takes one pass, and only partial sums are shuffled.

Each token maps to two terms: its word, hashed into a fixed number of slots, and its word shape, such as
"short, uppercase, ends in a symbol". Shapes generalise to words and languages absent from the labelled data.
"""

import itertools
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tremorsight.llm.batches import (
    TokenizedTexts,
    iter_batch_blocks,
    lengths_to_offsets,
    hash_words,
    mix64,
    prepare_workers,
    to_byte_buffer,
    matrix_to_list_array,
    split_words,
)
from tremorsight.llm.corpus import sanitize_text

# Character classes for word shapes. All other bytes, including lowercase letters and non-ASCII, are class 0.
_CHAR_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    ".,;:'\"()",
    "!#$%&*+-/<=>?@[\\]^_`{|}~",
)
_BYTE_TO_CLASS = np.array(
    [
        sum(i * (chr(byte) in chars) for i, chars in enumerate(_CHAR_CLASSES, 1))
        for byte in range(256)
    ]
)
_LENGTH_BIN_EDGES = (2, 4, 7, 20)
_SHAPE = (len(_CHAR_CLASSES) + 1,) * 3 + (len(_LENGTH_BIN_EDGES) + 1,)

DIMENSIONS = 32
WORD_SLOTS = (1 << 15) - int(np.prod(_SHAPE))
SLOTS = 1 << 15
# Feature group sizes: the mean word vector, the mean shape vector, and four text diversity and length statistics.
POOLED_GROUPS = (DIMENSIONS, DIMENSIONS, 1, 1, 1, 1)

_NUM_PARTS = 512
_TOKENS_PER_SUM = 1 << 16


def fit_vectors(docs: DataFrame) -> np.ndarray:
    """Fit a unit vector for each slot on all texts. The resulting matrix has a fixed size of 4 MB."""
    prepare_workers(docs.sparkSession)
    schema = "part BIGINT, sums ARRAY<BIGINT>"
    partial_sums = docs.select(sanitize_text().alias("text")).mapInArrow(
        _sum_neighbours, schema
    )
    totals = (
        partial_sums.groupBy("part").applyInArrow(_merge_partial_sums, schema).toArrow()
    )
    sums = np.zeros((_NUM_PARTS, SLOTS * DIMENSIONS // _NUM_PARTS))
    sums[totals["part"].to_numpy()] = (
        totals["sums"].combine_chunks().flatten().to_numpy().reshape(-1, sums.shape[1])
    )
    vectors = sums.reshape(SLOTS, DIMENSIONS)
    return (
        vectors / np.linalg.norm(vectors, axis=1, keepdims=True).clip(min=1)
    ).astype(np.float32)


def pool(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Return one feature row per text, pooled over all its tokens. Texts with no tokens get all zeros."""
    tokenized = split_words(texts)
    slots = _get_token_slots(tokenized)
    features = np.zeros((len(texts), sum(POOLED_GROUPS)))
    for row, (start, stop) in zip(
        features, itertools.pairwise(lengths_to_offsets(tokenized.lengths)), strict=True
    ):
        for chunk_start in range(start, stop, _TOKENS_PER_SUM):
            chunk_vectors = vectors.take(
                slots[:, chunk_start : min(chunk_start + _TOKENS_PER_SUM, stop)], axis=0
            )
            row[:-4] += np.einsum("ktd->kd", chunk_vectors).ravel()
        token_ids = tokenized.index[start:stop]
        sorted_ids = np.sort(token_ids)
        row[-4:-2] = np.count_nonzero(
            token_ids[1:] == token_ids[:-1]
        ), np.count_nonzero(sorted_ids[1:] == sorted_ids[:-1])
    features /= tokenized.lengths.clip(min=1)[:, None]
    features[:, -2] = np.linalg.norm(features[:, :DIMENSIONS], axis=1)
    features[:, -1] = np.log1p(tokenized.lengths)
    return features


def build_index_vectors() -> np.ndarray:
    """Return the +1 and -1 dimensions of each slot's index vector, for the left and right contexts."""
    hashes = mix64(np.arange(4 * SLOTS, dtype=np.uint64)).reshape(
        2, 2, SLOTS
    ) >> np.uint64(32)
    positive_dims = hashes[:, 0] % DIMENSIONS
    negative_dims = (positive_dims + 1 + hashes[:, 1] % (DIMENSIONS - 1)) % DIMENSIONS
    return np.stack([positive_dims, negative_dims], axis=1).astype(np.uint8)


def _get_token_slots(tokenized: TokenizedTexts) -> np.ndarray:
    """Return a two-row array with the word slot and the shape slot of each token."""
    data, offsets = to_byte_buffer(tokenized.distinct)
    classes = np.append(_BYTE_TO_CLASS[data], 0)
    first = offsets[:-1]
    last = offsets[1:] - 1
    length_bins = np.searchsorted(_LENGTH_BIN_EDGES, np.diff(offsets), "right")
    shape_ids = np.ravel_multi_index(
        (
            classes[first],
            classes[np.minimum(first + 1, last)],
            classes[last],
            length_bins,
        ),
        _SHAPE,
    )
    word_slots = (hash_words(tokenized.distinct) % WORD_SLOTS).view(np.int64)
    return np.stack([word_slots, WORD_SLOTS + shape_ids]).take(tokenized.index, axis=1)


def _sum_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums, (left_vectors, right_vectors) = (
        np.zeros(SLOTS * DIMENSIONS, np.int64),
        build_index_vectors(),
    )
    for block in iter_batch_blocks(batches):
        tokenized = split_words(block["text"])
        same_text = np.ones(len(tokenized.index) + 1, bool)
        same_text[lengths_to_offsets(tokenized.lengths)] = False
        for slots in _get_token_slots(tokenized):
            left = slots[:-1][same_text[1:-1]]
            right = slots[1:][same_text[1:-1]]
            for target, neighbour, (positive_dims, negative_dims) in (
                (right, left, left_vectors),
                (left, right, right_vectors),
            ):
                row_offsets = target * DIMENSIONS
                np.add.at(sums, row_offsets + positive_dims[neighbour], 1)
                np.add.at(sums, row_offsets + negative_dims[neighbour], -1)
    parts = sums.reshape(_NUM_PARTS, -1)
    nonzero_part_ids = np.flatnonzero(parts.any(axis=1))
    yield pa.record_batch(
        {
            "part": nonzero_part_ids,
            "sums": matrix_to_list_array(parts[nonzero_part_ids]),
        }
    )


def _merge_partial_sums(
    key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    total = sum(
        batch["sums"].flatten().to_numpy().reshape(len(batch), -1).sum(axis=0)
        for batch in batches
    )
    yield pa.record_batch(
        {"part": [key[0].as_py()], "sums": matrix_to_list_array(total[None])}
    )
