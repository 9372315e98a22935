"""Arrow and NumPy helpers for processing batches within a Spark task."""

import itertools
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import SparkSession

from tremorsight.session import ship_library

# Bytes of text a task processes at a time, which bounds its memory use. A longer text gets its own block.
BLOCK_BYTES = 2 << 20

# Matches the seed of Spark's xxhash64, so ``hash_words`` results can be reproduced in SQL.
_SPARK_SEED = 42
_BATCH_LIMIT_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the Python workers, and cap Arrow batches at a few blocks if no limit is configured.

    By default Spark sends 10,000 rows per batch and holds them in both the JVM and Python, outside managed memory.
    """
    ship_library(spark)
    if spark.conf.get(_BATCH_LIMIT_SETTING, None) is None:
        spark.conf.set(_BATCH_LIMIT_SETTING, str(7 * BLOCK_BYTES // 2))


class TokenizedTexts(NamedTuple):
    """A dictionary-encoded block of texts: the vocabulary, each token's index into it, and the token count per text."""

    distinct: pa.Array
    index: np.ndarray
    lengths: np.ndarray


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts on ASCII whitespace."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    encoded = tokens.dictionary_encode()
    lengths = np.diff(
        lengths_to_offsets(is_word)[
            lengths_to_offsets(token_lists.value_lengths().to_numpy())
        ]
    )
    return TokenizedTexts(
        encoded.dictionary, encoded.indices.to_numpy()[is_word], lengths
    )


def hash_words(words: pa.Array) -> np.ndarray:
    """Compute an unsigned 64-bit xxHash of each string."""
    values = words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh64_intdigest, values, itertools.repeat(_SPARK_SEED)),
        np.uint64,
        len(values),
    )


def hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Split texts on ASCII whitespace and return each token's hash and the token count per text.

    This is several times faster than ``split_words`` when the token strings are not needed. Each token is read in
    8-byte chunks. Each chunk is hashed with its distance from the token's end, and the chunk hashes are summed.
    """
    data, offsets = to_byte_buffer(texts)
    in_word = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
    continues = np.zeros(len(data) + 1, bool)
    continues[1:-1] = in_word[1:] & in_word[:-1]
    continues[offsets] = False
    starts = np.flatnonzero(in_word & ~continues[:-1])
    ends = np.flatnonzero(in_word & ~continues[1:]) + 1
    n_chunks = (ends - starts + 7) >> 3
    chunk_offsets = lengths_to_offsets(n_chunks)
    byte_positions = np.repeat(starts - 8 * chunk_offsets[:-1], n_chunks) + np.arange(
        0, 8 * chunk_offsets[-1], 8
    )
    remaining_bytes = (np.repeat(ends, n_chunks) - byte_positions).view(np.uint64)
    chunks = np.ndarray(
        len(data), "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )[byte_positions]
    chunks <<= 64 - 8 * np.minimum(remaining_bytes, 8)
    prefix_sums = lengths_to_offsets(
        mix64(chunks ^ mix64(remaining_bytes)).view(np.int64)
    )
    return np.diff(prefix_sums[chunk_offsets]).view(np.uint64), np.diff(
        np.searchsorted(starts, offsets)
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit integers."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(factor)
    values ^= values >> np.uint64(31)
    return values


def hash_tuples(columns: Iterable[np.ndarray]) -> np.ndarray:
    """Compute a row-wise hash across equal-length arrays of 64-bit values. Column order affects the result."""
    hashes = np.uint64(0)
    for values in columns:
        hashes = mix64(values.view(np.uint64) ^ hashes)
    return hashes


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the end offset of the last segment."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given consecutive segment lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the offsets of a string array, which must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType
) -> pa.Array:
    """Build a large string or large binary array from bytes and offsets. Inverse of ``to_byte_buffer``."""
    return pa.Array.from_buffers(
        data_type, len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )


def iter_block_slices(
    row_sizes: np.ndarray, max_size: int = BLOCK_BYTES
) -> Iterator[slice]:
    """Yield consecutive row slices with a total size of at most ``max_size``. An oversized row gets its own slice."""
    offsets, start = lengths_to_offsets(row_sizes), 0
    while start < len(row_sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def iter_text_blocks(texts: pa.Array) -> Iterator[pa.Array]:
    """Split a text array into blocks of bounded byte size."""
    return (
        texts[row_slice]
        for row_slice in iter_block_slices(pc.binary_length(texts).to_numpy())
    )


def iter_batch_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches into blocks bounded by the byte size of their ``text`` column."""
    for batch in batches:
        yield from (
            batch[row_slice]
            for row_slice in iter_block_slices(
                pc.binary_length(batch["text"]).to_numpy()
            )
        )
