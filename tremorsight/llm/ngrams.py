"""N-gram counting over a corpus.

Text is ASCII-lowercased, split on ASCII whitespace and terminated with one end marker. Start markers pad the
beginning and serve only as history. The most frequent words use their rank as their *code*, which keeps tables
and shuffles small; all other words use a negative hash.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremorsight.llm import packets
from tremorsight.llm.batches import (
    iter_batch_blocks,
    lengths_to_offsets,
    hash_tokens,
    hash_tuples,
    lengths_to_segment_ids,
)

# Sentinel values that serve as the negative hashes of the start and end markers.
_START, _END = -1, -2

_SIGN_BIT = np.uint64(1 << 63)
_MAX_PENDING_WORDS = 1 << 19


@dataclass(frozen=True)
class HashLookup:
    """In-memory lookup table keyed by 64-bit hash: sorted arrays plus the start offset of each hash prefix."""

    keys: np.ndarray
    values: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, values: np.ndarray) -> Self:
        """Build a lookup table. A duplicate key resolves to an arbitrary one of its values."""
        sort_order = np.argsort(keys.view(np.uint64))
        n_bits = max(len(keys).bit_length(), 1)
        keys = np.append(keys.view(np.uint64)[sort_order], ~np.uint64(0))
        starts = np.searchsorted(
            keys, np.arange(1 << n_bits, dtype=np.uint64) << np.uint64(64 - n_bits)
        )
        return cls(keys, np.append(values[sort_order], 0), starts.astype(np.int32))

    def get(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each key's value (0 if missing) and a mask of the keys that were found."""
        keys = keys.view(np.uint64)
        positions = self.starts[
            keys >> np.uint64(65 - len(self.starts).bit_length())
        ].astype(np.int64)
        pending = np.flatnonzero(self.keys[positions] < keys)
        while len(pending):
            positions[pending] += 1
            pending = pending[self.keys[positions[pending]] < keys[pending]]
        found = (self.keys[positions] == keys) & (positions < len(self.keys) - 1)
        return self.values[positions] * found, found


def word_columns(order: int) -> list[str]:
    """Return the column names for an n-gram, from the first word to the predicted word."""
    return [f"w{position}" for position in range(1, order + 1)]


def encode_word_hashes(hashes: np.ndarray, ranks: HashLookup) -> np.ndarray:
    """Map negative word hashes to codes: the word's rank if it has one, otherwise the hash."""
    codes, is_ranked = ranks.get(hashes)
    return np.where(is_ranked, codes, hashes)


def extract_ngrams(
    texts: pa.Array, ranks: HashLookup, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the encoded n-gram ending at each token in a block, and the token count of each text."""
    hashes, n_words = _negative_token_hashes(texts)
    start_code, end_code = encode_word_hashes(np.array([_START, _END]), ranks)
    n_tokens = n_words + 1
    positions = np.arange(n_tokens.sum()) + (order - 1) * (
        lengths_to_segment_ids(n_tokens) + 1
    )
    last_tokens = lengths_to_offsets(n_tokens)[1:] - 1
    padded_codes = np.full(len(positions) + (order - 1) * len(texts), start_code)
    padded_codes[positions[last_tokens]] = end_code
    padded_codes[np.delete(positions, last_tokens)] = encode_word_hashes(hashes, ranks)
    return (
        np.stack([padded_codes[positions - lag] for lag in reversed(range(order))]),
        n_tokens,
    )


def count_words(texts: DataFrame) -> DataFrame:
    """Return the ``count`` of each token, keyed by its negative ``hash``."""

    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending = np.zeros((2, 0), np.int64)
        for block in iter_batch_blocks(batches):
            block_counts = np.unique(
                _negative_token_hashes(block["text"])[0], return_counts=True
            )
            pending = np.hstack([pending, block_counts, [[_END], [len(block)]]])
            if pending.shape[1] > _MAX_PENDING_WORDS:
                yield pa.record_batch(
                    list(packets.sum_by_key(pending)), ["hash", "count"]
                )
                pending = pending[:, :0]
        yield pa.record_batch(list(packets.sum_by_key(pending)), ["hash", "count"])

    partial_counts = texts.mapInArrow(
        compute_partial_counts, "hash BIGINT, count BIGINT"
    )
    return partial_counts.groupBy("hash").agg(F.sum("count").alias("count"))


def to_unigram_counts(word_counts: DataFrame, ranks: Broadcast) -> DataFrame:
    """Convert the output of ``count_words`` to a unigram table."""

    @F.arrow_udf("long")
    def encode(hashes: pa.Array) -> pa.Array:
        return pa.array(encode_word_hashes(hashes.to_numpy(), ranks.value))

    return word_counts.select(encode("hash").alias("w1"), "count", "hash")


def count_ngrams(
    texts: DataFrame, ranks: Broadcast, order: int, n_shards: int
) -> DataFrame:
    """Return the ``count`` of each n-gram, pre-aggregating per block so frequent n-grams do not skew the shuffle."""
    columns = [*word_columns(order), "count"]

    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in iter_batch_blocks(batches):
            ngrams, _ = extract_ngrams(block["text"], ranks.value, order)
            block_counts = packets.sum_by_key(
                np.vstack([ngrams, np.ones_like(ngrams[0])])
            )
            yield packets.pack(block_counts, hash_tuples(block_counts[:-1]), n_shards)

    def merge_partial_counts(
        received: packets.TaggedMatrices,
    ) -> Iterator[pa.RecordBatch]:
        counts = packets.sum_matrices_by_key(
            (matrix for _, matrix in received), len(columns)
        )
        yield from pa.table(
            list(counts.take(np.argsort(counts[0]), axis=1)), columns
        ).to_batches(1 << 16)

    schema = ", ".join(f"{name} BIGINT" for name in columns)
    return packets.exchange(
        texts.mapInArrow(compute_partial_counts, packets.SCHEMA),
        n_shards,
        merge_partial_counts,
        schema,
    )


def count_histogram(counts: DataFrame) -> dict[int, int]:
    """Collect the number of rows per ``count``. Counts that sum to N have fewer than sqrt(2N) distinct values."""
    return dict(counts.groupBy(F.col("count").alias("value")).count().collect())


def get_frequency_cutoff(histogram: Mapping[int, int], max_rows: int) -> int:
    """Return the lowest count threshold that at most ``max_rows`` rows meet."""
    for count in sorted(histogram, reverse=True):
        max_rows -= histogram[count]
        if max_rows < 0:
            return count + 1
    return 1


def _negative_token_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    hashes, n_words = hash_tokens(pc.ascii_lower(texts))
    return (hashes | _SIGN_BIT).view(np.int64), n_words
