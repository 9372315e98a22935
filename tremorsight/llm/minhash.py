"""Shingle sets and one-permutation MinHash signatures for a block of texts."""

import itertools
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tremorsight.llm.batches import (
    lengths_to_offsets,
    hash_tuples,
    hash_words,
    mix64,
    lengths_to_segment_ids,
    split_words,
)

_EMPTY_BIN = np.iinfo(np.uint64).max


class ShingleSets(NamedTuple):
    """Each text's sorted, distinct shingle hashes, stored as one flat array with the size of each set."""

    hashes: np.ndarray
    sizes: np.ndarray

    def digests(self) -> np.ndarray:
        """Return a signed 64-bit hash of each set."""
        sets = (
            self.hashes[start:stop]
            for start, stop in itertools.pairwise(lengths_to_offsets(self.sizes))
        )
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, sets), np.uint64, len(self.sizes)
        ).view(np.int64)


def build_shingle_sets(texts: pa.Array, size: int) -> ShingleSets:
    """Build each text's set of ASCII-lowercased ``size``-word shingles. A shorter, non-empty text has one shingle."""
    words = split_words(pc.ascii_lower(texts))
    # Zero-pad each text so that shingles never cross into the next text and short texts need no special case.
    padded = np.zeros(len(words.index) + size * (len(texts) + 1), np.uint64)
    padded[
        np.arange(len(words.index)) + size * lengths_to_segment_ids(words.lengths)
    ] = hash_words(words.distinct)[words.index]
    shingles = hash_tuples(
        padded[offset : len(padded) - size + offset] for offset in range(size)
    )
    starts = lengths_to_offsets(words.lengths + size)[:-1]
    counts = np.maximum(words.lengths - size + 1, words.lengths > 0)
    sets = [
        _deduplicate_sorted(shingles[start : start + count])
        for start, count in zip(starts, counts, strict=True)
    ]
    return ShingleSets(
        np.concatenate(sets), np.fromiter(map(len, sets), np.int64, len(sets))
    )


def compute_signatures(sets: ShingleSets, n_bins: int) -> np.ndarray:
    """Compute a signature of ``n_bins`` minima per set. Bins match with probability equal to the Jaccard similarity.

    Each shingle is hashed once and assigned to one bin. An empty bin probes the others in a bin-specific
    random order, shared by all sets, and copies the first non-empty one (Shrivastava,
    "Optimal densification for fast and accurate minwise hashing", 2017).
    """
    minima = np.full(len(sets.sizes) * n_bins, _EMPTY_BIN)
    np.minimum.at(
        minima,
        lengths_to_segment_ids(sets.sizes) * n_bins
        + (sets.hashes % np.uint64(n_bins)).view(np.int64),
        sets.hashes >> 1,
    )
    signatures = minima.copy()
    empty_slots = np.flatnonzero(
        (minima == _EMPTY_BIN) & np.repeat(sets.sizes > 0, n_bins)
    )
    for attempt in itertools.count():
        if not len(empty_slots):
            break
        probes = (
            mix64(np.arange(attempt * n_bins, (attempt + 1) * n_bins, dtype=np.uint64))
            % n_bins
        ).view(np.int64)
        bin_indices = empty_slots % n_bins
        signatures[empty_slots] = minima[
            empty_slots - bin_indices + probes[bin_indices]
        ]
        empty_slots = empty_slots[signatures[empty_slots] == _EMPTY_BIN]
    return signatures.reshape(-1, n_bins)


def compute_lsh_buckets(sets: ShingleSets, bands: int, band_rows: int) -> np.ndarray:
    """Compute one LSH bucket per set and band: a signed hash of the band index and its ``band_rows`` minima."""
    banded = compute_signatures(sets, bands * band_rows).reshape(-1, band_rows)
    band_indices = np.tile(np.arange(bands), len(sets.sizes))
    return hash_tuples([band_indices, *banded.T]).view(np.int64).reshape(-1, bands)


def _deduplicate_sorted(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])
