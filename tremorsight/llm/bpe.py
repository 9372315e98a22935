"""Byte-level BPE: encode text to token ids with character offsets, and decode ids to bytes and text.

The ``tokenizers`` library merges characters, so each byte is first mapped to a printable character.
Decoding reverses that mapping. A token may contain only part of a multi-byte character, so the
bytes of all tokens are concatenated before they are decoded as UTF-8.
"""

import base64
import functools
import itertools
import json
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from tremorsight.llm.batches import (
    iter_block_slices,
    iter_batch_blocks,
    lengths_to_offsets,
    from_byte_buffer,
    to_list_array,
    prepare_workers,
    to_byte_buffer,
)
from tremorsight.llm.corpus import sanitize_text

# Byte-to-character mapping: printable Latin-1 bytes map to themselves, the rest to code points starting at U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_NON_PRINTABLE_BYTES = sorted(set(range(0x100)) - set(_PRINTABLE_BYTES))
_BYTE_TO_CHAR = {byte: byte for byte in _PRINTABLE_BYTES} | {
    byte: 0x100 + n for n, byte in enumerate(_NON_PRINTABLE_BYTES)
}
_CHAR_TO_BYTE = {char: byte for byte, char in _BYTE_TO_CHAR.items()}

# Patterns over hex-encoded UTF-8: leading continuation bytes, and a truncated trailing character.
_PARTIAL_UTF8_PREFIX = "^(?:[89AB].){0,3}"
_PARTIAL_UTF8_SUFFIX = "^(?:..)*?([CD].|E.(?:[89AB].)?|F[0-4](?:[89AB].){0,2})$"

_OUTPUT_TYPES = {
    **dict.fromkeys(["ids", "starts", "ends"], "ARRAY<INT>"),
    "packed": "BINARY",
    "decoded": "BINARY",
}

_CHUNKS_PER_CALL = 256
_MAX_CACHED_CHUNKS = 1 << 18
_IDS_PER_BLOCK = 1 << 20


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE model, serialised in the ``tokenizers`` JSON format.

    Text is pre-tokenized with that library's byte-level pattern: contractions, and runs of letters, digits,
    other symbols or whitespace. There are no special tokens; their strings are encoded as ordinary text.
    """

    definition: str = field(repr=False)

    @classmethod
    def load(cls, path: str | Path) -> Self:
        """Load a ``.json`` tokenizer, or a rank file with one base64 token and its rank per line."""
        path = Path(path)
        if path.suffix == ".json":
            return cls._of(Tokenizer.from_file(str(path)).model)
        lines = map(bytes.split, path.read_bytes().splitlines())
        return cls.from_ranks(
            {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}
        )

    @classmethod
    def from_ranks(cls, ranks: Mapping[bytes, int]) -> Self:
        """Build a model that always merges the adjacent pair whose concatenated bytes have the lowest rank."""
        if any(bytes([byte]) not in ranks for byte in range(0x100)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes"
            )
        last_merges = (
            _find_last_merge(token, ranks) for token in sorted(ranks, key=ranks.get)
        )
        merges = [
            tuple(map(_bytes_to_unicode, pair))
            for pair in last_merges
            if len(pair) == 2
        ]
        token_to_id = {_bytes_to_unicode(token): rank for token, rank in ranks.items()}
        return cls._of(models.BPE(token_to_id, merges, ignore_merges=True))

    @classmethod
    def _of(cls, model: models.Model) -> Self:
        tokenizer = Tokenizer(model)
        tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
        return cls(tokenizer.to_str())


def encode(
    docs: DataFrame, vocabulary: Vocabulary, outputs: Sequence[str] = ("ids",)
) -> DataFrame:
    """Tokenize each row without a shuffle, returning ``doc_id`` and the requested ``outputs``.

    * ``ids``: the token ids.
    * ``packed``: the ids as little-endian uint32 values, the format that trainers memory-map.
    * ``starts`` and ``ends``: each token's offsets in the text, in code points, end-exclusive. Tokens
      that share a character each span the whole character.
    * ``decoded``: the bytes that the ids decode to, for a round-trip check in the same pass.

    Null or empty text yields no tokens, and text is never truncated. Null ids and duplicate rows pass through,
    other columns are ignored, and empty input returns no rows.
    """
    schema = ", ".join(
        ["doc_id BIGINT", *(f"{name} {_OUTPUT_TYPES[name]}" for name in outputs)]
    )
    prepare_workers(docs.sparkSession)
    definition_bc = docs.sparkSession.sparkContext.broadcast(vocabulary.definition)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _get_codec(definition_bc.value)
        for block in iter_batch_blocks(batches):
            ids, row_offsets = codec.encode(block["text"])
            packed = from_byte_buffer(
                ids.astype("<i4", copy=False), 4 * row_offsets, pa.large_binary()
            ).cast(pa.binary())
            columns = {
                "doc_id": block["doc_id"],
                "ids": to_list_array(ids, row_offsets),
                "packed": packed,
            }
            if "starts" in outputs or "ends" in outputs:
                columns["starts"], columns["ends"] = (
                    to_list_array(positions, row_offsets)
                    for positions in codec.offsets(ids, row_offsets)
                )
            if "decoded" in outputs:
                columns["decoded"] = codec.decode(columns["ids"])
            yield pa.record_batch(columns).select(["doc_id", *outputs])

    return docs.select(
        F.col("doc_id").cast("long"), sanitize_text().alias("text")
    ).mapInArrow(encode_batches, schema)


def decode(tokens: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row's ``ids`` into ``bytes`` and ``text`` columns, overwriting any existing ones.

    A slice of a token sequence may start or end mid-character. Those partial bytes are returned in
    ``cut_start`` and ``cut_end`` so that adjacent slices can be concatenated; other invalid UTF-8 is
    replaced with U+FFFD. Null ids decode to no bytes, and an out-of-vocabulary id raises an error.
    """
    prepare_workers(tokens.sparkSession)
    definition_bc = tokens.sparkSession.sparkContext.broadcast(vocabulary.definition)

    @F.arrow_udf("binary")
    def to_bytes(ids: pa.Array) -> pa.Array:
        codec = _get_codec(definition_bc.value)
        slices = iter_block_slices(
            ids.value_lengths().fill_null(0).to_numpy(), _IDS_PER_BLOCK
        )
        return pa.chunked_array(
            [codec.decode(ids[rows]) for rows in slices], pa.binary()
        ).combine_chunks()

    partial_prefix = F.unhex(
        F.regexp_extract(F.hex(F.substring("bytes", 1, 3)), _PARTIAL_UTF8_PREFIX, 0)
    )
    partial_suffix = F.unhex(
        F.regexp_extract(F.hex(F.substring("bytes", -3, 3)), _PARTIAL_UTF8_SUFFIX, 1)
    )
    trimmed_length = F.length("bytes") - F.length("cut_start") - F.length("cut_end")
    text = F.make_valid_utf8(
        F.substring("bytes", F.length("cut_start") + 1, trimmed_length).cast("string")
    )
    with_bytes = tokens.withColumn("bytes", to_bytes("ids"))
    return with_bytes.withColumns(
        {"cut_start": partial_prefix, "cut_end": partial_suffix}
    ).withColumn("text", text)


def _bytes_to_unicode(token: bytes) -> str:
    return token.decode("latin-1").translate(_BYTE_TO_CHAR)


def _find_last_merge(token: bytes, ranks: Mapping[bytes, int]) -> list[bytes]:
    """Apply BPE merges to a token's bytes until two parts remain or no merge applies.

    A token's bytes merge in the same order in any context, so one merge rule per token is enough.
    """
    parts = [token[i : i + 1] for i in range(len(token))]
    while len(parts) > 2:
        candidates = [
            (ranks[a + b], i)
            for i, (a, b) in enumerate(itertools.pairwise(parts))
            if a + b in ranks
        ]
        if not candidates:
            break
        _, i = min(candidates)
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return parts


class _Codec:
    """Encoder and decoder for a vocabulary, local to one Python worker."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        id_to_token = {
            token_id: token
            for token, token_id in json.loads(definition)["model"]["vocab"].items()
        }
        tokens = [
            id_to_token.get(i, "").translate(_CHAR_TO_BYTE).encode("latin-1")
            for i in range(max(id_to_token) + 1)
        ]
        self._tokens = pa.array(tokens, pa.large_binary())
        data, token_offsets = to_byte_buffer(self._tokens)
        is_char_start = np.append((data & 0xC0) != 0x80, True)
        self._n_bytes = np.diff(token_offsets)
        self._n_characters = np.diff(
            lengths_to_offsets(is_char_start)[token_offsets]
        ).astype(np.int32)
        self._continues_character = ~is_char_start[token_offsets[:-1]]
        self._known_chunks = pa.array([], pa.large_string())
        self._known_ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all texts, and the offsets that delimit each text's ids."""
        data, text_offsets = to_byte_buffer(texts)
        chunk_offsets = _find_chunk_offsets(data, text_offsets)
        chunks = from_byte_buffer(
            data, chunk_offsets, pa.large_string()
        ).dictionary_encode()
        ids = self._ids_of(chunks.dictionary).take(chunks.indices)
        row_offsets = lengths_to_offsets(ids.value_lengths().to_numpy())[
            np.searchsorted(chunk_offsets, text_offsets)
        ]
        return ids.flatten().to_numpy(), row_offsets

    def offsets(
        self, ids: np.ndarray, row_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's start and exclusive end character offsets within its text."""
        char_offsets = lengths_to_offsets(self._n_characters[ids])
        ends = (
            char_offsets[1:]
            - np.repeat(char_offsets[row_offsets[:-1]], np.diff(row_offsets))
        ).astype(np.int32)
        return ends - self._n_characters[ids] - self._continues_character[ids], ends

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each array of token ids to bytes."""
        data, token_offsets = to_byte_buffer(
            self._tokens.take(ids.flatten()).fill_null(b"")
        )
        row_offsets = token_offsets[
            lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        ]
        return from_byte_buffer(data, row_offsets, pa.large_binary()).cast(pa.binary())

    def _ids_of(self, chunks: pa.Array) -> pa.Array:
        """Return token ids for distinct chunks. A worker caches the first chunks it sees, which cover common words."""
        indices = (
            pc.index_in(chunks, self._known_chunks).fill_null(-1).to_numpy().copy()
        )
        uncached = chunks.filter(indices < 0)
        indices[indices < 0] = len(self._known_chunks) + np.arange(len(uncached))
        ids = pa.concat_arrays([self._known_ids, self._tokenize(uncached)])
        if len(ids) <= _MAX_CACHED_CHUNKS and ids.nbytes <= 64 * _MAX_CACHED_CHUNKS:
            self._known_chunks, self._known_ids = (
                pa.concat_arrays([self._known_chunks, uncached]),
                ids,
            )
        return ids.take(indices)

    def _tokenize(self, chunks: pa.Array) -> pa.Array:
        ids: list[int] = []
        strings = chunks.to_numpy(zero_copy_only=False).tolist()
        for start in range(0, len(strings), _CHUNKS_PER_CALL):
            batch = strings[start : start + _CHUNKS_PER_CALL]
            ids += self._tokenizer.encode_batch_fast(
                [batch], is_pretokenized=True, add_special_tokens=False
            )[0].ids
        flat_ids = np.array(ids, np.int32)
        return to_list_array(
            flat_ids,
            np.searchsorted(
                lengths_to_offsets(self._n_bytes[flat_ids]), to_byte_buffer(chunks)[1]
            ),
        )


@functools.lru_cache(maxsize=2)
def _get_codec(definition: str) -> _Codec:
    return _Codec(definition)


def _find_chunk_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the offsets that split texts into chunks, mostly single words, that can be encoded independently.

    No match of the pre-tokenizer pattern crosses from non-whitespace into whitespace, so it is safe to
    split there. Visible ASCII and two-byte characters from U+00C0 upwards are never whitespace.
    """
    is_visible_char_end = (data > 0x20) & (data < 0x7F)
    is_visible_char_end[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_visible_char_end[:-1] & (
        (data[1:] == ord(" ")) | (data[1:] == ord("\n"))
    )
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
