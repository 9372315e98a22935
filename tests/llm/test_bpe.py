"""Tests for BPE encoding against reference tokenizers, and for round-trip decoding."""

import base64
import random

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from tests.llm.texts import documents, generate_text
from tests.support import collect_by_key, get_physical_plan, collect_records
from tremorsight.frames import create_local_dataframe
from tremorsight.llm import bpe
from tremorsight.llm.queries import RANK_FILE, load_multilingual_vocabulary

# Pre-tokenization pattern that byte-level BPE applies before merging.
PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    spaces = " \n\t\r\x0b\x1c\x00\x85\xa0\u2028\u3000   "
    fragments = [
        *spaces,
        *"aZé\u07ffßж中😀𝔘٣7!'\u0301\ufeff",
        "'s",
        "'ll",
        "the",
        "aaaa",
    ]
    fuzz_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(1500)
    ]
    unicode_texts = [
        "".join(chr(rng.randrange(0xD800)) + rng.choice(["", " "]) for _ in range(40))
        for _ in range(100)
    ]
    return [
        None,
        "",
        " ",
        "<|endoftext|>",
        "a" * 5000,
        " " * 700 + "x",
        generate_text(rng, 30_000),
        *fuzz_texts,
        *unicode_texts,
    ]


def test_token_ids_match_tiktoken_and_round_trip(spark, tokenizer_dir, texts):
    lines = map(bytes.split, (tokenizer_dir / RANK_FILE).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    reference = tiktoken.Encoding(
        "test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    vocabulary = load_multilingual_vocabulary()
    tokens_df = bpe.encode(
        documents(spark, enumerate(texts)), vocabulary, ["ids", "packed", "decoded"]
    )
    assert "Exchange" not in get_physical_plan(tokens_df)
    actual = collect_by_key(bpe.decode(tokens_df, vocabulary), "doc_id")
    for doc_id, text in enumerate(text or "" for text in texts):
        ids = reference.encode_ordinary(text)
        expected = {
            "ids": ids,
            "bytes": text.encode(),
            "text": text,
            "packed": np.array(ids, "<u4").tobytes(),
        }
        assert actual[doc_id] == dict(
            expected, doc_id=doc_id, decoded=text.encode(), cut_start=b"", cut_end=b""
        )


def test_offsets_match_huggingface_tokenizer_on_full_texts(spark, tokenizer_dir, texts):
    path = tokenizer_dir / "byte_bpe_50k.json"
    reference = Tokenizer.from_file(str(path))
    reference.encode_special_tokens, reference.post_processor = True, None
    tokens_df = bpe.encode(
        documents(spark, enumerate(texts)),
        bpe.Vocabulary.load(path),
        ["ids", "starts", "ends"],
    )
    actual = collect_by_key(tokens_df, "doc_id")
    for doc_id, text in enumerate(texts):
        row = actual[doc_id]
        expected = reference.encode(text or "", add_special_tokens=False)
        assert (row["ids"], list(zip(row["starts"], row["ends"], strict=True))) == (
            expected.ids,
            expected.offsets,
        )


def test_decode_preserves_partial_utf8_bytes_at_slice_boundaries(spark):
    byte_vocabulary = bpe.Vocabulary.from_ranks(
        {bytes([byte]): byte for byte in range(256)}
    )
    text = "aé中😀z"
    ids = list(text.encode())
    slices = [
        part
        for split_at in range(len(ids) + 1)
        for part in (ids[:split_at], ids[split_at:])
    ]
    slices_df = create_local_dataframe(
        spark, enumerate([*slices, None, [97, None, 0xFF, 98]]), "n INT, ids ARRAY<INT>"
    )
    *slice_rows, null_row, invalid_row = collect_records(
        bpe.decode(slices_df.coalesce(1), byte_vocabulary).orderBy("n")
    )
    for left, right in zip(slice_rows[::2], slice_rows[1::2], strict=True):
        assert (
            left["text"]
            + (left["cut_end"] + right["cut_start"]).decode()
            + right["text"]
            == text
        )
    assert (null_row["text"], invalid_row["text"]) == ("", "a�b")


def test_vocabulary_must_cover_all_bytes():
    with pytest.raises(ValueError, match="256 bytes"):
        bpe.Vocabulary.from_ranks({b"a": 0})
