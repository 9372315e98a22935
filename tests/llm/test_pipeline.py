"""End-to-end pipeline tests on a synthetic corpus with rows for each filtering stage to remove."""

import hashlib
import random
from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.texts import generate_text, words, write_corpus
from tests.support import collect_records

pytestmark = pytest.mark.usefixtures("tokenizer_dir")


def test_each_stage_removes_exactly_the_expected_rows(spark, tmp_path):
    rng = random.Random(1)
    clean_docs = [(n, generate_text(rng, rng.randrange(60, 400))) for n in range(120)]
    junk_docs = [(n, "### ".join(words(rng, 80)).upper()) for n in range(120, 160)]
    blank_docs = [(n, rng.choice([None, ""])) for n in range(160, 180)]
    benchmark_text = generate_text(rng, 30)
    long_text = generate_text(rng, 5000)
    removed_by_stage = {
        "quality": [*junk_docs, *blank_docs, (None, None)],
        "exact_dedup": [
            (200, clean_docs[0][1].replace("an", "AN", 1)),
            clean_docs[1],
            (None, clean_docs[2][1]),
        ],
        "near_dedup": [
            (300, clean_docs[3][1] + " end"),
            (301, clean_docs[3][1] + " other end"),
        ],
        "decontamination": [(400, f"{generate_text(rng, 100)} {benchmark_text}")],
    }
    retained_docs = [
        *clean_docs,
        (None, generate_text(rng, 100)),
        (4, generate_text(rng, 100)),
        (500, f"{long_text} {benchmark_text}"),
    ]
    rows = retained_docs + [
        row for stage_rows in removed_by_stage.values() for row in stage_rows
    ]
    data_dir = write_corpus(
        tmp_path,
        rows,
        [(n, int(n < 120), 0) for n in range(180)],
        [(1, benchmark_text)],
    )

    token_rows = collect_records(
        corpus_pipeline.run(spark, data_dir, str(tmp_path / "stages"))
    )
    expected = Counter(rows)
    columns = pq.read_schema(f"{data_dir}/documents.parquet").names
    for name, _ in corpus_pipeline.STAGES[:-1]:
        stage_output, expected = pq.read_table(
            tmp_path / "stages" / name
        ), expected - Counter(removed_by_stage[name])
        assert (
            Counter((row["doc_id"], row["text"]) for row in stage_output.to_pylist())
            == expected
        ), name
        assert stage_output.column_names == columns and set(
            stage_output["doc_key"].to_pylist()
        ) == {"doc_key"}
    digests = Counter(
        (doc_id, hashlib.sha256(text.encode()).hexdigest())
        for doc_id, text in retained_docs
    )
    assert (
        Counter((row["doc_id"], row["decoded_sha256"]) for row in token_rows) == digests
    )
    assert all(row["n_tokens"] == len(row["ids"]) > 0 for row in token_rows)


def test_empty_tables_pass_through_all_stages(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [])).isEmpty()
