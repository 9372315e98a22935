"""Helpers for building synthetic test corpora."""

import itertools
import random
import re
import string
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tremorsight.frames import create_local_dataframe

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = (
    "an be cor da en fi gru ha is jo ka lu mé no or pa qui ro sü ta ul ve wo ña".split()
)
_VOCABULARY = [
    a + b + c for c in ["", *_SYLLABLES] for b in _SYLLABLES for a in _SYLLABLES
]
_ZIPF_CUM_WEIGHTS = list(
    itertools.accumulate(1 / rank for rank in range(3, len(_VOCABULARY) + 3))
)


def ascii_lower(text: str | None) -> str:
    """Lowercase ASCII letters only, treating None as an empty string."""
    return (text or "").translate(_LOWER)


def tokenize_on_whitespace(text: str | None) -> list[str]:
    """Lowercase ASCII letters and split the text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))


def words(rng: random.Random, n: int) -> list[str]:
    """Sample n synthetic words from a Zipf-like distribution."""
    return rng.choices(_VOCABULARY, cum_weights=_ZIPF_CUM_WEIGHTS, k=n)


def generate_text(rng: random.Random, n: int) -> str:
    """Generate a text of n space-separated synthetic words."""
    return " ".join(words(rng, n))


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a DataFrame from (doc_id, text) pairs."""
    return create_local_dataframe(spark, rows, "doc_id BIGINT, text STRING").coalesce(3)


def write_corpus(
    data_dir: Path,
    docs: Iterable[tuple],
    labels: Iterable[tuple] = (),
    benchmark_items: Iterable[tuple] = (),
) -> str:
    """Write the documents, labels and benchmark tables as Parquet and return the directory path.

    The documents table gets extra columns whose names collide with the operators' internal columns.
    """
    id_type, text_type = pa.int64(), pa.string()
    colliding_columns = [
        "doc_key",
        "score",
        "spans",
        "row",
        "key",
        "stays",
        "ids",
        "label",
        "count",
        "content",
        "bytes",
        "span",
    ]
    tables = {
        "documents": (
            docs,
            {
                "doc_id": id_type,
                "text": text_type,
                "lang": text_type,
                **dict.fromkeys(colliding_columns, text_type),
            },
        ),
        "labels": (
            labels,
            {"doc_id": id_type, "quality": pa.int32(), "toxic": pa.int32()},
        ),
        "benchmark": (benchmark_items, {"item_id": id_type, "text": text_type}),
    }
    for name, (rows, schema) in tables.items():
        records = [
            dict(zip(schema, [*row, None, *colliding_columns], strict=False))
            for row in rows
        ]
        pq.write_table(
            pa.Table.from_pylist(records, pa.schema(schema)),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the tables in a corpus directory."""
    with duckdb.connect() as connection:
        for name in ("documents", "labels", "benchmark"):
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return pa.table(connection.sql(statement))
