"""Tests for exact deduplication against in-memory grouping by normalized text."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.texts import ascii_lower, documents, generate_text
from tests.support import evaluate, collect_records
from tremorsight.llm import expressions
from tremorsight.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates


def test_ascii_lower_changes_only_ascii_letters(spark):
    texts = [
        "",
        "ABC xyz",
        "Été",
        "ÉTÉ",
        "straße STRASSE",
        "İI ıi",
        "ΟΔΟΣ A",
        "K K",
        "ǅ Ⅷ Ⓐ 𐐀 Z",
        "İ",
    ]
    assert evaluate(spark, expressions.ascii_lower, "STRING", texts) == list(
        map(ascii_lower, texts)
    )


@pytest.mark.parametrize(("keep", "ranges"), [("smallest", 1), ("largest", 23)])
def test_duplicate_groups_match_in_memory_grouping(spark, keep, ranges):
    rng = random.Random(1)
    text_pool = [None, "", " ", "a", "A", "a\0", "é", "É"]
    text_pool += [
        "the same start of a text " * 3 + generate_text(rng, 2) for _ in range(90)
    ]
    texts = [
        (
            rng.choice([str.upper, str.lower])("hot text")
            if n % 3
            else rng.choice(text_pool)
        )
        for n in range(900)
    ]
    groups = defaultdict(list)
    for doc_id, text in enumerate(texts, -5):
        groups[ascii_lower(text)].append(doc_id)

    select_id = min if keep == "smallest" else max
    expected = {
        doc_id: (select_id(ids), len(ids), doc_id == select_id(ids))
        for ids in groups.values()
        for doc_id in ids
    }
    actual = find_exact_duplicates(
        documents(spark, enumerate(texts, -5)), keep, ranges=ranges
    ).collect()
    assert {
        row.doc_id: (row.keep_id, row.group_size, row.kept) for row in actual
    } == expected and len(actual) == 900


def test_skewed_group_is_sorted_across_range_partitions(spark):
    docs_df = spark.range(6000).select(
        F.col("id").alias("doc_id"), F.expr("if(id % 3 = 0, string(id), 'hot') AS text")
    )
    result_df = find_exact_duplicates(docs_df, ranges=12)
    sorted_files = [
        path
        for path in result_df.inputFiles()
        if "is_first" in spark.read.parquet(path).columns
    ]
    assert (
        max(
            spark.read.parquet(*sorted_files)
            .groupBy("range")
            .count()
            .toArrow()["count"]
            .to_pylist()
        )
        < 1000
    )
    assert result_df.filter("kept AND group_size = 4000").count() == 1


def test_keeps_one_row_per_text_with_duplicate_rows_and_duplicate_or_null_ids(spark):
    rows = [
        (1, "a"),
        (1, "a"),
        (1, "A"),
        (None, "a"),
        (1, "b"),
        (None, "c"),
        (None, "c"),
        (2, None),
        (3, ""),
    ]
    deduplicated = collect_records(
        drop_exact_duplicates(
            documents(spark, rows).withColumn("doc_key", F.lit("mine"))
        )
    )
    assert Counter(
        (row["doc_id"], ascii_lower(row["text"]), row["doc_key"])
        for row in deduplicated
    ) == Counter(
        [(1, "a", "mine"), (1, "b", "mine"), (None, "c", "mine"), (2, "", "mine")]
    )
