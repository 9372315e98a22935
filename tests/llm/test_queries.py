"""Tests for every report on edge-case and empty tables, and against reference SQL where available."""

import random
from collections import Counter

import pytest

from tests.llm.texts import generate_text, run_sql, write_corpus
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    get_sample_dir,
    submit_test_cases,
)
from tremorsight.llm import queries, queries_sql

# Expected values in each report for a null or empty text.
EMPTY_TEXT_RESULTS = {
    "token_round_trip": {"n_tokens": 0},
    "lines_deduplicated": {"text": "", "n_lines": 0, "n_removed": 0},
    "quality_report": {},
    "exact_duplicate_report": {"keep_id": 2, "group_size": 3},
    "contamination_report": {"n_words": 0, "n_hit": 0, "contaminated": False},
    "secret_report": {"spans": ""},
    "near_duplicate_report": {"n_shingles": 0, "kept": True},
    "toxicity_report": {"toxic": False},
    "language_model_report": {"n_tokens": 1, "n_known": 1},
    "pii_report": {"spans": ""},
}
STATEMENTS = {
    "exact_duplicate_report": queries_sql.EXACT_DUPLICATE_GROUPS,
    "near_duplicate_report": queries_sql.NEAR_DUPLICATE_GROUPS,
    "contamination_report": queries_sql.EXACT_CONTAMINATION,
}
JVM_ONLY_QUERIES = {
    "lines_deduplicated",
    "exact_duplicate_report",
    "contamination_report",
    "secret_report",
    "pii_report",
}


def make_edge_case_documents():
    rng = random.Random(1)
    text = generate_text(rng, 80)
    long_text = "\n".join(generate_text(rng, 10) for _ in range(10_000))
    # Synthetic inputs that expose regex backtracking or recursion, and steps that are quadratic in the match count.
    pathological_texts = [
        "7" * 200_000,
        "a" * 200_000 + "@",
        "1 " * 50_000,
        "x@" + "y." * 50_000,
        "a@b.cc 1.1.1.1 " * 3000,
    ]
    id_edge_cases = [
        (None, None),
        (None, text),
        (None, "no id"),
        (3, text),
        (3, text),
        (3, "same id"),
        (-(2**63), "\0"),
    ]
    return [
        (1, None),
        (2, ""),
        (4, " \n\t"),
        (5, long_text),
        (2**63 - 1, long_text + " x"),
        *id_edge_cases,
        *enumerate(pathological_texts, 10),
    ]


@pytest.fixture(scope="module")
def reports(request, spark, tmp_path_factory, tokenizer_dir):
    labels = [
        (3, 1, 0),
        (3, 0, 0),
        (4, 0, 0),
        (5, None, None),
        (None, 1, 1),
        (99, 1, 0),
        (10, 0, 1),
        (11, 1, 0),
    ]
    benchmark_items = [(None, "same id"), (1, None), (2, "1 " * 20), (2, "1 " * 20)]
    data_dirs = {
        "odd": write_corpus(
            tmp_path_factory.mktemp("odd"),
            make_edge_case_documents(),
            labels,
            benchmark_items,
        ),
        "empty": write_corpus(tmp_path_factory.mktemp("empty"), []),
    }

    def run_report(name, data):
        report_df = getattr(queries, name)(
            spark, data_dirs.get(data) or get_sample_dir(data)
        )
        return report_df, report_df.toArrow()

    return submit_test_cases(request, run_report)


@pytest.mark.parametrize("name", EMPTY_TEXT_RESULTS)
@pytest.mark.parametrize("data", ["odd"])
def test_each_edge_case_row_produces_one_valid_result(reports, name, data):
    report_df, actual = reports(name=name, data=data)
    rows = actual.to_pylist()
    assert Counter(row["doc_id"] for row in rows) == Counter(
        doc_id for doc_id, _ in make_edge_case_documents()
    )
    assert all(
        value is not None and value == value
        for row in rows
        for key, value in row.items()
        if key[-3:] != "_id"
    )
    null_row, empty_row = (
        next(row for row in rows if row["doc_id"] == doc_id) for doc_id in (1, 2)
    )
    assert EMPTY_TEXT_RESULTS[name].items() <= null_row.items()
    text_derived_columns = null_row.keys() - {
        "doc_id",
        "held_out",
        "kept",
        "component_id",
    }
    assert all(
        null_row[key] == pytest.approx(empty_row[key]) for key in text_derived_columns
    )
    if name in JVM_ONLY_QUERIES:
        assert not any(
            operator in get_physical_plan(report_df)
            for operator in ("Python", "Arrow", "Pandas", "NestedLoop", "Cartesian")
        )


@pytest.mark.parametrize("name", EMPTY_TEXT_RESULTS)
@pytest.mark.parametrize("data", ["empty"])
def test_empty_tables_produce_no_rows(reports, name, data):
    assert reports(name=name, data=data)[1].num_rows == 0


@pytest.mark.parametrize("name", STATEMENTS)
@pytest.mark.parametrize("data", ["sf0.01"])
def test_report_matches_reference_sql(reports, name, data):
    _, actual = reports(name=name, data=data)
    expected = run_sql(get_sample_dir(data), STATEMENTS[name])
    assert_same_rows(
        actual.select(
            [column for column in actual.column_names if column != "n_near_items"]
        ),
        expected,
    )
