"""Tests for JSON document parsing. The malformed documents are synthetic."""

import pytest

from tests.support import evaluate
from tremorsight.functions.documents import parse_document, parse_leniently

SCHEMA = "items ARRAY<BIGINT>, name STRING"
VALID_JSON = '{"items": [1, 2], "other": {"a": "]}"}, "name": "x\\u00e9"}'


def parse(spark, parser, texts):
    return evaluate(spark, lambda text: parser(text, SCHEMA), "STRING", texts)


@pytest.mark.parametrize("parser", [parse_document, parse_leniently])
def test_parses_valid_document(spark, parser):
    expected = {"items": [1, 2], "name": "xé"}
    assert parse(spark, parser, [VALID_JSON, f"\n {VALID_JSON}\n", "{}"]) == [
        expected,
        expected,
        {"items": None, "name": None},
    ]


@pytest.mark.parametrize("parser", [parse_document, parse_leniently])
def test_malformed_document_returns_no_partial_result(spark, parser):
    truncated = [VALID_JSON[:length] for length in range(len(VALID_JSON))]
    trailing_content = [
        VALID_JSON + suffix
        for suffix in (
            "}",
            "]",
            "x",
            VALID_JSON,
            "," + VALID_JSON,
            ",",
            ',"more": 1',
            "]}",
        )
    ]
    invalid_json = [
        None,
        "<html></html>",
        "{'name': 'x'}",
        '{"other": NaN}',
        '{"name": "x",}',
        '{"other": 01}',
    ]
    non_objects = ["null", "7", f"[{VALID_JSON}]"]
    injections = [
        VALID_JSON + suffix
        for suffix in ('],"x":[1', '],"x":[{}', '],"closed":true}', ",{}]}", ',{"x":[1')
    ]
    assert not any(
        parse(
            spark,
            parser,
            [*truncated, *trailing_content, *invalid_json, *non_objects, *injections],
        )
    )


def test_field_type_mismatch_fails_only_strict_parsing(spark):
    text = '{"items": "none", "name": "x"}'
    assert parse(spark, parse_document, [text]) == [None]
    assert parse(spark, parse_leniently, [text]) == [{"items": None, "name": "x"}]
