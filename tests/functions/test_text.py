"""Tests for title, place and URL string functions. The malformed escape sequences are synthetic."""

import unicodedata
from urllib.parse import quote

import pytest

from tests.support import evaluate
from tremorsight.functions.text import (
    capitalise_ascii,
    compose_unicode,
    percent_decode,
    percent_encode,
    region_title,
    to_sql_literal,
    strip_white_space,
)


def test_percent_encode_matches_urllib_quote(spark):
    titles = [
        *map(chr, range(1, 256)),
        "a b*~",
        "%7E",
        "+",
        "Orrin_Vale_County,_Valdoria",
        "\U0001f30b",
        "",
    ]
    assert evaluate(spark, percent_encode, "STRING", titles) == [
        quote(title, safe="") for title in titles
    ]


def test_percent_decode_decodes_once_and_leaves_malformed_input_unchanged(spark):
    decoded = {
        "T%C3%a9hu": "Téhu",
        "%2541": "%41",
        "a+%2B": "a++",
        "%EF%BF%BD": "\ufffd",
        "\ufffd%41": "\ufffdA",
    }
    unchanged = [
        "100%",
        "%4",
        "%41%zz",
        "%FF",
        "%C3",
        "%ED%A0%80",
        "%C3%EF%BF%BD",
        "%+1",
        "%-1",
        "a+b",
    ]
    assert evaluate(spark, percent_decode, "STRING", [*decoded, *unchanged]) == [
        *decoded.values(),
        *unchanged,
    ]


def test_compose_unicode_matches_nfc_normalisation(spark):
    texts = [
        "plain",
        "Te\u0301hu",
        "\u212b",
        "\u1112\u1161\u11ab",
        "a\u0307\u0323",
        "\ufb01",
        "\U0001f30b",
    ]
    assert evaluate(spark, compose_unicode, "STRING", texts) == [
        unicodedata.normalize("NFC", text) for text in texts
    ]


def test_capitalises_only_leading_ascii_letter(spark):
    assert evaluate(spark, capitalise_ascii, "STRING", ["quake_a", "éa", "1a", ""]) == [
        "Quake_a",
        "éa",
        "1a",
        "",
    ]


def test_strips_only_leading_and_trailing_whitespace(spark):
    texts = ["\u3000\t a\xa0b \u2028", "\u200ba", " "]
    assert evaluate(spark, strip_white_space, "STRING", texts) == [
        "a\xa0b",
        "\u200ba",
        "",
    ]


def test_region_title_extracts_text_after_last_comma(spark):
    places = [
        "3 km N of Town, New Téhu",
        "A, B,  Two  gaps ",
        "Open Sea",
        "Town,",
        None,
    ]
    assert evaluate(spark, region_title, "STRING", places) == [
        "New_Téhu",
        "Two__gaps",
        "Open_Sea",
        "",
        None,
    ]


@pytest.mark.parametrize(
    "text", ["it's", "back\\slash\\", "${spark.app.name}", "' OR '1' = '1"]
)
def test_sql_literal_round_trips_special_characters(spark, text):
    assert spark.sql(f"SELECT {to_sql_literal(text)}").first()[0] == text
