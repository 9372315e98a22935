"""Tests for secret and PII detection. All keys, names, numbers and addresses are synthetic test data."""

import hashlib
import random
import re
import string

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.texts import documents, generate_text, words, write_corpus
from tests.support import collect_by_key, evaluate
from tremorsight.llm.pii import PiiModel, find_pii
from tremorsight.llm.queries import pii_report, secret_report
from tremorsight.llm.secret_scan import SecretModel, samples_from_corpus, scan_secrets
from tremorsight.llm.weak_supervision import LabelModel


def extract_digits(match):
    return [int(character) for character in match[0] if character in string.digits]


def is_card(match):
    luhn_digits = [
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(reversed(extract_digits(match)))
    ]
    return 12 <= len(luhn_digits) <= 19 and sum(luhn_digits) % 10 == 0


# Reference rules: each pairs a regex with a validator that its matches must pass.
SECRET_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 6,
    ),
    "access": (r"AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 20),
    "hex": (r"[0-9a-f]+", lambda match: len(match[0]) >= 24),
}
PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda match: True),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda match: max(map(int, match[0].split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 9 <= len(extract_digits(match)) <= 15,
    ),
}
SECRET_FRAGMENTS = [
    "token",
    "TOKEN=",
    "Api_Key: ",
    "apikey",
    "ſecret=",
    "AKIA",
    "Q7Q7Q7Q7",
    "0123456789ab",
]
SECRET_FRAGMENTS += "= '\"😀é\nfz"
PII_FRAGMENTS = [
    "a@b.c",
    "@x.y",
    "1.2",
    ".255",
    ".256",
    ".00000000001",
    "4111 1111 ",
    "0000",
    "+1 (017) ",
    *"+_.- 9😀é\n٣",
]


@pytest.mark.parametrize(
    ("report", "rules", "pieces"),
    [
        (secret_report, SECRET_RULES, SECRET_FRAGMENTS),
        (pii_report, PII_RULES, PII_FRAGMENTS),
    ],
)
def test_rule_based_spans_match_reference_regexes(
    spark, tmp_path, report, rules, pieces
):
    rng = random.Random(1)
    texts = [
        None,
        "",
        *(
            "".join(rng.choices(pieces, [len(p) ** 0.5 for p in pieces], k=40))
            for _ in range(1500)
        ),
    ]
    actual = collect_by_key(
        report(spark, write_corpus(tmp_path, enumerate(texts))), "doc_id"
    )
    assert all(sum(row[f"n_{kind}"] for row in actual.values()) > 10 for kind in rules)
    for doc_id, text in enumerate(texts):
        valid_matches = {
            kind: [*filter(validator, re.finditer(pattern, text or ""))]
            for kind, (pattern, validator) in rules.items()
        }
        sorted_matches = sorted(
            ((kind, match) for kind in rules for match in valid_matches[kind]),
            key=lambda span: span[1].start(),
        )
        spans, row = [
            f"{kind}:{match.start()}:{match.end()}" for kind, match in sorted_matches
        ], actual[doc_id]
        assert [row[f"n_{kind}"] for kind in rules] == list(
            map(len, valid_matches.values())
        ), text
        assert (
            row["base_sha256"] == hashlib.sha256(",".join(spans).encode()).hexdigest()
        ), text
        assert [span for span in row["spans"].split(",") if span in spans] == spans


@pytest.fixture(scope="module")
def secret_model(spark):
    rng = random.Random(2)
    return SecretModel.fit(
        samples_from_corpus(
            documents(spark, [(n, generate_text(rng, 500)) for n in range(100)])
        )
    )


def test_secret_model_distinguishes_unseen_random_strings_from_identifiers(
    spark, secret_model
):
    rng = random.Random(3)
    alphabets = [
        string.ascii_letters + string.digits,
        "0123456789ABCDEF",
        string.ascii_uppercase + "234567",
    ]
    keys = [
        "".join(rng.choices(rng.choice(alphabets), k=rng.randint(24, 48)))
        for _ in range(300)
    ]
    case_styles = [str.lower, str.upper, str.title]
    identifiers = [
        rng.choice(["", "_", "-"]).join(map(rng.choice(case_styles), words(rng, 6)))
        for _ in range(900)
    ]
    tokens = [*keys, *filter(str.isascii, identifiers)]
    scores = np.array(
        evaluate(spark, secret_model.log_likelihood_ratio, "STRING", tokens)
    )
    assert (scores[:300] >= 12).mean() > 0.98 and (scores[300:] >= 12).mean() < 0.01


def test_secret_model_detects_keys_missed_by_rules(spark, secret_model):
    expected = {
        "😀 use zK8qV2xW9mPf4LbT7cYh3RnJ= now": "😀 use [RANDOM] now",
        "token = 9f86d081884c7d659a2feaa0c55ad015, ok": "[ASSIGN], ok",
        "corda_enfi_gruha_kalu_nopa 12345678901234567890123": "corda_enfi_gruha_kalu_nopa 12345678901234567890123",
        None: "",
    }
    actual = collect_by_key(
        scan_secrets(documents(spark, enumerate(expected)), secret_model), "doc_id"
    )
    assert [actual[doc_id]["redacted"] for doc_id in range(4)] == list(
        expected.values()
    )
    assert [span["kind"] for span in actual[1]["spans"]] == ["assign", "hex"]


def test_label_model_recovers_reliabilities_without_labels_and_beats_majority_vote(
    spark,
):
    rng = np.random.default_rng(0)
    reliabilities = np.array([0.97, 0.85, 0.6, 0.6, 0.55])
    y_true = rng.choice([-1, 1], 20_000)
    votes = np.where(rng.random((20_000, 5)) < reliabilities, 1, -1) * y_true[:, None]
    votes *= rng.random((20_000, 5)) < 0.8
    features = np.where(
        (rng.random(20_000) < 0.75) == (y_true > 0), "likely", "unlikely"
    )
    examples_df = spark.createDataFrame(
        pa.table(
            {
                "votes": votes.tolist(),
                "features": features[:, None].tolist(),
                "y": y_true,
            }
        )
    )
    model = LabelModel.fit(examples_df, 5)
    assert model.reliabilities == pytest.approx(reliabilities, abs=0.02)
    assert model.weights["likely"] > 0.3 > -0.3 > model.weights["unlikely"]
    correct_df = examples_df.filter(
        (model.probability(F.col("votes"), F.col("features")) >= 0.5)
        == (F.col("y") > 0)
    )
    assert (
        correct_df.count() / 20_000
        > ((votes.sum(axis=1) >= 0) == (y_true > 0)).mean() + 0.05
    )


def test_pii_model_redacts_pii_and_ignores_hard_negatives(spark):
    expected_redactions = {
        "Yesterday Anna Weber came.": "Yesterday [NAME] came.",
        "Ask Dr. Zorblat Quuxley today": "Ask Dr. [NAME] today",
        "call me at (555) 010-4477 😀 or +1 (017) 555-7713": "call me at [PHONE] 😀 or [PHONE]",
        "SSN: 123-45-6789.": "SSN: [SSN].",
        "IBAN DE89 3704 0044 0532 0130 00 thanks": "IBAN [IBAN] thanks",
        "write to jo [at] example [dot] org": "write to [EMAIL]",
        "who lives at 12 Elm Street, upstairs": "who lives at [ADDRESS], upstairs",
        "noreply@example.com 10.0.0.1, 4111111111111111": "[EMAIL] [IP], [CARD]",
    }
    hard_negatives = [
        "the Apache License",
        "order 1234 5678 9012 3456",
        "version 300.1.2.3",
        "The The The",
        "Corda Enfi",
        "",
    ]
    hard_negatives += ["4111111111111112", "card 4111 1111 1111 1112"]
    texts = [*expected_redactions, *hard_negatives] * 20
    docs_df = documents(spark, enumerate(texts))
    model = PiiModel.fit(docs_df)
    assert len(model.reliabilities) == 6
    actual = {
        texts[row.doc_id]: row.redacted for row in find_pii(docs_df, model).collect()
    }
    assert actual == expected_redactions | {text: text for text in hard_negatives}
