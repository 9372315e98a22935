"""Secret detection using three regex rules and a randomness test for long tokens.

Two character-level Markov chains are trained on labelled samples, one on random strings and one on ordinary
identifiers. A token's score is the log-likelihood ratio of the first to the second, which detects keys in
formats that no rule covers. Training and scanning use built-in Spark functions.
"""

import math
import string
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremorsight.llm.corpus import sanitize_text
from tremorsight.llm.expressions import let, index_range
from tremorsight.llm.spans import finalize_span, find_matches, redacted, resolve_spans

KINDS = ("assign", "access", "hex", "random")

# Rule patterns: a credential assignment, an AWS access key id, and a long hexadecimal string.
ASSIGNMENT = r"""(?i)(?=[apst])(password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?([A-Za-z0-9+/_.=-]+)"""
MIN_ASSIGNED_LENGTH = 6
ACCESS_KEY = r"AKIA[A-Z0-9]{16,}"
HEXADECIMAL = r"[0-9a-f]{24,}+"

# The token alphabet. State 0 is the start state and also represents any character outside the alphabet.
_ALPHABET = string.ascii_letters + string.digits + "+/_-"
_NUM_STATES = len(_ALPHABET) + 1
_PSEUDO_COUNT = 0.5


@dataclass(frozen=True)
class SecretModel:
    """The log-probability ratio of each character transition in secrets versus identifiers."""

    log_ratios: tuple[float, ...]

    @classmethod
    def fit(cls, samples: DataFrame) -> Self:
        """Train both Markov chains on the ``token`` and ``is_secret`` columns, ignoring rows where either is null.

        Only the counts of the 67² transitions are collected. Unless both labels occur, every score is 0.
        """
        transitions = samples.select("token", "is_secret").dropna()
        transitions = transitions.select(
            F.col("is_secret").cast("boolean"),
            F.explode(_transition_ids(F.col("token"))).alias("step"),
        )
        counts = {
            (is_secret, transition): n
            for is_secret, transition, n in transitions.groupBy("is_secret", "step")
            .count()
            .collect()
        }
        if len({is_secret for is_secret, _ in counts}) < 2:
            return cls((0.0,) * _NUM_STATES**2)

        def estimate_log_probs(is_secret: bool) -> list[float]:
            smoothed = [
                counts.get((is_secret, transition), 0) + _PSEUDO_COUNT
                for transition in range(_NUM_STATES**2)
            ]
            totals = [
                sum(smoothed[state * _NUM_STATES : (state + 1) * _NUM_STATES])
                for state in range(_NUM_STATES)
            ]
            return [
                math.log(count / totals[transition // _NUM_STATES])
                for transition, count in enumerate(smoothed)
            ]

        return cls(
            tuple(
                secret - identifier
                for secret, identifier in zip(
                    estimate_log_probs(True), estimate_log_probs(False), strict=True
                )
            )
        )

    def log_likelihood_ratio(self, token: Column) -> Column:
        """Return the log-likelihood ratio in nats: positive for random-looking tokens, negative for identifier-like ones."""

        def sum_log_ratios(log_ratios: Column) -> Column:
            return F.aggregate(
                _transition_ids(token),
                F.lit(0.0),
                lambda acc, transition: acc + log_ratios[transition],
            )

        return let(
            F.split(F.lit(",".join(map(repr, self.log_ratios))), ",").cast(
                "array<double>"
            ),
            sum_log_ratios,
        )


def samples_from_corpus(
    docs: DataFrame, max_documents: int = 500, max_phrases: int = 20_000
) -> DataFrame:
    """Generate synthetic labelled samples from an unlabelled corpus, in the corpus's own languages.

    Up to ``max_phrases`` word trigrams are sampled from up to ``max_documents`` texts. Each yields one
    ordinary identifier, in a common naming convention, and one random string: its digest, in an
    encoding commonly used for keys.
    """
    sampled_ids = (
        docs.select("doc_id")
        .distinct()
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_documents)
        .toDF("drawn")
    )
    texts = docs.select("doc_id", "text").join(
        F.broadcast(sampled_ids), F.col("doc_id").eqNullSafe(F.col("drawn"))
    )
    trigrams = F.regexp_extract_all(
        sanitize_text(),
        F.lit(r"(?<!\p{L})[A-Za-z]++ [A-Za-z]++ [A-Za-z]++(?!\p{L})"),
        0,
    )
    phrases = (
        texts.select(F.explode(trigrams).alias("run"))
        .select(F.lower("run").alias("phrase"))
        .distinct()
    )
    phrase = F.col("phrase")
    phrase_hash = F.pmod(F.xxhash64("phrase"), F.lit(1 << 30))

    def join_words(words: Column, separator: str) -> Column:
        return F.replace(words, F.lit(" "), F.lit(separator))

    identifiers = [
        *(join_words(phrase, separator) for separator in ("", "_", "-", "/")),
        *(join_words(F.upper(phrase), separator) for separator in ("", "_")),
        *(join_words(F.initcap(phrase), separator) for separator in ("", "_", "-")),
        *(
            join_words(F.concat_ws(" ", phrase, phrase_hash % 2100), separator)
            for separator in ("", "_", "-", "/")
        ),
    ]
    digest = F.sha2(phrase, 256)
    base64 = F.rtrim(F.base64(F.unhex(digest)), F.lit("="))
    alphanumeric = F.translate(base64, "+/", "")
    secrets = [
        digest,
        F.upper(digest),
        base64,
        F.translate(base64, "+/", "-_"),
        alphanumeric,
        F.upper(alphanumeric),
    ]

    def build_sample(variants: list[Column], is_secret: bool) -> Column:
        return F.struct(
            F.array(*variants)[phrase_hash % len(variants)].alias("token"),
            F.lit(is_secret).alias("is_secret"),
        )

    sampled_phrases = phrases.orderBy(F.xxhash64("phrase")).limit(max_phrases)
    return sampled_phrases.select(
        F.inline(F.array(build_sample(identifiers, False), build_sample(secrets, True)))
    )


def scan_secrets(
    docs: DataFrame, model: SecretModel, min_length: int = 20, min_score: float = 12.0
) -> DataFrame:
    """Return ``doc_id``, the detected secret ``spans`` and the ``redacted`` text for each row, without a shuffle.

    Rule matches are always reported and may overlap. The model adds ``random`` spans for tokens that have at least
    ``min_length`` characters, contain a letter and score at least ``min_score``. Null or empty text has no spans,
    and long texts are never truncated. Null ids and duplicate rows are preserved, other columns are ignored,
    and empty input returns no rows.
    """

    def to_rule_span(match: Column) -> Column:
        return finalize_span(match, F.lit(True), F.lit(None))

    def to_model_span(match: Column) -> Column:
        return finalize_span(
            match,
            F.lit(False),
            model.log_likelihood_ratio(F.rtrim(match.value, F.lit("="))),
        )

    def has_min_value_length(match: Column) -> Column:
        return (
            F.length(F.regexp_extract(match.value, ASSIGNMENT, 2))
            >= MIN_ASSIGNED_LENGTH
        )

    def find_secret_spans(text: Column) -> Column:
        assignment_text = F.when(
            text.contains("=") | text.contains(":"), text
        ).otherwise("")
        assignments = F.filter(
            find_matches(assignment_text, ASSIGNMENT, "assign"), has_min_value_length
        )
        rule_matches = F.concat(
            assignments,
            find_matches(text, ACCESS_KEY, "access"),
            find_matches(text, HEXADECIMAL, "hex"),
        )
        tokens = find_matches(
            text, rf"(?<![\w+/-])[\w+/-]{{{min_length},}}+={{0,2}}", "random"
        )
        scored_spans = F.transform(
            F.filter(tokens, lambda token: token.value.rlike("[A-Za-z]")), to_model_span
        )
        random_spans = F.filter(scored_spans, lambda span: span.score >= min_score)
        return resolve_spans(
            F.concat(F.transform(rule_matches, to_rule_span), random_spans), KINDS
        )

    detections = docs.select(
        "doc_id", "text", let(sanitize_text(), find_secret_spans).alias("spans")
    )
    return detections.select(
        "doc_id", "spans", redacted(sanitize_text(), F.col("spans")).alias("redacted")
    )


def _transition_ids(token: Column) -> Column:
    """Return the id of each character transition in a token, beginning at the start state."""

    def encode_transitions(states: Column) -> Column:
        indices = index_range(F.lit(0), F.length(token))
        return F.transform(
            indices,
            lambda i: F.coalesce(F.get(states, i - 1), F.lit(0)) * _NUM_STATES
            + states[i],
        )

    return let(
        F.transform(
            F.split(token, ""), lambda character: F.instr(F.lit(_ALPHABET), character)
        ),
        encode_transitions,
    )
