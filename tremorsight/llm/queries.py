"""Compact reports that apply each operator to the full ``documents`` table in a data directory.

Large outputs such as token ids and span lists are reported as SHA-256 digests so that runs are easy
to compare. Call the operators directly to get the full outputs.
"""

import functools
import os
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorsight.llm import bpe
from tremorsight.llm.corpus import in_fold, read, read_documents
from tremorsight.llm.decontamination import detect_contamination
from tremorsight.llm.exact_dedup import find_exact_duplicates
from tremorsight.llm.katz import KatzModel
from tremorsight.llm.line_dedup import remove_repeated_lines
from tremorsight.llm.lm_scoring import score_documents
from tremorsight.llm.near_dedup import SimilarityConfig, find_near_duplicates
from tremorsight.llm.pii import PiiModel, find_pii
from tremorsight.llm.quality import MIN_SCORE, QualityModel, score_quality
from tremorsight.llm.secret_scan import SecretModel, samples_from_corpus, scan_secrets
from tremorsight.llm.spans import listed
from tremorsight.llm.toxicity import ToxicityModel, score_toxicity

RANK_FILE = "byte_bpe_multi_50k.tiktoken"

# Folds held out of training for model evaluation. ``in_fold`` splits the ids into five folds.
CLASSIFIER_TEST_FOLD = 0
LANGUAGE_MODEL_TEST_FOLD = 1


def load_multilingual_vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    """Load the vocabulary from ``RANK_FILE``. The directory defaults to the ``TOKENIZER_DIR`` environment variable."""
    return _load_vocabulary(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / RANK_FILE
    )


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the classifier training labels, excluding the test fold."""
    return read(spark, data_dir, "labels").filter(~in_fold(CLASSIFIER_TEST_FOLD))


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each text and decode its token ids; the decoded bytes should match the original text."""
    docs = read_documents(spark, data_dir)
    vocabulary = load_multilingual_vocabulary(tokenizer_dir)
    return bpe.encode(docs, vocabulary, ["packed", "decoded"]).select(
        "doc_id",
        (F.length("packed") / 4).cast("long").alias("n_tokens"),
        F.sha2("packed", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def lines_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text with previously seen runs of three lines or fifty words removed."""
    return remove_repeated_lines(read_documents(spark, data_dir))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality score, its predicted class, and whether its label was held out of training."""
    docs = read_documents(spark, data_dir)
    scores = score_quality(
        docs, QualityModel.fit(docs, read_training_labels(spark, data_dir))
    )
    predicted = (F.col("score") >= MIN_SCORE).cast("int").alias("predicted")
    return scores.select(
        "doc_id", in_fold(CLASSIFIER_TEST_FOLD).alias("held_out"), "score", predicted
    )


def exact_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's exact-duplicate group, ignoring ASCII case. The largest id in each group is kept."""
    groups = find_exact_duplicates(read_documents(spark, data_dir), keep="largest")
    return groups.select(
        "doc_id", "keep_id", "group_size", "kept", F.col("sha256").alias("text_sha256")
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words in each document overlap with the benchmark, and which items they match."""
    contamination = detect_contamination(
        read_documents(spark, data_dir), read(spark, data_dir, "benchmark")
    )
    item_ids = F.array_join(F.sort_array(F.col("items").cast("array<string>")), ",")
    return contamination.select(
        "doc_id",
        "n_words",
        F.size("hit_positions").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(item_ids, 256).alias("items_sha256"),
        "contaminated",
        F.size("near_items").cast("long").alias("n_near_items"),
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the secrets in each document: counts and a digest of the rule matches, plus all spans."""
    docs = read_documents(spark, data_dir)
    return _build_span_report(
        scan_secrets(docs, SecretModel.fit(samples_from_corpus(docs))),
        ["assign", "access", "hex"],
    )


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate group, using a Jaccard threshold of 0.8 on four-word shingles."""
    groups = find_near_duplicates(
        read_documents(spark, data_dir), SimilarityConfig(shingle_words=4)
    )
    is_kept = (F.col("doc_key") == F.col("keep_key")).alias("kept")
    return groups.select(
        "doc_id", "n_shingles", F.col("keep_id").alias("component_id"), is_kept
    )


def toxicity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's expected severity on the ``toxic`` label scale, and whether its label was held out."""
    docs = read_documents(spark, data_dir)
    scores = score_toxicity(
        docs, ToxicityModel.fit(docs, read_training_labels(spark, data_dir))
    )
    return scores.select(
        "doc_id",
        "severity",
        "grade",
        "toxic",
        in_fold(CLASSIFIER_TEST_FOLD).alias("held_out"),
    )


def language_model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's log10 probability under a Katz model fit on 80% of the corpus and a unigram baseline."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(LANGUAGE_MODEL_TEST_FOLD)
    model = KatzModel.fit(docs.filter(~held_out))
    return score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def pii_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the PII in each document: counts and a digest of the rule matches, plus all spans."""
    docs = read_documents(spark, data_dir)
    return _build_span_report(
        find_pii(docs, PiiModel.fit(docs)), ["email", "ip", "card", "phone"]
    )


def _build_span_report(detections: DataFrame, kinds: Sequence[str]) -> DataFrame:
    rule_spans = F.filter("spans", lambda span: span.by_rule)

    def count_rule_spans(kind: str) -> Column:
        return (
            F.size(F.filter(rule_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    digest = F.sha2(listed(rule_spans), 256).alias("base_sha256")
    return detections.select(
        "doc_id",
        *map(count_rule_spans, kinds),
        digest,
        listed(F.col("spans")).alias("spans"),
    )


_load_vocabulary = functools.cache(bpe.Vocabulary.load)
