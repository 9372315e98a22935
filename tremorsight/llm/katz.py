"""A Katz backoff language model stored as Parquet (Katz, "Estimation of probabilities from sparse data", 1987).

    P(w | h) = discount(c) * c / total(h)      if the n-gram h w was seen c times
             = backoff(h) * P(w | h')          otherwise, where h' is h without its first word

``backoff(h)`` redistributes exactly the mass reserved by discounting to the words not seen after h, so
the probabilities for each history sum to 1. If no mass was reserved, the total is incremented by 1.
The reserved unigram mass is split evenly among V + 1 unknown words, where V is the vocabulary size.

A model directory contains ``counts/order=n`` and ``histories/order=n``, each in as many files as needed,
and ``model.json`` with the counts of counts, from which the discounts are derived.
"""

import json
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorsight.files import Folder
from tremorsight.llm import ngrams
from tremorsight.llm.batches import prepare_workers
from tremorsight.llm.corpus import sanitize_text
from tremorsight.llm.ngrams import HashLookup, word_columns
from tremorsight.llm.storage import new_scratch_path, get_shuffle_partitions, stored

# Counts above this are considered reliable and are not discounted.
MAX_DISCOUNTED_COUNT = 5

_TOKENS_PER_SHARD = 2_000_000


def good_turing_discounts(histogram: Mapping[int, int]) -> np.ndarray:
    """Return the discounts for counts 0 to ``MAX_DISCOUNTED_COUNT + 1``. The last also applies to higher counts.

    On a small or repetitive corpus the estimates may fall outside (0, 1]. Fewer counts, or none, are then discounted.
    """
    n = np.array(
        [histogram.get(count, 0) for count in range(MAX_DISCOUNTED_COUNT + 2)], float
    )
    discounts = np.ones_like(n)
    for cutoff in range(MAX_DISCOUNTED_COUNT, 1, -1):
        counts = np.arange(1, cutoff + 1)
        if n[counts].all() and (correction := (cutoff + 1) * n[cutoff + 1] / n[1]) < 1:
            estimates = (
                (counts + 1) * n[counts + 1] / (counts * n[counts]) - correction
            ) / (1 - correction)
            if ((estimates > 0) & (estimates <= 1)).all():
                discounts[counts] = estimates
                break
    return discounts


@dataclass(frozen=True)
class KatzModel:
    """A persisted Katz model. At most the ``head_rows`` most frequent rows of each table are broadcast."""

    spark: SparkSession
    path: str
    histograms: dict[int, dict[int, int]]
    head_rows: int

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        order: int = 2,
        path: str | None = None,
        head_rows: int = 1 << 18,
    ) -> Self:
        """Count all n-grams up to ``order`` and write the model to the new directory ``path``.

        Every row is counted, including duplicates. Null or empty text contributes only an end-of-text token.
        A model fitted on empty input assigns probability 1 to every text.
        """
        if order < 1:
            raise ValueError("order must be at least 1")
        spark = docs.sparkSession
        prepare_workers(spark)
        texts = docs.select(sanitize_text().alias("text"))
        word_counts = stored(ngrams.count_words(texts))
        model = cls(
            spark,
            path or new_scratch_path(spark, "katz"),
            {1: ngrams.count_histogram(word_counts)},
            head_rows,
        )
        ranks_bc = spark.sparkContext.broadcast(model.word_ranks(word_counts))
        stored(
            ngrams.to_unigram_counts(word_counts, ranks_bc), model._folder("counts", 1)
        )
        for n in range(2, order + 1):
            counts = stored(
                ngrams.count_ngrams(texts, ranks_bc, n, model.n_shards),
                model._folder("counts", n),
            )
            model.histograms[n] = ngrams.count_histogram(counts)
            stored(model._normalise(n), model._folder("histories", n))
        ranks_bc.unpersist()
        metadata = {
            "head_rows": head_rows,
            "histograms": [sorted(hist.items()) for hist in model.histograms.values()],
        }
        Folder(spark, model.path).write_text("model.json", json.dumps(metadata))
        return model

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a previously fitted model."""
        metadata = json.loads(Folder(spark, path).read_text("model.json"))
        return cls(
            spark,
            path,
            dict(enumerate(map(dict, metadata["histograms"]), 1)),
            metadata["head_rows"],
        )

    @property
    def order(self) -> int:
        """The length of the longest n-grams."""
        return len(self.histograms)

    @property
    def n_tokens(self) -> int:
        """The number of training tokens."""
        return sum(count * n for count, n in self.histograms[1].items())

    @property
    def n_words(self) -> int:
        """The number of distinct training tokens."""
        return sum(self.histograms[1].values())

    @property
    def n_shards(self) -> int:
        """The number of shards per table, chosen so that each fits in a task's memory."""
        return max(
            get_shuffle_partitions(self.spark), -(-self.n_tokens // _TOKENS_PER_SHARD)
        )

    @property
    def word_total(self) -> int:
        """The denominator of unigram probabilities, i.e. the total for the empty history."""
        return self.n_tokens + (self._freed_by_words() == 0)

    @property
    def unknown_probability(self) -> float:
        """The unigram probability of a single out-of-vocabulary word."""
        return (self._freed_by_words() or 1) / self.word_total / (self.n_words + 1)

    def discounts(self, n: int) -> np.ndarray:
        """Return the Good-Turing discounts for order ``n``."""
        return good_turing_discounts(self.histograms[n])

    def counts(self, n: int) -> DataFrame:
        """Return the n-grams (``w1`` to ``wn``) with their raw ``count`` and ``discounted`` count."""
        stored_counts = self._read("counts", n, word_columns(n), "count BIGINT")
        discount = F.lit(self.discounts(n).tolist())[
            F.least("count", F.lit(MAX_DISCOUNTED_COUNT + 1))
        ]
        return stored_counts.withColumn("discounted", discount * F.col("count"))

    def histories(self, n: int) -> DataFrame:
        """Return the n-gram histories (the first n - 1 words) with their ``total`` and ``backoff`` weight."""
        return self._read(
            "histories", n, word_columns(n - 1), "total BIGINT, backoff DOUBLE"
        )

    def is_frequent(self, n: int, count_col: str = "count") -> Column:
        """Return whether an n-gram's count puts it among the ``head_rows`` most frequent."""
        return F.col(count_col) > ngrams.get_frequency_cutoff(
            self.histograms[n], self.head_rows
        )

    def word_ranks(self, word_counts: DataFrame | None = None) -> HashLookup:
        """Build a hash-to-rank lookup for up to ``4 * head_rows`` of the most frequent words."""
        hashes, _ = self.ranked_words(word_counts)
        return HashLookup.of(hashes, np.arange(len(hashes)))

    def ranked_words(
        self, word_counts: DataFrame | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes and counts of the most frequent words, in rank order."""
        word_counts = (
            self._read("counts", 1, ["hash"], "count BIGINT")
            if word_counts is None
            else word_counts
        )
        top_words = word_counts.filter(
            F.col("count")
            >= ngrams.get_frequency_cutoff(self.histograms[1], 4 * self.head_rows)
        ).toArrow()
        hashes = top_words["hash"].to_numpy()
        counts = top_words["count"].to_numpy()
        order = np.lexsort([hashes, -counts])
        return hashes[order], counts[order]

    def _freed_by_words(self) -> float:
        return sum(
            (1 - discount) * c * self.histograms[1].get(c, 0)
            for c, discount in enumerate(self.discounts(1).tolist())
        )

    def _normalise(self, n: int) -> DataFrame:
        history_cols = word_columns(n - 1)
        history_stats = (
            self._with_shorter(n)
            .groupBy(*history_cols)
            .agg(
                F.sum("count").alias("seen"),
                F.sum(F.col("count") - F.col("discounted")).alias("freed"),
                F.sum("shorter").alias("covered"),
            )
        )
        if n == 2:
            history_stats = history_stats.withColumn(
                "shorter_total", F.lit(self.word_total)
            )
        else:
            lower_order_totals = (
                self.histories(n - 1)
                .drop("backoff")
                .toDF(*history_cols[1:], "shorter_total")
            )
            history_stats = history_stats.join(lower_order_totals, history_cols[1:])
        pseudocount = (F.col("freed") == 0).cast("long")
        total = F.col("seen") + pseudocount
        backoff = (
            (F.col("freed") + pseudocount)
            / total
            / (1 - F.col("covered") / F.col("shorter_total"))
        )
        return history_stats.select(
            *history_cols, total.alias("total"), backoff.alias("backoff")
        )

    def _with_shorter(self, n: int) -> DataFrame:
        """Add the discounted count of each n-gram's last n - 1 words. Broadcast frequent suffixes to avoid a shuffle."""
        suffix_cols = word_columns(n)[1:]
        lower_order = self.counts(n - 1).toDF(*suffix_cols, "count", "shorter")
        frequent = F.broadcast(
            lower_order.filter(self.is_frequent(n - 1)).drop("count")
        )
        unmatched = self.counts(n).join(frequent, suffix_cols, "left_anti")
        return (
            self.counts(n)
            .join(frequent, suffix_cols)
            .unionByName(unmatched.join(lower_order.drop("count"), suffix_cols))
        )

    def _folder(self, table: str, n: int) -> str:
        return f"{self.path}/{table}/order={n}"

    def _read(
        self, table: str, n: int, key_cols: list[str], value_schema: str
    ) -> DataFrame:
        schema = ", ".join([*(f"{key} BIGINT" for key in key_cols), value_schema])
        return self.spark.read.schema(schema).parquet(self._folder(table, n))
