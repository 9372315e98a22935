"""Distributed scoring with a Katz backoff model that is too large for a single machine.

Each token looks up the count of its n-gram. On a hit, it then looks up the history's total count; on a miss,
it looks up the history's backoff weight and backs off to the (n-1)-gram. Every lookup result is an additive
term of the text's log probability, so only per-document sums are shuffled back.

The most frequent rows of each table are broadcast and looked up locally, which removes all hot keys from the
shuffles. Other requests are routed to the shard that holds their key, in one shuffle per n-gram length.
"""

import functools
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremorsight.frames import union_all
from tremorsight.llm import packets
from tremorsight.llm.batches import (
    iter_batch_blocks,
    lengths_to_offsets,
    hash_tuples,
    to_list_array,
    lengths_to_segment_ids,
    prepare_workers,
)
from tremorsight.llm.corpus import with_document_key
from tremorsight.llm.katz import KatzModel
from tremorsight.llm.ngrams import HashLookup, extract_ngrams, word_columns
from tremorsight.llm.storage import materialize_join_side, stored

# A lookup request is (doc_key, kind, words...), and a table entry is (kind, words..., answer).
_COUNT, _TOTAL, _BACKOFF = range(3)
# Request packets are tagged with their n-gram length. These two tags sort before all request tags.
_ENTRIES, _SUMS = -1, 0
# Lookup values are fixed-point multiples of 2^-30, so sums do not depend on the order of addition.
_FIXED_POINT_SCALE = float(1 << 30)


def score_documents(
    docs: DataFrame, model: KatzModel, smoothing: float = 0.5
) -> DataFrame:
    """Compute the log10 probability of each full text, including the end marker.

    Output columns: ``doc_id``; ``n_tokens``; ``n_known``, the number of tokens seen in training; the model's
    ``score`` and ``perplexity``; and ``base_score``, a unigram baseline with additive ``smoothing``. A null or
    empty text is scored as a single end marker. Duplicate rows and rows with a null or non-unique id are each
    scored on their own text, without truncation. Other columns are ignored, and empty input returns no rows.
    """
    prepare_workers(docs.sparkSession)
    keyed_docs = _with_short_keys(docs)
    hashes, counts = model.ranked_words()
    broadcast = docs.sparkSession.sparkContext.broadcast
    ranks = broadcast(HashLookup.of(hashes, np.arange(len(hashes))))
    ngram_scores = stored(_sum_ngram_scores(keyed_docs, model, ranks))

    word_stats = stored(
        _sum_word_log_counts(keyed_docs, ranks, broadcast(np.log10(counts + smoothing)))
    )
    rare_stats = word_stats.select("doc_key", F.explode("rare").alias("w1")).join(
        model.counts(1), "w1", "left"
    )
    rare_stats = rare_stats.groupBy("doc_key").agg(
        F.count("count").alias("n_rare_known"),
        F.sum(_to_fixed_point(F.log10(F.zeroifnull("count") + smoothing))).alias(
            "rare_sum"
        ),
    )
    doc_totals = (
        word_stats.groupBy("doc_key")
        .count()
        .join(ngram_scores, "doc_key")
        .join(rare_stats, "doc_key", "left")
    )

    def mean_per_row(name: str) -> Column:
        return F.call_function("div", F.zeroifnull(name), F.col("count"))

    n_tokens = F.col("n_tokens")
    score = mean_per_row("sum") / _FIXED_POINT_SCALE
    log_total = float(np.log10(model.n_tokens + smoothing * (model.n_words + 1)))
    return word_stats.join(stored(doc_totals), "doc_key").select(
        "doc_id",
        "n_tokens",
        (F.col("n_ranked") + mean_per_row("n_rare_known")).alias("n_known"),
        (
            F.col("ranked_sum")
            + mean_per_row("rare_sum") / _FIXED_POINT_SCALE
            - n_tokens * log_total
        ).alias("base_score"),
        score.alias("score"),
        F.pow(10.0, -score / n_tokens).alias("perplexity"),
    )


def _with_short_keys(docs: DataFrame) -> DataFrame:
    """Use ``doc_id`` as the key where it is unique: every request carries the key, and ids are smaller than hashes."""
    keyed_docs = with_document_key(docs).withColumn(
        "doc_id", F.col("doc_id").cast("long")
    )
    duplicate_ids = materialize_join_side(
        keyed_docs.groupBy("doc_id").count().filter(F.col("count") > 1)
    )
    key = F.coalesce(F.when(F.col("count").isNull(), F.col("doc_id")), "doc_key")
    return keyed_docs.join(duplicate_ids, "doc_id", "left").select(
        "doc_id", key.alias("doc_key"), "text"
    )


@dataclass(frozen=True)
class _BackoffEvaluator:
    """Evaluates the backoff recursion as far as possible within a single task."""

    head: Broadcast
    unknown: int
    n_shards: int

    def begin(
        self, ranks: Broadcast, order: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Issue a lookup request for each token's highest-order n-gram."""
        for block in iter_batch_blocks(batches):
            ngrams, n_tokens = extract_ngrams(block["text"], ranks.value, order)
            doc_keys = np.repeat(block["doc_key"].to_numpy(), n_tokens)
            yield from self._send(
                self._ask(np.vstack([doc_keys, np.full_like(doc_keys, _COUNT), ngrams]))
            )

    def serve(
        self, length: int, received: packets.TaggedMatrices
    ) -> Iterator[pa.RecordBatch]:
        """Resolve one shard's requests of the given length, passing other requests and partial sums through."""
        return self._send(self._serve(length, received))

    def _serve(
        self, length: int, received: packets.TaggedMatrices
    ) -> packets.TaggedMatrices:
        keys = [np.zeros(0, np.uint64)]
        values = [np.zeros(0, np.int64)]
        lookup = None
        for tag, matrix in received:
            if tag == _ENTRIES:
                keys.append(hash_tuples(matrix[:-1]))
                values.append(matrix[-1].copy())
            elif tag == length:
                lookup = lookup or HashLookup.of(
                    np.concatenate(keys), np.concatenate(values)
                )
                yield from self._follow_up(matrix, *lookup.get(hash_tuples(matrix[1:])))
            else:
                yield tag, matrix

    def _ask(self, requests: np.ndarray) -> packets.TaggedMatrices:
        values, found = self.head.value.get(hash_tuples(requests[1:]))
        yield len(requests) - 2, requests.compress(~found, axis=1)
        yield from self._follow_up(
            requests.compress(found, axis=1), values[found], found[found]
        )

    def _follow_up(
        self, requests: np.ndarray, values: np.ndarray, found: np.ndarray
    ) -> packets.TaggedMatrices:
        """Sum resolved lookups and issue follow-up requests. An unseen history has backoff weight 1, so it adds 0."""
        is_count = requests[1] == _COUNT
        is_unigram = len(requests) == 3
        terms = (
            np.where(is_count & ~found, self.unknown, values) if is_unigram else values
        )
        yield _SUMS, packets.sum_by_key(np.stack([requests[0], terms]))
        if not is_unigram:
            histories = requests[:-1].compress(is_count, axis=1)
            histories[1] = np.where(found[is_count], _TOTAL, _BACKOFF)
            yield from self._ask(histories)
            yield from self._ask(
                np.delete(requests.compress(is_count & ~found, axis=1), 2, axis=0)
            )

    def _send(self, outgoing: packets.TaggedMatrices) -> Iterator[pa.RecordBatch]:
        """Buffer the output of all recursion branches by tag, so each shard receives fewer, larger packets."""
        buffers = defaultdict(list)
        for tag, matrix in outgoing:
            buffers[tag].append(matrix)
            if (
                sum(chunk.shape[1] for chunk in buffers[tag])
                >= packets.TUPLES_PER_BATCH
            ):
                yield self._pack(tag, np.hstack(buffers.pop(tag)))
        yield from (
            self._pack(tag, np.hstack(matrices)) for tag, matrices in buffers.items()
        )

    def _pack(self, tag: int, matrix: np.ndarray) -> pa.RecordBatch:
        matrix = packets.sum_by_key(matrix) if tag == _SUMS else matrix
        return packets.pack(
            matrix,
            hash_tuples(matrix[:1] if tag == _SUMS else matrix[1:]),
            self.n_shards,
            tag,
        )


def _sum_ngram_scores(docs: DataFrame, model: KatzModel, ranks: Broadcast) -> DataFrame:
    n_shards = model.n_shards
    unknown_score = round(np.log10(model.unknown_probability) * _FIXED_POINT_SCALE)
    evaluator = _BackoffEvaluator(
        docs.sparkSession.sparkContext.broadcast(_build_frequent_lookup(model)),
        unknown_score,
        n_shards,
    )

    def pack_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entries in _iter_matrices(batches):
            yield packets.pack(entries, hash_tuples(entries[:-1]), n_shards, _ENTRIES)

    def merge_partial_sums(
        received: packets.TaggedMatrices,
    ) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch(
            list(packets.sum_matrices_by_key((sums for _, sums in received), 2)),
            ["doc_key", "sum"],
        )

    pending = docs.mapInArrow(
        functools.partial(evaluator.begin, ranks, model.order), packets.SCHEMA
    )
    for length in range(model.order, 0, -1):
        entry_packets = _get_lookup_entries(model, length, frequent=False).mapInArrow(
            pack_entries, packets.SCHEMA
        )
        serve_requests = functools.partial(evaluator.serve, length)
        pending = packets.exchange(
            entry_packets.union(pending), n_shards, serve_requests, packets.SCHEMA
        )
    return packets.exchange(
        pending, n_shards, merge_partial_sums, "doc_key BIGINT, sum BIGINT"
    )


def _get_lookup_entries(model: KatzModel, length: int, frequent: bool) -> DataFrame:
    """Return either the frequent or the infrequent lookup entries for one n-gram length."""

    def select_entries(
        table: DataFrame, count_col: str, kind: int, value: Column
    ) -> DataFrame:
        filtered = table.filter(model.is_frequent(length, count_col) == frequent)
        return filtered.select(
            F.lit(kind).alias("kind"),
            *word_columns(length),
            _to_fixed_point(value).alias("answer")
        )

    discounted = F.col("discounted") / (model.word_total if length == 1 else 1)
    tables = [
        select_entries(model.counts(length), "count", _COUNT, F.log10(discounted))
    ]
    if length < model.order:
        histories = model.histories(length + 1)
        tables.append(select_entries(histories, "total", _TOTAL, -F.log10("total")))
        tables.append(select_entries(histories, "total", _BACKOFF, F.log10("backoff")))
    return union_all(tables)


def _build_frequent_lookup(model: KatzModel) -> HashLookup:
    tables = [
        _to_matrix(_get_lookup_entries(model, length, frequent=True).toArrow())
        for length in range(1, model.order + 1)
    ]
    keys = np.concatenate([hash_tuples(entries[:-1]) for entries in tables])
    return HashLookup.of(keys, np.concatenate([entries[-1] for entries in tables]))


def _sum_word_log_counts(
    docs: DataFrame, ranks: Broadcast, log_counts: Broadcast
) -> DataFrame:
    """Sum the log counts of each row's ranked words, and list the codes of its unranked words in ``rare``."""

    def compute_word_stats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in iter_batch_blocks(batches):
            (codes,), n_tokens = extract_ngrams(block["text"], ranks.value, 1)
            row_indices = lengths_to_segment_ids(n_tokens)[codes >= 0]
            n_ranked = np.bincount(row_indices, minlength=len(block))
            sums = np.bincount(
                row_indices, log_counts.value[codes[codes >= 0]], len(block)
            ).astype(float)
            rare_codes = to_list_array(
                codes[codes < 0], lengths_to_offsets(n_tokens - n_ranked)
            )
            stats = {
                "n_tokens": n_tokens,
                "n_ranked": n_ranked,
                "ranked_sum": sums,
                "rare": rare_codes,
            }
            yield pa.record_batch(
                {"doc_id": block["doc_id"], "doc_key": block["doc_key"], **stats}
            )

    schema = "doc_id BIGINT, doc_key BIGINT, n_tokens BIGINT, n_ranked BIGINT, ranked_sum DOUBLE, rare ARRAY<BIGINT>"
    return docs.mapInArrow(compute_word_stats, schema)


def _to_fixed_point(value: Column) -> Column:
    return F.rint(value * _FIXED_POINT_SCALE).cast("long")


def _to_matrix(table: pa.Table) -> np.ndarray:
    return np.stack([column.to_numpy() for column in table.columns], dtype=np.int64)


def _iter_matrices(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Combine small numeric record batches into large matrices."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if len(buffer) * len(buffer[0]) >= packets.TUPLES_PER_BATCH:
            yield _to_matrix(pa.Table.from_batches(buffer))
            buffer = []
    if buffer:
        yield _to_matrix(pa.Table.from_batches(buffer))
