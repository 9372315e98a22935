"""Near-duplicate detection: connected components of documents with similar shingle sets.

1. Documents with identical sets collapse into one node, so exact duplicates add no further cost.
2. MinHash LSH banding assigns similar sets to shared buckets.
3. Each set is compared only with its bucket's hub: a star of n - 1 edges instead of n^2 / 2 pairs.
4. A star misses matches between two sets that are both dissimilar to the hub. Where a bucket still spans
   multiple components, an exact prefix filter finds the remaining candidate pairs.

Every match is verified on the full sets. Only step 2 can cause false negatives: with the default bands, 3 in a
million pairs at exactly the 80 percent threshold, and fewer than 1 in 10^12 at 90 percent similarity.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tremorsight.functions.columns import evaluate_once
from tremorsight.llm.batches import (
    iter_batch_blocks,
    lengths_to_offsets,
    to_list_array,
    prepare_workers,
    matrix_to_list_array,
)
from tremorsight.llm.corpus import (
    with_document_key,
    document_sort_key,
    select_representatives,
)
from tremorsight.llm.minhash import compute_lsh_buckets, build_shingle_sets
from tremorsight.llm.storage import broadcast_if_small, materialize_join_side, stored
from tremorsight.operators.components import with_connected_component


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts match if the Jaccard similarity of their ``shingle_words``-word shingles is at least ``min_percent``.

    A pair with similarity s shares no bucket with probability ``(1 - s ** band_rows) ** bands``, so a lower
    threshold needs fewer rows per band or more bands.
    """

    shingle_words: int = 5
    min_percent: int = 80
    bands: int = 32
    band_rows: int = 5

    def __post_init__(self):
        if (
            min(self.shingle_words, self.bands, self.band_rows) < 1
            or not 0 < self.min_percent <= 100
        ):
            raise ValueError(
                f"{self} needs positive numbers and a percentage of at most 100"
            )

    def holds(self, n_common: Column, size_a: Column, size_b: Column) -> Column:
        """Check whether sets of these sizes that share ``n_common`` shingles meet the Jaccard threshold."""
        n_common = n_common.cast("long")
        return 100 * n_common >= self.min_percent * (size_a - n_common + size_b)


DEFAULT_SIMILARITY = SimilarityConfig()


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = DEFAULT_SIMILARITY
) -> DataFrame:
    """Assign each row to its connected component of near-duplicate documents.

    Text is ASCII-lowercased and split on ASCII whitespace. A text shorter than the shingle size forms a single
    shingle. A null text or one without words has no shingles and matches nothing. Output columns: ``doc_id``,
    ``doc_key``, ``n_shingles``, and the ``keep_id`` and ``keep_key`` of the group's representative (smallest
    id, nulls last, ties broken by key). Duplicate rows get the same result. Texts are never truncated, other
    columns are ignored, and empty input returns no rows.
    """
    prepare_workers(docs.sparkSession)
    keyed_docs = with_document_key(docs)
    sketches = stored(_compute_sketches(keyed_docs, similarity))
    members = stored(_find_shared_buckets(sketches))
    nodes = materialize_join_side(members.select("set_id").distinct())
    sets = stored(
        _recompute_shingle_sets(
            keyed_docs, sketches.join(nodes, "set_id", "left_semi"), similarity
        )
    )

    star_edges = _confirmed(_stars(members), sets, similarity)
    labels = stored(
        with_connected_component(sets.select("set_id"), "set_id", star_edges)
    )
    missed_edges = _confirmed(
        _find_candidate_pairs(_find_unresolved_sets(sets, members, labels), similarity),
        sets,
        similarity,
    )
    component_edges = missed_edges.select(
        F.col("component_a").alias("a"), F.col("component_b").alias("b")
    )
    labels = with_connected_component(
        labels.withColumnRenamed("component", "piece"), "piece", component_edges
    ).drop("piece")

    group_id = F.when(F.col("n_shingles") == 0, F.col("doc_key")).otherwise(
        F.coalesce("component", "set_id")
    )
    grouped = (
        sketches.drop("buckets")
        .join(materialize_join_side(labels), "set_id", "left")
        .withColumn("group", group_id)
    )
    representatives = grouped.groupBy("group").agg(
        F.min(document_sort_key()).alias("first"), F.count("*").alias("n_rows")
    )
    representative = F.coalesce("first", document_sort_key())
    return grouped.join(
        materialize_join_side(representatives.filter(F.col("n_rows") > 1)),
        "group",
        "left",
    ).select(
        "doc_id",
        "doc_key",
        "n_shingles",
        representative.doc_id.alias("keep_id"),
        representative.doc_key.alias("keep_key"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = DEFAULT_SIMILARITY
) -> DataFrame:
    """Keep one row, with all its columns, from each group found by ``find_near_duplicates``."""
    return select_representatives(docs, find_near_duplicates(docs, similarity))


def _compute_sketches(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_batch_blocks(batches):
            sets = build_shingle_sets(block["text"], similarity.shingle_words)
            buckets = matrix_to_list_array(
                compute_lsh_buckets(sets, similarity.bands, similarity.band_rows)
            )
            sketch_columns = {
                "set_id": sets.digests(),
                "n_shingles": sets.sizes,
                "buckets": buckets,
            }
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"],
                    "doc_key": block["doc_key"],
                    **sketch_columns,
                }
            )

    schema = "doc_id BIGINT, doc_key BIGINT, set_id BIGINT, n_shingles BIGINT, buckets ARRAY<BIGINT>"
    return docs.withColumn("doc_id", F.col("doc_id").cast("long")).mapInArrow(
        sketch_batches, schema
    )


def _find_shared_buckets(sketches: DataFrame) -> DataFrame:
    """Return the ``bucket``, ``set_id`` and member ``count`` for each member of a bucket with multiple sets."""
    distinct_sets = (
        sketches.filter(F.col("n_shingles") > 0).select("set_id", "buckets").distinct()
    )
    members = distinct_sets.select("set_id", F.explode("buckets").alias("bucket"))
    return members.join(
        materialize_join_side(
            members.groupBy("bucket").count().filter(F.col("count") > 1)
        ),
        "bucket",
    )


def _recompute_shingle_sets(
    docs: DataFrame, sketches: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Recompute ``shingles`` for the given sketches, which is cheaper than storing them for every document."""

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_batch_blocks(batches):
            sets = build_shingle_sets(block["text"], similarity.shingle_words)
            shingles = to_list_array(
                sets.hashes.view(np.int64), lengths_to_offsets(sets.sizes)
            )
            yield pa.record_batch(
                {"set_id": sets.digests(), "size": sets.sizes, "shingles": shingles}
            )

    representative_keys = materialize_join_side(
        sketches.groupBy("set_id")
        .agg(F.min("doc_key").alias("doc_key"))
        .select("doc_key")
    )
    texts = (
        docs.join(representative_keys, "doc_key", "left_semi")
        .dropDuplicates(["doc_key"])
        .select("text")
    )
    return texts.mapInArrow(
        shingle_batches, "set_id BIGINT, size BIGINT, shingles ARRAY<BIGINT>"
    )


def _stars(members: DataFrame) -> DataFrame:
    """Build an edge from each member ``a`` to its bucket's hub ``b``.

    The hub is the member with the most neighbours across all bands. It tends to be the original that the
    others were derived from, and to be the same in every band, so most edges are deduplicated.
    """
    degrees = members.groupBy("set_id").agg(F.sum("count").alias("reach"))
    members_with_degree = members.join(materialize_join_side(degrees), "set_id")
    hubs = members_with_degree.groupBy("bucket").agg(
        F.max(F.struct("reach", "set_id")).set_id.alias("b")
    )
    edges = members.join(materialize_join_side(hubs), "bucket").select(
        F.col("set_id").alias("a"), "b"
    )
    return edges.filter(F.col("a") != F.col("b")).distinct()


def _confirmed(
    edges: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep edges that meet the threshold. Hubs are joined last so Spark can detect and split skew by partition size."""
    pairs = edges
    for side in "ab":
        side_sets = sets.select(
            F.col("set_id").alias(side), F.col("shingles").alias(f"shingles_{side}")
        )
        pairs = pairs.join(side_sets.hint("merge"), side)
    overlaps = pairs.withColumn(
        "n_common", evaluate_once(F.size(F.array_intersect("shingles_a", "shingles_b")))
    )
    is_match = similarity.holds(
        F.col("n_common"), F.size("shingles_a"), F.size("shingles_b")
    )
    return overlaps.filter(is_match).select(*edges.columns)


def _find_unresolved_sets(
    sets: DataFrame, members: DataFrame, labels: DataFrame
) -> DataFrame:
    """Return the sets, with their ``component``, that share a bucket with a set from another component."""
    labelled = members.join(broadcast_if_small(labels), "set_id")
    mixed_buckets = (
        labelled.groupBy("bucket")
        .agg(_has_multiple_components())
        .filter("is_mixed")
        .select("bucket")
    )
    unresolved = (
        labelled.join(materialize_join_side(mixed_buckets), "bucket", "left_semi")
        .select("set_id", "component")
        .distinct()
    )
    return sets.join(materialize_join_side(unresolved), "set_id")


def _find_candidate_pairs(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return all cross-component pairs ``a``, ``b`` that pass an exact prefix filter.

    With each set's shingles ordered by ascending frequency, the overlap of two sets is bounded by the number
    either has remaining (``left``) from their first shared shingle onwards. Sets that only share a frequent
    passage are therefore pruned before the self-join. Pairs within a shingle's largest component are never
    generated either.
    """
    size, n_remaining = F.col("size"), F.col("left")
    shingles = sets.select(
        "set_id", "component", "size", F.explode("shingles").alias("shingle")
    )
    frequencies = shingles.groupBy("shingle").agg(
        F.count("*").alias("frequency"), _has_multiple_components()
    )
    shared_shingles = shingles.join(
        materialize_join_side(frequencies.filter("is_mixed").drop("is_mixed")),
        "shingle",
    )
    frequency_window = Window.partitionBy("set_id").orderBy(
        F.desc("frequency"), F.desc("shingle")
    )
    ranked = shared_shingles.withColumn(
        "left", F.row_number().over(frequency_window)
    ).drop("frequency")
    prefixes = stored(ranked.filter(similarity.holds(n_remaining, size, n_remaining)))

    component_stats = prefixes.groupBy("shingle", "component").agg(
        F.count("*").alias("n_sets"), F.min("size").alias("size")
    )
    shingle_stats = component_stats.groupBy("shingle").agg(
        F.max(F.struct("n_sets", "component")).component.alias("largest"),
        F.min("size").alias("least_size"),
        _has_multiple_components(),
    )
    candidates = prefixes.join(
        materialize_join_side(shingle_stats.filter("is_mixed")), "shingle"
    )
    candidates = stored(
        candidates.filter(similarity.holds(n_remaining, size, F.col("least_size")))
    )

    def alias_join_side(df: DataFrame, side: str) -> DataFrame:
        aliased_columns = [
            F.col(name).alias(f"{name}_{side}")
            for name in ("component", "size", "left")
        ]
        return df.select(
            "shingle",
            F.col("set_id").alias(side),
            *aliased_columns,
            is_minor.alias(f"is_minor_{side}"),
        )

    is_minor = F.col("component") != F.col("largest")
    pairs = alias_join_side(candidates.filter(is_minor), "a").join(
        alias_join_side(candidates, "b"), "shingle"
    )
    is_canonical_pair = ~F.col("is_minor_b") | (
        F.col("component_a") < F.col("component_b")
    )
    may_match = similarity.holds(
        F.least("left_a", "left_b"), F.col("size_a"), F.col("size_b")
    )
    return (
        pairs.filter(is_canonical_pair & may_match)
        .select("a", "b", "component_a", "component_b")
        .distinct()
    )


def _has_multiple_components() -> Column:
    return (F.min("component") != F.max("component")).alias("is_mixed")
