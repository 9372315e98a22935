"""Sort-based exact deduplication.

The normalised bytes are range-partitioned using sampled bounds. Spark's external sort makes identical
texts adjacent, and each is compared in full with the previous one, so hash collisions cannot cause
false duplicates. Only built-in Spark functions are used, and the texts are shuffled once.

A range bound may fall inside a duplicate group, so large groups are spread over as many tasks as
needed. The partial groups are then merged using one row from each.
"""

from collections.abc import Callable
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tremorsight.llm.corpus import (
    with_document_key,
    document_sort_key,
    select_representatives,
)
from tremorsight.llm.expressions import ascii_lower
from tremorsight.llm.storage import (
    materialize_join_side,
    get_shuffle_partitions,
    stored,
)

KeepStrategy = Literal["smallest", "largest"]

# Partition key (``route``): content prefix, content hash (to spread shared prefixes) and salt (to spread duplicates).
_PREFIX_BYTES = 16
_CONTENT_KEY_BYTES = _PREFIX_BYTES + 8
_PARTITION_KEY_BYTES = _CONTENT_KEY_BYTES + 8

_SAMPLES_PER_RANGE = 50
_MAX_SAMPLES = 1_000_000


def find_exact_duplicates(
    docs: DataFrame,
    keep: KeepStrategy = "smallest",
    normalise: Callable[[Column], Column] = ascii_lower,
    ranges: int | None = None,
) -> DataFrame:
    """Assign each row to the group of rows with identical normalised text.

    Output columns: ``doc_id`` and ``doc_key``; ``keep_id`` and ``keep_key`` of the kept row, which has the
    smallest or largest id; ``group_size``; ``kept``; and the ``sha256`` of the normalised text.
    ``ranges`` is the number of range partitions and defaults to the session's shuffle partitions.

    Null and empty texts form one group. Exactly one row per group is kept, even with duplicate rows or ids.
    A null id is kept only if its group has no non-null id. Texts are compared in full regardless of length,
    other columns are ignored, and empty input returns no rows.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}")
    ranges = ranges or get_shuffle_partitions(docs.sparkSession)
    content = normalise(F.col("text")).cast("binary").alias("content")
    sort_key = document_sort_key(largest_first=keep == "largest").alias("document")

    def with_partition_key(df: DataFrame) -> DataFrame:
        return (
            with_document_key(df)
            .select(sort_key, content)
            .withColumn("route", _partition_key())
        )

    sample_size = min(ranges * _SAMPLES_PER_RANGE, _MAX_SAMPLES)
    sample = docs.select("doc_id", "text").sample(
        min(1.0, sample_size / max(docs.count(), 1)), seed=0
    )
    bounds = _compute_range_bounds(with_partition_key(sample), ranges)
    runs = stored(
        _assign_run_ids(
            _assign_ranges(with_partition_key(docs), bounds).repartitionById(
                ranges, "range"
            )
        )
    )
    return _merge_boundary_runs(runs)


def drop_exact_duplicates(
    docs: DataFrame,
    keep: KeepStrategy = "smallest",
    normalise: Callable[[Column], Column] = ascii_lower,
) -> DataFrame:
    """Keep one row per ``find_exact_duplicates`` group, preserving all columns."""
    return select_representatives(docs, find_exact_duplicates(docs, keep, normalise))


def _partition_key() -> Column:
    salt = F.xxhash64("document.doc_key", F.spark_partition_id())
    hashes = [
        F.unhex(F.lpad(F.hex(hash_value), 16, "0"))
        for hash_value in (F.xxhash64("content"), salt)
    ]
    return F.concat(F.rpad("content", _PREFIX_BYTES, F.lit(b"\0")), *hashes)


def _compute_range_bounds(sample: DataFrame, ranges: int) -> list[bytes]:
    """Return the partition keys that split a size-limited sample into equal ranges."""
    keys = sorted(bytes(key) for (key,) in sample.select("route").collect())
    return (
        sorted({keys[len(keys) * i // ranges] for i in range(1, ranges)})
        if keys
        else []
    )


def _assign_ranges(df: DataFrame, bounds: list[bytes]) -> DataFrame:
    """Assign each row's ``range`` by binary search, and set ``across`` if its group may span a range bound."""
    packed_bounds = F.lit(b"".join(bounds))

    def get_bound(index: Column, width: int) -> Column:
        return F.when(
            index.between(1, len(bounds)),
            F.substring(packed_bounds, (index - 1) * _PARTITION_KEY_BYTES + 1, width),
        )

    def advance(index: Column, step: Column) -> Column:
        return F.when(
            get_bound(index + step, _PARTITION_KEY_BYTES) <= F.col("route"),
            index + step,
        ).otherwise(index)

    steps = F.lit([1 << power for power in range(len(bounds).bit_length(), -1, -1)])
    bound_indices = F.array(F.col("range"), F.col("range") + 1)
    content_key = F.substring("route", 1, _CONTENT_KEY_BYTES)
    may_span_bound = F.exists(
        bound_indices,
        lambda index: get_bound(index, _CONTENT_KEY_BYTES).eqNullSafe(content_key),
    )
    return (
        df.withColumn("range", F.aggregate(steps, F.lit(0), advance))
        .withColumn("across", may_span_bound)
        .drop("route")
    )


def _assign_run_ids(df: DataFrame) -> DataFrame:
    """Number the runs of identical content in each range. Only the first row of a boundary run keeps its content."""
    content_window = Window.partitionBy("range").orderBy("content", "document")
    with_run_starts = df.withColumns(
        {
            "place": F.row_number().over(content_window),
            "is_first": ~F.lag("content")
            .over(content_window)
            .eqNullSafe(F.col("content")),
        }
    )
    pruned = with_run_starts.withColumns(
        {
            "sha256": F.sha2("content", 256),
            "content": F.when(F.col("is_first") & F.col("across"), F.col("content")),
        }
    )
    cumulative_window = (
        Window.partitionBy("range")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    run_window = Window.partitionBy("range", "run")
    with_run_ids = pruned.withColumn(
        "run", F.count_if("is_first").over(cumulative_window)
    )
    return with_run_ids.withColumns(
        {
            "keeper": F.min("document").over(run_window),
            "size": F.count("*").over(run_window),
        }
    )


def _merge_boundary_runs(runs: DataFrame) -> DataFrame:
    """Merge runs that were split across range bounds. Each range has at most two such runs."""
    boundary_runs = runs.filter(F.col("content").isNotNull())
    merged_groups = boundary_runs.groupBy("content").agg(
        F.min(F.struct("keeper", "range")).alias("best"),
        F.sum("size").alias("whole_size"),
        F.collect_list(F.struct("range", "run")).alias("pieces"),
    )
    group_lookup = materialize_join_side(
        merged_groups.select(F.inline("pieces"), "best", "whole_size")
    )
    representative = F.coalesce("best.keeper", "keeper")
    return runs.join(group_lookup, ["range", "run"], "left").select(
        "document.doc_id",
        "document.doc_key",
        representative.doc_id.alias("keep_id"),
        representative.doc_key.alias("keep_key"),
        F.coalesce("whole_size", "size").alias("group_size"),
        (
            F.col("is_first") & (F.coalesce("best.range", "range") == F.col("range"))
        ).alias("kept"),
        "sha256",
    )
