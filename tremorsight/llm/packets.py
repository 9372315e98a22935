"""Batched shuffle for billions of small integer tuples.

One Spark row per token would take several times the space of the text. Instead, each task sorts its tuples
by shard and sends one compressed packet to each shard. In this module, a *matrix* has one row per field and
one column per tuple.
"""

import itertools
import operator
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from tremorsight.llm.batches import lengths_to_offsets, hash_tuples

SCHEMA = "shard INT, tag INT, n_fields INT, payload BINARY"

TaggedMatrices = Iterator[tuple[int, np.ndarray]]

TUPLES_PER_BATCH = 1 << 18
# Shards are sized to fit in memory. Above this limit, a task processes multiple shards sequentially.
MAX_TASKS = 100_000


def pack(
    matrix: np.ndarray, hashes: np.ndarray, n_shards: int, tag: int = 0
) -> pa.RecordBatch:
    """Hash-partition the tuples and build one compressed packet per non-empty shard."""
    # Partition on the low bits so the high bits stay uniformly distributed for lookups within a shard.
    shard_ids = (hashes.astype(np.uint32) % np.uint32(n_shards)).astype(
        np.min_scalar_type(n_shards)
    )
    sizes = np.bincount(shard_ids)
    used_shards = np.flatnonzero(sizes)
    offsets = lengths_to_offsets(sizes[used_shards])
    first_field_order = np.argsort(matrix[0], kind="stable")
    ordered = matrix.take(
        first_field_order[np.argsort(shard_ids[first_field_order], kind="stable")],
        axis=1,
    )
    # Delta-encode the first field and split values into byte planes. Both produce long runs of zeros.
    base_values = ordered[0, offsets[:-1]]
    ordered[0, 1:] = np.diff(ordered[0])
    ordered[0, offsets[:-1]] = base_values
    planes = np.ascontiguousarray(
        ordered.view(np.uint8).reshape(*ordered.shape, 8).transpose(0, 2, 1)
    )
    compressor = zstandard.ZstdCompressor(level=1)
    payloads = [
        compressor.compress(planes[:, :, start:stop].copy())
        for start, stop in itertools.pairwise(offsets)
    ]
    headers = {
        "shard": used_shards,
        "tag": np.full(len(used_shards), tag),
        "n_fields": np.full(len(used_shards), len(matrix)),
    }
    columns = {name: pa.array(values, pa.int32()) for name, values in headers.items()}
    return pa.record_batch({**columns, "payload": pa.array(payloads, pa.binary())})


def exchange(
    packets: DataFrame,
    n_shards: int,
    process_shard: Callable[[TaggedMatrices], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Shuffle packets and call ``process_shard`` once per shard with bounded-size (tag, matrix) pairs in tag order."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partition_packets = (
            packet for batch in batches for packet in batch.to_pylist()
        )
        for _, shard_packets in itertools.groupby(
            partition_packets, operator.itemgetter("shard")
        ):
            yield from process_shard(_unpack(shard_packets))

    n_tasks = min(n_shards, MAX_TASKS)
    partitioned = packets.repartitionById(n_tasks, packets["shard"] % n_tasks)
    return partitioned.sortWithinPartitions("shard", "tag").mapInArrow(
        process_partition, schema
    )


def sum_by_key(matrix: np.ndarray) -> np.ndarray:
    """Sum the last field of the tuples, grouped by all other fields."""
    keys = matrix[0] if len(matrix) == 2 else hash_tuples(matrix[:-1])
    sort_order = np.argsort(keys)
    keys, is_group_start = keys[sort_order], np.ones(len(keys), bool)
    is_group_start[1:] = keys[1:] != keys[:-1]
    group_starts = np.flatnonzero(is_group_start)
    aggregated = matrix.take(sort_order[group_starts], axis=1)
    aggregated[-1] = np.add.reduceat(matrix[-1][sort_order], group_starts)
    return aggregated


def sum_matrices_by_key(matrices: Iterable[np.ndarray], n_fields: int) -> np.ndarray:
    """Apply ``sum_by_key`` incrementally across matrices, using about twice the memory of the result."""
    buffer = [np.zeros((n_fields, 0), np.int64)]
    for matrix in matrices:
        buffer.append(matrix)
        if sum(chunk.shape[1] for chunk in buffer[1:]) > max(
            buffer[0].shape[1], 2 * TUPLES_PER_BATCH
        ):
            buffer = [sum_by_key(np.hstack(buffer))]
    return sum_by_key(np.hstack(buffer))


def _unpack(packets: Iterable[dict]) -> TaggedMatrices:
    decompressor = zstandard.ZstdDecompressor()
    for (tag, n_fields), group in itertools.groupby(
        packets, operator.itemgetter("tag", "n_fields")
    ):
        buffer, n_tuples = [], 0
        for packet in group:
            planes = np.frombuffer(
                decompressor.decompress(packet["payload"]), np.uint8
            ).reshape(n_fields, 8, -1)
            buffer.append(planes)
            n_tuples += planes.shape[2]
            if n_tuples >= TUPLES_PER_BATCH:
                yield tag, _decode_byte_planes(buffer)
                buffer, n_tuples = [], 0
        if buffer:
            yield tag, _decode_byte_planes(buffer)


def _decode_byte_planes(chunks: list[np.ndarray]) -> np.ndarray:
    planes = np.concatenate(chunks, axis=2)
    sizes = [chunk.shape[2] for chunk in chunks]
    matrix = np.stack(list(planes.transpose(1, 0, 2)), axis=2).view(np.int64)[:, :, 0]
    prefix_sums = lengths_to_offsets(matrix[0])
    matrix[0] = prefix_sums[1:] - np.repeat(
        prefix_sums[lengths_to_offsets(sizes)[:-1]], sizes
    )
    return matrix
