"""Pack rows into blocks before a join, and unpack them only at write time.

Spark's Parquet writer encodes each value of each row separately, which dominates the cost when a join fans out
each row thousands of times. A block holds rows with the same join key, so Spark joins it as one row. The write task
then encodes its strings once and repeats only their dictionary indices. Output is plain Parquet, one row per pair.
"""

import functools
import itertools
import uuid
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tremorsight.files import Folder
from tremorsight.frames import materialize
from tremorsight.session import ship_library

BLOCK, BLOCK_SIZE = "_block", "_block_size"

# Small blocks can be distributed evenly across tasks, even when keys are skewed.
MAX_BLOCK_ROWS = 256
# Approximate number of unpacked rows a write task holds in memory at a time.
ROW_GROUP_ROWS = 1 << 20


def pack(df: DataFrame, key: str) -> DataFrame:
    """Return one row per block: the join ``key``, the row count, and all other columns as one binary value.

    The result is materialized because a retried task could produce different block boundaries.
    """
    ship_library(df.sparkSession)
    payload_schema = df.drop(key).schema
    schema = StructType([df.schema[key]]).add(BLOCK_SIZE, "long").add(BLOCK, "binary")
    sorted_df = df.hint("rebalance", key).sortWithinPartitions(
        key, *payload_schema.names
    )
    blocks_df = materialize(
        sorted_df.mapInArrow(functools.partial(_pack_batches, key), schema)
    )
    return blocks_df.withMetadata(BLOCK, {"content": payload_schema.toDDL()})


def unpacked_schema(df: DataFrame) -> StructType:
    """Return the schema of ``df`` with its block column, if any, expanded into the packed columns."""
    fields = []
    for field in df.schema:
        if field.name == BLOCK:
            fields += StructType.fromDDL(field.metadata["content"])
        elif field.name != BLOCK_SIZE:
            fields.append(field)
    return StructType(fields)


def write_unpacked(df: DataFrame, folder: Folder, partition: str) -> None:
    """Explode the blocks and write the rows, preserving their order, to a folder on a mounted file system.

    Tasks write hidden staging files. Only those from task attempts that Spark accepted are renamed to be visible.
    """
    with_subfolder_df = df.withColumn(
        partition, F.concat(F.lit(f"{partition}="), F.col(partition).cast("string"))
    )
    write = functools.partial(_write_staging_files, folder.mounted_path(), partition)
    folder.make()
    for subfolder, name in with_subfolder_df.mapInArrow(
        write, "subfolder STRING, name STRING"
    ).collect():
        folder.rename(f"{subfolder}/_{name}", f"{subfolder}/{name}.zstd.parquet")


def _pack_batches(
    key: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        payload = batch.drop_columns(key)
        chunks = {
            offset: payload[offset : min(offset + MAX_BLOCK_ROWS, end)]
            for start, end in _find_runs(batch[key])
            for offset in range(start, end, MAX_BLOCK_ROWS)
        }
        sizes = [len(chunk) for chunk in chunks.values()]
        blocks = [_serialise_block(chunk) for chunk in chunks.values()]
        yield pa.record_batch(
            {key: batch[key].take(list(chunks)), BLOCK_SIZE: sizes, BLOCK: blocks}
        )


def _find_runs(values: pa.Array | np.ndarray) -> Iterator[tuple[int, int]]:
    """Return the start and end offsets of each run of consecutive equal values."""
    return itertools.pairwise([0, *pc.run_end_encode(values).run_ends.to_pylist()])


def _serialise_block(batch: pa.RecordBatch) -> bytes:
    batch = _dictionary_encode(batch)
    sink = pa.BufferOutputStream()
    with pa.CompressedOutputStream(sink, "zstd") as stream, pa.ipc.new_stream(
        stream, batch.schema
    ) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _deserialise_block(block: pa.Scalar) -> pa.RecordBatch:
    return pa.ipc.open_stream(
        pa.input_stream(block.as_buffer(), "zstd")
    ).read_next_batch()


def _write_staging_files(
    root: str, partition: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    row_groups = _split_row_groups(batches, partition)
    for subfolder, groups in itertools.groupby(
        row_groups, lambda group: group[partition][0].as_py()
    ):
        name, writer = f"part-{uuid.uuid4()}", None
        Path(root, subfolder).mkdir(exist_ok=True)
        for group in groups:
            stats_cols = group.drop_columns([partition, BLOCK, BLOCK_SIZE]).column_names
            unpacked = _unpack(group.drop_columns(partition))
            writer = writer or _open_staging_writer(
                Path(root, subfolder, f"_{name}"), unpacked.schema, stats_cols
            )
            writer.write_table(unpacked, row_group_size=len(unpacked))
        writer.close()
        yield pa.record_batch({"subfolder": [subfolder], "name": [name]})


def _split_row_groups(
    batches: Iterable[pa.RecordBatch], partition: str
) -> Iterator[pa.RecordBatch]:
    """Split batches into evenly sized slices that each belong to one partition and unpack to one row group."""
    for batch in batches:
        for partition_batch in (
            batch[start:end] for start, end in _find_runs(batch[partition])
        ):
            end_offsets = np.cumsum(partition_batch[BLOCK_SIZE].to_numpy())
            n_groups = -(-end_offsets[-1] // ROW_GROUP_ROWS)
            yield from (
                partition_batch[start:end]
                for start, end in _find_runs(
                    (end_offsets - 1) * n_groups // end_offsets[-1]
                )
            )


def _open_staging_writer(
    path: Path, schema: pa.Schema, stats_cols: list[str]
) -> pq.ParquetWriter:
    """Open a Parquet writer with large pages, so that repeated values compress well.

    Statistics are limited to ``stats_cols``, since min/max values of packed columns would not skip any data.
    """
    return pq.ParquetWriter(
        path,
        schema,
        compression="zstd",
        max_rows_per_page=ROW_GROUP_ROWS,
        data_page_size=4 * ROW_GROUP_ROWS,
        write_batch_size=4096,
        write_statistics=stats_cols,
        write_page_checksum=True,
        store_schema=False,
    )


def _unpack(batch: pa.RecordBatch) -> pa.Table:
    blocks = batch[BLOCK].dictionary_encode()
    sizes = batch[BLOCK_SIZE].to_numpy()
    distinct_blocks = (
        pa.Table.from_batches(map(_deserialise_block, blocks.dictionary))
        .unify_dictionaries()
        .to_batches()
    )
    payload = pa.concat_batches(
        distinct_blocks[index] for index in blocks.indices.to_pylist()
    )
    repeated = _dictionary_encode(batch.drop_columns([BLOCK, BLOCK_SIZE])).take(
        np.arange(len(batch), dtype="i4").repeat(sizes)
    )
    return pa.table(
        repeated.columns + payload.columns, repeated.column_names + payload.column_names
    )


def _dictionary_encode(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Dictionary-encode the string columns of a batch."""
    string_types = (pa.string(), pa.large_string())
    columns = [
        values.dictionary_encode() if values.type in string_types else values
        for values in batch.columns
    ]
    return pa.record_batch(columns, batch.column_names)
