"""Compact the small files that repeated appends leave in a partition, without changing the data."""

import math
from datetime import date

from pyspark.sql import functions as F

from tremorsight.warehouse.table import Table

TARGET_FILE_BYTES = 512 * 1024 * 1024


def compact(table: Table, target_file_bytes: int = TARGET_FILE_BYTES) -> list[date]:
    """Compact and recluster a table's fragmented partitions, and return their dates.

    A partition qualifies if it has multiple files and has gained files since its last compaction. Output files
    are at most roughly the target size, and their key ranges overlap only at the boundaries. All partitions are
    committed atomically. Later appends and the load ledger are unaffected; a concurrent append fails the compaction.
    """
    if target_file_bytes < 1:
        raise ValueError("The target file size must be positive")
    version = table.version()
    compacted_counts = table.compacted_files()
    layout = table.layout
    file_sizes = {
        day: sizes
        for day, sizes in table.data_files().items()
        if len(sizes) > compacted_counts.get(day, 1)
    }
    n_output_files = {
        day: math.ceil(sum(sizes.values()) / target_file_bytes)
        for day, sizes in file_sizes.items()
    }
    sort_cols = [layout.partition, *layout.cluster_by]
    output_dfs = []
    if single_file_days := sorted(
        day for day in file_sizes if n_output_files[day] == 1
    ):
        partition_id = (
            F.array_position(F.lit(single_file_days), F.col(layout.partition)).cast(
                "int"
            )
            - 1
        )
        output_dfs.append(
            table.read(single_file_days).repartitionById(
                len(single_file_days), partition_id
            )
        )
    if multi_file_days := file_sizes.keys() - single_file_days:
        df = table.read(multi_file_days)
        # The row hash is a tiebreaker, so a page with too many rows for one file can span several.
        output_dfs.append(
            df.repartitionByRange(
                sum(n_output_files[day] for day in multi_file_days),
                *sort_cols,
                F.xxhash64(*df.columns),
            )
        )
    if output_dfs:
        table.rearrange(
            file_sizes,
            [df.sortWithinPartitions(*sort_cols) for df in output_dfs],
            version,
        )
    return sorted(file_sizes)
