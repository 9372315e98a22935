"""Materialization of intermediate tables in the shared scratch directory."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from tremorsight.frames import get_broadcast_limit, estimate_size_bytes
from tremorsight.session import scratch_path, unique_name

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_FORCE_SKEW_JOIN_SETTING = "spark.sql.adaptive.forceOptimizeSkewedJoin"

# Maximum uncompressed size of a broadcast table, as a multiple of the session's limit on its Parquet size.
_MAX_EXPANSION = 4
# Every value takes one word in memory. Rows, arrays and strings also carry a length, null bits and padding.
_WORD_BYTES, _FRAME_BYTES = 8, 24


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path accessible to all executors."""
    return scratch_path(spark, unique_name(label))


def stored(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write a DataFrame to a new directory and read it back to truncate its lineage.

    Shuffle files are as large as the corpus here and are not needed after the write, so they are cleaned up
    immediately instead of at the next garbage collection. Skew join optimization is also forced: when a join
    is aggregated by its join keys, Spark would otherwise leave skewed partitions unsplit to avoid a shuffle.
    """
    spark = df.sparkSession
    path = path or new_scratch_path(spark, "corpus")
    with _temporarily_enable(spark, _SHUFFLE_CLEANUP_SETTING), _temporarily_enable(
        spark, _FORCE_SKEW_JOIN_SETTING
    ):
        df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def materialize_join_side(df: DataFrame) -> DataFrame:
    """Materialize one side of a join, to be broadcast if its measured size is small and shuffled otherwise.

    A shuffled side is read directly from a scan, which lets Spark split the other side's skewed partitions.
    """
    return broadcast_if_small(stored(df))


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Hint a broadcast join if a materialized table is small both on disk and uncompressed, else a sort-merge join.

    File size alone is unreliable: arrays of positions or line numbers can compress a thousandfold in Parquet.
    """
    limit = get_broadcast_limit(df.sparkSession)
    can_broadcast = (
        estimate_size_bytes(df) <= limit
        and _estimate_uncompressed_bytes(df) <= _MAX_EXPANSION * limit
    )
    return df.hint("broadcast" if can_broadcast else "merge")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _estimate_uncompressed_bytes(df: DataFrame) -> int:
    return (
        df.agg(F.sum(_estimate_value_bytes(F.struct(*df.columns), df.schema))).first()[
            0
        ]
        or 0
    )


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    zero = F.lit(0).cast("long")
    if isinstance(data_type, StructType):
        payload_bytes = sum(
            (
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in data_type
            ),
            zero,
        )
    elif isinstance(data_type, ArrayType):
        payload_bytes = F.aggregate(
            value,
            zero,
            lambda acc, element: acc
            + _estimate_value_bytes(element, data_type.elementType),
        )
    elif isinstance(data_type, StringType | BinaryType):
        payload_bytes = F.octet_length(value)
    else:
        return F.lit(_WORD_BYTES)
    return _FRAME_BYTES + F.coalesce(payload_bytes, zero)


@contextmanager
def _temporarily_enable(spark: SparkSession, setting: str) -> Iterator[None]:
    previous_value = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        if previous_value != "true":
            spark.conf.set(setting, previous_value)
