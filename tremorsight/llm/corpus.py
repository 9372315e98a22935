"""Utilities for reading, identifying, sampling and filtering documents."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorsight.frames import estimate_size_bytes
from tremorsight.llm.storage import materialize_join_side

# Minimum Parquet bytes of text per task, and the size above which Spark's own file splitting is sufficient.
_TASK_BYTES, _SPLIT_BYTES = 2 << 20, 128 << 20


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from a corpus directory: ``documents``, ``labels`` or ``benchmark``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table. Repartition it if it is a few small files, since text is expensive to process."""
    docs = read(spark, data_dir, "documents")
    parallelism = spark.sparkContext.defaultParallelism
    size_bytes = estimate_size_bytes(docs)
    n_tasks = min(parallelism, size_bytes // _TASK_BYTES)
    return (
        docs.repartition(n_tasks)
        if size_bytes < _SPLIT_BYTES and 2 * len(docs.inputFiles()) < n_tasks
        else docs
    )


def sanitize_text(text: Column | str = "text") -> Column:
    """Return the text as valid UTF-8, replacing null with an empty string."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def document_key(docs: DataFrame) -> Column:
    """Return a non-null hash of each row's id and text."""
    return F.xxhash64(docs["doc_id"].cast("long"), F.coalesce(docs["text"], F.lit("")))


def with_document_key(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id``, the computed ``doc_key`` and the full sanitized ``text``."""
    return docs.select(
        "doc_id", document_key(docs).alias("doc_key"), sanitize_text().alias("text")
    )


def document_sort_key(largest_first: bool = False) -> Column:
    """Return a struct that sorts by ``doc_id`` (nulls last), then ``doc_key``, and exposes both as fields."""
    rank = F.bitwise_not("doc_id") if largest_first else F.col("doc_id")
    return F.struct(
        F.col("doc_id").isNull().alias("unnamed"),
        rank.alias("rank"),
        "doc_key",
        "doc_id",
    )


def in_fold(fold: int, n_folds: int = 5) -> Column:
    """Return whether the CRC-32 of the id as a string, modulo ``n_folds``, equals ``fold``. False for a null id."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds == fold,
        F.lit(False),
    )


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` ids by hash, returning ``text``, ``label`` and the hash as ``draw``.

    Null ids and null labels are dropped. An id with multiple labels or texts takes the maximum
    of each, so the sample does not depend on row order.
    """
    valid_labels = labels.select("doc_id", F.col(label_col).alias("label")).dropna()
    candidates = (
        valid_labels.groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .withColumn("draw", F.xxhash64("doc_id"))
    )
    sampled_labels = F.broadcast(candidates.orderBy("draw").limit(max_rows))
    sampled_docs = docs.select("doc_id", "text").join(sampled_labels, "doc_id")
    return sampled_docs.groupBy("draw", "label").agg(
        F.max(sanitize_text()).alias("text")
    )


def without(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the rows whose document key is not among the ``doc_key`` values of ``excluded``."""
    keys = materialize_join_side(excluded.select("doc_key").distinct())
    return docs.join(keys, document_key(docs) == keys["doc_key"], "left_anti")


def select_representatives(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Return exactly one row per duplicate group.

    ``groups`` has one row per row of ``docs``, with its ``doc_key`` and the ``keep_key`` of the document
    to keep. Only kept documents with duplicate rows need their text shuffled for deduplication.
    """
    doc_status = groups.groupBy("doc_key").agg(
        F.bool_or(F.col("doc_key") == F.col("keep_key")).alias("stays"),
        F.count("*").alias("n_rows"),
    )
    affected = materialize_join_side(
        doc_status.filter(~F.col("stays") | (F.col("n_rows") > 1))
    )
    join_condition = document_key(docs) == affected["doc_key"]
    unaffected = docs.join(affected, join_condition, "left_anti")
    if affected.filter("stays").isEmpty():
        return unaffected
    duplicates = docs.join(affected, join_condition & affected["stays"], "left_semi")
    keyed_rows = duplicates.select(
        document_key(duplicates).alias("key"), F.struct("*").alias("row")
    )
    deduplicated = keyed_rows.groupBy("key").agg(
        F.min_by("row", F.col("row").cast("string")).alias("row")
    )
    return unaffected.union(deduplicated.select("row.*"))
