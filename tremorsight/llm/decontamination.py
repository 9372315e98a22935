"""Detect benchmark contamination in training documents using a positional inverted index."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremorsight.llm.corpus import with_document_key, sanitize_text, without
from tremorsight.llm.expressions import let, part, index_range
from tremorsight.llm.positional_index import PositionalIndex, extract_terms
from tremorsight.llm.storage import broadcast_if_small, materialize_join_side, stored


def detect_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_size: int = 13,
    min_percent: int = 5,
    slop: int = 1,
) -> DataFrame:
    """Report each row's word overlap with the benchmark items (``item_id``, ``text``).

    A window is ``window_size`` consecutive words of an item, or the whole item if it is shorter. A document
    word is a hit if it falls within an exact match of a window. Output columns: ``doc_id``, ``doc_key``,
    ``n_words``, ``hit_positions`` (sorted), ``items`` (matched exactly), ``near_items`` (matched only with
    words shifted by up to ``slop`` positions) and ``contaminated`` (true if the document has hits and they
    make up at least ``min_percent`` percent of its words).

    Documents and items with no words never match. Duplicate items count once. An item with a null id still
    produces hits but is not listed. Duplicate rows and rows with null or duplicate ids are each evaluated on their
    own full text. Other columns are ignored. Empty ``docs`` returns no rows, and an empty benchmark yields no hits.
    """
    results = stored(
        _find_benchmark_matches(docs, benchmark, window_size, min_percent, slop)
    )
    # Use a sort-merge join: both sides have one row per document and no text, so neither is worth broadcasting.
    return (
        with_document_key(docs)
        .join(results.hint("merge"), "doc_key")
        .select("doc_id", *results.columns)
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_size: int = 13, min_percent: int = 5
) -> DataFrame:
    """Drop the rows that ``detect_contamination`` flags, preserving all columns. Only exact matches count."""
    return without(
        docs,
        _find_benchmark_matches(
            docs, benchmark, window_size, min_percent, slop=0
        ).filter("contaminated"),
    )


def _find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, window_size: int, min_percent: int, slop: int
) -> DataFrame:
    if window_size < 1 or slop < 0:
        raise ValueError("window must be at least 1, and slop at least 0")
    windows = stored(_build_benchmark_windows(benchmark, window_size))
    index = PositionalIndex.build(
        docs, windows.select(F.explode("words").alias("word"))
    )
    matches = stored(
        index.search(windows.select("phrase_id", "words").distinct(), slop)
    )
    is_exact = F.col("distance") == 0

    hit_position = F.explode(
        index_range(F.col("start"), F.col("start") + F.col("length"))
    ).alias("position")
    hits = matches.filter(is_exact).select("doc_key", hit_position)
    hits = hits.groupBy("doc_key").agg(F.collect_set("position").alias("hits"))
    item_matches = matches.join(
        broadcast_if_small(windows.select("phrase_id", "item_id")), "phrase_id"
    )
    items = item_matches.groupBy("doc_key").agg(
        F.collect_set(F.when(is_exact, F.col("item_id"))).alias("exact"),
        F.collect_set("item_id").alias("all"),
    )
    results = (
        index.lengths().join(hits, "doc_key", "left").join(items, "doc_key", "left")
    )

    def sort_or_empty(values: Column | str) -> Column:
        return F.sort_array(F.coalesce(values, F.array()))

    n_hits = F.coalesce(F.array_size("hits"), F.lit(0)).cast("long")
    return results.select(
        "doc_key",
        "n_words",
        sort_or_empty("hits").alias("hit_positions"),
        sort_or_empty("exact").alias("items"),
        sort_or_empty(F.array_except("all", "exact")).alias("near_items"),
        ((n_hits > 0) & (100 * n_hits >= min_percent * F.col("n_words"))).alias(
            "contaminated"
        ),
    )


def _build_benchmark_windows(benchmark: DataFrame, window_size: int) -> DataFrame:
    """Return each item's distinct windows as ``words``. Identical windows share a ``phrase_id`` across items."""

    def build_windows(words: Column) -> Column:
        length = F.least(F.lit(window_size), F.greatest(F.size(words), F.lit(1)))
        return F.transform(
            index_range(F.lit(0), F.size(words) - length + 1),
            lambda i: part(words, i, i + length),
        )

    windows = benchmark.select(
        "item_id",
        F.explode(let(extract_terms(sanitize_text()), build_windows)).alias("words"),
    ).distinct()
    return windows.withColumn("phrase_id", F.xxhash64("words"))
