"""A positional inverted index in Parquet, with exact phrase and proximity search.

The index is partitioned by document, as in a search cluster: each task sorts the postings of its own
documents by term and writes them as one segment. Building it therefore requires no shuffle, and
high-frequency terms do not cause skew.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorsight.llm.corpus import with_document_key
from tremorsight.llm.expressions import ascii_lower
from tremorsight.llm.storage import broadcast_if_small, materialize_join_side, stored

# A word is a run of lowercase letters, digits and non-ASCII characters; ASCII letters are lowercased first.
# Java matches this several times faster than a negated class of the separators.
WORD = r"[a-z0-9\x80-\x{10FFFF}]+"

# Sentinel term indexed after each document's last word. Its posting list gives the length of every document.
_END_MARKER = ""


def extract_terms(text: Column) -> Column:
    """Tokenize a text into an ordered array of terms."""
    return F.regexp_extract_all(ascii_lower(text), F.lit(WORD), 0)


@dataclass(frozen=True)
class PositionalIndex:
    """Postings with columns ``term`` (word hash), ``doc_key`` and ``position`` (zero-based word offset)."""

    postings: DataFrame

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        vocabulary: DataFrame | None = None,
        path: str | None = None,
    ) -> Self:
        """Index all documents, writing to the new directory ``path`` or to a scratch directory.

        If all query words are known in advance, pass them in the ``word`` column of ``vocabulary``.
        Posting lists for other words are then not written.
        """
        words = F.array_append(extract_terms(F.col("text")), _END_MARKER)
        tokens = with_document_key(docs).select(
            "doc_key", F.posexplode(words).alias("position", "word")
        )
        if vocabulary is not None:
            end_marker = docs.sparkSession.range(1).select(
                F.lit(_END_MARKER).alias("word")
            )
            tokens = tokens.join(
                materialize_join_side(
                    vocabulary.select("word").union(end_marker).distinct()
                ),
                "word",
                "left_semi",
            )
        postings = tokens.select(
            F.xxhash64("word").alias("term"), "doc_key", "position"
        )
        return cls(stored(postings.sortWithinPartitions("term"), path))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load an existing index from ``path``."""
        return cls(spark.read.parquet(path))

    def lengths(self) -> DataFrame:
        """Return the word count ``n_words`` for each ``doc_key``."""
        end_postings = self.postings.filter(
            F.col("term") == F.xxhash64(F.lit(_END_MARKER))
        )
        return end_postings.select(
            "doc_key", F.col("position").cast("long").alias("n_words")
        ).distinct()

    def search(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Find all occurrences of ``phrases``, each given as a unique ``phrase_id`` and an array of ``words``.

        Matches are anchored on the phrase's rarest word. Every other word may be up to ``slop`` words from
        its expected position. Returns ``phrase_id``, ``doc_key``, the phrase's ``start`` position, its
        ``length``, and ``distance``, the largest displacement of any word (0 for an exact match).
        An empty phrase matches nothing.
        """
        shifts = F.explode(F.sequence(F.lit(-slop), F.lit(slop))).alias("shift")
        phrase_plans = stored(self._with_rarest_terms(phrases))
        anchor_matches = self._intersect_rarest(phrase_plans, shifts).join(
            broadcast_if_small(phrase_plans), "anchor"
        )
        start = (F.col("position") - F.col("rarest.offset")).alias("start")
        candidates = stored(
            anchor_matches.select("phrase_id", "doc_key", start, "terms")
        )

        match_keys = ["phrase_id", "doc_key", "start", "length"]
        expected_terms = candidates.select(
            *match_keys[:3], F.size("terms").alias("length"), F.posexplode("terms")
        )
        probes = expected_terms.select(
            *match_keys,
            F.col("pos").alias("offset"),
            F.col("col").alias("term"),
            shifts
        )
        probes = probes.withColumn(
            "position", F.col("start") + F.col("offset") + F.col("shift")
        )
        # Filter to candidate documents first to avoid shuffling the full posting lists of common terms.
        candidate_postings = self.postings.join(
            materialize_join_side(candidates.select("doc_key").distinct()),
            "doc_key",
            "left_semi",
        )
        matched_probes = probes.join(
            candidate_postings, ["doc_key", "position", "term"], "left_semi"
        )

        def distance_if_all_match(max_distance: int) -> Column:
            offsets = F.collect_set(
                F.when(F.abs("shift") <= max_distance, F.col("offset"))
            )
            return F.when(F.size(offsets) == F.col("length"), max_distance)

        distance = F.coalesce(*map(distance_if_all_match, range(slop + 1))).alias(
            "distance"
        )
        return (
            matched_probes.groupBy(*match_keys)
            .agg(distance)
            .filter(F.col("distance").isNotNull())
        )

    def _with_rarest_terms(self, phrases: DataFrame) -> DataFrame:
        """Add each phrase's two rarest terms, dropping phrases that contain a term with no postings.

        Overlapping phrases often have the same two rarest terms with the same gap. They share an ``anchor``
        key, so those posting lists are intersected only once.
        """
        hashed_phrases = phrases.select(
            "phrase_id",
            F.transform("words", lambda word: F.xxhash64(word)).alias("terms"),
        )
        terms = hashed_phrases.select(
            "*", F.posexplode("terms").alias("offset", "term")
        )
        query_postings = self.postings.join(
            materialize_join_side(terms.select("term").distinct()), "term", "left_semi"
        )
        terms_with_counts = terms.join(
            materialize_join_side(query_postings.groupBy("term").count()), "term"
        )
        by_rarity = F.sort_array(
            F.collect_list(F.struct("count", "term", "offset"))
        ).alias("by_rarity")
        ranked = (
            terms_with_counts.groupBy("phrase_id", "terms")
            .agg(by_rarity)
            .filter(F.size("by_rarity") == F.size("terms"))
        )
        rarest = F.get("by_rarity", 0)
        second_rarest = F.coalesce(F.get("by_rarity", 1), rarest)
        gap = second_rarest["offset"] - rarest["offset"]
        anchor = F.xxhash64(rarest["term"], second_rarest["term"], gap)
        columns = {
            "rarest": rarest,
            "second": second_rarest,
            "gap": gap,
            "anchor": anchor,
        }
        return ranked.withColumns(columns).drop("by_rarity")

    def _intersect_rarest(self, phrase_plans: DataFrame, shifts: Column) -> DataFrame:
        """Return the positions of each anchor's rarest term where its second term is at the expected gap, within slop."""
        anchors = materialize_join_side(
            phrase_plans.select(
                "anchor",
                F.col("rarest.term").alias("a"),
                F.col("second.term").alias("b"),
                "gap",
            ).distinct()
        )
        rarest = self.postings.join(anchors, F.col("term") == F.col("a")).select(
            "*", shifts
        )
        rarest = rarest.select(
            "anchor",
            "doc_key",
            "position",
            (F.col("position") + F.col("shift")).alias("adjusted"),
        )
        second_rarest = self.postings.join(anchors, F.col("term") == F.col("b"))
        second_rarest = second_rarest.select(
            "anchor", "doc_key", (F.col("position") - F.col("gap")).alias("adjusted")
        )
        return (
            rarest.join(second_rarest, ["doc_key", "anchor", "adjusted"], "left_semi")
            .drop("adjusted")
            .distinct()
        )
