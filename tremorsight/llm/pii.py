"""PII detection with weak supervision, using built-in Spark functions.

High-recall patterns generate candidate spans, and six labelers vote on each. Expectation-maximisation over
the votes from the whole corpus estimates each labeler's reliability and trains the final classifier.
Both passes operate row by row, and only vote pattern counts are shuffled.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremorsight.llm.corpus import sanitize_text
from tremorsight.llm.expressions import let
from tremorsight.llm.pii_labelers import (
    KINDS,
    Gazetteer,
    find_candidate_spans,
    features,
    votes,
)
from tremorsight.llm.spans import finalize_span, redacted, resolve_spans
from tremorsight.llm.weak_supervision import LabelModel

DEFAULT_GAZETTEER = Gazetteer()


@dataclass(frozen=True)
class PiiModel:
    """The gazetteer used by the labelers, the labeler names, and the label model fitted on their votes."""

    gazetteer: Gazetteer
    labelers: tuple[str, ...]
    classifier: LabelModel

    @classmethod
    def fit(cls, docs: DataFrame, gazetteer: Gazetteer = DEFAULT_GAZETTEER) -> Self:
        """Fit on all candidate spans in the corpus. Requires no labels and works even if there are no candidates."""
        labelers = tuple(votes(F.col("span"), gazetteer))
        candidates = docs.select(F.inline(_label_candidates(gazetteer)))
        return cls(gazetteer, labelers, LabelModel.fit(candidates, len(labelers)))

    @property
    def reliabilities(self) -> dict[str, float]:
        """The estimated accuracy of each labeler when it does not abstain."""
        return dict(zip(self.labelers, self.classifier.reliabilities, strict=True))


def find_pii(
    docs: DataFrame, model: PiiModel, min_probability: float = 0.5
) -> DataFrame:
    """Return the ``doc_id``, detected PII ``spans`` and ``redacted`` text for each row.

    Valid email addresses, IP addresses, card numbers and international phone numbers are always reported.
    The classifier adds candidates with at least one positive vote and a ``score`` of at least
    ``min_probability``, unless they fail checksum or range validation. A null or empty text has no spans, and
    long texts are scanned in full. Null ids and duplicate rows pass through, other columns are ignored, and
    empty input returns no rows.
    """

    def classify_candidate(candidate: Column) -> Column:
        def finalize_if_accepted(score: Column) -> Column:
            is_eligible = F.array_contains(
                candidate.votes, 1
            ) & ~candidate.span.valid.eqNullSafe(False)
            is_likely = is_eligible & (score >= min_probability)
            return F.when(
                candidate.span.is_sure | is_likely,
                finalize_span(candidate.span, candidate.span.is_sure, score),
            )

        return let(
            model.classifier.probability(candidate.votes, candidate.features),
            finalize_if_accepted,
        )

    spans = resolve_spans(
        F.array_compact(
            F.transform(_label_candidates(model.gazetteer), classify_candidate)
        ),
        KINDS,
    )
    docs_with_spans = docs.select("doc_id", "text", spans.alias("spans"))
    return docs_with_spans.select(
        "doc_id", "spans", redacted(sanitize_text(), F.col("spans")).alias("redacted")
    )


def _label_candidates(gazetteer: Gazetteer) -> Column:
    def label_span(span: Column) -> Column:
        span_votes = F.array(*votes(span, gazetteer).values())
        return F.struct(
            span.alias("span"),
            span_votes.alias("votes"),
            features(span).alias("features"),
        )

    return F.transform(
        let(sanitize_text(), lambda text: find_candidate_spans(text, gazetteer)),
        label_span,
    )
