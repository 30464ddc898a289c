"""Detect PII with weak supervision (based on Dawid and Skene, 1979; Ratner et al., 2016).

Regex, gazetteer and context labelers vote on candidate spans. Expectation-maximisation estimates
each labeler's reliability from their agreement and turns the votes into soft labels, which train
the final classifier. Both models are fitted on counts over all candidates in the corpus. Text is
processed only with Spark's built-in operators.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlytics.llm.expressions import let, running_totals
from matchlytics.llm.labelers import PII_TYPES, LABELERS, PiiType
from matchlytics.llm.logistic import fit_logistic, sigmoid
from matchlytics.sources.scratch import materialize

_CONTEXT_CHARS = 40
# Prior on labeler reliability, as pseudo-counts: 8 correct votes out of 10.
_PRIOR_RIGHT, _PRIOR_VOTES = 8, 10


@dataclass(frozen=True)
class SpanModel:
    """The estimated reliability of each labeler, and the weights of the span classifier."""

    reliabilities: dict[str, float]
    weights: list[float]


def find_personal_data(
    documents: DataFrame, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return each row's ``keep`` columns and an array ``spans`` of the PII found in ``text``.

    A span has ``kind``, ``start`` and exclusive ``end`` in code points, the classifier's
    ``probability``, and a ``base`` flag. Well-formed e-mail addresses, IPv4 addresses, card
    numbers and international phone numbers are base spans and are always reported. The classifier
    adds spans of the other ``labelers.PII_TYPES``, unless they are nested in the preceding span.
    Spans are sorted by start, then in ``PII_TYPES`` order.

    A null or empty text has no spans. Each input row gives one output row, and duplicates get the
    same spans. Other columns are ignored, and ``spans`` replaces a kept column of that name.
    """
    passthrough = F.struct(*keep).alias("kept")
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    candidates_df = materialize(
        documents.select(passthrough, candidate_spans(text).alias("candidates"))
    )
    model = fit_span_model(candidates_df.select(F.inline("candidates")))
    spans = _select_accepted_spans(F.col("candidates"), model)
    return candidates_df.select(
        F.col("kept").withField("spans", spans).alias("kept")
    ).select("kept.*")


def candidate_spans(text: Column) -> Column:
    """Return all candidates, sorted, with ``start``, ``kind``, ``end``, ``votes``, ``shapes``."""
    return F.sort_array(
        F.concat(*(_candidates(text, pii_type) for pii_type in PII_TYPES))
    )


def fit_span_model(candidates: DataFrame) -> SpanModel:
    """Estimate the labelers' reliabilities, and train the classifier on the resulting labels.

    Candidates are grouped by kind, votes and shapes, so fewer than 2,000 rows are collected
    regardless of corpus size.
    """
    counts_df = candidates.groupBy(
        F.struct("kind", "votes", "shapes").alias("span")
    ).count()
    rows = counts_df.select(
        "span.votes", _extract_span_features(F.col("span")).alias("x"), "count"
    ).collect()
    if not rows:
        return SpanModel(dict.fromkeys(LABELERS, _PRIOR_RIGHT / _PRIOR_VOTES), [])
    votes, features, counts = (np.array(column, float) for column in zip(*sorted(rows)))
    reliabilities, labels = aggregate_votes(votes, counts)
    weights = fit_logistic(features, labels, counts, ridge=0.01)
    return SpanModel(dict(zip(LABELERS, reliabilities.tolist())), weights.tolist())


def aggregate_votes(
    votes: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate each labeler's reliability and a soft label for each row of votes.

    Labelers are assumed to make independent errors and to be no worse than chance. Candidates
    without a positive vote get the label 0.
    """
    reliabilities = np.full(votes.shape[1], _PRIOR_RIGHT / _PRIOR_VOTES)
    while True:
        labels = sigmoid(votes @ np.log(reliabilities / (1 - reliabilities)))
        num_correct = counts * labels @ (votes > 0) + counts * (1 - labels) @ (
            votes < 0
        )
        updated = np.maximum(
            (num_correct + _PRIOR_RIGHT) / (counts @ (votes != 0) + _PRIOR_VOTES), 0.5
        )
        if np.abs(updated - reliabilities).max() < 1e-6:
            return updated, labels * (votes > 0).any(axis=1)
        reliabilities = updated


def _candidates(text: Column, pii_type: PiiType) -> Column:
    """Extract candidate spans of one PII type, deriving offsets from match and gap lengths."""

    def build_candidate(
        value: Column, gap_before: Column, gap_after: Column, end: Column
    ) -> Column:
        left_context = F.right(gap_before, F.lit(_CONTEXT_CHARS))
        shapes = F.array(
            left_context.rlike(r"(?:\A|[.!?\n]) *\z"),
            F.length(value) > 16,
            gap_after.startswith(" "),
        )
        return F.struct(
            (end - F.length(value)).alias("start"),
            F.lit(PII_TYPES.index(pii_type)).alias("kind"),
            end.alias("end"),
            pii_type.votes(value, left_context).alias("votes"),
            shapes.alias("shapes"),
        )

    def locate_matches(values: Column, gaps: Column) -> Column:
        ends = running_totals(
            F.transform(values, lambda v, i: F.length(v) + F.length(gaps[i]))
        )
        return F.transform(
            ends, lambda end, i: build_candidate(values[i], gaps[i], gaps[i + 1], end)
        )

    def matches_to_spans(values: Column) -> Column:
        gaps = F.when(F.size(values) > 0, F.split(text, pii_type.pattern))
        return let(gaps, lambda bound_gaps: locate_matches(values, bound_gaps))

    may_match = reduce(or_, map(text.contains, pii_type.needs))
    matches = F.regexp_extract_all(text, F.lit(pii_type.pattern), 0)
    return let(F.when(may_match, matches).otherwise(F.array()), matches_to_spans)


def _extract_span_features(span: Column) -> Column:
    """Build indicator features for the PII type, positive and negative votes, and shapes."""
    type_flags = [span["kind"] == type_index for type_index in range(len(PII_TYPES))]
    vote_flags = [
        span["votes"][labeler] == vote
        for labeler in range(len(LABELERS))
        for vote in (1, -1)
    ]
    return F.concat(F.array(*type_flags, *vote_flags), span["shapes"]).cast(
        "array<double>"
    )


def _select_accepted_spans(candidates: Column, model: SpanModel) -> Column:
    weights = F.lit(model.weights).cast("array<double>")

    def classify_span(span: Column) -> Column:
        terms = F.zip_with(
            _extract_span_features(span),
            weights,
            lambda feature, weight: feature * weight,
        )
        probability = 1 / (
            1 + F.exp(-F.aggregate(terms, F.lit(0.0), lambda acc, x: acc + x))
        )
        is_base = F.lit([pii_type.base for pii_type in PII_TYPES])[span["kind"]]
        scored_span = F.struct(
            F.lit([pii_type.name for pii_type in PII_TYPES])[span["kind"]].alias(
                "kind"
            ),
            span["start"].alias("start"),
            span["end"].alias("end"),
            probability.alias("probability"),
            is_base.alias("base"),
        )
        return F.when(
            F.when(is_base, span["votes"][0] > 0).otherwise(probability > 0.5),
            scored_span,
        )

    def drop_nested_spans(spans: Column) -> Column:
        def should_keep(span: Column, index: Column) -> Column:
            return (
                span["base"]
                | (index == 0)
                | (span["end"] > F.get(spans, index - 1)["end"])
            )

        return F.filter(spans, should_keep)

    return let(
        F.array_compact(F.transform(candidates, classify_span)), drop_nested_spans
    )
