"""Detect and mask personally identifiable information (PII) using weak supervision.

The first pass runs the labelers in ``pii_labelers`` on every candidate in the corpus and counts each
combination of votes and traits. The number of combinations stays in the thousands regardless of
corpus size, so ``label_model`` can train on the full corpus. The second pass applies the classifiers.
Neither pass shuffles any text.
"""

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbpin.functions.common import ColumnOrName, as_column
from kerbpin.llm.batches import apply_text_udf
from kerbpin.llm.label_model import SpanClassifier
from kerbpin.llm.pii_labelers import (
    BASE_KINDS,
    KIND_ORDER,
    LABELERS,
    TRAITS,
    VOTED_KINDS,
    BaseKind,
    Evidence,
    Span,
    VotedKind,
)

_SPAN_TYPE = pa.struct(
    {"kind": pa.string(), "start": pa.int32(), "end": pa.int32(), "base": pa.bool_()}
)
_EVIDENCE_COUNT_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "votes": pa.list_(pa.int8()),
        "traits": pa.list_(pa.int8()),
        "n": pa.int64(),
    }
)


@dataclass(frozen=True)
class PiiDetector:
    """Detects PII with one span classifier per voted kind.

    Its column expressions process each full text independently, so other columns and duplicate rows have no effect.
    """

    classifiers: dict[str, SpanClassifier]

    @classmethod
    def fit(cls, docs: DataFrame) -> "PiiDetector":
        """Train on the ``text`` column of ``docs``. Kinds with no candidates fall back to the priors."""
        counts_schema = (
            "array<struct<kind string, votes array<byte>, traits array<byte>, n long>>"
        )
        per_doc_counts = docs.select(
            apply_text_udf(_count_evidence, counts_schema, "text").alias("tally")
        )
        per_doc_counts = per_doc_counts.select(F.inline_outer("tally"))
        counts = (
            per_doc_counts.groupBy("kind", "votes", "traits")
            .agg(F.sum("n").alias("n"))
            .collect()
        )

        def fit_classifier(kind: str) -> SpanClassifier:
            rows = sorted(
                [*row.votes, *row.traits, row.n] for row in counts if row.kind == kind
            )
            table = np.array(rows, dtype=np.int64).reshape(
                -1, len(LABELERS) + len(TRAITS) + 1
            )
            return SpanClassifier.fit(
                table[:, : len(LABELERS)], table[:, len(LABELERS) : -1], table[:, -1]
            )

        return cls({kind.name: fit_classifier(kind.name) for kind in VOTED_KINDS})

    def reliabilities(self) -> dict[str, dict[str, float]]:
        """Return the estimated accuracy by kind and labeler, excluding abstentions."""
        return {
            kind: dict(
                zip(
                    LABELERS,
                    classifier.label_model.reliabilities().tolist(),
                    strict=True,
                )
            )
            for kind, classifier in self.classifiers.items()
        }

    def spans(self, text: ColumnOrName) -> Column:
        """Return the detected spans (``kind``, ``start``, ``end``, ``base``), sorted by start and then kind.

        Offsets are in code points, and ends are exclusive. Base spans are always included and may
        overlap across kinds. A voted span is dropped if a base span contains it. Null text has no spans.
        """
        spans_schema = "array<struct<kind string, start int, end int, base boolean>>"
        return apply_text_udf(
            lambda texts: pa.array(self._find_all(texts), pa.list_(_SPAN_TYPE)),
            spans_schema,
            text,
        )

    def masked(self, text: ColumnOrName) -> Column:
        """Replace PII in ``text`` with tags such as ``[EMAIL]``, merging overlapping spans and preserving nulls."""

        def mask_batch(texts: pa.Array) -> pa.Array:
            return pa.array(
                map(_mask_spans, texts.to_pylist(), self._find_all(texts)), pa.string()
            )

        return F.when(
            as_column(text).isNotNull(), apply_text_udf(mask_batch, "string", text)
        )

    def _find_all(self, texts: pa.Array) -> list[list[Span]]:
        base = [[] for _ in range(len(texts))]
        voted = [[] for _ in range(len(texts))]
        for row_index, text, kind in _prefilter_by_hint(texts, BASE_KINDS):
            base[row_index].extend(kind.spans(text))
        accepts = cache(self._accepts)
        for row_index, text, kind in _prefilter_by_hint(texts, VOTED_KINDS):
            voted[row_index].extend(
                span for span, evidence in kind.candidates(text) if accepts(evidence)
            )
        return list(map(_merge_spans, base, voted))

    def _accepts(self, evidence: Evidence) -> bool:
        return self.classifiers[evidence.kind].accepts(
            np.array([evidence.votes]), np.array([evidence.traits])
        )[0]


def _prefilter_by_hint(
    texts: pa.Array, kinds: Sequence[BaseKind | VotedKind]
) -> Iterator[tuple[int, str, BaseKind | VotedKind]]:
    """Yield ``(row_index, text, kind)`` where the kind's hint matches. Arrow filters out most texts cheaply."""
    hints = {kind.hint for kind in kinds}
    indices_by_hint = {
        hint: pc.indices_nonzero(pc.match_substring_regex(texts, hint)).to_pylist()
        for hint in hints
    }
    for kind in kinds:
        for row_index in indices_by_hint[kind.hint]:
            yield row_index, texts[row_index].as_py(), kind


def _count_evidence(texts: pa.Array) -> pa.Array:
    counters = [Counter() for _ in range(len(texts))]
    for row_index, text, kind in _prefilter_by_hint(texts, VOTED_KINDS):
        counters[row_index].update(evidence for _, evidence in kind.candidates(text))
    return pa.array(
        [[(*evidence, n) for evidence, n in counter.items()] for counter in counters],
        pa.list_(_EVIDENCE_COUNT_TYPE),
    )


def _merge_spans(base: list[Span], voted: list[Span]) -> list[Span]:
    base = sorted(base, key=lambda span: span.start)
    starts = [span.start for span in base]
    max_ends = [0, *accumulate((span.end for span in base), max)]
    uncovered = [
        span for span in voted if span.end > max_ends[bisect_right(starts, span.start)]
    ]
    return sorted(
        base + uncovered, key=lambda span: (span.start, KIND_ORDER[span.kind])
    )


def _mask_spans(text: str, spans: list[Span]) -> str:
    parts, position = [], 0
    for span in spans:
        if span.start >= position:
            parts += [text[position : span.start], f"[{span.kind.upper()}]"]
        position = max(position, span.end)
    return "".join([*parts, text[position:]])
